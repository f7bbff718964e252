"""Named queries over the document tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.decontaminate import find_benchmark_passages
from feedpulse.llm.divergence import source_divergence
from feedpulse.llm.embedding_dedup import similar_vectors
from feedpulse.llm.jaccard_join import similar_documents
from feedpulse.llm.licenses import scan_licenses
from feedpulse.llm.line_dedup import LineStore
from feedpulse.llm.mixture import Mixing, mix_sources
from feedpulse.llm.nearest import nearest_vectors
from feedpulse.llm.suffix_dedup import remove_repeated_strings
from feedpulse.llm.text import use_text_batches
from feedpulse.llm.token_counts import count_document_tokens
from feedpulse.llm.token_records import read_token_records, write_token_records
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity
from feedpulse.session import new_work_dir

TOKEN_LIMIT = 512
END_ID = 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the document tables, in a session set up for long texts."""
    use_text_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles are at least 80% alike."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as components."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base notice phrases."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "permissive",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of a benchmark item."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop long lines found in five or more documents from all but the last document."""
    docs = read_table(spark, tables_dir, "documents")
    store = LineStore(spark, new_work_dir(spark, "line-store"))
    store.insert(docs)
    return store.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs more than once in all documents."""
    cut = remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context limit."""
    counted = count_document_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources as evenly as two uses of a document allow, each document at least once."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), Mixing(max_repeats=2.0))
    return mixed.select("doc.doc_id", "doc.source", "weight", "pass", "block", "place")


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as binary records and read them back."""
    path = new_work_dir(spark, "token-records")
    write_token_records(read_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_records(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of the documents held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-scoring other embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
