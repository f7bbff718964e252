"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last one
writes token records and returns what they hold. ``run`` writes every stage's result as
Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.decontaminate import find_benchmark_passages
from feedpulse.llm.jaccard_join import similar_documents
from feedpulse.llm.mixture import Mixing, mix_sources
from feedpulse.llm.queries import END_ID, read_table, tokenizer_path
from feedpulse.llm.token_records import read_token_records, write_token_records
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity
from feedpulse.session import new_work_dir, stored


def without(spark: SparkSession, docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id is not in ``gone``; the ids are written first, so Spark knows their size."""
    return docs.join(stored(gone.select("doc_id").distinct(), new_work_dir(spark, "dropped")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return without(spark, docs, scored.where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(spark, docs, similar_documents(docs).where("doc_id != component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return without(spark, docs, found.where(F.size("spans") > 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that sources weigh more evenly."""
    return mix_sources(docs, Mixing(max_repeats=2.0)).select("doc.*").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token records of all documents and return their place, length and checksum."""
    path = new_work_dir(spark, "corpus-tokens")
    write_token_records(docs, path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_records(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), folder)
    return docs
