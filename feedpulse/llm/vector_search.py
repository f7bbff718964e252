"""Best-scoring vectors for a set of query vectors, searched in blocks.

Scores are exact inner products of whole-number vectors. The query vectors lie in the shared
folder in blocks of bounded size. Each task holds a part of all candidates and reads one
block after another, so neither side passes through the driver or a single task. A first
small part of the candidates gives every query a score to beat; with it, tasks over the rest
return few rows, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import new_work_dir, stored

#: Query vectors per block, and bytes of candidates that a task holds while it reads all blocks.
BLOCK, HELD_BYTES = 4000, 32 << 20
#: One in so many candidates is searched first.
FIRST_PART = 32
#: Largest and smallest score; a product beyond them counts as them.
MOST, LEAST = (1 << 63) - 1, -(1 << 63)

WANTED = "query bigint, label bigint, low bigint, high bigint, vector binary"
FOUND = "query bigint, high bigint, vec_id bigint, score bigint"

#: Prepares candidates (ids, labels, vectors) once; then takes blocks of wanted rows with their
#: vectors and the number of results per row, and returns row, candidate and score of each result.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], Callable[[pa.Table, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]]


def whole_vectors(vectors: DataFrame, scale: int, id: str, vector: str, label: str | None = None) -> DataFrame:
    """Rows (id, label, vector) with each component x as floor(scale * x), packed as doubles.

    Rows without an id, and vectors that are null or hold null or non-finite components, are
    left out; so are rows without a label, if ``label`` names a column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            x, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            bad = np.append(0, np.cumsum(~np.isfinite(x)))
            usable = pc.and_(lists.is_valid(), pa.array(bad[at[1:]] == bad[at[:-1]]))
            packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(at * np.int32(8)), pa.py_buffer(np.floor(scale * x))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pc.if_else(usable, packed, None)], ["id", "label", "vector"])

    labels = F.col(label) if label else F.lit(0)
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), labels.cast("bigint").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.dropna(subset=["id", "label"]).mapInArrow(run, "id bigint, label bigint, vector binary").where("vector is not null")


def unpacked(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed vectors of one length as rows."""
    held = vectors.to_pylist()
    return np.frombuffer(b"".join(held), np.float64).reshape(len(held), -1) if held else np.zeros((0, 0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, limited to 64 bits."""
    if not a.shape[1] or a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, LEAST, MOST).astype(np.int64)


def leading(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row number, ties to smaller ids."""
    order = np.lexsort((ids, ~scores, rows))
    ordered = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _read_blocks(path: str) -> Iterator[pa.Table]:
    """The blocks of wanted rows, each with vectors of one length."""
    store, folder = fs.FileSystem.from_uri(path)
    for found in store.get_file_info(fs.FileSelector(folder, recursive=True)):
        if found.path.endswith(".parquet"):
            with store.open_input_file(found.path) as file:
                yield pq.ParquetFile(file).read()


def by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """(components, rows) for each vector length."""
    sizes = pc.binary_length(table["vector"])
    for n in pc.unique(sizes).to_pylist():
        yield n // 8, table.filter(pc.equal(sizes, n))


def best_scores(wanted: DataFrame, candidates: DataFrame, search: Search, k: int) -> DataFrame:
    """For each wanted row, the ``k`` candidates of highest score from ``low`` to ``high``.

    ``wanted`` has the columns ``WANTED``, one row per (query, high). ``candidates`` come from
    :func:`whole_vectors`; only vectors of equal length are compared, and ``search`` decides
    which labels may meet. Ties go to the smaller id. Returns the columns ``FOUND`` and rank, from 1.
    """
    spark = wanted.sparkSession
    folder = new_work_dir(spark, "vector-search")
    wanted = stored(wanted, folder)
    blocks = wanted.count() // BLOCK + 1

    def over(rows: DataFrame, path: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += batch.nbytes
                if size > HELD_BYTES:
                    yield from compare(held)
                    held, size = [], 0
            if held:
                yield from compare(held)

        def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = {}
            for n, rows in by_length(pa.Table.from_batches(held)):
                ids = rows["id"].to_numpy()
                parts[n] = ids, search(ids, rows["label"].to_numpy(), unpacked(rows["vector"]))
            for block in _read_blocks(path):
                queries = unpacked(block["vector"])
                if len(queries) and queries.shape[1] in parts:
                    ids, find = parts[queries.shape[1]]
                    row, at, score = find(block, queries, k)
                    yield pa.RecordBatch.from_arrays(
                        [block[c].combine_chunks().take(pa.array(row)) for c in ("query", "high")] + [pa.array(ids[at]), pa.array(score)],
                        ["query", "high", "vec_id", "score"],
                    )

        return rows.mapInArrow(run, FOUND)

    first = F.pmod(F.xxhash64("id"), F.lit(FIRST_PART)) == 0
    best = spark.createDataFrame([], FOUND + ", rank int")
    rank = Window.partitionBy("query", "high").orderBy(F.desc("score"), "vec_id")
    for part in (first, ~first):
        full = best.groupBy("query", "high").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
        raised = wanted.join(full, ["query", "high"], "left").withColumn("low", F.greatest("low", "least"))
        # one file holds one block: vectors of one length, and all wanted rows of each of its queries
        block = [F.length("vector").alias("length"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")]
        path = f"{folder}/{'first' if part is first else 'rest'}"
        raised.select("query", "label", "low", "high", "vector", *block).repartition("length", "block").write.partitionBy("length", "block").parquet(path)
        found = best.select("query", "high", "vec_id", "score").union(over(candidates.where(part), path))
        best = stored(found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k), folder)
    return best
