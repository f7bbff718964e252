"""Find passages of benchmark items inside documents (Wu-Manber search over words)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import PLAIN_TABLE, in_clean_worker
from feedpulse.session import new_work_dir

#: Benchmark text that one search pass holds in memory; larger benchmarks take several passes.
PASS_BYTES = 8 << 20
#: Documents that a task holds while it takes them through several passes.
HELD_BYTES = 64 << 20


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN_TABLE).split()


class WindowSearch:
    """Finds every occurrence of any of many word windows.

    Windows of one length share a shift table: it maps a block of two words to the distance
    by which the search may move on without missing a window. Where a block ends some
    window (distance 0), the bucket of that block lists the windows to compare directly.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        holders: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = plain_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                holders.setdefault(tuple(words[i : i + size]), set()).update([] if item is None else [item])
        self._tables: dict[int, tuple[int, dict, dict]] = {}
        for words, names in holders.items():
            size = len(words)
            block = min(2, size)
            _, shift, buckets = self._tables.setdefault(size, (block, {}, {}))
            for end in range(block, size + 1):
                key = b" ".join(words[end - block : end])
                shift[key] = min(shift.get(key, size), size - end)
            buckets.setdefault(b" ".join(words[-block:]), []).append((list(words), names))

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end word, items holding the window) of each occurrence."""
        for size, (block, shift, buckets) in self._tables.items():
            far, at = size - block + 1, size
            while at <= len(words):
                key = words[at - 2] + b" " + words[at - 1] if block == 2 else words[at - 1]
                step = shift.get(key, far)
                if step:
                    at += step
                    continue
                for found, names in buckets[key]:
                    if words[at - size : at] == found:
                        yield at - size, at, names
                at += 1


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _write_passes(benchmark: DataFrame, item: str, text: str, path: str) -> int:
    """Write the benchmark to ``path`` in numbered passes of about ``PASS_BYTES`` and return their number."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    numbered = items.distinct().withColumn("pass", F.pmod(F.xxhash64("text", "item"), F.lit(passes)))
    numbered.repartition("pass").write.partitionBy("pass").parquet(path)
    return passes


def _read_pass(path: str, number: int) -> Iterator[tuple[str | None, str | None]]:
    store, folder = fs.FileSystem.from_uri(path)
    for found in store.get_file_info(fs.FileSelector(f"{folder}/pass={number}", allow_not_found=True)):
        if found.path.endswith(".parquet"):
            with store.open_input_file(found.path) as file:
                table = pq.ParquetFile(file).read()
            yield from zip(table["item"].to_pylist(), table["text"].to_pylist(), strict=True)


def _held(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in lists that end when they exceed ``limit`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Per document row: n_words, the word spans covered by benchmark windows, and the items met.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer.
    Null or empty texts have no words and no hits; benchmark rows without an id still mark
    words but are not listed in ``items``. Repeated document rows each give a row. The
    benchmark is written in passes of about ``PASS_BYTES`` of its text to the shared folder
    and each task reads one at a time, so its size is not limited by memory.
    """
    kind = docs.schema[id].dataType.simpleString()
    shape = f"id {kind}, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    path = new_work_dir(docs.sparkSession, "benchmark-passes")
    passes = _write_passes(benchmark, item, text, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, loaded = None, None
        for held in _held(batches, HELD_BYTES if passes > 1 else 0):
            counts = [[0] * batch.num_rows for batch in held]
            spans, names = ([[[] for _ in range(batch.num_rows)] for batch in held] for _ in range(2))
            for number in range(passes):
                if loaded != number:
                    search = None  # free the last pass first
                    search, loaded = WindowSearch(_read_pass(path, number), window), number
                for b, batch in enumerate(held):
                    for i, value in enumerate(batch.column(1)):
                        words = plain_words(value.as_py())
                        counts[b][i] = len(words)
                        if hits := list(search.hits(words)):
                            spans[b][i] = merged([*spans[b][i], *((start, end) for start, end, _ in hits)])
                            names[b][i] = sorted(set(names[b][i]).union(*(h[2] for h in hits)))
            for b, batch in enumerate(held):
                places = [[{"start": start, "end": end} for start, end in row] for row in spans[b]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts[b], pa.int64()), pa.array(places, spans_type), pa.array(names[b], pa.list_(pa.string()))],
                    ["id", "text", "n_words", "spans", "items"],
                )

    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(in_clean_worker(run), shape)
    return found.select(F.col("id").alias(id), F.col("text").alias(text), "n_words", "spans", "items")
