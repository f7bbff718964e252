"""Reversible removal of lines that many documents repeat.

A :class:`LineStore` keeps, in a folder, exact reference tables with one row per (line key,
document). Inserting documents adds rows, deleting documents adds their withdrawal, so a
deletion undoes an insertion exactly. From these tables come the repeated keys with the
number of documents that hold them. A cuckoo filter per shard of the key space knows the
repeated keys and is updated in place as keys cross the limit either way; it sorts out most
lines of a batch of documents before the rest are looked up in the exact table.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 4
BLANKS = b" \t\n\v\f\r"


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints, with insertion and deletion.

    Each fingerprint may lie in either of two buckets. Membership has no false negatives;
    about one absent key in 4,000 is taken for present.
    """

    def __init__(self, capacity: int):
        self.buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.slots = np.zeros((self.buckets, SLOTS), np.uint16)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        capacity = len(keys)
        while not (made := cls(capacity)).insert(keys):
            capacity *= 2
        return made

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(self.buckets - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (self.buckets - 1))

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if some found no place (the filter is then unusable)."""
        prints, bucket, _ = self._places(keys)
        for turn in range(500):
            if not len(prints):
                return True
            # of several fingerprints that want one bucket, one moves in per turn
            _, now = np.unique(bucket, return_index=True)
            rows = self.slots[bucket[now]]
            free = rows == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            pushed = rows[np.arange(len(now)), slot]
            self.slots[bucket[now], slot] = prints[now]
            out = pushed > 0
            left = np.ones(len(prints), bool)
            left[now] = False
            moved = self._other(bucket[now][out], pushed[out])
            # the rest try their other bucket next
            bucket = np.concatenate([self._other(bucket[left], prints[left]), moved])
            prints = np.concatenate([prints[left], pushed[out]])
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return (self.slots[first] == prints[:, None]).any(axis=1) | (self.slots[second] == prints[:, None]).any(axis=1)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted."""
        for fingerprint, *places in zip(*self._places(keys), strict=True):
            for bucket in places:
                hit = np.flatnonzero(self.slots[bucket] == fingerprint)
                if len(hit):
                    self.slots[bucket, hit[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """128-bit key of a line without outer blanks and ASCII case; None for short lines."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return struct.unpack("<qq", hashlib.md5(line).digest())


class LineStore:
    """Line references of a growing and shrinking set of documents.

    ``path`` is a folder that all executors share. A line counts as repeated when at least
    ``min_docs`` documents hold it and its key has at least ``min_chars`` characters.
    """

    def __init__(self, spark: SparkSession, path: str, min_chars: int = 40, min_docs: int = 5, shards: int = 16):
        self.spark, self.path = spark, path
        self.min_chars, self.min_docs, self.shards = min_chars, min_docs, shards
        self._repeated: DataFrame | None = None
        self._filters: str | None = None

    def _lines(self, docs: DataFrame, id: str, text: str) -> DataFrame:
        min_chars = self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, rows = [], []
                for row, value in enumerate(batch.column(1)):
                    held = {line_key(line, min_chars) for line in (value.as_py() or "").encode().split(b"\n")} - {None}
                    keys += held
                    rows += [row] * len(held)
                pairs = np.array(keys, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc", "hi", "lo"])

        rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text"))
        return rows.mapInArrow(run, "doc bigint, hi bigint, lo bigint")

    def insert(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> None:
        """Add the lines of documents. Rows without an id are left out; each id comes once."""
        self._lines(docs, id, text).withColumn("change", F.lit(1)).write.parquet(f"{self.path}/refs/layer={uuid.uuid4().hex}")
        self._refresh()

    def delete(self, ids: DataFrame, id: str = "doc_id") -> None:
        """Withdraw all lines of documents by id; ids that are not in the store do nothing."""
        gone = self._live().join(ids.select(F.col(id).cast("bigint").alias("doc")).distinct(), "doc")
        gone.select("doc", "hi", "lo", F.lit(-1).alias("change")).write.parquet(f"{self.path}/refs/layer={uuid.uuid4().hex}")
        self._refresh()

    def _live(self) -> DataFrame:
        refs = self.spark.read.parquet(f"{self.path}/refs").select("doc", "hi", "lo", "change")
        if refs.where("change < 0").isEmpty():
            return refs.drop("change")
        return refs.groupBy("doc", "hi", "lo").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def _refresh(self) -> None:
        """Count the references anew and bring the filters of changed shards up to date."""
        counted = self._live().groupBy("hi", "lo").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))
        at = f"{self.path}/repeated/{uuid.uuid4().hex}"
        counted.where(F.col("n_docs") >= self.min_docs).withColumn("shard", self._shard()).write.parquet(at)
        before, self._repeated = self._repeated, self.spark.read.parquet(at)
        rows = self._repeated.select("shard", "hi", "lo", F.lit(1).alias("now"), F.lit(0).alias("before"))
        if before is not None:
            rows = rows.union(before.select("shard", "hi", "lo", F.lit(0), F.lit(1)))
            rows = rows.groupBy("shard", "hi", "lo").agg(F.max("now").alias("now"), F.max("before").alias("before"))
        old = self._filters

        def update(rows: pd.DataFrame) -> pd.DataFrame:
            shard, keys = int(rows["shard"].iloc[0]), rows["hi"].to_numpy()
            now, was = rows["now"].to_numpy() > 0, rows["before"].to_numpy() > 0
            held = load_filter(old, shard) if was.any() else CuckooFilter(len(keys))
            held.delete(keys[was & ~now])
            if not held.insert(keys[now & ~was]):
                held = CuckooFilter.of(keys[now])
            return pd.DataFrame({"shard": [shard], "slots": [held.slots.tobytes()]})

        self._filters = f"{at}-filters"
        rows.groupBy("shard").applyInPandas(update, "shard int, slots binary").write.partitionBy("shard").parquet(self._filters)

    def _shard(self) -> F.Column:
        return F.pmod(F.col("lo"), F.lit(self.shards)).cast("int")

    def _repeated_lines(self, lines: DataFrame) -> DataFrame:
        """Of (doc, hi, lo) rows, those with a repeated key, with the last document holding it."""
        filters, shards = self._filters, self.shards

        def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded: dict[int, CuckooFilter] = {}
            for batch in batches:
                hi, shard = batch.column(1).to_numpy(), batch.column(2).to_numpy() % shards
                keep = np.zeros(len(hi), bool)
                for one in np.unique(shard).tolist():
                    if one not in loaded:
                        loaded[one] = load_filter(filters, one)
                    at = np.flatnonzero(shard == one)
                    keep[at] = loaded[one].contains(hi[at])
                yield batch.filter(pa.array(keep))

        # a shard's lines go to several tasks, so that a very common line doesn't fill one
        dealt = lines.repartition(self._shard(), F.pmod("doc", F.lit(8)))
        return dealt.mapInArrow(known, "doc bigint, hi bigint, lo bigint").join(self._repeated.select("hi", "lo", "last_doc"), ["hi", "lo"])

    def clean(self, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
        """All rows of ``docs`` with n_lines (before), n_dropped and the text without repeated lines.

        Every repeated line goes from every document but the last one (by id) that holds it.
        Null texts count as one empty line; rows without an id keep all lines.
        """
        dropped = self._repeated_lines(self._lines(docs, id, text)).where("doc < last_doc")
        keys = dropped.groupBy("doc").agg(F.collect_list(F.struct("hi", "lo")).alias("keys"))
        kind, min_chars = docs.schema[id].dataType.simpleString(), self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
                texts, counts = [], []
                for value, keys in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                    lines = (value or "").encode().split(b"\n")
                    kept = lines
                    if keys.is_valid:
                        gone = {(k["hi"], k["lo"]) for k in keys.as_py()}
                        kept = [line for line in lines if line_key(line, min_chars) not in gone]
                    texts.append(b"\n".join(kept).decode())
                    counts.append((len(lines), len(lines) - len(kept)))
                n = np.array(counts, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n[:, 0]), pa.array(n[:, 1]), pa.array(texts, pa.string())], [id, "n_lines", "n_dropped", text])

        rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(keys, F.col("id") == F.col("doc"), "left")
        return rows.select("id", "text", "keys").mapInArrow(run, f"`{id}` {kind}, n_lines bigint, n_dropped bigint, `{text}` string")


def load_filter(folder: str, shard: int) -> CuckooFilter:
    """The stored filter of a shard; an empty one if no key of the shard is repeated."""
    store, path = fs.FileSystem.from_uri(folder)
    made = CuckooFilter(0)
    if store.get_file_info(at := f"{path}/shard={shard}").type != fs.FileType.NotFound:
        slots = pq.read_table(at, filesystem=store, partitioning=None)["slots"][0].as_py()
        made.slots = np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy()
        made.buckets = len(made.slots)
    return made
