"""Remove every long byte string that occurs more than once in a collection of texts.

The search is prefix doubling over the suffixes of all texts. A suffix is ranked by its
first bytes, suffixes with a rank of their own drop out, and the rest are ranked again by
the pair (own rank, rank at the offset reached so far), until the compared length is the
wanted one. Ranks are 64-bit fingerprints, which every task computes alike, so a round
needs no numbering of all suffixes.

Two rounds suffice: half the length, then the whole. In the first one only some positions
stand for all: of the half-length strings inside a window of the full length, the one with
the smallest fingerprint, which is at the same place in every copy of the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import Fingerprints, mix, text_slices
from feedpulse.session import new_work_dir, stored

#: Repeated first-round ranks that may be sent to every task (32 MB). Beyond this, the
#: second round takes all positions instead; the result is the same.
SENT_RANKS = 4_000_000
#: Places per group of the second round, and per rank: more frequent ones are compared row by row.
GROUP_PLACES, FREQUENT = 8_000, 20_000


def representatives(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(rank, first window, last window) of the positions that stand for all windows.

    A window is a string of ``length`` bytes within one row, named by its start.
    """
    half = length // 2
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
    at = np.arange(len(data) - half + 1, dtype=np.int32)
    ranks = Fingerprints(data).of(at, at + half)
    # smallest rank among the starts s .. s + length - half, the leftmost of equal ones
    least, place, covered, wanted = (ranks >> np.uint64(32)).astype(np.uint32), at.astype(np.int32), 1, length - half + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        covered += step
    place = place[:n]
    inside = np.zeros(n + 1, np.int8)
    starts, ends = offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)
    some = ends > starts
    inside[starts[some]] = 1
    valid = np.zeros(n, bool)
    for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True):
        valid[a:b] = True
    new = valid.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~valid[:-1] | (inside[1:n] > 0)
    last = valid.copy()
    last[:-1] &= new[1:] | ~valid[1:]
    first = np.flatnonzero(new)
    return ranks[place[first]], first, np.flatnonzero(last)


def window_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Second-round rank of windows, from the pair of ranks at the start and half-way."""
    prints, half = Fingerprints(data), length // 2
    return mix(prints.of(starts, starts + half) * np.uint64(0x9E3779B97F4A7C15) + prints.of(starts + half, starts + length))


def _new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Texts of a task, each distinct one once: (bytes, offsets, their MD5 digests)."""
    seen: set[bytes] = set()
    for batch in batches:
        for _, _, data, offsets in text_slices(batch, 0):
            keep, keys = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                key = hashlib.md5(data[a:b]).digest()
                if key not in seen:
                    seen.add(key)
                    keep.append(data[a:b])
                    keys.append(key)
            if keep:
                yield np.concatenate(keep), np.cumsum([0, *map(len, keep)]), keys


def _runs(repeated: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags that don't cross places: (place, first window, last window)."""
    place = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    edge = np.ones(len(place) + 1, bool)
    edge[1:-1] = place[1:] != place[:-1]
    a = repeated & (edge[:-1] | ~np.append(False, repeated[:-1]))
    b = repeated & (edge[1:] | ~np.append(repeated[1:], False))
    return place[a], at[a], at[b]


def repeated_spans(texts: DataFrame, length: int, frequent: int = FREQUENT) -> DataFrame:
    """(key, start, end) of strings in distinct texts that also start elsewhere; key is the text's MD5 digest.

    Spans of one text may overlap. ``texts`` has one string column.
    """
    folder = new_work_dir(texts.sparkSession, "repeated-spans")

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, _ in _new_texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(representatives(data, offsets, length)[0].view(np.int64))], ["rank"])

    counted = texts.mapInArrow(first_round, "rank bigint").groupBy("rank").agg(F.count("*").alias("n"))
    repeated = stored(counted.where("n > 1"), folder)
    places = repeated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    sent = np.sort(repeated.select("rank").toArrow()["rank"].to_numpy()) if places[0] <= SENT_RANKS else None

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, keys in _new_texts(batches):
            ranks, first, last = representatives(data, offsets, length)
            ranks = ranks.view(np.int64)
            if sent is not None:
                at = np.minimum(np.searchsorted(sent, ranks), max(0, len(sent) - 1))
                keep = sent[at] == ranks if len(sent) else np.zeros(len(ranks), bool)
                ranks, first, last = ranks[keep], first[keep], last[keep]
            row = np.searchsorted(offsets, first, side="right") - 1
            raw = data.tobytes()
            around = [raw[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranks), pa.array([keys[r] for r in row.tolist()], pa.binary()), pa.array(first - offsets[row]), pa.array(around, pa.binary())],
                ["rank", "key", "first", "around"],
            )

    found = texts.mapInArrow(second_round, "rank bigint, key binary, first bigint, around binary")
    often = stored(repeated.where(F.col("n") > frequent).select("rank"), folder)
    groups = max(1, places[1] // GROUP_PLACES)
    spans = "key binary, start bigint, end bigint"

    def windows(around: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(windows per place, ranks of all windows)."""
        pieces = around.to_pylist()
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = sizes - length + 1
        starts = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return counts, window_ranks(np.frombuffer(b"".join(pieces), np.uint8), starts, length)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        # several tasks may have met the same text
        codes = table["key"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        _, once = np.unique(codes * (1 << 40) + table["first"].to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        counts, ranks = windows(table["around"])
        order = np.argsort(ranks)
        same = ranks[order][1:] == ranks[order][:-1]
        met = np.zeros(len(ranks), bool)
        met[order[1:][same]] = met[order[:-1][same]] = True
        place, start, end = _runs(met, table["first"].to_numpy(), counts)
        return pa.table({"key": table["key"].take(pa.array(place)), "start": start, "end": end + length})

    if often.isEmpty():
        rare, common = found, None
    else:
        found = stored(found, folder)
        rare, common = found.join(often, "rank", "left_anti"), found.join(often, "rank")
    result = rare.select("key", "first", "around", F.pmod("rank", F.lit(groups)).alias("group")).groupBy("group").applyInArrow(compare, spans)
    if common is None:
        return result

    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ranks = windows(batch.column(2))
            place = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts) + batch.column(1).to_numpy()[place]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(place)), pa.array(at), pa.array(ranks.view(np.int64))], ["key", "start", "rank"])

    # where the whole surroundings repeat, all their windows do; one example stands for them
    common = common.dropDuplicates(["key", "first"]).withColumn("same", F.md5("around"))
    whole = common.groupBy("rank", "same").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("example"))
    common = stored(common.join(whole, ["rank", "same"]).select("key", "first", "around", "n", (F.col("example") == F.struct("key", "first")).alias("example")), folder)
    result = result.union(common.where("n > 1").select("key", F.col("first").alias("start"), (F.col("first") + F.octet_length("around")).alias("end")))
    common = common.where("example")
    each = stored(common.select("key", "first", "around").mapInArrow(one_by_one, "key binary, start bigint, rank bigint").distinct(), folder)
    again = each.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return result.union(each.join(again, "rank").select("key", "start", (F.col("start") + length).alias("end")))


def remove_repeated_strings(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Per document row: n_bytes, the removed byte spans, and the remaining bytes.

    A byte goes if any string of ``length`` bytes that covers it also starts elsewhere, in
    the same or another document; overlapping repeats count. Texts are UTF-8 bytes (null:
    empty), and strings are judged on the input. Rows that repeat, with or without an id,
    are copies of each other.
    """
    folder = new_work_dir(docs.sparkSession, "repeated-strings")
    kind = docs.schema[id].dataType.simpleString()
    key, filled = F.unhex(F.md5("text")), F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), filled.alias("text"))
    about = stored(rows.select("id", key.alias("key"), F.octet_length("text").alias("n")), folder)
    spans = repeated_spans(rows.select("text"), length, frequent)
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    copied = about.where(F.col("n") >= length).groupBy("key").agg(F.count("*").alias("copies"), F.max("n").cast("bigint").alias("n")).where("copies > 1")
    gone = stored(spans.join(copied, "key", "full").select("key", F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n").alias("end")))).otherwise(F.col("spans")).alias("spans")), folder)
    # by id, so that many copies of one text don't meet in one task
    cut = about.select("id", "key").distinct().join(gone, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500)):
            sizes, removed, kept = [], [], []
            for value, cuts in zip(batch.column(1), batch.column(2), strict=True):
                data = value.as_py().encode()
                spans, rest, at = [], [], 0
                for cut in sorted(((c["start"], c["end"]) for c in cuts.as_py() or []), key=lambda c: c[0]):
                    if spans and cut[0] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], cut[1])
                    else:
                        spans.append({"start": cut[0], "end": cut[1]})
                for span in spans:
                    rest.append(data[at : span["start"]])
                    at = span["end"]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join([*rest, data[at:]]))
            pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pairs), pa.array(kept, pa.binary())], [id, "n_bytes", "removed", "kept"])

    left, right = rows.withColumn("key", key).alias("l"), cut.alias("r")
    both = left.join(right, F.col("l.id").eqNullSafe(F.col("r.id")) & (F.col("l.key") == F.col("r.key")), "left")
    shape = f"`{id}` {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    return both.select("l.id", "text", "spans").mapInArrow(run, shape)
