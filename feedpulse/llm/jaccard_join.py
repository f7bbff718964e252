"""Link documents whose sets of word shingles are similar (grouped prefix join).

All shingles have one global order: those that repeat across documents come last, the rest
stand in the order of their hashes. Similar sets must share shingles in their prefixes, the
first quarter or so of each set. Documents of equal size and prefix form a group that
enters the search once.

Candidates are found in two steps. First every group is compared only with one pivot per
shingle, which joins most of a large family of near copies at a cost proportional to its
size. Then all remaining candidates between different components are compared, within groups
too, so no link that matters to a component is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.text import SPACED_WORD, in_clean_worker, mix, text_slices, word_hashes
from feedpulse.session import new_work_dir, stored

#: Repeated shingles known to every task (8 MB). They only order the search: with a shorter
#: or longer list the result is the same.
ORDERED_LAST = 1_000_000
#: Groups per part of a shingle's list in the first step.
PART = 20_000
#: Ids that may be broadcast (16 MB); beyond this, texts are found by a shuffle join.
BROADCAST_IDS = 1_000_000
#: How much longer prefixes are than completeness needs, in percent of the set: then a pair
#: must share several prefix shingles, not just one.
LONGER = 5
#: 64-bit words of a set's parity sketch. Bits that differ between two sketches show that at
#: least as many shingles are in one set only.
SKETCH = [f"s{i}" for i in range(16)]


def shingle_sets(batch: pa.RecordBatch, size: int, text: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text; a shorter text is one shingle."""
    for first, end, data, offsets in text_slices(batch, text):
        words, at = word_hashes(data, offsets, SPACED_WORD)
        grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(grams)]
        grams = mix(grams)
        for row in range(first, end):
            a, b = int(at[row - first]), int(at[row - first + 1])
            if b - a >= size:
                yield row, np.unique(grams[a : b - size + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short ^ word]))[0]
                yield row, np.array([short], np.uint64)
            else:
                yield row, np.zeros(0, np.uint64)


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    return np.minimum(n, n * (100 - percent + LONGER) // 100 + 1)


def _repeated_shingles(rows: DataFrame, size: int, percent: int) -> np.ndarray:
    """The shingles that most documents share, as sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = set(), []
        for batch in batches:
            for _, grams in shingle_sets(batch, size):
                if len(grams) and (key := int(mix(grams).sum())) not in seen:
                    seen.add(key)
                    held.append(grams[: 3 * prefix_length(len(grams), percent) // 2])
        found, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
        some = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(found[some].view(np.int64)), pa.array(counts[some])], ["gram", "n"])

    counted = rows.mapInArrow(in_clean_worker(run), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "gram").limit(ORDERED_LAST).toArrow()
    grams, order = top["gram"].to_numpy().view(np.uint64), np.argsort(top["gram"].to_numpy().view(np.uint64))
    return np.stack([grams[order], top["n"].to_numpy()[order].astype(np.uint64)])


def _prefixes(rows: DataFrame, repeated: np.ndarray, size: int, percent: int) -> DataFrame:
    """One row per document (id, n, set, proof, grp, sketch), and per group and task its prefix (grp, n, gram, part).

    ``part`` is 0 where a shingle's list is whole, and counts from 1 where it is split.
    """
    names = ["id", "n", "set", "proof", "grp", "gram", "part", *SKETCH]
    bits = 64 * len(SKETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = repeated
        seen: set[int] = set()
        for batch in batches:
            about = np.zeros((batch.num_rows, 4), np.int64)
            sketches = np.zeros((batch.num_rows, len(SKETCH)), np.int64)
            grams_out, of = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
            for row, grams in shingle_sets(batch, size):
                n = len(grams)
                if not n:
                    continue
                at = np.searchsorted(last, grams)
                common = last[np.minimum(at, len(last) - 1)] == grams if len(last) else np.zeros(n, bool)
                order = np.argsort(common, kind="stable")[: prefix_length(n, percent)]
                prefix = grams[order]
                mixed = mix(grams)
                group = int((mix(prefix ^ np.uint64(n)).sum()).view(np.int64))
                about[row] = n, mixed.sum().view(np.int64), mix(mixed).sum().view(np.int64), group
                odd = np.bincount((mixed % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
                sketches[row] = np.packbits(odd).view(np.int64)
                if group not in seen:
                    seen.add(group)
                    parts = np.where(common[order], counts[np.minimum(at[order], max(0, len(last) - 1))] // np.uint64(PART) + np.uint64(1), 1) if len(last) else np.ones(len(order), np.int64)
                    grams_out.append(prefix)
                    parts = parts.astype(np.int64)
                    of.append(np.column_stack([np.full(len(prefix), n), np.full(len(prefix), group), np.where(parts > 1, group % parts + 1, 0)]))
            columns = [*(pa.array(about[:, i]) for i in range(4)), *[pa.nulls(len(about), pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *(pa.array(sketches[:, i]) for i in range(len(SKETCH)))], names)
            grams, of = np.concatenate(grams_out), np.concatenate(of)
            for i in range(0, len(grams), 1 << 17):
                part, k = of[i : i + (1 << 17)], min(1 << 17, len(grams) - i)
                none = pa.nulls(k, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, pa.array(part[:, 0].copy()), none, none, pa.array(part[:, 1].copy()), pa.array(grams[i : i + k].view(np.int64)), pa.array(part[:, 2].copy()), *[none] * len(SKETCH)],
                    names,
                )

    return rows.mapInArrow(in_clean_worker(run), ", ".join(f"{n} bigint" for n in names))


def verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Of pairs (a, b) of document ids, those whose whole sets reach the similarity."""
    pairs = stored(pairs, folder)
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), folder)
    texts = stored(rows.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "id").dropDuplicates(["id"]), folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, known = np.zeros(batch.num_rows, bool), (None, None)
            a_sets = shingle_sets(batch, size, 2)
            for row, mine in a_sets:
                b = batch.column(1)[row].as_py()
                if known[0] != b:
                    known = b, next(shingle_sets(batch.slice(row, 1), size, 3))[1]
                shared = len(np.intersect1d(mine, known[1], assume_unique=True))
                keep[row] = 100 * shared >= percent * (len(mine) + len(known[1]) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(in_clean_worker(run), "a bigint, b bigint"), folder)


def similar_sizes(n: Column, m: Column, percent: int) -> Column:
    return (100 * n >= percent * m) & (100 * m >= percent * n)


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per document row: n_shingles and component_id, the smallest id that it reaches by links.

    Two documents link when 100 * shared >= ``percent`` * union of their sets of ``size``-word
    shingles. Words end at ASCII white space and ignore ASCII case; a shorter text is one
    shingle; texts without words link with nothing. Ids are whole numbers; rows without an
    id keep a null component, and rows of equal id are taken for copies of one document.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    folder = new_work_dir(spark, "jaccard-join")
    both = stored(_prefixes(rows, _repeated_shingles(rows, size, percent), size, percent), folder)
    documents = both.where("gram is null").select("id", "n", "set", "proof", "grp", *SKETCH)

    # equal sets are one node, named by its smallest document
    sets = stored(documents.where("n > 0").groupBy("n", "set", "proof", "grp", *SKETCH).agg(F.min("id").alias("node")), folder)
    groups = sets.groupBy("grp").agg(F.min("node").alias("head"))
    listed = both.where("gram is not null").select("gram", "part", "grp", "n")
    whole = Window.partitionBy("gram", "part")
    shared = listed.withColumns({"pivot": F.min("grp").over(whole), "other": F.max("grp").over(whole)})
    # a part of a split list may hold one group alone while other parts hold more, so split lists stay whole
    shared = stored(shared.where("pivot < other or part > 0").distinct(), folder)

    heads = shared.where("grp > pivot").groupBy("grp", "pivot", "n").agg(F.count("*").alias("c"))
    heads = heads.where(F.col("c") * 10 >= F.col("n")).join(groups, "grp").join(groups.toDF("pivot", "b"), "pivot")
    inside = sets.join(groups, "grp").where("node > head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    pairs = heads.select(F.col("head").alias("a"), "b").union(inside).distinct()
    links = verified(pairs, rows, size, percent, folder)

    for last in (False, True):
        found = connected_components(links)
        members = sets.join(found, "node", "left").select("grp", "n", "node", F.coalesce("component", "node").alias("component"), *(SKETCH if last else []))
        entries = shared.select("gram", "grp").distinct().join(members, "grp")
        mixed = entries.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_ = entries.join(mixed, "gram")
        if last:
            most = F.floor((F.col("l.n") + F.col("r.n")) * (100 - percent) / (100 + percent))
            apart = sum((F.bit_count(F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))) for s in SKETCH), F.lit(0))
            near = (F.col("l.component") > F.col("r.component")) & similar_sizes(F.col("l.n"), F.col("r.n"), percent) & (apart <= most)
            pairs = open_.alias("l").join(open_.alias("r"), (F.col("l.gram") == F.col("r.gram")) & (F.col("l.grp") != F.col("r.grp")) & near)
            pairs = pairs.groupBy(F.col("l.node").alias("a"), F.col("r.node").alias("b"), F.col("l.n").alias("n"), F.col("r.n").alias("m")).agg(F.count("*").alias("c"))
            least, sizes = F.least("n", "m"), F.col("n") + F.col("m")
            prefix = F.least(least, F.floor(least * (100 - percent + LONGER) / 100) + 1)
            # shingles before the end of the shorter prefix that only one side has differ for certain
            pairs = pairs.where(prefix - F.col("c") <= F.floor(sizes * (100 - percent) / (100 + percent))).select("a", "b")
            # members of one group share their whole prefix, which may stand in no other group's list
            parted = members.groupBy("grp").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            peers = members.join(parted, "grp")
            inside = peers.alias("l").join(peers.alias("r"), (F.col("l.grp") == F.col("r.grp")) & near)
            pairs = pairs.union(inside.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
        else:
            # compare what a component's members are still apart from with the smallest component's first node
            pairs = open_.where("component > low").groupBy(F.col("node").alias("a"), F.col("low").alias("b"), "n").agg(F.count("*").alias("c")).where("c * 10 >= n")
        links = links.union(verified(pairs.select("a", "b").distinct(), rows, size, percent, folder))

    found = connected_components(links)
    names = sets.join(found, "node", "left").select("n", "set", "proof", F.coalesce("component", "node").alias("component_id"))
    named = documents.join(names, ["n", "set", "proof"], "left").groupBy("id", "n").agg(F.min(F.coalesce("component_id", "id")).alias("component_id"))
    return named.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id")
