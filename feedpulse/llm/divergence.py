"""How the word use of a collection's groups differs, from a quadtree over their term counts.

Most groups use only a part of the vocabulary, so the matrix of groups and terms is mostly
zeros. It is cut into tiles of terms. In a tile, each quadrant knows whether it is all zero,
each quadrant of four such quadrants too, and so on. Two groups are compared by walking down
both of their rows at once: where both quadrants are zero, the difference is the same for
each term and follows from the width alone; only quadrants with counts are opened.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.text import PLAIN_TABLE
from feedpulse.session import new_work_dir, stored

#: Groups and terms per side of the smallest quadrant, and counts per tile of terms.
LEAF, TILE_CELLS = 16, 200_000
#: Distinct terms that a task counts before it passes its counts on.
HELD_TERMS = 300_000

#: For bytes.translate: lower-case, and anything but letters and bytes from 0x80 up becomes a space.
LETTERS = bytes(32 if 48 <= b < 58 else to for b, to in enumerate(PLAIN_TABLE))
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents per (lang, source, term), in parts; a null term stands for the group itself."""

    def flush(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, of) in held.items():
            terms = [None, *n]
            columns = [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string())]
            counts = [pa.array([0, *x], pa.int64()) for x in (n.values(), map(of.__getitem__, n))]
            yield pa.RecordBatch.from_arrays([*columns, *counts], ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in range(3)), strict=True):
                n, of = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                words = text.as_py().encode().translate(LETTERS).split()
                n.update(words)
                of.update(set(words))
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from flush(held)
                held = {}
        yield from flush(held)

    return docs.mapInArrow(run, COUNTS)


class TermTree:
    """Shares of groups (rows) and terms (columns) with a pyramid of quadrants that hold any count.

    ``zero`` is each group's share of a term that it never uses.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, zero: np.ndarray):
        # terms are ordered by the groups that use them, so that zeros lie together
        n = int(columns.max(initial=-1)) + 1
        users = np.zeros((len(zero), n), bool)
        users[rows, columns] = True
        place = np.empty(n, np.int64)
        place[np.lexsort(users[::-1])] = np.arange(n)
        self.zero, self.width = zero, n
        self.shares = np.repeat(zero[:, None], n, axis=1)
        self.shares[rows, place[columns]] = shares
        self.levels = [np.zeros((-(-len(zero) // LEAF), -(-n // LEAF)), bool)]
        self.levels[0][rows // LEAF, place[columns] // LEAF] = True
        while max(self.levels[-1].shape) > 1:
            below = self.levels[-1]
            below = np.pad(below, [(0, size % 2) for size in below.shape])
            self.levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    def differences(self) -> np.ndarray:
        """Per pair of groups, the sum of the absolute differences of their shares."""
        total = np.zeros((len(self.zero),) * 2, np.int64)
        if self.width:
            self._walk(len(self.levels) - 1, 0, 0, 0, total)
        return np.maximum(total, total.T)

    def _walk(self, level: int, a: int, b: int, column: int, total: np.ndarray) -> None:
        """Add what the quadrants of the rows ``a`` and ``b`` (a <= b) differ by."""
        grid = self.levels[level]
        if b >= grid.shape[0] or column >= grid.shape[1]:
            return
        side = LEAF << level
        left, right = (slice(x * side, (x + 1) * side) for x in (a, b))
        if not (grid[a, column] or grid[b, column]):
            width = min(side, self.width - column * side)
            total[left, right] += width * np.abs(self.zero[left, None] - self.zero[right])
        elif level == 0:
            terms = slice(column * side, (column + 1) * side)
            total[left, right] += np.abs(self.shares[left, None, terms] - self.shares[None, right, terms]).sum(axis=2)
        else:
            for down in (2 * column, 2 * column + 1):
                for i in (2 * a, 2 * a + 1):
                    for j in (2 * b, 2 * b + 1):
                        if i <= j:
                            self._walk(level - 1, i, j, down, total)


def _compare_tile(table: pa.Table) -> pa.Table:
    """Differences of all pairs of groups over one tile; rows without a term list the groups."""
    listed = table.filter(table["term"].is_null())
    names = listed["source"].to_pylist()
    row = {name: i for i, name in enumerate(names)}
    cells = table.filter(table["term"].is_valid())
    _, columns = np.unique(cells["term"].to_numpy(), return_inverse=True)
    rows = np.array([row[s] for s in cells["source"].to_pylist()], np.int64)
    total = TermTree(rows, columns, cells["share"].to_numpy(), listed["share"].to_numpy()).differences()
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    at = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(i), pa.string()), "source": at.take(pa.array(i)), "item": at.take(pa.array(j)), "value": total[i, j]})


def source_divergence(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, unit: int = 1_000_000_000, top: int = 50, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """How each source of a language differs from the other sources, and which terms it overuses.

    Terms are runs of letters and non-ASCII characters, without regard to the case of A-Z. A
    language keeps the terms found in at least ``min_docs`` of its documents. A term's share
    is 1 + floor(``unit`` * (count + ``smoothing``) / (all counts + ``smoothing`` * kept terms)),
    in whole numbers. Part ``pair`` has, for each source, every other source of the language
    with the sum of the differences of all shares (0 without kept terms); part ``term`` has its
    ``top`` terms by how far its share exceeds the language's. Rows are ranked by value, ties by
    name. Null texts, languages and sources count as empty ones.
    """
    folder = new_work_dir(docs.sparkSession, "divergence")
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")) for c in (lang, source, text)))
    # tasks have counted already, so their parts go to one place without another partial count
    counted = _count_terms(rows).repartition("lang", "source", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = counted.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
    kept = stored(everywhere.where(F.col("term").isNull() | (F.col("docs") >= min_docs)), folder)

    terms = kept.where("term is not null")
    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    vocabulary = whole.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("total_lang"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    groups = kept.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    tiles = F.floor(F.sum("cells").over(Window.partitionBy("lang")) / TILE_CELLS) + 1
    groups = stored(groups.fillna(0).withColumn("tiles", tiles), folder)

    def share(n: str, total: str) -> F.Column:
        wide = lambda c: f"cast({c} as decimal(38, 0))"
        return F.expr(f"if(v = 0, 0, 1 + ({wide(unit)} * ({n} + {smoothing})) div ({wide(total)} + {smoothing} * v))").cast("bigint")

    cells = terms.select("lang", "source", "term", "n").join(groups, ["lang", "source"]).withColumn("share", share("n", "total"))
    dealt = cells.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "tiles").alias("tile"))
    in_all = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), share("0", "total").alias("share"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"))
    parts = dealt.union(in_all).groupBy("lang", "tile").applyInArrow(_compare_tile, "lang string, source string, item string, value bigint")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = whole.join(vocabulary, "lang").select("lang", "term", share("n", "total_lang").alias("usual"))
    more = cells.join(usual, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    rank = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.withColumn("rank", F.row_number().over(rank)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
        for name, part in (("pair", pairs), ("term", more.where("value > 0")))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))
