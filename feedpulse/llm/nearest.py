"""Exact best inner products with a table of distances to pivots.

The distance between two vectors is at least the difference of their distances to any third
one, the pivot. With the distances to many pivots known beforehand, the largest of these
differences bounds a query's distance to a whole run of candidates, and so the score that
any of them can reach. Runs are visited in the order of their bounds, until no unvisited run
can reach the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.vector_search import LEAST, MOST, WANTED, Search, best_scores, by_length, leading, products, unpacked, whole_vectors
from feedpulse.session import new_work_dir, stored

#: Pivots per vector length, and vectors that they are chosen from.
PIVOTS, SAMPLE = 32, 2000
#: Candidates per run that shares its bounds, and queries that visit runs together.
RUN, TOGETHER = 256, 64


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """The origin and up to ``n`` - 1 of the vectors, each the farthest from all chosen before."""
    pivots = [np.zeros(vectors.shape[1])]
    gap = np.square(vectors).sum(axis=1)
    while len(pivots) < n and gap.max(initial=0) > 0:
        pivots.append(vectors[gap.argmax()])
        gap = np.minimum(gap, np.square(vectors - pivots[-1]).sum(axis=1))
    return np.stack(pivots)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.square(vectors).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def pivot_search(pivots: dict[int, np.ndarray]) -> Search:
    """A search that never compares a query with its own id and takes no notice of labels."""

    def prepare(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        # without pivots for a rare length, the origin alone still bounds the scores
        chosen = pivots.get(vectors.shape[1], np.zeros((1, vectors.shape[1])))
        table = distances(vectors, chosen)
        order = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
        starts = np.arange(0, len(ids), RUN)
        near, far = (bound.reduceat(table[order], starts) for bound in (np.minimum, np.maximum))

        def find(wanted: pa.Table, queries: np.ndarray, k: int):
            own, floor = wanted["query"].to_numpy(), wanted["low"].to_numpy().copy()
            here, gap = distances(queries, chosen), np.zeros((len(queries), len(starts)))
            for p in range(len(chosen)):
                np.maximum(gap, np.maximum(near[:, p] - here[:, p, None], here[:, p, None] - far[:, p]), out=gap)
            size = here[:, :1] ** 2 + far[:, 0] ** 2
            reach = (size - gap**2) / 2 + 1 + 1e-9 * size
            out = [np.zeros((3, 0), np.int64)]
            for at in np.array_split(np.argsort(here.argmin(axis=1), kind="stable"), len(queries) // TOGETHER + 1):
                best = np.zeros((3, 0), np.int64)
                for run in np.argsort(-reach[at].max(axis=0, initial=0), kind="stable"):
                    rows = at[~(reach[at, run] < floor[at])]
                    if not len(rows):
                        continue
                    members = order[starts[run] : starts[run] + RUN]
                    scores = products(queries[rows], vectors[members])
                    i, j = np.nonzero((scores >= floor[rows, None]) & (ids[members] != own[rows, None]))
                    if len(i):
                        best = np.concatenate([best, np.stack([rows[i], members[j], scores[i, j]])], axis=1)
                        best = best[:, leading(best[0], ids[best[1]], best[2], k)]
                        # a row with k results only wants scores as high as its last one
                        full, n = np.unique(best[0], return_counts=True)
                        least = best[2][np.cumsum(n) - 1]
                        floor[full[n == k]] = np.maximum(floor[full[n == k]], least[n == k])
                out.append(best)
            return tuple(np.concatenate(out, axis=1))

        return find

    return prepare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query the ``k`` other vectors of highest inner product: query_id, rank, vec_id, score.

    Components x count as floor(``scale`` * x). Both tables have the columns ``id`` and
    ``vector``; a query is never compared with rows of its own id. Ties go to the smaller id.
    Vectors that are null or hold null or non-finite components take no part, and only
    vectors of one length are compared. All candidates are searched; pivots are chosen from a
    bounded sample and only decide how much work can be skipped.
    """
    folder = new_work_dir(vectors.sparkSession, "nearest")
    rows = stored(whole_vectors(vectors, scale, id, vector), folder)
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    pivots = {n: far_apart(unpacked(part["vector"]), PIVOTS) for n, part in by_length(sample)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, rows in by_length(pa.Table.from_batches([batch])):
                cells = distances(unpacked(rows["vector"]), pivots[n]).argmin(axis=1) if n in pivots else np.zeros(len(rows))
                yield from rows.append_column("cell", pa.array(cells.astype(np.int32))).to_batches()

    # neighbours share a task, so that its runs are tight; ids spread a crowded cell over several tasks
    placed = rows.mapInArrow(place, "id bigint, label bigint, vector binary, cell int").repartitionByRange("cell", "id").drop("cell")
    limits = [F.lit(0).cast("bigint").alias("label"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")]
    wanted = whole_vectors(queries, scale, id, vector).dropDuplicates(["id"]).select(F.col("id").alias("query"), *limits, "vector")
    found = best_scores(wanted, stored(placed, folder), pivot_search(pivots), k)
    return found.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
