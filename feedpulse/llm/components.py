"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import new_work_dir, stored


class Roots(dict):
    """Union-find over hashable nodes; the root of a set is its smallest node."""

    def find(self, node: int) -> int:
        root = node
        while (up := self.get(root, root)) != root:
            root = up
        while node != root:
            self[node], node = root, self[node]
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self[a] = self[b] = min(a, b)


def contract(edges: DataFrame) -> DataFrame:
    """Replace the edges within each partition by one edge per node to its smallest known node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = Roots()
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                roots.join(a, b)
        pairs = [(node, root) for node in list(roots) if (root := roots.find(node)) != node]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return edges.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), long ids; a component is named by its smallest node.

    Edges within a partition are contracted first. Then each round links all neighbours of
    a node to the smallest one, larger neighbours and smaller ones in turn, until every
    component is a star. Only minima are grouped, so a node of any degree is fine.
    """
    folder = new_work_dir(edges.sparkSession, "components")
    links, before = stored(contract(edges), folder), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = stored(small.union(least).distinct(), folder)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
