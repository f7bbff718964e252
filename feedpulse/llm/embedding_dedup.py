"""Link near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are turned into the principal axes of all vectors of their length. Two unit vectors of a high
cosine are close on every axis, so on the first axis only neighbouring ranges can hold
partners. Ranges are split into tiles of bounded size and each pair of tiles is one small
task. There, products of the leading dimensions are summed first; the rest of a product is
at most the product of the suffix norms, and pairs that cannot reach the threshold drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.session import new_work_dir, stored

#: Distinct vectors per tile, rows compared at once, and dimensions added per step.
TILE, ROWS, STEP = 4000, 500, 16
#: Allowance for rounding in the bounds; the final cosine is computed without it.
SLACK = 1e-9


def by_length(vectors: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """(dimensions, rows) for each length among the vectors."""
    dims = np.array([len(v) // 8 for v in vectors], np.int64)
    for n in np.unique(dims):
        yield int(n), np.flatnonzero(dims == n)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per number of dimensions, columns that are the principal axes of the unit vectors, strongest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            held = batch.column(0).to_pylist()
            for n, at in by_length(held):
                x = unit([held[i] for i in at])
                totals[n] = totals.get(n, 0) + x.T @ x
        for n, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n * n, n)), pa.array(np.arange(n * n)), pa.array(total.ravel())], ["dims", "at", "value"])

    sums = vectors.select("vector").mapInArrow(run, "dims bigint, at bigint, value double").groupBy("dims", "at").agg(F.sum("value").alias("value")).toArrow()
    dims, places, values = (sums[c].to_numpy() for c in ("dims", "at", "value"))
    axes = {}
    for n in np.unique(dims).tolist():
        matrix = np.zeros(n * n)
        matrix[places[dims == n]] = values[dims == n]
        axes[n] = np.linalg.eigh(matrix.reshape(n, n))[1][:, ::-1].copy()
    return axes


def unit(vectors: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors) whose cosine reaches the threshold."""
    p, q = a @ axes, b @ axes
    dot = p[:, :STEP] @ q[:, :STEP].T
    rest_p, rest_q = (np.sqrt(np.maximum(0, 1 - np.cumsum(x * x, axis=1))) for x in (p, q))
    i, j = np.nonzero(dot + np.outer(rest_p[:, min(STEP, p.shape[1]) - 1], rest_q[:, min(STEP, p.shape[1]) - 1]) >= threshold - SLACK)
    dot = dot[i, j]
    for at in range(STEP, p.shape[1], STEP):
        dot = dot + np.einsum("ij,ij->i", p[i, at : at + STEP], q[j, at : at + STEP])
        end = min(at + STEP, p.shape[1]) - 1
        alive = dot + rest_p[i, end] * rest_q[j, end] >= threshold - SLACK
        i, j, dot = i[alive], j[alive], dot[alive]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _links(ids: np.ndarray, x: np.ndarray, first: np.ndarray, copies: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links per row between the first tile and the rest (or within one tile), and edges that connect all linked rows."""
    links, edges = np.zeros(len(ids), np.int64), [np.zeros((0, 2), np.int64)]
    left = np.flatnonzero(first)
    right = np.flatnonzero(~first) if not first.all() else left
    for at in range(0, len(left), ROWS):
        rows = left[at : at + ROWS]
        i, j = similar(x[rows], x[right], axes, threshold)
        i, j = rows[i], right[j]
        i, j = i[i != j], j[i != j]
        np.add.at(links, i, copies[j])
        if right is not left:
            np.add.at(links, j, copies[i])
        root, linked = ids.copy(), np.unique(np.concatenate([i, j]))
        while len(i):
            least = np.minimum(root[i], root[j])
            if (least == root[i]).all() and (least == root[j]).all():
                break
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        edges.append(np.column_stack([ids[linked], root[linked]]))
    return links, np.concatenate(edges)


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: n_links, component_id and kept (it names its component).

    Vectors link when their labels and lengths are equal and their cosine, in double
    precision, is at least ``threshold``. Null labels, and vectors that are null, zero or
    hold null or non-finite components, link with nothing. Equal vectors are compared once. ``component_id`` is the smallest id reachable by links.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "embedding-dedup")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for value in batch.column(2).to_pylist():
                x = np.array([np.nan if v is None else v for v in value or []], np.float64)
                norm = float(np.linalg.norm(x)) if len(x) else 0.0
                packed.append(x.tobytes() if np.isfinite(norm) and norm > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["id", "label", "vector"])

    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.mapInArrow(read, "id bigint, label string, vector binary")
    # only vectors of one length can be compared, so the length is part of the label
    rows = stored(rows.withColumn("label", F.concat(F.length("vector").cast("string"), F.lit(" "), "label")), folder)
    usable = rows.where("id is not null and label is not null and vector is not null")
    classes = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), folder)
    axes = principal_axes(classes)
    width = float(np.sqrt(2 - 2 * threshold)) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, lead = batch.column(1).to_pylist(), np.zeros(batch.num_rows)
            for n, at in by_length(held):
                lead[at] = unit([held[i] for i in at]) @ axes[n][:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.floor(lead / width).astype(np.int64))], ["label", "vector", "node", "copies", "range"])

    ranged = stored(classes.select("label", "vector", "node", "copies").mapInArrow(place, "label string, vector binary, node bigint, copies bigint, range bigint"), folder)
    tiles = ranged.groupBy("label", "range").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiled = ranged.join(tiles, ["label", "range"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    # each tile meets itself, the later tiles of its range and all tiles of the next range
    after = tiles.select("label", (F.col("range") - 1).alias("range"), F.col("tiles").alias("next"))
    before = tiles.select("label", (F.col("range") + 1).alias("range"), F.col("tiles").alias("last"))
    tiled = tiled.join(after, ["label", "range"], "left").join(before, ["label", "range"], "left")

    def meets(n: F.Column, pair) -> F.Column:
        return F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("bigint"), n - 1), pair)).otherwise(F.array())

    def task(range_a, a, range_b, b) -> F.Column:
        return F.struct(range_a.alias("ra"), a.alias("a"), range_b.alias("rb"), b.alias("b"))

    here, tile = F.col("range"), F.col("tile")
    tasks = F.concat(
        meets(F.col("tiles"), lambda t: task(here, F.least(tile, t), here, F.greatest(tile, t))),
        meets(F.coalesce("next", F.lit(0)), lambda t: task(here, tile, here + 1, t)),
        meets(F.coalesce("last", F.lit(0)), lambda t: task(here - 1, t, here, tile)),
    )
    dealt = tiled.select("label", "vector", "node", "copies", "range", "tile", F.explode(tasks).alias("task"))
    dealt = dealt.select("label", "task", "vector", "node", "copies", ((F.col("task.ra") == here) & (F.col("task.a") == tile)).alias("first"))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = (table[c].to_numpy() for c in ("node", "copies"))
        x = unit(table["vector"].to_pylist())
        links, edges = _links(ids, x, table["first"].to_numpy(), copies, axes[x.shape[1]], threshold)
        met, none = links > 0, np.zeros(len(edges), np.int64)
        return pa.table({"a": np.append(ids[met], edges[:, 0]), "b": np.append(ids[met], edges[:, 1]), "links": np.append(links[met], none)})

    found = stored(dealt.groupBy("label", "task").applyInArrow(compare, "a bigint, b bigint, links bigint"), folder)
    named = connected_components(found.where("a != b").select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    known = classes.join(counts, F.col("node") == F.col("a"), "left").join(named, "node", "left")
    known = known.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    joined = rows.join(known, ["label", "vector"], "left").select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return joined.select(F.col("id").alias(id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
