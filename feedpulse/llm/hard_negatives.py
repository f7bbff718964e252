"""Hard negatives for anchors: the best-scoring rows of other labels below each positive.

Scores come from packed products. Components are lifted to be non-negative, and those of
several candidates stand in separate bit fields of one whole number. A single product with
an anchor's component then holds the products with all of them. The sum over the components
is exact as long as no field overflows, and its fields are the candidates' scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.vector_search import LEAST, MOST, Search, best_scores, leading, products, whole_vectors
from feedpulse.session import new_work_dir, stored

#: Doubles hold whole numbers of so many bits exactly, and multiply the fastest.
EXACT_BITS = 53
#: Anchors compared at once with all candidates that a task holds.
TOGETHER = 32


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all candidates, both of whole numbers."""
    size = anchors.shape[1]
    lift_a, lift_c = (max(0.0, -x.min(initial=0)) for x in (anchors, candidates))
    a, c = anchors + lift_a, candidates + lift_c
    # no sum of products exceeds the product of the norms
    most = np.sqrt(np.square(a).sum(axis=1).max(initial=0) * np.square(c).sum(axis=1).max(initial=0)) * (1 + 1e-9) + 1
    bits = int(np.ceil(np.log2(most + 1))) if np.isfinite(most) else EXACT_BITS
    fields = EXACT_BITS // bits
    if fields < 2:
        return products(anchors, candidates)
    wide = np.zeros((-(-len(c) // fields), size))
    for field in range(fields):
        part = c[field::fields]
        wide[: len(part)] += part * 2.0 ** (field * bits)
    sums = (a @ wide.T).astype(np.int64)
    out = np.empty((len(a), len(c)), np.int64)
    for field in range(fields):
        out[:, field::fields] = (sums[:, : len(c[field::fields])] >> (field * bits)) & ((1 << bits) - 1)
    lifted = lift_c * a.sum(axis=1)[:, None] + lift_a * candidates.sum(axis=1)
    return out - lifted.astype(np.int64)


def packed_search(same_label: bool) -> Search:
    """A search among rows of the wanted row's own label (without its id), or of all others."""

    def prepare(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, labels))
        cuts = np.flatnonzero(np.diff(labels[order])) + 1
        groups = np.split(order, cuts)

        def find(wanted: pa.Table, queries: np.ndarray, k: int):
            own, label, low, high = (wanted[c].to_numpy() for c in ("query", "label", "low", "high"))
            # rows of one query stand together and share their products
            by_query = np.lexsort((own, label))
            out = [np.zeros((3, 0), np.int64)]
            for members in groups if same_label else [order]:
                rows = by_query[label[by_query] == labels[members[0]]] if same_label else by_query
                for at in np.array_split(rows, len(rows) // TOGETHER + 1):
                    if not len(at):
                        continue
                    _, first, which = np.unique(own[at], return_index=True, return_inverse=True)
                    scores = packed_products(queries[at[first]], vectors[members])[which]
                    fits = (scores >= low[at, None]) & (scores <= high[at, None])
                    fits &= ids[members] != own[at, None] if same_label else labels[members] != label[at, None]
                    if len(members) > k:
                        ranked = np.where(fits, scores, LEAST)
                        fits &= scores >= np.partition(ranked, -k, axis=1)[:, -k, None]
                    i, j = np.nonzero(fits)
                    best = leading(i, ids[members[j]], scores[i, j], k)
                    out.append(np.stack([at[i[best]], members[j[best]], scores[i[best], j[best]]]))
            return tuple(np.concatenate(out, axis=1))

        return find

    return prepare


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and positive the hardest negatives, as ids, rank and both scores.

    Components x count as floor(``scale`` * x) and scores are inner products. An anchor's
    positives are its ``positives`` best-scoring other rows of equal label. Negatives are rows of other
    labels that score at most as high as the positive, but at least ``percent`` percent of
    it; the best ``negatives`` are returned. Ties go to the smaller id. Rows with a null id or
    label, and vectors that are null or hold null or non-finite components, take no part; only
    vectors of one length are compared. ``anchors`` has the same columns as ``vectors``.
    """
    folder = new_work_dir(vectors.sparkSession, "hard-negatives")
    rows = stored(whole_vectors(vectors, scale, id, vector, label), folder)
    chosen = stored(whole_vectors(anchors, scale, id, vector, label).dropDuplicates(["id"]).select(F.col("id").alias("query"), "label", "vector"), folder)
    wanted = chosen.select("query", "label", F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"), "vector")
    near = best_scores(wanted, rows, packed_search(same_label=True), positives).where("score >= 0")
    near = near.select("query", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"))
    # the least whole score of at least the given percentage, without a product that could overflow
    tenth, rest = F.expr(f"high div 100 * {percent}"), F.expr(f"(high % 100 * {percent} + 99) div 100")
    limits = near.select("query", "high", (tenth + rest).alias("low")).distinct()
    wanted = limits.join(chosen, "query").select("query", "label", "low", "high", "vector")
    found = best_scores(wanted, rows, packed_search(same_label=False), negatives)
    return near.join(found, ["query", "high"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")
    )
