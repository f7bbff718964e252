"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct words and their first four and five bytes, each hashed
to one of 2**20 buckets. Beside one weight per term, each term has a short vector, and the
product of two terms' vectors weighs their meeting in one text: an insult next to the
mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import LOWER, PLAIN_WORD, Fingerprints, in_clean_worker, text_slices, word_bounds

BUCKETS = 1 << 20
#: Labelled documents per class that the model is fitted on; they are picked by a hash of the id.
TRAIN_ROWS_PER_CLASS = 3000
#: Terms that keep weights: those whose presence differs most between the classes.
KEPT_TERMS = 4096
FACTORS = 4


def text_terms(batch: pa.RecordBatch, kept: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, row of each term, term), distinct per row.

    ``kept`` maps buckets to term numbers, or to -1 for terms to leave out.
    """
    for first, end, data, offsets in text_slices(batch, 1):
        data = LOWER[data]
        starts, ends, word = word_bounds(data, offsets, PLAIN_WORD)
        prints, found = Fingerprints(data), []
        for size in (None, 4, 5):
            stop = ends if size is None else np.minimum(ends, starts + size)
            bucket = (prints.of(starts, stop) + np.uint64(size or 0)) >> np.uint64(44)
            terms = bucket.astype(np.int64) if kept is None else kept[bucket]
            at = np.flatnonzero(terms >= 0)
            found.append((np.searchsorted(word, at, side="right") - 1) * BUCKETS + terms[at])
        pairs = np.unique(np.concatenate(found))
        yield first, end, pairs // BUCKETS, pairs % BUCKETS


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of class 1 for each row of terms."""
        return 1 / (1 + np.exp(-np.clip(self._margin(rows, terms, n_rows)[0], -30, 30)))

    def _margin(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.vectors[terms]
        sums = np.stack([np.bincount(rows, v[:, f], n_rows) for f in range(v.shape[1])], axis=1)
        linear = np.bincount(rows, self.weights[terms] - 0.5 * (v * v).sum(axis=1), n_rows)
        return self.bias + linear + 0.5 * (sums * sums).sum(axis=1), sums

    @classmethod
    def fit(cls, rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, n_terms: int, steps: int = 150) -> FactorizationMachine:
        """Minimise the mean log loss plus a small penalty with Adam steps over all rows."""
        share = (labels.sum() + 0.5) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), np.zeros(n_terms), np.random.default_rng(7).normal(0, 0.01, (n_terms, FACTORS)))
        moments = [np.zeros((n_terms, FACTORS + 1)), np.zeros((n_terms, FACTORS + 1))]
        for step in range(1, steps + 1 if len(labels) else 1):
            margin, sums = model._margin(rows, terms, len(labels))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
            each = error[rows]
            gradient = np.empty((n_terms, FACTORS + 1))
            gradient[:, 0] = np.bincount(terms, each, n_terms)
            for f in range(FACTORS):
                gradient[:, f + 1] = np.bincount(terms, each * (sums[rows, f] - model.vectors[terms, f]), n_terms)
            gradient = gradient / len(labels) + 1e-4 * np.column_stack([model.weights, model.vectors])
            for i, (moment, keep) in enumerate(zip(moments, (0.9, 0.999), strict=True)):
                moments[i] = keep * moment + (1 - keep) * gradient ** (i + 1)
            change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            model.weights -= change[:, 0]
            model.vectors -= 0.1 * change[:, 1:]
            model.bias -= 0.1 * float(error.mean())
        return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[np.ndarray, FactorizationMachine]:
    """Fit on at most ``TRAIN_ROWS_PER_CLASS`` labelled documents of each class.

    Returns the map from buckets to kept terms, and the model. Null labels and ids are left
    out; without any labelled document the model gives every text the same low score.
    """
    known = labels.select(F.col(id).alias("key"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["key"])
    order = F.xxhash64("key")
    chosen = [known.where(f"label = {c}").orderBy(order).limit(TRAIN_ROWS_PER_CLASS) for c in (0, 1)]
    sample = docs.select(F.col(id).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, terms in text_terms(batch):
                cuts = np.searchsorted(rows, np.arange(1, end - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, end - first), pa.array([t.astype(np.int32).tobytes() for t in np.split(terms, cuts)], pa.binary())],
                    ["label", "terms"],
                )

    got = sample.select("key", "text", "label").mapInArrow(in_clean_worker(run), "label int, terms binary").toArrow()
    marks = got["label"].to_numpy().astype(float)
    per_row = [np.frombuffer(t, np.int32) for t in got["terms"].to_pylist()]
    terms = np.concatenate([*per_row, np.zeros(0, np.int32)])
    rows = np.repeat(np.arange(len(per_row)), [len(t) for t in per_row])
    n1 = marks.sum()
    in1 = np.bincount(terms, marks[rows], BUCKETS)
    in0 = np.bincount(terms, minlength=BUCKETS) - in1
    share1, share0 = (in1 + 0.5) / (n1 + 1), (in0 + 0.5) / (len(marks) - n1 + 1)
    spread = np.sqrt(share1 * (1 - share1) / (n1 + 1) + share0 * (1 - share0) / (len(marks) - n1 + 1))
    strength = np.where(in0 + in1 >= 3, np.abs(share1 - share0) / spread, 0)
    best = np.argsort(-strength, kind="stable")[:KEPT_TERMS]
    best = best[strength[best] > 2.5]
    kept = np.full(BUCKETS, -1, np.int32)
    kept[best] = np.arange(len(best))
    use = kept[terms] >= 0
    return kept, FactorizationMachine.fit(rows[use], kept[terms[use]], marks, max(1, len(best)))


def score_toxicity(docs: DataFrame, fitted: tuple[np.ndarray, FactorizationMachine], id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: score, the probability of being toxic, from the whole text.

    Null and empty texts have no terms and get the model's base rate.
    """
    kind = docs.schema[id].dataType.simpleString()
    kept, model = fitted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, end, rows, terms in text_terms(batch, kept):
                scores[first:end] = model.scores(rows, terms, end - first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id, "score"])

    return docs.select(id, text).mapInArrow(in_clean_worker(run), f"`{id}` {kind}, score double")
