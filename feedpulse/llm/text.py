"""Arrow-batch text helpers: byte views, word boundaries and 64-bit word hashes.

A word hash depends only on the word's (lower-cased) bytes, so equal words hash alike in
every task. Hashes are polynomial fingerprints modulo 2**64 over random byte codes,
finished with a bit mixer.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

#: Rows per batch sent to Python; whole documents are long, and several batches are held at once.
BATCH_ROWS = 1000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words end at ASCII white space only.
SPACED_WORD = np.ones(256, dtype=bool)
SPACED_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and every byte from 0x80 up.
PLAIN_WORD = np.zeros(256, dtype=bool)
PLAIN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: For bytes.translate: lower-case, and anything outside a plain word becomes a space.
PLAIN_TABLE = bytes(int(LOWER[b]) if PLAIN_WORD[b] else 32 for b in range(256))

_BASE = 6364136223846793005
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def use_text_batches(spark: SparkSession) -> None:
    """Set the session's batch size for rows that hold whole documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


#: Frees what a Python worker keeps between tasks of one operator, such as tokenized pieces.
KEPT: list[Callable[[], None]] = []


def free_worker() -> None:
    """Give back the memory that earlier tasks left to this Python worker, which Spark uses again."""
    for clear in KEPT:
        clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)


def in_clean_worker(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, for tasks that need much memory: it starts in a clean worker and leaves one."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        yield from run(batches)
        free_worker()

    return cleaned


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(1 << bits, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


KEPT.append(_powers.cache_clear)


class Fingerprints:
    """Fingerprints of any byte range of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(max(21, int(len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, text: int | str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of the text column, a few MB at a time.

    Nulls count as empty. A row is never split, so one very long text forms a slice alone.
    """
    column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        yield first, end, raw[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per row the number of the first word (one more entry at the end)."""
    inside = kept[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before = np.empty(len(data), dtype=bool)
    before[:1], before[1:] = False, inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), dtype=bool)
    after[-1:], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and per row the number of its first word."""
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets, kept)
    return Fingerprints(data).of(starts, ends), first
