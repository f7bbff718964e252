"""MD5 of very many short texts at once, on whole arrays.

Seeded resampling hashes every unit once per replicate. Texts of one length are hashed
together here, which takes a small part of the time of hashing them one by one.
"""

from __future__ import annotations

import math

import numpy as np

_ADDED = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = [*[7, 12, 17, 22] * 4, *[5, 9, 14, 20] * 4, *[4, 11, 16, 23] * 4, *[6, 10, 15, 21] * 4]
_WORDS = [*range(16), *[(5 * i + 1) % 16 for i in range(16)], *[(3 * i + 5) % 16 for i in range(16)], *[7 * i % 16 for i in range(16)]]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# The first digest word is known after this many of the 64 steps.
_FIRST_KNOWN = 61

#: Texts hashed together; their arrays fit a core's cache.
HASHED_TOGETHER = 1 << 15


def _stepped(registers: list[np.ndarray], words: list[np.ndarray | int], steps: range) -> list[np.ndarray]:
    """The registers after ``steps`` of one block, whose words are arrays or the value all share; their arrays are reused."""
    a, b, c, d = registers
    f, turned, pair = (np.empty_like(b) for _ in range(3))
    for i in steps:
        if i < 16:
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif i < 32:
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif i < 48:
            # in every second step, c ^ d is the b ^ c of the step before
            if i % 2 == 0:
                np.bitwise_xor(b, c, out=pair)
            np.bitwise_xor(pair, b if i % 2 else d, out=f)
        else:
            np.invert(d, out=f)
            f |= b
            f ^= c
        word, added = words[_WORDS[i]], _ADDED[i]
        if isinstance(word, int):
            added = (added + word) & 0xFFFFFFFF
        else:
            f += word
        f += np.uint32(added)
        f += a
        np.left_shift(f, np.uint32(_TURNS[i]), out=turned)
        f >>= np.uint32(32 - _TURNS[i])
        f |= turned
        f += b
        a, b, c, d, f = d, f, b, c, a
    return [a, b, c, d]


def _as_bytes(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), -1)


def leading_digits(heads: list[bytes], tails: list[bytes], below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts head + tail, those whose MD5 starts with a small number.

    The number is that of the first 13 hex digits; it must be less than the tail's entry in
    ``below``. Heads have one length, and so have tails. Returns the places of the heads and
    of the tails found and their numbers. The tails are laid out once for all heads.
    """
    head, tail = _as_bytes(heads), _as_bytes(tails)
    start, size = head.shape[1], head.shape[1] + tail.shape[1]
    padded = (size + 8) // 64 * 64 + 64
    left, right = np.zeros((len(heads), padded), np.uint8), np.zeros((len(tails), padded), np.uint8)
    left[:, :start], right[:, start:size], right[:, size] = head, tail, 0x80
    right[:, -8:] = np.frombuffer((size * 8).to_bytes(8, "little"), np.uint8)
    left, right = left.view("<u4"), np.ascontiguousarray(right.view("<u4").T)
    step, found = max(1, HASHED_TOGETHER // len(tails)), []
    for i in range(0, len(heads), step):
        at_head, at_tail, number = _found(left[i : i + step], right, start, size, below)
        found.append((i + at_head, at_tail, number))
    at_head, at_tail, number = (np.concatenate(x) for x in zip(*found, strict=True))
    return at_head, at_tail, number


def _found(
    left: np.ndarray, right: np.ndarray, start: int, size: int, below: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``leading_digits`` of a few heads, given the message words of the heads (a row each) and of the tails (a column each)."""
    n = right.shape[1]

    def word(i: int) -> np.ndarray | int:
        if 4 * i >= size:
            return int(right[i, 0])
        if len(left) == 1 and 4 * i + 4 <= start:
            return int(left[0, i])
        return (left[:, i, None] + right[i]).ravel()

    words = [word(i) for i in range(len(right))]
    # the first steps are the same for all tails
    done = min(start // 4, 16)
    registers = _stepped([np.full(len(left), x, np.uint32) for x in _START], [*left.T], range(done))
    registers, state = [np.repeat(x, n) for x in registers], _START
    for block in range(0, len(words) - 16, 16):
        registers = _stepped(registers, words[block : block + 16], range(done, 64))
        state, done = [x + y for x, y in zip(registers, state, strict=True)], 0
        registers = [x.copy() for x in state]
    registers = _stepped(registers, words[-16:], range(done, _FIRST_KNOWN))
    first = (registers[1] + state[0]).byteswap()
    # the first 8 digits sort out nearly all
    near = np.flatnonzero(first.reshape(-1, n) <= np.minimum(below >> 20, 0xFFFFFFFF).astype(np.uint32))
    *rest, added = (x if isinstance(x, int) else x[near] for x in [*words[-16:], state[1]])
    second = (_stepped([x[near] for x in registers], rest, range(_FIRST_KNOWN, 64))[1] + added).byteswap()
    number = (first[near].astype(np.int64) << 20) | (second >> np.uint32(12)).astype(np.int64)
    at_head, at_tail = np.divmod(near, n)
    kept = number < below[at_tail]
    return at_head[kept], at_tail[kept], number[kept]
