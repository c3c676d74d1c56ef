"""Words, word hashes and window hashes of UTF-8 texts as numpy arrays.

Everything here works on one text inside a Spark task.  A word is a run of
bytes other than the six ASCII white-space characters, unless a caller passes
another separator table.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[list(b" \t\n\x0b\x0c\r")] = True

#: Everything in ASCII but letters and digits separates words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random number for each byte value; A-Z share those of a-z if ``fold_case``."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the byte base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = 1 << max(16, n.bit_length())
        inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
        for name, base in (("up", _BYTE_BASE), ("down", inverse)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def word_hashes(
    data: np.ndarray, fold_case: bool = False, separators: np.ndarray = WHITE_SPACE, prefix: int | None = None
) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``prefix`` bytes, from running sums over the bytes."""
    starts, ends = word_spans(data, separators)
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _byte_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(fold_case)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every window of ``size`` consecutive codes.

    A window's hash is the polynomial of its codes modulo 2^64.  Windows of
    1, 2, 4... codes are joined, so the work grows with log(size).
    """
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total, done = np.zeros(n, dtype=np.uint64), 0
    block, length = codes, 1
    while length <= size:
        if size & length:
            total += block[done : done + n] * np.uint64(pow(_WORD_BASE, done, 1 << 64))
            done += length
        if length * 2 <= size:
            block = block[:-length] + block[length:] * np.uint64(pow(_WORD_BASE, length, 1 << 64))
        length *= 2
    return mix(total)


def covered_by(windows: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that starts at a marked place."""
    change = np.zeros(n_words + 1, dtype=np.int32)
    at = np.flatnonzero(windows) if windows.dtype == bool else windows
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", dtype=np.uint8)
