"""Word shingles as numpy arrays of 64-bit hashes.

Whole texts are hashed byte-wise in numpy, so a long document costs a few array
passes instead of a Python loop over its words.  Words are the runs between the
white space characters ``\\x20 \\x09-\\x0D``; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLOTS = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(64)], dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        steps = np.full((2, size), [[_BASE], [_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(steps, axis=1))
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the text, in order."""
    return word_hashes_of([text])[0]


def hashed_runs(raw: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each run of bytes that are ``inside``, with the places where the runs start and end.

    A-Z count as a-z, so equal words have equal hashes in either case.
    """
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, ends
    low = (raw + np.where((raw >= 65) & (raw <= 90), 32, 0).astype(np.uint8)).astype(np.uint64)
    up, down = _powers_up_to(len(raw))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((low + np.uint64(1)) * up, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def word_hashes_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, in order, and the number of words in each text."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    raw = np.frombuffer(b" ".join(encoded), dtype=np.uint8)
    hashes, starts, _ = hashed_runs(raw, ~((raw == 32) | ((raw >= 9) & (raw <= 13))))
    if not len(starts):
        return hashes, np.zeros(len(texts), dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words gives its whole word sequence as one shingle; a text
    without words, or none at all, gives an empty array.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs += words[i : i + len(runs)] * _SLOTS[i]
    return np.unique(mix(runs + np.uint64(width)))


def min_hashes(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` independent minimum hashes of a non-empty set, each cut to 16 bits."""
    if not len(shingles):
        return np.zeros(n, dtype=np.uint16)
    seeds = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE))
    lowest = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        block = shingles[at : at + 2048, None] * (seeds | np.uint64(1)) + (seeds >> np.uint64(7))
        np.minimum(lowest, (block ^ (block >> np.uint64(32))).min(axis=0), out=lowest)
    return (mix(lowest) & np.uint64(0xFFFF)).astype(np.uint16)
