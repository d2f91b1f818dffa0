"""Word shingles of texts as arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 200_000  # small enough for a processor's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser that loses nothing)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE = mix(_LOWER)  # a value for each byte, the same for a letter in either case


@lru_cache(4)
def _table(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from a table that is kept."""
    return _table(base, 1 << max(18, n.bit_length()))[:n]


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word and a hash of its lower-cased bytes."""
    inside = ~_BLANK[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    # Hash of bytes s..e: their polynomial, shifted back to position 0.
    terms = _BYTE[raw] * _powers(_BASE, len(raw))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text, in order.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text of
    fewer words is one shingle, a null text or one without words has none.
    """
    run: list[bytes] = []
    size = 0
    for text in texts:
        run.append((text or "").encode())
        size += len(run[-1]) + 1
        if size >= SLICE_BYTES:
            yield from _sets_of(run, width)
            run, size = [], 0
    yield from _sets_of(run, width)


def _sets_of(run: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not run:
        return
    raw = np.frombuffer(b" ".join(run) + b" ", dtype=np.uint8)
    starts, words = _word_hashes(raw)
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in run])).tolist()
    # Shingles of 1 to ``width`` words at every word; those that leave their text are not used.
    hashes = [words]
    for k in range(1, width):
        hashes.append(mix(hashes[-1][: max(0, len(words) - k)] * _BASE + words[k:]))
    for a, b in zip(first[:-1], first[1:]):
        n = min(width, b - a)
        own = np.sort(hashes[n - 1][a : b - n + 1]) if n else words[:0]
        yield own[np.concatenate(([True], own[1:] != own[:-1]))] if n else own
