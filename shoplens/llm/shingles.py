"""Hashed word shingles of whole texts, computed with NumPy for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Bytes for which powers are kept at hand.
CHUNK_BYTES = 1 << 19
# Texts hashed together, by bytes. Each byte takes about 40 while it is hashed.
GROUP_BYTES = 1 << 18
_SEED = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


_SPACE = _is_space()
_POWERS = np.cumprod(np.full(CHUNK_BYTES, _STEP), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(CHUNK_BYTES, np.uint64(pow(int(_STEP), -1, 1 << 64))), dtype=np.uint64)


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of which any part, times the second array at its start, is a hash of the bytes between."""
    if len(data) <= CHUNK_BYTES:
        powers, inverse = _POWERS[: len(data)], _INVERSE
    else:
        powers = np.cumprod(np.full(len(data), _STEP), dtype=np.uint64)
        inverse = np.cumprod(np.full(len(data), _INVERSE[0]), dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers, dtype=np.uint64)]), inverse


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of every white-space separated word, in order."""
    return _words(raw)[0]


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the start of every word."""
    data = np.frombuffer(raw, np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sums, inverse = _running_sums(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes from every place on at which so many follow."""
    sums, inverse = _running_sums(data)
    n = max(0, len(data) - width + 1)
    return mix((sums[width:] - sums[:n]) * inverse[:n]) if n else np.zeros(0, np.uint64)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of `width` words, A-Z taken as a-z.

    A text with fewer words gives one shingle of them all; one without words gives none.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode().lower()
        if chunk and size + len(raw) >= GROUP_BYTES:
            yield from _chunk_sets(chunk, width)
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw) + 1
    yield from _chunk_sets(chunk, width)


def _joined(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` neighbouring words."""
    n = len(words) - width + 1
    value = np.full(n, np.uint64(width))
    for i in range(width):
        value = value * _STEP + words[i : n + i]
    return mix(value)


def _chunk_sets(chunk: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, starts = _words(b" ".join(chunk))
    ends = np.searchsorted(starts, np.cumsum([len(raw) + 1 for raw in chunk]))
    every = _joined(words, width) if len(words) >= width else words
    at = 0
    for end in ends.tolist():
        if end - at >= width:
            own = np.sort(every[at : end - width + 1])
            new = np.empty(len(own), bool)
            new[0] = True
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]
        else:
            yield _joined(words[at:end], end - at) if end > at else words[:0]
        at = end
