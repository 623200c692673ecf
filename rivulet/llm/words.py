"""Word and shingle hashes of many texts at once.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z
lower-cased. They are compared by 64-bit hashes, which numpy computes for
all texts of a chunk together, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(20260302)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = 1 << max(length - 1, CHUNK_BYTES).bit_length()
        for k, step in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            factors = np.full(size, step, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into runs of about ``size`` characters; a longer text is a run of its own."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length + 1
    if start < len(texts):
        yield start, len(texts)


def hash_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, which starts and ends with a blank, and the place where each starts."""
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)
    return mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts]), starts


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry than texts)."""
    parts = [text.encode().lower() if text else b"" for text in texts]
    hashes, starts = hash_runs(np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8))
    return hashes, np.searchsorted(starts, np.cumsum([1] + [len(part) + 1 for part in parts]))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for place in range(length):
        total += hashes[place : place + count] * _PLACES[place]
    return mix(total)


def shingles(texts: Sequence[str | None], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's shingle hashes in order; a text of fewer words has its whole sequence as one, an empty one none."""
    hashes, bounds = word_hashes(texts)
    runs = sequence_hashes(hashes, length)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= length:
            yield runs[start : end - length + 1]
        else:
            yield sequence_hashes(hashes[start:end], end - start) if end > start else runs[:0]


def shingle_sets(texts: Sequence[str | None], length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; chunked, so memory doesn't follow the number of texts."""
    for start, end in chunks(texts):
        for found in shingles(texts[start:end], length):
            yield np.unique(found)
