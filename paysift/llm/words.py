"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than the ASCII white space characters (space and
9 to 13). Texts stay in the Arrow buffer they arrive in: splitting and hashing
take a few vector operations per slice instead of a Python object per word.
Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18

IS_GAP = np.zeros(256, bool)
IS_GAP[[32, *range(9, 14)]] = True

_MULTIPLIER = 0x9E3779B97F4A7C13
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LETTERS = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_MULTIPLIER, _BLOCK), _powers(_INVERSE, _BLOCK)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text, or one text if it is longer."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the bounds of each (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``; 0 where nothing lies between."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the bounds of each text's words."""
    word = ~IS_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A hash of each span of bytes, with A-Z read as a-z if ``fold_case``."""
    out, letters = np.empty(len(starts), np.uint64), _FOLDED if fold_case else _LETTERS
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        n = int(ends[j - 1] - low)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[data[low : low + n]] * up[:n], out=total[1:])
        out[i:j] = (total[ends[i:j] - low] - total[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words."""
    data, bounds = utf8(texts)
    starts, ends, words = word_spans(data, bounds)
    return hash_spans(data, starts, ends, fold_case), words


def hash_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and each text's bounds."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[k : k + n]
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    inside = np.ones(n, bool)
    for k in range(1, size):  # windows that begin in a text's last words cross into the next
        tail = bounds[1:] - k
        inside[tail[(tail >= bounds[:-1]) & (tail < n)]] = False
    return mix(total[inside]), np.concatenate([[0], np.cumsum(counts)])
