"""Sets of word shingles, vectorised over many texts, with names and signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pseudolabel.llm.text_arrays import LOWER, buffer_of, mixed, rolling, word_bounds, word_hashes

SLICE_BYTES = 2 << 20


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES`` of text each."""
    _, offsets = buffer_of(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES)))
        yield at, min(to, len(texts))
        at = to


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set begins.

    Words are lower-cased in A-Z and split at ASCII white space. A text with fewer than
    ``size`` words has its whole word sequence as the only shingle.
    """
    data, offsets = buffer_of(texts)
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(firsts)
    sizes = np.repeat(counts, counts)
    inside = np.arange(len(words)) - np.repeat(firsts[:-1], counts)
    at = np.flatnonzero(inside <= sizes - size)
    hashes = rolling(words, size, at)
    short = np.flatnonzero((counts > 0) & (counts < size))
    owner = np.concatenate([np.searchsorted(firsts, at, side="right") - 1, short])
    whole = [rolling(words, int(counts[i]), firsts[i : i + 1]) + np.uint64(counts[i]) for i in short]
    hashes = np.concatenate([hashes, *whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def seeds(count: int) -> np.ndarray:
    """Odd multipliers, one for each minimum of a signature."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 128-bit name of each set; null for an empty set."""
    totals = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (mixed(hashes), mixed(hashes ^ seeds(1)[0]))]
    names = np.stack([mixed(t[bounds[1:]] - t[bounds[:-1]]) for t in totals], axis=1)
    full = np.diff(bounds) > 0
    return pa.array([x.tobytes() if y else None for x, y in zip(names, full)], pa.binary())


def signatures(hashes: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """One row of ``count`` minima for each non-empty set."""
    heads = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(heads), count), dtype=np.uint32)
    multipliers = seeds(count)
    for i, seed in enumerate(multipliers):
        spread = (hashes * seed) ^ (hashes >> np.uint64(29))
        out[:, i] = np.minimum.reduceat((spread * multipliers[i - 1]) >> np.uint64(32), heads)
    return out


def fixed_width(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """A matrix from a column of equally long binary values without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    data, _ = buffer_of(column.cast(pa.large_binary()))
    return data.view(kind).reshape(len(column), -1) if len(column) else np.zeros((0, 1), kind)
