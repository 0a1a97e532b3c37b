"""Vectorised reading of many texts at once: words, rolling hashes and byte runs.

A column of texts is seen as one buffer of UTF-8 bytes and the offsets of its texts.
White space is ASCII (blank, tab, line feed, vertical tab, form feed, carriage
return), so words can be cut on bytes. Hashes are polynomials modulo 2**64 whose
result is mixed, computed slice by slice so that temporary arrays stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

SLICE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(4 * SLICE, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(4 * SLICE, pow(_BASE, -1, 1 << 64), dtype=np.uint64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def buffer_of(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each (one more than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_string() if pa.types.is_string(texts.type) else texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of ``buffer_of``: an Arrow array of ``kind`` (string or binary)."""
    large = pa.large_string() if pa.types.is_string(kind) else pa.large_binary()
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(large, len(offsets) - 1, buffers).cast(kind)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text."""
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(ends, low + SLICE, side="right"))
        if to <= at:  # a word longer than a slice
            out[at] = xxhash.xxh64_intdigest(data[low : ends[at]].tobytes())
            at += 1
            continue
        part = data[low : ends[to - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWERS[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mixed((sums[e] - sums[s]) * _INVERSES[s] + (e - s).astype(np.uint64))
        at = to
    return out


def rolling(letters: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """Hash of the ``length`` letters from each of the ascending positions ``at``."""
    out = np.empty(len(at), dtype=np.uint64)
    done = 0
    while done < len(at):
        low = int(at[done])
        to = int(np.searchsorted(at, low + SLICE))
        part = letters[low : int(at[to - 1]) + length].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWERS[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        s = at[done:to] - low
        out[done:to] = mixed((sums[s + length] - sums[s]) * _INVERSES[s])
        done = to
    return out


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Mask of the ``size`` letters that lie in a window of ``length`` from any start."""
    edge = np.bincount(starts, minlength=size + 1)
    edge -= np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(edge, out=edge)[:size] > 0
