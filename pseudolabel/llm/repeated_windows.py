"""Finding every window of a corpus that also occurs earlier, without moving the windows.

A window is a run of letters (words or bytes) of fixed length. Two rounds decide which
windows are repeats:

1. *Anchors*: each chunk of documents sends the hashes of short runs at chosen places.
   The choice guarantees that two equal windows hold an equal anchor at the same
   distance from their starts, so a window without a repeated anchor is unique.
2. *Windows*: only windows around repeated anchors send the hash of their whole run.

Where much text is repeated, a round between the two spares most of these hashes. The letters
themselves set cuts, and the windows whose first cut is the same one are a *stretch*, known by
the run at that cut. If all stretches known by a run are equal, one hash decides for all their
windows; equal windows always lie in stretches known by the same run.

In all rounds a chunk sends each distinct hash once, sorted and packed into one binary
value per hash range, and gets back one bit for each. A run that half the corpus
shares therefore costs one entry per chunk, and no task ever holds all its copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.chunks import CHUNK_BYTES, corpus_bytes, with_chunk
from pseudolabel.llm.text_arrays import covered, rolling, word_hashes

SENT = "chunk int, bucket int, round int, entries binary, blocks binary, several binary"
ANSWER = "chunk int, bucket int, round int, bits binary"
BUCKET_BYTES = 24 << 20
CUT_LETTERS = 8
CUT_EVERY = 16  # letters between cuts, on average


@dataclass(frozen=True)
class Letters:
    """The letters of a chunk, the first letter of each text, and what the reader needs later."""

    values: np.ndarray
    firsts: np.ndarray
    source: tuple


@dataclass(frozen=True)
class Scheme:
    """How texts are read and where anchors lie.

    ``read`` turns a text column into letters. ``probe`` and ``block`` take positions
    inside a text and tell which anchors are looked up and which are indexed; an anchor
    counts as repeated if it occurs twice and is indexed at least once.
    ``within_text`` makes a window a repeat of an earlier one in its own document too.
    ``stretches`` adds the round that compares whole stretches; it needs ``within_text``.
    """

    read: Callable[[pa.ChunkedArray], Letters]
    window: int
    anchor: int
    probe: Callable[[np.ndarray], np.ndarray]
    block: Callable[[np.ndarray], np.ndarray]
    within_text: bool
    stretches: bool = False


@dataclass(frozen=True)
class Stretches:
    """First and last window start of each stretch, the run it is known by and its whole content, hashed."""

    first: np.ndarray
    last: np.ndarray
    run: np.ndarray
    content: np.ndarray


def find_stretches(scheme: Scheme, letters: Letters, starts: np.ndarray) -> tuple[Stretches, np.ndarray]:
    """The stretches that hold any of the windows at ``starts``, and the stretch of each window (-1: none)."""
    values, firsts = letters.values, letters.firsts
    every = np.arange(max(0, len(values) - CUT_LETTERS + 1))
    cuts = every[rolling(values, CUT_LETTERS, every) % np.uint64(CUT_EVERY) == 0]
    text = np.searchsorted(firsts, cuts, side="right") - 1
    fits = cuts + scheme.anchor <= firsts[text + 1]
    cuts, text = cuts[fits], text[fits]
    before = np.concatenate([[-1], cuts[:-1]])
    low = np.maximum(np.maximum(before + 1, firsts[text]), cuts - (scheme.window - scheme.anchor))
    high = np.minimum(cuts, firsts[text + 1] - scheme.window)
    at = np.searchsorted(cuts, starts)
    inside = at < len(cuts)
    inside[inside] = starts[inside] >= low[at[inside]]
    used, place = np.unique(at[inside], return_inverse=True)
    of_window = np.full(len(starts), -1)
    of_window[inside] = place
    low, high = low[used], high[used]
    return Stretches(low, high, rolling(values, scheme.anchor, cuts[used]), word_hashes(values, low, high + scheme.window)), of_window


def _distinct(stretches: Stretches, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of run and content, the first stretch with each and the pair of each stretch."""
    run = stretches.run >> np.uint64(32 - bits)  # runs that fall together only cost a closer look
    order = np.lexsort((stretches.content, run))
    run, content = run[order], stretches.content[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (content[1:] != content[:-1])
    place = np.empty(len(run), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return run[new], content[new], order[new], place


def _anchors(scheme: Scheme, letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, their hashes, and which of them are indexed."""
    firsts = letters.firsts
    sizes = np.diff(firsts)
    inside = np.arange(len(letters.values)) - np.repeat(firsts[:-1], sizes)
    fits = inside <= np.repeat(sizes, sizes) - scheme.anchor
    # a text shorter than a window holds no window, so its anchors are of no use
    fits &= np.repeat(sizes >= scheme.window, sizes)
    at = np.flatnonzero(fits & scheme.probe(inside))
    return at, rolling(letters.values, scheme.anchor, at), scheme.block(inside[at])


def _packed(chunk: int, number: int, hashes: np.ndarray, bits: int, width: type, blocks=None, several=None) -> pa.Table:
    """Sorted distinct hashes as one row per hash range, keeping ``width`` bits below the range."""
    bounds = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)) if bits else np.array([0, len(hashes)])
    kept = hashes if width is np.uint64 else ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
    rows = [b for b in range(1 << bits) if bounds[b] < bounds[b + 1]]
    flags = lambda mask: [None if mask is None else np.packbits(mask[bounds[b] : bounds[b + 1]]).tobytes() for b in rows]
    return pa.table({
        "chunk": pa.array([chunk] * len(rows), pa.int32()),
        "bucket": pa.array(rows, pa.int32()),
        "round": pa.array([number] * len(rows), pa.int32()),
        "entries": pa.array([kept[bounds[b] : bounds[b + 1]].tobytes() for b in rows], pa.binary()),
        "blocks": pa.array(flags(blocks), pa.binary()),
        "several": pa.array(flags(several), pa.binary()),
    })


def _compare(sent: pa.Table) -> pa.Table:
    """Answer one hash range: merge the sorted entries of all chunks and compare neighbours."""
    sent = sent.sort_by("chunk")
    first_round = sent["round"][0].as_py() == 1
    lists = [np.frombuffer(x.as_py(), np.uint32 if first_round else np.uint64) for x in sent["entries"]]
    values = np.concatenate(lists)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    answer = np.empty(len(values), dtype=bool)
    if first_round:
        opened = lambda name: np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(y)) for x, y in zip(sent[name], lists)]).astype(bool)[order]
        heads = np.flatnonzero(new)
        size = np.diff(np.append(heads, len(values)))
        shared = (size > 1) | np.logical_or.reduceat(opened("several"), heads)
        shared &= np.logical_or.reduceat(opened("blocks"), heads)
        answer[order] = np.repeat(shared, size)
    else:
        answer[order] = ~new  # the first entry comes from the earliest chunk
    ends = np.cumsum([len(x) for x in lists])[:-1]
    return pa.table({
        "chunk": sent["chunk"], "bucket": sent["bucket"], "round": sent["round"],
        "bits": pa.array([np.packbits(x).tobytes() for x in np.split(answer, ends)], pa.binary()),
    })



def _compare_stretches(sent: pa.Table) -> pa.Table:
    """Answer one range of runs: which have differing stretches, and which stretches an earlier chunk holds."""
    sent = sent.sort_by("chunk")
    runs = [np.frombuffer(x.as_py(), np.uint32) for x in sent["entries"]]
    run = np.concatenate(runs)
    content = np.frombuffer(b"".join(x.as_py() for x in sent["blocks"]), np.uint64)
    order = np.lexsort((content, run))  # stable: equal entries stay in the order of their chunks
    run, content = run[order], content[order]
    heads = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (content[1:] != content[:-1])
    several, earlier = np.empty(len(run), dtype=bool), np.empty(len(run), dtype=bool)
    several[order] = np.repeat(np.add.reduceat(new.astype(np.int64), heads) > 1, np.diff(np.append(heads, len(run))))
    earlier[order] = ~new
    ends = np.cumsum([len(x) for x in runs])[:-1]
    bits = [np.packbits(np.concatenate(x)).tobytes() for x in zip(np.split(several, ends), np.split(earlier, ends))]
    return pa.table({"chunk": sent["chunk"], "bucket": sent["bucket"], "round": sent["round"], "bits": pa.array(bits, pa.binary())})


def _told(answers: pa.Table, number: int, hashes: np.ndarray, bits: int) -> np.ndarray:
    """One flag for each of the sorted distinct ``hashes`` that the chunk sent."""
    out = np.zeros(len(hashes), dtype=bool)
    bounds = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)) if bits else np.array([0, len(hashes)])
    for bucket, kind, flags in zip(answers["bucket"].to_pylist(), answers["round"].to_pylist(), answers["bits"]):
        if kind == number:
            low, high = bounds[bucket], bounds[bucket + 1]
            out[low:high] = np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=high - low)
    return out


def mark_repeats(
    docs: DataFrame,
    scheme: Scheme,
    finish: Callable[[pa.Table, Letters, np.ndarray], pa.Table],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all letters covered by repeated windows and let ``finish`` write the result.

    ``finish(rows, letters, mask)`` gets a chunk's rows in the order of their id, their
    letters, and which letters a repeated window covers; it returns rows of ``schema``.
    A window is a repeat if an equal one starts in a document with a smaller id, or,
    with ``within_text``, earlier in the same document. Rows without id come last and
    count as one document.
    """
    size = corpus_bytes(docs, text_column)
    bits = max(0, math.ceil(math.log2(max(1, size / BUCKET_BYTES))))
    chunked = with_chunk(docs, max(1, math.ceil(size / CHUNK_BYTES)), id_column)

    def ordered(rows: pa.Table) -> tuple[pa.Table, Letters]:
        rows = rows.sort_by([(id_column, "ascending"), (text_column, "ascending")])
        return rows, scheme.read(rows[text_column])

    def send_anchors(rows: pa.Table) -> pa.Table:
        chunk = rows["_chunk"][0].as_py()
        _, letters = ordered(rows.select([id_column, text_column]))
        _, hashes, blocks = _anchors(scheme, letters)
        distinct, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        indexed = np.bincount(place[blocks], minlength=len(distinct)) > 0
        return _packed(chunk, 1, distinct, bits, np.uint32, indexed, count > 1)

    def candidates(letters: Letters, answers: pa.Table) -> np.ndarray:
        """Starts of the windows that hold a repeated anchor."""
        at, hashes, _ = _anchors(scheme, letters)
        distinct, place = np.unique(hashes, return_inverse=True)
        found = at[_told(answers, 1, distinct, bits)[place]]
        reach = scheme.window - scheme.anchor + 1
        near = covered(np.maximum(found - reach + 1, 0), reach, len(letters.values))
        sizes = np.diff(letters.firsts)
        ends = np.repeat(letters.firsts[1:], sizes)
        return np.flatnonzero(near & (np.arange(len(near)) + scheme.window <= ends))

    def send_stretches(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _packed(0, 3, np.zeros(0, np.uint64), 0, np.uint64)
        chunk = rows["_chunk"][0].as_py()
        _, letters = ordered(rows.select([id_column, text_column]))
        run, content, _, _ = _distinct(find_stretches(scheme, letters, candidates(letters, answers))[0], bits)
        bounds = np.searchsorted(run, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        used = [b for b in range(1 << bits) if bounds[b] < bounds[b + 1]]
        part = lambda x, kind: pa.array([x[bounds[b] : bounds[b + 1]].astype(kind).tobytes() for b in used], pa.binary())
        number = lambda x: pa.array(x, pa.int32())
        columns = [number([chunk] * len(used)), number(used), number([3] * len(used)), part(run, np.uint32), part(content, np.uint64), pa.nulls(len(used), pa.binary())]
        return pa.table(columns, names=["chunk", "bucket", "round", "entries", "blocks", "several"])

    def decided(letters: Letters, starts: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which windows no stretch decides for, and all starts in stretches that occurred before."""
        stretches, of_window = find_stretches(scheme, letters, starts)
        run, _, first, place = _distinct(stretches, bits)
        several, earlier = np.zeros(len(run), dtype=bool), np.zeros(len(run), dtype=bool)
        bounds = np.searchsorted(run, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        for bucket, kind, flags in zip(answers["bucket"].to_pylist(), answers["round"].to_pylist(), answers["bits"]):
            if kind == 3:
                low, high = bounds[bucket], bounds[bucket + 1]
                both = np.unpackbits(np.frombuffer(flags.as_py(), np.uint8), count=2 * (high - low)).astype(bool)
                several[low:high], earlier[low:high] = np.split(both, 2)
        alone = np.append(several[place], True)[of_window]
        before = ~several[place] & (earlier[place] | (first[place] < np.arange(len(place))))
        low, size = stretches.first[before], (stretches.last - stretches.first + 1)[before]
        return alone, np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())

    def windows_to_compare(letters: Letters, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of the windows to compare one by one, and the starts already known as repeats."""
        starts = candidates(letters, answers)
        known = starts[:0]
        if scheme.stretches:
            alone, known = decided(letters, starts, answers)
            starts = starts[alone]
        return starts, rolling(letters.values, scheme.window, starts), known

    def send_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _packed(0, 2, np.zeros(0, np.uint64), 0, np.uint64)
        chunk = rows["_chunk"][0].as_py()
        _, letters = ordered(rows.select([id_column, text_column]))
        _, hashes, _ = windows_to_compare(letters, answers)
        return _packed(chunk, 2, np.unique(hashes), bits, np.uint64)

    def conclude(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, letters = ordered(rows.drop_columns("_chunk"))
        starts, hashes, known = windows_to_compare(letters, answers)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = _told(answers, 2, distinct, bits)[place]
        earlier = starts[first][place]
        if scheme.within_text:
            repeated |= earlier < starts
        else:
            ids = rows[id_column].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
            text_of = lambda x: ids[np.searchsorted(letters.firsts, x, side="right") - 1]
            repeated |= text_of(earlier) != text_of(starts)
        return finish(rows, letters, covered(np.concatenate([starts[repeated], known]), scheme.window, len(letters.values)))

    by_chunk = chunked.groupBy("_chunk")
    answer = lambda sent: sent.groupBy("bucket").applyInArrow(_compare, ANSWER)
    anchors = answer(by_chunk.applyInArrow(send_anchors, SENT))
    with_answers = lambda found, make, out: by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(make, out)
    if scheme.stretches:
        stretches = with_answers(anchors, send_stretches, SENT).groupBy("bucket").applyInArrow(_compare_stretches, ANSWER)
        anchors = anchors.unionByName(stretches)
    windows = answer(with_answers(anchors, send_windows, SENT))
    return with_answers(anchors.unionByName(windows), conclude, schema)
