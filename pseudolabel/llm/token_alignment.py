"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Method: inverted pair bitmaps. Both token sequences of a text spell the same bytes, so the
places where both end a token cut it into groups; tokens of one group are linked. Texts are
gathered into blocks of a few megabytes. A block keeps, for every pair of ids, bitmaps of
its texts: plane ``k`` marks the texts that link the pair a number of times whose bit ``k``
is set. Only words with a bit in them are stored. The planes OR-merged and popcounted give a
pair's number of texts; popcounts weighted by plane give its number of links. Blocks then
send two numbers for each pair instead of their bitmaps, and get back the corpus-wide count,
which the bitmaps hand on to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.storage import Scratch
from pseudolabel.llm.text_arrays import buffer_of
from pseudolabel.llm.token_vocabularies import Vocabulary, byte_level, pieces

BLOCK_BYTES = 8 << 20
BLOCK_TEXTS = 1 << 16
SLICE_BYTES = 1 << 20
ID_BITS, TEXT_BITS = 22, 16
WIDE_GROUP = 64


@dataclass
class Aligned:
    """Some texts' tokens side by side: ids, the group of each token and the groups of each text."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    first_group: np.ndarray


def _tokens(vocabulary: Vocabulary, encoded: list[list[int]], data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array and, for each text, whether its tokens spell its bytes."""
    counts = np.array([len(ids) for ids in encoded])
    ids = np.fromiter((i for some in encoded for i in some), np.int64, counts.sum())
    owner = np.repeat(np.arange(len(encoded)), counts)
    right = np.bincount(owner, vocabulary.sizes[ids], len(encoded)).astype(np.int64) == sizes
    wanted = np.repeat(right, sizes)
    wrong = np.flatnonzero(vocabulary.joined(ids[right[owner]]) != data[wanted])
    ends = np.cumsum(np.where(right, sizes, 0))
    right[np.searchsorted(ends, wrong, side="right")] = False
    return ids, right


def align(texts: list[str], first: Vocabulary, second: Vocabulary) -> tuple[Aligned, np.ndarray]:
    """Align non-empty texts; the second result tells which of them both tokenizers spell.

    The others have no tokens in the first result.
    """
    raw = [b" " + text.encode() for text in texts]
    data, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], dtype=np.int64)
    sides = [(v, encoded, *_tokens(v, encoded, data, sizes)) for v, encoded in ((v, v.encode(texts)) for v in (first, second))]
    right = sides[0][3] & sides[1][3]
    mark = np.zeros(sizes[right].sum() + 1, dtype=np.uint8)
    kept = []
    for bit, (vocabulary, encoded, ids, _) in enumerate(sides, 1):
        ids = ids[np.repeat(right, [len(some) for some in encoded])]
        ends = np.cumsum(vocabulary.sizes[ids])
        mark[ends] |= bit
        kept.append((ids, ends))
    shared = np.cumsum(mark == 3)
    (a, ends_a), (b, ends_b) = kept
    before = lambda ends: shared[ends] - (mark[ends] == 3)
    text_ends = np.cumsum(np.where(right, sizes, 0))
    return Aligned(a, b, before(ends_a), before(ends_b), np.concatenate([[0], shared[text_ends]])), right


def written(found: Aligned, first: Vocabulary, second: Vocabulary) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    size = int(found.first_group[-1])
    in_a, in_b = np.bincount(found.group_a, minlength=size), np.bincount(found.group_b, minlength=size)
    ends_a, ends_b = np.cumsum(in_a), np.cumsum(in_b)
    width = max(first.digits.shape[1], second.digits.shape[1])
    cells = np.zeros((len(found.a) + len(found.b), width), dtype=np.uint8)
    place_a = np.arange(len(found.a)) + (ends_b - in_b)[found.group_a]
    place_b = np.arange(len(found.b)) + ends_a[found.group_b]
    comma, bar, semicolon = b",|;"
    for vocabulary, ids, place, last, mark in ((first, found.a, place_a, ends_a + ends_b - in_b - 1, bar), (second, found.b, place_b, ends_a + ends_b - 1, semicolon)):
        digits = vocabulary.digits[ids]
        cells[place, : digits.shape[1]] = digits
        after = np.full(len(cells), comma, dtype=np.uint8)
        after[last] = mark
        cells[place, (digits > 0).sum(axis=1)] = after[place]
    used = cells > 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
    tokens = np.concatenate([[0], ends_a + ends_b])[found.first_group]
    letters = cells[used].tobytes()
    return [letters[ends[low] : max(ends[low], ends[high] - 1)] for low, high in zip(tokens, tokens[1:])]


def linked(found: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Every linked pair of a text and how often the text links it.

    A pair is a number: the first id, the second id and the text's position, each in its own bits.
    """
    size = int(found.first_group[-1])
    in_a, in_b = np.bincount(found.group_a, minlength=size), np.bincount(found.group_b, minlength=size)
    first_b = np.cumsum(in_b) - in_b
    text = np.repeat(np.arange(len(found.first_group) - 1), np.diff(found.first_group))
    small = in_a * in_b <= WIDE_GROUP
    mine = np.flatnonzero(small[found.group_a])
    group = found.group_a[mine]
    times = in_b[group]
    partner = np.arange(times.sum()) + np.repeat(first_b[group] - np.cumsum(times) + times, times)
    packed = lambda a, b, t: (a << (ID_BITS + TEXT_BITS)) | (b << TEXT_BITS) | t
    keys, counts = np.unique(packed(np.repeat(found.a[mine], times), found.b[partner], np.repeat(text[group], times)), return_counts=True)
    keys, counts = [keys], [counts]
    first_a = np.cumsum(in_a) - in_a
    for g in np.flatnonzero(~small):  # repeated ids of a wide group are counted, not listed
        a, n = np.unique(found.a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
        b, m = np.unique(found.b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
        keys.append(packed(a[:, None], b, text[g]).reshape(-1))
        counts.append((n[:, None] * m).reshape(-1))
    return added(np.concatenate(keys), np.concatenate(counts))


def added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def planes_of(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[dict]]:
    """The distinct pairs of a block and its bitmaps, plane by plane.

    A plane lists the 16-bit words that have a bit set: the pair's position, the word's and the bits.
    """
    pairs, pair = np.unique(keys >> TEXT_BITS, return_inverse=True)
    text = keys & ((1 << TEXT_BITS) - 1)
    word, bit = (pair << TEXT_BITS) | (text >> 4), (1 << (text & 15)).astype(np.uint16)
    planes = []
    for k in range(int(counts.max(initial=0)).bit_length()):
        own = np.flatnonzero(counts >> k & 1)
        words = word[own]
        heads = np.flatnonzero(np.diff(words, prepend=-1))
        bits = np.bitwise_or.reduceat(bit[own], heads) if len(heads) else bit[:0]
        planes.append({
            "pair": (words[heads] >> TEXT_BITS).astype(np.int32).tobytes(), "word": (words[heads] & 0xFFFF).astype(np.uint16).tobytes(), "bits": bits.tobytes()
        })
    return pairs, planes


def read_plane(plane: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, word and bits of every stored word of a plane."""
    return tuple(np.frombuffer(plane[name], kind) for name, kind in (("pair", np.int32), ("word", np.uint16), ("bits", np.uint16)))


def popcounts(planes: list[dict], n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of texts and number of links of each pair of a block."""
    links = np.zeros(n_pairs, np.int64)
    words, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
    for k, plane in enumerate(planes):
        pair, word, bit = read_plane(plane)
        links += np.bincount(pair, np.bitwise_count(bit), n_pairs).astype(np.int64) << k
        words.append((pair.astype(np.int64) << TEXT_BITS) | word)
        bits.append(bit)
    words, bits = np.concatenate(words), np.concatenate(bits)
    order = np.argsort(words, kind="stable")
    words, bits = words[order], bits[order]
    heads = np.flatnonzero(np.diff(words, prepend=-1))
    merged = np.bitwise_or.reduceat(bits, heads) if len(heads) else bits
    return np.bincount(words[heads] >> TEXT_BITS, np.bitwise_count(merged), n_pairs).astype(np.int64), links


def handed_on(planes: list[dict], values: np.ndarray, n_texts: int) -> np.ndarray:
    """Sum, over the links of each text, of the value of the linked pair."""
    out = np.zeros(n_texts, np.int64)
    for k, plane in enumerate(planes):
        pair, word, bits = read_plane(plane)
        for place in range(16):
            own = np.flatnonzero(bits >> place & 1)
            np.add.at(out, word[own].astype(np.int64) * 16 + place, values[pair[own]] << k)
    return out


_PLANE = "struct<pair: binary, word: binary, bits: binary>"
_PLANES = pa.list_(pa.struct([(name, pa.binary()) for name in ("pair", "word", "bits")]))
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _blocks(docs: DataFrame, first_path: str, second_path: str, with_groups: bool) -> DataFrame:
    """One row for each block of texts: what is known of every text, the pairs and their bitmaps."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(first_path), pieces(second_path)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = buffer_of(batch.column(1))
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES)))
                high = min(high, low + BLOCK_TEXTS, batch.num_rows)
                yield block(batch.slice(low, high - low), offsets[low : high + 1], number, first, second)
                low, number = high, number + 1

    def block(part: pa.RecordBatch, offsets: np.ndarray, number: int, first: Vocabulary, second: Vocabulary) -> pa.RecordBatch:
        sums = np.zeros((part.num_rows, len(_COUNTS)), np.int64)
        groups = [b""] * part.num_rows
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        low = 0
        while low < part.num_rows:
            high = min(max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES))), part.num_rows)
            texts = part.column(1).slice(low, high - low).to_pylist()
            full = np.array([i for i, text in enumerate(texts) if text], dtype=np.int64)
            if len(full):
                found, _ = align([texts[i] for i in full], first, second)
                n_groups = np.diff(found.first_group)
                text = np.repeat(np.arange(len(full)), n_groups)
                in_a, in_b = np.bincount(found.group_a, minlength=len(text)), np.bincount(found.group_b, minlength=len(text))
                for column, values in enumerate((in_a, in_b, np.ones_like(in_a), in_a * in_b)):
                    np.add.at(sums[:, column], full[text] + low, values)
                for i, listed in zip(full, written(found, first, second)):
                    groups[i + low] = listed
                some, n = linked(found)
                owner = some & ((1 << TEXT_BITS) - 1)
                keys.append(some - owner + full[owner] + low)
                counts.append(n)
            low = high
        pairs, planes = planes_of(*added(np.concatenate(keys), np.concatenate(counts)))
        n_docs, n_links = popcounts(planes, len(pairs))
        listed = pa.array([g.decode() if with_groups else hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string())
        rows = pa.StructArray.from_arrays([part.column(0), *map(pa.array, sums.T), listed], names=["id", *_COUNTS, "groups"])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))
        columns = [pa.array([number]), one(rows), one(pairs), one(n_docs), one(n_links), pa.array([planes], _PLANES)]
        return pa.RecordBatch.from_arrays(columns, ["block", "rows", "pairs", "n_docs", "n_links", "planes"])

    kind = docs.schema["id"].dataType.simpleString()
    row = f"struct<id: {kind}, {', '.join(f'{name}: bigint' for name in _COUNTS)}, groups: string>"
    lists = "pairs array<bigint>, n_docs array<bigint>, n_links array<bigint>"
    return docs.mapInArrow(describe, f"block bigint, rows array<{row}>, {lists}, planes array<{_PLANE}>")


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text", with_groups: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level BPE (A) with a sentencepiece model (B) over all texts.

    Both files must be readable under the same path on every executor. A blank is put in front
    of each text, as B does by itself.

    The first result has a row for every input row: ``id_column``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (linked token occurrences), ``n_best`` (links whose pair is in as
    many texts as any pair of its A id), ``count_sum`` (texts that hold the pair, summed over
    links) and ``groups``: the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``, or that
    string itself if ``with_groups``. Null and empty texts, and texts that a tokenizer does not
    spell byte by byte, have zeros and ''. The second result lists all pairs of the corpus:
    ``a``, ``b``, ``n_docs``, ``n_links``. Repeated rows count each; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def score(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        rows = chunk.column("rows").combine_chunks().values
        planes = chunk.column("planes")[0].as_py()
        order = np.argsort(counted.column("pair").to_numpy())
        values = [handed_on(planes, counted.column(name).to_numpy().astype(np.int64)[order], len(rows)) for name in ("best", "total")]
        fields = dict(zip([f.name for f in rows.type], rows.flatten()))
        columns = [fields["id"], *[fields[name] for name in _COUNTS], *map(pa.array, values), fields["groups"]]
        return pa.table(columns, names=[f"c{i}" for i in range(len(columns))])

    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.stored(_blocks(texts, byte_level_path, piece_path, with_groups))
        held = blocks.select(F.col("block").alias("holder"), F.explode(F.arrays_zip("pairs", "n_docs", "n_links")).alias("p"))
        held = held.select("holder", F.col("p.pairs").alias("pair"), "p.n_docs", "p.n_links")
        totals = held.groupBy("pair").agg(F.sum("n_docs").alias("total"), F.sum("n_links").alias("links"))
        totals = scratch.stored(totals.withColumn("a", F.shiftright("pair", ID_BITS)), keep=True)
        highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
        rated = totals.join(highest, "a").select("pair", "total", (F.col("total") == F.col("highest")).cast("bigint").alias("best"))
        counted = held.select("holder", "pair").join(rated, "pair")
        numbers = ", ".join(f"c{i} bigint" for i in range(1, 7))
        scored = blocks.select("block", "rows", "planes").groupBy("block").cogroup(counted.groupBy("holder")).applyInArrow(score, f"c0 {kind}, {numbers}, c7 string")
        names = [id_column, *_COUNTS, "n_best", "count_sum", "groups"]
        result = scratch.stored(scored.toDF(*names), keep=True)
    pairs = totals.select("a", F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), F.col("total").alias("n_docs"), F.col("links").alias("n_links"))
    return result, pairs
