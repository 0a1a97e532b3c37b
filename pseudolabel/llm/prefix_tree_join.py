"""Exact join of texts by the Jaccard similarity of their word n-grams.

Method: prefix-tree join. All n-grams have one global order, from frequent to rare. A set that
shares enough with another one must share one of its few rarest n-grams, which are its index
keys. Texts that meet under a key and look alike are gathered, and each gathering stores its
ordered sets in a trie. Sets below the same branch share its prefix, so the overlaps of that
prefix with all other sets are added up once for the whole branch; a branch is left as soon as
the lengths that remain cannot link it with anything new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.linked_sets import as_nodes, close_components, exact_components, smallest_ids
from pseudolabel.llm.shingles import set_names, shingle_sets, signatures, slices
from pseudolabel.llm.storage import Scratch

MINIMA = 32
BUCKETS = 1 << 18
MISSED = 1e-10


def bucket_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many texts the n-grams of each hash bucket occur, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for low, high in slices(batch.column(0)):
                hashes, _ = shingle_sets(batch.column(0).slice(low, high - low), shingle_words)
                total += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most BUCKETS rows
    out = np.zeros(BUCKETS, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def frequency(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How usual every n-gram's bucket is; n-grams are ordered by this and then by hash."""
    return counts[(hashes % np.uint64(BUCKETS)).astype(np.int64)]


def _rarest(hashes: np.ndarray, bounds: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of which every linked set must hold one, for each set, and how many they are."""
    sizes = np.diff(bounds)
    needed = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, frequency(hashes, counts), owner))
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
    return hashes[order[place < needed[owner]]], needed


def _described(texts: DataFrame, counts: np.ndarray, percent: int, shingle_words: int) -> DataFrame:
    """Size, name, signature and index keys of every text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                hashes, bounds = shingle_sets(part.column(2), shingle_words)
                keys, needed = _rarest(hashes, bounds, counts, percent)
                raw = iter(signatures(hashes, bounds, MINIMA))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(bounds), pa.int64()), set_names(hashes, bounds),
                    pa.array([next(raw).tobytes() if n else None for n in needed], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(needed)]), pa.int32()), pa.array(keys.view(np.int64))),
                ], ["id", "text_hash", "size", "node", "signature", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {kind}, text_hash bigint, size bigint, node binary, signature binary, keys array<bigint>")


def allowed_distance(percent: int) -> int:
    """Differing minima that a pair at ``percent`` exceeds with a chance of at most ``MISSED``."""
    same = percent / 100
    chance = lambda n: math.comb(MINIMA, n) * (1 - same) ** n * same ** (MINIMA - n)
    return next(n for n in range(MINIMA + 1) if sum(map(chance, range(n + 1, MINIMA + 1))) <= MISSED)


class Trie:
    """Ordered sets as paths from a common root, walked branch by branch in depth-first order."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, usual: np.ndarray):
        grams, at, place = np.unique(hashes, return_index=True, return_inverse=True)
        from_root = np.empty(len(grams), dtype=">u4")  # frequent n-grams lie next to the root
        from_root[np.lexsort((grams, usual[at]))[::-1]] = np.arange(len(grams))
        place = from_root[place]
        paths = [np.sort(place[low:high]) for low, high in zip(bounds, bounds[1:])]
        self.sets = np.array(sorted(range(len(paths)), key=lambda i: paths[i].tobytes()), dtype=np.int64)
        self.paths = [paths[i].astype(np.int64) for i in self.sets]
        self.sizes = np.array([len(p) for p in self.paths])
        every = np.concatenate(self.paths) if self.paths else np.zeros(0, np.int64)
        by_gram = np.argsort(every, kind="stable")
        self.holders = np.repeat(np.arange(len(self.paths)), self.sizes)[by_gram]
        self.first = np.searchsorted(every[by_gram], np.arange(len(grams) + 1))

    def shared_with_next(self) -> np.ndarray:
        """Length of the path that each set has in common with the next one."""
        out = np.zeros(len(self.paths), dtype=np.int64)
        for i, (path, after) in enumerate(zip(self.paths, self.paths[1:])):
            size = min(len(path), len(after))
            differs = path[:size] != after[:size]
            out[i] = differs.argmax() if differs.any() else size
        return out

    def overlaps(self, grams: np.ndarray) -> np.ndarray:
        """How many of some n-grams each set holds."""
        times = self.first[grams + 1] - self.first[grams]
        at = np.arange(times.sum()) + np.repeat(self.first[grams] - np.cumsum(times) + times, times)
        return np.bincount(self.holders[at], minlength=len(self.paths))


def trie_links(hashes: np.ndarray, bounds: np.ndarray, usual: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all sets linked by a Jaccard similarity of ``percent`` / 100 or more.

    Walks the trie and keeps the overlaps of every open branch on a stack.
    """
    trie = Trie(hashes, bounds, usual)
    count = len(trie.paths)
    group = np.arange(count)
    left, right = [], []
    shared = trie.shared_with_next()
    stack = [(0, np.zeros(count, dtype=np.int64))]
    at = 0
    while at < count and (group != group[0]).any():
        path, size = trie.paths[at], int(trie.sizes[at])
        depth, overlap = stack[-1]
        branch = int(shared[at])
        if branch > depth:
            overlap = overlap + trie.overlaps(path[depth:branch])
            depth = branch
            stack.append((depth, overlap))
            end = at + 1 + int(np.argmax(np.append(shared[at:], -1) < depth))
            longest, least = int(trie.sizes[at:end].max()), int(trie.sizes[at:end].min())
            most = overlap + np.minimum(longest - depth, trie.sizes - overlap)
            possible = (100 + percent) * most >= percent * (trie.sizes + least)
            reached = np.concatenate([group[at:end], group[possible]])
            if (reached == reached[0]).all():  # nothing new below this branch
                at = end
                while stack[-1][0] > shared[at - 1]:
                    stack.pop()
                continue
        overlap = overlap + trie.overlaps(path[depth:])
        linked = (100 + percent) * overlap >= percent * (trie.sizes + size)
        others, firsts = np.unique(group[linked], return_index=True)
        if len(others) > 1:
            partners = np.flatnonzero(linked)[firsts[others != group[at]]]
            left.append(np.full(len(partners), at))
            right.append(partners)
            group[np.isin(group, others)] = group[at]
        while stack[-1][0] > branch:
            stack.pop()
        at += 1
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return trie.sets[np.concatenate(left)], trie.sets[np.concatenate(right)]


def join_similar(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` / 100 over their n-grams.

    A text's set holds its distinct n-grams of ``shingle_words`` words, lower-cased in A-Z and
    split at ASCII white space; a text of fewer words is one n-gram. Returns one row for each
    input row: ``id_column``, ``n_shingles`` and ``component_id``, the smallest id that the row
    reaches over links, itself included. Null or empty texts are linked with nothing and keep
    their own id. Repeated rows and rows without id are linked like others; a group without
    any id has a null ``component_id``. Other columns are ignored.

    The index misses no link. The comparison of signatures after it misses one at the very
    threshold with a chance of less than one in ten thousand million.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).cast("string").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        counts = bucket_counts(texts, shingle_words)
        described = scratch.stored(_described(texts, counts, percent, shingle_words))
        nodes = scratch.stored(as_nodes(described))
        close = close_components(nodes, allowed_distance(percent), percent, scratch)
        placed = close.join(nodes.select("node", "size", "id", "text_hash"), "node")
        links = lambda hashes, bounds: trie_links(hashes, bounds, frequency(hashes, counts), percent)
        roots = exact_components(placed, texts, shingle_words, links, scratch)
        found = scratch.stored(smallest_ids(described, nodes, roots), keep=True)
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
