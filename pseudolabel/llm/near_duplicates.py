"""Groups of documents whose word shingles are nearly the same.

Method: MinHash signatures searched with a multi-index Hamming join. A signature holds 32
minima, cut into eight chunks of four. By the pigeonhole principle two signatures that
differ in at most 15 minima have a chunk with at most one difference, so each chunk is
indexed four times, each time without one of its minima: every pair within that distance
meets under a key. Texts that meet and have close signatures are gathered, and each gathering
is compared on the full shingle sets.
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
from pseudolabel.llm.text_arrays import mixed

CHUNKS, CHUNK = 8, 4
MINIMA = CHUNKS * CHUNK
SURE_DISTANCE = 2 * CHUNKS - 1


def _keys(minima: np.ndarray) -> np.ndarray:
    """Index keys: every chunk with each of its minima left out in turn."""
    chunks = minima.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.empty((len(chunks), CHUNKS, CHUNK), dtype=np.uint64)
    for out in range(CHUNK):
        h = np.full(chunks.shape[:2], out + 1, dtype=np.uint64) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK)
        for i in range(CHUNK):
            if i != out:
                h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + chunks[:, :, i])
        keys[:, :, out] = h
    return keys.reshape(-1, MINIMA)


def _described(texts: DataFrame, size: int) -> DataFrame:
    """Size, name, signature and index keys of every text's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                hashes, bounds = shingle_sets(part.column(2), size)
                minima = signatures(hashes, bounds, MINIMA)
                full = np.diff(bounds) > 0
                lists = np.concatenate([[0], np.cumsum(full)]).astype(np.int32) * MINIMA
                rows = iter(minima)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    part.column(1),
                    pa.array(np.diff(bounds), pa.int64()),
                    set_names(hashes, bounds),
                    pa.array([next(rows).tobytes() if f else None for f in full], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(_keys(minima).reshape(-1).view(np.int64))),
                ], ["id", "text_hash", "size", "node", "signature", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {kind}, text_hash bigint, size bigint, node binary, signature binary, keys array<bigint>")


def max_distance(percent: int) -> int:
    """Differing minima up to which a pair is worth an exact check.

    Pairs at the similarity go beyond it at most as rarely as they share no index key.
    """
    same = percent / 100
    unseen = (1 - same**CHUNK - CHUNK * same ** (CHUNK - 1) * (1 - same)) ** CHUNKS
    chance = lambda n: math.comb(MINIMA, n) * (1 - same) ** n * same ** (MINIMA - n)
    return next(n for n in range(SURE_DISTANCE, MINIMA + 1) if sum(map(chance, range(n + 1, MINIMA + 1))) <= unseen)


def similar_links(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a forest that spans all sets linked by a Jaccard similarity of ``percent`` / 100.

    Goes through the graph breadth first, so every set is compared only with those that no
    earlier one reached.
    """
    _, grams = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    held = np.zeros(len(grams) + 1, dtype=bool)
    open_sets, open_grams = np.arange(len(sizes)), grams
    waiting: list[int] = []
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(open_sets):
        fresh = not waiting
        at = int(open_sets[0]) if fresh else waiting.pop()
        own = grams[bounds[at] : bounds[at + 1]]
        held[own] = True
        sums = np.concatenate([[0], np.cumsum(held[open_grams])])
        held[own] = False
        ends = np.cumsum(sizes[open_sets])
        shared = sums[ends] - sums[ends - sizes[open_sets]]
        linked = 100 * shared >= percent * (sizes[open_sets] + sizes[at] - shared)
        found = open_sets[linked]
        found = found[found != at]
        left.append(np.full(len(found), at))
        right.append(found)
        waiting += found.tolist()
        if linked.any():
            open_grams = open_grams[np.repeat(~linked, sizes[open_sets])]
            open_sets = open_sets[~linked]
    return np.concatenate(left), np.concatenate(right)


def near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct shingles of ``shingle_words`` words, lower-cased in
    A-Z and split at ASCII white space. Returns ``id_column``, ``n_shingles`` and
    ``component_id``, the smallest id that the document reaches over links, itself included;
    one row per input row. Null or empty texts are linked with nothing and keep their own id.
    Rows with equal sets are always linked, also where they share an id or have none; a
    group without any id has a null ``component_id``. Other columns are ignored.

    Two documents at exactly 85 percent are missed with a chance of about 3 in 100 million, at
    exactly 80 percent of about 1.3 in a million.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).cast("string").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        described = scratch.stored(_described(texts, shingle_words))
        nodes = scratch.stored(as_nodes(described))
        close = close_components(nodes, max_distance(percent), percent, scratch)
        placed = close.join(nodes.select("node", "size", "id", "text_hash"), "node")
        roots = exact_components(placed, texts, shingle_words, lambda hashes, bounds: similar_links(hashes, bounds, percent), scratch)
        found = scratch.stored(smallest_ids(described, nodes, roots), keep=True)
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
