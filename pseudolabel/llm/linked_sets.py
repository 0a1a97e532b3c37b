"""From index keys to groups of linked texts, without listing the pairs of a group.

Texts are nodes named by their shingle set, so copies are one node. An index gives each node
some keys, chosen so that every linked pair shares one. Two steps follow:

1. Members of a key are compared by signature inside one task, which returns a spanning
   forest of the close ones. The components of all forests hold every link inside them.
2. The texts of each such component meet once, in one task, and are compared exactly.

A key or component too large for a task is cut into tiles, and every two tiles meet. All
that leaves a task are the edges of forests: fewer than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.components import components
from pseudolabel.llm.shingles import fixed_width, shingle_sets
from pseudolabel.llm.storage import Scratch

TILE_NODES = 4096
TILE_SHINGLES = 1 << 21

# edges (two arrays of positions) of a forest that spans the linked sets, given all hashes and each set's bounds
Links = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def close_forest(signatures: np.ndarray, sizes: np.ndarray, distance: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the pairs that differ in at most ``distance`` minima and have similar sizes."""
    left, right = [], []
    open_nodes = np.arange(len(sizes))
    waiting: list[int] = []
    while len(open_nodes):
        if not waiting:
            waiting, open_nodes = [int(open_nodes[0])], open_nodes[1:]
        node = waiting.pop()
        low, high = np.minimum(sizes[open_nodes], sizes[node]), np.maximum(sizes[open_nodes], sizes[node])
        near = 100 * low >= percent * high
        near[near] = (signatures[open_nodes[near]] != signatures[node]).sum(axis=1) <= distance
        found = open_nodes[near]
        left.append(np.full(len(found), node))
        right.append(found)
        waiting += found.tolist()
        open_nodes = open_nodes[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, as tables of whole groups and the bounds of these groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = fixed_keys(batch.column(0))
        changed = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and fixed_keys(held[-1].column(0).slice(held[-1].num_rows - 1))[0] != keys[0]:
            yield _bounded(held)
            held = []
        if len(changed):
            yield _bounded([*held, batch.slice(0, changed[-1])])
            held = [batch.slice(changed[-1])]
        else:
            held.append(batch)
    if held:
        yield _bounded(held)


def fixed_keys(column: pa.Array) -> np.ndarray:
    """The values of a column of integers."""
    return column.to_numpy(zero_copy_only=False)


def _bounded(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _tiled(rows: DataFrame, key: Column, tiles: Column) -> DataFrame:
    """Add ``meeting``: a number for each two tiles of a key, which every row of either gets."""
    rows = rows.withColumn("_key", key).withColumn("_tiles", tiles.cast("int"))
    rows = rows.withColumn("_tile", F.pmod(F.xxhash64("node", F.lit(7)), F.col("_tiles")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    meeting = F.xxhash64("_key", F.least("_tile", "_other"), F.greatest("_tile", "_other"))
    return rows.withColumn("meeting", meeting).drop("_key", "_tiles", "_tile", "_other")


def _met(rows: DataFrame, *columns: str) -> DataFrame:
    """All rows of a meeting next to each other in one partition."""
    return rows.select("meeting", *columns).repartition("meeting").sortWithinPartitions("meeting")


def close_components(nodes: DataFrame, distance: int, percent: int, scratch: Scratch) -> DataFrame:
    """Components of the nodes that share a key and have close signatures: ``node`` and ``root``, roots included.

    ``nodes`` has ``node``, ``size``, ``signature`` and the array ``keys``. Keys held by the same
    nodes as another key are left out, as they would give the same forest.
    """

    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_group(batches):
            names, sizes = table.column(1).combine_chunks(), table.column(2).to_numpy()
            minima = fixed_width(table.column(3), np.uint32)
            low = bounds[:-1][np.diff(bounds) == 2]  # most keys have two nodes: compare these all at once
            near = 100 * np.minimum(sizes[low], sizes[low + 1]) >= percent * np.maximum(sizes[low], sizes[low + 1])
            near &= (minima[low] != minima[low + 1]).sum(axis=1) <= distance
            left, right = [low[near]], [low[near] + 1]
            for i in np.flatnonzero(np.diff(bounds) > 2):
                a, b = close_forest(minima[bounds[i] : bounds[i + 1]], sizes[bounds[i] : bounds[i + 1]], distance, percent)
                left.append(a + bounds[i])
                right.append(b + bounds[i])
            yield pa.RecordBatch.from_arrays([names.take(pa.array(np.concatenate(side).astype(np.int64))) for side in (left, right)], ["a", "b"])

    entries = nodes.select("node", F.explode("keys").alias("key"))
    held = entries.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")).where("n > 1")
    held = held.groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n")
    shared = scratch.stored(entries.join(held, "key"))
    shared = shared.join(nodes.select("node", "size", "signature"), "node")
    meetings = _met(_tiled(shared, F.col("key"), F.ceil(F.col("n") / TILE_NODES)), "node", "size", "signature")
    found = components(meetings.mapInArrow(span, "a binary, b binary"), scratch)
    return scratch.stored(found.unionByName(found.select(F.col("root").alias("node"), "root").distinct()))


def exact_components(placed: DataFrame, texts: DataFrame, shingle_words: int, links: Links, scratch: Scratch) -> DataFrame:
    """Components of exactly linked texts inside the given ones: ``node`` and ``root``, for all nodes but the roots.

    ``placed`` has ``node``, ``root``, ``size`` and the ``id`` and ``text_hash`` of one of the
    node's rows; ``texts`` has ``id``, ``text_hash`` and ``text``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in by_group(batches):
            names = table.column(1).combine_chunks()
            for low, high in zip(bounds, bounds[1:]):
                hashes, firsts = shingle_sets(table.column(2).slice(low, high - low), shingle_words)
                a, b = links(hashes, firsts)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(side.astype(np.int64) + low)) for side in (a, b)], ["a", "b"])

    weights = placed.groupBy("root").agg(F.sum("size").alias("weight"))
    tiled = _tiled(placed.join(weights, "root"), F.col("root"), F.ceil(F.col("weight") / TILE_SHINGLES))
    wanted = tiled.groupBy("node", F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("meeting").alias("meetings"))
    same = texts["id"].eqNullSafe(F.col("_id")) & (texts["text_hash"] == F.col("_hash"))
    found = texts.join(wanted, same).select("node", "meetings", "text").dropDuplicates(["node"])
    found = found.select(F.explode("meetings").alias("meeting"), "node", "text")
    return scratch.stored(components(_met(found, "node", "text").mapInArrow(compare, "a binary, b binary"), scratch))


def smallest_ids(described: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``id``, ``size`` and ``component_id`` of every row: the smallest id among its component's rows.

    Rows without a set keep their own id.
    """
    root_of = nodes.select("node", F.col("least_id").alias("id")).join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    smallest = root_of.groupBy("root").agg(F.min("id").alias("component_id"))
    member = root_of.select("node", "root").join(smallest, "root").select("node", "component_id")
    result = described.select("id", "size", "node").join(member, "node", "left")
    return result.select("id", "size", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def as_nodes(described: DataFrame) -> DataFrame:
    """One row for each distinct set: its smallest id, one of its rows and what describes the set."""
    sets = described.where("node is not null")
    return sets.groupBy("node").agg(
        F.min("id").alias("least_id"), F.min(F.struct("id", "text_hash")).alias("row"),
        F.first("size").alias("size"), F.first("signature").alias("signature"), F.first("keys").alias("keys"),
    ).select("node", "least_id", "row.id", "row.text_hash", "size", "signature", "keys")
