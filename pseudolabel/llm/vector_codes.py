"""Product quantisation of vectors with exact integer codebooks.

Method: Lloyd's algorithm over partition-local cover trees. Vectors are cut into parts,
and every block of a few thousand vectors keeps one tree for each part. A round hands
whole subtrees to a codebook entry where the triangle inequality allows it and adds their
cumulative sums; only what stays ambiguous is compared point by point. A block then sends
one sum for each entry it used, so a round shuffles codebooks and never vectors.

Everything is computed in integers: the result depends neither on the number of
partitions nor on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.cover_trees import CoverTree, plant
from pseudolabel.llm.storage import Scratch

SCALE = 1024
LIMIT = 1 << 20
BLOCK = 4096
_TREE = pa.struct([(name, pa.binary()) for name in ("place", "points", "ancestors")])


def _whole(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows without null or non-finite components, where each begins and all components as integers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    rows = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
    with np.errstate(invalid="ignore"):
        whole = np.clip(np.floor(np.nan_to_num(flat) * SCALE), -LIMIT, LIMIT)
    return rows, ends - sizes, whole


def _first_entries(vectors: DataFrame, entries: int) -> np.ndarray:
    """Integer components of the vectors with the smallest ids, all as long as the very first one."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, whole = _whole(batch.column(1))
            order = pc.sort_indices(batch.column(0).take(rows), null_placement="at_end").to_numpy()
            rows = rows[order]
            sizes = pc.list_value_length(batch.column(1).take(rows)).to_numpy(zero_copy_only=False)
            lists = [whole[starts[r] : starts[r] + n].astype(np.int64) for r, n in zip(rows, sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(lists, pa.list_(pa.int64()))], ["id", "whole"])

    kind = vectors.schema["id"].dataType.simpleString()
    found = vectors.select("id", "vector").mapInArrow(clean, f"id {kind}, whole array<bigint>")
    by_id = F.col("id").asc_nulls_last(), F.col("whole")
    first = found.orderBy(*by_id).limit(1).collect()
    if not first:
        return np.zeros((0, 0))
    alike = found.where(F.size("whole") == len(first[0]["whole"]))
    return np.array([r["whole"] for r in alike.orderBy(*by_id).limit(entries).collect()], dtype=np.float64)


def _planted(vectors: DataFrame, width: int, bounds: Sequence[int]) -> DataFrame:
    """One row for each block: its rows and, for every part, the rows' order and their cover tree."""

    def block(rows: pa.Array, points: np.ndarray) -> pa.RecordBatch:
        trees = []
        for low, high in zip(bounds, bounds[1:]):
            order, ancestors = plant(points[:, low:high])
            part = points[order, low:high].astype(np.int32)
            trees.append({"place": order.astype(np.int32).tobytes(), "points": part.tobytes(), "ancestors": ancestors.astype(np.int32).tobytes()})
        lists = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        return pa.RecordBatch.from_arrays([lists, pa.array([trees], pa.list_(_TREE))], ["rows", "trees"])

    def plant_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, points, held = [], [], 0
        for batch in batches:
            rows, starts, whole = _whole(batch.column(1))
            sizes = pc.list_value_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
            rows = rows[sizes[rows] == width]
            for low in range(0, len(rows), BLOCK):
                some = rows[low : low + BLOCK]
                kept.append(batch.column(0).take(pa.array(some)))
                points.append(whole[starts[some][:, None] + np.arange(width)])
                held += len(some)
                if held >= BLOCK:
                    yield block(pa.concat_arrays(kept), np.concatenate(points))
                    kept, points, held = [], [], 0
        if held:
            yield block(pa.concat_arrays(kept), np.concatenate(points))

    kind = vectors.schema["row"].dataType.simpleString()
    tree = "struct<place: binary, points: binary, ancestors: binary>"
    return vectors.select("row", "vector").mapInArrow(plant_all, f"rows array<{kind}>, trees array<{tree}>")


def _trees(batch: pa.RecordBatch, column: int, bounds: Sequence[int]) -> Iterator[list[tuple[np.ndarray, CoverTree]]]:
    """The rows' places and the cover tree of every part, block by block."""
    for trees in batch.column(column):
        found = []
        for tree, low, high in zip(trees, bounds, bounds[1:]):
            place, points, ancestors = (np.frombuffer(tree[name].as_py(), np.int32) for name in ("place", "points", "ancestors"))
            found.append((place, CoverTree(points.reshape(-1, high - low), ancestors.reshape(-1, len(place)))))
        yield found


def _moved(blocks: DataFrame, codebooks: list[np.ndarray], bounds: Sequence[int]) -> list[np.ndarray]:
    """Every entry replaced by the floor of its points' mean; unused entries stay."""
    widest = max(np.diff(bounds))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [(np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)) for book in codebooks]
        for batch in batches:
            for trees in _trees(batch, 0, bounds):
                for (_, tree), book, (counts, sums) in zip(trees, codebooks, totals):
                    _, n, s = tree.assign(book)
                    counts += n
                    sums += s.astype(np.int64)
        for part, (counts, sums) in enumerate(totals):
            used = np.flatnonzero(counts)
            values = np.zeros((len(used), widest), np.int64)
            values[:, : sums.shape[1]] = sums[used]
            columns = [np.full(len(used), part), used, counts[used], *values.T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(widest)]]
    sums = blocks.select("trees").mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
    moved = [book.copy() for book in codebooks]
    # one row for each codebook entry, however many vectors there are
    for row in sums.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]]).collect():
        book = moved[row["part"]]
        book[row["entry"]] = [row[3 + i] // row["n"] for i in range(book.shape[1])]
    return moved


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", others: Sequence[str] = (),
    parts: int = 4, entries: int = 256, rounds: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Code each vector by the nearest codebook entry of each of its ``parts``.

    A component ``x`` counts as ``floor(1024 * x)``. The codebooks start as the ``entries``
    vectors with the smallest ids and are moved ``rounds`` times. Returns ``id_column``, the
    columns ``others``, ``code`` (entry numbers in part order, two hex digits each) and
    ``error`` (squared distances summed over the parts), and the codebooks themselves.

    Left out are null and empty vectors, vectors with a null or non-finite component and those
    not as long as the kept vector with the smallest id. Components beyond +-1024 count as
    +-1024. Repeated rows are coded each; rows without id come last in the choice of first
    entries. An empty table gives no rows and no codebooks. ``entries`` is at most 256.
    """
    row = F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate((id_column, *others))])
    vectors = vectors.select(F.col(id_column).alias("id"), row.alias("row"), F.col(vector_column).alias("vector"))
    first = _first_entries(vectors, entries)
    width = first.shape[1]
    bounds = [width * i // parts for i in range(parts + 1)]
    codebooks = [first[:, low:high] for low, high in zip(bounds, bounds[1:])] if len(first) else []
    kind = vectors.schema["row"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), _trees(batch, 1, bounds)):
                digits = np.empty((len(rows), parts), np.uint8)
                errors = np.zeros(len(rows), np.int64)
                for part, ((place, tree), book) in enumerate(zip(trees, codebooks)):
                    chosen, _, _ = tree.assign(book)
                    gaps = tree.points - book[chosen]
                    digits[place, part] = chosen
                    errors[place] += np.einsum("ij,ij->i", gaps, gaps).astype(np.int64)
                codes = digits.tobytes().hex()
                codes = [codes[i : i + 2 * parts] for i in range(0, len(codes), 2 * parts)]
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(codes, pa.string()), pa.array(errors)], ["row", "code", "error"])

    with Scratch(vectors.sparkSession) as scratch:
        blocks = scratch.stored(_planted(vectors, width, bounds))
        for _ in range(rounds if codebooks else 0):
            codebooks = _moved(blocks, codebooks, bounds)
        coded = scratch.stored(blocks.select("rows", "trees").mapInArrow(code, f"row {kind}, code string, error bigint"), keep=True)
    names = [F.col(f"row.c{i}").alias(name) for i, name in enumerate((id_column, *others))]
    return coded.select(*names, "code", "error"), [book.astype(np.int64) for book in codebooks]
