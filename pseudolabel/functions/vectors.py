"""Column expressions over sparse vectors held as paired arrays.

A sample's vector is two columns, ``feat_idx ARRAY<INT>`` (0-based) and
``feat_val ARRAY<DOUBLE>``, paired by position. Everything here is a built-in
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def entries(idx: Column, val: Column) -> Column:
    """``ARRAY<STRUCT<i INT, v DOUBLE>>`` pairing two arrays by position."""
    return F.transform(idx, lambda i, p: F.struct(i.alias("i"), F.get(val, p).alias("v")))


def canonical(idx: Column, val: Column) -> Column:
    """Entries sorted by index with zero values dropped (order of input irrelevant)."""
    return F.array_sort(F.filter(entries(idx, val), lambda e: e["v"] != F.lit(0.0)))


def with_canonical_vector(df: DataFrame) -> DataFrame:
    """``df`` with ``feat_idx`` and ``feat_val`` in canonical form; most rows arrive in it and are left alone.

    Every index of a row must occur once.
    """
    idx, val = F.col("feat_idx"), F.col("feat_val")
    tidy = ~F.array_contains(val, F.lit(0.0)) & (F.sort_array(idx) == idx) & (F.size(idx) == F.size(val))
    mended = df.withColumn("_mended", F.when(tidy, F.lit(None)).otherwise(canonical(idx, val)))
    return mended.withColumns(
        {"feat_idx": F.coalesce(F.col("_mended.i"), idx), "feat_val": F.coalesce(F.col("_mended.v"), val)}
    ).drop("_mended")


def entry_indices(ent: Column) -> Column:
    return F.transform(ent, lambda e: e["i"])


def entry_values(ent: Column) -> Column:
    return F.transform(ent, lambda e: e["v"])


def explode_entries(df: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """One row per (row, vector entry): ``keep`` columns plus ``feat_index``, ``value``.

    With ``outer`` a row with an empty vector yields one row whose entry is NULL.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return df.select(*keep, F.col("feat_val").alias("_values"), gen("feat_idx").alias("_place", "feat_index")).select(
        *keep, "feat_index", F.get("_values", F.col("_place")).alias("value")
    )


def dense_array(idx: Column, val: Column, size: Column | int) -> Column:
    """A canonical vector as a dense ``ARRAY<DOUBLE>`` of length ``size``.

    Each entry is put behind the zeros since the entry before, so a row costs one pass.
    """
    size_col = F.lit(size) if isinstance(size, int) else size
    inside = F.filter(F.coalesce(idx, F.array().cast("array<int>")), lambda i: i < size_col)
    zeros = lambda last, until: F.array_repeat(F.lit(0.0), until - F.coalesce(last, F.lit(-1)) - 1)
    # only plain columns in here: anything else would be computed again for each entry
    filled = F.transform(inside, lambda i, p: F.concat(zeros(F.get(idx, p - 1), i), F.array(F.coalesce(F.get(val, p), F.lit(0.0)))))
    return F.concat(F.flatten(filled), zeros(F.array_max(inside), size_col))


def vector_parts(idx: Column, val: Column, size: Column | int) -> Column:
    """A canonical vector in the layout in which Spark ML stores sparse vectors.

    ``session.cut`` and ``Scratch.stored`` read such a column back as a vector for estimators, so
    no row is spread out over all features of its dataset.
    """
    size_col = F.lit(size) if isinstance(size, int) else size
    idx, val = F.coalesce(idx, F.array().cast("array<int>")), F.coalesce(val, F.array().cast("array<double>"))
    # indices ascend, so those beyond the size are the last ones
    inside = F.size(idx) - F.when(F.array_max(idx) >= size_col, F.size(F.filter(idx, lambda i: i >= size_col))).otherwise(0)
    cut = lambda array: F.when(inside < F.size(idx), F.slice(array, F.lit(1), inside)).otherwise(array)
    return F.struct(F.lit(0).cast("tinyint").alias("type"), size_col.cast("int").alias("size"), cut(idx).alias("indices"), cut(val).alias("values"))


def select_positions(idx: Column, val: Column, positions: Column) -> Column:
    """Entries of a view given by an index list: ``ARRAY<STRUCT<i=pos, v>>``.

    Position ``p`` of the list holding index ``k`` yields the row's entry at ``k``;
    absent indices and zero values give nothing, repeated indices fill every
    position they are listed at.
    """
    # searching the few indices of a row beats a map, which would be built again for each position
    value = lambda k: F.get(val, (F.array_position(idx, k) - 1).cast("int"))
    picked = F.transform(positions, lambda k, p: F.struct(p.alias("i"), value(k).alias("v")))
    return F.filter(picked, lambda e: e["v"].isNotNull() & (e["v"] != F.lit(0.0)))


def select_range(idx: Column, val: Column, start: Column, stop: Column) -> Column:
    """Entries with ``start <= index < stop``, rebased to ``index - start``."""
    inside = F.filter(entries(idx, val), lambda e: (e["i"] >= start) & (e["i"] < stop))
    return F.transform(inside, lambda e: F.struct((e["i"] - start).alias("i"), e["v"].alias("v")))
