"""Rows sharing one feature vector, the unit of removal by features.

Two clean rows share a vector when they are in the same dataset and hold the same
non-zero entries; clean vectors are canonical (sorted, no zeros), so the arrays
themselves are the key. Group statistics come from a map-side-combined aggregate;
they are joined back to the rows with hot vectors split off and broadcast, so one
vector held by a large share of all rows does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.functions.joins import BROADCAST_ROWS

VECTOR_KEY = ["dataset", "feat_idx", "feat_val"]


def skew_split_join(
    rows: DataFrame, stats: DataFrame, key: list[str], size_col: str, hot_rows: int
) -> DataFrame:
    """Inner join ``rows`` with per-key ``stats``; keys with more than ``hot_rows`` rows
    are joined by broadcast (there are at most ``total / hot_rows`` of them), the rest
    by a shuffle join."""
    hot = stats.filter(F.col(size_col) > hot_rows)
    if hot.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return rows.join(stats, key)
    hot_b = F.broadcast(hot)
    cold = stats.filter(F.col(size_col) <= hot_rows)
    hot_part = rows.join(hot_b, key)
    cold_rows = rows.join(F.broadcast(hot.select(*key)), key, "left_anti")
    return hot_part.unionByName(cold_rows.join(cold, key))


def duplicate_vector_groups(clean: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Clean rows whose vector is shared: group size, labelled rows, distinct labels."""
    stats = clean.groupBy(*VECTOR_KEY).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count("label").alias("labelled_rows"),
        F.countDistinct("label").cast("int").alias("distinct_labels"),
    ).filter(F.col("group_size") >= 2)
    joined = skew_split_join(
        clean.select("sample_id", *VECTOR_KEY), stats, VECTOR_KEY, "group_size", hot_rows
    )
    return joined.select("sample_id", "dataset", "group_size", "labelled_rows", "distinct_labels")
