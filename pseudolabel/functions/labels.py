"""The label dictionary: classes numbered by falling frequency.

Every model compared on a dataset shares one dictionary, fitted on the starting
labelled rows only. Index 0 is the most frequent class; equal counts go to the
smaller label value first. Pseudo-labels are written as decoded class values unless
a caller asks for index space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_index(labelled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., label, label_index, rows)`` from rows with a non-NULL ``label``.

    The count is a map-side-combined aggregate; the window runs over the aggregated
    table, which has one row per class.
    """
    keys = keys or ["dataset"]
    counts = (
        labelled.filter(F.col("label").isNotNull())
        .groupBy(*keys, "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy(*keys).orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int")).select(
        *keys, "label", "label_index", "rows"
    )


def multi_class_keys(dictionary: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys whose dictionary holds at least two classes."""
    keys = keys or ["dataset"]
    return (
        dictionary.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("classes"))
        .filter(F.col("classes") >= 2)
        .select(*keys)
    )
