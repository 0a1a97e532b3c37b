"""Category index: features with few distinct values become categories with codes.

A feature is categorical when it takes at most ``m`` distinct values; its values are
coded ``0..n-1`` with ``0.0`` first (code 0) when it occurs and the others ascending.
Distinct values are counted exactly, after a cheap approximate pass drops features
that are clearly high-cardinality, so continuous columns never shuffle their distinct
values in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import bounded

# An approximate distinct count above this multiple of m rules a feature out. The
# sketch is exact at these small cardinalities, the margin keeps the rule safe.
_APPROX_MARGIN = 4


def code_values(values: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., value, code)`` from distinct ``(keys..., value)``: 0.0 first, then ascending."""
    order = Window.partitionBy(*keys).orderBy(
        (F.col("value") != F.lit(0.0)).cast("int"), F.col("value")
    )
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def sparse_categories(clean: DataFrame, num_features: DataFrame, m: int) -> DataFrame:
    """Categorical features of sparse rows, per dataset: ``dataset, feat_index, value, code``.

    A row without an entry at ``i`` has value 0.0 there. ``num_features`` is
    ``(dataset, num_features)``; features no row holds are all-zero, one category.
    """
    ent = V.explode_entries(clean, ["dataset"])
    rows = clean.groupBy("dataset").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per feature, stored as every step below starts from it
    stats = session.cut(ent.groupBy("dataset", "feat_index").agg(
        F.count(F.lit(1)).alias("_held"),
        F.approx_count_distinct("value", 0.01).alias("_approx"),
    ))
    candidates = stats.filter(F.col("_approx") <= F.lit(_APPROX_MARGIN * m))
    distinct = (
        ent.join(bounded(candidates.select("dataset", "feat_index")), ["dataset", "feat_index"], "left_semi")
        .select("dataset", "feat_index", "value")
        .distinct()
    )
    # a zero value occurs where some row lacks the entry
    zeros = (
        candidates.join(bounded(rows), "dataset")
        .filter(F.col("_held") < F.col("_rows"))
        .select("dataset", "feat_index", F.lit(0.0).alias("value"))
    )
    all_features = bounded(num_features.join(rows, "dataset", "left_semi")).select(
        "dataset", F.explode(F.sequence(F.lit(0), F.col("num_features") - 1)).alias("feat_index")
    )
    never_held = all_features.join(stats, ["dataset", "feat_index"], "left_anti").select(
        "dataset", "feat_index", F.lit(0.0).alias("value")
    )
    values = session.cut(distinct.unionByName(zeros).unionByName(never_held))
    counts = values.groupBy("dataset", "feat_index").agg(F.count(F.lit(1)).alias("_n"))
    kept = values.join(counts.filter(F.col("_n") <= m), ["dataset", "feat_index"])
    return code_values(kept.select("dataset", "feat_index", "value"), ["dataset", "feat_index"])


def column_categories(df: DataFrame, columns: list[str], m: int) -> DataFrame:
    """Categorical numeric columns of a wide table: ``feature, value, code``.

    NULLs are not values; repeated rows add no values. All columns are unpivoted in
    one pass and counted per feature with map-side combining.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_c")
    ).select("_c.feature", "_c.value").filter(F.col("value").isNotNull())
    stats = stacked.groupBy("feature").agg(F.approx_count_distinct("value", 0.01).alias("_approx"))
    candidates = stats.filter(F.col("_approx") <= F.lit(_APPROX_MARGIN * m)).select("feature")
    distinct = stacked.join(F.broadcast(candidates), "feature", "left_semi").distinct()
    counts = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("_n"))
    kept = distinct.join(counts.filter(F.col("_n") <= m), "feature").select("feature", "value")
    return code_values(kept, ["feature"])
