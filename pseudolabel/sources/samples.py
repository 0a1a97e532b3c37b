"""Validation and normalisation of delivered samples.

``samples`` arrives dirty: copies of a sample, damaged vectors, labels coded in
several ways. ``validate_samples`` assigns every distinct sample one outcome: clean
(``reason`` NULL) or the first rule it breaks. ``clean_samples`` and
``sample_quarantine`` are the two halves, so every distinct sample lands in exactly
one of them.

Labels: a label is unlabelled when it is NULL, NaN or the dataset's sentinel; it is a
class when it is listed in ``datasets.classes`` (``-0.0`` counts as ``0.0``). A dataset
without sentinel (``census_pm``) keeps ``-1.0`` as a real class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import bounded

# Most repeated ids that every task may hold (8 bytes each and the table around them).
REPEATED_IDS = 4_000_000

CLEAN_COLUMNS = [
    "sample_id",
    "dataset",
    "source",
    "label",
    "labelled",
    "feat_idx",
    "feat_val",
    "num_features",
    "created_at",
    "loaded_at",
]


def normalised_label(label: Column) -> Column:
    """``label`` with ``-0.0`` written as ``0.0``."""
    return F.when(label == F.lit(0.0), F.lit(0.0)).otherwise(label)


def is_unmarked(label: Column, sentinel: Column) -> Column:
    """True for a label meaning "unlabelled": NULL, NaN or the sentinel."""
    return label.isNull() | F.isnan(label) | (sentinel.isNotNull() & (label == sentinel))


def is_class(label: Column, classes: Column) -> Column:
    return label.isNotNull() & ~F.isnan(label) & F.array_contains(classes, normalised_label(label))


def dataset_info(datasets: DataFrame) -> DataFrame:
    return datasets.select(
        "dataset",
        F.col("num_features").alias("ds_num_features"),
        "classes",
        "sentinel",
        F.lit(True).alias("_known"),
    )


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row for each ``key``, as ``dropDuplicates`` leaves them.

    Only ids are counted at first. Rows whose id occurs once stay where they are; the others, few
    in most tables, are shuffled and sorted with their vectors. A table that is stored in fewer
    pieces than there are cores is shuffled as a whole, which also spreads it.
    """
    pieces = rows.select(F.spark_partition_id().alias("_piece")).distinct().count()
    if pieces < rows.sparkSession.sparkContext.defaultParallelism:
        return rows.dropDuplicates([key])
    repeated = session.cut(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key))
    if repeated.count() > REPEATED_IDS:
        return rows.dropDuplicates([key])
    repeated = F.broadcast(repeated)
    unnamed = F.col(key).isNull()
    alone = rows.where(~unnamed).join(repeated, key, "left_anti")
    copied = rows.join(repeated, key, "left_semi").unionByName(rows.where(unnamed))
    return alone.unionByName(copied.dropDuplicates([key]))


def validate_samples(samples: DataFrame, datasets: DataFrame, large: bool = False) -> DataFrame:
    """One row per distinct ``sample_id`` with a ``reason`` (NULL when clean).

    Copies are dropped first; the de-duplication aggregates map-side, so a sample
    delivered very many times is reduced before the shuffle. For a ``large`` table it
    pays to look for repeated ids first and to move only their rows.
    """
    distinct = one_of_each(samples, "sample_id") if large else samples.dropDuplicates(["sample_id"])
    s = distinct.join(bounded(dataset_info(datasets)), "dataset", "left")
    idx, val, label = F.col("feat_idx"), F.col("feat_val"), F.col("label")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_dataset"))
        .when(idx.isNull() | val.isNull(), F.lit("null_vector"))
        .when(F.size(idx) != F.size(val), F.lit("length_mismatch"))
        .when(
            (F.array_min(idx) < 0) | (F.array_max(idx) >= F.col("num_features")),
            F.lit("index_out_of_range"),
        )
        .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated_index"))
        .when(
            ~is_unmarked(label, F.col("sentinel")) & ~is_class(label, F.col("classes")),
            F.lit("bad_label"),
        )
    )
    return s.withColumn("reason", reason)


def _clean_from_validated(validated: DataFrame) -> DataFrame:
    label = F.when(
        is_unmarked(F.col("label"), F.col("sentinel")), F.lit(None).cast("double")
    ).otherwise(normalised_label(F.col("label")))
    return (
        V.with_canonical_vector(validated.filter(F.col("reason").isNull()))
        .select(
            "sample_id",
            "dataset",
            "source",
            label.alias("label"),
            label.isNotNull().alias("labelled"),
            "feat_idx",
            "feat_val",
            "num_features",
            "created_at",
            "loaded_at",
        )
    )


def clean_samples(samples: DataFrame, datasets: DataFrame, large: bool = False) -> DataFrame:
    """One clean row per sample: canonical sparse vector and explicit ``labelled`` flag."""
    return _clean_from_validated(validate_samples(samples, datasets, large))


def sample_quarantine(samples: DataFrame, datasets: DataFrame) -> DataFrame:
    """Samples rejected by validation, one reason each."""
    return (
        validate_samples(samples, datasets)
        .filter(F.col("reason").isNotNull())
        .select("sample_id", "dataset", "reason")
    )


def split_pools(clean: DataFrame) -> DataFrame:
    """Role per clean row: ``labelled`` (a class) or ``pool`` (label NULL)."""
    return clean.select(
        "sample_id",
        "dataset",
        F.when(F.col("labelled"), F.lit("labelled")).otherwise(F.lit("pool")).alias("role"),
        "label",
    )


def label_state_counts(clean: DataFrame) -> DataFrame:
    """Rows per dataset and label; the pool is the row with label NULL."""
    return clean.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("rows"))


def label_coding_audit(samples: DataFrame, datasets: DataFrame) -> DataFrame:
    """How each dataset codes labels: one count per dataset and kind of label value."""
    s = samples.select("sample_id", "dataset", "label").dropDuplicates(["sample_id"])
    s = s.join(bounded(dataset_info(datasets)), "dataset", "left")
    label = F.col("label")
    kind = (
        F.when(F.col("_known").isNull(), F.lit("other"))
        .when(label.isNull(), F.lit("null"))
        .when(F.isnan(label), F.lit("nan"))
        .when(label.cast("string") == F.lit("-0.0"), F.lit("negative_zero"))
        .when(F.col("sentinel").isNotNull() & (label == F.col("sentinel")), F.lit("sentinel"))
        .when(F.array_contains(F.col("classes"), label) & (label < 0), F.lit("negative_class"))
        .when(F.array_contains(F.col("classes"), label), F.lit("class"))
        .otherwise(F.lit("other"))
    )
    return s.groupBy("dataset", kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def mix_pools(labelled: DataFrame, clean: DataFrame, datasets: DataFrame) -> DataFrame:
    """One mixed table: ``labelled`` rows as given, pool rows of ``clean`` marked unlabelled.

    A pool row carries its dataset's sentinel, or NULL where the dataset has none.
    """
    info = bounded(datasets.select("dataset", "sentinel"))
    given = labelled.select(
        "sample_id",
        "dataset",
        F.col("label").cast("double").alias("label"),
        F.lit(True).alias("is_labelled"),
        "feat_idx",
        "feat_val",
    )
    pool = (
        clean.filter(~F.col("labelled"))
        .join(info, "dataset", "left")
        .select(
            "sample_id",
            "dataset",
            F.col("sentinel").cast("double").alias("label"),
            F.lit(False).alias("is_labelled"),
            "feat_idx",
            "feat_val",
        )
    )
    return given.unionByName(pool)


def seeded_split(
    labelled: DataFrame, seed: int, shares: tuple[float, float, float] = (0.2, 0.5, 0.3)
) -> DataFrame:
    """Role ``train``/``pool``/``test`` from a hash of ``(sample_id, seed)``.

    The role depends on nothing but the id and the seed, so it survives any
    partitioning, order or later additions; no window or sort is needed.
    """
    resolution = 1_000_000
    bucket = F.pmod(F.xxhash64(F.col("sample_id"), F.lit(seed).cast("bigint")), F.lit(resolution))
    first = int(round(shares[0] * resolution))
    second = int(round((shares[0] + shares[1]) * resolution))
    role = (
        F.when(bucket < first, F.lit("train"))
        .when(bucket < second, F.lit("pool"))
        .otherwise(F.lit("test"))
    )
    return labelled.select("sample_id", "dataset", role.alias("role"))


def feature_long_table(clean: DataFrame) -> DataFrame:
    """One row per clean row and non-zero entry: (sample_id, dataset, feat_index, value)."""
    return V.explode_entries(clean, ["sample_id", "dataset"])
