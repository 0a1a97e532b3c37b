"""Random-forest jobs: the supervised reference point and forest scoring of the pool.

Spark ML fits one forest per dataset (datasets differ in feature count), so the job
loops over the datasets with two or more labelled classes; that list comes from the
label dictionary and has one entry per dataset, never per row. Each fit and each
scoring pass is a distributed Spark ML job. Labels enter the forest as their label
index and predictions are decoded through the same dictionary, so every output holds
class values, never indices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import bounded
from pseudolabel.plans.inputs import VECTOR, Inputs

TREES = 30
SEED = 11


def _with_features(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """``rows`` with ``features``, a vector as soon as they are stored."""
    sizes = bounded(datasets.select("dataset", "num_features"))
    return rows.join(sizes, "dataset").withColumn(
        "features", V.vector_parts(F.col("feat_idx"), F.col("feat_val"), F.col("num_features"))
    )


def _eligible_names(inp: Inputs) -> list[str]:
    return sorted(r["dataset"] for r in inp.eligible.collect())


def fit_forests(inp: Inputs, labelled: DataFrame, trees: int = TREES, seed: int = SEED) -> dict:
    """One fitted forest per eligible dataset, trained on ``labelled`` rows."""
    coded = labelled.join(inp.dictionary.select("dataset", "label", "label_index"), ["dataset", "label"])
    # materialised once: every forest and every tree level re-reads its own slice
    train = session.cut(
        _with_features(coded, inp.datasets).withColumn("label_index", F.col("label_index").cast("double"))
    )
    forests = {}
    for name in _eligible_names(inp):
        rf = RandomForestClassifier(
            numTrees=trees, seed=seed, labelCol="label_index", featuresCol="features"
        )
        forests[name] = rf.fit(train.filter(F.col("dataset") == name))
    return forests


def forest_predictions(inp: Inputs, forests: dict, rows: DataFrame) -> DataFrame:
    """``(dataset, sample_id, pred_label, pred_index, confidence)`` for ``rows``.

    Confidence is the largest class probability; ties go to the lowest label index.
    """
    featured = session.cut(_with_features(rows.select("dataset", "sample_id", *VECTOR), inp.datasets))
    parts = []
    for name, model in forests.items():
        scored = model.transform(featured.filter(F.col("dataset") == name))
        probs = vector_to_array(F.col("probability"))
        parts.append(
            scored.select(
                "dataset",
                "sample_id",
                (F.array_position(probs, F.array_max(probs)) - 1).cast("int").alias("pred_index"),
                F.array_max(probs).alias("confidence"),
            )
        )
    if not parts:
        return inp.spark.createDataFrame(
            [], "dataset string, sample_id bigint, pred_label double, pred_index int, confidence double"
        )
    preds = reduce(lambda a, b: a.unionByName(b), parts)
    decode = bounded(
        inp.dictionary.select("dataset", F.col("label_index").alias("pred_index"), F.col("label").alias("pred_label"))
    )
    return preds.join(decode, ["dataset", "pred_index"]).select(
        "dataset", "sample_id", "pred_label", "pred_index", "confidence"
    )


def rf_pool_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-label and top class probability of every pool row under a 30-tree forest."""
    inp = Inputs(spark, data_dir)
    inp.clean = session.cut(inp.clean)  # read for the classes, for training and for scoring
    forests = fit_forests(inp, inp.only_eligible(inp.labelled))
    return forest_predictions(inp, forests, inp.only_eligible(inp.pool)).select(
        "sample_id", "dataset", "pred_label", "confidence"
    )


def supervised_baseline_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 30-tree forest on the labelled rows only, graded on the held-out rows."""
    inp = Inputs(spark, data_dir)
    inp.clean = session.cut(inp.clean)  # read for the classes, for training and for scoring
    labelled = inp.only_eligible(inp.labelled)
    forests = fit_forests(inp, labelled)
    holdout = inp.only_eligible(inp.holdout)
    preds = forest_predictions(inp, forests, holdout)
    acc = (
        holdout.select("dataset", "sample_id", "label")
        .join(preds, ["dataset", "sample_id"])
        .groupBy("dataset")
        .agg(F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("accuracy"))
    )
    rows = labelled.groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("train_rows"))
    return rows.join(acc, "dataset", "left").select(
        "dataset", "train_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )
