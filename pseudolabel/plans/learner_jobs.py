"""Self-training with Spark ML classifiers, and checks of labelling run settings."""

from __future__ import annotations

from pyspark.ml.base import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.operators import views as VW
from pseudolabel.operators.ml_learner import CLASSIFIERS, MlLearner, classifier
from pseudolabel.plans.inputs import Inputs
from pseudolabel.plans.self_training import self_train

SEED = 11
KNOWN_LEARNERS = (*CLASSIFIERS, "count", "uniform")


def self_train_with(
    spark: SparkSession, data_dir: str, dataset: str, estimator: Estimator, threshold: float, max_rounds: int, max_categories: int | None = None
) -> DataFrame:
    """Self-train one dataset with ``estimator``: one row per clean sample, given, pseudo-labelled or still pooled."""
    inp = Inputs(spark, data_dir)
    inp.clean = session.cut(inp.clean.where(F.col("dataset") == dataset))
    learner = MlLearner(estimator, session.cut(inp.dictionary), inp.datasets, max_categories, inp.clean)
    if inp.dictionary.count() < 2:
        max_rounds = 0  # one class teaches nothing
    if inp.labelled.isEmpty():  # nothing to start from: all rows stay pooled
        return inp.pool.selectExpr("sample_id", "CAST(NULL AS double) label", "'pool' origin", "CAST(NULL AS int) round_added", "CAST(NULL AS double) confidence")
    found = self_train(learner, inp.labelled, inp.pool, threshold=threshold, max_rounds=max_rounds)
    return found.table().select("sample_id", "label", "origin", "round_added", "confidence")


def self_train_rf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows labelled by a forest of 300 trees that treats features with few values as categories."""
    forest = classifier("randomforest", numTrees=300, seed=SEED)
    return self_train_with(spark, data_dir, "census_pm", forest, 0.95, 15, max_categories=4)


def self_train_dt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail rows labelled by a decision tree that trusts any majority."""
    return self_train_with(spark, data_dir, "mail_zo", classifier("decisiontree", seed=SEED), 0.5, 10)


def self_train_lr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail rows labelled by logistic regression."""
    return self_train_with(spark, data_dir, "mail_zo", classifier("logisticregression"), 0.975, 10)


def run_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of every labelling run after defaults, and the first reason why it cannot start."""
    inp = Inputs(spark, data_dir)
    runs = inp.table("run_configs")
    views = VW.check_views(inp.table("feature_views"), inp.datasets).where("valid").select("view_id", F.col("dataset").alias("of"))
    for number in (1, 2):
        view = views.select(F.col("view_id").alias(f"view{number}_id"), F.col("of").alias(f"of{number}"))
        runs = runs.join(view, f"view{number}_id", "left")
    known = inp.datasets.select("dataset", F.lit(True).alias("known"))
    runs = runs.join(known, "dataset", "left")
    key = lambda name: F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    runs = runs.withColumns({
        "learner_key": key("learner"), "learner2_key": key("learner2"),
        "threshold": F.coalesce("threshold", F.lit(0.975)), "max_rounds": F.coalesce("max_rounds", F.lit(10)),
    })
    method = F.coalesce("method", F.lit(""))
    co, loops = method == "co_training", method != "supervised"
    is_known = lambda name: F.coalesce(F.col(name).isin(*KNOWN_LEARNERS), F.lit(False))
    same = lambda name: F.coalesce(F.col(name) == F.col("dataset"), F.lit(False))
    reason = (
        F.when(F.col("known").isNull(), "unknown_dataset")
        .when(~method.isin("self_training", "co_training", "supervised"), "unknown_method")
        .when(~is_known("learner_key") | (co & ~is_known("learner2_key")), "unknown_learner")
        .when(loops & ~((F.col("threshold") > 0) & (F.col("threshold") < 1)), "bad_threshold")
        .when(loops & (F.col("max_rounds") < 1), "bad_rounds")
        .when(co & ~(same("of1") & same("of2")), "bad_view")
    )
    return runs.withColumn("reason", reason).select(
        "run_id", "method", "learner_key", "learner2_key", "threshold", "max_rounds", F.col("reason").isNull().alias("valid"), "reason"
    )


def document_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its labels, or in the pool if it has none."""
    inp = Inputs(spark, data_dir)
    labels = inp.table("labels").select("doc_id", "quality", "toxic", F.lit("labelled").alias("role"))
    return inp.table("documents").select("doc_id").join(labels, "doc_id", "left").select(
        "doc_id", F.coalesce("role", F.lit("pool")).alias("role"), "quality", "toxic"
    )
