"""Jobs built on the count learner: model counts, pool scoring, self-training and grading.

Each job takes a Spark session and a data folder and returns a DataFrame; all work
is grouped by dataset, so one plan serves every dataset at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions.joins import bounded
from pseudolabel.operators import count_learner as C
from pseudolabel.operators.uniform import uniform_predictions
from pseudolabel.plans.inputs import VECTOR, Inputs
from pseudolabel.plans.self_training import SelfTrainingResult, self_train

TRUST = 0.975
KEYS = ["dataset"]


def _rows(df: DataFrame) -> DataFrame:
    return df.select("dataset", "sample_id", *VECTOR)


def count_model(inp: Inputs) -> C.CountModel:
    return C.fit_counts(inp.labelled, KEYS)


def count_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes and per-class counts of each (index, value) entry over labelled rows."""
    model = count_model(Inputs(spark, data_dir))
    classes = model.classes.select(
        "dataset",
        "label",
        F.lit(None).cast("int").alias("feat_index"),
        F.lit(None).cast("double").alias("value"),
        F.col("n").alias("rows"),
    )
    values = model.values.select(
        "dataset", "label", "feat_index", "value", F.col("m").alias("rows")
    )
    return classes.unionByName(values)


def pool_learner(inp: Inputs) -> C.CountLearner:
    """Count learner with ``K_i`` over the labelled and pool rows."""
    cardinality = session.cut(C.values_per_feature(inp.held_values, KEYS))
    return C.CountLearner(KEYS, cardinality, inp.dictionary)


def _pool_model(inp: Inputs) -> tuple[C.CountLearner, C.CountModel, DataFrame]:
    learner = pool_learner(inp)
    model = learner.fit(inp.only_eligible(inp.labelled))
    return learner, model, _rows(inp.only_eligible(inp.pool))


def count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class log score of every pool row under the count learner of its dataset."""
    learner, model, pool = _pool_model(Inputs(spark, data_dir))
    return learner.long_scores(model, pool).select("sample_id", "dataset", "label", "score")


def pool_predictions(inp: Inputs) -> DataFrame:
    learner, model, pool = _pool_model(inp)
    return learner.predict(model, pool)


def confidence_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label, its label index and confidence for every pool row."""
    return pool_predictions(Inputs(spark, data_dir)).select(
        "sample_id", "dataset", "pred_label", "pred_index", "confidence"
    )


def reliable_rows(spark: SparkSession, data_dir: str, threshold: float = TRUST) -> DataFrame:
    """Pool rows whose confidence is strictly above the trust threshold."""
    return (
        pool_predictions(Inputs(spark, data_dir))
        .filter(F.col("confidence") > F.lit(threshold))
        .select("sample_id", "dataset", F.col("pred_label").alias("pseudo_label"), "confidence")
    )


def kept_rows(spark: SparkSession, data_dir: str, threshold: float = TRUST) -> DataFrame:
    """Pool rows that stay unlabelled: confidence at or below the threshold."""
    return (
        pool_predictions(Inputs(spark, data_dir))
        .filter(F.col("confidence") <= F.lit(threshold))
        .select("sample_id", "dataset", "confidence")
    )


def uniform_scores(spark: SparkSession, data_dir: str, threshold: float = TRUST) -> DataFrame:
    """The uniform control learner on the pool: every class equally likely, nothing trusted."""
    inp = Inputs(spark, data_dir)
    preds = uniform_predictions(inp.dictionary, _rows(inp.only_eligible(inp.pool)), KEYS)
    return preds.select(
        "sample_id",
        "dataset",
        "pred_label",
        "confidence",
        (F.col("confidence") > F.lit(threshold)).alias("reliable"),
    )


def holdout_learner(inp: Inputs) -> C.CountLearner:
    """Count learner whose ``K_i`` spans all clean samples and the holdout rows."""
    values = inp.held_values.unionByName(C.held_values(inp.holdout, KEYS)).distinct()
    return C.CountLearner(KEYS, session.cut(C.values_per_feature(values, KEYS)), inp.dictionary)


def grade(learner: C.CountLearner, model: C.CountModel, holdout: DataFrame) -> DataFrame:
    """Holdout rows with prediction, confidence and whether it is right."""
    return learner.with_top_class(model, holdout).where(F.col("confidence").isNotNull()).select(
        "sample_id",
        "dataset",
        "label",
        "pred_label",
        "confidence",
        (F.col("pred_label") == F.col("label")).alias("correct"),
    )


def accuracy(graded: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows, correct rows, accuracy and test error per key."""
    keys = keys or KEYS
    return (
        graded.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("correct").cast("long")).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("rows"))
        .withColumn("test_error", F.lit(1.0) - F.col("accuracy"))
    )


def holdout_predictions_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learner trained on the labelled samples, predicting every holdout row."""
    inp = Inputs(spark, data_dir)
    learner = holdout_learner(inp)
    model = learner.fit(inp.only_eligible(inp.labelled))
    return grade(learner, model, inp.only_eligible(inp.holdout))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and test error of the labelled-only count learner on the holdout rows."""
    return accuracy(holdout_predictions_count(spark, data_dir)).select(
        "dataset", "rows", "correct", "accuracy", "test_error"
    )


def run_count_self_training(
    inp: Inputs,
    threshold=TRUST,
    max_rounds: int = 10,
    removal: str = "id",
    label_space: str = "decoded",
    state_dir: str | None = None,
) -> SelfTrainingResult:
    """Self-training with the count learner on every dataset with two or more classes."""
    learner = pool_learner(inp)
    labelled = inp.only_eligible(inp.labelled)
    pool = inp.only_eligible(inp.pool)
    return self_train(
        learner,
        labelled,
        pool,
        KEYS,
        threshold=threshold,
        max_rounds=max_rounds,
        removal=removal,
        label_space=label_space,
        state_dir=state_dir,
        copy_pool=False,
    )


def self_train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended labelled table of count-learner self-training: given, pseudo or pool."""
    res = run_count_self_training(Inputs(spark, data_dir))
    return res.table().select("sample_id", "dataset", "label", "origin", "round_added", "confidence")


def self_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and set sizes after every round of count-learner self-training."""
    res = run_count_self_training(Inputs(spark, data_dir))
    return res.history.select("dataset", "round", "added", "labelled", "pool")
