"""Self-training variants: other pool-removal rules, label spaces, resumable runs and
the empty-pool case. All use the count learner and run every dataset in one plan.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions.joins import bounded
from pseudolabel.functions.labels import label_index, multi_class_keys
from pseudolabel.operators import count_learner as C
from pseudolabel.plans.count_jobs import KEYS, TRUST, _rows, run_count_self_training
from pseudolabel.plans.inputs import VECTOR, Inputs
from pseudolabel.plans.self_training import self_train

# Role of a labelled row in the hidden-label experiments, from its id: 0-1 seed the
# labelled set, 2-6 form the pool whose true labels stay hidden, 7-9 are unused.
SEED_DIGITS = (0, 1)
POOL_DIGITS = (2, 3, 4, 5, 6)


def self_train_remove_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round history when rows leave the pool by feature vector instead of by id."""
    res = run_count_self_training(Inputs(spark, data_dir), removal="features")
    return res.history.select("dataset", "round", "added", "labelled", "pool")


def hidden_label_sets(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """Seed rows ``L`` and pool rows ``P`` (with ``true_label``) cut from the labelled rows."""
    digit = F.pmod(F.col("sample_id"), F.lit(10))
    rows = inp.labelled
    seed = rows.filter(digit.isin(*SEED_DIGITS))
    pool = rows.filter(digit.isin(*POOL_DIGITS)).select(
        "dataset", "sample_id", *VECTOR, F.col("label").alias("true_label")
    )
    return seed, pool


def _hidden_label_run(inp: Inputs, threshold: float, removal: str):
    seed, pool = hidden_label_sets(inp.kept())
    dictionary = session.cut(label_index(seed))
    eligible = bounded(multi_class_keys(dictionary))
    seed = seed.join(eligible, KEYS, "left_semi")
    pool = pool.join(eligible, KEYS, "left_semi")
    scope = _rows(seed).unionByName(_rows(pool))
    cardinality = session.cut(C.value_cardinality(scope, KEYS))
    learner = C.CountLearner(KEYS, cardinality, dictionary)
    run_pool = pool if removal == "label_features" else pool.drop("true_label")
    res = self_train(learner, seed, run_pool, KEYS, threshold=threshold, removal=removal)
    return res, pool


def self_train_leaky(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variant whose pool keeps true labels: wrong pseudo-labels stay and repeat.

    The pool is cut from labelled rows; a row leaves only when its pseudo-label equals
    its true label, and every round adds all trusted rows again, so the labelled set
    is a bag that can count one row many times.
    """
    res, _ = _hidden_label_run(Inputs(spark, data_dir), 0.95, "label_features")
    rounds = session.small_table(
        spark, [(k[0], int(r)) for k, r in res.rounds.items()], "dataset string, rounds int"
    )
    given = res.given.groupBy("dataset").agg(F.count(F.lit(1)).alias("_g"))
    added = res.added.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("_a"),
        F.sum((F.col("label") != F.col("true_label")).cast("long")).alias("_w"),
    )
    left = res.pool.groupBy("dataset").agg(F.count(F.lit(1)).alias("_p"))
    return (
        rounds.join(given, KEYS, "left")
        .join(added, KEYS, "left")
        .join(left, KEYS, "left")
        .select(
            "dataset",
            "rounds",
            (F.coalesce("_g", F.lit(0)) + F.coalesce("_a", F.lit(0))).cast("bigint").alias("labelled"),
            F.coalesce("_w", F.lit(0)).cast("bigint").alias("wrong"),
            F.coalesce("_p", F.lit(0)).cast("bigint").alias("pool"),
        )
    )


def pseudo_label_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round, how many pseudo-labels equal the label that was hidden from the learner."""
    res, pool = _hidden_label_run(Inputs(spark, data_dir), TRUST, "id")
    truth = pool.select("dataset", "sample_id", "true_label")
    right = (
        res.added.join(truth, KEYS + ["sample_id"])
        .groupBy("dataset", F.col("round_added").alias("round"))
        .agg(F.sum((F.col("label") == F.col("true_label")).cast("long")).alias("right"))
    )
    hist = res.history.filter(F.col("round") >= 1).select("dataset", "round", "added")
    return hist.join(right, ["dataset", "round"], "left").select(
        "dataset",
        "round",
        "added",
        F.coalesce("right", F.lit(0)).cast("bigint").alias("right"),
        F.when(F.col("added") > 0, F.coalesce("right", F.lit(0)) / F.col("added")).alias("precision"),
    )


def self_train_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round that writes pseudo-labels as label indices, next to the class each stands for."""
    res = run_count_self_training(Inputs(spark, data_dir), max_rounds=1, label_space="index")
    given = res.given.select(
        "sample_id", "dataset", "label", F.lit("given").alias("origin"), F.col("label").alias("decoded")
    )
    pseudo = res.added.select(
        "sample_id", "dataset", "label", F.lit("pseudo").alias("origin"), F.col("pred_label").alias("decoded")
    )
    return given.unionByName(pseudo).withColumn(
        "mismatch", (F.col("origin") == "pseudo") & (F.col("label") != F.col("decoded"))
    )


def _run_fingerprint(inp: Inputs, settings: dict) -> str:
    """Names one run by its input files, their row count and its settings."""
    samples = inp.table("samples")
    datasets = inp.datasets
    ident = {
        "files": sorted(samples.inputFiles()) + sorted(datasets.inputFiles()),
        "rows": samples.count(),
        "settings": settings,
    }
    return hashlib.sha256(json.dumps(ident, sort_keys=True).encode()).hexdigest()[:24]


def resume_self_training(
    spark: SparkSession, data_dir: str, threshold: float = TRUST, max_rounds: int = 10
) -> DataFrame:
    """Count-learner self-training whose finished rounds are written durably.

    Each round's scored pool and the running history are written under the shared job
    folder, keyed by the input and the settings. Started again after a stop, the run
    reads the last committed round and continues from there, so it ends with the same
    table as an uninterrupted run and never counts a round twice.
    """
    inp = Inputs(spark, data_dir)
    settings = {"threshold": threshold, "max_rounds": max_rounds, "removal": "id"}
    state = session.job_folder(spark, "resume_self_training", _run_fingerprint(inp, settings))
    res = run_count_self_training(inp, threshold=threshold, max_rounds=max_rounds, state_dir=state)
    return res.table().select("sample_id", "dataset", "label", "origin", "round_added", "confidence")


def supervised_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-training with an empty pool: no rounds run and the model is plain supervised."""
    inp = Inputs(spark, data_dir)
    holdout = inp.holdout
    labelled = holdout.filter(F.col("label").isNotNull())
    dictionary = session.cut(label_index(labelled))
    cardinality = session.cut(C.value_cardinality(_rows(holdout), KEYS))
    learner = C.CountLearner(KEYS, cardinality, dictionary)
    empty = _rows(holdout).limit(0)
    res = self_train(learner, labelled, empty, KEYS, threshold=TRUST, max_rounds=10)
    model = res.final_model()
    preds = learner.predict(model, _rows(labelled))
    acc = (
        labelled.select("dataset", "sample_id", "label")
        .join(preds, KEYS + ["sample_id"])
        .groupBy("dataset")
        .agg(F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("train_accuracy"))
    )
    added = res.added.groupBy("dataset").agg(F.count(F.lit(1)).alias("_a"))
    sizes = res.history.filter(F.col("round") == 0).select("dataset", F.col("labelled").alias("_l"))
    rounds = session.small_table(
        spark, [(k[0], int(r)) for k, r in res.rounds.items()], "dataset string, rounds int"
    )
    return (
        rounds.join(sizes, KEYS)
        .join(added, KEYS, "left")
        .join(acc, KEYS, "left")
        .select(
            "dataset",
            "rounds",
            F.coalesce("_a", F.lit(0)).cast("bigint").alias("added"),
            F.col("_l").cast("bigint").alias("labelled"),
            "train_accuracy",
        )
    )
