"""Work lists for people who label: which samples to look at first, and which labels to doubt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.operators import count_learner as C
from pseudolabel.plans.count_jobs import KEYS, TRUST, pool_learner, run_count_self_training
from pseudolabel.plans.inputs import VECTOR, Inputs

FOLDS = 5


def ranked_within(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``rank``: 1, 2, ... without gaps for each ``key``, by ``order``.

    Rows are dealt by ranges of key and order, numbered inside each range and shifted by the
    number of rows that earlier ranges hold of the same key, so no key has to fit into one task.
    """
    # stored, so that both uses see the same ranges
    ranged = session.cut(rows.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    shifts = shifts.select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part", key).orderBy(*order))
    return ranged.withColumn("_inside", inside).join(shifts, [key, "_part"]).withColumn(
        "rank", (F.col("_inside") + F.col("_before")).cast("bigint")
    ).drop("_part", "_inside", "_before")


def label_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that self-training left unlabelled, those first whose two best classes are closest.

    Samples with equal vectors are one request under their smallest id, as one answer settles all.
    """
    result = run_count_self_training(Inputs(spark, data_dir))
    requests = result.pool.groupBy(*KEYS, *VECTOR).agg(F.min("sample_id").alias("sample_id"), F.count(F.lit(1)).alias("pool_rows"))
    requests = session.cut(requests)
    learner = result.learner
    scores = learner.scores(result.final_model(), requests.select(*KEYS, "sample_id", *VECTOR))
    slots = F.array_compact(F.array(*[F.col(f"s_{slot}") for slot in range(learner.slots)]))
    best = F.sort_array(slots, asc=False)
    odds = F.transform("best", lambda score: F.exp((score - F.col("best")[0]) / F.lit(float(C.SCALE))))
    scored = scores.select("sample_id", best.alias("best")).select("sample_id", odds.alias("odds")).withColumn("total", F.aggregate("odds", F.lit(0.0), lambda total, odd: total + odd))
    scored = scored.select("sample_id", (F.col("odds")[0] / F.col("total")).alias("confidence"), (F.col("odds")[1] / F.col("total")).alias("runner_up"))
    listed = requests.select("sample_id", "dataset", "pool_rows").join(scored, "sample_id")
    listed = listed.withColumn("_lead", F.col("confidence") - F.col("runner_up"))
    return ranked_within(listed, "dataset", ["_lead", "sample_id"]).select(
        "sample_id", "dataset", "pool_rows", "confidence", "runner_up", "rank"
    )


def suspect_labels(spark: SparkSession, data_dir: str, threshold: float = TRUST) -> DataFrame:
    """Given labels that a model trained on the other labelled samples firmly contradicts.

    The labelled samples of each dataset fall into five folds by id. All folds are judged at once,
    each by a model of the other four; a fold is left out if those hold fewer than two classes.
    """
    inp = Inputs(spark, data_dir).kept()
    keys = ["dataset", "fold"]
    rows = session.cut(inp.labelled.withColumn("fold", F.pmod("sample_id", F.lit(FOLDS).cast("bigint"))))
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(FOLDS - 1).cast("bigint"))
    base = pool_learner(inp)
    # every sample trains the four models that do not judge it
    others = rows.withColumn("fold", F.explode(F.array_remove(every, F.col("fold"))))
    taught = others.groupBy(*keys).agg(F.count_distinct("label").alias("_classes")).where("_classes > 1").select(*keys)
    taught = session.cut(taught)
    each = lambda table: table.withColumn("fold", F.explode(every))
    learner = C.CountLearner(keys, session.cut(each(base.cardinality)), session.cut(each(base.dictionary)))
    model = learner.fit(others.join(taught, keys, "left_semi"))
    judged = learner.predict(model, rows.join(taught, keys, "left_semi").select(*keys, "sample_id", *VECTOR))
    doubted = judged.where(F.col("confidence") > threshold).join(rows.select("sample_id", "label"), "sample_id").where("pred_label <> label")
    return doubted.join(inp.clean.select("sample_id", "source"), "sample_id").select("sample_id", "dataset", "source", "label", "pred_label", "confidence")
