"""Self-training: fit on the labelled set, pseudo-label confident pool rows, repeat.

One run trains many independent models at once; ``keys`` (default ``dataset``)
identifies a model. Each round is one scored plan over the live pool: the learner
predicts every live row, rows with confidence strictly above the threshold are new,
one small aggregate per key drives the stop rule, and the new rows feed the next
fit. Only these per-key counts reach the driver.

Pool removal rules:

* ``id`` (default): new rows leave the pool by their id; the rest stay as they are.
* ``complement``: the same rows stay (rows not trusted), kept as a bag; equal to ``id``.
* ``features``: the pool becomes the distinct vectors that equal no new row's vector;
  rows sharing a vector leave together and surviving copies collapse to one.
* ``label_features``: the pool keeps its true labels (``true_label``) and becomes the
  distinct (true label, vector) pairs matching no (pseudo-label, vector) of the new
  rows, so a row leaves only when labelled correctly; the labelled set is a bag and
  wrongly labelled rows are added again each round.

A key stops after a round that adds nothing, when its pool is empty, or after
``max_rounds``. Every round's scored pool is written once; with ``state_dir`` it is
written there, and a stopped run resumes after its last finished round.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pseudolabel import session
from pseudolabel.functions.joins import bounded

REMOVALS = ("id", "complement", "features", "label_features")


@dataclass
class SelfTrainingResult:
    keys: list[str]
    given: DataFrame
    added: DataFrame
    pool: DataFrame
    history: DataFrame
    learner: object
    rounds: dict = field(default_factory=dict)

    def final_model(self):
        """The learner fitted on the final labelled set (given plus pseudo rows)."""
        return self.learner.fit(self.labelled())

    def labelled(self) -> DataFrame:
        """Training rows of the final model: given plus pseudo-labelled rows."""
        cols = self.keys + ["sample_id", "label", "feat_idx", "feat_val"]
        return self.given.select(*cols).unionByName(self.added.select(*cols))

    def table(self) -> DataFrame:
        """One row per starting row: label, origin, round added and confidence."""
        k = self.keys
        given = self.given.select(
            *k,
            "sample_id",
            "label",
            F.lit("given").alias("origin"),
            F.lit(0).alias("round_added"),
            F.lit(None).cast("double").alias("confidence"),
        )
        added = self.added.select(
            *k,
            "sample_id",
            "label",
            F.lit("pseudo").alias("origin"),
            F.col("round_added").cast("int").alias("round_added"),
            "confidence",
        )
        pool = self.pool.select(
            *k,
            "sample_id",
            F.lit(None).cast("double").alias("label"),
            F.lit("pool").alias("origin"),
            F.lit(None).cast("int").alias("round_added"),
            F.lit(None).cast("double").alias("confidence"),
        )
        return given.unionByName(added).unionByName(pool)


def _key_tuple(row, keys):
    return tuple(row[k] for k in keys)


def _key_frame(spark: SparkSession, schema: T.StructType, values: list[tuple]) -> DataFrame:
    """A table of run keys; it was built from a list on the driver, so it is small."""
    return F.broadcast(session.small_table(spark, values, schema))


class _Store:
    """Where a run writes each round: work tables, or durable ones to resume from."""

    def __init__(self, spark: SparkSession, state_dir: str | None):
        self.spark = spark
        self.state_dir = state_dir

    def keep(self, df: DataFrame, name: str, rnd: int) -> DataFrame:
        if self.state_dir is None:
            return session.cut(df)
        path = os.path.join(self.state_dir, f"round={rnd}", name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, rnd: int, info: dict) -> None:
        if self.state_dir is None:
            return
        path = os.path.join(self.state_dir, f"round={rnd}", "_committed.json")
        self.spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode(
            "overwrite"
        ).text(path)

    def last_committed(self) -> tuple[int, dict] | None:
        if self.state_dir is None:
            return None
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.state_dir)
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("round="):
                continue
            rnd = int(name.split("=", 1)[1])
            # a marker counts only once it is completely written
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_committed.json/_SUCCESS")
            if fs.exists(marker) and (best is None or rnd > best):
                best = rnd
        if best is None:
            return None
        text = self.spark.read.text(
            os.path.join(self.state_dir, f"round={best}", "_committed.json")
        ).collect()[0][0]
        return best, json.loads(text)

    def load(self, name: str, rnd: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.state_dir, f"round={rnd}", name))


def _threshold_col(threshold) -> tuple[DataFrame | None, F.Column]:
    if isinstance(threshold, DataFrame):
        return threshold, F.col("_threshold")
    return None, F.lit(float(threshold))


def self_train(
    learner,
    labelled: DataFrame,
    pool: DataFrame,
    keys: list[str] | None = None,
    threshold=0.975,
    max_rounds: int = 10,
    removal: str = "id",
    label_space: str = "decoded",
    state_dir: str | None = None,
    copy_pool: bool = True,
) -> SelfTrainingResult:
    """Run self-training for every key of ``labelled``.

    ``labelled``: ``(keys..., sample_id, label, feat_idx, feat_val)``;
    ``pool``: ``(keys..., sample_id, feat_idx, feat_val)``, plus ``true_label`` for
    ``removal="label_features"``. ``threshold`` is a number or a table
    ``(keys..., threshold)``. ``label_space="index"`` writes a pseudo-label as its
    label index instead of the class value. ``copy_pool=False`` reads a pool that is
    already stored in place instead of writing it once more at the start.
    """
    keys = keys or ["dataset"]
    if removal not in REMOVALS:
        raise ValueError(f"unknown removal {removal!r}; expected one of {REMOVALS}")
    if label_space not in ("decoded", "index"):
        raise ValueError("label_space must be 'decoded' or 'index'")
    spark = labelled.sparkSession
    store = _Store(spark, state_dir)
    limits, tcol = _threshold_col(threshold)
    key_schema = T.StructType([labelled.schema[k] for k in keys])
    pool_cols = keys + ["sample_id", "feat_idx", "feat_val"]
    if removal == "label_features":
        pool_cols.append("true_label")

    given = labelled.select(*keys, "sample_id", "label", "feat_idx", "feat_val")
    run_keys = [_key_tuple(r, keys) for r in given.select(*keys).distinct().collect()]
    run_frame = (_key_frame(spark, key_schema, run_keys))

    written = F.col("pred_index").cast("double") if label_space == "index" else F.col("pred_label")

    def new_rows(scored: DataFrame, rnd: int) -> DataFrame:
        cols = [
            *keys,
            "sample_id",
            written.alias("label"),
            "feat_idx",
            "feat_val",
            F.lit(rnd).cast("int").alias("round_added"),
            "confidence",
            "pred_label",
            "pred_index",
        ]
        if removal == "label_features":
            cols.append("true_label")
        return scored.filter(F.col("is_new")).select(*cols)

    def pool_after(rnd: int) -> DataFrame:
        """Pool after round ``rnd`` of the keys that ran it (round 0: the start)."""
        if rnd > 0 and removal in ("id", "complement"):
            return store.load("scored", rnd).filter(~F.col("is_new")).select(*pool_cols)
        return store.load("pool", rnd)

    resumed = store.last_committed()
    if resumed is None:
        start = pool.select(*pool_cols).join(run_frame, keys, "left_semi")
        if copy_pool or state_dir is not None:
            start = store.keep(start, "pool", 0)
        tables = {0: start}
        start_l = _counts(given, keys)
        start_p = _counts(start, keys)
        history = [(*key, 0, 0, start_l.get(key, 0), start_p.get(key, 0)) for key in run_keys]
        sizes = {key: [start_l.get(key, 0), start_p.get(key, 0)] for key in run_keys}
        rounds = {key: 0 for key in run_keys}
        stopped = {key: 0 for key in run_keys if start_p.get(key, 0) == 0 or max_rounds < 1}
        deltas: list[DataFrame] = []
        first = 1
        store.commit(0, _state_info(history, stopped, rounds, sizes))
    else:
        done, info = resumed
        history = [tuple(h) for h in info["history"]]
        stopped = {tuple(k): v for k, v in info["stopped"]}
        rounds = {tuple(k): v for k, v in info["rounds"]}
        sizes = {tuple(k): v for k, v in info["sizes"]}
        tables = {r: pool_after(r) for r in range(0, done + 1)}
        deltas = [new_rows(store.load("scored", r), r) for r in range(1, done + 1)]
        first = done + 1

    active = [key for key in run_keys if key not in stopped]
    live = tables[first - 1]
    if active and first > 1:
        live = live.join(_key_frame(spark, key_schema, active), keys, "left_semi")
    model = learner.fit(_union([given] + [d.select(*given.columns) for d in deltas], given))

    rnd = first
    while active:
        flagged = with_top_class(learner, model, live, keys)
        if limits is not None:
            flagged = flagged.join(bounded(limits.withColumnRenamed("threshold", "_threshold")), keys, "left")
        # rows without a model stay pooled
        flagged = flagged.withColumn("is_new", F.coalesce(F.col("confidence") > tcol, F.lit(False))).drop("_threshold")
        flagged = store.keep(flagged, "scored", rnd)
        counts = {
            _key_tuple(r, keys): (r["added"], r["kept"])
            for r in flagged.groupBy(*keys)
            .agg(
                F.sum(F.col("is_new").cast("long")).alias("added"),
                F.sum((~F.col("is_new")).cast("long")).alias("kept"),
            )
            .collect()
        }
        new = new_rows(flagged, rnd)
        if removal in ("id", "complement"):
            after = flagged.filter(~F.col("is_new")).select(*pool_cols)
            left = {key: c[1] for key, c in counts.items()}
        else:
            after = store.keep(_next_pool(flagged, new, keys, removal, pool_cols), "pool", rnd)
            left = _counts(after, keys)
        tables[rnd] = after
        still = []
        for key in active:
            added = counts.get(key, (0, 0))[0]
            sizes[key] = [sizes[key][0] + added, left.get(key, 0)]
            rounds[key] = rnd
            history.append((*key, rnd, added, sizes[key][0], sizes[key][1]))
            if added == 0 or sizes[key][1] == 0 or rnd >= max_rounds:
                stopped[key] = rnd
            else:
                still.append(key)
        deltas.append(new)
        store.commit(rnd, _state_info(history, stopped, rounds, sizes))
        active = still
        if active:
            live = after.join(_key_frame(spark, key_schema, active), keys, "left_semi")
            if learner_is_incremental(learner):
                model = learner.grow(model, new.select(*given.columns))
            else:
                model = learner.fit(_union([given] + [d.select(*given.columns) for d in deltas], given))
        rnd += 1

    parked = []
    for when in sorted(set(stopped.values())):
        ended = [key for key, r in stopped.items() if r == when]
        parked.append(tables[when].join((_key_frame(spark, key_schema, ended)), keys, "left_semi"))

    hist_schema = T.StructType(
        list(key_schema.fields)
        + [
            T.StructField("round", T.IntegerType()),
            T.StructField("added", T.LongType()),
            T.StructField("labelled", T.LongType()),
            T.StructField("pool", T.LongType()),
        ]
    )
    hist_df = session.small_table(spark, history, hist_schema)
    added_cols = keys + ["sample_id", "label", "feat_idx", "feat_val", "round_added", "confidence", "pred_label", "pred_index"]
    if removal == "label_features":
        added_cols.append("true_label")
    empty_added = session.small_table(spark, [], _added_schema(labelled, pool, keys, removal))
    added_all = _union([d.select(*added_cols) for d in deltas], empty_added)
    # the final pool: rows never added, as the removal rule left them
    final_pool = _union([p.select(*pool_cols) for p in parked], tables[0].select(*pool_cols))
    return SelfTrainingResult(keys, given, added_all, final_pool, hist_df, learner, rounds)


def with_top_class(learner, model, rows: DataFrame, keys: list[str], vector: tuple[str, str] = ("feat_idx", "feat_val")) -> DataFrame:
    """``rows`` with ``pred_label``, ``pred_index`` and ``confidence``, null where there is no model.

    A learner that can add them to the rows does; the predictions of others are joined by id.
    """
    if hasattr(learner, "with_top_class"):
        return learner.with_top_class(model, rows, vector)
    plain = rows.select(*keys, "sample_id", F.col(vector[0]).alias("feat_idx"), F.col(vector[1]).alias("feat_val"))
    preds = learner.predict(model, plain).select(*keys, "sample_id", "pred_label", "pred_index", "confidence")
    return rows.join(preds, keys + ["sample_id"], "left")


def learner_is_incremental(learner) -> bool:
    return bool(getattr(learner, "incremental", False))


def _counts(df: DataFrame, keys: list[str]) -> dict:
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()
    return {_key_tuple(r, keys): r["n"] for r in rows}


def _state_info(history, stopped, rounds, sizes) -> dict:
    return {
        "history": [list(h) for h in history],
        "stopped": [[list(k), v] for k, v in stopped.items()],
        "rounds": [[list(k), v] for k, v in rounds.items()],
        "sizes": [[list(k), v] for k, v in sizes.items()],
    }


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    if not parts:
        return empty.limit(0)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _added_schema(labelled, pool, keys, removal) -> T.StructType:
    fields = [labelled.schema[k] for k in keys] + [
        T.StructField("sample_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("feat_idx", T.ArrayType(T.IntegerType())),
        T.StructField("feat_val", T.ArrayType(T.DoubleType())),
        T.StructField("round_added", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("pred_label", T.DoubleType()),
        T.StructField("pred_index", T.IntegerType()),
    ]
    if removal == "label_features":
        fields.append(T.StructField("true_label", T.DoubleType()))
    return T.StructType(fields)


def _next_pool(flagged, new, keys, removal, pool_cols) -> DataFrame:
    """The live pool after one round, by the removal rule."""
    if removal in ("id", "complement"):
        return flagged.filter(~F.col("is_new")).select(*pool_cols)
    if removal == "features":
        vec = keys + ["feat_idx", "feat_val"]
        distinct_kept = (
            flagged.filter(~F.col("is_new"))
            .groupBy(*vec)
            .agg(F.min("sample_id").alias("sample_id"))
        )
        new_vectors = new.select(*vec).distinct()
        left = distinct_kept.join(new_vectors, vec, "left_anti")
        return left.select(*pool_cols)
    # label_features: distinct (true label, vector) pairs matching no (pseudo-label, vector)
    pair = keys + ["true_label", "feat_idx", "feat_val"]
    distinct_pairs = flagged.groupBy(*pair).agg(F.min("sample_id").alias("sample_id"))
    new_pairs = new.select(*keys, F.col("pred_label").alias("true_label"), "feat_idx", "feat_val").distinct()
    left = distinct_pairs.join(new_pairs, pair, "left_anti")
    return left.select(*pool_cols)
