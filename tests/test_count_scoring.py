"""Scores that tasks look up in arrays, and labelling rounds that write each row once."""

import math

from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.operators import count_learner as C
from pseudolabel.plans.self_training import self_train

ROWS = "dataset string, sample_id bigint, label double, feat_idx array<int>, feat_val array<double>"
NAN = float("nan")


def _learner(spark):
    """Two made-up datasets, one of them with a third class."""
    given = [("a", i, float(i % 2), [0, i % 3 + 1], [1.0, 0.5 * (i % 2) + 1]) for i in range(12)]
    given += [("b", 100 + i, float(i % 3), [i % 3], [NAN if i % 2 else 2.0]) for i in range(9)]
    pool = [("a", 50, None, [0, 1], [1.0, 1.0]), ("a", 51, None, [], []), ("a", 52, None, [2, 7], [9.0, 1.0]), ("b", 150, None, [1], [NAN]), ("c", 250, None, [0], [1.0])]
    given, pool = spark.createDataFrame(given, ROWS), spark.createDataFrame(pool, ROWS).drop("label")
    dictionary = given.groupBy("dataset", "label").count().select("dataset", "label", F.col("label").cast("int").alias("label_index"))
    return C.CountLearner(["dataset"], C.value_cardinality(given, ["dataset"]), dictionary), given, pool


def test_arrays_and_joins_give_equal_scores(spark, monkeypatch):
    learner, given, pool = _learner(spark)
    model = learner.fit(given)
    looked_up = sorted(map(str, learner.scores(model, pool).collect()))
    assert len(looked_up) == 4  # dataset c has no model
    monkeypatch.setattr(C, "LOOKUP_ROWS", 0)
    assert looked_up == sorted(map(str, learner.scores(model, pool).collect()))


def test_a_small_model_grows_without_writing_tables(spark, monkeypatch):
    learner, given, pool = _learner(spark)
    early, late = given.where("sample_id % 4 > 0"), given.where("sample_id % 4 = 0")
    whole = sorted(map(str, learner.scores(learner.fit(given), pool).collect()))
    written = []
    monkeypatch.setattr(C.session, "cut", lambda df: written.append(df) or df)
    grown = learner.grow(learner.fit(early), late)
    assert sorted(map(str, learner.scores(grown, pool).collect())) == whole
    assert not written


def test_scoring_neither_shuffles_nor_joins_rows_by_id(spark):
    learner, given, pool = _learner(spark)
    plan = learner.with_top_class(learner.fit(given), pool)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Generate" not in plan and "SortMergeJoin" not in plan


def test_a_row_without_a_model_stays_and_is_not_trusted(spark):
    learner, given, pool = _learner(spark)
    rows = {row.sample_id: row for row in learner.with_top_class(learner.fit(given), pool).collect()}
    assert len(rows) == 5 and rows[250].confidence is None
    # no entries: only the class shares speak
    assert math.isclose(rows[51].confidence, 0.5) and rows[51].pred_label == 0.0


class _Sure:
    """Trusts the rows whose only value exceeds a half, and calls them by a fixed label."""

    def __init__(self, label):
        self.label = label

    def fit(self, labelled):
        return None

    def predict(self, model, rows):
        value = F.get("feat_val", F.lit(0))
        return rows.select("dataset", "sample_id", F.lit(self.label).alias("pred_label"), F.lit(0).alias("pred_index"), value.alias("confidence"))


def test_self_training_takes_learners_that_only_predict(spark):
    given = spark.createDataFrame([("d", 1, 0.0, [0], [0.1])], ROWS)
    pool = spark.createDataFrame([("d", 2, None, [0], [0.9]), ("d", 3, None, [0], [0.2])], ROWS).drop("label")
    table = {row.sample_id: (row.label, row.origin) for row in self_train(_Sure(1.0), given, pool, threshold=0.5).table().collect()}
    assert table == {1: (0.0, "given"), 2: (1.0, "pseudo"), 3: (None, "pool")}


def test_a_stored_pool_is_not_written_again(spark, monkeypatch):
    learner, given, pool = _learner(spark)
    plain = self_train(learner, given, pool, threshold=0.5)
    written, cut = [], session.cut
    monkeypatch.setattr(session, "cut", lambda df: written.append(df) or cut(df))
    found = self_train(learner, given, pool, threshold=0.5, copy_pool=False)
    assert len(written) == max(found.rounds.values())  # one table a round
    assert sorted(map(str, found.table().collect())) == sorted(map(str, plain.table().collect()))
