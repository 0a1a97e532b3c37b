"""Steps that many jobs share: copies of samples, inputs read more than once, stored vectors."""

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.operators.count_learner import CountLearner
from pseudolabel.plans import feature_jobs, forest_jobs
from pseudolabel.sources.samples import clean_samples, one_of_each
from pseudolabel.sources.tables import read_table


def test_only_rows_with_a_repeated_id_are_compared(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, "a"), *[(i, "d") for i in range(10, 500)]], "id long, text string")
    rows = rows.repartition(spark.sparkContext.defaultParallelism)
    found = one_of_each(rows, "id")
    assert sorted(found.collect(), key=str) == sorted(rows.dropDuplicates(["id"]).collect(), key=str)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_large_and_small_tables_of_samples_are_cleaned_alike(spark, odd_dir):
    tables = [read_table(spark, odd_dir, name).repartition(2 * spark.sparkContext.defaultParallelism) for name in ("samples", "datasets")]
    rows = [sorted(map(str, clean_samples(*tables, large=large).collect())) for large in (True, False)]
    assert rows[0] == rows[1] != []


@pytest.mark.parametrize("job", [feature_jobs.category_index, forest_jobs.supervised_baseline_rf])
def test_samples_are_cleaned_once(spark, small_dir, job):
    assert not [file for file in job(spark, small_dir).inputFiles() if "samples.parquet" in file]


def test_stored_vectors_hold_only_the_entries_of_a_row(spark):
    rows = spark.createDataFrame([(1, [0, 3, 6], [1.0, 2.0, 3.0]), (2, [], []), (3, None, None), (4, [2], [5.0])], "id int, feat_idx array<int>, feat_val array<double>")
    stored = session.cut(rows.select("id", V.vector_parts(F.col("feat_idx"), F.col("feat_val"), 5).alias("features")))
    assert {row.id: row.features for row in stored.collect()} == {
        1: SparseVector(5, {0: 1.0, 3: 2.0}), 2: SparseVector(5, {}), 3: SparseVector(5, {}), 4: SparseVector(5, {2: 5.0}),
    }
