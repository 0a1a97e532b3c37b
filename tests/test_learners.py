from pyspark.sql import functions as F

from pseudolabel.operators.ml_learner import MlLearner, classifier
from pseudolabel.operators.uniform import UniformLearner
from pseudolabel.plans import learner_jobs
from pseudolabel.plans.self_training import self_train

ROWS = "dataset string, sample_id bigint, label double, feat_idx array<int>, feat_val array<double>"
DICTIONARY = "dataset string, label double, label_index int"


def _tables(spark):
    given = [("d", i, float(i % 2), [i % 2], [1.0]) for i in range(8)] + [("single", 90, 1.0, [0], [1.0])]
    pool = [("d", 100 + i, None, [i % 2], [1.0]) for i in range(6)]
    datasets = spark.createDataFrame([("d", 2), ("single", 2)], "dataset string, num_features int")
    # the more frequent class has the lower index, so an index is not its label
    dictionary = spark.createDataFrame([("d", 1.0, 0), ("d", 0.0, 1), ("single", 1.0, 0)], DICTIONARY)
    return spark.createDataFrame(given, ROWS), spark.createDataFrame(pool, ROWS).drop("label"), datasets, dictionary


def test_a_spark_ml_learner_labels_the_pool_with_class_values(spark):
    given, pool, datasets, dictionary = _tables(spark)
    tree = classifier(" DecisionTree ", seed=1)
    before = tree.extractParamMap()
    found = self_train(MlLearner(tree, dictionary, datasets, 2, given), given, pool, threshold=0.5)
    rows = found.table().where("origin = 'pseudo'").collect()
    assert {row.sample_id: row.label for row in rows} == {100 + i: float(i % 2) for i in range(6)}
    assert tree.extractParamMap() == before


def test_the_uniform_learner_stops_after_one_round(spark):
    given, pool, _, dictionary = _tables(spark)
    found = self_train(UniformLearner(["dataset"], dictionary), given, pool)
    assert found.table().where("origin = 'pseudo'").count() == 0
    assert found.history.where("dataset = 'd'").agg(F.max("round")).first()[0] == 1


def test_self_training_keeps_its_laws(spark, small_dir):
    found = learner_jobs.self_train_dt_table(spark, small_dir).persist()
    assert found.count() == found.select("sample_id").distinct().count() > 0
    assert found.where("origin = 'pseudo' and (confidence <= 0.5 or label not in (0, 1) or round_added > 10)").count() == 0


def test_settings_that_cannot_start_have_a_reason(spark, small_dir):
    found = {row.run_id: row for row in learner_jobs.run_config_check(spark, small_dir).collect()}
    assert all(row.valid == (row.reason is None) for row in found.values())
    assert {row.reason for row in found.values() if row.reason} == {"unknown_learner", "bad_threshold"}


def test_rows_of_a_dataset_with_one_class_stay_pooled(spark):
    given, pool, datasets, dictionary = _tables(spark)
    pool = pool.union(spark.createDataFrame([("single", 200 + i, [0], [1.0]) for i in range(3)], pool.schema))
    found = self_train(MlLearner(classifier("decisiontree", seed=1), dictionary, datasets), given, pool, threshold=0.5)
    assert found.table().where("dataset = 'single' and origin = 'pool'").count() == 3
    assert found.history.where("dataset = 'single'").orderBy("round").select("pool").collect()[-1][0] == 3
