import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, NaiveBayes
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.linalg import Vectors

from pseudolabel.operators.model_stages import CoTraining, SelfTraining
from pseudolabel.operators.vector_rounds import co_training_rounds
from pseudolabel.plans import model_jobs
from pseudolabel.sources.work_tables import Scratch


@pytest.fixture(scope="module")
def mixed(spark):
    """Two classes told apart by both halves of the vector; the pool is marked in three ways."""
    marks = [None, -1.0, float("nan")]
    rows = []
    for i in range(60):
        truth = 5.0 if i % 3 else -2.0
        on = float(truth == 5.0)
        rows.append((i, truth if i < 12 else marks[i % 3], truth, Vectors.dense([on, 1 - on, on, 1 - on])))
    return spark.createDataFrame(rows, ["id", "label", "truth", "features"])


STAGES = [
    lambda: SelfTraining(DecisionTreeClassifier(seed=1), threshold=0.9, unlabelledValue=-1.0),
    lambda: SelfTraining(DecisionTreeClassifier(seed=1), threshold=0.9, unlabelledValue=-1.0, removal="features"),
    lambda: CoTraining(NaiveBayes(), DecisionTreeClassifier(seed=1), view1=[0, 1], view2=[2, 3], threshold=0.9, unlabelledValue=-1.0),
]


@pytest.mark.parametrize("make", STAGES)
def test_a_loaded_pipeline_predicts_the_same(spark, mixed, tmp_path, make):
    stage = make()
    inner = [getattr(stage, name) for name in stage.INNER]
    before = [classifier.extractParamMap() for classifier in inner]
    pipeline = Pipeline(stages=[VectorIndexer(inputCol="features", outputCol="coded", maxCategories=2), stage.copy({stage.featuresCol: "coded"})])
    pipeline.save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(mixed)
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    found = [m.transform(mixed).select("id", "truth", "prediction", "confidence").orderBy("id").collect() for m in (model, loaded)]
    assert found[0] == found[1]
    assert all(row.prediction == row.truth and 0.5 <= row.confidence <= 1 for row in found[0])
    assert loaded.stages[-1].history == model.stages[-1].history
    assert loaded.stages[-1].rounds().count() == len(model.stages[-1].history)
    assert [classifier.extractParamMap() for classifier in inner] == before


def test_self_training_history_counts_every_row(mixed):
    model = SelfTraining(DecisionTreeClassifier(seed=1), threshold=0.9, unlabelledValue=-1.0).fit(mixed)
    assert model.history == [(0, 0, 12, 48), (1, 48, 60, 0)]


def test_an_empty_pool_leaves_supervised_training(mixed):
    model = SelfTraining(DecisionTreeClassifier(seed=1)).fit(mixed.where("id < 12"))
    assert model.history == [(0, 0, 12, 0)]


def test_what_cannot_be_trained_is_refused(mixed):
    with pytest.raises(TypeError):
        SelfTraining(LinearSVC())
    with pytest.raises(TypeError):
        CoTraining(NaiveBayes(), LinearSVC(), view1=[0], view2=[1])
    with pytest.raises(ValueError):
        SelfTraining(NaiveBayes(), removal="none")
    with pytest.raises(ValueError):
        SelfTraining(NaiveBayes()).fit(mixed.where("label = 5"))


def test_views_that_disagree_give_each_other_their_labels(spark):
    """Row 100 looks like class 0 in the first view and like class 1 in the second."""
    known = [(i, float(i % 2), Vectors.dense([float(i % 2), float(i % 2)])) for i in range(8)]
    labelled = spark.createDataFrame(known, ["id", "label_index", "features"])
    pool = spark.createDataFrame([(100, Vectors.dense([0.0, 1.0])), (101, Vectors.dense([1.0, 1.0]))], ["id", "features"])
    tree = DecisionTreeClassifier(seed=1)
    with Scratch(spark) as scratch:
        found = co_training_rounds((tree, tree), ([0], [1]), labelled, pool, 0.9, 10, scratch)
        added = {row.id: (row.label_index, row.round_added) for row in found.labelled.where("round_added > 0").collect()}
    assert added == {100: (1.0, 1), 101: (1.0, 1)}
    assert found.history == [(0, 0, 0, 0, 8, 8, 2), (1, 2, 2, 1, 10, 10, 0)]


def test_saved_models_predict_every_held_out_row(spark, small_dir, tmp_path):
    found = model_jobs.cotrain_rf_model(spark, small_dir, str(tmp_path))
    holdout = model_jobs.Inputs(spark, small_dir).holdout.where("dataset = 'census_pm'")
    assert sorted(row[0] for row in found.select("sample_id").collect()) == sorted(row[0] for row in holdout.select("sample_id").collect())
    assert found.where("pred_label not in (-1, 1) or confidence < 0.5 or confidence > 1").isEmpty()
    assert spark.read.parquet(str(tmp_path / "census_pm" / "history")).where("round = 0").count() == 1


def test_different_learners_keep_the_given_labels(spark, small_dir):
    found = model_jobs.cotrain_mixed_learners(spark, small_dir)
    given = model_jobs.Inputs(spark, small_dir).labelled.where("dataset = 'mail_zo'").select("sample_id", "label")
    assert found.where("round_added = 0").select("sample_id", "label").exceptAll(given).isEmpty()
    assert found.count() == found.select("sample_id").distinct().count() >= given.count()
    assert found.where("label not in (0, 1) or round_added > 10").isEmpty()


def test_embedding_sizes_add_up(spark, small_dir):
    row = model_jobs.embeddings_self_train_rf(spark, small_dir).first()
    roles = dict(model_jobs.embedding_roles(spark, small_dir).groupBy("role").count().collect())
    assert row.labelled + row.pool == roles["labelled"] + roles["pool"] and row.rounds >= 1
