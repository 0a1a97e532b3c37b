"""Fitted models that are saved, loaded again and applied to held-out rows.

Each job fits a Spark ML stage, writes it with the history of its rounds below a folder that
all executors can reach, and predicts with what it reads back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.pipeline import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.operators.ml_learner import classifier
from pseudolabel.operators.model_stages import CoTraining, PseudoLabelModel, SelfTraining
from pseudolabel.operators.vector_rounds import CO_HISTORY, co_training_rounds
from pseudolabel.plans.inputs import Inputs
from pseudolabel.sources.tables import read_table
from pseudolabel.sources.work_tables import Scratch

SEED = 11
TREES = 30


def vectors(inp: Inputs, rows: DataFrame, dataset: str, scratch: Scratch) -> DataFrame:
    """``sample_id``, ``label`` and the ``features`` vector of one dataset's rows, stored."""
    size = inp.datasets.where(F.col("dataset") == dataset).first()["num_features"]
    features = V.vector_parts(F.col("feat_idx"), F.col("feat_val"), size).alias("features")
    return scratch.stored(rows.where(F.col("dataset") == dataset).select("sample_id", "label", features))


def positions(inp: Inputs, view_id: int) -> list[int]:
    """Feature positions of a view, given as a range or as a list."""
    view = inp.table("feature_views").where(F.col("view_id") == view_id).first()
    return list(view["indices"]) if view["indices"] is not None else list(range(view["range_from"], view["range_to"]))


def forest():
    return classifier("randomforest", numTrees=TREES, seed=SEED)


def saved(model: PipelineModel, root: str, name: str) -> PipelineModel:
    """Write a pipeline that ends in a pseudo-label model, and the history of its rounds; read it back."""
    model.stages[-1].rounds().write.parquet(f"{root}/{name}/history")
    model.save(f"{root}/{name}/model")
    return PipelineModel.load(f"{root}/{name}/model")


def _self_trained(spark: SparkSession, data_dir: str, root: str, removal: str) -> DataFrame:
    """Predictions for the held-out rows by one saved self-trained forest for each dataset with two classes."""
    inp = Inputs(spark, data_dir)
    sentinels = {row["dataset"]: row["sentinel"] for row in inp.datasets.collect()}
    with Scratch(spark) as scratch:
        inp.clean = scratch.stored(inp.clean)
        parts = []
        for name in sorted(row["dataset"] for row in inp.eligible.collect()):
            rows, mark = vectors(inp, inp.clean, name, scratch), sentinels[name]
            stage = SelfTraining(forest(), maxIter=10, threshold=0.975, removal=removal)
            if mark is not None:
                rows = rows.withColumn("label", F.coalesce("label", F.lit(mark)))
                stage.set(stage.unlabelledValue, mark)
            model = saved(Pipeline(stages=[stage]).fit(rows), root, name)
            parts.append(model.transform(vectors(inp, inp.holdout, name, scratch)).withColumn("dataset", F.lit(name)))
        if not parts:
            return inp.holdout.limit(0).selectExpr("sample_id", "dataset", "label", "label AS pred_label", "label AS confidence")
        found = reduce(DataFrame.unionByName, parts).withColumnRenamed("prediction", "pred_label")
        return scratch.stored(found.select("sample_id", "dataset", "label", "pred_label", "confidence"), keep=True)


def self_train_rf_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Held-out rows predicted by saved forests that labelled their pool by feature vector."""
    return _self_trained(spark, data_dir, root or session.fresh_folder(spark, "self_train_rf_model"), "features")


def mixed_table_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Held-out rows predicted by saved forests fitted on mixed tables, where a mark stands for no label."""
    found = _self_trained(spark, data_dir, root or session.fresh_folder(spark, "mixed_table_model"), "id")
    return found.select("sample_id", "dataset", "pred_label")


def _co_trained(inp: Inputs) -> CoTraining:
    return CoTraining(forest(), forest(), view1=positions(inp, 105), view2=positions(inp, 106), threshold=0.97, maxIter=10)


def cotrain_rf_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Held-out census rows predicted by a saved forest, co-trained on two lists of features."""
    inp = Inputs(spark, data_dir)
    with Scratch(spark) as scratch:
        model = Pipeline(stages=[_co_trained(inp)]).fit(vectors(inp, inp.clean, "census_pm", scratch))
        model = saved(model, root or session.fresh_folder(spark, "cotrain_rf_model"), "census_pm")
        found = model.transform(vectors(inp, inp.holdout, "census_pm", scratch))
        return scratch.stored(found.select("sample_id", "label", F.col("prediction").alias("pred_label"), "confidence"), keep=True)


def cotrain_mixed_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail rows labelled by naive Bayes on words and a decision tree on characters, for each other."""
    inp = Inputs(spark, data_dir)
    classes = [row["label"] for row in inp.dictionary.where("dataset = 'mail_zo'").orderBy("label_index").collect()]
    values = F.array(*map(F.lit, classes)).cast("array<double>")
    with Scratch(spark) as scratch:
        rows = vectors(inp, inp.clean, "mail_zo", scratch)
        labelled = rows.where("label is not null").withColumn("label_index", (F.array_position(values, F.col("label")) - 1).cast("double"))
        found = co_training_rounds(
            (classifier("naivebayes"), classifier("decisiontree", seed=SEED)), (positions(inp, 201), positions(inp, 202)),
            labelled.drop("label"), rows.where("label is null").drop("label"), 0.975, 10 if len(classes) > 1 else 0, scratch,
        )
        label = F.get(values, F.col("label_index").cast("int"))
        return scratch.stored(found.labelled.select("sample_id", label.alias("label"), "round_added"), keep=True)


def compare_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a forest on the given labels, a self-trained and a co-trained one on the same held-out census rows."""
    inp = Inputs(spark, data_dir)
    with Scratch(spark) as scratch:
        rows = vectors(inp, inp.clean, "census_pm", scratch)
        holdout = vectors(inp, inp.holdout, "census_pm", scratch)
        labelled = rows.where("label is not null")

        def graded(name: str, model: PseudoLabelModel) -> tuple:
            right = model.transform(holdout).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
            given = dict(zip([part.split()[0] for part in model.history_schema.split(", ")], model.history[-1]))
            return name, given.get("labelled", given.get("labelled1")), right, 1 - right

        found = [
            graded("baseline", SelfTraining(forest()).fit(labelled)),
            graded("self_training", SelfTraining(forest(), threshold=0.97, removal="features").fit(rows)),
            graded("co_training", _co_trained(inp).fit(rows)),
        ]
    return spark.createDataFrame(found, "model string, train_rows bigint, accuracy double, test_error double")


def forest_self_train_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a self-training forest adds in each round, and the sizes of both sets after it."""
    inp = Inputs(spark, data_dir)
    found = []
    with Scratch(spark) as scratch:
        inp.clean = scratch.stored(inp.clean)
        for name in sorted(row["dataset"] for row in inp.eligible.collect()):
            model = SelfTraining(forest()).fit(vectors(inp, inp.clean, name, scratch))
            found += [(name, *row) for row in model.history]
    return spark.createDataFrame(found, "dataset string, round int, added bigint, labelled bigint, pool bigint")


def embedding_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as vectors: a fifth with labels, half of them pooled without, the rest for testing.

    Left out are vectors that are null or hold a null or non-finite component, and rows without a label.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    digit = F.pmod("vec_id", F.lit(10))
    role = F.when(digit < 2, "labelled").when(digit < 7, "pool").otherwise("test")
    rows = read_table(spark, data_dir, "embeddings").where(whole & F.col("label").isNotNull())
    return rows.select("vec_id", role.alias("role"), F.col("label").cast("double").alias("truth"), array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))


def _accuracy(model: PseudoLabelModel, test: DataFrame) -> float | None:
    return model.transform(test).agg(F.avg((F.col("prediction") == F.col("truth")).cast("double"))).first()[0]


def embeddings_self_train_rf(spark: SparkSession, data_dir: str) -> DataFrame:
    """What self-training a forest on embeddings adds, and its accuracy on rows kept for testing."""
    with Scratch(spark) as scratch:
        rows = scratch.stored(embedding_roles(spark, data_dir))
        labelled, pool, test = (rows.where(F.col("role") == role).withColumn("label", F.col("truth")) for role in ("labelled", "pool", "test"))
        baseline = SelfTraining(forest()).fit(labelled)
        model = SelfTraining(forest()).fit_pools(labelled, pool)
        number, _, size, left = model.history[-1]
        found = [(number, size - model.history[0][2], size, left, _accuracy(baseline, test), _accuracy(model, test))]
    return spark.createDataFrame(found, "rounds int, added bigint, labelled bigint, pool bigint, baseline_accuracy double, accuracy double")


def embeddings_cotrain_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-training on the two halves of embeddings: sizes after each round, and accuracy of a forest on the first set."""
    small = classifier("randomforest", numTrees=10, seed=SEED)
    with Scratch(spark) as scratch:
        rows = scratch.stored(embedding_roles(spark, data_dir))
        classes = [row[0] for row in rows.where("role = 'labelled'").groupBy("truth").count().orderBy(F.desc("count"), "truth").collect()]
        index = (F.array_position(F.array(*map(F.lit, classes)).cast("array<double>"), F.col("truth")) - 1).cast("double")
        labelled = rows.where("role = 'labelled'").select("features", index.alias("label_index"))
        halves = list(range(32)), list(range(32, 64))
        rounds = 10 if len(classes) > 1 else 0
        found = co_training_rounds((small, small), halves, labelled, rows.where("role = 'pool'").select("features"), 0.975, rounds, scratch)
        test = rows.where("role = 'test'")
        value = F.get(F.array(*map(F.lit, classes)).cast("array<double>"), F.col("label_index").cast("int"))
        known = found.labelled.select("features", value.alias("label"), "round_added")
        reached, graded = None, []
        for row in found.history:
            if row[4] != reached and len(classes) > 1:  # the first set grew
                right, reached = _accuracy(SelfTraining(small).fit(known.where(F.col("round_added") <= row[0])), test), row[4]
            graded.append((*row, right if len(classes) > 1 else None))
    names = ["round", "new1", "new2", "conflicts", "l1", "l2", "pool", "test_accuracy"]
    return spark.createDataFrame(graded, CO_HISTORY + ", test_accuracy double").toDF(*names)
