"""Spark ML classifiers behind the learner interface of the labelling loops.

Spark ML fits one model at a time, so there is one distributed fit per dataset. Classes enter
a classifier as their label index, and predictions are decoded through the same dictionary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import classification as C
from pyspark.ml.base import Estimator
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import bounded

CLASSIFIERS = {
    "randomforest": C.RandomForestClassifier,
    "decisiontree": C.DecisionTreeClassifier,
    "logisticregression": C.LogisticRegression,
    "naivebayes": C.NaiveBayes,
    "gbt": C.GBTClassifier,
    "multilayerperceptron": C.MultilayerPerceptronClassifier,
    "fm": C.FMClassifier,
}


def classifier(name: str, **settings) -> Estimator:
    """A new classifier by its name; blanks around it and its case do not matter."""
    key = name.strip().lower()
    if key not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {name!r}; expected one of {sorted(CLASSIFIERS)}")
    return CLASSIFIERS[key](**settings)


class MlLearner:
    """Any Spark ML classifier with class probabilities.

    With ``max_categories`` every feature with at most that many distinct values in
    ``coding_rows`` is coded as a category, once for the whole run. The estimator passed in is
    never changed. Datasets with fewer than two labelled classes get no model and no predictions.
    """

    incremental = False

    def __init__(
        self, estimator: Estimator, dictionary: DataFrame, datasets: DataFrame, max_categories: int | None = None, coding_rows: DataFrame | None = None
    ):
        self.estimator = estimator
        self.dictionary = dictionary
        self.sizes = bounded(datasets.select("dataset", "num_features"))
        self.indexers = {}
        if max_categories:
            rows = self._featured(coding_rows)
            indexer = VectorIndexer(inputCol="features", outputCol="coded", maxCategories=max_categories, handleInvalid="keep")
            for row in rows.select("dataset").distinct().collect():
                self.indexers[row[0]] = indexer.fit(rows.where(F.col("dataset") == row[0]))

    def _featured(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a ``features`` vector, stored."""
        features = V.vector_parts(F.col("feat_idx"), F.col("feat_val"), F.col("num_features"))
        return session.cut(rows.drop("num_features").join(self.sizes, "dataset").withColumn("features", features).drop("feat_idx", "feat_val"))

    def _of(self, rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where(F.col("dataset") == name)
        if name in self.indexers:
            rows = self.indexers[name].transform(rows).drop("features").withColumnRenamed("coded", "features")
        return rows

    def fit(self, labelled: DataFrame) -> dict:
        """One model per dataset, from ``(dataset, sample_id, label, feat_idx, feat_val)``."""
        index = bounded(self.dictionary.select("dataset", "label", F.col("label_index").cast("double").alias("label_index")))
        rows = self._featured(labelled.join(index, ["dataset", "label"]))
        classes = rows.groupBy("dataset").agg(F.countDistinct("label_index").alias("n")).where("n > 1").collect()
        columns = {"labelCol": "label_index", "featuresCol": "features"}
        params = {self.estimator.getParam(name): value for name, value in columns.items()}
        return {row.dataset: self.estimator.fit(self._of(rows, row.dataset), params) for row in classes}

    def predict(self, models: dict, rows: DataFrame) -> DataFrame:
        """``(dataset, sample_id, pred_label, pred_index, confidence)``; ties go to the lowest label index."""
        featured = self._featured(rows)
        probabilities = vector_to_array(F.col("probability"))
        parts = [
            model.transform(self._of(featured, name)).select(
                "dataset", "sample_id", (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int").alias("pred_index"),
                F.array_max(probabilities).alias("confidence"),
            )
            for name, model in models.items()
        ]
        none = rows.sparkSession.createDataFrame([], "dataset string, sample_id bigint, pred_index int, confidence double")
        decode = bounded(self.dictionary.select("dataset", F.col("label_index").alias("pred_index"), F.col("label").alias("pred_label")))
        found = reduce(DataFrame.unionByName, parts, none).join(decode, ["dataset", "pred_index"])
        return found.select("dataset", "sample_id", "pred_label", "pred_index", "confidence")
