"""Self-training and co-training as Spark ML stages, to fit in a pipeline, save and load.

Both estimators take one table in which some rows have a label and the others do not: a label
that is null, NaN or the ``unlabelledValue`` marks the pool. The fitted model predicts class
values, not indices, and keeps the history of its rounds.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel.operators import vector_rounds as R
from pseudolabel.sources.work_tables import Scratch


class _StageWriter(MLWriter):
    """Writes a stage's settings, and every stage inside it to a folder of its own."""

    def __init__(self, stage: _Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"state": self.stage._state()})
        for name, inner in self.stage._inner().items():
            inner.save(f"{path}/{name}")


class _StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _Stage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        inner = {name: DefaultParamsReader.loadParamsInstance(f"{path}/{name}", self.sparkSession) for name in self.kind.INNER}
        stage = self.kind(**inner, **metadata["state"])
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _Stage(HasFeaturesCol, HasLabelCol, HasPredictionCol, MLReadable, MLWritable):
    """What both estimators and their model share: columns, and how they are stored."""

    INNER: tuple[str, ...] = ()

    confidenceCol = Param(Params._dummy(), "confidenceCol", "column for the probability of the predicted class", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(predictionCol="prediction", confidenceCol="confidence")

    def _inner(self) -> dict:
        return {name: getattr(self, name) for name in self.INNER}

    def _state(self) -> dict:
        return {}

    def write(self) -> _StageWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        return _StageReader(cls)


class PseudoLabelModel(Model, _Stage):
    """A classifier trained on given and pseudo-labelled rows.

    ``classes`` holds the class value of each index, ``history`` one row for each round under the
    names in ``history_schema``.
    """

    INNER = ("classifier",)

    def __init__(self, classifier: Model, classes: list[float], history: list[list], history_schema: str):
        super().__init__()
        self.classifier, self.classes, self.history_schema = classifier, list(classes), history_schema
        self.history = [tuple(row) for row in history]

    def _state(self) -> dict:
        return {"classes": self.classes, "history": self.history, "history_schema": self.history_schema}

    def rounds(self) -> DataFrame:
        """The history as a table."""
        return SparkSession.active().createDataFrame(self.history, self.history_schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        made = "_chance", "_raw", "_index"
        inner = self.classifier.copy()
        for name, value in zip(("probabilityCol", "rawPredictionCol", "predictionCol"), made):
            inner.set(inner.getParam(name), value)
        inner.set(inner.getParam("featuresCol"), self.getFeaturesCol())
        chance = vector_to_array(F.col("_chance"))
        best = F.array_position(chance, F.array_max(chance)).cast("int")
        return inner.transform(dataset).withColumns({
            self.getPredictionCol(): F.element_at(F.array(*map(F.lit, self.classes)), best),
            self.getOrDefault(self.confidenceCol): F.array_max(chance),
        }).drop(*made)


class _PseudoLabelEstimator(Estimator, _Stage, HasMaxIter):
    """Reads the mixed table and turns the outcome of the rounds into a model."""

    threshold = Param(Params._dummy(), "threshold", "probability that a pseudo-label must exceed", TypeConverters.toFloat)
    unlabelledValue = Param(Params._dummy(), "unlabelledValue", "label that marks a row without one, besides null and NaN", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(threshold=0.975, maxIter=10)

    def _rounds(self, labelled: DataFrame, pool: DataFrame, scratch: Scratch) -> R.Rounds:
        raise NotImplementedError

    def fit_pools(self, labelled: DataFrame, pool: DataFrame) -> PseudoLabelModel:
        """Fit from a labelled table and a pool, whose labels, if any, are not looked at.

        Classes are numbered by falling frequency among the given labels. One class alone is
        refused. An empty pool leaves plain supervised training.
        """
        label, features = self.getLabelCol(), F.col(self.getFeaturesCol()).alias("features")
        with Scratch(labelled.sparkSession) as scratch:
            known = scratch.stored(labelled.select(F.col(label).cast("double").alias("label"), features))
            classes = sorted(known.groupBy("label").count().collect(), key=lambda row: (-row["count"], row["label"]))
            if len(classes) < 2:
                raise ValueError("labelled rows of at least two classes are needed")
            values = [row["label"] for row in classes]
            index = (F.array_position(F.array(*map(F.lit, values)), F.col("label")) - 1).cast("double")
            found = self._rounds(known.select("features", index.alias("label_index")), pool.select(features), scratch)
            model = PseudoLabelModel(R.fitted(self._final(), found.labelled), values, found.history, self.HISTORY)
        for name in ("featuresCol", "labelCol", "predictionCol", "confidenceCol"):
            model.set(model.getParam(name), self.getOrDefault(name))
        return model

    def _final(self) -> Estimator:
        """The classifier of the final model."""
        return getattr(self, self.INNER[0])

    def _fit(self, dataset: DataFrame) -> PseudoLabelModel:
        label = F.col(self.getLabelCol()).cast("double")
        marked = label.isNull() | F.isnan(label)
        if self.isDefined(self.unlabelledValue):
            marked |= label == self.getOrDefault(self.unlabelledValue)
        return self.fit_pools(dataset.where(~marked), dataset.where(marked))


class SelfTraining(_PseudoLabelEstimator):
    """Fit ``classifier``, add the rows it is sure of with their predicted class, and repeat.

    ``removal`` tells what stays in the pool: every row not added (``id``) or one row for each of
    their vectors (``features``). The classifier passed in is never changed.
    """

    INNER = ("classifier",)
    HISTORY = R.SELF_HISTORY

    removal = Param(Params._dummy(), "removal", "id or features", TypeConverters.toString)

    def __init__(self, classifier: Estimator, **settings):
        super().__init__()
        R.require_probabilities(classifier)
        self.classifier = classifier
        self._setDefault(removal="id")
        self._set(**settings)
        if self.getOrDefault(self.removal) not in R.REMOVALS:
            raise ValueError(f"removal must be one of {R.REMOVALS}")

    def _rounds(self, labelled: DataFrame, pool: DataFrame, scratch: Scratch) -> R.Rounds:
        return R.self_training_rounds(
            self.classifier, labelled, pool, self.getOrDefault(self.threshold), self.getMaxIter(), scratch, self.getOrDefault(self.removal)
        )


class CoTraining(_PseudoLabelEstimator):
    """Two classifiers on two views label rows for each other; the first is then fitted on all features.

    ``view1`` and ``view2`` list the positions of each view's features, none twice. The classifiers
    may be of different types, and are never changed.
    """

    INNER = ("classifier1", "classifier2")
    HISTORY = R.CO_HISTORY

    view1 = Param(Params._dummy(), "view1", "feature positions of the first view", TypeConverters.toListInt)
    view2 = Param(Params._dummy(), "view2", "feature positions of the second view", TypeConverters.toListInt)

    def __init__(self, classifier1: Estimator, classifier2: Estimator, **settings):
        super().__init__()
        for classifier in (classifier1, classifier2):
            R.require_probabilities(classifier)
        self.classifier1, self.classifier2 = classifier1, classifier2
        self._set(**settings)

    def _rounds(self, labelled: DataFrame, pool: DataFrame, scratch: Scratch) -> R.Rounds:
        views = self.getOrDefault(self.view1), self.getOrDefault(self.view2)
        return R.co_training_rounds(
            (self.classifier1, self.classifier2), views, labelled, pool, self.getOrDefault(self.threshold), self.getMaxIter(), scratch
        )
