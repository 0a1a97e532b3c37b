"""Labelling rounds over feature vectors with any Spark ML classifier that gives probabilities.

Tables have a ``features`` vector; labelled ones also ``label_index`` (a double) and
``round_added``. All other columns travel along. A round scores the pool once and writes the
result, so it costs one pass over the pool and no join, and a lost executor repeats a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PredictionModel
from pyspark.ml.base import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.sources.work_tables import Scratch

REMOVALS = ("id", "features")
SELF_HISTORY = "round int, added bigint, labelled bigint, pool bigint"
CO_HISTORY = "round int, trusted1 bigint, trusted2 bigint, conflicts bigint, labelled1 bigint, labelled2 bigint, pool bigint"


@dataclass
class Rounds:
    """The labelled set (of the first view) after the last round, and one tuple for each round."""

    labelled: DataFrame
    history: list[tuple]


def require_probabilities(classifier: Estimator) -> None:
    """Refuse a classifier that cannot say how sure it is, before anything is trained."""
    if not classifier.hasParam("probabilityCol"):
        raise TypeError(f"{type(classifier).__name__} gives no class probabilities, so no row could be trusted")


def fitted(classifier: Estimator, rows: DataFrame, features: str = "features") -> PredictionModel:
    """Train a copy of ``classifier``; the one passed in keeps its settings."""
    return classifier.copy().fit(rows, {classifier.getParam("featuresCol"): features, classifier.getParam("labelCol"): "label_index"})


def with_top_class(model: PredictionModel, rows: DataFrame, index: str, confidence: str, view: list[int] | None = None) -> DataFrame:
    """Add the most probable class (the lower index of equals) and its probability."""
    columns = rows.columns
    chance = vector_to_array(F.col(model.getProbabilityCol()))
    scored = model.transform(sliced(rows, view))
    return scored.select(
        *columns, (F.array_position(chance, F.array_max(chance)) - 1).cast("double").alias(index), F.array_max(chance).alias(confidence)
    )


def sliced(rows: DataFrame, view: list[int] | None) -> DataFrame:
    """Rows with a column ``view`` that holds the features of a view, or the whole vector."""
    if view is None:
        return rows.withColumn("view", F.col("features"))
    return VectorSlicer(inputCol="features", outputCol="view", indices=view).transform(rows)


def self_training_rounds(
    classifier: Estimator, labelled: DataFrame, pool: DataFrame, threshold: float, max_rounds: int, scratch: Scratch, removal: str = "id"
) -> Rounds:
    """Move pool rows whose top probability exceeds ``threshold`` to the labelled set until none does.

    With ``removal="features"`` the rows that stay are reduced to one for each vector. Equal
    vectors always score alike, so those of a trusted row leave with it under either rule.
    """
    labelled = scratch.stored(labelled.withColumn("round_added", F.lit(0)))
    pool = scratch.stored(pool)
    sizes = [labelled.count(), pool.count()]
    history = [(0, 0, *sizes)]
    added = 1
    while added and sizes[1] and len(history) <= max_rounds:
        model = fitted(classifier, labelled)
        number = len(history)
        scored = scratch.stored(with_top_class(model, sliced(pool, None).drop("view"), "label_index", "_sure"))
        trusted = F.col("_sure") > threshold
        new = scored.where(trusted).drop("_sure").withColumn("round_added", F.lit(number))
        pool = scored.where(~trusted).drop("_sure", "label_index")
        if removal == "features":
            # equal vectors may be stored in different ways
            alike = array_to_vector(vector_to_array("features"))
            pool = scratch.stored(pool.withColumn("features", alike).dropDuplicates(["features"]))
        added = new.count()
        labelled = labelled.unionByName(new)
        sizes = [sizes[0] + added, pool.count()]
        history.append((number, added, *sizes))
    return Rounds(labelled, history)


def co_training_rounds(
    classifiers: tuple[Estimator, Estimator], views: tuple[list[int], list[int]], labelled: DataFrame, pool: DataFrame,
    threshold: float, max_rounds: int, scratch: Scratch,
) -> Rounds:
    """Two classifiers on two views of one pool: each labels the rows it trusts for the other.

    Rows that either trusts leave the pool. Returns the labelled set of the first view.
    """
    start = scratch.stored(labelled.withColumn("round_added", F.lit(0)))
    sets = [start, start]
    pool = scratch.stored(pool)
    given = start.count()
    sizes = [given, given, pool.count()]
    history = [(0, 0, 0, 0, *sizes)]
    trusted = [1, 1]
    while any(trusted) and sizes[2] and len(history) <= max_rounds:
        number = len(history)
        scored = pool
        for i, (classifier, view, known) in enumerate(zip(classifiers, views, sets)):
            scored = with_top_class(fitted(classifier, sliced(known, view), "view"), scored, f"_index{i}", f"_sure{i}", view)
        scored = scratch.stored(scored)
        sure = [F.coalesce(F.col(f"_sure{i}") > threshold, F.lit(False)) for i in (0, 1)]
        own = ["_index0", "_sure0", "_index1", "_sure1"]
        new = [scored.where(sure[i]).withColumn("label_index", F.col(f"_index{i}")).drop(*own).withColumn("round_added", F.lit(number)) for i in (0, 1)]
        count = lambda test: F.coalesce(F.sum(test.cast("bigint")), F.lit(0))
        *trusted, conflicts, left = scored.agg(
            count(sure[0]), count(sure[1]), count(sure[0] & sure[1] & (F.col("_index0") != F.col("_index1"))), count(~sure[0] & ~sure[1])
        ).first()
        sets = [sets[0].unionByName(new[1]), sets[1].unionByName(new[0])]
        pool = scored.where(~sure[0] & ~sure[1]).drop(*own)
        sizes = [sizes[0] + trusted[1], sizes[1] + trusted[0], left]
        history.append((number, *trusted, conflicts, *sizes))
    return Rounds(sets[0], history)
