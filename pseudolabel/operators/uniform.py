"""Uniform control learner: every class gets probability ``1/k``.

It never trusts a row at any threshold of at least ``1/k``, so a labelling run with it
must stop after its first round without change. The prediction is the class with
label index 0, since all classes tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pseudolabel.functions.joins import bounded


def uniform_predictions(dictionary: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., sample_id, pred_label, pred_index, confidence)`` for keys with k >= 2."""
    summary = (
        dictionary.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.min(F.struct("label_index", "label")).alias("_first"),
        )
        .filter(F.col("_k") >= 2)
    )
    return rows.join(bounded(summary), keys).select(
        *keys,
        "sample_id",
        F.col("_first.label").alias("pred_label"),
        F.col("_first.label_index").cast("int").alias("pred_index"),
        (F.lit(1.0) / F.col("_k")).alias("confidence"),
    )


class UniformLearner:
    """The uniform control behind the learner interface of the labelling loops."""

    incremental = True

    def __init__(self, keys: list[str], dictionary: DataFrame):
        self.keys = keys
        self.dictionary = dictionary

    def fit(self, labelled: DataFrame):
        return None

    def grow(self, model, added: DataFrame):
        return None

    def predict(self, model, rows: DataFrame) -> DataFrame:
        return uniform_predictions(self.dictionary, rows, self.keys)
