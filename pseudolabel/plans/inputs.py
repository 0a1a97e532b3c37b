"""The tables of one data folder and the derived sets every labelling job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import bounded
from pseudolabel.functions.labels import label_index, multi_class_keys
from pseudolabel.operators.count_learner import held_values
from pseudolabel.sources import samples as S
from pseudolabel.sources.tables import read_table

VECTOR = ["feat_idx", "feat_val"]


class Inputs:
    """Lazy views over ``<data_dir>/<table>.parquet``; nothing runs until a job acts."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._kept = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def datasets(self) -> DataFrame:
        return self.table("datasets")

    @cached_property
    def clean(self) -> DataFrame:
        """Clean samples: one row per sample, canonical vector, explicit label flag."""
        return S.clean_samples(self.table("samples"), self.datasets)

    def kept(self) -> Inputs:
        """Write the clean samples and the label dictionary once, for jobs that read them many times."""
        if not self._kept:
            self._kept = True
            if "clean" not in self.__dict__:
                self.clean = S.clean_samples(self.table("samples"), self.datasets, large=True)
            for name in ("labelled", "pool", "dictionary", "eligible"):
                self.__dict__.pop(name, None)
            self.clean = session.cut(self.clean.select("dataset", "sample_id", "source", "label", "labelled", *VECTOR))
            self.dictionary = session.cut(self.dictionary)
        return self

    @cached_property
    def held_values(self) -> DataFrame:
        """Distinct entries ``(dataset, feat_index, value)`` of the clean samples."""
        return session.cut(held_values(self.kept().clean, ["dataset"]))

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled clean rows ``(dataset, sample_id, label, feat_idx, feat_val)``."""
        return self.clean.filter(F.col("labelled")).select("dataset", "sample_id", "label", *VECTOR)

    @cached_property
    def pool(self) -> DataFrame:
        """Unlabelled clean rows ``(dataset, sample_id, feat_idx, feat_val)``."""
        return self.clean.filter(~F.col("labelled")).select("dataset", "sample_id", *VECTOR)

    @cached_property
    def dictionary(self) -> DataFrame:
        """Label dictionary of the starting labelled rows, per dataset."""
        return label_index(self.labelled)

    @cached_property
    def eligible(self) -> DataFrame:
        """Datasets whose labelled rows hold at least two classes (size-checked broadcast)."""
        return bounded(multi_class_keys(self.dictionary))

    @cached_property
    def holdout(self) -> DataFrame:
        """Held-out rows ``(dataset, sample_id, label, feat_idx, feat_val)``, canonical vectors."""
        return V.with_canonical_vector(self.table("holdout")).select(
            "dataset", "sample_id", S.normalised_label(F.col("label")).alias("label"), *VECTOR
        )

    def only_eligible(self, df: DataFrame) -> DataFrame:
        return df.join(self.eligible, "dataset", "left_semi")
