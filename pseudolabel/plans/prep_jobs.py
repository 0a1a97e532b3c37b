"""Preparation jobs: clean samples, pools, label dictionary and label audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel.sources import samples as S
from pseudolabel.sources import svm_lines
from pseudolabel.plans.inputs import Inputs

SPLIT_SEED = 7


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per delivered sample, with canonical vector and labelled flag."""
    return Inputs(spark, data_dir).clean.select(*S.CLEAN_COLUMNS)


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that fail validation, with the first rule each breaks."""
    inp = Inputs(spark, data_dir)
    return S.sample_quarantine(inp.table("samples"), inp.datasets)


def split_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled set and unlabelled pool of the clean rows."""
    return S.split_pools(Inputs(spark, data_dir).clean)


def mix_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows as labelled part, clean pool rows marked unlabelled per dataset."""
    inp = Inputs(spark, data_dir)
    return S.mix_pools(inp.holdout, inp.clean, inp.datasets)


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/pool/test roles of the labelled clean rows from a seeded hash of the id."""
    return S.seeded_split(Inputs(spark, data_dir).labelled, SPLIT_SEED)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionary per dataset over labelled clean rows."""
    return Inputs(spark, data_dir).dictionary.select("dataset", "label", "label_index", "rows")


def label_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per dataset and class, the pool as label NULL."""
    return S.label_state_counts(Inputs(spark, data_dir).clean)


def label_coding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How labels and unlabelled marks are written, per dataset and kind."""
    inp = Inputs(spark, data_dir)
    return S.label_coding_audit(inp.table("samples"), inp.datasets)


def feature_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (row, feature, value) table of the clean vectors."""
    return S.feature_long_table(Inputs(spark, data_dir).clean)


def parse_svm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse libSVM text lines into sparse rows per dataset, one per distinct line."""
    inp = Inputs(spark, data_dir)
    return svm_lines.parse_lines(inp.table("svm_lines"), inp.datasets)


def svm_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """libSVM lines that cannot be parsed, with the first reason each fails."""
    inp = Inputs(spark, data_dir)
    return svm_lines.line_quarantine(inp.table("svm_lines"), inp.datasets)
