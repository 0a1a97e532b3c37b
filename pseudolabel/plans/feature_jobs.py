"""Feature jobs: view checks and projections, category codes, shared vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel.operators import categories as CAT
from pseudolabel.operators import duplicates as DUP
from pseudolabel.operators import views as VW
from pseudolabel.plans.inputs import Inputs

CATEGORY_LIMIT = 5
LINEITEM_CATEGORY_LIMIT = 10
LINEITEM_COLUMNS = ["l_linenumber", "l_discount", "l_tax"]


def feature_view_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature view validated against its dataset."""
    inp = Inputs(spark, data_dir)
    return VW.check_views(inp.table("feature_views"), inp.datasets)


def _valid(inp: Inputs, kind: str) -> DataFrame:
    return VW.valid_views(inp.table("feature_views"), inp.datasets).filter(F.col("kind") == kind)


def view_range_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows projected onto every valid range view of their dataset."""
    inp = Inputs(spark, data_dir)
    return VW.slice_table(inp.clean, _valid(inp, "range"))


def view_list_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows projected onto every valid index-list view of their dataset."""
    inp = Inputs(spark, data_dir)
    return VW.slice_table(inp.clean, _valid(inp, "list"))


def category_index(spark: SparkSession, data_dir: str, m: int = CATEGORY_LIMIT) -> DataFrame:
    """Category codes of the low-cardinality features of each dataset."""
    inp = Inputs(spark, data_dir)
    return CAT.sparse_categories(inp.kept().clean, inp.datasets.select("dataset", "num_features"), m)


def lineitem_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the low-cardinality numeric columns of ``lineitem``."""
    inp = Inputs(spark, data_dir)
    return CAT.column_categories(inp.table("lineitem"), LINEITEM_COLUMNS, LINEITEM_CATEGORY_LIMIT)


def duplicate_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows sharing their vector with another clean row of the dataset."""
    return DUP.duplicate_vector_groups(Inputs(spark, data_dir).clean)
