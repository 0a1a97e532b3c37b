"""Session helpers: shared work folders and lineage cuts.

Iterative labelling jobs re-read the previous round's tables, so every round cuts
its lineage by writing them. These tables and durable job state live under the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

_LOCAL_ROOT: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Stable root folder for durable state, taken from ``spark.checkpoint.dir``.

    A session without the setting is only accepted in local mode; it then gets one
    folder per process under the system temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="pseudolabel-")
    return _LOCAL_ROOT[key]


def stored_schema(schema: T.StructType) -> T.StructType:
    """The schema to read a stored table with: columns laid out like Spark ML vectors become vectors."""
    parts = VectorUDT.sqlType().simpleString()
    kind = lambda field: VectorUDT() if field.dataType.simpleString() == parts else field.dataType
    return T.StructType([T.StructField(field.name, kind(field), field.nullable, field.metadata) for field in schema])


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared root and read it back.

    What reads it does not run the plan behind it again, and a lost executor costs nothing
    that has to be computed again. Compressed columns take a fraction of the space of rows.
    """
    path = f"{shared_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(stored_schema(df.schema)).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A table of a few rows that the driver holds; it is part of the plan and needs no Python worker."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [pa.array(list(column), to_arrow_type(field.dataType)) for column, field in zip(columns, schema)]
    return spark.createDataFrame(pa.table(arrays, names=schema.names), schema)


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """Durable folder for one job's written tables under the shared root."""
    return os.path.join(shared_root(spark), "jobs", job, *parts)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job."""
    return job_folder(spark, job, uuid.uuid4().hex)
