"""Intermediate tables of long jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pseudolabel.session import shared_root, stored_schema


class Scratch:
    """Tables that one call writes below the shared checkpoint folder.

    A stored table no longer depends on the plan that made it, and losing an executor
    costs nothing that has to be computed again. Leaving the ``with`` block deletes the
    tables that were not stored with ``keep=True``; the kept ones carry the result that
    the call returns and last as long as the checkpoint folder.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_root(spark)}/work/{uuid.uuid4().hex}"
        self.dropped: list[str] = []
        self.count = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for path in list(self.dropped):
            self.drop(path)

    def stored(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        if not keep:
            self.dropped.append(path)
        out = self.spark.read.schema(stored_schema(df.schema)).parquet(path)
        out.scratch_path = path
        return out

    def drop(self, table: DataFrame | str) -> None:
        """Delete a table of this call before the block ends."""
        path = table if isinstance(table, str) else table.scratch_path
        if path in self.dropped:
            self.dropped.remove(path)
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
