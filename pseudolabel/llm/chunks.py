"""Cutting a corpus into numbered chunks of neighbouring ids.

Chunks hold about as many rows each, follow one another in the order of the id and
never split the rows of one id, so an order between documents is an order between
chunks plus an order inside each chunk.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def corpus_bytes(docs: DataFrame, text: str = "text") -> int:
    """Number of UTF-8 bytes in all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def with_chunk(docs: DataFrame, count: int, id_column: str = "doc_id", name: str = "_chunk") -> DataFrame:
    """Add the number of the row's chunk, out of about ``count``; rows without id come last.

    The borders are approximate quantiles of the id, found over all rows.
    """
    value = F.coalesce(F.col(id_column).cast("double"), F.lit(math.inf))
    shares = [i / count for i in range(1, count)]
    borders = []
    if shares:
        found = docs.agg(F.percentile_approx(F.col(id_column).cast("double"), shares, max(10_000, 20 * count))).first()[0]
        borders = sorted(set(found or []))
    if not borders:
        return docs.withColumn(name, F.lit(0))
    cut = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="_order", outputCol=name)
    return cut.transform(docs.withColumn("_order", value)).withColumn(name, F.col(name).cast("int")).drop("_order")
