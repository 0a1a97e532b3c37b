"""Joins whose strategy depends on a measured size.

A side is broadcast only after its row count has been checked against a limit; above
the limit the join stays a shuffle join, and a key that is known to be hot can be
split off and joined on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be shipped to every task.
BROADCAST_ROWS = 1_000_000


def bounded(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it holds at most ``limit`` rows.

    The count runs one small job; callers pass small lookup tables (dictionaries,
    per-class counts, view definitions) whose size does not grow with the fact data.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    limit: int = BROADCAST_ROWS,
    salt_buckets: int = 32,
    salt_source: Column | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a lookup table ``small`` on ``on``.

    If ``small`` fits the broadcast limit it is broadcast. Otherwise both sides are
    salted: each ``big`` row gets a bucket from ``salt_source`` (a hash of its row id)
    and ``small`` is repeated once per bucket, so one hot key is spread over
    ``salt_buckets`` tasks instead of one. ``known_rows`` is a row count measured
    earlier, saving the counting job.
    """
    rows = known_rows if known_rows is not None else small.limit(limit + 1).count()
    if rows <= limit:
        return big.join(F.broadcast(small), on, how)
    if salt_source is None:
        salt_source = F.monotonically_increasing_id()
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salt_buckets)))
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>"))
    )
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
