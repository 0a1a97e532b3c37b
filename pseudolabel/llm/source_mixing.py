"""Mixing the sources of a corpus to target weights.

Method: the words of each source are packed into blocks of fixed length. Every source gets
as many slots as its target asks for; the slots are dealt to output shards at random, which
gives each shard multinomial counts. A slot's number is mapped to a block through a
pseudorandom permutation of the source's block numbers, so a source is used evenly, and
blocks are joined to slots by that number.

Everything is built from DataFrame functions. Positions inside a source are running sums in
two levels (inside buckets, then over bucket totals), so no task holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pseudolabel.llm.columns import let
from pseudolabel.llm.storage import Scratch

WORD = r"[^ \t-\r]+"
SLOTS_PER_ROW = 4096
PERMUTATION_ROUNDS = 24


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in the order of
    their code points, null last, get ``weights`` in turn and divide ``share`` times all words
    between them. A target stops at ``repeats`` times its source's size; what it leaves is
    divided among the others by weight, until none is above. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    most = F.col("source_size") * F.lit(float(repeats))
    # sources fill up in the order of most / weight; the level is set by the first that does not
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    not_full = F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))
    level = F.first(not_full, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight).withColumn("most", most)
        .withColumn("level", left / weight_left)
        .withColumn("level", level)
        .select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))
    )


def _permuted(number: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``size``: swap-or-not shuffling."""

    def swapped(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return let(partner, lambda y: F.when(F.xxhash64(key, turn, F.greatest(x, y)) % 2 == 0, x).otherwise(y))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), number, swapped)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: float = 2.0,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
    with_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix and return its documents and its blocks.

    The first table has one row per input row: ``id_column``, ``source``, ``size`` (words),
    ``source_size`` and ``target`` (see ``source_targets``). The second has one row for each
    piece of a document in each slot of the mix: ``shard``, ``slot`` (order inside the shard),
    ``piece_start`` (words of the document before the piece), ``id_column``, ``source``,
    ``n_words`` and, with ``with_text``, the piece's ``text``. Reruns agree. Documents without words have no pieces; a null source is a source
    of its own; equal rows count once each. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string")
    with Scratch(spark) as scratch:
        read = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), word_count(text).alias("size"),
                           *([text.alias("text")] if with_text else []))
        read = scratch.stored(read, keep=True)
        # as many buckets as rows in each, so neither level outgrows a task
        buckets = max(1, math.isqrt(read.count()))
        place = F.xxhash64(F.lit(seed), "id", "size")
        filled = read.where("size > 0").withColumn("order", place).withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int"))
        totals = filled.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn("first", F.coalesce(F.sum("words").over(earlier), F.lit(0).cast("bigint")))
        sizes = read.groupBy("source").agg(F.sum("size").alias("source_size"))
        plan = source_targets(sizes, weights, share, repeats)
        plan = plan.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        slots = F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("bigint")
        plan = scratch.stored(plan.withColumn("slots", slots), keep=True)

        inside = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
        start = F.coalesce(F.sum("size").over(inside), F.lit(0).cast("bigint")) + F.col("first")
        same_bucket = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.bucket") == F.col("b.bucket"))
        placed = filled.alias("a").join(totals.alias("b"), same_bucket).select("a.*", "first").withColumn("start", start)
        block_of = lambda at: F.floor(at / block_words)
        pieces = placed.select(
            "id", "source", "size", "start", *(["text"] if with_text else []),
            F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))).alias("block"),
        )
        low = F.greatest("start", F.col("block") * block_words)
        high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
        pieces = pieces.withColumn("from", (low - F.col("start")).cast("int")).withColumn("n_words", high - low)
        if with_text:
            words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})"), 1), F.col("from") + 1, F.col("n_words").cast("int"))
            pieces = pieces.withColumn("text", F.array_join(words, " "))
        pieces = pieces.drop("start", "size")

        all_slots = plan.agg(F.sum("slots")).first()[0] or 0
        shards = max(1, math.ceil(all_slots / shard_blocks))
        rows = plan.where("slots > 0").select(
            "source", "blocks", "slots", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / SLOTS_PER_ROW))).alias("part")
        )
        first = F.col("part") * SLOTS_PER_ROW
        rows = rows.repartition(max(1, math.ceil(all_slots / (16 * SLOTS_PER_ROW))), "source", "part").select(
            "source", "blocks", F.explode(F.sequence(first, F.least(first + SLOTS_PER_ROW, F.col("slots")) - 1)).alias("number")
        )
        key = F.xxhash64(F.lit(seed), "source", F.floor(F.col("number") / F.col("blocks")))
        drawn = rows.select(
            "source",
            _permuted(F.pmod("number", F.col("blocks")), F.col("blocks"), key).alias("block"),
            F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source", "number"), F.lit(shards)).cast("int").alias("shard"),
            F.xxhash64(F.lit(seed), F.lit("slot"), "source", "number").alias("slot"),
        )
        same_block = F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.block") == F.col("d.block"))
        # few rows grow into many slots just before the join, so their size before that says nothing
        mixed = pieces.alias("p").join(drawn.hint("merge").alias("d"), same_block).select(
            "shard", "slot", F.col("from").alias("piece_start"), F.col("id").alias(id_column), "p.source", "n_words", *(["text"] if with_text else [])
        )
        same_source = F.col("r.source").eqNullSafe(F.col("s.source"))
        listed = read.alias("r").join(plan.alias("s"), same_source).select(F.col("id").alias(id_column), "r.source", "size", "source_size", "target")
        return listed, mixed
