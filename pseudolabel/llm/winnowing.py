"""Finding benchmark passages inside training documents.

Method: winnowing. Of the k-grams in every sliding window of words the smallest hash is
kept as the window's fingerprint. Equal windows have equal fingerprints, so joining the
fingerprints of documents and benchmark items misses no shared window. Each hit is extended
to its whole window, compared word by word, and overlapping windows are merged.

Everything is built from DataFrame functions. The windows of the benchmark are broadcast
in blocks of bounded size, so documents are never shuffled, however many items there are.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pseudolabel.llm.columns import let

WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark windows in one broadcast block; a window takes about 200 bytes.
BLOCK_ROWS = 200_000


def _words(text: Column) -> Column:
    """Words of a text, cut at ASCII characters other than letters and digits."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def _rolled(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """Combine every ``width`` neighbours, doubling the reach in each step.

    The last ``width - 1`` places hold the combinations that are cut short by the end.
    """

    def with_later(values: Column, shift: int) -> Column:
        return let(values, lambda v: F.zip_with(v, F.slice(v, shift + 1, F.size(v)), join))

    reach = 1
    while reach < width:
        shift = min(reach, width - reach)
        values = with_later(values, shift)
        reach += shift
    return values


def _fingerprints(words: Column, span: int) -> Column:
    """The smallest k-gram hash of every window of ``span`` words."""
    k = 2 * span // 3 or 1
    grams = _rolled(F.transform(words, lambda w: F.xxhash64(F.lower(w))), k, lambda a, b: F.xxhash64(a, b))
    smallest = _rolled(grams, span - k + 1, lambda a, b: F.least(a, b))
    windows = F.slice(smallest, 1, F.greatest(F.size(words) - span + 1, F.lit(0)))
    return F.when(F.size(words) >= span, windows).otherwise(F.array().cast("array<bigint>"))


def _window(words: Column, start: Column, span: int) -> Column:
    """The window's words, lower-cased in A-Z."""
    return F.translate(F.array_join(F.slice(words, start, span), " "), string.ascii_uppercase, string.ascii_lowercase)


def shared_passages(
    docs: DataFrame,
    items: DataFrame,
    passage_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find every run of ``passage_words`` words that a document shares with an item.

    Words are lower-cased in A-Z. An item with fewer words, but not none, is looked for as
    a whole. Returns one row for each distinct pair of id and text: ``id_column``,
    ``text_hash`` (``xxhash64`` of the text), ``n_words``, ``n_hit`` (words inside any shared
    passage), ``spans`` (first and last word of each shared run, from 1) and ``items`` (their
    distinct ids as sorted strings; passages of items without id count, but are not listed).
    A null or empty text has no words. Other columns are ignored. With no items nothing is hit.
    """
    wanted = items.select(F.col(item_id_column).cast("string").alias("item"), _words(F.col(item_text_column)).alias("words"))
    wanted = wanted.where(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(passage_words)))
    lengths = dict(wanted.groupBy("span").agg(F.sum(F.size("words") - F.col("span") + 1)).collect())  # one entry per length

    text = F.col(text_column).cast("string")
    read = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), _words(text).alias("words"))
    # a last entry that always finds a partner brings every document through the join
    itself = docs.sparkSession.range(1).selectExpr("0L AS print", "'' AS window", "CAST(NULL AS string) AS item", "0 AS span")
    parts = []
    for span, count in sorted(lengths.items(), reverse=True) or [(passage_words, 0)]:
        of_items = wanted.where(F.col("span") == span).withColumn("prints", _fingerprints(F.col("words"), span))
        of_items = of_items.select("item", "words", F.posexplode_outer("prints").alias("place", "print"))
        of_items = of_items.select("print", _window(F.col("words"), F.col("place") + 1, span).alias("window"), "item", F.lit(span).alias("span"))
        blocks = max(1, math.ceil(count / block_rows))
        for block in range(blocks):
            some = of_items.where(F.pmod("print", F.lit(blocks)) == block)
            prints = _fingerprints(F.col("words"), span)
            if not parts:
                some, prints = some.unionByName(itself), F.concat(prints, F.array(F.lit(0).cast("bigint")))
            found = read.withColumn("prints", prints).select("id", "text_hash", "words", F.posexplode_outer("prints").alias("place", "print"))
            found = found.join(F.broadcast(some), "print").where(
                (F.col("span") == 0) | (_window(F.col("words"), F.col("place") + 1, span) == F.col("window"))
            )
            parts.append(found.select("id", "text_hash", F.size("words").cast("bigint").alias("n_words"), (F.col("place") + 1).alias("start"), "span", "item"))
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)

    run = F.struct("start", (F.col("start") + F.col("span") - 1).alias("end"))
    grouped = hits.groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("span") > 0, run))).alias("runs"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"] + 1)
    return grouped.withColumn("spans", _merged(F.col("runs"))).select(
        F.col("id").alias(id_column), "text_hash", "n_words", covered.alias("n_hit"), "spans", "items"
    )


def _merged(runs: Column) -> Column:
    """Join sorted runs that overlap or touch: keep starts and ends with a gap beside them."""
    last = F.array_max(F.transform(runs, lambda r: r["end"]))
    # runs start in ascending order and, per length, end in ascending order too, so a running maximum finds the gaps
    reach = F.aggregate(
        runs,
        F.struct(F.lit(-1).alias("end"), F.array().cast("array<struct<start:int,before:int>>").alias("gaps")),
        lambda s, r: F.struct(
            F.greatest(s["end"], r["end"]).alias("end"),
            F.when(r["start"] > s["end"] + 1, F.concat(s["gaps"], F.array(F.struct(r["start"].alias("start"), s["end"].alias("before"))))).otherwise(s["gaps"]).alias("gaps"),
        ),
        lambda s: s["gaps"],
    )
    return let(
        reach,
        lambda gaps: F.transform(
            gaps, lambda g, i: F.struct(g["start"].alias("start"), F.coalesce(F.get(gaps, i + 1)["before"], last).alias("end"))
        ),
    )
