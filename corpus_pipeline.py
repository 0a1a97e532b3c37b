"""From raw documents to a training mix.

``run`` sends the documents of a data folder through all stages. Each stage gets what the
one before it kept, and its result is written to the shared work folder before the next
one starts, so a lost executor costs a task and not the pipeline. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel.llm.difference_cover_dedup import remove_repeated_bytes
from pseudolabel.llm.jobs import quality_ranking
from pseudolabel.llm.near_duplicates import near_duplicates
from pseudolabel.llm.preference_ranking import featured
from pseudolabel.llm.source_mixing import mix_sources
from pseudolabel.llm.storage import Scratch
from pseudolabel.llm.winnowing import shared_passages
from pseudolabel.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels, ranks below its cut."""
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1)")
    with Scratch(spark) as scratch:
        known = scratch.stored(featured(docs.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")))
        ranking = quality_ranking(known, labels)
    scored = featured(docs.withColumn("_text", F.col("text")), "_text")
    return scored.where(ranking.score(F.col("features")) >= 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Rows are told apart by id and text, as several may share an id or have none; of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    rows = docs.withColumn("_row", row)
    copies = near_duplicates(rows.select("_row", "text"), id_column="_row").where("_row <> component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier text holds; characters cut in half go too."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = remove_repeated_bytes(docs, others=others)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    text = F.when(F.size("spans") > 0, whole).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark passages."""
    found = shared_passages(docs, read_table(spark, data_dir, "benchmark"))
    found = found.where("n_hit > 0 and 20 * n_hit >= n_words").select(F.col("doc_id").alias("_id"), "text_hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(found, same, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of text from all sources in their target shares, ordered by shard and slot."""
    return mix_sources(docs, with_text=True)[1]


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    with Scratch(spark) as scratch:
        for number, (_, stage) in enumerate(STAGES):
            docs = scratch.stored(stage(spark, docs, data_dir), keep=number == len(STAGES) - 1)
    return docs
