"""Jobs over the corpus tables of a data folder: one function for each operator.

Each job runs its operator over the whole table and reduces the operator's texts, spans
and files to counts and digests that are easy to compare between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudolabel.llm.block_anchor_dedup import remove_repeated_passages
from pseudolabel.llm.chat_format import format_chats, read_learned, read_turns
from pseudolabel.llm.columns import let
from pseudolabel.llm.difference_cover_dedup import remove_repeated_bytes
from pseudolabel.llm.near_duplicates import near_duplicates
from pseudolabel.llm.page_text import main_text
from pseudolabel.llm.paragraph_sketch import as_text, differing, entries, likeness, paragraph_digests, sketch
from pseudolabel.llm.preference_ranking import Ranking, featured, learn_ranking
from pseudolabel.llm.prefix_tree_join import join_similar
from pseudolabel.llm.revisits import resolve_revisits
from pseudolabel.llm.source_mixing import mix_sources
from pseudolabel.llm.storage import Scratch
from pseudolabel.llm.token_alignment import align_tokenizers
from pseudolabel.llm.vector_codes import compress_vectors
from pseudolabel.llm.winnowing import shared_passages
from pseudolabel.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from each document because an earlier document holds the same 50 words."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes cut from each document because the same 100 bytes occur earlier."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of 13 words from the benchmark, and how much of them."""
    found = shared_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles; the first of each stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), percent=85, shingle_words=3)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    listed, mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return listed.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"), "source"
    )


def is_held_out() -> Column:
    """A third of all documents, told by their id, whose labels are kept for grading."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_ranking(featured_docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from the labelled documents that are not held out."""
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~is_held_out())
    return learn_ranking(featured_docs.join(known, "doc_id"))


def ranked_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    with Scratch(spark) as scratch:
        docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
        docs = scratch.stored(featured(docs), keep=True)
        ranking = quality_ranking(docs, read_table(spark, data_dir, "labels"))
        scored = docs.select("doc_id", is_held_out().alias("held_out"), ranking.score(F.col("features")).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and reduce what can be read back from the result to counts and digests."""
    chats = format_chats(turns)
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    chats = chats.withColumn("said", said).withColumn("learned", read_learned(F.col("formatted"), F.col("loss")))
    return chats.select(
        "conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), F.size("attachments").alias("n_attachments"), "expanded_tokens",
    )


def resolved_revisits(records: DataFrame) -> DataFrame:
    """Resolve all revisits of a crawl and attach the size and digest of the body each stands for."""
    found = resolve_revisits(records)
    bodies = records.select(F.col("record_id").alias("response_id"), F.length("body").cast("bigint").alias("n_chars"), F.sha2("body", 256).alias("body_sha256"))
    return found.join(bodies, "response_id", "left").select(
        "record_id", "url", "captured_at", "outcome", "response_id", F.array_sort(F.map_entries("headers")).alias("headers"), "n_chars", "body_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def compared_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and its ``edited`` version, and compare the text with that and with ``next``."""
    for name in ("text", "edited", "next"):
        texts = texts.withColumn(f"{name}_digests", paragraph_digests(F.col(name)))
    texts = texts.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[f"{name}_digests" for name in ("text", "edited", "next")],
    )
    for name in ("text", "edited", "next"):
        texts = texts.withColumn(f"{name}_sketch", sketch(entries(F.col(f"{name}_digests"))))
    ours = F.col("text_digests"), F.col("text_sketch")
    near = lambda other: let(
        differing(ours[0], F.col(f"{other}_digests"), ours[1], F.col(f"{other}_sketch")), lambda d: likeness(ours[0], F.col(f"{other}_digests"), d)
    )
    return texts.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("text_sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"), near("next").alias("near_next"),
    )


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error and the error of all vectors with its label."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"), others=["label"])
    listed = ",".join(str(value) for book in codebooks for value in book.reshape(-1))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, and how usual these matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    found, _ = align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.withColumnRenamed("groups", "groups_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 percent of their three-word n-grams."""
    return join_similar(read_table(spark, data_dir, "documents"), percent=90, shingle_words=3)
