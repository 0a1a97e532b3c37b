"""Writing chats with text, images, audio and documents as training texts.

Method: typed content parts. Each turn is a list of parts; a visitor flattens them in order.
Texts are escaped and written out, every other part becomes a placeholder, and its
reference and the number of tokens that it will expand to are recorded. The positions of the
words that a model is trained on are kept as a loss mask. Everything is built from DataFrame
functions, and a formatted chat can be read back.

A control string inside a text gets a backslash after its first character, so it no longer
controls anything; backslashes that already stand there are kept and one is added, which
makes the escape reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pseudolabel.llm.columns import let

START, ROLE_END, END = "<|start|>", "<|says|>", "<|end|>"
# What follows the first character of a control string of this or another common chat format.
_REST = r"(?=\||/?s>|/?INST\]|/?SYS>)"
KINDS = ("image", "audio", "document")
PART = "struct<type:string,text:string,ref:string,tokens:int>"
_VISITED = "struct<content:string,spans:array<struct<start:int,end:int>>,attachments:array<struct<type:string,ref:string,tokens:int>>>"


def escaped(text: Column) -> Column:
    """Text without control strings."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _joined_texts(parts: Column) -> Column:
    """Parts with texts that follow one another made one, so no control string hides across them."""

    def join(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        both = F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"))
        follows = (F.size(done) > 0) & _is_text(last) & _is_text(part)
        return F.when(follows, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(part)))

    none = F.array().cast(f"array<{PART}>")
    return F.aggregate(F.coalesce(parts, none), none, join)


def _visit(parts: Column) -> Column:
    """Flatten the parts of one turn."""

    def visit(done: Column, part: Column) -> Column:
        is_text = _is_text(part)
        kind = F.when(part["type"].isin(*KINDS), part["type"]).otherwise("other")
        text = F.when(is_text, escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))
        at = F.length(done["content"])
        return F.struct(
            F.concat(done["content"], text).alias("content"),
            F.when(is_text, F.concat(done["spans"], F.array(F.struct(at.alias("start"), (at + F.length(text)).alias("end"))))).otherwise(done["spans"]).alias("spans"),
            F.when(is_text, done["attachments"]).otherwise(F.concat(done["attachments"], F.array(F.struct(part["type"], part["ref"], part["tokens"])))).alias("attachments"),
        )

    empty = F.struct(F.lit("").alias("content"), F.array().alias("spans"), F.array().alias("attachments")).cast(_VISITED)
    return F.aggregate(_joined_texts(parts), empty, visit)


def format_chats(turns: DataFrame, learn_from: str = "assistant", id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Format each conversation as one text.

    ``turns`` has ``id_column``, ``turn_column`` (rows are ordered by it, nulls first), ``role``
    and ``parts`` (an array of ``PART``: type ``text``, ``image``, ``audio`` or ``document``).
    Returns ``id_column``, ``formatted``, ``loss`` (start and end, in code points, of every text
    by the role ``learn_from``; texts that follow one another in a turn are one), ``attachments`` (type, reference and tokens of every placeholder,
    in order) and ``expanded_tokens``. Null texts, roles and parts are empty; a part without type
    is text, and one of an unknown type becomes ``<|other|>``; rows that repeat a turn follow one another; rows without id are one conversation.
    Other columns are ignored. A conversation must fit into one string value of 2 GB.
    """
    role = escaped(F.coalesce("role", F.lit("")))
    read = turns.select(F.col(id_column), F.col(turn_column).alias("turn"), "role", _visit(F.col("parts")).alias("visited"))
    head = F.concat(F.lit(START), role, F.lit(ROLE_END))
    read = read.withColumn("text", F.concat(head, "visited.content", F.lit(END))).withColumn("head", F.length(head))
    order = ["turn", "role", "text"]
    before = Window.partitionBy(id_column).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    read = read.withColumn("at", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0).cast("bigint")))
    shifted = F.transform("visited.spans", lambda s: F.struct((s["start"] + F.col("at") + F.col("head")).alias("start"), (s["end"] + F.col("at") + F.col("head")).alias("end")))
    learned = F.when(F.col("role") == learn_from, shifted).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))
    turn = F.struct("at", "text", learned.alias("loss"), F.col("visited.attachments").alias("attachments"))
    chats = read.groupBy(id_column).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten("turns.attachments")
    return chats.select(
        id_column,
        F.array_join("turns.text", "").alias("formatted"),
        F.flatten("turns.loss").alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("expanded_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted chat, without placeholders."""
    found = let(F.split(formatted, r"<\|start\|>"), lambda x: F.slice(x, 2, F.size(x)))

    def read(turn: Column) -> Column:
        halves = F.split(F.regexp_replace(turn, r"<\|end\|>$", ""), r"<\|says\|>")
        texts = F.transform(F.split(halves[1], r"<\|\w+\|>"), unescaped)
        return F.struct(unescaped(halves[0]).alias("role"), F.array_join(texts, "").alias("text"))

    return F.transform(found, read)


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    parts = F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")
