"""Giving web captures that say "not modified" the response they stand for.

Method: an as-of join by canonical URL. Each revisit takes the latest earlier full response
of its URL; its validators must agree, and the headers that a 304 response may update are
merged into the stored ones.

A URL's captures can fill many partitions: rows are dealt by ranges of URL and time, the
latest response is carried forward inside each range, and one small row per range hands it
on to the next. Bodies do not take part; they are joined to the result by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pseudolabel.llm.storage import Scratch

# Header fields of a 304 response that do not replace stored ones: they belong to the
# connection or describe the stored body.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and sorted query; no scheme and fragment."""
    parts = lambda group: F.regexp_extract(url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?([^/?#]*)([^?#]*)\??([^#]*)", group)
    host = F.regexp_replace(F.regexp_replace(F.lower(F.trim(parts(1))), r"^www\d*\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.trim(parts(2)), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.trim(parts(3)), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _lowered(headers: Column) -> Column:
    """Headers with names in lower case; of repeated names the last one counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def _agrees(ours: Column, theirs: Column) -> Column:
    """Whether validators agree: by entity tag if both have one, else by date of change."""
    tag = lambda h: F.regexp_replace(F.try_element_at(h, F.lit("etag")), r"^W/", "")
    date = lambda h: F.try_element_at(h, F.lit("last-modified"))
    return F.coalesce(tag(ours) == tag(theirs), date(ours) == date(theirs), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the stored response behind every revisit.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``status`` and ``headers`` (a map). A full response is a ``response`` with
    status 200. Returns one row per revisit: ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``response_id`` and ``headers``. The outcome is ``resolved``, ``changed`` (the validators of
    the latest earlier response differ) or ``missing`` (there is none); only resolved rows have
    the other two. At equal times a response comes before a revisit, and the larger record id is
    the later one. A revisit without URL or time is ``missing``; missing validators agree with
    any. Other columns are ignored.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    read = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("key"), (F.col("kind") == "revisit").alias("is_revisit"), _lowered(F.col("headers")).alias("headers"),
    )
    usable = F.col("key").isNotNull() & F.col("captured_at").isNotNull()
    order = ["captured_at", "is_revisit", "record_id"]
    with Scratch(records.sparkSession) as scratch:
        ranged = read.where(usable).repartitionByRange("key", *order).withColumn("part", F.spark_partition_id())
        ranged = scratch.stored(ranged, keep=True)
        response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
        inside = Window.partitionBy("part", "key").orderBy(*order)
        # one row for each URL that goes on in a later range
        ends = ranged.groupBy("key", "part").agg(F.max_by(response, F.when(~F.col("is_revisit"), F.struct(*order))).alias("last"))
        earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).where("carried is not null").select("key", "part", "carried")
        found = ranged.withColumn("found", F.last(response, ignorenulls=True).over(inside)).where("is_revisit")
        found = found.join(carried, ["key", "part"], "left").withColumn("found", F.coalesce("found", "carried"))

    lost = read.where(~usable & F.col("is_revisit")).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    columns = ["record_id", "url", "captured_at", "headers", "found"]
    found = found.select(*columns).unionByName(lost.select(*columns))
    stored = F.col("found.headers")
    outcome = F.when(F.col("found").isNull(), "missing").when(_agrees(F.col("headers"), stored), "resolved").otherwise("changed")
    news = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(news, name)), news)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("found.record_id")).alias("response_id"), F.when(resolved, merged).alias("headers")
    )
