"""Web captures that say "not modified", resolved to the full response they refer to.

A crawler that revisits an unchanged page stores only a short record.  Its
content is that of the latest earlier full response for the same address,
provided the validators agree: the same entity tag, or without tags the same
modification date.  The headers of both are merged; what describes the stored
body stays as the full response gave it.

The as-of join shuffles small rows only: no page body leaves its record.  An
address that holds a large share of all captures is cut into slices of time,
so that many tasks work on it.  Each slice looks at its own captures first,
then at the last full response of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import stage

# Headers that a "not modified" answer may update; all others describe the stored body.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

LOOSE_SLICES = 4096  # groups that captures without address or time are dealt to


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, no leading www, no fragment, default port, tracking parameters or final slash."""
    address = F.regexp_replace(F.trim(url), r"#.*$", "")
    parts = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(parts, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(parts, r"^[^/?]*([^?]*)", 1)
    query = F.split(F.regexp_extract(parts, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(p).rlike(r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    return F.concat(
        host, F.regexp_replace(path, r"/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    )


def merged_headers(full: Column, update: Column) -> Column:
    """The full response's headers, with those that the later answer may change taken from it; names in lower case.

    Of a header that is there in several spellings the first by character code counts.
    """

    def lower(headers: Column) -> Column:
        entries = F.sort_array(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
        entries = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"]))
        first = F.filter(entries, lambda e, k: F.array_position(F.transform(entries, lambda other: other["key"]), e["key"]) == k + 1)
        return F.map_from_entries(first)

    changes = F.map_filter(lower(update), lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter(lower(full), lambda name, _: ~F.array_contains(F.map_keys(changes), name))
    return F.map_concat(kept, changes)


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """The full response behind every "not modified" capture.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp),
    ``status`` (304 marks a revisit, 200 a full response) and ``headers``
    (map; names in any case, of several the first by character code counts).  Returns one row per revisit:
    ``record_id``, ``url_key``, ``captured_at``, ``response_id``,
    ``response_at``, ``outcome`` and ``headers``.

    ``outcome`` is ``resolved``; ``changed`` when the latest earlier response
    has another validator; ``unverified`` when the two have no validator in
    common; or ``missing`` when no full response came before.  Only a resolved
    revisit has a ``response_id``.  Of responses at the same time the greatest
    record id counts; a response at the very time of the revisit is not
    earlier.  Captures without address or time resolve to nothing.
    """

    def header(name: str) -> Column:
        found = F.filter(F.sort_array(F.map_entries("headers")), lambda e: F.lower(e["key"]) == name)
        return F.regexp_replace(F.get(found, 0)["value"], r"^W/", "")

    seen = captures.select(
        "record_id",
        canonical_url(F.col("url")).alias("url_key"),
        F.col("captured_at").cast("timestamp").alias("captured_at"),
        "status",
        "headers",
        header("etag").alias("etag"),
        header("last-modified").alias("modified"),
    ).filter(F.col("status").isin(200, 304))
    # Captures without address or time have no moment.  They match nothing, so any slice will do.
    moment = F.col("moment")
    seen = seen.withColumn("moment", F.when(F.col("url_key").isNotNull(), F.unix_micros("captured_at")))
    anywhere = -1 - F.pmod(F.xxhash64("record_id"), F.lit(LOOSE_SLICES))
    seen = seen.withColumn("slice", F.coalesce(F.floor(moment / (slice_seconds * 1_000_000)), anywhere))
    response = F.struct("moment", "record_id", "captured_at", "etag", "modified", F.map_entries("headers").alias("entries"))
    seen = stage(seen.withColumn("full", F.when((F.col("status") == 200) & moment.isNotNull(), response)), "captures")

    # The last full response of every slice, handed on to the slices after it.
    earlier_slices = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        seen.filter("full is not null or status = 304")
        .groupBy("url_key", "slice")
        .agg(F.max("full").alias("last"))
        .select("url_key", "slice", F.max("last").over(earlier_slices).alias("before_slice"))
    )
    earlier = Window.partitionBy("url_key", "slice").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    revisits = seen.withColumn("in_slice", F.max("full").over(earlier)).filter("status = 304")
    found = revisits.join(handed_on, ["url_key", "slice"], "left").withColumn(
        "latest", F.when(moment.isNotNull(), F.coalesce("in_slice", "before_slice"))
    )
    latest = F.col("latest")
    by_tag = F.col("etag") == latest["etag"]
    by_date = F.col("modified") == latest["modified"]
    outcome = (
        F.when(latest.isNull(), "missing")
        .when(F.coalesce(by_tag, by_date).isNull(), "unverified")
        .when(F.coalesce(by_tag, by_date), "resolved")
        .otherwise("changed")
    )
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        F.when(resolved, latest["record_id"]).alias("response_id"),
        F.when(resolved, latest["captured_at"]).alias("response_at"),
        "outcome",
        F.when(resolved, merged_headers(F.map_from_entries(latest["entries"]), F.col("headers"))).alias("headers"),
    )
