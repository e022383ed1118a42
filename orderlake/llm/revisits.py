"""Resolve "not modified" captures of a web archive to the full response they stand for.

A crawler that gets 304 Not Modified stores a revisit record without a body. Its content is that of
the latest earlier full response for the same canonical URL, provided the validators agree. The
resolved record carries the stored headers, updated by those of the 304 that may replace them.

The as-of join works on narrow rows, never on bodies. Captures of a URL are cut by the hour: each hour
is searched on its own, and the latest response before it comes from a small summary of the URL's
earlier hours. A URL with a large share of all captures is so spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored message itself; a 304 never replaces them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")

# Query parameters that only track where a visitor came from.
TRACKING_PARAMETERS = r"utm_[^=&]*|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """One spelling per resource: no scheme, ``www.``, default port, fragment, tracking parameters or
    closing slash; lower-case host."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?)://(?:[^/?@]*@)?", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    short = F.regexp_replace(F.regexp_replace(host, r":(?:80|443)$", ""), r"^www\d*\.", "")
    kept = F.regexp_replace(rest, rf"(?<=[?&])(?i:{TRACKING_PARAMETERS})=[^&]*(?:&|$)", "")
    return F.concat(short, F.regexp_replace(F.regexp_replace(kept, r"[?&]+$", ""), r"/+(?=$|\?)", ""))


def _weak(etag: Column) -> Column:
    return F.regexp_replace(etag, r"^W/", "")


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _agrees(name: str, compare=lambda x: x) -> Column:
    """Whether revisit and response have the validator and agree; NULL if one lacks it."""
    own, stored = _header(F.col("headers"), name), _header(F.col("earlier.headers"), name)
    return compare(own) == compare(stored)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures`` (record_id, url, captured_at timestamp, status int, headers
    map<string,string>): record_id, url_key, captured_at, response_id, outcome and merged headers.

    Full responses have status 200, revisits 304; others are ignored. ``outcome`` is

    * ``resolved``: the latest strictly earlier response agrees. ETags decide if both records have one
      (weak comparison), else Last-Modified dates; without a common validator the response is taken;
    * ``changed``: its validators differ, so the revisit's content was never stored;
    * ``no response``: there is none, or the revisit lacks a URL or a time.

    Only resolved rows have a response_id and headers. Of responses at the same instant the one with the
    highest record_id counts. Repeated revisits are resolved each; NULL headers are none.
    """
    headers = F.array_sort(F.transform(F.map_entries(F.coalesce(F.col("headers"), F.create_map().cast("map<string,string>"))),
                                       lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value"))))
    full = F.col("status") == 200
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "status",
        F.unix_micros("captured_at").alias("at"), F.date_trunc("hour", "captured_at").alias("hour"), headers.alias("headers"))
    placed = rows.where(F.col("url_key").isNotNull() & F.col("at").isNotNull()).withColumn(
        "stored", F.when(full, F.struct("at", "record_id", "headers")))
    last = placed.groupBy("url_key", "hour").agg(F.max("stored").alias("stored"))
    before = Window.partitionBy("url_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select("url_key", "hour", F.max("stored").over(before).alias("stored"))
               .where(F.col("stored").isNotNull()).withColumn("at", F.lit(-(1 << 62)).cast("long")))
    earlier = Window.partitionBy("url_key", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (placed.unionByName(carried, allowMissingColumns=True).withColumn("earlier", F.max("stored").over(earlier))
             .where(F.col("status") == 304).drop("stored"))
    lost = rows.where((F.col("status") == 304) & (F.col("url_key").isNull() | F.col("at").isNull()))
    agrees = F.coalesce(_agrees("etag", _weak), _agrees("last-modified"), F.lit(True))
    outcome = F.when(F.col("earlier").isNull(), "no response").when(agrees, "resolved").otherwise("changed")
    news = F.filter("headers", lambda h: ~h["name"].isin(*KEPT_HEADERS))
    stale = F.filter("earlier.headers", lambda h: ~F.array_contains(F.transform(news, lambda n: n["name"]), h["name"]))
    resolved = F.col("outcome") == "resolved"
    return found.unionByName(lost, allowMissingColumns=True).withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", F.when(resolved, F.col("earlier.record_id")).alias("response_id"), "outcome",
        F.when(resolved, F.array_sort(F.concat(stale, news))).alias("headers"))
