"""Web archive revisits resolved to the page that they stand for.

A crawler that is told "not modified" (304) archives only the headers of that answer, as a
revisit record. This module finds the response each revisit refers to, the latest earlier
full one for the same canonical URL, checks by the validators that it is the same version,
and puts the stored headers, the newer ones and the stored body together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers by which a "not modified" answer may update a stored response.
UPDATED_BY_304 = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str) -> Column:
    """One form for all spellings of a URL that name the same resource.

    Scheme, a leading "www.", default ports, the fragment and trailing slashes do not
    count, nor does the case of the host; path and query are kept as they are. Anything
    without a scheme and host is only trimmed.
    """
    text = F.trim(F.col(url))
    pattern = r"^(?i:https?)://(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]+)(:\d+)?([^?#]*)(\?[^#]*)?"
    port = F.regexp_replace(F.regexp_extract(text, pattern, 2), r"^:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(text, pattern, 3), "/+$", "")
    whole = F.concat(F.lower(F.regexp_extract(text, pattern, 1)), port, path, F.regexp_extract(text, pattern, 4))
    return F.when(F.regexp_extract(text, pattern, 1) != "", whole).otherwise(text)


def header(headers: str, name: str) -> Column:
    """The first value of a header, whatever the case of its name; NULL if there is none."""
    found = F.filter(F.col(headers), lambda h: F.lower(h["name"]) == name)
    return F.trim(F.get(found, F.lit(0))["value"])


def merged_headers(stored: str, newer: str) -> Column:
    """The stored headers, with those that a "not modified" answer may update taken from it."""
    allowed = F.filter(F.col(newer), lambda h: F.lower(h["name"]).isin(*UPDATED_BY_304))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.col(stored), lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), allowed)


def latest_earlier(revisits: DataFrame, responses: DataFrame, span: str = "day") -> DataFrame:
    """Pair each revisit with the latest response of its URL captured no later than it.

    Both sides have url, captured_at and record_id. Time is cut into spans: within its own
    span a revisit meets only that span's responses, and else takes the last response of
    the latest earlier span that has one. So the captures of a very busy URL are split over
    many groups, and only one row for each of its spans is brought together.
    """
    cut = F.date_trunc(span, "captured_at")
    last = F.struct("captured_at", "record_id")
    marked = responses.select("url", cut.alias("span"), "captured_at", "record_id", F.lit(False).alias("asks")).union(
        revisits.select("url", cut.alias("span"), "captured_at", "record_id", F.lit(True).alias("asks"))
    )
    within = Window.partitionBy("url", "span").orderBy("captured_at", "asks", "record_id")
    near = marked.withColumn("found", F.last(F.when(~F.col("asks"), last), ignorenulls=True).over(within)).filter("asks")
    spans = marked.groupBy("url", "span").agg(F.max(F.when(~F.col("asks"), last)).alias("latest"))
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url", "span", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    paired = near.join(carried, ["url", "span"]).select("record_id", F.coalesce("found", "carried")["record_id"].alias("source_id"))
    return paired


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Turn every revisit into a full response, where the archive holds the one it refers to.

    `records` has record_id (unique), url, captured_at, kind ("response" or "revisit"),
    status, headers (an array of name and value) and body. A response counts as full if its
    status is 200. Returns every record with record_id, url, captured_at, source_id (the
    record the body is from), outcome, status, headers and body. The outcome is

    - "full" for responses, which stay as they are;
    - "resolved" for revisits whose validators agree with the response found: equal etags
      (weak ones count as strong), or equal last-modified dates where either has no etag;
    - "changed" where they disagree, and "unverified" where there is none to compare;
    - "missing" where there is no earlier full response, or no URL or time to look for.

    Only resolved revisits get a body; the others keep their own headers and status. Of
    responses captured at one time that with the greatest record_id counts, and a revisit
    captured at the same time follows them. An empty table gives an empty result.
    """
    records = records.select("record_id", "url", "captured_at", "kind", "status", "headers", "body")
    known = records.select("record_id", canonical_url("url").alias("url"), "captured_at", "kind", "status").filter(
        "url is not null and captured_at is not null"
    )
    pairs = latest_earlier(known.filter("kind = 'revisit'"), known.filter("kind = 'response' and status = 200"))
    source = records.filter("kind = 'response' and status = 200").select(
        F.col("record_id").alias("source_id"), F.col("status").alias("old_status"), F.col("headers").alias("old_headers"), F.col("body").alias("old_body")
    )
    asked = records.filter("kind = 'revisit'").join(pairs, "record_id", "left").join(source, "source_id", "left")
    tag = lambda headers: F.regexp_replace(header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag("headers") == tag("old_headers"), header("headers", "last-modified") == header("old_headers", "last-modified"))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    done = F.col("outcome") == "resolved"
    keys = ["record_id", "url", "captured_at"]
    resolved = asked.withColumn("outcome", outcome).select(
        *keys, F.when(done, F.col("source_id")).alias("source_id"), "outcome",
        F.when(done, F.col("old_status")).otherwise(F.col("status")).alias("status"),
        F.when(done, merged_headers("old_headers", "headers")).otherwise(F.col("headers")).alias("headers"),
        F.when(done, F.col("old_body")).alias("body"),
    )
    full = records.filter("kind is null or kind != 'revisit'").select(
        *keys, F.col("record_id").alias("source_id"), F.lit("full").alias("outcome"), "status", "headers", "body"
    )
    return full.unionByName(resolved)
