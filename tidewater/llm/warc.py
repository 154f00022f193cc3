"""Resolve not-modified revisits of a web archive to the responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a
payload.  Each revisit is joined as of its time to the latest earlier full
response for the same canonical URL; the validators of both are compared, and
the headers that a 304 may update are merged into the stored ones.

Records of a URL are handled in slices of time.  The last response of each
slice is carried to the later ones, so a page captured very often is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields of a 304 that describe the message or the missing payload, not the stored response.
NOT_MERGED = ("connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "proxy-connection", "te",
              "trailer", "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range",
              "content-type")
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Host and the rest of a URL without scheme, ``www.``, default port, fragment and closing slash."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "(?s)#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, "(?s)^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, "^www\\.", ""), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, "(?s)^[^/?]*(.*)$", 1), "/$", ""))


def header(headers: str | Column, name: str) -> Column:
    """The first value of a header field, by its name in any case; null if absent."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _same_validators(response: Column, revisit: Column) -> Column:
    """True or false by ETag (weak comparison), else by Last-Modified; null if no validator is on both."""
    etag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    return F.coalesce(etag(response) == etag(revisit),
                      header(response, "last-modified") == header(revisit, "last-modified"))


def _merged(response: Column, revisit: Column) -> Column:
    new = F.filter(revisit, lambda h: ~F.lower(h["name"]).isin(*NOT_MERGED))
    kept = F.filter(response, lambda h: ~F.exists(new, lambda n: F.lower(n["name"]) == F.lower(h["name"])))
    return F.concat(kept, new)


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row for each revisit with the response that it confirms.

    ``records`` has record_id, record_type (``response`` or ``revisit``),
    target_uri, captured_at, status, headers (array of name and value) and
    payload.  Returns record_id, target_uri, captured_at, outcome, response_id,
    status, headers (merged), payload_bytes and payload_sha256 of the response.

    The outcome is ``resolved``, ``unverified`` (no validator on both sides),
    ``changed`` (validators differ) or ``missing`` (no earlier response); the
    last two carry the revisit's own status and headers and no response.  A
    response of the same instant isn't earlier; of several equally late ones
    the greatest record_id counts.  Only responses with status 200 are full.
    Revisits without URL or time are missing; null headers count as none.
    """
    no_headers = F.array().cast("array<struct<name: string, value: string>>")
    payload = F.coalesce(F.col("payload"), F.lit("")).cast("binary")
    rows = records.select(
        "record_id", "record_type", "target_uri", "captured_at", "status",
        F.coalesce("headers", no_headers).alias("headers"), canonical_url(F.col("target_uri")).alias("url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.when((F.col("record_type") == "response") & (F.col("status") == 200),
               F.struct(F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("sha256"))).alias("body"))
    rows = rows.withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    full = F.when(F.col("body").isNotNull() & F.col("url").isNotNull() & F.col("at").isNotNull(),
                  F.struct("at", "record_id", "status", "headers", "body"))
    rows = rows.withColumn("full", full)
    earlier = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("url", "slice").agg(F.max("full").alias("last")).select(
        "url", "slice", F.max("last").over(before).alias("carried"))
    found = (rows.withColumn("near", F.max("full").over(earlier)).where("record_type = 'revisit'")
             .join(slices, ["url", "slice"], "left")
             .withColumn("match", F.coalesce("near", "carried")))
    same = _same_validators(F.col("match.headers"), F.col("headers"))
    outcome = (F.when(F.col("match").isNull(), "missing").when(same, "resolved")
               .when(same.isNull(), "unverified").otherwise("changed"))
    found = found.withColumn("outcome", outcome)
    confirmed = F.col("outcome").isin("resolved", "unverified")
    of_match = lambda field: F.when(confirmed, F.col(f"match.{field}"))
    return found.select(
        "record_id", "target_uri", "captured_at", "outcome", of_match("record_id").alias("response_id"),
        F.coalesce(of_match("status"), "status").alias("status"),
        F.when(confirmed, _merged(F.col("match.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        of_match("body.bytes").alias("payload_bytes"), of_match("body.sha256").alias("payload_sha256"))
