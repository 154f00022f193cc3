"""Judge URLs by host rules and, where none fits, by character language models.

Method: two smoothed variable-order Markov models, one of accepted and one of
rejected URLs.  Each character's probability blends contexts of zero to five
characters, the longer the more often they were seen.  The difference of the
log-likelihoods per character decides, against a threshold calibrated on URLs
that the models haven't seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrow_text import blocks, mix

ORDERS = 6
# URL bytes scored together with the counts they need, and handled at once.
_GROUP_BYTES, _BLOCK_BYTES = 1 << 16, 1 << 17
_PRIOR_WEIGHT = 2.0
_BINS = 200
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, written as host and path prefix, that covers the URL, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        covers = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(covers & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _contexts(block) -> tuple[np.ndarray, np.ndarray]:
    """URL of each character, and the keys of its contexts by order, then of each context with the character."""
    data = block.data.astype(np.uint64)
    urls = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    age = np.arange(len(data)) - block.offsets[urls]
    context, keys = np.zeros(len(data), np.uint64), np.empty((2 * ORDERS, len(data)), np.uint64)
    for order in range(ORDERS):
        if order:
            before = np.zeros(len(data), np.uint64)  # 0 stands for the start of the URL
            before[order:] = data[:-order] + np.uint64(1)
            before[age < order] = 0
            context = mix(context * np.uint64(0x100000001B3) + before + np.uint64(order))
        keys[order] = mix(context)
        keys[ORDERS + order] = mix(context ^ (data + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return urls, keys.view(np.int64)


def _count(batches):
    for block in blocks(batches, "address", _BLOCK_BYTES):
        urls, keys = _contexts(block)
        found, at = np.unique(keys.ravel(), return_inverse=True)
        accepted = np.bincount(at, np.tile(block.column("accepted")[urls], len(keys)), len(found)).astype(np.int64)
        yield pa.record_batch([pa.array(found), pa.array(np.bincount(at, minlength=len(found)) - accepted),
                               pa.array(accepted)], ["context", "rejected", "accepted"])


def context_counts(labelled: DataFrame) -> DataFrame:
    """How often each context, alone and with its next character, occurs in rejected and in accepted URLs.

    ``labelled`` has address and accepted.  Contexts go by 64-bit hashes.
    """
    return (labelled.select("address", "accepted").mapInArrow(_count, "context long, rejected long, accepted long")
            .groupBy("context").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))


def _needed(urls: pa.Table) -> pa.Table:
    """The distinct contexts of a group of URLs."""
    found = [np.unique(_contexts(block)[1]) for block in blocks(urls.to_batches(), "address", _BLOCK_BYTES)]
    found = np.unique(np.concatenate(found))
    return pa.table([np.full(len(found), urls.column("group")[0].as_py()), found], ["group", "context"])


def _compare(urls: pa.Table, counts: pa.Table) -> pa.Table:
    """Log-likelihood per character of each URL as an accepted one, less that as a rejected one."""
    counts = counts.sort_by("context")
    known = np.append(counts.column("context").to_numpy(), np.iinfo(np.int64).max)
    classes = [np.append(counts.column(name).to_numpy(), 0) for name in ("rejected", "accepted")]
    found = [np.zeros(0)]
    for block in blocks(urls.to_batches(), "address", _BLOCK_BYTES):
        owners, keys = _contexts(block)
        at = np.searchsorted(known, keys)
        at[known[at] != keys] = len(known) - 1
        logs = []
        for seen in classes:
            p = np.full(len(owners), 1 / 256)
            for context, both in zip(seen[at[:ORDERS]], seen[at[ORDERS:]]):
                p = (both + _PRIOR_WEIGHT * p) / (context + _PRIOR_WEIGHT)
            logs.append(np.bincount(owners, np.log(p), minlength=len(block)))
        found.append((logs[1] - logs[0]) / np.maximum(1, np.diff(block.offsets)))
    return urls.append_column("score", pa.array(np.concatenate(found)))


def with_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score``: how much likelier ``address`` is an accepted URL than a rejected one, per character.

    URLs are scored in groups, each with the counts of its own contexts only,
    so the models may outgrow any machine.
    """
    characters = urls.agg(F.coalesce(F.sum(F.octet_length("address")), F.lit(0)).alias("n")).first().n
    grouped = urls.withColumn("group", F.pmod(F.xxhash64(*urls.columns), F.lit(1 + characters // _GROUP_BYTES)))
    needed = grouped.select("group", "address").groupBy("group").applyInArrow(_needed, "group long, context long")
    schema = T.StructType([*grouped.schema.fields, T.StructField("score", T.DoubleType())])
    return (grouped.groupBy("group").cogroup(needed.join(counts, "context").groupBy("group"))
            .applyInArrow(_compare, schema).drop("group"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best divides accepted from rejected URLs, 0 without URLs of both classes."""
    bins = (scored.select("accepted", F.floor(F.col("score") * _BINS).alias("bin"))
            .groupBy("bin").agg(F.sum(F.col("accepted").cast("int")).alias("good"), F.count("*").alias("n"))
            .orderBy("bin").collect())
    good, bad = np.array([r.good for r in bins], float), np.array([r.n - r.good for r in bins], float)
    if not good.sum() or not bad.sum():
        return 0.0
    # Share of accepted below each edge and of rejected above it, at their least in sum.
    wrong = (np.concatenate(([0], np.cumsum(good))) / good.sum()
             + 1 - np.concatenate(([0], np.cumsum(bad))) / bad.sum())
    edges = np.array([bins[0].bin, *(r.bin + 1 for r in bins)]) / _BINS
    best = np.flatnonzero(wrong == wrong.min())
    upper = [r.bin / _BINS for r in bins] + [edges[-1]]
    return float((edges[best[0]] + upper[best[0]]) / 2)


def judge_by_models(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``verdict`` to URLs by models of all ``labelled`` ones but one in eight, which set the threshold.

    Without URLs of both classes there is nothing to compare, and every URL
    counts as accepted.
    """
    kept_back = F.pmod(F.xxhash64("address"), F.lit(8)) == 0
    examples = labelled.where(~kept_back)
    if examples.where("address != ''").agg(F.count_distinct("accepted").alias("n")).first().n < 2:
        return urls.withColumn("verdict", F.lit("allow"))
    counts = context_counts(examples)
    threshold = calibrated_threshold(with_scores(labelled.where(kept_back), counts))
    verdict = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return with_scores(urls, counts).withColumn("verdict", verdict)


def judge_urls(pages: DataFrame, block: list[str], allow: list[str]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every ``url``.

    The longest rule that covers a URL decides; the URLs that rules decide
    teach the models, which judge the others.  Null URLs and those without
    ``://`` have an empty host and path and are judged like any other.  Extra
    columns are ignored; repeated rows are judged alike; no rows give no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = (parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
              .withColumn("address", F.concat("host", "path")))
    ruled = parsed.where("rule is not null").withColumn("accepted", F.col("rule").isin(allow))
    judged = judge_by_models(parsed.where("rule is null"), ruled.select("page_id", "address", "accepted"))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return (ruled.withColumn("verdict", F.when(F.col("accepted"), "allow").otherwise("block")).select(columns)
            .union(judged.select(columns)))
