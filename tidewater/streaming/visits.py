"""Visits and click conversions from the stream of website events.

Events arrive in any order.  Each micro-batch goes into a log, as the order
streams do it, and results follow from all events logged so far: a late event
joins, extends or merges visits as if it had come in time, and none is dropped
by a watermark.  A restart goes on from the saved progress.

One busy user, such as a crawler, is no single task's work: events are combined
within each day first, then from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.expressions import to_day
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table
from tidewater.streaming.jobs import COMPACT_EPOCHS, compact_log, read_log, run_into_log, stream_source


def arrived_events(spark: SparkSession, data_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    """Take in the events that are new since the last run and return all distinct ones with a user and a time."""
    schema, log = read_table(spark, data_dir, "events").schema, f"{work_dir}/events"
    run_into_log(stream_source(spark, data_dir, "events", max_files), log, f"{work_dir}/events_checkpoint",
                 shrink=DataFrame.distinct)
    compact_log(spark, log, schema, DataFrame.distinct, COMPACT_EPOCHS)
    return read_log(spark, log, schema).distinct().where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def _merge_near(visits: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Merge visits of equal keys that begin less than the gap after all earlier ones have ended."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started_at") >= ended + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = visits.withColumn("_new", apart.cast("int")).withColumn("_visit", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("n_events", "n_purchases", "purchase_value")]).drop("_visit")


def visits_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per user: runs of events less than ``gap_minutes`` apart."""
    bought = F.col("event_type").eqNullSafe("purchase")
    single = events.select("user_id", to_day("ts").alias("day"), F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
                           F.lit(1).alias("n_events"), bought.cast("int").alias("n_purchases"),
                           F.when(bought, F.coalesce("value", F.lit(0.0))).otherwise(0.0).alias("purchase_value"))
    return _merge_near(_merge_near(single, ["user_id", "day"], gap_minutes), ["user_id"], gap_minutes)


def stream_visit_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None, gap_minutes: int = 30,
                          max_files: int | None = None) -> DataFrame:
    """Visits of every user from the events that have arrived, with their purchases."""
    return visits_of(arrived_events(spark, data_dir, work_dir or new_work_dir(spark, "visits"), max_files), gap_minutes)


def conversions_of(events: DataFrame, hours: int = 24, running: bool = False) -> DataFrame:
    """Each click with the user's next purchase within ``hours``, or NULL.

    While the stream is ``running``, a click without a purchase appears only
    once events from after its hours have arrived.
    """
    kind = F.col("event_type")
    rows = events.where(kind.isin("click", "purchase")).select(
        "event_id", "user_id", "ts", to_day("ts").alias("day"), (kind == "click").alias("click"),
        F.when(kind == "purchase", F.col("ts")).alias("bought"))
    # From late to early, so that a running minimum is the next purchase.
    upward = Window.partitionBy("user_id", "day").orderBy(F.desc("ts"))
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("user_id", "day").agg(F.min("bought").alias("first"))
            .select("user_id", "day", F.min("first").over(later).alias("another_day")))
    following = F.coalesce("today", "another_day")
    until = F.col("ts") + F.make_dt_interval(hours=F.lit(hours))
    found = (rows.withColumn("today", F.min("bought").over(upward)).where("click").join(days, ["user_id", "day"])
             .select("event_id", "user_id", F.col("ts").alias("clicked_at"), until.alias("until"),
                     F.when(following <= until, following).alias("purchased_at")).distinct())
    if running:
        found = found.where(F.col("purchased_at").isNotNull() | (F.col("until") < F.lit(events.agg(F.max("ts")).first()[0])))
    return found.drop("until")


def stream_click_conversion(spark: SparkSession, data_dir: str, work_dir: str | None = None, hours: int = 24,
                            max_files: int | None = None, running: bool = False) -> DataFrame:
    """Clicks of the events that have arrived, each with the purchase that followed."""
    events = arrived_events(spark, data_dir, work_dir or new_work_dir(spark, "clicks"), max_files)
    return conversions_of(events, hours, running)


# SQL check (DuckDB dialect): visits by the gap to the event before.
STREAM_VISIT_SESSIONS_SQL = """WITH found AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM found),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value
FROM numbered GROUP BY user_id, visit"""

# SQL check (DuckDB dialect): the earliest purchase from each click to a day later.
STREAM_CLICK_CONVERSION_SQL = """SELECT c.event_id, c.user_id, c.ts AS clicked_at, min(p.ts) AS purchased_at
FROM events c LEFT JOIN events p ON p.user_id = c.user_id AND p.event_type = 'purchase'
     AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
WHERE c.event_type = 'click' AND c.user_id IS NOT NULL AND c.ts IS NOT NULL GROUP BY 1, 2, 3"""
