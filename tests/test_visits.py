"""Visits and conversions don't depend on when events arrive; the events are made up for the test."""

import datetime as dt
import random

from tidewater.streaming.visits import conversions_of, stream_click_conversion, stream_visit_sessions

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
START = dt.datetime(2024, 1, 1, 22)


def test_late_events_count_as_if_in_time(spark, tmp_path):
    draw = random.Random(2)
    rows = [(i, START + dt.timedelta(minutes=draw.randint(0, 3000)), draw.randint(1, 4), draw.choice(["click", "purchase", "view"]), 2.0, None)
            for i in range(300)]
    rows += [rows[0], (900, START, None, "click", 1.0, None), (901, None, 1, "click", 1.0, None)]
    draw.shuffle(rows)

    def arrive(folder, part):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/events.parquet")

    arrive(tmp_path / "whole", rows)
    for job in (stream_visit_sessions, stream_click_conversion):
        want = sorted(map(tuple, job(spark, str(tmp_path / "whole")).collect()), key=str)
        folder, work = tmp_path / job.__name__, str(tmp_path / f"{job.__name__}-work")
        for i in range(0, len(rows), 110):
            arrive(folder, rows[i:i + 110])
            got = job(spark, str(folder), work)
        assert sorted(map(tuple, got.collect()), key=str) == want and want


def test_a_click_waits_for_its_hours(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [(1, at(0), 7, "click", None, None), (2, at(10), 7, "click", None, None), (3, at(34), 7, "purchase", 1.0, None),
            (4, at(25), 8, "click", None, None), (5, at(35), 9, "view", None, None)]
    events = spark.createDataFrame(rows, SCHEMA)
    found = lambda **how: {(r.event_id, r.purchased_at) for r in conversions_of(events, **how).collect()}
    assert found(running=True) == {(1, None), (2, at(34))}
    assert found() == {(1, None), (2, at(34)), (4, None)}
