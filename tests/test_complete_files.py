"""Files are released once, when all announced lines have arrived; forecasts learn only from the past.
File contents and sales are made up for the tests or changed by them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import csv_lines
from samples import duck_for, sf_dir
from tidewater.operators.learned_forecast import learned_forecast
from tidewater.plans import forecast, ingest
from tidewater.streaming.files import released_records, stream_complete_files

CHUNKS = ("chunk_id long, batch string, file_name string, first_line_no long, n_lines long, is_last boolean, "
          "sent_at timestamp_ntz")
LINES = "line_id long, batch string, file_name string, line_no long, line string"


def _arrive(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_files_are_released_when_whole(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    at = dt.datetime(2026, 1, 1)
    lines = csv_lines({("b", "x.csv"): "id,v\n1,a\n2,b", ("b", "late.csv"): "id\n1\n2\n3", ("b", "unsaid.csv"): "id\n1"})
    held = [r for r in lines if r[2] == "late.csv" and r[3] == 2]
    _arrive(spark, folder, "csv_lines", [r for r in lines if r not in held], LINES)
    _arrive(spark, folder, "csv_chunks", [
        (1, "b", "x.csv", 1, 2, False, at), (2, "b", "x.csv", 3, 1, True, at), (3, "b", "x.csv", 3, 1, True, at),
        (4, "b", "late.csv", 1, 4, True, at), (5, "b", "gone.csv", 1, 9, True, at)], CHUNKS)

    def run():
        return {r.file_name: tuple(r)[2:] for r in stream_complete_files(spark, folder, work).collect()}

    others = {"x.csv": (3, 3, "complete", 2), "gone.csv": (9, 0, "missing", 0), "unsaid.csv": (None, 2, "unannounced", 0)}
    assert run() == {**others, "late.csv": (4, 3, "incomplete", 0)}
    assert {r.file_name for r in released_records(spark, work).collect()} == {"x.csv"}
    _arrive(spark, folder, "csv_lines", held, LINES)
    for _ in range(2):  # a run without news changes nothing
        assert run() == {**others, "late.csv": (4, 4, "complete", 3)}
    assert released_records(spark, work).count() == 5


def test_grown_files_are_released_again(spark, tmp_path):
    folder, work, at = str(tmp_path / "in"), str(tmp_path / "work"), dt.datetime(2026, 1, 1)
    lines = csv_lines({("b", "x.csv"): "id\n1\n2\n3\n4"})
    run = lambda work: [tuple(r)[2:] for r in stream_complete_files(spark, folder, work).collect()]
    _arrive(spark, folder, "csv_lines", lines[:3], LINES)
    _arrive(spark, folder, "csv_chunks", [(1, "b", "x.csv", 1, 3, True, at)], CHUNKS)
    assert run(work) == [(3, 3, "complete", 2)]
    _arrive(spark, folder, "csv_chunks", [(2, "b", "x.csv", 4, 2, True, at)], CHUNKS)
    assert run(work) == [(5, 3, "incomplete", 0)]
    _arrive(spark, folder, "csv_lines", lines[3:], LINES)
    assert run(work) == run(str(tmp_path / "fresh")) == [(5, 5, "complete", 4)]
    assert released_records(spark, work).count() == 4


def test_all_files_of_the_sample(spark):
    folder = sf_dir("sf0.001")
    got = {(r.batch, r.file_name): r for r in stream_complete_files(spark, folder).collect()}
    want = {(r.batch, r.file_name): r["count"]
            for r in ingest.csv_scan_raw(spark, folder).groupBy("batch", "file_name").count().collect()}
    complete = {k: r.n_records for k, r in got.items() if r.status == "complete" and r.n_records}
    assert complete and complete.items() <= want.items()
    assert all(r.status == "missing" for (_, name), r in got.items() if name == "price_lists.csv")
    arrived = duck_for(folder).sql("SELECT batch, file_name, count(DISTINCT line_no) FROM csv_lines GROUP BY ALL")
    assert {(b, f): n for b, f, n in arrived.fetchall()} == {k: r.n_arrived for k, r in got.items() if r.n_arrived}


def test_learned_forecast_beats_the_moving_average(spark):
    for sample in ("sf0.01", "sf0.1"):
        error = lambda c: F.avg(F.abs(F.col("actual") - F.col(c)))
        found = forecast.learned_demand_forecast(spark, sf_dir(sample)).agg(
            error("forecast"), error("baseline"), F.min("forecast"), F.count_if(F.col("forecast").isNull())).first()
        assert found[0] <= 0.95 * found[1] and found[2] >= 0 and found[3] == 0


def test_learned_forecast_ignores_its_own_and_later_months(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(39)]
    rows = [(p, m, (7 * p + i * i) % 23) for p in range(6) for i, m in enumerate(months)]
    changed = [(p, m, u + (100 if m >= dt.date(2026, 2, 1) else 0)) for p, m, u in rows]
    # Products first sold in a test month bring empty months before it.
    changed += [(p, m, 40 if m >= dt.date(2026, 2, 1) else 0) for p in range(10, 14) for m in months]

    def run(data):
        series = spark.createDataFrame(data, "product_id long, month date, units long").repartition(1).sortWithinPartitions("product_id", "month")
        found = learned_forecast(series, "product_id", forecast.fc.TRAIN_END, forecast.fc.TEST_MONTHS).collect()
        return {(r.product_id, r.month): r.forecast for r in found if r.month <= dt.date(2026, 2, 1)}

    before, after = run(rows), run(changed)
    assert before.keys() <= after.keys() and len(before) == 12
    assert all(abs(before[k] - after[k]) < 1e-6 for k in before)
