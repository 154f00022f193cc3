"""Jobs over exported documents (payments, invoices, returns, stock) against DuckDB and hand-made files.

The documents written in this module are made up for the tests.
"""

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pandas as pd
import pytest

from builders import csv_lines, order, write_tables
from compare import assert_same_rows
from samples import duck_for, sf_dir
from tidewater.plans import finance, ingest, quality, stock

TABLES = ("payments", "fiscal_invoices", "returns", "stock_movements", "stock_levels")


@pytest.fixture(scope="module")
def documents():
    """DuckDB with the well-formed records of each document table, parsed by Python's csv module."""
    con = duck_for(sf_dir("sf0.01"))
    lines = pd.read_parquet(os.path.join(sf_dir("sf0.01"), "csv_lines.parquet"))
    for table in TABLES:
        records = []
        for _, file in lines[lines.file_name == f"{table}.csv"].groupby("batch"):
            header, *rows = csv.reader(io.StringIO("\n".join(file.sort_values("line_no")["line"])))
            records += [dict(zip(header, (v.strip() or None for v in r))) for r in rows if len(r) == len(header)]
        frame = pd.DataFrame(records, dtype="string")
        con.register(f"frame_{table}", frame)
        con.execute(f"CREATE TABLE documents_of_{table} AS SELECT * FROM frame_{table}")
    return con


@pytest.mark.parametrize("job, sql", [
    (stock.stock_ledger, stock.STOCK_LEDGER_SQL),
    (stock.restock_plan, stock.RESTOCK_PLAN_SQL),
    (finance.order_to_cash_reconciliation, finance.ORDER_TO_CASH_RECONCILIATION_SQL),
])
def test_matches_sql(spark, documents, job, sql):
    assert_same_rows(job(spark, sf_dir("sf0.01")), documents.sql(sql).fetchall())


def test_references_match_sql(spark, documents):
    report = quality.referential_integrity_report(spark, sf_dir("sf0.01")).collect()
    assert len(report) == 11
    for r in report:
        source = f"documents_of_{r.from_table}" if r.from_table in TABLES else r.from_table
        want = documents.sql(f"""
            WITH v AS (SELECT TRY_CAST({r.from_column} AS BIGINT) AS id, {r.from_column} AS value FROM {source})
            SELECT count(*), count(*) - count(value), count(value) FILTER (NOT known), count(DISTINCT value) FILTER (NOT known)
            FROM (SELECT value, coalesce(id IN (SELECT id FROM {r.to_table}), false) AS known FROM v)""").fetchall()[0]
        assert tuple(r)[3:] == want, r


def test_stock_falls_below_zero_across_days(spark):
    text = ("id,product_variant_id,location_id,movement_type,quantity,occurred_at\n"
            "1,7,1,purchase_receipt,5,2025-01-01 10:00:00\n"
            "1,7,1,purchase_receipt,5,2025-01-01 10:00:00\n"  # the same record again
            "2,7,1,sale,4,2025-01-02T09:00:00\n"
            "3,7,1,sale,3,2025-01-03 08:00:00\n"
            "4,7,1,return,1,2025-01-03T08:00:00\n"
            "5,7,1,adjustment,-2,2025-01-03 09:00:00\n"
            "6,7,1,purchase_receipt,10,2025-01-04 09:00:00\n"
            "7,7,1,lost,9,2025-01-04 09:00:00\n"
            "8,7,,sale,9,2025-01-04 09:00:00\n"
            "9,7,1,sale,many,2025-01-04 09:00:00")
    folder = write_tables(spark, {"csv_lines": csv_lines({("b1", "stock_movements.csv"): text})})
    row, = stock.stock_ledger(spark, folder).collect()
    assert tuple(row) == (7, 1, 6, Decimal("7.000"), Decimal("-3.000"), dt.datetime(2025, 1, 3, 8))


def test_unusable_documents_are_set_aside(spark, tmp_path):
    files = {("b1", "payments.csv"): "id,order_id,amount,status\n1,1,10.00,approved\n2,1,5.005,approved\n"
                                     "3,,5,approved\n4,9,5,declined\n5,1,2.500,approved"}
    folder = write_tables(spark, {"csv_lines": csv_lines(files), "store_orders": [order(1, 1, 12.5, "2025-01-01")]})
    rows = {r.order_id: r for r in finance.order_to_cash_reconciliation(spark, folder, str(tmp_path)).collect()}
    assert (rows[1].state, rows[1].paid) == ("paid", Decimal("12.50"))
    assert (rows[9].state, rows[9].total) == ("unknown_order", None)
    aside = spark.read.parquet(str(tmp_path / "unusable")).collect()
    assert {(r.file_name, r.record_no) for r in aside} == {("payments.csv", 2), ("payments.csv", 3)}


def test_declared_load_keeps_codes_and_the_earlier_table(spark, tmp_path):
    schema, out = "code string NOT NULL, n int, amount decimal(5,2)", str(tmp_path / "loads")

    def load(text):
        folder = write_tables(spark, {"csv_lines": csv_lines({("b1", "codes.csv"): text})})
        return [tuple(r) for r in ingest.declared_schema_load(spark, folder, "codes", schema, out).collect()]

    good = load("code,n,amount\n001,7,1.50\n002,,10")
    assert sorted(good) == [("001", 7, Decimal("1.50")), ("002", None, Decimal("10.00"))]
    for text, message in [
        ("code,n,amount\n001,x,1", "b1/codes.csv record 1: column n: x"),
        ("code,n,amount\n001,1,1\n002,1,1.005", "record 2: column amount: 1.005"),
        ("code,n,amount\n,1,1", "record 1: column code: NULL"),
        ("code,n,amount\n001,1", "record 1: field count"),
        ("n,code,amount\n1,001,1", "header"),
        ("code,n,n\n1,001,1", "header"),
    ]:
        with pytest.raises(ingest.LoadFailed, match=message):
            load(text)
    kept = ingest.read_published(spark, out, "codes").collect()
    assert sorted(tuple(r) for r in kept) == sorted(good)


def test_fiscal_invoices_load_as_declared(spark, documents):
    loaded = ingest.declared_schema_load(spark, sf_dir("sf0.01"))
    want = documents.sql("""SELECT nfe_number, series, nfe_access_key, CAST(total_amount AS DOUBLE)
                            FROM documents_of_fiscal_invoices""").fetchall()
    assert_same_rows(loaded.select("nfe_number", "series", "nfe_access_key", "total_amount"), want)
