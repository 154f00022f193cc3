"""CSV export parsing, inference and loading against brute-force Python parsing
and hand-made files.  The file contents in this module are made up for the tests."""

import csv
import io
import os
import warnings

import pandas as pd
import pytest

from builders import csv_lines, write_tables
from samples import sf_dir
from tidewater.operators import profiling
from tidewater.plans import ingest
from tidewater.sources import csv_export


def _python_records(folder):
    """Rebuild every CSV file with pandas and parse it with the csv module."""
    df = pd.read_parquet(os.path.join(folder, "csv_lines.parquet"))
    out = {}
    for (batch, name), g in df.groupby(["batch", "file_name"]):
        if not name.lower().endswith(".csv"):
            continue
        text = "\n".join(g.sort_values("line_no")["line"])
        rows = list(csv.reader(io.StringIO(text, newline="")))
        header, data = rows[0], rows[1:]
        for i, r in enumerate(data, start=1):
            if len(r) == len(header):
                out[(batch, name, i)] = r
    return out


@pytest.mark.parametrize("chunk_lines", [3, 100_000])
def test_scan_raw_matches_python_csv(spark, chunk_lines):
    folder = sf_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(folder, "csv_lines.parquet"))
    got = {(r.batch, r.file_name, r.record_no): [f if f is not None else "" for f in r.fields]
           for r in csv_export.scan_raw(lines, chunk_lines).collect()}
    assert got == _python_records(folder)


def _lines_df(spark, files):
    return spark.createDataFrame(csv_lines(files), "line_id long, batch string, file_name string, "
                                                   "line_no long, line string")


def test_quoting_empty_fields_and_ragged_rows(spark):
    text = 'id,name,note\n1,"a, ""b""",\n2,"",x\n3,"multi\nline",y\n4,short\n5,a,b,c\n6,Ação,z'
    lines = _lines_df(spark, {("b1", "t.csv"): text, ("b1", "LEIA-ME.txt"): "hello"})
    rows = {r.record_no: r.fields for r in csv_export.scan_raw(lines).collect()}
    assert rows[1] == ["1", 'a, "b"', None]
    assert rows[2] == ["2", "", "x"]
    assert rows[3] == ["3", "multi\nline", "y"]
    assert rows[6] == ["6", "Ação", "z"]
    assert 4 not in rows and 5 not in rows


def test_catalog_skips_other_files_and_rejects_folder_without_tables(spark):
    lines = _lines_df(spark, {("b1", "a.CSV"): "x\n1", ("b1", "b.txt"): "t", ("b2", "only.txt"): "t"})
    with pytest.raises(csv_export.EmptyExportFolder):
        csv_export.csv_catalog(lines)
    ok = _lines_df(spark, {("b1", "a.CSV"): "x\n1", ("b1", "h.csv"): "x", ("b1", "b.txt"): "t"})
    got = {(r.file_name, r.table_name, r.n_lines) for r in csv_export.csv_catalog(ok).collect()}
    assert got == {("a.CSV", "a", 2), ("h.csv", "h", 1)}


INFERENCE_CASES = [
    (["true", "FALSE"], "BOOLEAN", False),
    (["0", "1"], "BIGINT", False),
    (["yes", "no"], "TEXT", False),
    (["007", "+5", ""], "BIGINT", True),
    (["9223372036854775807"], "BIGINT", False),
    (["9223372036854775808"], "NUMERIC", False),
    (["1", "1.0", ".5", "1e5"], "NUMERIC", False),
    (["1" * 44], "NUMERIC", False),
    (["2024-02-29", "2024-1-5"], "DATE", False),
    (["2023-02-29"], "TEXT", False),
    (["2024-01-01 10:00:00", "2024-01-01T10:00:00"], "TIMESTAMP", False),
    (["2024-01-01", "2024-01-01 10:00:00"], "TEXT", False),
    (["2024-01-01 10:00:00.5"], "TEXT", False),
    (["", " "], "TEXT", True),
    (["NaN", "1_000"], "TEXT", False),
]


def test_inference_cases(spark):
    files = {}
    for i, (values, _, _) in enumerate(INFERENCE_CASES):
        files[("b1", f"t{i:02d}.csv")] = "\n".join(["v"] + [f'"{v}"' if v == "" else v for v in values])
    files[("b1", "header_only.csv")] = "a,b"
    lines = _lines_df(spark, files)
    schema = {r.table_name: r for r in profiling.infer_schema(
        profiling.column_profile(csv_export.csv_records(lines))).collect()}
    for i, (_, sql_type, nullable) in enumerate(INFERENCE_CASES):
        r = schema[f"t{i:02d}"]
        assert (r.sql_type, r.nullable) == (sql_type, nullable), (i, r)
    assert schema["t07"].spark_type == "string"
    assert schema["t06"].spark_type == "decimal(7,1)"
    assert schema["header_only"].sql_type == "TEXT" and schema["header_only"].nullable


def test_decimal_precision_from_written_out_values(spark):
    lines = _lines_df(spark, {("b", "m.csv"): "x\n12.50\n-0.005\n3e2"})
    r = profiling.infer_schema(profiling.column_profile(csv_export.csv_records(lines))).collect()[0]
    assert r.spark_type == "decimal(6,3)"


def _folder(spark, files):
    return write_tables(spark, {"csv_lines": csv_lines(files)})


def test_typed_load_and_quarantine(spark, tmp_path):
    good = {("e1", "p.csv"): 'id,amount,when,flag,name\n1,1.50,2024-01-01 10:00:00,true,""\n2,,2024-1-2T03:04:05,FALSE,'}
    data = _folder(spark, good)
    typed = ingest.csv_typed_load(spark, data, "p").orderBy("id").collect()
    assert typed[0].name == "" and typed[1].name is None and typed[1].amount is None
    assert str(typed[0].amount) == "1.50" and typed[1].flag is False
    bad = dict(good)
    bad[("e2", "p.csv")] = "id,amount,when,flag,name\n3,1.00,2024-01-01 10:00:00,true,x,extra"
    data = _folder(spark, bad)
    with pytest.raises(ingest.LoadFailed):
        ingest.csv_typed_load(spark, data, "p")
    quarantine = ingest.csv_quarantine_load(spark, data, str(tmp_path / "q")).collect()
    assert [(q.batch, q.line_no, q.reason) for q in quarantine] == [("e2", 2, "field_count")]
    assert spark.read.parquet(str(tmp_path / "q" / "tables" / "p")).count() == 2
    report = {r.table_name: r for r in ingest.load_report(spark, data).collect()}
    assert (report["p"].status, report["p"].n_records, report["p"].n_ragged) == ("failed", 3, 1)


def test_folder_load_publishes_all_or_nothing(spark, tmp_path):
    out = str(tmp_path / "warehouse")
    ok = {("e1", "a.csv"): "id,x\n1,2\n2,3", ("e1", "b.csv"): "id\n7"}
    report = ingest.csv_folder_load(spark, _folder(spark, ok), out)
    assert all(r.published for r in report.collect())
    assert ingest.read_published(spark, out, "a").count() == 2
    broken = dict(ok)
    broken[("e1", "a.csv")] = "id,x\n1,2\n2,3\n3"
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        report = ingest.csv_folder_load(spark, _folder(spark, broken), out, expected={"c": "id bigint"})
    assert not any(r.published for r in report.collect())
    assert any("has no CSV file" in str(w.message) for w in caught)
    # The earlier tables stay readable and unchanged.
    assert ingest.read_published(spark, out, "a").count() == 2


def test_incremental_load_is_idempotent(spark, tmp_path):
    out = str(tmp_path / "inc")
    first = {("e1", "a.csv"): "id\n1\n2", ("e1", "h.csv"): "id"}
    ingest.export_batch_incremental_load(spark, _folder(spark, first), out)
    both = dict(first)
    both[("e2", "a.csv")] = "id\n3\n4,5"
    data = _folder(spark, both)
    ingest.export_batch_incremental_load(spark, data, out)
    report = ingest.export_batch_incremental_load(spark, data, out)
    got = {(r.batch, r.table_name): (r.n_loaded, r.n_rejected) for r in report.collect()}
    assert got == {("e1", "a"): (2, 0), ("e1", "h"): (0, 0), ("e2", "a"): (1, 1)}
    ids = sorted(r.id for r in spark.read.parquet(f"{out}/tables/a").collect())
    assert ids == [1, 2, 3]


@pytest.mark.parametrize("early, late", [("7", "3.5"), ("007", "x")])
def test_incremental_load_follows_changed_types(spark, tmp_path, early, late):
    files = {("0001", "a.csv"): f"id,v\n1,{early}", ("2026-01-05", "a.csv"): f"id,v\n2,{late}"}
    step, whole = str(tmp_path / "step"), str(tmp_path / "whole")
    ingest.export_batch_incremental_load(spark, _folder(spark, {("0001", "a.csv"): files["0001", "a.csv"]}), step)
    report = ingest.export_batch_incremental_load(spark, _folder(spark, files), step)
    assert sorted(r.batch for r in report.collect()) == ["0001", "2026-01-05"]
    ingest.export_batch_incremental_load(spark, _folder(spark, files), whole)
    a, b = (ingest.read_loaded(spark, d, "a") for d in (step, whole))
    assert a.schema == b.schema and sorted(a.collect()) == sorted(b.collect())
    assert {r.batch for r in a.collect()} == {"0001", "2026-01-05"}


def test_incremental_load_parses_new_folders_only(spark, tmp_path):
    out = str(tmp_path / "inc")
    ingest.export_batch_incremental_load(spark, _folder(spark, {("e1", "a.csv"): "id,v\n1,2.25\n2,"}), out)
    # The first folder is gone, yet its profile still decides the type of v.
    ingest.export_batch_incremental_load(spark, _folder(spark, {("e2", "a.csv"): "id,v\n3,4"}), out)
    table = ingest.read_loaded(spark, out, "a")
    assert dict(table.dtypes)["v"] == "decimal(3,2)"
    assert sorted((r.id, r.v and float(r.v), r.batch) for r in table.collect()) == [
        (1, 2.25, "e1"), (2, None, "e1"), (3, 4.0, "e2")]
    with pytest.raises(Exception, match="different headers"):
        ingest.export_batch_incremental_load(spark, _folder(spark, {("e3", "a.csv"): "v,id\n3,4"}), out)


def test_single_columns_take_a_given_type(spark, tmp_path):
    data = _folder(spark, {("e1", "a.csv"): "id,code\n1,007\n2,010"})
    assert [r.code for r in ingest.csv_typed_load(spark, data, "a").orderBy("id").collect()] == [7, 10]
    typed = ingest.csv_typed_load(spark, data, "a", types={"a.code": "TEXT"})
    assert [tuple(r) for r in typed.orderBy("id").collect()] == [(1, "007"), (2, "010")]
    out = str(tmp_path / "typed")
    ingest.csv_folder_load(spark, data, out, types={"a.code": "TEXT"})
    assert dict(ingest.read_published(spark, out, "a").dtypes)["code"] == "string"
    with pytest.raises(ingest.LoadFailed, match="type:code"):
        ingest.csv_typed_load(spark, data, "a", types={"a.code": "DATE"})
    with pytest.raises(KeyError, match="a.kode"):
        ingest.csv_typed_load(spark, data, "a", types={"a.kode": "TEXT"})


def test_load_report_tells_loaded_empty_and_failed(spark):
    data = _folder(spark, {("e1", "a.csv"): 'id,v\n1,"x\ny"\n2,z', ("e2", "a.csv"): "id,v\n3,w",
                           ("e1", "b.csv"): "id,v", ("e1", "c.csv"): "id\n1\n2,3\n4,5,6"})
    assert sorted(tuple(r) for r in ingest.load_report(spark, data).collect()) == [
        ("a", 3, 0, "loaded", 3), ("b", 0, 0, "empty", 0), ("c", 3, 2, "failed", 0)]
    with pytest.raises(Exception, match="different headers"):
        ingest.load_report(spark, _folder(spark, {("e1", "a.csv"): "a,b", ("e2", "a.csv"): "b,a"})).collect()


def test_only_keys_must_be_unique_and_present(spark, tmp_path):
    fine = {("e1", "a.csv"): "id,x\n1,\n2,3"}
    report = ingest.csv_folder_load(spark, _folder(spark, fine), str(tmp_path / "a"), unique_keys=["a"])
    assert all(r.published for r in report.collect())
    repeated = {("e1", "a.csv"): "id,x\n1,\n1,3"}
    with pytest.warns(UserWarning, match="a.id unique: 1"):
        report = ingest.csv_folder_load(spark, _folder(spark, repeated), str(tmp_path / "b"), unique_keys=["a"])
    assert not any(r.published for r in report.collect())


def test_schema_ddl_quotes_names(spark):
    lines = _lines_df(spark, {("b", "q.csv"): 'a`b,"c""d"\n1,x'})
    schema = profiling.infer_schema(profiling.column_profile(csv_export.csv_records(lines)))
    assert profiling.schema_ddl(schema).collect()[0].ddl == "`a``b` bigint NOT NULL, `c\"d` string NOT NULL"
    pg = profiling.create_table_ddl(schema).collect()[0].ddl
    assert pg == 'CREATE TABLE "q" (\n    "a`b" BIGINT NOT NULL,\n    "c""d" TEXT NOT NULL\n);'


def test_scan_inferred_does_not_depend_on_chunking(spark):
    from compare import rows_of
    one = ingest.csv_scan_inferred(spark, sf_dir("sf0.01"), "stock_movements.csv")
    many = ingest.csv_scan_inferred(spark, sf_dir("sf0.01"), "stock_movements.csv", chunk_records=13)
    assert one.dtypes == many.dtypes and dict(one.dtypes)["id"] in ("int", "bigint")
    assert sorted(rows_of(one)) == sorted(rows_of(many)) and one.count() == 200


def _python_type(values):
    """Column type by the same precedence, computed value by value in Python."""
    import datetime as dt
    import re
    from decimal import Decimal, InvalidOperation

    def is_int(v):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -2**63 <= int(v) < 2**63

    def is_num(v):
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is None:
            return False
        try:
            Decimal(v)
            return True
        except InvalidOperation:
            return False

    def is_date(v):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", v)
        try:
            return m is not None and dt.date(*map(int, m.groups())) is not None
        except ValueError:
            return False

    def is_ts(v):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", v)
        try:
            return m is not None and dt.datetime(*map(int, m.groups())) is not None
        except ValueError:
            return False

    present = [v.strip() for v in values if v is not None and v.strip() != ""]
    missing = len(present) < len(values)
    if not present:
        return "TEXT", True
    for name, test in [("BOOLEAN", lambda v: v.upper() in ("TRUE", "FALSE")), ("BIGINT", is_int),
                       ("NUMERIC", is_num), ("DATE", is_date), ("TIMESTAMP", is_ts)]:
        if all(test(v) for v in present):
            return name, missing
    return "TEXT", missing


def test_inferred_types_match_python_inference_on_the_export(spark):
    folder = sf_dir("sf0.01")
    df = pd.read_parquet(os.path.join(folder, "csv_lines.parquet"))
    columns = {}
    for (batch, name), g in df.groupby(["batch", "file_name"]):
        if not name.lower().endswith(".csv"):
            continue
        rows = list(csv.reader(io.StringIO("\n".join(g.sort_values("line_no")["line"]), newline="")))
        table = name[: -len(".csv")]
        for i, col in enumerate(rows[0]):
            columns.setdefault((table, col), [])
            columns[(table, col)] += [r[i] for r in rows[1:] if len(r) == len(rows[0])]
    want = {k: _python_type(v) for k, v in columns.items()}
    got = {(r.table_name, r.column_name): (r.sql_type, r.nullable)
           for r in ingest.infer_schema(spark, folder).collect()}
    assert got == want


def test_table_describe_reports_spark_types(spark):
    from tidewater.plans import quality
    rows = {(r.table_name, r.column_name): r for r in quality.table_describe(spark, sf_dir("sf0.001")).collect()}
    total = rows[("store_orders", "total")]
    assert (total.data_type, total.n_columns, total.ordinal) == ("decimal(14,2)", 13, 10)
    assert rows[("store_orders", "placed_at")].data_type == "timestamp_ntz"
    assert rows[("categories", "is_active")].data_type == "boolean"


def test_ddl_file_holds_every_table_in_file_name_order(spark, tmp_path):
    out = str(tmp_path / "ddl")
    ddl = ingest.csv_schema_inference(spark, sf_dir("sf0.01"), out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    names = [ln.split('"')[1] for ln in text.splitlines() if ln.startswith("CREATE TABLE")]
    assert names == ["attributes", "employees", "fiscal_invoices", "payments", "returns",
                     "stock_levels", "stock_movements", "suppliers"]
    assert ddl.count() == len(names) and text.count(");") == len(names)
