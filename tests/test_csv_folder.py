"""Folders of CSV files: numbering over splits, carriage returns, and loads against a declared schema."""

import csv
import io
import random

import pytest

from tidewater.plans import folders
from tidewater.plans.ingest import read_published
from tidewater.sources.csv_folder import csv_lines
from tidewater.sources.table_script import declared_tables


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_lines_keep_their_numbers_over_many_splits(spark, tmp_path):
    texts = {("2024/a b+%", "big.csv"): "\n".join(f"line {i} é" for i in range(5000)), ("", "É.CSV"): "h\n1\n\n", ("x", "none.txt"): "no"}
    for (folder, name), text in texts.items():
        write(tmp_path / folder / name, text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = csv_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        found.setdefault((r.batch, r.file_name), []).append((r.line_no, r.line))
    assert found == {("2024/a b+%", "big.csv"): [(i + 1, f"line {i} é") for i in range(5000)], ("", "É.CSV"): [(1, "h"), (2, "1"), (3, "")]}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_scan_reads_what_a_csv_reader_reads(spark, tmp_path, line_end):
    draw = random.Random(7)
    # Made-up fields with every kind of trouble.
    value = lambda: draw.choice(["", "x", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf", " padded ", "é"])
    table = [["id", "one", "two"], *[[str(i), value(), value()] for i in range(400)]]
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=line_end).writerows(table)
    write(tmp_path / "b1" / "t.csv", out.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = sorted(folders.csv_directory_scan(spark, str(tmp_path)).collect(), key=lambda r: r.record_no)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [[x or "" for x in r.fields] for r in rows] == table[1:]
    starts, line = [], 1
    for record in table:
        starts.append(line)
        line += 1 + sum(x.count("\n") for x in record)
    assert [(r.batch, r.record_no, r.line_no) for r in rows] == [("b1", i, n) for i, n in enumerate(starts) if i]


SCRIPT = """-- made-up schema; with, a comment
CREATE TABLE "items" ("id" BIGINT NOT NULL, "name" TEXT, "price" NUMERIC NOT NULL, "cut" NUMERIC(5,2), "day" DATE,
    PRIMARY KEY ("id"));
create table if not exists shop.notes (id integer primary key, "odd, name" character varying(20));
CREATE TABLE "keys" ("code" NUMERIC NOT NULL);"""


def test_script_of_tables():
    tables = declared_tables(SCRIPT)
    assert tables["items"][2:4] == [("price", "decimal", False), ("cut", "decimal(5,2)", True)]
    assert tables["notes"] == [("id", "int", False), ("odd, name", "string", True)]
    with pytest.raises(ValueError, match="t.a: no such type geometry"):
        declared_tables("CREATE TABLE t (a geometry)")


def test_declared_tables_are_published_together_or_not_at_all(spark, tmp_path):
    data, script, out = tmp_path / "in", tmp_path / "schema.sql", str(tmp_path / "out")
    write(script, SCRIPT)
    write(data / "a" / "items.csv", 'other,names,here,are,unread\r\n1,,2.50,1.5,2024-3-5\r\n2,"",12.125, ,\r\n')
    write(data / "b" / "items.CSV", "id,name,price,cut,day\n")
    write(data / "b" / "keys.csv", "code\n" + "9" * 44 + "\n")
    with pytest.warns(UserWarning, match="table notes has no CSV file"):
        report = {r.table_name: tuple(r)[1:] for r in folders.declared_database_load(spark, str(data), str(script), out).collect()}
    assert report == {"items": (2, 2, 0, "valid", True), "notes": (0, 0, 0, "missing", True), "keys": (1, 1, 0, "valid", True)}
    items = read_published(spark, out, "items")
    assert dict(items.dtypes) == {"id": "bigint", "name": "string", "price": "decimal(5,3)", "cut": "decimal(5,2)", "day": "date"}
    assert [(r.id, r.name) for r in items.orderBy("id").collect()] == [(1, None), (2, "")]
    assert read_published(spark, out, "keys").first().code == "9" * 44 and read_published(spark, out, "notes").count() == 0

    write(data / "c" / "items.csv", "id,name,price,cut,day\n3,x,1,2,2024-02-30\n,x,1,2,\n5,x\n6,ok,1,,\n")
    with pytest.warns(UserWarning, match=r"c/items.csv record 1: column day: 2024-02-30"):
        report = {r.table_name: tuple(r)[1:] for r in folders.declared_database_load(spark, str(data), str(script), out).collect()}
    assert report["items"] == (3, 6, 3, "failed", False) and not report["keys"][-1]
    assert read_published(spark, out, "items").count() == 2
