"""Records and fields of rebuilt CSV files against Python's csv module."""

import csv
import io
import random

import pytest

from tidewater.operators import profiling
from tidewater.sources import csv_export


def export(spark, files):
    """Lines of made-up export files: {file name: text}."""
    rows = [(i, "b1", name, i + 1, line)
            for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_id long, batch string, file_name string, line_no long, line string")


def parsed(spark, text, chunk_lines):
    records = csv_export.csv_records(export(spark, {"t.csv": text}), chunk_lines)
    return [[f or "" for f in r.fields] for r in records.orderBy("record_idx").collect()]


def expected(text):
    return [row or [""] for row in csv.reader(io.StringIO(text, newline=""))]


@pytest.mark.parametrize("text", [
    'a,b,c\n,x,y\n1,x,y\n1,,\n,,\n"",x,y',
    'id,name,note\n1,tubo 5" inox,ok\n2,"two ""2"" inch\nlong, really",x\n3,6",7"\n4,"a"b,c',
    'a,b\n"open, field\n,"x"\n"y",\nlast',
])
@pytest.mark.parametrize("chunk_lines", [2, 100_000])
def test_records_match_the_csv_module(spark, text, chunk_lines):
    assert parsed(spark, text, chunk_lines) == expected(text)


def test_random_files_match_the_csv_module(spark):
    draw = random.Random(3)
    texts = {f"f{i}.csv": "h,h2\n" + "".join(draw.choice('ab,,"" \n"') for _ in range(60)) + "z" for i in range(40)}
    records = csv_export.csv_records(export(spark, texts), 3).collect()
    for name, text in texts.items():
        mine = sorted((r for r in records if r.file_name == name), key=lambda r: r.record_idx)
        assert [[f or "" for f in r.fields] for r in mine] == expected(text), text


@pytest.mark.parametrize("files, message", [
    ({"t.csv": "id,x\n1,2", "T.CSV": "id,x\n1,2", "t.CSV": "x,id\n1,2"}, "different headers"),
    ({"t.csv": "id,id\n1,2"}, "repeated column name"),
])
def test_unfit_headers_are_named(spark, files, message):
    with pytest.raises(Exception, match=message):
        profiling.column_profile(csv_export.csv_records(export(spark, files))).collect()
