"""The folders of test tables and DuckDB views of them.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

import os

import duckdb

from tidewater.sources.tables import RETAIL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_for(folder: str):
    con = duckdb.connect()
    for name in (*RETAIL_TABLES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
