"""The tables that a script of CREATE TABLE statements declares, with Spark types."""

from __future__ import annotations

import re
from typing import NamedTuple

_NAME = r'(?:"(?:[^"]|"")+"|\w+)'
_TABLE = re.compile(rf"create\s+table\s+(?:if\s+not\s+exists\s+)?(?:{_NAME}\.)?({_NAME})\s*\((.*?)\)\s*(?:;|\Z)", re.I | re.S)
_ENTRY = re.compile(r'(?:"(?:[^"]|"")*"|\([^()]*\)|[^,])+')
_COLUMN = re.compile(rf"\s*({_NAME})\s+([a-z]\w*(?:\s+(?:precision|varying))?)\s*(\([^()]*\))?(.*)", re.I | re.S)
_CONSTRAINT = re.compile(r"\s*(?:constraint|primary\s+key|foreign\s+key|unique|check)\b", re.I)

# SQL type names and the Spark types that hold their values.
SPARK_TYPES = {
    "text": "string", "varchar": "string", "character varying": "string", "char": "string", "character": "string",
    "boolean": "boolean", "bool": "boolean",
    "smallint": "int", "integer": "int", "int": "int", "bigint": "bigint",
    "numeric": "decimal", "decimal": "decimal", "real": "double", "double precision": "double",
    "date": "date", "timestamp": "timestamp_ntz",
}


class Column(NamedTuple):
    name: str
    spark_type: str  # "decimal" where the script gives no precision
    nullable: bool


def _plain(name: str) -> str:
    return name[1:-1].replace('""', '"') if name.startswith('"') else name


def declared_tables(script: str) -> dict[str, list[Column]]:
    """Columns of every table, in the script's order; an unknown type is an error."""
    script = re.sub(r"--[^\n]*|/\*.*?\*/", "", script, flags=re.S)
    tables = {}
    for table, body in _TABLE.findall(script):
        columns = []
        for entry in _ENTRY.findall(body):
            if _CONSTRAINT.match(entry):
                continue
            name, kind, size, rest = _COLUMN.match(entry).groups()
            spark_type = SPARK_TYPES.get(re.sub(r"\s+", " ", kind.lower()))
            if not spark_type:
                raise ValueError(f"{_plain(table)}.{_plain(name)}: no such type {kind}")
            if spark_type == "decimal" and size:
                precision, _, scale = size.strip("() ").partition(",")
                spark_type = f"decimal({int(precision)},{int(scale or 0)})"
            columns.append(Column(_plain(name), spark_type, not re.search(r"not\s+null|primary\s+key", rest, re.I)))
        tables[_plain(table)] = columns
    return tables
