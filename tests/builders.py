"""Small hand-made retail tables for tests, written as Parquet folders.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

SCHEMAS = {
    "store_orders": "id bigint, order_number string, channel string, customer_id bigint, "
                    "salesperson_id bigint, location_id bigint, status string, subtotal decimal(14,2), "
                    "discount_amount decimal(14,2), total decimal(14,2), placed_at timestamp_ntz, "
                    "created_at timestamp_ntz, updated_at timestamp_ntz",
    "order_lines": "id bigint, order_id bigint, product_variant_id bigint, quantity bigint, "
                   "unit_price decimal(12,2), icms_rate decimal(5,2), ipi_rate decimal(5,2), "
                   "line_total decimal(14,2)",
    "product_variants": "id bigint, product_id bigint, sku string, barcode_ean bigint, "
                        "sale_price decimal(12,2), cost_price decimal(12,2), weight_kg decimal(10,3), "
                        "icms_rate decimal(5,2), ipi_rate decimal(5,2), is_active boolean, "
                        "created_at timestamp_ntz, updated_at timestamp_ntz",
    "products": "id bigint, name string, description string, brand_id bigint, category_id bigint, "
                "ncm_code bigint, unit_of_measure string, is_active boolean, created_at timestamp_ntz, "
                "updated_at timestamp_ntz",
    "categories": "id bigint, name string, slug string, parent_category_id bigint, is_active boolean, "
                  "created_at timestamp_ntz, updated_at timestamp_ntz",
    "customers": "id bigint, person_type string, legal_name string, trade_name string, tax_id bigint, "
                 "state_registration string, email string, phone string, is_active boolean, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz",
    "csv_lines": "line_id bigint, batch string, file_name string, line_no bigint, line string",
}

T0 = dt.datetime(2020, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def order(id, customer, total, placed, channel="pos", status="paid", updated=None, created=None):
    placed = ts(placed) if isinstance(placed, str) else placed
    updated = ts(updated) if isinstance(updated, str) else (updated or placed)
    created = ts(created) if isinstance(created, str) else (created or placed)
    t = Decimal(str(total))
    return (id, f"N{id}", channel, customer, None, 1, status, t, Decimal("0.00"), t, placed, created, updated)


def line(id, order_id, variant, qty, price=1):
    p = Decimal(str(price))
    return (id, order_id, variant, qty, p, Decimal("0"), Decimal("0"), p * qty)


def variant(id, product):
    return (id, product, f"SKU{id}", None, Decimal("1"), Decimal("1"), Decimal("1"), Decimal("0"),
            Decimal("0"), True, T0, T0)


def product(id, name, category):
    return (id, name, None, 1, category, 12345678, "UN", True, T0, T0)


def category(id, name, parent=None):
    return (id, name, name.lower(), parent, True, T0, T0)


def csv_lines(files: dict[tuple[str, str], str]) -> list[tuple]:
    """csv_lines rows from {(batch, file_name): file text}."""
    rows, n = [], 0
    for (batch, name), text in files.items():
        for i, ln in enumerate(text.split("\n")):
            n += 1
            rows.append((n, batch, name, i + 1, ln))
    return rows


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table (missing ones empty) as ``<folder>/<name>.parquet``."""
    folder = folder or tempfile.mkdtemp(prefix="tidewater-data-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
