"""Jobs over the catalog: category paths, units rolled up to parents, and names that nearly agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import categories as cat_ops
from tidewater.operators.names import near_equal_names
from tidewater.plans.data import SALES_LINES_CTE, RetailData

_CHAIN_CTE = """chain(category_id, cur, depth, path) AS (
    SELECT id, id, 0, name FROM categories
    UNION ALL
    SELECT c.category_id, p.id, c.depth + 1, p.name || ' > ' || c.path
    FROM chain c JOIN categories k ON k.id = c.cur JOIN categories p ON p.id = k.parent_category_id
    WHERE c.depth < (SELECT count(*) FROM categories))"""

# SQL check (DuckDB dialect): root, depth and path of every category (acyclic trees).
CATEGORY_ANCESTRY_SQL = f"""WITH RECURSIVE {_CHAIN_CTE}
SELECT category_id, cur AS root_id, CAST(depth AS INTEGER) AS depth, path FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) AS rn FROM chain)
WHERE rn = 1"""

# SQL check (DuckDB dialect): units per category including all descendants.
CATEGORY_ROLLUP_UNITS_SQL = "WITH RECURSIVE " + SALES_LINES_CTE + f""",
{_CHAIN_CTE},
own AS (SELECT category_id, sum(quantity) AS units FROM sales_lines GROUP BY 1)
SELECT c.id AS category_id, CAST(coalesce(sum(o.units), 0) AS BIGINT) AS units
FROM categories c LEFT JOIN chain ch ON ch.cur = c.id LEFT JOIN own o ON o.category_id = ch.category_id
GROUP BY c.id"""


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth and readable path of every category; NULL on a cycle."""
    return cat_ops.category_ancestry(RetailData(spark, data_dir).categories)


def category_rollup_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per category including every descendant category."""
    data = RetailData(spark, data_dir)
    own = data.sales_lines.groupBy("category_id").agg(F.sum("quantity").alias("units"))
    return cat_ops.category_rollup(cat_ops.category_chains(data.categories), own)


def near_equal_product_names(spark: SparkSession, data_dir: str, max_distance: int = 1) -> DataFrame:
    """Pairs of products whose names differ only in case, spaces, accents or a typing error."""
    return near_equal_names(RetailData(spark, data_dir).products, max_distance)
