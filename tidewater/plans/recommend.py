"""Jobs answering: which products are bought by the same customers?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import recommend as rec
from tidewater.operators.factorization import als_recommend_unseen
from tidewater.operators.joins import broadcast_if_small
from tidewater.operators.orders import product_lookup
from tidewater.operators.sequences import frequent_sequences
from tidewater.plans.data import SALES_LINES_CTE, RetailData
from tidewater.session import new_work_dir, stored
from tidewater.sinks.io import write_table

# Product whose neighbours the single-target jobs rank by default.
DEFAULT_TARGET = "Remo Telescópico 77"

_PAIRS_CTE = SALES_LINES_CTE + """,
pairs AS (SELECT DISTINCT customer_id, product_id FROM sales_lines),
norms AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY product_id)"""

# SQL check (DuckDB dialect): distinct customer-product interactions.
INTERACTIONS_SQL = f"WITH {_PAIRS_CTE} SELECT customer_id, product_id FROM pairs"

# SQL check (DuckDB dialect): shape of the interaction matrix.
INTERACTION_SHAPE_SQL = f"""WITH {_PAIRS_CTE}
SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products,
       count(*) AS n_pairs FROM pairs"""

# SQL check (DuckDB dialect): cosine of every ordered pair with a shared buyer.
ITEM_SIMILARITY_SQL = f"""WITH {_PAIRS_CTE},
co AS (SELECT a.product_id AS item_id, b.product_id AS other_id, count(*) AS shared
       FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
       GROUP BY 1, 2)
SELECT co.item_id, co.other_id, co.shared,
       sqrt(CAST(co.shared AS DOUBLE) * co.shared / (CAST(na.n AS DOUBLE) * nb.n)) AS similarity
FROM co JOIN norms na ON na.product_id = co.item_id JOIN norms nb ON nb.product_id = co.other_id"""

_ALL_SCORES_CTE = f"""{_PAIRS_CTE},
co AS (SELECT a.product_id AS item_id, b.product_id AS other_id, count(*) AS shared
       FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
       GROUP BY 1, 2),
scores AS (SELECT x.product_id AS item_id, y.product_id AS other_id,
                  sqrt(CAST(coalesce(co.shared, 0) AS DOUBLE) * coalesce(co.shared, 0)
                       / (CAST(x.n AS DOUBLE) * y.n)) AS similarity
           FROM norms x JOIN norms y ON x.product_id <> y.product_id
           LEFT JOIN co ON co.item_id = x.product_id AND co.other_id = y.product_id)"""

# SQL check (DuckDB dialect): the five products most similar to the target, with names.
SIMILAR_PRODUCTS_SQL = f"""WITH {_ALL_SCORES_CTE},
target AS (SELECT min(id) AS id FROM products WHERE name = 'Remo Telescópico 77'),
ranked AS (SELECT s.item_id, s.other_id, s.similarity,
                  row_number() OVER (ORDER BY s.similarity DESC, s.other_id) AS rank
           FROM scores s JOIN target t ON s.item_id = t.id)
SELECT r.item_id, pi.name AS item_name, r.other_id, po.name AS other_name, r.similarity,
       CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN products pi ON pi.id = r.item_id LEFT JOIN products po ON po.id = r.other_id
WHERE r.rank <= 5"""

# SQL check (DuckDB dialect): the five most similar products of every bought product.
SIMILAR_PRODUCTS_ALL_SQL = f"""WITH {_ALL_SCORES_CTE}
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_id, similarity FROM (
  SELECT item_id, other_id, similarity,
         row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id) AS rank
  FROM scores) WHERE rank <= 5"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.interactions(RetailData(spark, data_dir).purchases)


def _shared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions kept in executor memory (spilling to disk) for jobs that
    read them several times: a size check, a bounded fetch and the main plan.
    A lost executor's blocks are recomputed from the plan."""
    return _pairs(spark, data_dir).cache()


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, product) purchase pairs."""
    return _pairs(spark, data_dir)


def interaction_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, products and non-zero cells of the purchase matrix."""
    return rec.interaction_shape(_pairs(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every two products with a shared buyer, both orders."""
    return rec.item_similarity(_shared_pairs(spark, data_dir))


def with_names(ranked: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product names to item and neighbour ids (NULL when unknown)."""
    names = broadcast_if_small(products.select("id", "name"))
    item = names.select(F.col("id").alias("item_id"), F.col("name").alias("item_name"))
    other = names.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"))
    return ranked.join(item, "item_id", "left").join(other, "other_id", "left").select(
        "item_id", "item_name", "other_id", "other_name", "similarity", "rank")


def similar_products(spark: SparkSession, data_dir: str, name: str = DEFAULT_TARGET,
                     k: int = 5) -> DataFrame:
    """The ``k`` products most similar to the lowest id named ``name``."""
    data = RetailData(spark, data_dir)
    target = product_lookup(data.products, name, "first")
    # The ranking reads the interactions several times.
    ranked = rec.similar_to_target(stored(rec.interactions(data.purchases)), target, k)
    return with_names(ranked, data.products)


def similar_products_all(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar products of every bought product."""
    return rec.top_similar_all(_shared_pairs(spark, data_dir), k)


def approx_buyers_per_product(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product (map-side sketches)."""
    lines = RetailData(spark, data_dir).sales_lines
    return lines.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_buyers"))


def approx_item_similarity_minhash(spark: SparkSession, data_dir: str, n_hashes: int = 128,
                                   bands: int = 64, k: int = 5) -> DataFrame:
    """The ``k`` likeliest neighbours of each product by MinHash LSH over buyer sets, with estimates.

    Buyer sets of neighbours often overlap by less than half, so bands are
    short: two rows of 128 find most of the exact neighbours.
    """
    found = rec.minhash_neighbours(_pairs(spark, data_dir), n_hashes, bands, k=k)
    nearest = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "other_id")
    return found.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k).drop("_rank")


def implicit_als_recommendations(spark: SparkSession, data_dir: str, k: int = 5,
                                 rank: int = 10, max_iter: int = 10, reg: float = 0.1,
                                 alpha: float = 1.0, seed: int = 7) -> DataFrame:
    """Top ``k`` unseen products per customer from implicit-feedback ALS."""
    return als_recommend_unseen(_shared_pairs(spark, data_dir), k=k, rank=rank, max_iter=max_iter,
                                reg=reg, alpha=alpha, seed=seed)



# SQL check (DuckDB dialect): support and lift of pairs bought in at least two orders.
BASKET_AFFINITY_SQL = f"""WITH {SALES_LINES_CTE},
items AS (SELECT DISTINCT order_id, product_id FROM sales_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM items),
per AS (SELECT product_id, count(*) AS c FROM items GROUP BY 1),
co AS (SELECT a.product_id AS item_id, b.product_id AS other_id, count(*) AS n_orders
       FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
       GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT co.item_id, co.other_id, co.n_orders, co.n_orders / n.n AS support,
       n.n * co.n_orders / (pa.c * pb.c) AS lift
FROM co, n, per pa, per pb WHERE pa.product_id = co.item_id AND pb.product_id = co.other_id"""


def basket_affinity(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs bought in the same order, with support and lift (item_id < other_id)."""
    items = RetailData(spark, data_dir).sales_lines.select("order_id", "product_id").distinct().cache()
    return rec.basket_affinity(items, min_orders)


def cross_sell_recommendations(spark: SparkSession, data_dir: str, k: int = 5, neighbours: int = 5,
                               path: str | None = None) -> DataFrame:
    """Up to ``k`` products for every customer, similar to their purchases but not among them.

    Replaces the result table at ``path`` and returns it.
    """
    path = path or new_work_dir(spark, "cross-sell-table")
    pairs = _shared_pairs(spark, data_dir)
    near = stored(rec.top_similar_all(pairs, neighbours).where(F.col("similarity") > 0))
    names = broadcast_if_small(RetailData(spark, data_dir).products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    found = rec.cross_sell(pairs, near, k).join(names, "product_id", "left").select(
        "customer_id", "rank", "product_id", "product_name", "score")
    write_table(found, path)
    pairs.unpersist()
    return spark.read.parquet(path)


# SQL check (DuckDB dialect): neighbours of all purchases, summed and ranked per customer.
CROSS_SELL_RECOMMENDATIONS_SQL = f"""WITH {_ALL_SCORES_CTE},
near AS (SELECT * FROM scores
         QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_id) <= 5),
scored AS (SELECT p.customer_id, n.other_id AS product_id, sum(n.similarity) AS score
           FROM pairs p JOIN near n ON n.item_id = p.product_id AND n.similarity > 0 GROUP BY 1, 2),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS rank
           FROM scored s ANTI JOIN pairs p ON p.customer_id = s.customer_id AND p.product_id = s.product_id)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, name AS product_name, score
FROM ranked LEFT JOIN products ON products.id = product_id WHERE rank <= 5"""


def next_purchase_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.05,
                           max_length: int = 3) -> DataFrame:
    """Sequences of products that at least ``min_share`` of all customers buy one after another."""
    return frequent_sequences(RetailData(spark, data_dir).sales_lines, min_share, max_length)


# SQL check (DuckDB dialect): sequences of two and three products that 5% of the customers follow.
NEXT_PURCHASE_PATTERNS_SQL = f"""WITH {SALES_LINES_CTE},
bought AS (SELECT DISTINCT customer_id AS c, product_id AS p, placed_at AS t FROM sales_lines),
least AS (SELECT count(DISTINCT c) AS n FROM bought),
one AS (SELECT [p] AS ps, count(DISTINCT c) AS n FROM bought GROUP BY p HAVING 20 * n >= (SELECT n FROM least)),
span AS (SELECT c, p, min(t) AS lo, max(t) AS hi FROM bought WHERE [p] IN (SELECT ps FROM one) GROUP BY c, p),
two AS (SELECT [a.p, b.p] AS ps, count(*) AS n FROM span a JOIN span b ON a.c = b.c AND b.hi > a.lo
        GROUP BY a.p, b.p HAVING 20 * n >= (SELECT n FROM least)),
pairs AS (SELECT a.c, a.p AS p1, b.p AS p2, min(b.t) AS t FROM span a JOIN bought b ON a.c = b.c AND b.t > a.lo
          WHERE [a.p, b.p] IN (SELECT ps FROM two) GROUP BY ALL),
three AS (SELECT [x.p1, x.p2, s.p] AS ps, count(*) AS n FROM pairs x JOIN span s ON s.c = x.c AND s.hi > x.t
          GROUP BY x.p1, x.p2, s.p HAVING 20 * n >= (SELECT n FROM least))
SELECT l.ps AS product_ids, l.n AS n_customers, l.n / s.n AS confidence
FROM (FROM two UNION ALL FROM three) l JOIN (FROM one UNION ALL FROM two) s ON s.ps = l.ps[:-2]"""
