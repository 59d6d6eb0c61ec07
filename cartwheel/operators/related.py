"""Products that the same users bought.

Every user's products form one basket, and equal baskets are counted together.
An account that buys for many people has a basket of much of the catalogue, whose
pairs grow with its square.  Baskets are therefore cut into blocks, and each two
blocks of a basket are a row of their own, dealt over all tasks before the pairs are
listed.  Pairs are added up in the task that lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.kpis import PURCHASE

RELATED = 10
LEAST_BUYERS = 2
# Products in a block: a row lists the square of this many pairs at most.
BLOCK = 64


def basket_blocks(baskets: DataFrame, size: int = BLOCK) -> DataFrame:
    """Rows ``users``, ``left``, ``right`` for each two blocks of each sorted
    ``basket``, a block with itself included."""
    last = F.ceil(F.size("basket") / size).cast("int") - 1
    block = lambda i: F.slice("basket", F.col(i) * size + 1, size)
    return (
        baskets.select("users", "basket", last.alias("last"))
        .select("*", F.explode(F.sequence(F.lit(0), "last")).alias("i"))
        .select("*", F.explode(F.sequence("i", "last")).alias("j"))
        .select("users", block("i").alias("left"), block("j").alias("right"))
    )


def related_products(events: DataFrame, products: DataFrame, top: int = RELATED) -> DataFrame:
    """Per product, the ``top`` products with the most similar sets of buyers.

    Similarity is the share of users who bought both among those who bought one
    of the two.  Pairs with fewer than ``LEAST_BUYERS`` common buyers are left out.
    """
    baskets = (
        events.where((F.col("event_type") == F.lit(PURCHASE)) & F.col("user_id").isNotNull())
        .join(products, "product_id", "left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("users"))
    )
    bought_by = baskets.select("users", F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.sum("users").alias("own"))
    # A stated number of partitions, since the few bytes of blocks would be merged into one.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        basket_blocks(baskets)
        .repartition(tasks, "left", "right")
        .select("users", "right", F.explode("left").alias("product_id"))
        .select("users", "product_id", F.explode("right").alias("related_product_id"))
        .where("product_id < related_product_id")
        .groupBy("product_id", "related_product_id")
        .agg(F.sum("users").alias("buyers"))
        .where(F.col("buyers") >= LEAST_BUYERS)
        .join(bought_by, "product_id")
        .join(bought_by.select(F.col("product_id").alias("related_product_id"), F.col("own").alias("other")), "related_product_id")
        .withColumn("similarity", F.col("buyers") / (F.col("own") + F.col("other") - F.col("buyers")))
    )
    ways = F.explode(
        F.array(
            F.struct(F.col("product_id").alias("a"), F.col("related_product_id").alias("b")),
            F.struct(F.col("related_product_id").alias("a"), F.col("product_id").alias("b")),
        )
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("buyers"), "related_product_id")
    return (
        pairs.select(ways.alias("way"), "buyers", "similarity")
        .select(F.col("way.a").alias("product_id"), F.col("way.b").alias("related_product_id"), "buyers", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("product_id", "rank", "related_product_id", "buyers", "similarity")
    )


# Reference SQL (DuckDB) over the raw feeds registered as views.
RELATED_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM shop_events
           WHERE event_type = 'purchased' AND user_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, COUNT(*) AS own FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other, COUNT(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING COUNT(*) > 1),
s AS (SELECT p.*, buyers / (n.own + m.own - buyers) AS similarity
      FROM p JOIN n USING (product_id) JOIN n m ON m.product_id = p.other),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, buyers DESC, other) AS rank FROM s)
SELECT product_id, rank, other, buyers, similarity FROM r WHERE rank <= 10
"""
