"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one order that a task pairs with as many others at once.
BLOCK_PRODUCTS = 1000


def _paired(blocks: DataFrame) -> DataFrame:
    """Every product of ``_left`` with every later one of ``_right``."""
    return blocks.select(F.explode("_left").alias("product_a"), "_right").select(
        "product_a", F.explode(F.filter("_right", lambda b: b > F.col("product_a"))).alias("product_b")
    )


def products_bought_together(fact: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair of products that share an order, with the orders of both and of each.

    ``lift`` is how much more often the two meet than they would by chance.
    A product counts once per order, and lines without an order number or a
    product key are left out.  ``product_a`` comes first in byte order.

    An order's different products are brought together once and paired where
    they are.  Those of an order with more than ``block_products`` are cut into
    blocks, and every two blocks are paired by themselves, spread over tasks.
    """
    baskets = (
        fact.select("order_number", "product_key")
        .dropna()
        .groupBy("order_number")
        .agg(F.sort_array(F.collect_set("product_key")).alias("_products"))
    )
    size = F.size("_products")
    ordinary = baskets.where(size.between(2, block_products)).select(F.col("_products").alias("_left"), F.col("_products").alias("_right"))
    block = lambda k: F.slice("_products", F.col(k) * block_products + 1, block_products)
    last = F.ceil(size / block_products).cast("int") - 1
    large = (
        baskets.where(size > block_products)
        .select("order_number", "_products", F.explode(F.sequence(F.lit(0), last)).alias("_a"))
        .select("order_number", "_products", "_a", F.explode(F.sequence("_a", last)).alias("_b"))
        .select("order_number", "_a", "_b", block("_a").alias("_left"), block("_b").alias("_right"))
        .repartition("order_number", "_a", "_b")
    )
    pairs = (
        _paired(ordinary)
        .unionByName(_paired(large))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = baskets.select(F.explode("_products").alias("product_key")).groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
    count_of = lambda x: per_product.select(F.col("product_key").alias(f"product_{x}"), F.col("_orders").alias(f"orders_{x}"))
    all_orders = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(count_of("a"), "product_a")
        .join(count_of("b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
