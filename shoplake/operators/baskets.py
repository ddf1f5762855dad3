"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize

# Pair generation is split across tasks for baskets with more products than this.
PRODUCTS_PER_TASK = 500


def find_frequent_product_pairs(
    orders: DataFrame, min_orders: int = 2, products_per_task: int = PRODUCTS_PER_TASK
) -> DataFrame:
    """Return product pairs that occur in at least ``min_orders`` baskets, with their confidences and lift.

    A basket is the set of product ids in a silver order; empty baskets are ignored. Pairs are generated within
    each basket and pre-aggregated before the shuffle, so a product found in most baskets does not become a hot key.
    """
    products = F.array_sort(F.array_distinct(F.array_compact("items.product_id")))
    baskets = materialize(orders.select(products.alias("products"))).filter(
        F.size("products") > 0
    )
    small_baskets = baskets.filter(F.size("products") <= products_per_task).withColumn(
        "skipped", F.lit(0)
    )
    large_basket_chunks = baskets.filter(
        F.size("products") > products_per_task
    ).withColumn(
        "skipped",
        F.explode(
            F.sequence(F.lit(0), F.size("products") - 1, F.lit(products_per_task))
        ),
    )
    exploded_products = F.posexplode(
        F.slice("products", F.col("skipped") + 1, products_per_task)
    ).alias("place", "product_a")
    pairs = (
        small_baskets.union(large_basket_chunks.repartition("products", "skipped"))
        .select("*", exploded_products)
        .selectExpr(
            "product_a",
            "explode(slice(products, skipped + place + 2, size(products))) AS product_b",
        )
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
    )
    product_counts = (
        baskets.select(F.explode("products").alias("product"))
        .groupBy("product")
        .count()
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            product_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_count = F.col("pair_orders").cast("double")
    return pairs.withColumns(
        {
            "confidence_a_to_b": pair_count / F.col("orders_a"),
            "confidence_b_to_a": pair_count / F.col("orders_b"),
            "lift": pair_count
            * baskets.count()
            / (F.col("orders_a").cast("double") * F.col("orders_b")),
        }
    )
