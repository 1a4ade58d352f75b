"""Products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.sources.tables import write_table

#: Products of a basket that one task pairs with as many others.
BLOCK = 500


def baskets(sales: DataFrame) -> DataFrame:
    """The distinct products of each transaction in ascending order; returned and cancelled lines don't count."""
    bought = sales.where(
        (F.col("quantity") > 0) & F.col("product_id").isNotNull() & ~F.coalesce("is_cancelled", F.lit(False))
    )
    products = F.array_sort(F.collect_set("product_id"))
    return bought.groupBy("channel_key", "transaction_id").agg(products.alias("products"))


def _pairs(left: Column, right: Column) -> Column:
    """All pairs of a product from ``left`` and a greater one from ``right``."""
    return F.flatten(
        F.transform(
            left,
            lambda a: F.transform(
                F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
            ),
        )
    )


def pair_counts(filled: DataFrame, block: int = BLOCK) -> DataFrame:
    """In how many baskets each pair of products lies, the smaller id first.

    A task adds up its own baskets' pairs before any are sent on, and a pair's
    key holds both products, so a product in every basket spreads over all
    tasks. Large baskets are cut into blocks, whose pairs go to different tasks.
    """
    size = F.size("products")
    small = filled.where(size <= block).select(F.inline(_pairs(F.col("products"), F.col("products"))))
    starts = F.sequence(F.lit(1), size, F.lit(block))
    cut = filled.where(size > block).select(F.transform(starts, lambda i: F.slice("products", i, block)).alias("blocks"))
    left = cut.select("blocks", F.posexplode("blocks").alias("at", "left"))
    both = left.select("left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
    large = both.repartition("left", "right").select(F.inline(_pairs(F.col("left"), F.col("right"))))
    return small.unionByName(large).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))


def bought_together(sales: DataFrame, min_baskets: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of products in at least ``min_baskets`` baskets, with support, confidence both ways and lift."""
    filled = write_table(baskets(sales), "baskets")
    held = filled.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = filled.agg(F.count("*")).scalar()
    pairs = pair_counts(filled, block).where(F.col("baskets") >= min_baskets)
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    both = F.col("baskets").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (both / total).alias("support"),
        (both / F.col("baskets_a")).alias("confidence_a_b"),
        (both / F.col("baskets_b")).alias("confidence_b_a"),
        (both * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )
