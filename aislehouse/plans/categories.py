"""Sales of every category with all that lies below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import month_start
from aislehouse.plans import histories as H
from aislehouse.sources.feeds import Feeds
from aislehouse.sources.tables import write_table


def ancestors(categories: DataFrame) -> DataFrame:
    """Every category with itself and each one above it (``category_id``, ``above``), once each.

    ``categories`` has ``category_id`` and ``parent_category_id``. A chain ends before
    a null or absent parent. Every pass doubles the length of the chains that
    are covered, and the passes end when no pair is new, so parents that form a
    loop do no harm.
    """
    known = categories.select(F.col("category_id").alias("above"))
    own = categories.select("category_id", F.col("category_id").alias("above"))
    parents = categories.select("category_id", F.col("parent_category_id").alias("above")).join(known, "above", "left_semi")
    pairs = write_table(own.unionByName(parents).distinct(), "category_ancestors")
    found, before = pairs.count(), 0
    while found > before:
        upper = pairs.select(F.col("category_id").alias("above"), F.col("above").alias("top"))
        longer = pairs.join(upper, "above").select("category_id", F.col("top").alias("above"))
        pairs = write_table(longer.distinct(), "category_ancestors")
        found, before = pairs.count(), found
    return pairs


def category_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, profit and units per category and month, each line counted in every category above its product.

    ``products`` names each product's ``category_id``; ``categories`` has one row per
    category with ``name``, ``level`` and ``parent_category_id``. ``own_revenue`` only
    counts products that sit directly in the category, so it adds up to the
    month's total. Lines without a known category have a null one.
    """
    sums = [F.sum(c).alias(c) for c in ("total_amount", "gross_profit", "quantity")]
    # Few rows are left before any join: one for each product and month.
    monthly = sales.groupBy("product_id", month_start("order_date").alias("month")).agg(*sums, F.count("*").alias("lines"))
    placed = products.select("product_id", "category_id").join(categories.select("category_id"), "category_id", "left_semi")
    own = monthly.join(placed, "product_id", "left").groupBy("category_id", "month").agg(*sums)
    totals = (
        own.join(ancestors(categories), "category_id", "left")
        .groupBy(F.col("above"), "month")
        .agg(
            F.coalesce(F.sum(F.when(F.col("above").eqNullSafe(F.col("category_id")), F.col("total_amount"))), F.lit(0)).alias("own_revenue"),
            *sums,
        )
        .withColumnRenamed("above", "category_id")
    )
    names = categories.select("category_id", F.col("name").alias("category_name"), F.col("level").alias("category_level"))
    money = "decimal(28,2)"
    return totals.join(names, "category_id", "left").select(
        "category_id",
        "month",
        "category_name",
        "category_level",
        F.col("own_revenue").cast(money).alias("own_revenue"),
        F.col("total_amount").cast(money).alias("revenue"),
        F.col("gross_profit").cast(money).alias("gross_profit"),
        F.col("quantity").cast("bigint").alias("units"),
    )


def category_sales_rollup(feeds: Feeds, sales: DataFrame) -> DataFrame:
    """``category_sales`` by each product's latest category and the current category tree."""
    return category_sales(sales, H.product_latest(feeds, ("category_id",)), H.current_categories(feeds))
