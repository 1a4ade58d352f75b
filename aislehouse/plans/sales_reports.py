"""Reports over the unified sales fact.

Each report aggregates the fact first and labels the (few) result rows after,
so dimension joins touch aggregated rows rather than every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY, TOTAL, decimal_pct, month_start, pct, safe_div
from aislehouse.operators.history import END, START
from aislehouse.plans.dimensions import as_of_date


def channel_name(key) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k == 1, "POS").when(k == 2, "ECOM").when(k == 3, "MOBILE")


def sales_by_month_channel(sales: DataFrame, from_year: int = 2023) -> DataFrame:
    """Transactions, units, revenue, profit and mean line margin by year, month and channel."""
    d = F.col("order_date")
    if "order_month" in sales.columns:
        # On the stored fact, months before the first year are never read.
        sales = sales.where(F.col("order_month") >= F.make_date(F.lit(from_year), F.lit(1), F.lit(1)))
    return (
        sales.where(F.year(d) >= from_year)
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "channel_key")
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.sum("gross_profit").alias("profit"),
            F.avg("margin_pct").alias("avg_margin_pct"),
        )
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            channel_name("channel_key").alias("channel_name"),
            "transactions",
            F.col("units").cast("bigint"),
            F.round("revenue", 2).cast(TOTAL).alias("revenue"),
            F.round("profit", 2).cast(TOTAL).alias("profit"),
            F.round("avg_margin_pct", 2).cast(MONEY).alias("avg_margin_pct"),
        )
        .orderBy("year", "month", "channel_name")
    )


def sales_by_channel(sales: DataFrame) -> DataFrame:
    """Lines, transactions, units, revenue, cost, profit and mean margin per channel."""
    return sales.groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
        F.sum("cost_amount").cast(TOTAL).alias("cost"),
        F.sum("gross_profit").cast(TOTAL).alias("profit"),
        F.round(F.avg("margin_pct"), 2).cast(MONEY).alias("avg_margin_pct"),
    )


def sales_line_detail(sales: DataFrame, product_latest: DataFrame) -> DataFrame:
    """Sales lines labelled with calendar date, channel name and current product name."""
    names = product_latest.select("product_id", F.col("name").alias("product_name"))
    return sales.join(names, "product_id", "left").select(
        "channel_key",
        "line_id",
        F.to_date("order_date").alias("full_date"),
        channel_name("channel_key").alias("channel_name"),
        "product_id",
        "product_name",
        "quantity",
        "total_amount",
        "gross_profit",
    )


def daily_revenue(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue and lines per calendar day of one year."""
    day = F.to_date("order_date")
    if "order_month" in sales.columns:
        # On the stored fact, only that year's month partitions are read.
        sales = sales.where(F.year("order_month") == year)
    return (
        sales.where(F.year("order_date") == year)
        .groupBy(day.alias("full_date"))
        .agg(F.sum("total_amount").cast(TOTAL).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def top_products_by_revenue(sales: DataFrame, product_latest: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue, ties broken by lower product id."""
    top = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("total_amount").cast(TOTAL).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("gross_profit").cast(TOTAL).alias("profit"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "product_id")
        .limit(k)
    )
    names = product_latest.select("product_id", F.col("name").alias("product_name"))
    return top.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "revenue",
        "units",
        "profit",
        decimal_pct("profit", "revenue").alias("margin_pct"),
    )


def segment_analysis(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, transactions and revenue by segment and age band (current customer versions)."""
    current = customers.where("is_current").select("customer_id", "customer_segment", "age_group")
    return (
        sales.join(current, "customer_id")
        .groupBy("customer_segment", "age_group")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("total_amount").cast(TOTAL).alias("revenue"),
        )
        .withColumn("revenue_per_customer", safe_div("revenue", "customers"))
        .withColumn("transactions_per_customer", safe_div("transactions", "customers"))
    )


def location_performance(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Lines and revenue per location and region (current site versions)."""
    per_location = sales.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast(TOTAL).alias("revenue")
    )
    current = locations.where("is_current").select("location_id", "location_name", "region")
    return per_location.join(current, "location_id").select(
        "location_id", "location_name", "region", "lines", "revenue"
    )


def sales_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue per channel, share of the month, and growth on the prior month and year."""
    monthly = sales.groupBy(month_start("order_date").alias("month"), "channel_key").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue")
    )
    month_total = Window.partitionBy("month")
    # The prior month's and prior year's revenue, moved forward onto the month they compare with.
    prior = monthly.select("channel_key", F.add_months("month", 1).alias("month"), F.col("revenue").alias("__prior"))
    last_year = monthly.select("channel_key", F.add_months("month", 12).alias("month"), F.col("revenue").alias("__ly"))
    return (
        monthly.withColumn("channel_share", pct("revenue", F.sum("revenue").over(month_total)))
        .join(prior, ["month", "channel_key"], "left")
        .join(last_year, ["month", "channel_key"], "left")
        .select(
            "month",
            "channel_key",
            "revenue",
            "channel_share",
            pct(F.col("revenue") - F.col("__prior"), "__prior").alias("mom_growth"),
            pct(F.col("revenue") - F.col("__ly"), "__ly").alias("yoy_growth"),
        )
    )


def sales_growth_by_period(sales: DataFrame) -> DataFrame:
    """Revenue, channel share and growth per week, quarter and year.

    Growth compares with the period directly before and with the one a year
    earlier (364 days for a week); it is NULL where that period has no sales.
    """
    start = F.col("period_start")
    starts = F.array(
        *[
            F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start"))
            for p in ("week", "quarter", "year")
        ]
    )
    daily = sales.groupBy(F.to_date("order_date").alias("day"), "channel_key").agg(F.sum("total_amount").alias("revenue"))
    revenue = (
        daily.select(F.inline(starts), "channel_key", "revenue")
        .groupBy("period", "period_start", "channel_key")
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    )
    # Periods numbered without gaps, so that a range reaches exactly one earlier period.
    number = (
        F.when(F.col("period") == "week", F.floor((F.unix_date(start) + 3) / 7))
        .when(F.col("period") == "quarter", F.year(start) * 4 + F.quarter(start))
        .otherwise(F.year(start))
    )
    ordered = Window.partitionBy("period", "channel_key").orderBy("__number")

    def earlier(periods: int):
        return F.sum("revenue").over(ordered.rangeBetween(-periods, -periods))

    year_ago = F.when(F.col("period") == "week", earlier(52)).when(F.col("period") == "quarter", earlier(4)).otherwise(earlier(1))
    all_channels = F.sum("revenue").over(Window.partitionBy("period", "period_start"))
    compared = revenue.withColumn("__number", number.cast("bigint")).withColumns(
        {"__all": all_channels, "__before": earlier(1), "__year_ago": year_ago}
    )
    return compared.select(
        "period",
        "period_start",
        "channel_key",
        "revenue",
        pct("revenue", "__all").alias("channel_share"),
        pct(F.col("revenue") - F.col("__before"), "__before").alias("growth"),
        pct(F.col("revenue") - F.col("__year_ago"), "__year_ago").alias("yoy_growth"),
    )


def customer_profile(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """One row per customer seen in sales up to ``as_of`` or in the customer feed, over both channels.

    ``customers`` has each customer's current ``segment``. A customer is active
    with a purchase in the last 90 days.
    """
    today, day = as_of_date(as_of), F.to_date("order_date")
    bought = (
        sales.where(F.col("customer_id").isNotNull() & (day <= today))
        .groupBy("customer_id")
        .agg(
            F.min(day).alias("first_purchase"),
            F.max(day).alias("last_purchase"),
            F.count_distinct("channel_key", "transaction_id").alias("__transactions"),
            F.sum("total_amount").alias("__value"),
            F.sum("gross_profit").cast(TOTAL).alias("gross_profit"),
            (F.min("channel_key") != F.max("channel_key")).alias("__both"),
        )
    )
    profiles = bought.join(customers.select("customer_id", "segment"), "customer_id", "full").withColumns(
        {
            "transactions": F.coalesce("__transactions", F.lit(0)),
            "lifetime_value": F.coalesce("__value", F.lit(0)).cast(TOTAL),
        }
    )
    return profiles.select(
        "customer_id",
        "segment",
        "first_purchase",
        "last_purchase",
        "transactions",
        "lifetime_value",
        "gross_profit",
        safe_div("lifetime_value", "transactions").alias("avg_order_value"),
        F.coalesce(F.col("last_purchase") > F.date_sub(today, 90), F.lit(False)).alias("is_active"),
        (F.col("transactions") >= 2).alias("is_repeat"),
        F.coalesce("__both", F.lit(False)).alias("is_cross_channel"),
    )


def _with_version(sales: DataFrame, history: DataFrame, fact_key: str, key: str, moment, *columns) -> DataFrame:
    """Sales with columns of the version in force at a moment; a key's versions never overlap, so no row repeats."""
    versions = history.select(F.col(key).alias("__key"), F.col(START).alias("__from"), F.col(END).alias("__to"), *columns)
    in_force = (F.col("__from") <= moment) & (F.col("__to").isNull() | (moment < F.col("__to")))
    joined = sales.join(versions, (F.col(fact_key) == F.col("__key")) & in_force, "left")
    return joined.drop("__key", "__from", "__to")


def sales_at_valid_versions(sales: DataFrame, products: DataFrame, customers: DataFrame, sites: DataFrame) -> DataFrame:
    """Sales lines with the product cost, customer segment and site status in force when sold.

    Takes the three histories. Where no version was in force, its columns are NULL.
    """
    bought = F.col("order_date")
    lines = _with_version(
        sales, products, "product_id", "product_id", F.to_date(bought),
        F.col(START).cast("date").alias("product_version"), F.col("base_cost").alias("__cost"),
    )
    lines = _with_version(
        lines, customers, "customer_id", "customer_id", bought, F.col("segment").alias("customer_segment")
    )
    lines = _with_version(lines, sites, "location_id", "location_id", bought, F.col("status").alias("site_status"))
    return lines.withColumn("cost_at_sale", F.round(F.col("quantity") * F.col("__cost"), 2).cast(MONEY)).select(
        "channel_key",
        "line_id",
        "product_version",
        "cost_at_sale",
        (F.col("total_amount") - F.col("cost_at_sale")).cast(MONEY).alias("profit_at_sale"),
        (F.col("cost_amount") - F.col("cost_at_sale")).cast(MONEY).alias("cost_drift"),
        "customer_segment",
        "site_status",
    )


def basket_metrics(sales: DataFrame) -> DataFrame:
    """Gross and net sales, units per transaction and discount rate per month and channel."""
    return (
        sales.groupBy(month_start("order_date").alias("month"), "channel_key")
        .agg(
            F.sum(F.col("total_amount") + F.col("discount_amount")).cast(TOTAL).alias("gross_sales"),
            F.sum("total_amount").cast(TOTAL).alias("net_sales"),
            F.sum("discount_amount").cast(TOTAL).alias("discount"),
            F.sum("quantity").alias("__units"),
            F.count_distinct("transaction_id").alias("__txns"),
        )
        .select(
            "month",
            "channel_key",
            "gross_sales",
            "net_sales",
            "discount",
            safe_div("__units", "__txns").alias("units_per_transaction"),
            pct("discount", "gross_sales").alias("discount_rate"),
        )
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """New customers per first-purchase month and the share who bought more than once."""
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            month_start(F.min("order_date")).alias("first_month"),
            F.count_distinct("transaction_id").alias("purchases"),
        )
    )
    return (
        per_customer.groupBy("first_month")
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count_if(F.col("purchases") > 1).alias("repeat_customers"),
        )
        .withColumn("repeat_pct", pct("repeat_customers", "new_customers"))
    )


def trailing_7day_customers(sales: DataFrame, days: int = 7) -> DataFrame:
    """Distinct customers and revenue in the ``days`` days ending on each calendar day.

    A purchase on day p counts its customer on days p to p + days - 1. Per
    customer, overlapping covers merge into islands (a window over the
    customer's distinct purchase days, at most one row per calendar day), and
    each island adds +1 on its first day and -1 after its last. A running sum
    of those events over the calendar gives the distinct count, with no
    per-window copies of the purchases.
    """
    day = F.to_date("order_date")
    bought = sales.where(F.col("customer_id").isNotNull()).select(day.alias("d"), "customer_id").distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("d")
    starts = F.coalesce(F.datediff("d", F.lag("d").over(by_customer)) > days, F.lit(True))
    islands = (
        bought.withColumn("__island", F.sum(starts.cast("int")).over(by_customer))
        .groupBy("customer_id", "__island")
        .agg(F.min("d").alias("__from"), F.max("d").alias("__to"))
    )
    events = islands.select(F.col("__from").alias("day"), F.lit(1).alias("delta")).unionByName(
        islands.select(F.date_add("__to", days).alias("day"), F.lit(-1).alias("delta"))
    )
    changes = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    daily_revenue = sales.groupBy(day.alias("day")).agg(F.sum("total_amount").alias("revenue"))
    span = daily_revenue.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy(F.unix_date("day"))
    trailing = running.rangeBetween(-(days - 1), 0)
    return (
        calendar.join(daily_revenue, "day", "left")
        .join(changes, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("delta", F.lit(0))).over(running.rowsBetween(Window.unboundedPreceding, 0))
            .cast("bigint")
            .alias("customers_7d"),
            F.coalesce(F.sum("revenue").over(trailing), F.lit(0)).cast(TOTAL).alias("revenue_7d"),
        )
    )


def payment_method_mix(sales: DataFrame, methods: DataFrame) -> DataFrame:
    """Revenue and transactions per payment category, channel and month, with the month's revenue share.

    ``methods`` holds the current payment methods with their category; sales
    without a known method fall under 'Unknown'.
    """
    categories = methods.select(F.col("method_id").alias("payment_method_id"), "payment_type_category")
    monthly = (
        sales.join(categories, "payment_method_id", "left")
        .groupBy(
            month_start("order_date").alias("month"),
            "channel_key",
            F.coalesce("payment_type_category", F.lit("Unknown")).alias("payment_type_category"),
        )
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.sum("total_amount").cast(TOTAL).alias("revenue"),
        )
    )
    month_total = Window.partitionBy("month", "channel_key")
    return monthly.withColumn("revenue_share", pct("revenue", F.sum("revenue").over(month_total)))
