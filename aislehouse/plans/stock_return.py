"""What the money tied up in stock earns, per store and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.columns import TOTAL, month_start, pct, safe_div
from aislehouse.plans.dimensions import as_of_date

AREA = "decimal(38,2)"


def monthly_stock_value(versions: DataFrame, as_of=None) -> DataFrame:
    """Each store's stock value per month: averaged over the month's time, and at its end.

    ``versions`` has ``store_id``, ``cost_value`` and the time each version was in
    force (``effective_from``, and ``effective_to`` or null). A month is returned if a
    version was in force in it. Time ends with the day ``as_of``, and so does its month.

    A version isn't copied into every month that it spans. It counts as two
    changes of its store's value: up when it starts, down when it ends. A change
    adds to its month in proportion to the time left, and in full to all later
    months. Changes are summed per store and month before any window, so a
    store's window holds one row a month however much stock it has.
    """
    end = F.date_add(as_of_date(as_of), 1).cast("timestamp")
    value = F.coalesce("cost_value", F.lit(0)).cast(TOTAL)
    start = F.struct(F.col("effective_from").cast("timestamp").alias("at"), value.alias("change"), F.lit(1).alias("count"))
    stop = F.struct(F.col("effective_to").cast("timestamp").alias("at"), (-value).cast(TOTAL).alias("change"), F.lit(-1).alias("count"))
    # Both from one pass: a union would build the versions once for the starts and again for the ends.
    both = versions.select("store_id", F.inline(F.array(start, stop)))

    def month_end(month):
        return F.unix_micros(F.least(F.add_months(month, 1).cast("timestamp"), end))

    changes = both.where(F.col("at") < end).withColumn("month", month_start("at"))
    left = (month_end(F.col("month")) - F.unix_micros("at")).cast("decimal(19,0)")
    per_month = changes.groupBy("store_id", "month").agg(
        F.sum("change").cast(TOTAL).alias("change"),
        F.sum((F.col("change").cast("decimal(18,2)") * left).cast(AREA)).cast(AREA).alias("area"),
        F.sum("count").alias("count"),
        F.count_if(F.col("count") > 0).alias("started"),
        F.count_if((F.col("count") < 0) & (F.col("at") == F.col("month").cast("timestamp"))).alias("ended_before"),
    )

    by_month = Window.partitionBy("store_id").orderBy("month")
    until_now = by_month.rowsBetween(Window.unboundedPreceding, 0)
    last_month = month_start(as_of_date(as_of))
    following = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    spans = per_month.select(
        "store_id",
        F.col("month").alias("changed"),
        "area",
        F.sum("change").over(until_now).cast(TOTAL).alias("closing"),
        (F.sum("change").over(until_now) - F.col("change")).cast(TOTAL).alias("opening"),
        F.sum("count").over(until_now).alias("held_after"),
        (F.sum("count").over(until_now) - F.col("count") - F.col("ended_before")).alias("held_before"),
        "started",
        following.alias("until"),
    ).withColumn("month", F.explode(F.sequence("changed", "until", F.expr("interval 1 month"))))
    # Months without changes repeat the closing value of the last one that has some.
    changed = F.col("month") == F.col("changed")
    length = month_end(F.col("month")) - F.unix_micros(F.col("month").cast("timestamp"))
    average = F.when(
        changed, F.col("opening").cast("double") + F.col("area").cast("double") / length.cast("double")
    ).otherwise(F.col("closing").cast("double"))
    held = F.when(changed, (F.col("held_before") > 0) | (F.col("started") > 0)).otherwise(F.col("held_after") > 0)
    return spans.where(held).select(
        "store_id",
        "month",
        average.alias("avg_stock_value"),
        F.col("closing").alias("closing_stock_value"),
        F.dayofmonth(F.least(F.last_day("month"), as_of_date(as_of))).alias("days"),
    )


def inventory_return(versions: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """Turnover, days of stock, margin return and stock-to-sales ratio per store and month.

    A ratio is null where its divisor is 0. Months without sales have sums of 0.
    """
    end = F.date_add(as_of_date(as_of), 1).cast("timestamp")
    sums = {"revenue": "total_amount", "cogs": "cost_amount", "gross_profit": "gross_profit"}
    sold = (
        sales.where(F.col("order_date") < end)
        .groupBy(F.col("location_id").alias("store_id"), month_start("order_date").alias("month"))
        .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    )
    joined = monthly_stock_value(versions, as_of).join(sold, ["store_id", "month"], "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)).cast(TOTAL) for name in sums}).select(
        "store_id",
        "month",
        "avg_stock_value",
        "closing_stock_value",
        *sums,
        safe_div("cogs", "avg_stock_value").alias("turnover"),
        safe_div(F.col("days") * F.col("avg_stock_value"), "cogs").alias("days_outstanding"),
        pct("gross_profit", "avg_stock_value").alias("gmroi"),
        safe_div("closing_stock_value", "revenue").alias("stock_to_sales"),
    )
