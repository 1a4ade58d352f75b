"""Metric views: measures evaluated from base rows at any requested grain.

A view is a fact joined to its dimensions (current versions, one row per id),
a standing filter, named dimension expressions and named measure
expressions. A query picks dimensions and measures and runs one
``groupBy(*dims).agg(*measures)``, so ratios and distinct counts are always
computed from base rows at the asked grain, never summed up from finer ones.

Customer cohorts (bought in both channels, in one channel only, the ten
largest customers by revenue) are computed once over the whole unfiltered
fact (anonymous sales excluded, ties broken by customer id) and joined back
as flags, rather than re-evaluated per measure.

Measure notation in the docstrings: R revenue (line total), GP gross profit,
COGS cost, U units, DISC discount, T distinct transactions, C distinct
customers, E distinct employees. A restricted sum is 0 when no row matches;
a ratio is NULL when its divisor is 0.

Some measure names say more than the measures compute, and are kept as the
business defined them: "Same Store Sales Growth YoY" compares all stores, not
stores open in both years; "Digital Payment Penetration" counts transactions
with any payment method; regions are derived from US state codes, so sites in
Australian states fall under "Other". Year-on-year measures set the year to
date of ``as_of`` against the whole prior year.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import TOTAL, month_start, pct, safe_div
from aislehouse.plans import dimensions as D
from aislehouse.plans import histories as H
from aislehouse.plans.dimensions import as_of_date
from aislehouse.plans.sales import sales_fact
from aislehouse.sources.feeds import Feeds

# Number of payment methods the payment-diversity percentage is measured against.
PAYMENT_METHOD_COUNT = 16
SEGMENTS = ("budget", "premium", "family", "convenience")
WALLET_CATEGORIES = ("Digital Wallet", "Mobile Payment")
# Categories counted as digital payments (the card names never occur in the data, so only wallets count).
DIGITAL_CATEGORIES = ("Digital Wallet", "Card - Debit", "Card - Credit", "Mobile Payment")
TOP_CUSTOMERS = 10


def snake(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


@dataclass
class MetricView:
    name: str
    rows: DataFrame
    dimensions: dict[str, Column]
    measures: dict[str, Column]

    def query(
        self,
        dimensions: list[str] | None = None,
        measures: list[str] | None = None,
        where: Column | None = None,
        rename: dict[str, str] | None = None,
    ) -> DataFrame:
        """Evaluate measures at the grain of the given dimensions (grand total when none)."""
        dims = dimensions or []
        names = measures or list(self.measures)
        rename = rename or {}
        rows = self.rows if where is None else self.rows.where(where)
        grouped = rows.groupBy(*[self.dimensions[d].alias(rename.get(d, snake(d))) for d in dims])
        return grouped.agg(*[self.measures[m].alias(rename.get(m, snake(m))) for m in names])

    def filtered(self, name: str, where: Column) -> "MetricView":
        """A view layered on this one: the same dimensions and measures over a subset of its rows."""
        return MetricView(name, self.rows.where(where), self.dimensions, self.measures)

    def joined(self, name: str, other: DataFrame, on: list[str], dimensions: dict[str, Column]) -> "MetricView":
        """A view whose rows also carry another table's attributes (joined many-to-one, left),
        for example a dimension's own dimension, with extra named dimensions over them."""
        return MetricView(name, self.rows.join(other, on, "left"), {**self.dimensions, **dimensions}, self.measures)


# ---------------------------------------------------------------- building blocks

def R() -> Column:
    return F.sum("total_amount")


def GP() -> Column:
    return F.sum("gross_profit")


def COGS() -> Column:
    return F.sum("cost_amount")


def U() -> Column:
    return F.sum("quantity")


def DISC() -> Column:
    return F.sum("discount_amount")


def T() -> Column:
    return F.count_distinct("transaction_id")


def C() -> Column:
    return F.count_distinct("customer_id")


def E() -> Column:
    return F.count_distinct("employee_id")


def r_if(cond: Column, value: str = "total_amount") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0).cast(TOTAL))


def n_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def nd_if(value: str, cond: Column) -> Column:
    return F.count_distinct(F.when(cond, F.col(value)))


def _c(name: str) -> Column:
    return F.col(name)


def customer_cohorts(sales: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Per customer over the whole fact: in both channels, in one only, in the top k by revenue."""
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("channel_key").alias("__channels"), F.sum("total_amount").alias("__revenue"))
    )
    top = (
        per_customer.orderBy(F.col("__revenue").desc_nulls_last(), "customer_id")
        .limit(k)
        .select("customer_id", F.lit(True).alias("is_top_customer"))
    )
    return per_customer.join(top, "customer_id", "left").select(
        "customer_id",
        (F.col("__channels") > 1).alias("is_both_channels"),
        (F.col("__channels") <= 1).alias("is_single_channel"),
        F.coalesce("is_top_customer", F.lit(False)).alias("is_top_customer"),
    )


# The dimensions (and customer cohorts) each sales view joins; a view joins no more than it uses.
STAR_PARTS = ("customer", "location", "employee", "product", "payment_method", "cohorts")
VIEW_PARTS = {
    "mv_omnichannel_performance": ("customer", "location", "cohorts"),
    "mv_store_network": ("location", "employee"),
    "mv_customer_segmentation": ("customer",),
    "mv_payment_innovation": ("payment_method", "customer"),
    "mv_strategic_kpis": ("customer", "location", "product", "cohorts"),
    "mv_profitability": ("customer", "product", "location"),
    "mv_revenue_quality": ("location", "customer", "product", "employee", "cohorts"),
    "mv_financial_planning": ("location", "customer"),
}


def _dimension_parts(feeds: Feeds, as_of) -> dict:
    """Each star part as (join key, lazily built current-member frame with a presence flag)."""
    return {
        "customer": (
            "customer_id",
            lambda: D.dim_customer(feeds, as_of, current_only=True).select(
                "customer_id",
                F.lit(True).alias("has_customer"),
                "customer_segment",
                "age_group",
                "tenure_months",
            ),
        ),
        "location": (
            "location_id",
            lambda: D.dim_location(feeds, current_only=True).select(
                "location_id",
                F.lit(True).alias("has_location"),
                "location_name",
                F.col("location_type").alias("store_type"),
                "region",
                "sub_region",
                F.col("city").alias("store_city"),
                F.col("state").alias("store_state"),
                F.col("country").alias("store_country"),
            ),
        ),
        "employee": (
            "employee_id",
            lambda: D.dim_employee(feeds, as_of, current_only=True).select(
                F.col("user_id").alias("employee_id"),
                F.lit(True).alias("has_employee"),
                F.col("full_name").alias("employee_name"),
                "employee_role",
            ),
        ),
        "product": (
            "product_id",
            lambda: H.current_products(
                feeds, ["name", "category_id", "brand_id", "nutrition_data", "created_at"]
            ).select(
                "product_id",
                F.lit(True).alias("has_product"),
                F.col("name").alias("product_name"),
                F.col("category_id").alias("product_category"),
                F.col("brand_id").alias("product_brand"),
                F.col("nutrition_data").isNotNull().alias("has_nutrition"),
                F.col("created_at").alias("product_created_at"),
            ),
        ),
        "payment_method": (
            "payment_method_id",
            lambda: D.dim_payment_method(feeds, current_only=True).select(
                F.col("method_id").alias("payment_method_id"),
                F.lit(True).alias("has_payment_method"),
                "payment_method_name",
                "payment_type_category",
            ),
        ),
    }


def sales_star(feeds: Feeds, as_of=None, parts=STAR_PARTS) -> DataFrame:
    """The sales fact with the attributes and presence flags of the requested dimensions.

    Dimensions join on the natural id to their current version (one row per
    id), so no join repeats a sale. Only the requested parts are joined:
    Catalyst cannot drop an unused left join to a table it does not know to
    be unique per key. Calendar attributes are computed from the order date;
    the channel is labelled by expression.
    """
    today = as_of_date(as_of)
    sales = sales_fact(feeds)
    d = F.col("order_date")
    star = sales
    for name, (key, build) in _dimension_parts(feeds, as_of).items():
        if name in parts:
            star = star.join(build(), key, "left")
    flags = {}
    if "cohorts" in parts:
        star = star.join(customer_cohorts(sales), "customer_id", "left")
        flags = {
            "is_both_channels": F.coalesce("is_both_channels", F.lit(False)),
            "is_single_channel": F.coalesce("is_single_channel", F.lit(False)),
            "is_top_customer": F.coalesce("is_top_customer", F.lit(False)),
        }
    channel = F.col("channel_key")
    return star.withColumns(
        {
            "full_date": F.to_date(d),
            "month": month_start(d),
            "quarter_name": F.concat(F.lit("Q"), F.quarter(d)),
            "year": F.year(d),
            "fiscal_year": F.year(d) + F.when(F.month(d) >= 7, 1).otherwise(0),
            "channel_name": F.when(channel == 1, "POS").when(channel == 2, "ECOM").when(channel == 3, "MOBILE"),
            "channel_type": F.when(channel == 1, "Physical").otherwise("Digital"),
            "channel_category": F.when(channel == 1, "Retail").otherwise("Online"),
            "is_cy": F.year(d) == F.year(today),
            "is_py": F.year(d) == F.year(today) - 1,
            **flags,
            "__as_of": today,
        }
    )


PRESENCE_FLAGS = ("has_customer", "has_location", "has_employee", "has_product", "has_payment_method")


def sales_view(feeds: Feeds, name: str, as_of=None, keep_unmatched: bool = False) -> "MetricView":
    """A sales metric view over a star holding just the dimensions it uses.

    Views count only sales whose dimension members are current (anonymous
    sales drop out of customer views; web sales, having no employee, drop out
    of employee views). With ``keep_unmatched`` the requirement moves into
    the joins instead: every sale is kept and unmatched dimension attributes
    are NULL.
    """
    star = sales_star(feeds, as_of, VIEW_PARTS[name])
    if keep_unmatched:
        star = star.withColumns({f: F.lit(True) for f in PRESENCE_FLAGS if f in star.columns})
    return SALES_VIEWS[name](star)


def _present(*flags: str) -> Column:
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.coalesce(F.col(f), F.lit(False))
    return cond


def time_dimensions() -> dict[str, Column]:
    return {
        "Transaction Date": _c("full_date"),
        "Transaction Month": _c("month"),
        "Transaction Quarter": _c("quarter_name"),
        "Transaction Year": _c("year"),
        "Fiscal Year": _c("fiscal_year"),
    }


def _seg(name: str) -> Column:
    return F.col("customer_segment") == name


def _yoy(cy: Column, py: Column) -> Column:
    return pct(cy - py, py)


# ---------------------------------------------------------------- the ten views


def mv_omnichannel_performance(star: DataFrame) -> MetricView:
    """Sales with date, channel, current customer and current location."""
    rows = star.where(_present("has_customer", "has_location"))
    both = _c("is_both_channels")
    dims = {
        **time_dimensions(),
        "Sales Channel": _c("channel_name"),
        "Channel Key": _c("channel_key"),
        "Channel Type": _c("channel_type"),
        "Channel Category": _c("channel_category"),
        "Customer Segment": _c("customer_segment"),
        "Store Region": _c("region"),
        "Store Sub-Region": _c("sub_region"),
        "Store State": _c("store_state"),
    }
    measures = {
        "Total Revenue": R(),
        "POS Revenue": r_if(_c("channel_key") == 1),
        "E-commerce Revenue": r_if(_c("channel_key") == 2),
        "Store-to-Online Revenue Ratio": safe_div(r_if(_c("channel_key") == 1), r_if(_c("channel_key") == 2)),
        "Cross-Channel Customer Count": nd_if("customer_id", both),
        "Cross-Channel Customer Percentage": pct(nd_if("customer_id", both), C()),
        "Omnichannel Customer Revenue": r_if(both),
        "Omnichannel Revenue Percentage": pct(r_if(both), R()),
        "Unique Customers": C(),
        "Transaction Count": T(),
    }
    return MetricView("mv_omnichannel_performance", rows, dims, measures)


def mv_store_network(star: DataFrame) -> MetricView:
    """Sales with current location, current employee, date and channel (web sales have no employee)."""
    rows = star.where(_present("has_location", "has_employee"))
    west = _c("region") == "West"
    eastern = _c("store_state").isin("NSW", "TAS", "SA")
    dims = {
        "Store Location": _c("location_name"),
        "Store ID": _c("location_id"),
        "Store Type": _c("store_type"),
        "Store Region": _c("region"),
        "Store Sub-Region": _c("sub_region"),
        "Store City": _c("store_city"),
        "Store State": _c("store_state"),
        "Store Country": _c("store_country"),
        "Transaction Month": _c("month"),
        "Transaction Year": _c("year"),
        "Employee Name": _c("employee_name"),
        "Employee Role": _c("employee_role"),
    }
    measures = {
        "Store Revenue": R(),
        "Store Gross Profit": GP(),
        "Store Transaction Count": T(),
        "Store Employee Count": E(),
        "Revenue per Employee": safe_div(R(), E()),
        "Store Productivity Index": safe_div(R(), E() * F.count_distinct("full_date")),
        "West Region Revenue": r_if(west),
        "West Region Market Share": pct(r_if(west), R()),
        "Non-West Revenue": r_if(~west),
        "Non-West Expansion Performance": pct(r_if(~west), R()),
        "NSW/TAS/SA Revenue": r_if(eastern),
        "NSW/TAS/SA Market Share": pct(r_if(eastern), R()),
        "Average Transaction Value": safe_div(R(), T()),
        "Units Sold": U(),
        "Gross Margin Percentage": pct(GP(), R()),
    }
    return MetricView("mv_store_network", rows, dims, measures)


def transfer_star(feeds: Feeds, transfers: DataFrame) -> DataFrame:
    """Transfer lines with source warehouse, destination site and product attributes."""
    warehouses = D.dim_warehouse(feeds).select(
        F.col("location_id").alias("source_location_id"),
        "warehouse_name",
        F.col("city").alias("warehouse_city"),
        F.col("region").alias("warehouse_region"),
    )
    dest = (
        D.dim_location(feeds, current_only=True)
        .select(
            F.col("location_id").alias("dest_location_id"),
            F.lit(True).alias("has_destination"),
            F.col("location_name").alias("destination_name"),
            F.col("location_type").alias("destination_type"),
            F.col("region").alias("destination_region"),
        )
    )
    products = H.current_products(feeds, ["name", "category_id", "brand_id"]).select(
        "product_id",
        F.lit(True).alias("has_product"),
        F.col("name").alias("product_name"),
        F.col("category_id").alias("product_category"),
        F.col("brand_id").alias("product_brand"),
    )
    return (
        transfers.join(warehouses, "source_location_id", "left")
        .join(dest, "dest_location_id", "left")
        .join(products, "product_id", "left")
        .withColumn("month", month_start("created_at"))
        .withColumn("year", F.year("created_at"))
    )


def mv_supply_chain(star: DataFrame) -> MetricView:
    """Transfers with source warehouse, current destination, product and created date."""
    rows = star.where(_present("has_destination"))
    fill = pct(n_if(_c("is_completed")), F.count(F.lit(1)))
    on_time = pct(n_if(_c("on_time")), n_if(_c("is_received")))
    dims = {
        "Source Warehouse": _c("warehouse_name"),
        "Source Location ID": _c("source_location_id"),
        "Source Warehouse City": _c("warehouse_city"),
        "Source Warehouse Region": _c("warehouse_region"),
        "Destination Location": _c("destination_name"),
        "Destination Type": _c("destination_type"),
        "Destination Region": _c("destination_region"),
        "Product Name": _c("product_name"),
        "Product Category": _c("product_category"),
        "Product Brand": _c("product_brand"),
        "Transfer Month": _c("month"),
        "Transfer Year": _c("year"),
        "Transfer Status": _c("status"),
    }
    measures = {
        "Total Transfer Orders": F.count_distinct("transfer_id"),
        "Total Transfer Lines": F.count(F.lit(1)),
        "Total Units Transferred": F.sum("qty").cast("bigint"),
        "Transfer Value": F.sum("value_at_cost").cast(TOTAL),
        "Average Cycle Time Days": F.avg("total_cycle_days").cast("double"),
        "Store Replenishment Cycle Time": F.avg(
            F.when(F.lower("destination_type") == "store", _c("total_cycle_days"))
        ).cast("double"),
        "On-Time Transfer Count": n_if(_c("on_time")),
        "On-Time Transfer Percentage": on_time,
        "Transfer Fill Rate": fill,
        "Warehouse Transfer Efficiency": fill * on_time / 100,
        "Average Units per Transfer": safe_div(F.sum("qty"), F.count_distinct("transfer_id")),
        "Transfer Cost per Unit": safe_div(F.sum("value_at_cost"), F.sum("qty")),
    }
    return MetricView("mv_supply_chain", rows, dims, measures)


def mv_customer_segmentation(star: DataFrame) -> MetricView:
    """Sales with current customer, date and channel."""
    rows = star.where(_present("has_customer"))
    active = _c("full_date") >= F.date_sub(_c("__as_of"), 90)
    tenure = _c("tenure_months")
    dims = {
        "Customer Segment": _c("customer_segment"),
        "Customer Age Group": _c("age_group"),
        "Customer Tenure Group": F.when(tenure < 6, "< 6 months").when(tenure < 12, "6-12 months").otherwise("12+ months"),
        "Channel Preference": _c("channel_name"),
        "Transaction Month": _c("month"),
        "Transaction Year": _c("year"),
    }
    measures = {
        "Unique Customers": C(),
        "Active Customers 90 Day": nd_if("customer_id", active),
        "Active Customer Rate": pct(nd_if("customer_id", active), C()),
        "Budget Segment Revenue": r_if(_seg("budget")),
        "Premium Segment Revenue": r_if(_seg("premium")),
        "Family Segment Revenue": r_if(_seg("family")),
        "Family Segment Basket Size": safe_div(r_if(_seg("family"), "quantity"), nd_if("transaction_id", _seg("family"))),
        "Convenience Segment Revenue": r_if(_seg("convenience")),
        "Convenience Segment Frequency": safe_div(
            nd_if("transaction_id", _seg("convenience")), nd_if("customer_id", _seg("convenience"))
        ),
        **{
            f"Segment Specific Margin {s.title()}": pct(r_if(_seg(s), "gross_profit"), r_if(_seg(s)))
            for s in SEGMENTS
        },
        "Customer Purchase Frequency": safe_div(T(), C()),
        "Premium Segment Penetration": pct(nd_if("customer_id", _seg("premium")), C()),
        "Revenue per Customer": safe_div(R(), C()),
        "Customer Lifetime Value": safe_div(R(), C()),
    }
    return MetricView("mv_customer_segmentation", rows, dims, measures)


def mv_payment_innovation(star: DataFrame) -> MetricView:
    """Sales with current payment method, date, current customer and channel."""
    rows = star.where(_present("has_payment_method", "has_customer"))
    category = _c("payment_type_category")
    digital = category.isin(*DIGITAL_CATEGORIES)
    cash = category == "Cash"
    wallet = category.isin(*WALLET_CATEGORIES)
    total = _c("total_amount")
    dims = {
        "Payment Method": _c("payment_method_name"),
        "Payment Type Category": category,
        "Sales Channel": _c("channel_name"),
        "Customer Segment": _c("customer_segment"),
        "Transaction Month": _c("month"),
        "Transaction Year": _c("year"),
        "Transaction Size Bucket": F.when(total < 25, "Small (<$25)")
        .when(total < 50, "Medium ($25-50)")
        .when(total < 100, "Large ($50-100)")
        .otherwise("Extra Large ($100+)"),
    }
    measures = {
        "Total Transactions": T(),
        "Total Revenue": R(),
        "Digital Payment Transaction Count": nd_if("transaction_id", digital),
        "Cash Transaction Count": nd_if("transaction_id", cash),
        "Digital Payment Adoption": pct(nd_if("transaction_id", digital), T()),
        "Cash Transaction Percentage": pct(nd_if("transaction_id", cash), T()),
        "Mobile Wallet Transaction Count": nd_if("transaction_id", wallet),
        "Mobile Wallet Revenue": r_if(wallet),
        "Mobile Wallet Revenue Share": pct(r_if(wallet), R()),
        "Payment Method Diversity Count": F.count_distinct("payment_method_id"),
        "Payment Method Diversity Percentage": pct(F.count_distinct("payment_method_id"), F.lit(PAYMENT_METHOD_COUNT)),
        "Non-Cash Revenue": r_if(category != "Cash"),
        "Non-Cash Transaction Percentage": pct(nd_if("transaction_id", category != "Cash"), T()),
        "Average Transaction Value by Payment Type": safe_div(R(), T()),
    }
    return MetricView("mv_payment_innovation", rows, dims, measures)


def fulfillment_star(feeds: Feeds, orders: DataFrame, as_of=None) -> DataFrame:
    """Current web orders with fulfilling warehouse, current customer and calendar attributes."""
    warehouses = D.dim_warehouse(feeds).select(
        F.col("location_id").alias("fulfillment_location_id"),
        "warehouse_name",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
        F.col("region").alias("warehouse_region"),
    )
    customers = (
        D.dim_customer(feeds, as_of, current_only=True)
        .select("customer_id", F.lit(True).alias("has_customer"), "customer_segment")
    )
    return (
        orders.join(warehouses, "fulfillment_location_id", "left")
        .join(customers, "customer_id", "left")
        .withColumn("month", month_start("order_date"))
        .withColumn("year", F.year("order_date"))
        .withColumn("day_name", F.date_format("order_date", "EEEE"))
    )


def mv_ecommerce_fulfillment(star: DataFrame) -> MetricView:
    """Current web orders with warehouse, current customer and order date."""
    rows = star.where(_present("has_customer"))
    orders = F.count_distinct("order_id")
    dims = {
        "Warehouse Location": _c("warehouse_name"),
        "Fulfillment Location ID": _c("fulfillment_location_id"),
        "Warehouse City": _c("warehouse_city"),
        "Warehouse State": _c("warehouse_state"),
        "Warehouse Region": _c("warehouse_region"),
        "Order Status": _c("status"),
        "Fulfillment Status": _c("fulfillment_status"),
        "Is Shipped": _c("is_shipped"),
        "Customer Segment": _c("customer_segment"),
        "Order Month": _c("month"),
        "Order Year": _c("year"),
        "Order Day of Week": _c("day_name"),
    }
    measures = {
        "Total Orders": orders,
        "Total Order Value": F.sum("total_amount").cast(TOTAL),
        "Average Order Value": safe_div(F.sum("total_amount"), orders),
        "Order to Ship Hours": F.avg("hours_to_ship"),
        "Order to Completion Days": F.avg("days_to_complete").cast("double"),
        "Same Day Fulfillment Count": n_if(_c("same_day")),
        "Same Day Fulfillment Capability": pct(n_if(_c("same_day")), orders),
        "Next Day Fulfillment Count": n_if(_c("next_day")),
        "Next Day Fulfillment Percentage": pct(n_if(_c("next_day")), orders),
        "Successfully Fulfilled Orders": n_if(_c("is_successful")),
        "Warehouse Fulfillment Success Rate": pct(n_if(_c("is_successful")), orders),
        "On Time Delivery Count": n_if(_c("on_time")),
        "On Time Delivery Rate": pct(n_if(_c("on_time")), F.count("on_time")),
    }
    return MetricView("mv_ecommerce_fulfillment", rows, dims, measures)


def mv_strategic_kpis(star: DataFrame) -> MetricView:
    """Sales with current customer, channel, current location, current product and date."""
    rows = star.where(_present("has_customer", "has_location", "has_product"))
    both, single = _c("is_both_channels"), _c("is_single_channel")
    health = _c("has_nutrition")
    dims = {
        "Customer Segment": _c("customer_segment"),
        "Sales Channel": _c("channel_name"),
        "Region": _c("region"),
        "Product Category": _c("product_category"),
        "Transaction Month": _c("month"),
        "Transaction Quarter": _c("quarter_name"),
        "Transaction Year": _c("year"),
        "City": _c("store_city"),
    }
    measures = {
        "Omnichannel Customer Lifetime Value": safe_div(r_if(both), nd_if("customer_id", both)),
        "Single Channel Customer Lifetime Value": safe_div(r_if(single), nd_if("customer_id", single)),
        **{f"{s.title()} Segment Margin": pct(r_if(_seg(s), "gross_profit"), r_if(_seg(s))) for s in SEGMENTS},
        "Regional Revenue": R(),
        "Regional Gross Profit": GP(),
        "Regional Expansion Success YoY": _yoy(r_if(_c("is_cy")), r_if(_c("is_py"))),
        "Digital Payment Penetration": pct(nd_if("transaction_id", _c("payment_method_id").isNotNull()), T()),
        "Health Category Revenue": r_if(health),
        "Health Category Leadership": pct(r_if(health), R()),
        "Total Revenue": R(),
        "Total Gross Profit": GP(),
        "Blended Gross Margin": pct(GP(), R()),
    }
    return MetricView("mv_strategic_kpis", rows, dims, measures)


def mv_profitability(star: DataFrame) -> MetricView:
    """Sales with channel, current customer, current product, current location and date."""
    rows = star.where(_present("has_customer", "has_product", "has_location"))
    pos, web = _c("channel_key") == 1, _c("channel_key") == 2
    dims = {
        "Sales Channel": _c("channel_name"),
        "Customer Segment": _c("customer_segment"),
        "Product Category": _c("product_category"),
        "Product Brand": _c("product_brand"),
        "Store Location": _c("location_name"),
        "Store Region": _c("region"),
        "Transaction Month": _c("month"),
        "Transaction Year": _c("year"),
    }
    measures = {
        "Total Revenue": R(),
        "Total COGS": COGS(),
        "Total Gross Profit": GP(),
        "Blended Gross Margin Percentage": pct(GP(), R()),
        "POS Channel Revenue": r_if(pos),
        "POS Channel Gross Margin": pct(r_if(pos, "gross_profit"), r_if(pos)),
        "E-commerce Channel Revenue": r_if(web),
        "E-commerce Channel Gross Margin": pct(r_if(web, "gross_profit"), r_if(web)),
        **{f"{s.title()} Segment Gross Profit": r_if(_seg(s), "gross_profit") for s in SEGMENTS},
        "Category Gross Margin": pct(GP(), R()),
        "Discount Amount": DISC(),
        "Discount Rate Percentage": pct(DISC(), F.sum(_c("total_amount") + _c("discount_amount"))),
        "Average Margin per Transaction": safe_div(GP(), T()),
        "Gross Profit per Customer": safe_div(GP(), C()),
        "Units Sold": U(),
        "Gross Profit per Unit": safe_div(GP(), U()),
    }
    return MetricView("mv_profitability", rows, dims, measures)


def mv_revenue_quality(star: DataFrame) -> MetricView:
    """Sales with date, current location, customer, product and employee, and channel.

    Requiring a current employee keeps only till sales, as web sales have none.
    """
    rows = star.where(_present("has_location", "has_customer", "has_product", "has_employee"))
    cy, py = _c("is_cy"), _c("is_py")
    new_product = F.to_date("product_created_at") >= F.date_sub(_c("__as_of"), 365)
    top = _c("is_top_customer")
    period = F.when(cy, "Current Year").when(py, "Prior Year").otherwise("Historical")
    atv_cy = safe_div(r_if(cy), nd_if("transaction_id", cy))
    atv_py = safe_div(r_if(py), nd_if("transaction_id", py))
    dims = {
        "Transaction Date": _c("full_date"),
        "Transaction Month": _c("month"),
        "Transaction Year": _c("year"),
        "Store Location": _c("location_name"),
        "Customer Segment": _c("customer_segment"),
        "Product Category": _c("product_category"),
        "Sales Channel": _c("channel_name"),
        "Comparison Period": period,
    }
    measures = {
        "Total Revenue": R(),
        "Current Year Revenue": r_if(cy),
        "Prior Year Revenue": r_if(py),
        "Same Store Sales Growth YoY": _yoy(r_if(cy), r_if(py)),
        "Organic Revenue Growth": _yoy(r_if(cy), r_if(py)),
        "Average Transaction Value Current Year": atv_cy,
        "Average Transaction Value Prior Year": atv_py,
        "Average Transaction Size Growth YoY": pct(atv_cy - atv_py, atv_py),
        "Channel Revenue Balance": safe_div(r_if(_c("channel_key") == 1), r_if(_c("channel_key") == 2)),
        "New Product Revenue": r_if(new_product),
        "New Product Revenue Percentage": pct(r_if(new_product), R()),
        "Revenue per Employee": safe_div(R(), E()),
        "Top 10 Customers Revenue": r_if(top),
        "Revenue Concentration Risk": pct(r_if(top), R()),
        "Revenue per Customer by Segment": safe_div(R(), C()),
        "Transaction Count": T(),
        "Transaction Count Growth YoY": _yoy(nd_if("transaction_id", cy), nd_if("transaction_id", py)),
    }
    return MetricView("mv_revenue_quality", rows, dims, measures)


def mv_financial_planning(star: DataFrame) -> MetricView:
    """Sales with date, channel, current location and current customer."""
    rows = star.where(_present("has_location", "has_customer"))
    web, pos = _c("channel_key") == 2, _c("channel_key") == 1
    new_customer = _c("tenure_months") <= 1
    dims = {
        "Transaction Month": _c("month"),
        "Transaction Quarter": _c("quarter_name"),
        "Transaction Year": _c("year"),
        "Fiscal Year": _c("fiscal_year"),
        "Channel": _c("channel_name"),
        "Geography": _c("region"),
        "Customer Segment": _c("customer_segment"),
    }
    measures = {
        "Total Revenue": R(),
        "Total Gross Profit": GP(),
        "Total COGS": COGS(),
        "E-commerce Profit": r_if(web, "gross_profit"),
        "E-commerce Revenue": r_if(web),
        "Revenue Growth Rate": _yoy(r_if(_c("is_cy")), r_if(_c("is_py"))),
        "Gross Margin Percentage": pct(GP(), R()),
        "Gross Margin Trend": pct(GP(), R()),
        "New Customers": nd_if("customer_id", new_customer),
        "Customer Acquisition Trend": nd_if("customer_id", new_customer),
        "Revenue per Customer": safe_div(R(), C()),
        "Revenue per Customer Trend": safe_div(R(), C()),
        "Units Sold": U(),
        "Average Transaction Value": safe_div(R(), T()),
        "Transaction Count": T(),
        "Discount Amount": DISC(),
        "Discount Percentage": pct(DISC(), F.sum(_c("total_amount") + _c("discount_amount"))),
        "POS Channel Revenue": r_if(pos),
        "POS Channel Gross Profit": r_if(pos, "gross_profit"),
    }
    return MetricView("mv_financial_planning", rows, dims, measures)


SALES_VIEWS = {
    "mv_omnichannel_performance": mv_omnichannel_performance,
    "mv_store_network": mv_store_network,
    "mv_customer_segmentation": mv_customer_segmentation,
    "mv_payment_innovation": mv_payment_innovation,
    "mv_strategic_kpis": mv_strategic_kpis,
    "mv_profitability": mv_profitability,
    "mv_revenue_quality": mv_revenue_quality,
    "mv_financial_planning": mv_financial_planning,
}

