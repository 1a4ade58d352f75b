"""Conformed gold dimensions.

History-backed dimensions keep every version and expose ``effective_from``,
``effective_to`` and ``is_current``. Facts hold natural ids, so they join a
dimension on its natural id restricted to current versions (one row per id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislehouse.functions.columns import MONEY
from aislehouse.operators.history import END, START
from aislehouse.plans import histories as H
from aislehouse.sources.feeds import Feeds

DEFAULT_AS_OF = dt.date(2024, 12, 31)

# US state codes to region and sub-region; anything else is 'Other'.
REGIONS = {
    "West": ["CA", "OR", "WA", "NV", "ID", "MT", "WY", "UT", "CO", "AK", "HI"],
    "Southwest": ["TX", "AZ", "NM", "OK"],
    "Midwest": ["IL", "IN", "MI", "OH", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "Northeast": ["NY", "NJ", "PA", "MA", "CT", "RI", "VT", "NH", "ME"],
    "Southeast": ["FL", "GA", "NC", "SC", "VA", "WV", "MD", "DE", "DC", "KY", "TN", "AL", "MS", "AR", "LA"],
}
SUB_REGIONS = {
    "Pacific": ["CA", "OR", "WA"],
    "Mountain": ["AZ", "NM", "NV", "UT", "CO"],
    "South Central": ["TX", "OK", "AR", "LA"],
    "Great Lakes": ["IL", "IN", "MI", "OH", "WI"],
    "Plains": ["MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "Mid-Atlantic": ["NY", "PA", "NJ"],
    "New England": ["MA", "CT", "RI", "VT", "NH", "ME"],
    "Atlantic South": ["FL", "GA", "NC", "SC", "VA", "WV", "MD", "DE", "DC"],
    "Deep South": ["KY", "TN", "AL", "MS"],
}
# Warehouse sites in these states report as the West region.
WAREHOUSE_WEST_STATES = ["WA", "OR", "CA"]

# Upper-cased, trimmed payment codes to payment category; anything else is 'Other'.
PAYMENT_CATEGORIES = {
    "Cash": ["CASH"],
    "Card": ["CREDIT", "DEBIT"],
    "Digital Wallet": ["MOBILE", "DIGITAL_WALLET", "PAYPAL", "APPLE_PAY", "GOOGLE_PAY"],
    "Check": ["CHECK", "CHEQUE"],
    "Gift Card": ["GIFT_CARD"],
}

# Staff role to department (exact lower-case match); anything else is 'Other'.
DEPARTMENTS = {"manager": "Management", "cashier": "Sales", "picker": "Fulfillment"}

# Age bands: upper bound (exclusive) and label; 65 and over, and unknown birth dates, follow.
AGE_BANDS = [(18, "Under 18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]

# The three sales channels: key, code, name, type, category, active.
SALES_CHANNELS = [
    (1, "POS", "Point of Sale", "Physical", "Retail", True),
    (2, "ECOM", "E-commerce", "Digital", "Online", True),
    (3, "MOBILE", "Mobile App", "Digital", "Online", False),
]


def lookup(value: Column, groups: dict[str, list[str]], default: str = "Other") -> Column:
    """Label of the group whose list holds the value; the default otherwise."""
    expr = None
    for label, members in groups.items():
        cond = value.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def as_of_date(as_of: dt.date | str | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31", as_of=None) -> DataFrame:
    """Calendar, one row per day. Weeks start on Monday and day_of_week counts
    Sunday as 1; the fiscal year starts on 1 July and takes the ending year's
    number; holidays are not tracked."""
    today = as_of_date(as_of)
    d = F.col("full_date")
    month = F.month(d)
    prev_month = F.add_months(today, -1)
    prev_quarter = F.add_months(today, -3)
    weekday = ~F.dayofweek(d).isin(1, 7)
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
        .select(
            F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
            d,
            F.dayofweek(d).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.date_format(d, "EEE").alias("day_abbr"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofyear(d).alias("day_of_year"),
            F.weekofyear(d).alias("week_of_year"),
            F.to_date(F.date_trunc("week", d)).alias("week_start_date"),
            F.date_add(F.to_date(F.date_trunc("week", d)), 6).alias("week_end_date"),
            month.alias("month_num"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "MMM").alias("month_abbr"),
            F.trunc(d, "month").alias("month_start_date"),
            F.last_day(d).alias("month_end_date"),
            F.quarter(d).alias("quarter_num"),
            F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
            F.concat(F.year(d), F.lit("-Q"), F.quarter(d)).alias("quarter_year"),
            F.trunc(d, "quarter").alias("quarter_start_date"),
            F.year(d).alias("year"),
            (F.year(d) + F.when(month >= 7, 1).otherwise(0)).alias("fiscal_year"),
            (F.floor(((month + 5) % 12) / 3) + 1).cast("int").alias("fiscal_quarter"),
            (((month + 5) % 12) + 1).alias("fiscal_month"),
            (~weekday).alias("is_weekend"),
            weekday.alias("is_weekday"),
            F.lit(False).alias("is_holiday"),
            F.lit(None).cast("string").alias("holiday_name"),
            weekday.alias("is_business_day"),
            F.datediff(d, today).alias("days_from_today"),
            (F.trunc(d, "month") == F.trunc(today, "month")).alias("is_current_month"),
            (F.trunc(d, "month") == F.trunc(prev_month, "month")).alias("is_last_month"),
            (F.trunc(d, "quarter") == F.trunc(today, "quarter")).alias("is_current_quarter"),
            (F.trunc(d, "quarter") == F.trunc(prev_quarter, "quarter")).alias("is_last_quarter"),
            (F.year(d) == F.year(today)).alias("is_current_year"),
            (F.year(d) == F.year(today) - 1).alias("is_last_year"),
        )
    )


def dim_sales_channel(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        SALES_CHANNELS,
        "channel_key int, channel_code string, channel_name string, channel_type string, "
        "channel_category string, is_active boolean",
    ).withColumn("channel_name", F.col("channel_code"))


def _validity(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"effective_from": F.col(START), "effective_to": F.col(END), "is_current": F.col(END).isNull()}
    )


def _versions(history: DataFrame | None, current: DataFrame | None) -> tuple[DataFrame, list[str]]:
    """Every version with validity columns, or only current members (no bounds needed)."""
    if current is not None:
        return current.withColumn("is_current", F.lit(True)), ["is_current"]
    return _validity(history), ["effective_from", "effective_to", "is_current"]


def dim_product(feeds: Feeds) -> DataFrame:
    """Every product version with unit margin and margin percent over price."""
    h = H.product_history(feeds)
    price = F.col("base_price")
    margin = F.col("base_price") - F.col("base_cost")
    usable = F.col("base_cost").isNotNull() & price.isNotNull() & (price != 0)
    return _validity(h).select(
        "product_id",
        "sku",
        "name",
        "brand_id",
        "category_id",
        "uom_id",
        "base_cost",
        "base_price",
        F.when(usable, F.round(margin, 2)).cast(MONEY).alias("unit_margin"),
        F.when(usable, F.round(F.try_divide(margin * 100, price), 2)).cast(MONEY).alias("margin_pct"),
        F.col("nutrition_data").isNotNull().alias("has_nutrition"),
        "status",
        "created_at",
        "effective_from",
        "effective_to",
        "is_current",
    )


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("Unknown"))
    for bound, label in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def dim_customer(feeds: Feeds, as_of=None, current_only: bool = False) -> DataFrame:
    """Every customer version (or only current ones) with full name, age band and tenure as of a date."""
    today = as_of_date(as_of)
    h, validity = _versions(
        None if current_only else H.customer_history(feeds), H.current_customers(feeds) if current_only else None
    )
    age = (F.year(today) - F.year("dob")).cast("int")
    tenure = F.datediff(today, F.to_date("created_at"))
    return h.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        F.col("segment").alias("customer_segment"),
        "status",
        "dob",
        age.alias("age"),
        age_band(age).alias("age_group"),
        tenure.cast("int").alias("tenure_days"),
        F.floor(tenure / 30).cast("int").alias("tenure_months"),
        F.floor(tenure / 365).cast("int").alias("tenure_years"),
        "created_at",
        *validity,
    )


def dim_location(feeds: Feeds, current_only: bool = False) -> DataFrame:
    """Every site version (or only current ones) with region and sub-region derived from the state code."""
    h, validity = _versions(
        None if current_only else H.site_history(feeds), H.current_sites(feeds) if current_only else None
    )
    state = F.col("state")
    return h.select(
        "location_id",
        F.col("name").alias("location_name"),
        F.lower("location_type").alias("location_type"),
        "address_line1",
        "city",
        "state",
        "zip_code",
        "country",
        "status",
        lookup(state, REGIONS).alias("region"),
        lookup(state, SUB_REGIONS).alias("sub_region"),
        *validity,
    )


def dim_employee(feeds: Feeds, as_of=None, current_only: bool = False) -> DataFrame:
    """Every staff version (or only current ones) with department, current store name and tenure."""
    today = as_of_date(as_of)
    if current_only:
        h, validity = _versions(None, H.current_staff(feeds).withColumnRenamed("first_seen", "__first_start"))
    else:
        h, validity = _versions(H.staff_history(feeds), None)
        first_start = h.groupBy("user_id").agg(F.min(START).alias("__first_start"))
        h = h.join(first_start, "user_id", "left")
    stores = H.current_sites(feeds).select(F.col("location_id").alias("store_id"), F.col("name").alias("store_name"))
    role = F.col("role")
    department = F.lit("Other")
    for value, label in reversed(list(DEPARTMENTS.items())):
        department = F.when(role == value, label).otherwise(department)
    tenure = F.datediff(today, F.to_date("__first_start"))
    return h.join(stores, "store_id", "left").select(
        "user_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.col("role").alias("employee_role"),
        department.alias("department"),
        "store_id",
        "store_name",
        "status",
        tenure.cast("int").alias("tenure_days"),
        F.floor(tenure / 365).cast("int").alias("tenure_years"),
        *validity,
    )


def dim_payment_method(feeds: Feeds, current_only: bool = False) -> DataFrame:
    """Every payment method version (or only current ones) with a category from its upper-cased code."""
    h, validity = _versions(
        None if current_only else H.pay_method_history(feeds), H.current_pay_methods(feeds) if current_only else None
    )
    return h.select(
        "method_id",
        "code",
        F.col("name").alias("payment_method_name"),
        lookup(F.upper(F.trim("code")), PAYMENT_CATEGORIES).alias("payment_type_category"),
        "is_active",
        *validity,
    )


def dim_warehouse(feeds: Feeds) -> DataFrame:
    """Current warehouse sites with address and a region label."""
    sites = H.current_sites(feeds)
    return sites.where(F.lower("location_type") == "warehouse").select(
        "location_id",
        F.col("name").alias("warehouse_name"),
        "address_line1",
        "city",
        "state",
        "zip_code",
        "country",
        F.when(F.col("state").isin(WAREHOUSE_WEST_STATES), "West").otherwise("Other").alias("region"),
        "status",
    )


def dim_brand(feeds: Feeds) -> DataFrame:
    """Every brand version with its trimmed name and status."""
    return _validity(H.brand_history(feeds)).select(
        "brand_id",
        F.trim("name").alias("brand_name"),
        F.col("status").alias("brand_status"),
        F.col("created_at").alias("brand_created_at"),
        F.col("updated_at").alias("brand_updated_at"),
        "effective_from",
        "effective_to",
        "is_current",
    )


def dim_category(feeds: Feeds) -> DataFrame:
    """Every category version with its parent's current name and the label of its level."""
    parents = H.current_categories(feeds).select(
        F.col("category_id").alias("parent_category_id"), F.col("name").alias("parent_category_name")
    )
    level = F.col("level")
    return _validity(H.category_history(feeds)).join(parents, "parent_category_id", "left").select(
        "category_id",
        F.col("name").alias("category_name"),
        "parent_category_id",
        "parent_category_name",
        level.alias("category_level"),
        F.col("path").alias("category_path"),
        F.when(level == 1, "Department")
        .when(level == 2, "Category")
        .when(level == 3, "Sub-Category")
        .otherwise("Item")
        .alias("category_type"),
        F.col("created_at").alias("category_created_at"),
        F.col("updated_at").alias("category_updated_at"),
        "effective_from",
        "effective_to",
        "is_current",
    )


def dim_carrier(feeds: Feeds) -> DataFrame:
    """Every carrier version with its name, contact and status."""
    return _validity(H.carrier_history(feeds)).select(
        "carrier_id",
        F.col("name").alias("carrier_name"),
        "contact_info",
        F.col("status").alias("carrier_status"),
        "effective_from",
        "effective_to",
        "is_current",
    )


def dim_supplier(feeds: Feeds) -> DataFrame:
    """Every supplier version with the current wording and days of its payment terms."""
    terms = H.current_payment_terms(feeds).select(
        "payment_terms_id",
        F.col("name").alias("payment_terms_name"),
        F.col("description").alias("payment_terms_description"),
        F.col("days").alias("payment_terms_days"),
    )
    return _validity(H.supplier_history(feeds)).join(terms, "payment_terms_id", "left").select(
        F.col("vendor_id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        "tax_id",
        F.col("status").alias("supplier_status"),
        "payment_terms_id",
        "payment_terms_name",
        "payment_terms_description",
        "payment_terms_days",
        F.col("created_at").alias("supplier_created_at"),
        F.col("updated_at").alias("supplier_updated_at"),
        "effective_from",
        "effective_to",
        "is_current",
    )


def current_vendor_terms(feeds: Feeds) -> DataFrame:
    """Each vendor's current name and the days that its payment terms give."""
    terms = H.current_payment_terms(feeds).select("payment_terms_id", F.col("days").alias("payment_terms_days"))
    return (
        H.current_suppliers(feeds)
        .join(terms, "payment_terms_id", "left")
        .select("vendor_id", F.col("name").alias("supplier_name"), "payment_terms_days")
    )
