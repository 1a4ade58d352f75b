"""Silver history flows: one type-2 history per landed feed.

Change-driven feeds are sequenced by ``last_update_dttm``; lineage columns and
audit timestamps never open a version. Products are the exception: their
history comes from comparing full extracts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from aislehouse.operators.extracts import (
    VERSION,
    history_from_extracts,
    latest_extract_rows,
    snapshot_versions,
)
from aislehouse.operators.history import current_rows, latest_rows, scd2
from aislehouse.sources.feeds import Feeds

SEQ = "last_update_dttm"
LINEAGE = ("last_update_dttm", "_source_file_path")

# Columns of each feed that change without making a new version.
CUSTOMER_UNTRACKED = ("created_at", "updated_at", *LINEAGE)
STAFF_UNTRACKED = ("created_at", "updated_at", *LINEAGE)
ORDER_UNTRACKED = ("updated_at", *LINEAGE)
SHIPMENT_UNTRACKED = ("updated_at", *LINEAGE)
PRODUCT_UNTRACKED = ("updated_at", *LINEAGE)
# Within one extract, a product's differing rows resolve to the latest update, then name.
PRODUCT_PREFER = ("updated_at", "name")


def _stored_or_built(build: Callable[[Feeds], DataFrame]) -> Callable[[Feeds], DataFrame]:
    """Take a history that is stored already, and build it from the feeds otherwise."""

    @wraps(build)
    def history(feeds: Feeds) -> DataFrame:
        stored = feeds.histories.get(build.__name__)
        return build(feeds) if stored is None else stored

    return history


@_stored_or_built
def customer_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.shopper_changes, ["customer_id"], SEQ, CUSTOMER_UNTRACKED)


@_stored_or_built
def site_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.sites, ["location_id"], SEQ, LINEAGE)


@_stored_or_built
def staff_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.staff, ["user_id"], SEQ, STAFF_UNTRACKED)


@_stored_or_built
def pay_method_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.pay_methods, ["method_id"], SEQ, LINEAGE)


@_stored_or_built
def stock_level_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.shelf_stock, ["store_inventory_id"], SEQ, LINEAGE)


@_stored_or_built
def web_order_status_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.web_order_changes, ["order_id"], SEQ, ORDER_UNTRACKED)


@_stored_or_built
def shipment_status_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.shipment_changes, ["shipment_id"], SEQ, SHIPMENT_UNTRACKED)


def category_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.categories, ["category_id"], SEQ, LINEAGE)


def supplier_history(feeds: Feeds) -> DataFrame:
    return scd2(feeds.suppliers, ["vendor_id"], SEQ, LINEAGE)


def _small_master(feeds: Feeds, key: str, *columns: str) -> DataFrame:
    """The rows of one master in the shared feed: those that have its id."""
    return feeds.small_masters.where(F.col(key).isNotNull()).select(key, *columns, *LINEAGE)


def brand_history(feeds: Feeds) -> DataFrame:
    brands = _small_master(feeds, "brand_id", "name", "status", "created_at", "updated_at")
    return scd2(brands, ["brand_id"], SEQ, ("created_at", "updated_at", *LINEAGE))


def carrier_history(feeds: Feeds) -> DataFrame:
    return scd2(_small_master(feeds, "carrier_id", "name", "contact_info", "status"), ["carrier_id"], SEQ, LINEAGE)


@_stored_or_built
def product_history(feeds: Feeds) -> DataFrame:
    return history_from_extracts(feeds.product_extracts, ["product_id"], PRODUCT_UNTRACKED, PRODUCT_PREFER)


def product_latest(feeds: Feeds, columns=("base_cost", "base_price", "name")) -> DataFrame:
    """Each product's row in the latest dated extract containing it: the current cost, price and name."""
    return latest_extract_rows(feeds.product_extracts, ["product_id"], PRODUCT_PREFER, columns)


# Current versions. The open version of a history holds the tracked values of
# the key's latest row (after tie-breaking) and that row's untracked values, so
# it is one partial aggregate per feed rather than the whole history, or a
# plain scan where the history is stored; these serve every lookup that needs
# only current members.


def _current(feeds: Feeds, history: Callable, feed: str, key: str, untracked: Sequence[str], columns=None) -> DataFrame:
    """Each key's latest row: its open version if the history is stored, else found in the feed."""
    rows, stored = feeds.table(feed), feeds.histories.get(history.__name__)
    if stored is None:
        return latest_rows(rows, [key], SEQ, untracked, columns)
    return current_rows(stored).select(key, *[c for c in columns or rows.columns if c != key])


def current_customers(feeds: Feeds) -> DataFrame:
    return _current(feeds, customer_history, "shopper_changes", "customer_id", CUSTOMER_UNTRACKED)


def current_sites(feeds: Feeds) -> DataFrame:
    return _current(feeds, site_history, "sites", "location_id", LINEAGE)


def current_staff(feeds: Feeds) -> DataFrame:
    """Current staff rows plus ``first_seen``, the start of each user's first version."""
    rows = feeds.staff
    first = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(SEQ).alias("first_seen"))
    return _current(feeds, staff_history, "staff", "user_id", STAFF_UNTRACKED).join(first, "user_id")


def current_pay_methods(feeds: Feeds) -> DataFrame:
    return _current(feeds, pay_method_history, "pay_methods", "method_id", LINEAGE)


def current_categories(feeds: Feeds) -> DataFrame:
    return latest_rows(feeds.categories, ["category_id"], SEQ, LINEAGE)


def current_suppliers(feeds: Feeds) -> DataFrame:
    return latest_rows(feeds.suppliers, ["vendor_id"], SEQ, LINEAGE)


def current_addresses(feeds: Feeds) -> DataFrame:
    """Customer addresses with the time of their latest update, which says how recent each one is."""
    return latest_rows(feeds.customer_addresses, ["address_id"], SEQ, LINEAGE)


def current_payment_terms(feeds: Feeds) -> DataFrame:
    terms = _small_master(feeds, "payment_terms_id", "name", "description", "days")
    return latest_rows(terms, ["payment_terms_id"], SEQ, LINEAGE)


def current_orders(feeds: Feeds, columns=None) -> DataFrame:
    return _current(feeds, web_order_status_history, "web_order_changes", "order_id", ORDER_UNTRACKED, columns)


def current_shipments(feeds: Feeds) -> DataFrame:
    return _current(feeds, shipment_status_history, "shipment_changes", "shipment_id", SHIPMENT_UNTRACKED)


def current_products(feeds: Feeds, columns=None) -> DataFrame:
    """Products in the last extract: the open versions of the product history.

    One aggregate over the last extract's rows only (the last version is a
    scalar subquery); ``columns`` limits what each row carries.
    """
    extracts = snapshot_versions(feeds.product_extracts)
    last = extracts.agg(F.max(VERSION)).scalar()
    in_last = extracts.where(F.col(VERSION) == last).drop(VERSION)
    return latest_extract_rows(in_last, ["product_id"], PRODUCT_PREFER, columns)
