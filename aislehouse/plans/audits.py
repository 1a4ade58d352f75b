"""Data audits: duplicate keys, history versions, rule violations, join integrity,
key coverage, time order and completeness.

Each audit is one aggregate per input (several measures in one pass) and the
per-input rows are stacked with ``unionByName``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.functions.columns import count_if, pct
from aislehouse.operators.history import END


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, and rows minus distinct non-NULL natural keys."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("__keys")).select(
                F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("__keys")).alias("duplicates")
            )
            for name, (df, key) in tables.items()
        ]
    )


def dimension_versions(histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per history: total, current, historical versions and distinct ids."""
    return _stack(
        [
            h.agg(
                F.count(F.lit(1)).alias("total"),
                count_if(F.col(END).isNull()).alias("current"),
                F.count_distinct(key).alias("ids"),
            ).select(
                F.lit(name).alias("dimension"),
                "total",
                "current",
                (F.col("total") - F.col("current")).alias("historical"),
                "ids",
            )
            for name, (h, key) in histories.items()
        ]
    )


def rule_violations(sales: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Sales lines breaking basic rules, one pass over the lines."""
    known = product_ids.select("product_id").distinct().withColumn("__known", F.lit(True))
    flagged = sales.join(known, "product_id", "left")
    counts = flagged.agg(
        count_if(F.col("quantity") < 0).alias("negative_quantity"),
        count_if(F.col("total_amount") < 0).alias("negative_amount"),
        count_if(F.col("order_date").isNull()).alias("missing_date"),
        count_if(F.col("product_id").isNull() | F.col("__known").isNull()).alias("missing_product"),
    )
    return counts.unpivot([], ["negative_quantity", "negative_amount", "missing_date", "missing_product"], "rule", "violations")


def join_integrity(sales: DataFrame, dates: DataFrame, product_ids: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Sales lines matched and unmatched against calendar, product history and site history."""
    def flag(ids: DataFrame, key: str, name: str) -> DataFrame:
        return ids.select(F.col(key).alias(name)).distinct().withColumn(f"{name}__hit", F.lit(True))

    d = dates.select(F.col("full_date").alias("__day")).distinct().withColumn("__day__hit", F.lit(True))
    joined = (
        sales.withColumn("__day", F.to_date("order_date"))
        .join(d, "__day", "left")
        .join(flag(product_ids, "product_id", "product_id"), "product_id", "left")
        .join(flag(location_ids, "location_id", "location_id"), "location_id", "left")
    )
    counts = joined.agg(
        *[
            count_if(F.col(f"{c}__hit").isNotNull()).alias(f"{name}_matched")
            for name, c in [("date", "__day"), ("product", "product_id"), ("location", "location_id")]
        ],
        F.count(F.lit(1)).alias("__rows"),
    )
    return _stack(
        [
            counts.select(
                F.lit(name).alias("dimension"),
                F.col(f"{name}_matched").alias("matched"),
                (F.col("__rows") - F.col(f"{name}_matched")).alias("unmatched"),
            )
            for name in ["date", "product", "location"]
        ]
    )


def key_coverage(fact: DataFrame, checks: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct fact keys matched by a dimension, with the match percentage."""
    frames = []
    for name, (fact_key, dim, dim_key) in checks.items():
        keys = fact.select(F.col(fact_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        dim_keys = dim.select(F.col(dim_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        matched = keys.join(dim_keys.withColumn("__hit", F.lit(True)), "__k", "left")
        frames.append(
            matched.agg(F.count(F.lit(1)).alias("fact_keys"), count_if(F.col("__hit")).alias("matched"))
            .select(F.lit(name).alias("dimension"), "fact_keys", "matched")
            .unionByName(
                dim_keys.agg(F.count(F.lit(1)).alias("dim_keys")).select(
                    F.lit(name).alias("dimension"),
                    F.lit(None).cast("bigint").alias("fact_keys"),
                    F.lit(None).cast("bigint").alias("matched"),
                    "dim_keys",
                ),
                allowMissingColumns=True,
            )
            .groupBy("dimension")
            .agg(F.max("fact_keys").alias("fact_keys"), F.max("matched").alias("matched"), F.max("dim_keys").alias("dim_keys"))
        )
    return _stack(frames).select(
        "dimension", "fact_keys", "matched", pct("matched", "fact_keys").alias("match_pct"), "dim_keys"
    )


def time_order(order_changes: DataFrame) -> DataFrame:
    """Shipped or completed order versions stamped before their order time."""
    shipped = order_changes.distinct().where(F.col("status").isin("shipped", "completed"))
    return shipped.agg(
        F.count(F.lit(1)).alias("checked"),
        count_if(F.col("updated_at") < F.col("order_date")).alias("violations"),
    )


def completeness(df: DataFrame) -> DataFrame:
    """Non-NULL count and share for every column, in one aggregate."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    return counts.unpivot(["__rows"], cols, "column_name", "filled").select(
        "column_name", "filled", pct("filled", "__rows").alias("filled_pct")
    )
