"""Expectations: named row predicates counted in one pass, with warn or fail actions.

A predicate that evaluates to NULL counts as a violation, so rules spell out
``IS NULL OR ...`` where NULL is acceptable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    severity: str = "warn"


class ExpectationFailed(Exception):
    """A fail rule was violated; nothing should be written."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"failing rules violated: {counts}")
        self.counts = counts


def violations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule, severity, violations; one aggregate over the data."""
    counts = df.agg(
        *[F.count_if(~F.coalesce(r.predicate, F.lit(False))).alias(f"__r{i}") for i, r in enumerate(rules)]
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"), F.col(f"__r{i}").alias("violations"))
                for i, r in enumerate(rules)
            ]
        )
    ).alias("__v")
    return counts.select(stack).select("__v.*")


def expect_all(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Count violations; raise :class:`ExpectationFailed` when a fail rule is violated.

    Returns the data (unchanged, warn rules never drop rows) and the counts.
    The counts are one small row per rule, the only result brought to the driver.
    """
    counts = violations(df, rules)
    rows = counts.collect()
    failing = {r["rule"]: r["violations"] for r in rows if r["severity"] == "fail" and r["violations"] > 0}
    spark: SparkSession = df.sparkSession
    stored = spark.createDataFrame(rows, counts.schema)
    if failing:
        raise ExpectationFailed(failing)
    return df, stored
