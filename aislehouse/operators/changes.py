"""Change rows (insert, update, delete) derived from a type-2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.operators.history import END, START


def previous_versions(history: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each version paired with its predecessor's ``columns`` as ``old_<name>``.

    Consecutive versions touch: a version's end is the next one's start. So
    the predecessor is found by an equi-join on (key, end = start), which
    spreads even a key with very many versions over all tasks, unlike a
    window partitioned by the key alone.
    """
    before = history.where(F.col(END).isNotNull()).select(
        *keys, F.col(END).alias(START), *[F.col(c).alias(f"old_{c}") for c in columns], F.lit(True).alias("__has_prev")
    )
    return history.join(before, [*keys, START], "left").withColumn(
        "__has_prev", F.coalesce("__has_prev", F.lit(False))
    )


def change_feed(history: DataFrame, keys: Sequence[str], columns: Sequence[str], previous: Sequence[str] = ()) -> DataFrame:
    """One change row per version: ``insert`` for a key's first version, else
    ``update`` carrying the predecessor's ``previous`` values as ``old_<name>``;
    plus a ``delete`` row at ``__END_AT`` for a key whose last version is closed.
    """
    paired = previous_versions(history, keys, previous)
    changes = paired.select(
        *keys,
        F.col(START).alias("change_time"),
        F.when(F.col("__has_prev"), "update").otherwise("insert").alias("change_type"),
        *columns,
        *[f"old_{c}" for c in previous],
    )
    # A closed version that no version follows is the key's deletion.
    starts = history.select(*keys, F.col(START).alias("__next_start"))
    closed = history.where(F.col(END).isNotNull())
    deletes = closed.join(
        starts, [closed[k] == starts[k] for k in keys] + [closed[END] == starts["__next_start"]], "left_anti"
    ).select(
        *keys,
        F.col(END).alias("change_time"),
        F.lit("delete").alias("change_type"),
        *columns,
        *[F.col(c).alias(f"old_{c}") for c in previous],
    )
    return changes.unionByName(deletes)
