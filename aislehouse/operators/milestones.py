"""Accumulating snapshots: one row per process instance with a time per milestone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislehouse.operators.history import END


def accumulating_snapshot(
    history: DataFrame,
    group_by: Sequence[str],
    status: str,
    milestones: Sequence[str],
    time_col: str,
    carry: Sequence[str] = (),
    current_order: Column | None = None,
) -> DataFrame:
    """Per group: the earliest ``time_col`` of each listed status as ``<status>_date``,
    plus ``current_status``, ``last_updated`` and the carried columns of the
    current row: the open version of a history by default, or the row with the
    greatest ``current_order``.

    One grouped aggregate of conditional minimums and a ``max_by``: partial
    aggregation combines even a very long history of one instance map-side.
    """
    order = F.when(F.col(END).isNull(), F.col(time_col)) if current_order is None else current_order
    firsts = [F.min(F.when(F.col(status) == m, F.col(time_col))).alias(f"{m}_date") for m in milestones]
    current = F.max_by(
        F.struct(
            F.col(status).alias("current_status"),
            F.col(time_col).alias("last_updated"),
            *[F.col(c).alias(c) for c in carry],
        ),
        order,
    ).alias("__current")
    return history.groupBy(*group_by).agg(*firsts, current).select(
        *group_by,
        *[F.col(f"__current.{c}").alias(c) for c in carry],
        *[f"{m}_date" for m in milestones],
        F.col("__current.current_status").alias("current_status"),
        F.col("__current.last_updated").alias("last_updated"),
    )
