"""History from a series of full extracts of one table.

Each landed extract is a complete copy of the product master. Its version is
the first ``yyyy-MM-dd`` in its path; the one-off baseline export (a path with
``HIST_``) is version 2000-01-01, and files with neither are skipped.
Consecutive versions are compared per key: a key opens a version when it
first appears, when a tracked column changes, and when it returns after being
absent; a version ends at the next extract that lacks or changes the key.

Scale: the table of distinct versions has one row per extract file date, a
bound set by the landing calendar, not by the data; per key there is at most
one row per extract, so the per-key windows are bounded by that count too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.functions.columns import first_date_in
from aislehouse.operators.history import END, START, all_present
from aislehouse.operators.standardize import row_key

VERSION = "_snapshot_date"
BASELINE_MARK = "HIST_"
BASELINE_DATE = "2000-01-01"


def snapshot_versions(df: DataFrame, path_col: str = "_source_file_path") -> DataFrame:
    """Adds the extract version; rows of undated files are dropped."""
    path = F.col(path_col)
    version = F.when(path.contains(BASELINE_MARK), F.lit(BASELINE_DATE).cast("date")).otherwise(
        first_date_in(path)
    )
    return df.withColumn(VERSION, version).where(F.col(VERSION).isNotNull())


def extract_rows(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str],
    path_col: str = "_source_file_path",
) -> DataFrame:
    """One row per (key, version): copies count once; differing rows keep the
    greatest by ``prefer`` columns, then by a 64-bit hash of every column.

    The hash is only a deterministic last resort; it keeps the aggregation
    buffer small even when rows carry large text (nutrition documents).
    """
    dated = snapshot_versions(df, path_col).where(all_present(keys))
    cols = [c for c in dated.columns]
    order = F.struct(*[F.col(c) for c in prefer], row_key([c for c in cols if c not in keys]))
    return (
        dated.groupBy(*keys, VERSION)
        .agg(F.max_by(F.struct(*cols), order).alias("__row"))
        .select("__row.*")
    )


def latest_extract_rows(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Each key's row in the latest dated extract that contains it.

    One partial aggregate: the latest version first, then the same choice
    within that version as :func:`extract_rows`. ``columns`` limits the
    returned columns.
    """
    dated = snapshot_versions(df).where(all_present(keys))
    others = [c for c in dated.columns if c not in keys]
    order = F.struct(F.col(VERSION), *[F.col(c) for c in prefer], row_key(others))
    payload = [c for c in (columns or dated.columns) if c not in keys]
    return (
        dated.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), order).alias("__row"))
        .select(*keys, "__row.*")
    )


def history_from_extracts(
    df: DataFrame,
    keys: Sequence[str],
    untracked: Sequence[str],
    prefer: Sequence[str],
) -> DataFrame:
    """Type-2 history by comparing consecutive extracts.

    Returns the input columns (values from each version's first extract) plus
    ``__START_AT`` / ``__END_AT`` as version dates.
    """
    keys = list(keys)
    rows = extract_rows(df, keys, prefer)
    ignore = set(untracked) | {VERSION}
    tracked = [c for c in df.columns if c not in keys and c not in ignore]

    ordinals = (
        rows.select(VERSION)
        .distinct()
        .withColumn("__idx", F.row_number().over(Window.orderBy(VERSION)))
    )
    following = ordinals.select(
        (F.col("__idx") - 1).alias("__idx"), F.col(VERSION).alias("__next_version")
    )
    by_key = Window.partitionBy(*keys).orderBy("__idx")
    marked = (
        rows.join(F.broadcast(ordinals), VERSION)
        .withColumn("__t", F.struct(*tracked))
        .withColumn("__prev_idx", F.lag("__idx").over(by_key))
        .withColumn("__prev_t", F.lag("__t").over(by_key))
        .withColumn(
            "__new",
            F.col("__prev_idx").isNull()
            | (F.col("__prev_idx") != F.col("__idx") - 1)
            | ~F.col("__t").eqNullSafe(F.col("__prev_t")),
        )
        .withColumn("__vid", F.sum(F.col("__new").cast("int")).over(by_key))
    )
    versions = marked.groupBy(*keys, "__vid").agg(
        F.min_by(F.struct(*rows.columns), F.col("__idx")).alias("__row"),
        F.max("__idx").alias("__idx"),
    )
    return (
        versions.join(F.broadcast(following), "__idx", "left")
        .select(
            "__row.*",
            F.col(f"__row.{VERSION}").alias(START),
            F.col("__next_version").alias(END),
        )
        .select(*df.columns, START, END)
    )


def next_snapshot(df: DataFrame, after=None) -> DataFrame:
    """Rows of the earliest extract version above ``after`` (any version when ``after`` is None).

    This is how extracts are consumed one at a time, oldest first; undated
    files are skipped and an empty result means nothing is left. The next
    version is a scalar subquery, so nothing is collected to the driver.
    """
    dated = snapshot_versions(df)
    candidates = dated if after is None else dated.where(F.col(VERSION) > F.lit(after).cast("date"))
    target = candidates.agg(F.min(VERSION)).scalar()
    return dated.where(F.col(VERSION) == target)
