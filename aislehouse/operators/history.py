"""Type-2 history (slowly changing dimensions and level facts) from keyed changes.

Rules:

* Rows with a NULL key or sequence are rejected.
* Rows equal in every column count once. Of rows with the same key and
  sequence value but different values, the greatest by the tracked columns
  compared as text (NULL lowest) is kept; untracked columns, also as text,
  break any remaining tie.
* A row opens a version when a tracked column differs, NULL-safely, from the
  previous kept row of its key; otherwise it extends the current version,
  whose untracked columns take the values of its latest row.
* ``__START_AT`` is the sequence value of the version's first row and
  ``__END_AT`` the next version's start (exclusive), NULL for the open one.

Scale: a window partitioned by the key alone would put every change of a hot
key (one stock position can hold a large share of the feed) into one task.
Instead the row-level windows are partitioned by (key, hour of the sequence),
and the key-level window sees only the first and last run of equal rows in each
hour. Their number per key is bounded by the calendar span (under 9,000 hours
a year) rather than by the number of changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislehouse.functions.columns import text_struct

START = "__START_AT"
END = "__END_AT"

_B = "__bucket"
_T = "__tracked"


def hour_bucket(seq: Column) -> Column:
    """The time bucket that splits one key's changes across tasks."""
    return F.date_trunc("hour", seq)


def all_present(columns: Sequence[str]) -> Column:
    """True when none of the columns is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _until_now(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    untracked: Sequence[str] = (),
    bucket: Callable[[Column], Column] = hour_bucket,
) -> DataFrame:
    """Versions of each key with ``__START_AT`` / ``__END_AT`` bounds.

    ``untracked`` columns never open a version; the sequence column is always
    untracked. The result has the input columns plus the two bounds.

    Plan: two shuffles and no join. Rows are dealt by (key, hour of the
    sequence), where one sorted pass drops tie losers and keeps a single row of
    each run of equal tracked values. An hour's first and last run may belong
    to versions that span hours, so they are dealt by key and put together in
    order of time. No task ever holds all changes of one key.
    """
    keys = list(keys)
    untracked = [c for c in df.columns if c in set(untracked) | {sequence_by} and c not in keys]
    tracked = [c for c in df.columns if c not in keys and c not in untracked]
    loose = [c for c in untracked if c != sequence_by]
    seq = F.col(sequence_by)
    hour = bucket(seq)
    # Only the given columns are shuffled. The hour and the text that decides ties are made from them afterwards.
    rows = (
        df.where(all_present([*keys, sequence_by]))
        .repartition(*keys, hour)
        .select(*keys, hour.alias(_B), seq, *loose, F.struct(*tracked).alias(_T), text_struct(tracked + loose).alias("__text"))
    )

    # Pass over each (key, hour). Of rows sharing a sequence value the first in
    # text-descending order wins (exact copies have equal text, so one is kept).
    # Consecutive rows with equal tracked values make a run, of which the last
    # row is kept, with the start and the tracked values of the first.
    in_hour = Window.partitionBy(*keys, _B)
    by_text, by_time = in_hour.orderBy(seq, F.col("__text").desc()), in_hour.orderBy(seq)
    runs = (
        rows.withColumn("__before", F.lag(seq).over(by_text))
        .where(~seq.eqNullSafe(F.col("__before")))
        .drop("__before", "__text")
        .withColumn("__prev", F.lag(_T).over(by_time))
        .withColumn("__opens", ~F.col(_T).eqNullSafe(F.col("__prev")))
        .withColumn("__first", F.struct(seq.alias(START), _T, F.col("__prev").isNull().alias("__edge")))
        .select(
            *keys,
            _B,
            seq,
            *loose,
            F.last(F.when(F.col("__opens"), F.col("__first")), ignorenulls=True).over(_until_now(by_time)).alias("__run"),
            F.lead(seq).over(by_time).alias(END),
            F.lead("__opens", 1, True).over(by_time).alias("__closes"),
        )
        .where("__closes")
        .select(*keys, _B, seq, *loose, "__run.*", END)
    )

    # An hour's first and last run may go on in other hours, so those of a key
    # meet in one window. The runs between them are complete and stay by hour.
    complete = ~F.col("__edge") & F.col(END).isNotNull()
    by_start = Window.partitionBy(*keys, _B).orderBy(START)
    versions = (
        runs.withColumn(_B, F.when(complete, F.col(_B)))
        .withColumn("__opens", ~F.col("__edge") | ~F.col(_T).eqNullSafe(F.lag(_T).over(by_start)))
        .select(
            *keys,
            seq,
            *loose,
            F.last(F.when(F.col("__opens"), F.struct(START, _T)), ignorenulls=True).over(_until_now(by_start)).alias("__version"),
            F.coalesce(END, F.lead(START).over(by_start)).alias(END),
            F.lead("__opens", 1, True).over(by_start).alias("__closes"),
        )
        .where("__closes")
    )
    return versions.select(*keys, seq, *loose, f"__version.{START}", f"__version.{_T}.*", END).select(*df.columns, START, END)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.where(F.col(END).isNull())


def with_validity(history: DataFrame, from_name: str = "effective_from", to_name: str = "effective_to") -> DataFrame:
    """Business names for the bounds plus an ``is_current`` flag."""
    return history.withColumns(
        {from_name: F.col(START), to_name: F.col(END), "is_current": F.col(END).isNull()}
    )


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    untracked: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest sequence value, ties broken as in :func:`scd2`.

    This equals the tracked values of the key's open version. A single
    partial aggregate, so a hot key is combined map-side. ``columns`` limits
    the returned columns (the tie-break still sees every column).
    """
    cols = df.columns
    loose = [c for c in cols if c in set(untracked) and c != sequence_by and c not in keys]
    tracked = [c for c in cols if c not in keys and c != sequence_by and c not in loose]
    order = F.struct(F.col(sequence_by), text_struct(tracked + loose))
    payload = [c for c in (columns or cols) if c not in keys]
    return (
        df.where(all_present([*keys, sequence_by]))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), order).alias("__row"))
        .select(*keys, "__row.*")
    )
