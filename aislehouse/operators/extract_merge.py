"""A stored history that takes in new full extracts one at a time.

Taking in an extract reads that extract and what the one before it left open;
earlier extracts and closed versions aren't read again. Each step stores one row
for every key seen so far: what the extract did to it, its open version, and the
version that the extract closed. The step counts once its row is in the ledger,
so a run may stop anywhere, and the next one goes on after the last whole step.

An extract that lands late, dated before others already taken in, is put in its
place: the steps after that date are taken again from the state before it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aislehouse.operators.extracts import VERSION, extract_rows, snapshot_versions
from aislehouse.operators.history import END, START, all_present
from aislehouse.sources.tables import write_table

ADDED, RETURNED, CHANGED, UNCHANGED, VANISHED, ABSENT = "added", "returned", "changed", "unchanged", "vanished", "absent"
COUNTS = ["products", ADDED, RETURNED, CHANGED, UNCHANGED, VANISHED]
LEDGER = f"number long, run string, after string, extract_version date, {', '.join(f'{c} long' for c in COUNTS)}"


class ExtractHistory:
    """The history of one table's full extracts, stored under ``target``.

    ``untracked`` columns never open a version; of differing rows with one key in
    an extract, that with the greatest ``prefer`` columns counts.
    """

    def __init__(
        self, spark: SparkSession, target: str, keys: Sequence[str], untracked: Sequence[str] = (), prefer: Sequence[str] = ()
    ) -> None:
        self.spark, self.target = spark, target.rstrip("/")
        self.keys, self.untracked, self.prefer = list(keys), set(untracked), list(prefer)

    def _ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER).parquet(f"{self.target}/ledger")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER)

    def _steps(self) -> list[Row]:
        """The steps that make up the history, in the order of their extracts (one for each extract)."""
        rows = {row.run: row for row in self._ledger().collect()}
        steps: list[Row] = []
        run = max(rows.values(), key=lambda row: row.number).run if rows else None
        while run is not None:
            steps.append(rows[run])
            run = rows[run].after
        return steps[::-1]

    def _step(self, step: Row) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/steps/{step.run}")

    def take_in(self, extracts: DataFrame, most: int | None = None) -> int:
        """Take in the extracts that aren't in the history yet, oldest first and at most ``most``; how many those were.

        Rows of undated files, and rows without a key, are skipped.
        """
        path = F.col("_source_file_path")
        dated = snapshot_versions(extracts).where(all_present(self.keys))
        # One row for each extract date. The first and last path let the scan skip other extracts' files.
        landed = dated.groupBy(VERSION).agg(F.min(path).alias("first"), F.max(path).alias("last")).collect()
        steps = self._steps()
        taken = {step.extract_version for step in steps}
        late = min((row[VERSION] for row in landed if row[VERSION] not in taken), default=None)
        if late is None:
            return 0
        number = self._ledger().count()
        steps = [step for step in steps if step.extract_version < late]
        waiting = sorted((row for row in landed if row[VERSION] >= late), key=lambda row: row[VERSION])[:most]
        for row in waiting:
            number += 1
            rows = extracts.where(path.between(row["first"], row["last"]))
            steps.append(self._merge(rows, row[VERSION], steps[-1] if steps else None, number))
        return len(waiting)

    def _merge(self, extracts: DataFrame, version: dt.date, before: Row | None, number: int) -> Row:
        """Store what one extract does to the history, and commit it."""
        columns = [c for c in extracts.columns if c not in self.keys]
        tracked = [c for c in columns if c not in self.untracked]
        new = extract_rows(extracts, self.keys, self.prefer).where(F.col(VERSION) == F.lit(version))
        fresh = new.select(*self.keys, F.struct(*columns, F.lit(version).alias(START)).alias("new"))
        known = fresh.limit(0).withColumnRenamed("new", "old").withColumn("seen", F.lit(True))
        if before:
            known = self._known(self._step(before), fresh)

        def values(version: str) -> Column:
            return F.struct(*[F.col(f"{version}.`{c}`") for c in tracked])

        came, was = F.col("new").isNotNull(), F.col("old").isNotNull()
        status = (
            F.when(came & F.col("seen").isNull(), ADDED)
            .when(came & ~was, RETURNED)
            .when(came & values("new").eqNullSafe(values("old")), UNCHANGED)
            .when(came, CHANGED)
            .when(was, VANISHED)
            .otherwise(ABSENT)
        )
        run = uuid.uuid4().hex
        merged = fresh.join(known, self.keys, "full").withColumn("status", status)
        stored = write_table(
            merged.select(
                *self.keys,
                "status",
                F.when(F.col("status") == UNCHANGED, F.col("old")).otherwise(F.col("new")).alias("open"),
                F.when(F.col("status").isin(CHANGED, VANISHED), F.col("old")).alias("closed"),
            ),
            "extract_step",
            path=f"{self.target}/steps/{run}",
        )
        counts = {row["status"]: row["count"] for row in stored.groupBy("status").count().collect()}
        found = [counts.get(name, 0) for name in COUNTS[1:]]
        step = (number, run, before.run if before else None, version, sum(found[:-1]), *found)
        committed = self.spark.createDataFrame([step], LEDGER)
        committed.coalesce(1).write.mode("append").parquet(f"{self.target}/ledger")
        return Row(*committed.columns)(*step)

    def _known(self, step: DataFrame, fresh: DataFrame) -> DataFrame:
        """Every key seen before with its open version, in the columns that extracts have now."""
        had = set(step.schema["open"].dataType.names)
        fields = [
            (F.col(f"open.`{f.name}`") if f.name in had else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fresh.schema["new"].dataType.fields
        ]
        old = F.when(F.col("open").isNotNull(), F.struct(*fields))
        return step.select(*self.keys, old.alias("old"), F.lit(True).alias("seen"))

    def history(self) -> DataFrame:
        """All versions with ``__START_AT`` and ``__END_AT``, as if built from all extracts taken in."""
        steps = self._steps()
        if not steps:
            raise ValueError("no extract has been taken in")
        never = F.lit(None).cast("date")
        versions = self._step(steps[-1]).where("open IS NOT NULL").select(*self.keys, "open.*", never.alias(END))
        for step in steps:
            ended = F.lit(step.extract_version).alias(END)
            closed = self._step(step).where("closed IS NOT NULL").select(*self.keys, "closed.*", ended)
            versions = versions.unionByName(closed, allowMissingColumns=True)
        return versions

    def report(self) -> DataFrame:
        """What each extract added, brought back, changed, left alone and lost."""
        steps = [(step.run,) for step in self._steps()]
        return self._ledger().join(self.spark.createDataFrame(steps, "run string"), "run", "left_semi").select("extract_version", *COUNTS)
