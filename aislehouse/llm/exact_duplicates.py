"""Exact duplicates of texts, found through an index of live digests behind a cuckoo filter.

Each task keeps the digests that it is working on in such an index and merges
equal ones as they arrive, first where the documents are read, then where all
copies of a digest meet. Digests that are done leave the index, so that its size
stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.sources.tables import write_table

SPACE = " \t\n\x0b\x0c\r"
SLOTS = 4
MOST_KICKS = 200
#: Live digests that a task holds at most.
LIVE = 200_000


class CuckooFilter:
    """A set of digests as 16-bit fingerprints, each in one of two buckets of four slots.

    ``has`` may be true for a digest that isn't there, never false for one that is.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self.mask = buckets - 1
        self.buckets: list[list[int]] = [[] for _ in range(buckets)]

    def _homes(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big")
        home = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, home, self._other(mark, home)

    def _other(self, mark: int, home: int) -> int:
        return home ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def has(self, digest: bytes) -> bool:
        mark, a, b = self._homes(digest)
        return mark in self.buckets[a] or mark in self.buckets[b]

    def insert(self, digest: bytes) -> bool:
        """Add a digest; false if no slot could be freed, and the filter must be built anew with more buckets."""
        mark, a, b = self._homes(digest)
        home = a if len(self.buckets[a]) <= len(self.buckets[b]) else b
        for kick in range(MOST_KICKS):
            if len(self.buckets[home]) < SLOTS:
                self.buckets[home].append(mark)
                return True
            slot = kick % SLOTS
            mark, self.buckets[home][slot] = self.buckets[home][slot], mark
            home = self._other(mark, home)
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest that was inserted."""
        mark, a, b = self._homes(digest)
        self.buckets[a if mark in self.buckets[a] else b].remove(mark)


class DigestIndex:
    """Live digests with the copies counted so far and the best of them (code points, least id)."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, tuple[int, int, int]] = {}

    def add(self, digest: bytes, copies: int, chars: int, doc: int) -> None:
        """Count copies of a digest; a hit of the filter is verified against the stored digests."""
        if self.filter.has(digest) and digest in self.stored:
            before, most, keep = self.stored[digest]
            if (chars, -doc) < (most, -keep):
                chars, doc = most, keep
            self.stored[digest] = (before + copies, chars, doc)
            return
        self.stored[digest] = (copies, chars, doc)
        if not self.filter.insert(digest):
            self._resize()

    def _resize(self) -> None:
        buckets = 2 * len(self.filter.buckets)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.insert, self.stored)):
                return
            buckets *= 2

    def take(self, digests: Iterable[bytes]) -> pa.RecordBatch:
        """Remove digests from the index and return their rows."""
        rows = []
        for digest in digests:
            self.filter.delete(digest)
            rows.append((digest, *self.stored.pop(digest)))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["digest", "copies", "chars", "doc"])


def merge_digests(batches: Iterable[pa.RecordBatch], ordered: bool = False) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digests. In ``ordered`` rows, only a batch's last digest can come again."""
    index = DigestIndex()
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("digest", "copies", "chars", "doc"))):
            index.add(*row)
        if ordered and batch.num_rows:
            last = row[0]
            yield index.take([digest for digest in index.stored if digest != last])
        elif len(index.stored) > LIVE:
            yield index.take(list(index.stored))
    yield index.take(list(index.stored))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Of equal texts the one with the most code points stays, then the least id.
    Returns a row for each document: its id, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). A null text counts as empty. The ids are integers; rows
    without one are left out, rows that repeat one count each. Other columns
    are not read.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    digests = write_table(
        docs.where(F.col(doc_id).isNotNull()).select(
            F.col(doc_id).cast("long").alias("doc"),
            F.unhex(F.sha2(F.translate(raw, SPACE, ""), 256)).alias("digest"),
            F.length(raw).cast("long").alias("chars"),
        ),
        "digests",
    )
    schema = "digest binary, copies long, chars long, doc long"
    groups = (
        digests.withColumn("copies", F.lit(1).cast("long"))
        .mapInArrow(merge_digests, schema)
        .repartition("digest")
        .sortWithinPartitions("digest")
        .mapInArrow(lambda batches: merge_digests(batches, ordered=True), schema)
    )
    return (
        digests.select("doc", "digest")
        .join(groups.select("digest", "copies", F.col("doc").alias("keep_id")), "digest")
        .select(
            F.col("doc").alias(doc_id),
            "keep_id",
            F.col("copies").alias("group_size"),
            (F.col("doc") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
