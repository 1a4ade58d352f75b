"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers encode a space and the text. The byte offsets at which tokens
end lead to the tokens' positions; offsets that both have cut the two lists of
ids into groups of the same bytes. In a group, tokens that end together are
linked. Texts are aligned part by part, at spaces that neither tokenizer joins
to what stands before them, and a part that a task saw before isn't aligned again.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislehouse.llm.batches import free_name, map_texts
from aislehouse.llm.byte_tokens import ByteTokenizer
from aislehouse.llm.parts import PartTable, column, joined, spaced_parts, summed, without, worker_table
from aislehouse.sources.tables import write_table

#: Distinct pairs of ids whose counts every task gets, the most frequent ones: less than 100 bytes each.
SENT_PAIRS = 1 << 20
SLICE = 1 << 19
#: Memory for remembered parts. More of it hardly saves time, as parts are aligned quickly.
REMEMBERED_BYTES = 20 << 20


def _bounds(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start in all their items, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _part_aligner(byte_file: str, piece_file: str) -> PartTable:
    """Aligns texts. A part's row has its groups as text, how many they are, the numbers of ids, and the ids of each link.

    ``lost`` marks a part that its tokens don't restore, whose row is empty.
    """
    from sentencepiece import SentencePieceProcessor

    first = ByteTokenizer(byte_file, plain=True, room=0)
    second = SentencePieceProcessor(model_file=piece_file)
    pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    raw = pa.array([bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
    b_sizes = pc.binary_length(raw).to_numpy().astype(np.int64)
    # What encodes a space that ends a text: without its first space, that part would be an empty text.
    space = [second.piece_to_id("▁")]
    # Every id with each mark that can follow it.
    marked = pa.array([f"{i}{mark}" for i in range(max(len(first.lengths), len(raw))) for mark in ("", ",", "|", ";")])

    def encode(parts: list[str]) -> pa.Table:
        encoded = first.encode(parts)
        found = second.encode([part[1:] for part in parts], num_threads=1)
        found = [space if part == " " else ids for part, ids in zip(parts, found)]
        a, n_a = encoded.flatten().to_numpy(), np.diff(encoded.offsets.to_numpy())
        n_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int32, n_b.sum())
        restored = pc.binary_join(pa.ListArray.from_arrays(pa.array(_bounds(n_b)), raw.take(pa.array(b))), b"")
        lost = pc.not_equal(restored, pa.array(parts, pa.string()).cast(pa.binary())).to_numpy(zero_copy_only=False)
        if lost.any():
            a, b = a[~np.repeat(lost, n_a)], b[~np.repeat(lost, n_b)]
            n_a, n_b = np.where(lost, 0, n_a), np.where(lost, 0, n_b)
        # Both kinds of tokens restore the parts, so their ends in all parts in a row can be compared.
        _, last_a, last_b = np.intersect1d(np.cumsum(first.lengths[a]), np.cumsum(b_sizes[b]), assume_unique=True, return_indices=True)
        ends = np.searchsorted(last_a, _bounds(n_a)).astype(np.int32)
        a_mark, b_mark = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        a_mark[last_a], b_mark[last_b] = 2, 3
        b_mark[last_b[ends[1:][np.diff(ends) > 0] - 1]] = 0
        # In the text, a group's ids of one kind follow those of the other.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - np.diff(last_b, prepend=-1), np.diff(last_a, prepend=-1))] = 4 * a + a_mark
        order[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = 4 * b + b_mark
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(_bounds(n_a + n_b)), marked.take(pa.array(order))), "")
        pairs = pa.StructArray.from_arrays([pa.array(a[last_a]), pa.array(b[last_b])], names=["a", "b"])
        return pa.table(
            {
                "groups": texts,
                "n_groups": pa.array(np.diff(ends), pa.int64()),
                "lost": pa.array(lost, pa.bool_()),
                "n_a": pa.array(n_a, pa.int64()),
                "n_b": pa.array(n_b, pa.int64()),
                "links": pa.ListArray.from_arrays(pa.array(ends), pairs),
            }
        )

    return PartTable(lambda texts: spaced_parts(texts, led=True), encode, REMEMBERED_BYTES)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Add the alignment of each text's tokens by a byte-level tokenizer (a) and a piece vocabulary (b).

    New columns, which replace others of their names: ``n_a`` and ``n_b``, the
    numbers of tokens; ``n_groups`` and ``groups``, their ids as ``a1,a2|b1;a3|b2,b3``; ``links``, the
    ids of linked tokens. A text that is null, empty or not restored by both
    kinds of tokens has none. Names of special tokens in a text are plain text.
    """

    def aligner() -> PartTable:
        return worker_table(f"{byte_file} {piece_file}", lambda: _part_aligner(byte_file, piece_file))

    def compute(texts: pa.StringArray) -> list:
        table = aligner()
        rows, first = table(texts)
        if column(rows, "lost").true_count:
            lost = summed(column(rows, "lost").to_numpy(zero_copy_only=False), first) > 0
            rows, first = table(without(texts, lost))
        counts = [summed(column(rows, name).to_numpy(), first) for name in ("n_a", "n_b", "n_groups")]
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), column(rows, "groups")), ";")
        return [*counts, groups, joined(column(rows, "links"), first)]

    columns = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int>>"
    # Idle workers would keep what they remember while the links are counted.
    return map_texts(docs, text, columns, compute, limit=SLICE, arrow=True, after=lambda: aligner().forget())


def count_links(rows: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Replace each row's ``links`` by what all rows' links say of them.

    A pair of ids counts as often as it is linked in any row. New columns:
    ``n_links``; ``n_best``, links whose pair no other pair with the same b exceeds;
    ``count_sum``, the sum of the links' counts. The links of the ``sent_pairs`` most frequent
    pairs stay in their tasks, which get a table of these pairs; only links of rarer pairs are shuffled.
    """
    row = free_name(rows, "row")
    n_links = F.coalesce(F.array_size("links"), F.lit(0)).cast("long")
    stored = write_table(rows.withColumn(row, F.monotonically_increasing_id()).withColumn("n_links", n_links), "links")
    counts = stored.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy("b"))
    pairs = write_table(counts.withColumn("best", (F.col("n") == most).cast("long")), "link_counts")
    links = stored.select(row, F.inline("links"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy(row).agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))

    # No two pairs are equal in this order, so every use of these tables cuts them at the same pair.
    ranked = pairs.orderBy(F.desc("n"), "a", "b")
    sums = summed(links.join(F.broadcast(ranked.limit(sent_pairs)), ["a", "b"]))
    if pairs.count() > sent_pairs:
        rare = links.join(F.broadcast(ranked.limit(sent_pairs).select("a", "b")), ["a", "b"], "left_anti")
        both = sums.unionByName(summed(rare.join(pairs, ["a", "b"])))
        sums = both.groupBy(row).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = stored.drop("links", "n_best", "count_sum")
    return kept.join(sums, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])
