"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

A text is cut into the pieces with the largest sum of log scores (Viterbi). All
matches of pieces are found by walking a double-array trie from every character
of a batch at once. Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislehouse.llm.batches import map_texts
from aislehouse.llm.parts import PartTable, column, joined, spaced_parts, worker_table

MARKER = "▁"
#: How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0
SLICE = 4 << 20


@dataclass
class Trie:
    """A double-array trie: from node n, byte b leads to ``base[n] + b`` if ``check`` names n there."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[bytes]) -> Trie:
        """A trie whose ``value`` is a key's position, or -1 at nodes where no key ends."""
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i, key in enumerate(keys):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = i
        size = 4 * len(children) + 4096
        base, check, value = [np.full(size, -1, np.int32) for _ in range(3)]
        taken = bytearray(size)
        taken[0], place = 1, {0: 0}
        # Where the search for a node with so many children starts: what lies before was too full for one.
        free = [1] * 257
        for node, after in enumerate(children):
            at = place[node]
            value[at] = ends.get(node, -1)
            if not after:
                continue
            lowest, width = min(after), len(after)
            start = max(free[width], lowest)
            while any(taken[start - lowest + byte] for byte in after):
                start += 1
            free[width] = start
            base[at] = start - lowest
            for byte, child in after.items():
                place[child] = start - lowest + byte
                taken[place[child]] = 1
                check[place[child]] = at
            if start > size - 600:
                raise ValueError("the trie is too sparse for its table")
        return cls(base, check, value)


@dataclass
class PieceCodec:
    """A vocabulary's pieces as bytes (a space stands for the white-space marker), their log scores, and their trie."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    keys: np.ndarray

    @classmethod
    def build(cls, pieces: Sequence[str], scores: Sequence[float], byte_ids: Sequence[int], silent: Sequence[int] = ()) -> PieceCodec:
        """From all pieces by id; ``byte_ids`` has the id of each byte value, ``silent`` those of control pieces."""
        raw = [piece.replace(MARKER, " ").encode() for piece in pieces]
        for byte, i in enumerate(byte_ids):
            raw[i] = bytes([byte])
        for i in silent:
            raw[i] = b""
        keys = np.setdiff1d(np.arange(len(raw)), [*byte_ids, *silent])
        return cls(raw, np.asarray(scores, float), np.asarray(byte_ids), Trie.build([raw[i] for i in keys]), keys)

    def encode_parts(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all parts in a row, and each part's first position in them (one more at the end)."""
        if not parts:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        raw = [part.encode("utf-8", "surrogatepass") for part in parts]
        data = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        sizes = np.array([len(r) for r in raw], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        ends = begins + sizes
        within = np.repeat(np.arange(len(raw)), sizes + 1)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        widths = np.diff(np.append(chars, len(data)))
        inside = chars < ends[within[chars]]
        chars, widths = chars[inside], widths[inside]
        starts, stops, ids = [], [], []
        known = np.zeros(len(data), bool)
        width_at = np.zeros(len(data), np.int64)
        width_at[chars] = widths
        at, node, limit, n = chars, np.zeros(len(chars), np.int32), ends[within[chars]], 0
        while len(at):
            going = at + n < limit
            at, node, limit = at[going], node[going], limit[going]
            after = self.trie.base[node] + data[at + n]
            going = (after >= 0) & (self.trie.check[after] == node)
            at, node, limit, n = at[going], after[going], limit[going], n + 1
            found = self.trie.value[node] >= 0
            starts.append(at[found])
            stops.append(at[found] + n)
            ids.append(self.keys[self.trie.value[node[found]]])
            known[at[found][width_at[at[found]] == n]] = True
        lost = ~known[chars]
        start = np.concatenate([*starts, chars[lost]])
        stop = np.concatenate([*stops, chars[lost] + widths[lost]])
        piece = np.concatenate([*ids, np.full(lost.sum(), -1)]).astype(np.int64)
        score = np.where(piece < 0, self.scores[self.keys].min() - UNKNOWN_PENALTY, self.scores[piece])
        depth = stop - begins[within[start]]
        order = np.lexsort((start, stop, depth))
        start, stop, piece, score, depth = (x[order] for x in (start, stop, piece, score, depth))
        best, back = np.zeros(len(data) + 1), np.zeros(len(data) + 1, np.int64)
        target = np.flatnonzero(np.concatenate([[True], stop[1:] != stop[:-1]])) if len(stop) else stop
        cuts = np.searchsorted(depth[target], np.arange(1, depth[-1] + 2)).tolist() if len(stop) else [0]
        edges = np.append(target, len(stop))
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                lo, hi = edges[a], edges[b]
                reached = best[start[lo:hi]] + score[lo:hi]
                runs = edges[a:b] - lo
                most = np.maximum.reduceat(reached, runs)
                top = np.where(reached == np.repeat(most, np.diff(edges[a : b + 1])), np.arange(lo, hi), len(stop))
                best[stop[edges[a:b]]], back[stop[edges[a:b]]] = most, np.minimum.reduceat(top, runs)
        used, at, origin = [], ends[sizes > 0], begins[sizes > 0]
        while len(at):
            used.append(back[at])
            at = start[used[-1]]
            at, origin = at[at > origin], origin[at > origin]
        path = np.concatenate(used) if used else np.zeros(0, np.int64)
        path = path[np.argsort(start[path])]
        repeats = np.where(piece[path] < 0, stop[path] - start[path], 1)
        out = np.repeat(piece[path], repeats)
        where = np.repeat(start[path] - np.cumsum(repeats) + repeats, repeats) + np.arange(len(out))
        out[out < 0] = self.byte_ids[data[where[out < 0]]]
        return out.astype(np.int32), np.searchsorted(where, np.append(begins, len(data)))

    def table(self) -> PartTable:
        """Encodes texts; each starts as if after a space, a null or empty one has no pieces."""

        def encode(parts: list[str]) -> pa.Table:
            ids, first = self.encode_parts(parts)
            return pa.table({"ids": pa.ListArray.from_arrays(first.astype(np.int32), ids)})

        return PartTable(lambda texts: spaced_parts(texts, led=True), encode, room=200 << 20)


def decoded(pieces: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes that each list of piece ids stands for, without the space that encoding put in front."""
    bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
    found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces.take(ids.flatten()))
    whole = pc.binary_join(found, b"")
    return pc.if_else(pc.starts_with(whole, b" "), pc.binary_replace_slice(whole, 0, 1, b""), whole)


def decode(pieces: pa.BinaryArray, ids: pa.ListArray) -> list[str]:
    """The text of each list of piece ids."""
    return [text.decode("utf-8", "replace") for text in decoded(pieces, ids).to_pylist()]


def load_codec(model_file: str) -> PieceCodec:
    """Read a SentencePiece model whose pieces are ordered by frequency.

    A piece's log score follows from its rank by Zipf's law, since the merge
    ranks stored with such pieces aren't probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    silent = [i for i in range(len(pieces)) if model.is_control(i) or model.is_unknown(i)]
    ranked = np.setdiff1d(np.arange(len(pieces)), [*byte_ids, *silent])
    chances = 1 / np.arange(1, len(ranked) + 1)
    scores = np.zeros(len(pieces))
    scores[ranked] = np.log(chances / chances.sum())
    return PieceCodec.build(pieces, scores, byte_ids, silent)


def encode_texts(docs: DataFrame, codec: PieceCodec, text: str = "text", check: bool = False) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces``; columns of these names are replaced, all others stay.

    With ``check``, the ids are decoded too, and ``restored`` says whether that
    gives the text again; for a null text, whether it gives an empty one.
    """
    fields = (codec.pieces, codec.scores, codec.byte_ids, vars(codec.trie), codec.keys)
    sent = docs.sparkSession.sparkContext.broadcast(fields)
    mark = f"pieces {zlib.crc32(repr((codec.pieces, codec.scores.tolist())).encode())}"

    def make() -> PartTable:
        pieces, scores, byte_ids, trie, keys = sent.value
        return PieceCodec(pieces, scores, byte_ids, Trie(**trie), keys).table()

    def compute(texts: pa.StringArray) -> list:
        rows, first = worker_table(mark, make)(texts)
        ids = joined(column(rows, "ids"), first)
        same = [pc.equal(decoded(pa.array(sent.value[0]), ids), pc.fill_null(texts, "").cast(pa.binary()))] if check else []
        return [ids, pc.list_value_length(ids), *same]

    columns = "piece_ids array<int>, n_pieces int" + ", restored boolean" * check
    return map_texts(docs, text, columns, compute, limit=SLICE, arrow=True)


def decode_texts(docs: DataFrame, codec: PieceCodec, text: str = "text") -> DataFrame:
    """Set ``text`` to the text that ``piece_ids`` stand for; null ids give an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(codec.pieces)
    return map_texts(docs, "piece_ids", f"{text} string", lambda ids: [decode(pa.array(sent.value), ids)], limit=SLICE, arrow=True)
