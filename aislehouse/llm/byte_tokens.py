"""A byte-level tokenizer of the tokenizers library, for many short parts of texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from aislehouse.llm.parts import REMEMBERED_BYTES, SPACES, PartTable, ahead_of_marks, column, joined

#: Parts encoded as one text, which saves a quarter of the time, and texts encoded in one call, which bounds the memory.
RUN = 20
CALL = 1000


def _runs(parts: Sequence[str]) -> Iterator[str]:
    """Parts in a row as texts that fall into these parts again."""
    held: list[str] = []
    for part in parts:
        if held and (len(held) == RUN or part[:1] not in SPACES or held[-1][-1:] in SPACES):
            yield "".join(held)
            held = []
        held.append(part)
    if held:
        yield "".join(held)


class ByteTokenizer:
    """Ids of parts of texts, as ``parts.spaced_parts`` cuts them.

    The names of special tokens in a text become those tokens, unless they count as ``plain`` text.
    ``room`` is the memory for remembered parts.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False, room: int = REMEMBERED_BYTES) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each id's text: a piece has one character for each.
        self.lengths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = [len(piece) for piece in vocabulary]

        self.table = PartTable(ahead_of_marks, self._encode, room)

    def encode(self, parts: Sequence[str]) -> pa.ListArray:
        """The ids of each part."""
        rows, first = self.table(pa.array(parts, pa.string()))
        return joined(column(rows, "ids"), first)

    def _encode(self, parts: Sequence[str]) -> pa.Table:
        """The ids of parts of parts. Where one ends follows from the bytes that the ids stand for."""
        found = [np.zeros(0, np.int32)]
        for runs in batched(_runs(parts), CALL):
            found += [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(list(runs), add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.cumsum([0, *(len(part.encode()) for part in parts)], dtype=np.int64)
        first = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))})
