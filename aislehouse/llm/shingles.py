"""Word shingles of many documents at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from aislehouse.llm.hashing import BASE, NOT_SPACE, HashedTexts, mix64


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; a null text or one without words has none.
    """
    hashed = HashedTexts(texts, NOT_SPACE)
    hashes = hashed.spans(hashed.starts, hashed.stops)
    n = max(len(hashes) - words + 1, 0)
    with np.errstate(over="ignore"):
        rolled = np.zeros(n, np.uint64)
        for k in range(words):
            rolled = (rolled + hashes[k : k + n]) * np.uint64(BASE)
        rolled = mix64(rolled)
    out = []
    for a, b in zip(hashed.first[:-1].tolist(), hashed.first[1:].tolist()):
        if b - a >= words:
            ordered = np.sort(rolled[a : b - words + 1])
            out.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    whole = (whole + h) * np.uint64(BASE)
            out.append(mix64(whole))
    return out
