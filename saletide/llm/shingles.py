"""Sets of hashed word shingles."""

from __future__ import annotations

import numpy as np

from saletide.llm.batches import LOWER, hash_spans, mix, word_spans

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` consecutive words of each text, as 64-bit hashes.

    A-Z count as lower case.  A text with fewer words has one shingle, its whole
    word sequence; a text without words has none.
    """
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
        for place, part in enumerate(parts):
            total = mix(total ^ part) * _PLACES[place % len(_PLACES)]
        return mix(total)

    count = max(0, len(words) - width + 1)
    rolling = joined([words[i:i + count] for i in range(width)]) if count else words[:0]
    sets = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolling[a:b - width + 1]))
        elif b > a:
            sets.append(joined([words[i:i + 1] for i in range(a, b)]))
        else:
            sets.append(words[:0])
    return sets
