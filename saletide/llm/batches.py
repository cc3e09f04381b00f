"""Arrow batches as numpy arrays: bounded slices, raw text bytes and hashed words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that separate words: space and the ASCII controls tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Lower-cases A-Z and leaves every other byte, so UTF-8 text stays valid.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Bytes of a word that are hashed together with all other words; longer words go one by one.
LONG_WORD = 64


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``max_bytes`` of text, or a single longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Python workers live on between tasks; what they no longer use goes back to the machine.
        del batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, eight bytes of all spans at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
    active = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    at = 0
    while len(active):
        left = lengths[active] - at
        chunk = eight[starts[active] + at] & masks[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] ^ chunk) + np.uint64(at + 1)
        at += 8
        active = active[left > 8]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of every text, and how many words come before each text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACES[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:]
    last = inside[:-1] & (~inside[1:] | first[1:])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)
