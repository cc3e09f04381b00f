"""Byte-level BPE: encoding with padded matrices of pieces, and decoding."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import text_slices
from saletide.sources.tables import read_table

# Cuts a text into the pieces that are encoded one by one; part of the vocabulary's definition.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer pieces are merged one at a time with a heap: a matrix takes a round per merge.
LONG_PIECE = 128
# Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000
NO_PAIR = np.int64(2**31 - 1)


class Vocabulary:
    """Token bytes by rank, and a hash table from two neighbouring tokens to the token that they form."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        keys, values = (np.fromiter(x, np.int64, len(pairs)) for x in (pairs.keys(), pairs.values()))
        self.mask = 2 ** int(np.ceil(np.log2(4 * len(pairs) + 4))) - 1
        self.keys, self.values = np.full(self.mask + 1, -1), np.full(self.mask + 1, NO_PAIR)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            first = np.unique(np.where(free, slots, -1), return_index=True)[1]
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            left = np.setdiff1d(np.arange(len(keys)), first)
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self.mask
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) & self.mask

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours form, NO_PAIR if none; padding is -1."""
        keys = np.where((left < 0) | (right < 0), -2, left * self.size + right)
        slots = self._slots(keys)
        found = self.keys[slots]
        result = np.where(found == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            result[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return result

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """In each row of a padded matrix merge the leftmost pair of least rank, until no pair is left."""
        done, rows = ids, np.arange(len(ids))
        pairs = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        columns = np.arange(ids.shape[1])
        while True:
            at = pairs.argmin(axis=1)
            best = pairs[np.arange(len(rows)), at]
            going = best != NO_PAIR
            done[rows[~going], :ids.shape[1]] = ids[~going]
            if not going.any():
                return done
            rows, ids, pairs, at, best = rows[going], ids[going], pairs[going], at[going], best[going]
            shift = columns[None, :-1] + (columns[None, :-1] > at[:, None])
            ids = np.concatenate([np.take_along_axis(ids, shift, axis=1), np.full((len(ids), 1), -1)], axis=1)
            line = np.arange(len(ids))
            ids[line, at] = best
            pairs = np.concatenate([np.take_along_axis(pairs, np.minimum(shift[:, :-1], pairs.shape[1] - 1), axis=1),
                                    np.full((len(ids), 1), NO_PAIR)], axis=1) if pairs.shape[1] > 1 else np.full((len(ids), 1), NO_PAIR)
            pairs[line, at] = self.merged(ids[line, at], ids[line, at + 1])
            inner = at > 0
            pairs[line[inner], at[inner] - 1] = self.merged(ids[line[inner], at[inner] - 1], ids[line[inner], at[inner]])

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one piece of any length, in n log n steps."""
        ends = [i + 1 for i in range(len(piece))] + [len(piece)]
        before = list(range(-1, len(piece)))
        ranks, alive = self.ranks, [True] * len(piece)
        heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = ends[i]
            if not alive[i] or middle >= len(piece) or ends[middle] != end:
                continue
            alive[middle] = False
            ends[i] = end
            before[end] = i
            for a in (i, before[i]):
                if a >= 0 and ends[a] < len(piece):
                    stop = ends[ends[a]]
                    rank = ranks.get(piece[a:stop])
                    if rank is not None:
                        heapq.heappush(heap, (rank, a, stop))
        return [ranks[piece[i:ends[i]]] for i in range(len(piece)) if alive[i]]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ranks = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        whole, long = np.flatnonzero(ranks >= 0), np.flatnonzero((ranks < 0) & (sizes > LONG_PIECE))
        order, ids, counts = [whole], [ranks[whole]], [np.ones(len(whole), np.int64)]
        for i in long.tolist():
            merged = np.array(self.merge_long(pieces[i]))
            order, ids, counts = [*order, [i]], [*ids, merged], [*counts, [len(merged)]]
        # Pieces of up to four more bytes share a matrix.
        widths = np.where((ranks < 0) & (sizes <= LONG_PIECE), -(-sizes // 4) * 4, 0)
        for width in np.unique(widths[widths > 0]).tolist():
            members = np.flatnonzero(widths == width)
            for chunk in np.array_split(members, -(-len(members) * width // 200_000)):
                raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in chunk.tolist()]), dtype=np.uint8).reshape(-1, width)
                matrix = self.merge_rows(np.where(np.arange(width) < sizes[chunk, None], self.single[raw], -1))
                order, ids, counts = [*order, chunk], [*ids, matrix[matrix >= 0]], [*counts, (matrix >= 0).sum(axis=1)]
        found, order = np.concatenate(counts), np.concatenate(order).astype(np.int64)
        place = np.argsort(order)
        return np.concatenate(ids)[_gathered((np.cumsum(found) - found)[place], found[place])].astype(np.int32), found[place]


class _Numbered(dict):
    """Numbers pieces in the order in which they first come; ``new`` lists those not yet encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece.encode())
        return number


def _gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _encoded(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, split = shared.value, regex.compile(PIECES).findall
        numbers, ids, counts = _Numbered(), np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in text_slices(batches, "text", 500_000):
            if len(numbers) > REMEMBERED:
                numbers, ids, counts = _Numbered(), ids[:0], counts[:0]
            sizes, places = [], []
            for text in batch.column("text").to_pylist():
                pieces = split(text or "")
                sizes.append(len(pieces))
                places.append(np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)))
            new_ids, new_counts = vocabulary.encode_pieces(numbers.new)
            numbers.new = []
            ids, counts = np.concatenate([ids, new_ids]), np.concatenate([counts, new_counts])
            starts, place = np.cumsum(counts) - counts, np.concatenate(places)
            tokens = ids[_gathered(starts[place], counts[place])]
            ends = np.concatenate([[0], np.cumsum(counts[place])])[np.concatenate([[0], np.cumsum(sizes)])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))],
                                             names=[*batch.schema.names, "ids"])
    return run


def _decoded(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            # A few rows at a time: the bytes' indices take eight times the text.
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                ids = pc.fill_null(part.column("ids"), []).cast(pa.large_list(pa.int32()))
                counts = pc.list_value_length(ids).to_numpy()
                tokens = ids.flatten().to_numpy()
                lengths = vocabulary.lengths[tokens]
                data = vocabulary.bytes[_gathered(vocabulary.starts[tokens], lengths)]
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])
    return run


def _with_column(table: DataFrame, name: str, kind: str, run) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
    return table.mapInArrow(run, f"{schema}, {name} {kind}")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of ``text``; null and empty texts have none. An older ``ids`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return _with_column(docs.drop("ids").withColumn("text", F.col("text").cast("string")), "ids", "array<int>", _encoded(shared))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null stands for none. An older ``decoded`` is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return _with_column(encoded.drop("decoded"), "decoded", "binary", _decoded(shared))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and ``decoded`` at once, as ``decode`` after ``encode`` would, but in one pass and one process per task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoded, decoded = _encoded(shared), _decoded(shared)
    docs = docs.drop("ids", "decoded").withColumn("text", F.col("text").cast("string"))
    return _with_column(docs, "ids array<int>, decoded", "binary", lambda batches: decoded(encoded(batches)))


def multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary for many languages in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    coded = round_trip(read_table(spark, root, "documents").select("doc_id", "text"), multilingual_vocabulary())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_corpus(docs: DataFrame) -> DataFrame:
    """Every document as token ids, with a check that they decode to its text."""
    same = F.col("decoded").eqNullSafe(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    return round_trip(docs, multilingual_vocabulary()).withColumn("intact", same).drop("text", "decoded")
