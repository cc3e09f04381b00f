"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes, so places where tokens of both end cut a text into
groups that hold the same bytes on either side.  The two tokens that end at such a place
are linked; how often a pair is linked over the whole corpus tells which tokens of one
vocabulary stand for which of the other.  Each different text is encoded once, however
many documents hold it, and counts as often as it occurs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import text_slices
from saletide.llm.byte_pairs import PIECES
from saletide.llm.components import broadcast_if_small
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# A text that more than one in so many documents hold is hot; so there are fewer hot texts than this.
MOST_HOT_TEXTS = 1_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and all others as characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _joined_names(names: list[str], last: str) -> list[str]:
    """Each id as written inside a list, then each as written at the end of one."""
    return [f"{n}," for n in names] + [f"{n}{last}" for n in names]


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        described, of = json.loads(byte_level), _byte_of_character()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.a_lengths[i] = len(token)
        self.b_bytes = [bytes([int(self.b.IdToPiece(i)[3:5], 16)]) if self.b.IsByte(i) else self.b.IdToPiece(i).replace("▁", " ").encode()
                        for i in range(self.b.GetPieceSize())]
        self.b_lengths = np.array([*map(len, self.b_bytes)])
        self.names = _joined_names([*map(str, range(len(self.a_lengths)))], "|") + _joined_names([*map(str, range(len(self.b_bytes)))], ";")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B, both empty where they don't hold the bytes of a space and the text."""
        a, b = [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1)):
            same = text != "" and b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + text.encode()
            a.append(self.a.encode_ordinary(" " + text) if same else [])
            b.append(ids if same else [])
        return a, b


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def align(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """Measures of each text, its groups as text, and its linked pairs of ids with how often each is linked."""
    a, b = pair.encode(texts)
    counts = [np.array([*map(len, ids)]) for ids in (a, b)]
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64) for side in (a, b))
    # Both sides of a text have as many bytes, so places in all texts together agree.
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    at_a, at_b = np.flatnonzero(np.isin(a_ends, b_ends)), np.flatnonzero(np.isin(b_ends, a_ends))
    row = np.repeat(np.arange(len(texts)), counts[0])[at_a]
    groups = np.bincount(row, minlength=len(texts))

    # Tokens in the order group, side, place; the last one of a side ends its list.
    sizes = [np.diff(at, prepend=-1) for at in (at_a, at_b)]
    order = np.argsort(np.concatenate([np.repeat(np.arange(len(at)) * 2 + side, sizes[side]) for side, at in enumerate((at_a, at_b))]), kind="stable")
    a_names, b_names = a.copy(), b + 2 * len(pair.a_lengths)
    a_names[at_a] += len(pair.a_lengths)
    b_names[at_b] += len(pair.b_lengths)
    names = np.concatenate([a_names, b_names])[order].tolist()
    ends = np.cumsum(counts[0] + counts[1]).tolist()
    digests = [hashlib.sha256("".join(map(pair.names.__getitem__, names[i:j]))[:-1].encode()).hexdigest() if j > i else ""
               for i, j in zip([0, *ends], ends)]

    linked = np.stack([row, a[at_a] << 32 | b[at_b]])
    by_row = np.lexsort(linked[::-1])
    linked = linked[:, by_row]
    first = np.flatnonzero(np.any(np.diff(linked, axis=1, prepend=-1) != 0, axis=0))
    starts = np.searchsorted(linked[0][first], np.arange(len(texts) + 1)).astype(np.int32)
    times = np.diff(first, append=linked.shape[1])
    pairs = [pa.ListArray.from_arrays(pa.array(starts), pa.array(v)) for v in (linked[1][first], times)]
    return {"n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(groups), "n_links": pa.array(groups),
            "groups_sha256": pa.array(digests, pa.string()), "pairs": pairs[0], "times": pairs[1]}


def _aligned(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _loaded(*shared.value)
        for batch in text_slices(batches, "text", 500_000):
            found = align(pair, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("copies"), *found.values()], names=["digest", "copies", *found])
    return run


def _to_copies(docs: DataFrame, texts: DataFrame, documents: int) -> DataFrame:
    """Join what is known of each text (``digest``, ``copies``) to its documents; texts with very many copies are broadcast."""
    hot = F.broadcast(texts.where(F.col("copies") > documents / MOST_HOT_TEXTS))
    rest = texts.where(F.col("copies") <= documents / MOST_HOT_TEXTS)
    return docs.join(hot, "digest").unionByName(docs.join(hot.select("digest"), "digest", "left_anti").join(rest, "digest"))


def align_tokens(docs: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Alignment of every row of ``docs`` (``doc_id``, ``text``), and the counts of all linked pairs of ids.

    The first table has the numbers of tokens, groups and links of each document, how many
    of its links are the most frequent of their B id (``n_best``, ties included) and the sum
    of their counts; ``groups_sha256`` is a digest of the groups.  The second has ``a_id``,
    ``b_id``, ``links`` and ``best``.  Null and empty texts, and texts that B normalises to
    other bytes, have no tokens: zeros and an empty digest.  Repeated rows stay and all
    count.  ``folder`` holds the vocabularies, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    copies = docs.groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    numbers = ", ".join(f"{name} long" for name in MEASURES)
    texts = materialize_table(copies.mapInArrow(
        _aligned(shared), f"digest string, copies long, {numbers}, groups_sha256 string, pairs array<long>, times array<long>"), "aligned")

    linked = texts.select("digest", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("digest", "copies", "link.*")
    counts = linked.groupBy("pairs").agg(F.sum(F.col("times") * F.col("copies")).alias("links"))
    counts = materialize_table(counts.withColumn("b_id", F.col("pairs").bitwiseAND(F.lit(2**32 - 1))), "pair-counts")
    # One row per B id at most.
    highest = F.broadcast(counts.groupBy("b_id").agg(F.max("links").alias("most")))
    counts = materialize_table(counts.join(highest, "b_id").select("pairs", "links", (F.col("links") == F.col("most")).alias("best")), "pair-counts")
    sums = linked.join(broadcast_if_small(counts), "pairs").groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    measured = materialize_table(texts.drop("pairs", "times").join(sums, "digest", "left").fillna(0, ["n_best", "count_sum"]), "measured")

    documents = measured.agg(F.sum("copies")).first()[0] or 0
    joined = _to_copies(docs.select("doc_id", F.sha2("text", 256).alias("digest")), measured, documents)
    return (joined.select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"),
            counts.select(F.shiftright("pairs", 32).alias("a_id"), F.col("pairs").bitwiseAND(F.lit(2**32 - 1)).alias("b_id"), "links", "best"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_tokens(read_table(spark, root, "documents"))[0]
