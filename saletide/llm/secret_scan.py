"""Secrets in texts: known patterns, and tokens that read like random strings rather than words.

Two Markov models over characters are counted from labelled samples: what the
patterns matched stands for random strings, all other tokens for ordinary
identifiers.  A long token is a secret if the first model explains it clearly
better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import text_bytes, text_slices
from saletide.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
# Kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

# Tokens shorter than this hold too few characters to tell.
TOKEN_LENGTH = 16
# Least mean log-likelihood ratio per character of a secret.
LEAST_RATIO = 1.0
# Share of the random model that is uniform: secrets may use letters that no sample held.
UNIFORM = 0.5

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(_SYMBOLS) + 1
# Number of each character of a token; 0 stands for all others, which end tokens.
_STATE = np.zeros(256, dtype=np.int64)
_STATE[[ord(c) for c in _SYMBOLS]] = np.arange(1, STATES)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Number of the kind, start and end of all that the patterns match."""
    found = []
    if (":" in text or "=" in text) and any(name in text.lower() for name in ASSIGN_NAMES):
        found += [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(2, m.start(), m.end()) for m in HEX.finditer(text)]


def _pairs(data: np.ndarray) -> np.ndarray:
    states = _STATE[data]
    return states[:-1] * STATES + states[1:]


def _borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a text starts or ends before each byte, and after the last one."""
    borders = np.zeros(len(data) + 1, dtype=bool)
    borders[offsets] = True
    return borders


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows another in matched secrets, and in everything else."""
    counts = np.zeros((2, STATES * STATES), dtype=np.int64)
    for batch in text_slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        counts[0] += np.bincount(_pairs(data)[~_borders(data, offsets)[1:-1]], minlength=STATES * STATES)
        for text in batch.column("text").to_pylist():
            for kind, start, end in known_secrets(text or ""):
                value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                counts[1] += np.bincount(_pairs(np.frombuffer(value.encode(), dtype=np.uint8)), minlength=STATES * STATES)
    random, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(random), pa.array(pair), pa.array(counts[random, pair])],
                                     names=["random", "pair", "times"])


def random_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random against ordinary, counted over all texts."""
    found = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_transitions, "random long, pair long, times long")
             .groupBy("random", "pair").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros((2, STATES * STATES))
    counts[found["random"].to_numpy(), found["pair"].to_numpy()] = found["times"].to_numpy()
    # Some secrets are matched twice, by their name and by their digits.
    counts[0] = np.maximum(counts[0] - counts[1], 0)
    counts = counts.reshape(2, STATES, STATES)[:, 1:, 1:]
    even = 1 / (STATES - 1)
    ordinary, random = (counts + even) / (counts + even).sum(axis=2, keepdims=True)
    ratios = np.zeros((STATES, STATES))
    ratios[1:, 1:] = np.log((1 - UNIFORM) * random + UNIFORM * even) - np.log(0.999 * ordinary + 0.001 * even)
    return ratios


def random_tokens(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the start and end of each token that is likelier random; none reaches into another text."""
    inside = np.concatenate([[False], _STATE[data] > 0, [False]])
    borders = _borders(data, offsets)
    starts, ends = np.flatnonzero(inside[1:] & (~inside[:-1] | borders)), np.flatnonzero(inside[:-1] & (~inside[1:] | borders))
    long = ends - starts >= TOKEN_LENGTH
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts, ends
    total = np.concatenate([[0.0], np.cumsum(ratios.ravel()[_pairs(data)])])
    random = (total[ends - 1] - total[starts]) / (ends - starts - 1) >= LEAST_RATIO
    return starts[random], ends[random]


def _scanned(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends = random_tokens(data, offsets, ratios)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            more: dict[int, list[tuple[int, int]]] = {}
            for i, start, end in zip(owner.tolist(), starts.tolist(), ends.tolist()):
                before = int(np.count_nonzero((data[int(offsets[i]):start] & 0xC0) != 0x80))
                more.setdefault(i, []).append((before, before + end - start))
            spans = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                known = known_secrets(text or "")
                added = [(3, a, b) for a, b in more.get(i, []) if all(b <= s or e <= a for _, s, e in known)]
                spans.append([{"kind": KINDS[k], "start": a, "end": b}
                              for k, a, b in sorted(known + added, key=lambda x: (x[1], x[0]))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, "secrets"])
    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of each secret in ``text``.

    Spans are ordered by start, then by kind as in ``KINDS``; those of the patterns may
    overlap each other, random tokens overlap none.  Null and empty texts have none.
    A column that is already called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_scanned(random_ratios(docs)), f"{schema}, secrets {SPANS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` by its kind in brackets; overlapping ones become one. ``n_chars``, if there, follows."""
    spans = F.expr("""aggregate(secrets, cast(array() as array<struct<kind:string,start:int,end:int>>), (done, s) ->
        if(size(done) > 0 and s.start < element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct('kind', element_at(done, -1).kind,
                  'start', element_at(done, -1).start, 'end', greatest(s.end, element_at(done, -1).end)))),
           concat(done, array(s))))""")
    text = F.expr("""if(size(secrets) = 0, text, aggregate(secrets, struct('' as done, 0 as at),
        (x, s) -> struct(concat(x.done, substring(text, x.at + 1, s.start - x.at), '[', upper(s.kind), ']') as done, s.end as at),
        x -> concat(x.done, substring(text, x.at + 1))))""")
    clean = find_secrets(docs).withColumn("secrets", spans).withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, as counts, a digest of the patterns' matches and a list of all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
