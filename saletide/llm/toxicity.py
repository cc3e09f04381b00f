"""Toxicity scores from class-conditional Kneser-Ney models over the characters of words.

One model is counted over toxic texts and one over ordinary texts.  Both back off
to the same continuation counts, gathered over all texts, so an expression that is
rare in either class says nothing until the classes really differ.  A text's score
comes from its log-likelihood ratio per word, that of telling words apart from that of
words which only lean to one class, turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import LOWER, mix, text_bytes, text_slices
from saletide.llm.components import broadcast_if_small
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# Bytes of a word that predict the next one, the word's start included.
CONTEXT = 5
DISCOUNT = 0.75
# A gram counts as used differently if its toxic count is off by so many standard errors.
ERRORS = 3.0
# Natural logarithms of the differences in likelihood from which a word leans to one class
# and from which it tells the class.  Texts of other lengths or topics differ by less.
LEANING, TELLING = 1.0, 2.0
# Least difference of a single gram that adds to its word's.
LEAST_GRAM_RATIO = 0.2
# Up to so many ratios are sent to every executor, 16 bytes each; more are joined with the texts' words.
MOST_RATIOS = 2_000_000
# At most this many texts turn ratios into probabilities; they are none of those counted.
CALIBRATION_ROWS = 20_000
# A context's bytes fill the low end of a key, its length the bits above.
_LENGTH_BIT = 8 * (CONTEXT + 1)

# Bytes inside words: digits, ASCII letters and all of UTF-8 beyond ASCII; others separate words.
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
RATIOS = ["telling", "leaning"]
_LETTERS = np.where(_INSIDE, LOWER, ord(" ")).astype(np.uint8)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each byte of each word with what precedes it in the word, and the text each belongs to."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    padded = np.full(len(data) + len(offsets) - 1 + 8, ord(" "), dtype=np.uint8)
    padded[8 + np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = _LETTERS[data]
    # Each text ends with a separator, and eight more come before the first one.
    place = np.arange(len(padded))
    gap = padded == ord(" ")
    since = place[8:] - np.maximum.accumulate(np.where(gap, place, 0))[7:-1]
    last = np.ndarray(shape=(len(owner),), dtype=">u8", buffer=padded, offset=1, strides=(1,)).astype(np.uint64)
    length = np.minimum(since, CONTEXT).astype(np.uint64)
    keys = last & ((np.uint64(1) << (np.uint64(8) * (length + np.uint64(1)))) - np.uint64(1)) | length << np.uint64(_LENGTH_BIT)
    word = ~(gap[8:] & (since == 1))
    return keys[word], owner[word]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts hold each gram, summed over many texts before it is passed on."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        counts = np.stack([np.bincount(at, np.concatenate([c[i] for _, c in held]), len(keys)) for i in (0, 1)])
        return keys, counts

    def rows() -> pa.RecordBatch:
        keys, counts = summed()
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)],
                                          names=["gram", "toxic", "other"])

    for batch in text_slices(batches, "text"):
        keys, owner = _grams(*text_bytes(batch.column("text")))
        # Once per text, so that one long or repetitive text doesn't speak for its class.
        once = np.unique(mix(keys) ^ mix(owner.astype(np.uint64)), return_index=True)[1]
        keys, owner = keys[once], owner[once]
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[owner] == 1
        keys, at = np.unique(keys, return_inverse=True)
        held.append((keys, np.stack([np.bincount(at, toxic, len(keys)), np.bincount(at, ~toxic, len(keys))])))
        if len(held) >= 8:
            held = [summed()]
            if len(held[0][0]) > 2_000_000:
                yield rows()
                held = []
    if held:
        yield rows()


def _ratios(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each gram that the two classes use differently; all others back off to a ratio of one."""
    length = F.shiftright("gram", _LENGTH_BIT)
    # Without its first byte a gram is one of the shared counts; equal grams of full length meet there.
    shared = F.col("gram").bitwiseAND(F.lit(2 ** (8 * CONTEXT) - 1)) + F.shiftleft(F.lit(1).cast("long"), _LENGTH_BIT + 4) * length
    table = grams.withColumns({"context": F.col("gram").bitwiseOR(F.lit(0xFF)), "shared": shared})
    table = table.withColumn("shared_context", F.col("shared").bitwiseOR(F.lit(0xFF)))
    seen = lambda c: F.sum((F.col(c) > 0).cast("long"))
    contexts = table.groupBy("context").agg(F.sum("toxic").alias("toxic_all"), F.sum("other").alias("other_all"),
                                            seen("toxic").alias("toxic_kinds"), seen("other").alias("other_kinds"))
    follows = table.groupBy("shared").agg(F.count("*").alias("ways"))
    all_follow = table.groupBy("shared_context").agg(F.count("*").alias("all_ways"))

    def likelihood(name: str) -> Column:
        own = F.when(F.col(name) > 0, (F.col(name) - DISCOUNT) / F.col(f"{name}_all")).otherwise(0.0)
        left_over = F.when(F.col(f"{name}_all") > 0, DISCOUNT * F.col(f"{name}_kinds") / F.col(f"{name}_all")).otherwise(1.0)
        return own + left_over * F.col("ways") / F.col("all_ways")

    expected = (F.col("toxic") + F.col("other")) * F.col("toxic_all") / (F.col("toxic_all") + F.col("other_all"))
    return (table.join(contexts, "context").where(F.abs(F.col("toxic") - expected) >= ERRORS * F.sqrt(expected + 1))
            .join(follows, "shared").join(all_follow, "shared_context")
            .select("gram", F.log(likelihood("toxic") / likelihood("other")).alias("ratio"))
            .where(F.abs("ratio") >= LEAST_GRAM_RATIO))


def _text_ratios(table):
    """Log-likelihood ratio per word of each text: from words that tell the class, and from those that lean to it.

    ``table`` holds the grams in order and their ratios.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, known = table.value
        for batch in text_slices(batches, "text"):
            keys, owner = _grams(*text_bytes(batch.column("text")))
            ends = np.flatnonzero((keys & np.uint64(0xFF)) == ord(" "))
            at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
            total = np.concatenate([[0.0], np.cumsum(np.where(grams[at] == keys, known[at], 0.0))])
            ratios, owner = np.diff(total[ends + 1], prepend=0.0), owner[ends]
            words = np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)
            telling, leaning = np.abs(ratios) >= TELLING, np.abs(ratios) >= LEANING
            means = [np.bincount(owner, ratios * some, batch.num_rows) / words for some in (telling, leaning & ~telling)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, means)], names=["doc_id", *RATIOS])
    return run


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text with their grams and share of the text, and one row without a word."""
    for batch in text_slices(batches, "text"):
        keys, owner = _grams(*text_bytes(batch.column("text")))
        ends = np.flatnonzero((keys & np.uint64(0xFF)) == ord(" "))
        starts, owner = np.concatenate([[0], ends[:-1] + 1])[:len(ends)], owner[ends]
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(keys))])
        words = total[ends + 1] - total[starts]
        first, times = np.unique(np.stack([owner.astype(np.uint64), words]), axis=1, return_index=True, return_counts=True)[1:]
        shares = times / np.bincount(owner, minlength=batch.num_rows)[owner[first]]
        lengths = ends[first] + 1 - starts[first]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        grams = keys[np.repeat(starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])].astype(np.int64)
        rows, none = np.concatenate([owner[first], np.arange(batch.num_rows)]), batch.num_rows
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([offsets, np.full(none, offsets[-1])]), pa.int32()), pa.array(grams))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows)), batch.column("row").take(pa.array(rows)),
             pa.array([*words[first].astype(np.int64).tolist(), *[None] * none], pa.int64()),
             pa.array(np.concatenate([shares, np.zeros(none)])), lists], names=["doc_id", "row", "word", "share", "grams"])


def _joined_ratios(texts: DataFrame, ratios: DataFrame, id_type: str) -> DataFrame:
    """What ``_text_ratios`` finds, for any number of ratios: each different word is looked up once."""
    words = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _text_words, f"doc_id {id_type}, row long, word long, share double, grams array<long>")
    words = materialize_table(words, "words")
    grams = words.where("word is not null").select("word", "grams").dropDuplicates(["word"]).select("word", F.explode("grams").alias("gram"))
    known = grams.join(ratios, "gram").groupBy("word").agg(F.sum("ratio").alias("ratio")).where(F.abs("ratio") >= LEANING)
    found = words.drop("grams").join(broadcast_if_small(materialize_table(known, "known")), "word", "left")
    summed = lambda some: F.sum(F.when(some, F.col("ratio") * F.col("share")).otherwise(0.0))
    telling = F.abs("ratio") >= TELLING
    return found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), summed(telling).alias("telling"),
                                    summed(~telling).alias("leaning")).drop("row")


def _logistic(ratios: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and intercept by Newton's method, with a weak pull towards zero so that clean splits converge.

    Where one class is missing, the classes' shares alone decide about texts without evidence.
    """
    if not len(ratios) or toxic.all() or not toxic.any():
        return np.ones(ratios.shape[1]), float(np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 1)))
    scale = ratios.std(axis=0)
    scale[scale == 0] = 1.0
    x = np.column_stack([ratios / scale, np.ones(len(ratios))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (toxic - p) - 0.01 * w)
        w += np.clip(step, -5, 5)
    return w[:-1] / scale, float(w[-1])


def gram_ratios(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratios of grams, counted over all rows of ``labelled`` (``text`` and ``toxic``)."""
    grams = (labelled.select("text", "toxic").mapInArrow(_counted, "gram long, toxic long, other long")
             .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    return materialize_table(_ratios(materialize_table(grams, "grams")), "gram_ratios")


def text_ratios(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """Evidence of each text per word, ``telling`` and ``leaning``; the same however many ``ratios`` there are."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    if ratios.count() > MOST_RATIOS:
        return _joined_ratios(texts, ratios, id_type)
    table = ratios.toArrow()
    # A key that no gram has keeps the table from being empty.
    grams = np.append(table["gram"].to_numpy().astype(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(grams)
    shared = texts.sparkSession.sparkContext.broadcast((grams[order], np.append(table["ratio"].to_numpy(), 0.0)[order]))
    return texts.mapInArrow(_text_ratios(shared), f"doc_id {id_type}, telling double, leaning double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column) -> DataFrame:
    """Score the whole text of every row of ``docs`` for toxicity.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The rows
    where ``learn`` is true feed the two models, those where ``calibrate`` is true turn
    ratios into probabilities; both are conditions on ``doc_id``.  Returns ``doc_id`` and
    ``score`` (0 to 1).  Null and empty texts hold no evidence and get the score of a
    text whose ratio is zero; repeated rows get equal scores.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = broadcast_if_small(materialize_table(known, "labels"))
    ratios = materialize_table(text_ratios(texts, gram_ratios(texts.where(learn).join(known, "doc_id"))), "ratios")
    sample = (ratios.where(calibrate).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)
              .select(*RATIOS, "toxic").toArrow())
    slopes, intercept = _logistic(np.column_stack([sample[c].to_numpy() for c in RATIOS]), sample["toxic"].to_numpy())
    evidence = F.lit(intercept) + F.col("telling") * float(slopes[0]) + F.col("leaning") * float(slopes[1])
    return ratios.select("doc_id", (1 / (1 + F.exp(-evidence))).alias("score"))


def _remainder() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out from learning."""
    scores = toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                             learn=_remainder().isin(1, 2, 3), calibrate=_remainder() == 4)
    return scores.select("doc_id", (_remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Remove the documents that are likelier toxic than not; rows without a ``doc_id`` stay."""
    scores = toxicity_scores(docs, labels, learn=_remainder().isin(1, 2, 3), calibrate=_remainder() == 4)
    toxic = materialize_table(scores.where("score >= 0.5").select("doc_id").distinct(), "toxic")
    return docs.join(broadcast_if_small(toxic), "doc_id", "left_anti").select(docs.columns)
