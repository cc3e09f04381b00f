"""Document fingerprints from closed syncmers, built-in functions only.

A text is a sequence of letters, here words cut into parts of up to eight
characters.  A run of K letters is an anchor if the smallest of its inner runs of
two lies at its start or end.  That depends on the run alone, so equal passages
have equal anchors wherever they stand.  A fingerprint holds all anchors with their
places; two texts share a passage where several common anchors lie equally far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.llm.components import broadcast_if_small
from saletide.llm.expressions import let
from saletide.session import materialize_table
from saletide.sources.tables import read_table

LETTER = r"[^\x20\x09-\x0D]{1,8}"
K = 6
# Documents that are put side by side in one task.
NEIGHBOURS = 2_000


def anchors(text: Column) -> Column:
    """Place (in letters) and hash of each closed syncmer; a text without any is one anchor."""
    def chosen(letters: Column, pairs: Column) -> Column:
        edge = lambda i: F.least(F.get(pairs, i), F.get(pairs, i + 4)) <= F.least(*(F.get(pairs, i + inner) for inner in (1, 2, 3)))
        run = lambda i: F.struct(i.alias("place"), F.hash(F.get(pairs, i), F.get(pairs, i + 2), F.get(pairs, i + 4)).alias("anchor"))
        return F.transform(F.filter(F.sequence(F.lit(0), F.size(letters) - K), edge), run)

    def of_letters(letters: Column) -> Column:
        pairs = F.transform(letters, lambda x, i: F.xxhash64(x, F.get(letters, i + 1)))
        whole = F.array(F.struct(F.lit(0).alias("place"), F.hash(letters).alias("anchor")))
        return (F.when(F.size(letters) >= K, let(let(pairs, lambda p: chosen(letters, p)), lambda c: F.when(F.size(c) > 0, c).otherwise(whole)))
                .when(F.size(letters) > 0, whole).otherwise(F.expr("cast(array() as array<struct<place:int,anchor:int>>)")))
    return let(F.transform(F.regexp_extract_all(text, F.lit(LETTER), F.lit(0)), lambda x: F.xxhash64(x)), of_letters)


def _upper(value: Column) -> Column:
    return F.shiftright(value, 32)


def _lower(value: Column) -> Column:
    return value.bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint(text: Column) -> Column:
    """All different anchors of a text in order, each with the place where it comes first.

    An anchor takes one long: its hash in the upper half, twice its place in the lower one.
    """
    packed = F.transform(anchors(text), lambda a: F.shiftleft(a["anchor"].cast("long"), 32) + a["place"].cast("long") * 2)
    first = lambda all_: F.filter(all_, lambda x, i: (i == 0) | (_upper(F.get(all_, i - 1)) != _upper(x)))
    return let(F.sort_array(packed), first)


def _common(one: Column, other: Column) -> Column:
    """The common anchors of two fingerprints: how much later the other text has each, and its place in the first."""
    def meeting(merged: Column) -> Column:
        def found(x: Column, i: Column) -> Column:
            y = F.get(merged, i + 1)
            # The lowest bit tells the two texts apart.
            later = F.shiftright(_lower(y), 1) - F.shiftright(_lower(x), 1)
            swapped = x.bitwiseAND(F.lit(1)) == 1
            return F.when(_upper(x) == _upper(y), F.struct(F.when(swapped, -later).otherwise(later).alias("shift"),
                                                          F.shiftright(_lower(F.when(swapped, y).otherwise(x)), 1).alias("place")))
        return F.filter(F.transform(merged, found), F.isnotnull)
    return F.sort_array(let(F.sort_array(F.concat(one, F.transform(other, lambda x: x + 1))), meeting))


def shared_passages(one: Column, other: Column) -> Column:
    """Passages that two texts share, from their fingerprints.

    Each has its number of ``anchors``, the places of the first and the last of them in the
    first text (``start``, ``end``) and how many letters later the other text has them
    (``shift``).  Anchors that agree with no other one count only if both texts have them
    at the same place.
    """
    def runs(common: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(common) - 1), lambda i: (i == 0) | (F.get(common, i - 1)["shift"] != F.get(common, i)["shift"]))

        def of_starts(starts: Column) -> Column:
            def run(i: Column, k: Column) -> Column:
                after = F.coalesce(F.get(starts, k + 1), F.size(common))
                return F.struct(F.get(common, i)["place"].alias("start"), F.get(common, after - 1)["place"].alias("end"),
                                F.get(common, i)["shift"].alias("shift"), (after - i).alias("anchors"))
            return F.filter(F.transform(starts, run), lambda r: (r["anchors"] > 1) | (r["shift"] == 0))
        return let(starts, of_starts)
    nothing = F.expr("cast(array() as array<struct<start:bigint,end:bigint,shift:bigint,anchors:int>>)")
    return let(_common(one, other), lambda common: F.when(F.size(common) > 0, runs(common)).otherwise(nothing))


def likeness(one: Column, other: Column) -> Column:
    """Share of all anchors that lie in shared passages, 0 to 1. Two texts without words are alike."""
    shared = F.aggregate(shared_passages(one, other), F.lit(0), lambda n, run: n + run["anchors"])
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(
        let(shared, lambda n: n / (F.size(one) + F.size(other) - n)))


def with_next(docs: DataFrame, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next smaller ``doc_id``; after the last comes the first.

    Rows lie side by side in buckets of neighbouring ids, each with a guest: the row that
    follows its last one.  So the rows are shuffled once, whatever the ids' spread.  Null
    comes last; rows with equal ids are ordered by their text's hash.  ``derived`` columns
    are computed after that shuffle, so they take no room in it.
    """
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
    rows = docs.count()
    parts = min(10_000, rows // NEIGHBOURS + 1)
    bounds = docs.agg(F.percentile_approx("_id", [i / parts for i in range(1, parts)], 10 * parts + 100)).first()[0] if parts > 1 else []
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")
    steps = F.array(*(F.lit(2**i) for i in range(parts.bit_length(), -1, -1)))
    # Binary search: how many bounds are not above the id.
    bucket = let(F.struct(bounds.alias("all"), F.col("_id").alias("id")), lambda b: F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(b["all"], at + step - 1) <= b["id"], at + step).otherwise(at)))
    docs = docs.withColumn("_bucket", bucket)
    tops = docs.groupBy("_bucket").agg(F.max("_id").alias("_id"))
    order = Window.orderBy("_bucket")  # one row per bucket
    above = F.coalesce(F.lead("_bucket").over(order), F.min("_bucket").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    tops = materialize_table(tops.select("_id", above.alias("_guest")), "tops")
    # Two orders of one row each: at home, and as a guest behind all others.
    seats = F.when(F.col("_guest").isNull(), F.array(F.struct(F.lit(0).alias("guest"), F.col("_bucket").alias("bucket")))).otherwise(
        F.array(F.struct(F.lit(0).alias("guest"), F.col("_bucket").alias("bucket")), F.struct(F.lit(1).alias("guest"), F.col("_guest").alias("bucket"))))
    seated = docs.join(broadcast_if_small(tops), "_id", "left").withColumn("_seat", F.explode(seats)).withColumn("_side", F.col("_seat.bucket"))
    seated = seated.repartition("_side").withColumns(derived or {})
    side = Window.partitionBy("_side").orderBy("_seat.guest", F.desc("_id"), F.xxhash64("text"))
    return (seated.withColumn("next", F.lead(F.struct(*columns)).over(side)).where("_seat.guest = 0")
            .drop("_id", "_bucket", "_guest", "_seat", "_side"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document, and the same document with its last third replaced by the next one's start.

    Null counts as an empty text.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, ["text", "print"], {"print": fingerprint(F.col("text"))})
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next.text", F.lit(1), third))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", F.col("next.print").alias("next_print"), edited.alias("edited"))
    pairs = pairs.withColumn("edited_print", let(F.col("edited"), fingerprint))
    shown = lambda p: F.array_join(F.transform(p, F.hex), ",")
    # The array keeps the edited fingerprint from being computed again for each use.
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown(F.col("print")).alias("fingerprint"),
                        let(F.struct("edited_print", "print"), lambda p: F.struct(
                            shown(p["edited_print"]).alias("edited_fingerprint"), likeness(p["print"], p["edited_print"]).alias("near_edited"))).alias("e"),
                        likeness(F.col("print"), F.col("next_print")).alias("near_next")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "e.edited_fingerprint", "e.near_edited", "near_next")
