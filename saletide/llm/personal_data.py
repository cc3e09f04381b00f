"""Personal data in texts: known formats, and words that give a protected entity away.

A word in an entity's documents discloses it if seeing the word all but tells the
entity: their pointwise mutual information over the corpus comes close to the
entity's own information.  Such words are generalised wherever they stand in a text
that holds the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.components import broadcast_if_small
from saletide.llm.expressions import located
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# Possessive quantifiers and looks behind keep the time linear on long runs of one kind of character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
# Code points before and after an entity that tell copies of a text from different ones.
NEARBY = 60
# Different texts in which a word must accompany an entity; copies of one text count once.
LEAST_TIMES = 3
# Share of an entity's information that a word may reveal.
THRESHOLD = 0.8
WORD = r"(?<!\S)\S{3,40}+(?!\S)"


def _luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    parts = F.transform(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return (F.when(span["kind"] == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255")))
            .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.when(F.length(digits) <= 19, _luhn(digits)))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def known_formats(text: Column) -> Column:
    """All addresses, card and phone numbers in a text: kind, start, end and value, by kind, then start."""
    return F.filter(F.concat(*(located(text, pattern, kind) for kind, pattern in PATTERNS.items())), _valid)


def _surroundings(text: Column, spans: Column) -> Column:
    """A key of what surrounds each entity."""
    def key(s: Column) -> Column:
        first = F.greatest(s["start"] - NEARBY, F.lit(0))
        return F.struct(s["value"].alias("entity"), F.xxhash64(F.substring(text, first + 1, s["end"] + NEARBY - first)).alias("around"))
    return F.transform(spans, key)


def _disclosing(held: DataFrame, found: DataFrame, docs: DataFrame, documents: int) -> DataFrame:
    """Pairs of entity and term whose mutual information exceeds the threshold."""
    entities = held.groupBy("entity").agg(F.countDistinct("around").alias("entity_times")).where(F.col("entity_times") >= LEAST_TIMES)
    entities = materialize_table(entities, "entities")
    # No word accompanies a rarer entity often enough. Equal texts hold equal words, so one of them speaks for all.
    often = held.join(broadcast_if_small(entities), "entity").groupBy("entity", "around", "copy").agg(F.min("_row").alias("_row"))
    often = materialize_table(often.groupBy("_row").agg(F.collect_list(F.struct("entity", "around")).alias("_often")), "often")
    # An entity is no term of its own; words that merely touch one are never marked.
    words = F.array_except(F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(WORD), F.lit(0))),
                           F.flatten(F.transform("_spans", lambda s: F.split(F.lower(s["value"]), r"\s+"))))
    pairs = (found.join(broadcast_if_small(often), "_row").select("_often", F.explode(words).alias("term"))
             .select("term", F.explode("_often").alias("o")).groupBy("o.entity", "term").agg(F.countDistinct("o.around").alias("times"))
             .where(F.col("times") >= LEAST_TIMES))
    pairs = materialize_table(pairs.join(entities, "entity"), "pairs")
    terms = broadcast_if_small(materialize_table(pairs.select("term").distinct(), "terms"))
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("term"))
    # Counted before the join, which then meets each word once however common it is.
    known = words.groupBy("term").agg(F.count("*").alias("term_times")).join(terms, "term")
    alone = F.log(F.lit(float(documents)) / F.col("entity_times"))
    shared = F.log(F.lit(float(documents)) * F.col("times") / (F.col("entity_times") * F.greatest("term_times", "times")))
    return pairs.join(known, "term").where((alone > 0) & (shared >= THRESHOLD * alone)).select("entity", "term")


def _occurrences(text: Column, terms: Column, spans: Column) -> Column:
    """Every place of the terms in a text, but those that touch an entity."""
    escaped = F.transform(terms, lambda t: F.regexp_replace(t, r"(\p{Punct})", r"\\$1"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)(?:"), F.array_join(escaped, "|"), F.lit(r")(?!\S)"))
    free = lambda w: ~F.exists(spans, lambda o: (o["start"] < w["end"]) & (w["start"] < o["end"]))
    return F.transform(F.filter(located(text, pattern, "term"), free), lambda w: F.struct(w["kind"].alias("kind"), w["start"].alias("start"), w["end"].alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``: kind, start and end (code points, end exclusive) of all personal data in ``text``.

    Spans are ordered by kind (email, ip, card, phone, term), then start; different kinds
    may overlap, except that terms overlap none.  Terms are counted over all
    documents.  Null and empty texts have no spans; a column that is already called
    ``personal`` is replaced.  Keeps ``text`` only if other columns than ``doc_id`` are there.
    """
    texts = docs.drop("personal").withColumn("text", F.col("text").cast("string"))
    kept = [c for c in texts.columns if c != "text" or len(texts.columns) > 2]
    found = texts.withColumn("_spans", known_formats(F.coalesce("text", F.lit(""))))
    personal = F.size("_spans") > 0
    found = found.select(*kept, "_spans", F.when(personal, F.col("text")).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    found = materialize_table(found, "personal")
    some = found.where(personal)
    held = (some.select("_row", F.xxhash64("_text").alias("copy"), F.explode(_surroundings(F.col("_text"), F.col("_spans"))).alias("e"))
            .groupBy("_row", "copy", "e.entity").agg(F.min("e.around").alias("around")))
    held = materialize_table(held, "held")
    disclosing = broadcast_if_small(materialize_table(_disclosing(held, some, texts, found.count()), "disclosing"))
    told = materialize_table(held.join(disclosing, "entity").groupBy("_row").agg(F.sort_array(F.collect_set("term")).alias("_told")), "told")
    terms = some.join(broadcast_if_small(told), "_row").select("_row", _occurrences(F.col("_text"), F.col("_told"), F.col("_spans")).alias("_terms"))
    base = F.transform("_spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (found.join(broadcast_if_small(materialize_table(terms, "terms")), "_row", "left")
            .select(*kept, F.when(F.col("_terms").isNull(), base).otherwise(F.concat(base, "_terms")).alias("personal")))


def sanitise(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; of overlapping spans the first stands for all."""
    found = find_personal_data(docs.withColumn("_all", F.lit(True)))
    text = F.expr("""if(size(personal) = 0, text, aggregate(
        array_sort(personal, (a, b) -> if(a.start = b.start, b.end - a.end, a.start - b.start)), struct('' as done, 0 as at),
        (x, s) -> if(s.start < x.at, struct(x.done as done, greatest(x.at, s.end) as at),
                     struct(concat(x.done, substring(text, x.at + 1, s.start - x.at), '[', s.kind, ']') as done, s.end as at)),
        x -> concat(x.done, substring(text, x.at + 1))))""")
    return found.withColumn("text", text).select(docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document, as counts, a digest of the known formats and a list of all spans."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, PATTERNS),
                        F.sha2(listed(F.filter("personal", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))
