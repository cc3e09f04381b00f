import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from saletide.llm import byte_pairs, fingerprints, mixing, personal_data, secret_scan, toxicity

# All secrets, addresses and numbers here are made up for the tests.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "ü" * 70_000), (5, "same"), (5, "same")]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame([(i, t, "a", 0) for i, t in ODD], "doc_id long, text string, source string, at int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_equal_the_tokenizer_library(spark, documents, data_dir, odd_documents):
    vocabulary = byte_pairs.multilingual_vocabulary()
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    expected = {r.doc_id: own.encode_ordinary(r.text or "") for r in documents.collect()}
    for r in byte_pairs.document_tokens(spark, os.path.join(data_dir, "sf0.01")).collect():
        ids = expected.pop(r.doc_id)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == hashlib.sha256(own.decode_bytes(ids)).hexdigest()
    assert not expected
    coded = byte_pairs.decode(byte_pairs.encode(odd_documents, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in coded) == [(i, t or "") for i, t in ODD]
    assert all(r.ids == own.encode_ordinary(r.text or "") for r in coded)
    assert byte_pairs.encode(odd_documents.limit(0), vocabulary).collect() == []


def listed(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def test_secrets_of_all_documents(spark, documents, data_dir):
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in documents.select("doc_id", "text").join(secret_scan.document_secrets(spark, os.path.join(data_dir, "sf0.01")), "doc_id").collect():
        found = [("assign", m.start(), m.end()) for m in assign.finditer(r.text) if len(m[2]) >= 6]
        found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", r.text) if len(m[0]) >= 20]
        found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", r.text) if len(m[0]) >= 24]
        found.sort(key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        assert (r.base_sha256, r.n_assign + r.n_access + r.n_hex) == (sha(listed(found)), len(found))


def test_random_strings_are_secrets_and_words_are_not(spark, documents, odd_documents):
    pick = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    planted = ["".join(pick.choices(letters, k=32)) for _ in range(50)]
    plain = ["internationalisation-and-localisation", "getElementsByTagNameAndClass", "the_quick_brown_fox_jumps", "https://example.org/some/long/path/to/a/page"]
    rows = [(10_000 + i, f"é the {x} of") for i, x in enumerate(planted + plain)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs).where("doc_id >= 10000").collect()}
    assert sum(found[10_000 + i] == [("random", 6, 38)] for i in range(50)) >= 48
    assert all(found[10_050 + i] == [] for i in range(len(plain)))
    assert all(r.secrets == [] for r in secret_scan.find_secrets(odd_documents).collect())
    assert secret_scan.find_secrets(odd_documents.limit(0)).collect() == []


def test_random_strings_at_the_borders_of_neighbouring_texts(spark, documents):
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"é the {''.join(pick.choices(letters, k=32))}" if i % 2 else f"{''.join(pick.choices(letters, k=32))} of") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).union(documents.select(F.col("doc_id") + 1000, "text"))
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs).where("doc_id < 1000").collect()}
    assert sum(found[i] == [("random", 6, 38) if i % 2 else ("random", 0, 32)] for i in range(100)) >= 96


def test_redacted_text(spark):
    docs = spark.createDataFrame([(1, 'é token = "0123456789abcdef0123456789" end', 43), (2, "plain", 5), (3, None, None)], "doc_id long, text string, n_chars long")
    assert sorted(tuple(r) for r in secret_scan.redact_secrets(docs).collect()) == [(1, 'é [ASSIGN]" end', 15), (2, "plain", 5), (3, None, None)]


def personal(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    ip, card, phone = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"

    def luhn(value):
        digits = [int(c) for c in value if c.isdigit()][::-1]
        return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    checks = {"email": (email, lambda v: True), "ip": (ip, lambda v: all(int(p) <= 255 for p in v.split("."))), "card": (card, luhn),
              "phone": (phone, lambda v: 9 <= sum(c.isdigit() for c in v) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in checks.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_personal_data_of_all_documents(spark, documents, data_dir):
    for r in documents.select("doc_id", "text").join(personal_data.document_personal_data(spark, os.path.join(data_dir, "sf0.01")), "doc_id").collect():
        assert (r.doc_id, r.base_sha256) == (r.doc_id, sha(listed(personal(r.text))))


def test_personal_data_in_random_strings(spark, odd_documents):
    pick = random.Random(9)
    parts = ["a@b.c", "@", ".", "12", "7", "+", " ", "-", "(", ")", "x_y", "4539 1488 0343 6467", "10.0.0.1", "+49 170 1234567", "é", "..", "255", "0"]
    rows = [(i, "".join(pick.choices(parts, k=pick.randrange(1, 25)))) for i in range(3000)] + [(3000, "1" * 50_000), (3001, "a." * 30_000 + "@x.y"), (3002, "1 " * 20_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [tuple(s) for s in r.personal if s.kind != "term"] for r in found}
    assert all(spans[i] == personal(text) for i, text in rows)
    assert all(r.personal == [] for r in personal_data.find_personal_data(odd_documents).collect())
    assert personal_data.find_personal_data(odd_documents.limit(0)).collect() == []


def test_words_that_disclose_an_entity(spark):
    rows = [(i, f"note {i} says that Zaphod reads ford@h2g2.example on day {i} again") for i in range(5)]
    rows += [(10 + i, f"note {i} says that day {i} reads well again on reads") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[3] == "note 3 says that [term] reads [email] on day 3 again"
    assert all(clean[i] == text for i, text in rows[5:])


def test_disclosing_words_are_found_in_the_whole_text(spark):
    filler = "and so on it went for many more lines " * 5
    rows = [(i, f"Zaphod (c++) wrote note {i} {filler}to ford@h2g2.example on day {i} {filler}signed zaphod") for i in range(5)]
    rows += [(10 + i, f"note {i} wrote to signed (c++) on day {i} {filler}") for i in range(200)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[3] == f"[term] (c++) wrote note 3 {filler}to [email] on day 3 {filler}signed [term]"
    assert all(clean[i] == text for i, text in rows[5:])


def test_edited_documents(spark, documents, data_dir):
    rows = documents.orderBy(F.desc("doc_id")).select("doc_id", "text").collect()
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for this, following in zip(rows, rows[1:] + rows[:1]):
        third = len(this.text) // 3
        edited = this.text[:len(this.text) - third] + following.text[:third]
        assert found[this.doc_id].edited_sha256 == sha(edited)
    long = [r for r in found.values() if r.n_chars > 500]
    assert sum(r.near_edited > 0.25 > 0.1 > r.near_next for r in long) > 0.95 * len(long)


def test_neighbours_over_many_buckets(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURS", 7)
    ids = random.Random(2).sample(range(10**6), 500) + [10**15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next.text) for r in fingerprints.with_next(docs, ["text"]).collect()} == dict(zip(order, order[1:] + order[:1]))
    assert len(fingerprints.with_next(odd_documents, ["text"]).collect()) == len(ODD)
    assert fingerprints.with_next(odd_documents.limit(0), ["text"]).collect() == []


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    words = [f"w{i}" for i in range(60)]
    table = spark.createDataFrame([(" ".join(words[:40]), " ".join(["x"] * 9 + words[:40]))], "a string, b string")
    a, b = table.select(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b"))).first()
    assert {(p + 9, h) for p, h in a} <= {tuple(x) for x in b} and len(a) >= 12


def test_anchors_are_the_runs_whose_least_part_lies_at_an_edge(spark):
    pick = random.Random(11)
    rows = [(" ".join(pick.choices([f"w{i}" for i in range(30)], k=pick.randrange(6, 60))),) for _ in range(50)]
    table = spark.createDataFrame(rows, "text string")
    hashes = F.transform(F.split("text", " "), lambda x: F.xxhash64(x))
    pairs = F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1)))
    for text, values, found in table.select("text", pairs, fingerprints.anchors(F.col("text"))).collect():
        runs = [values[i:i + 5] for i in range(len(values) - 5)]
        expected = [i for i, run in enumerate(runs) if min(run) in (run[0], run[4])]
        assert [a.place for a in found] == (expected or [0])
        words = text.split()
        assert len({a.anchor for a in found}) == len({tuple(words[a.place:a.place + 6]) for a in found})


def test_short_passage_shared_by_long_texts(spark):
    pick = random.Random(12)
    one, other, common = ([f"{name}{pick.randrange(10**9)}" for _ in range(n)] for name, n in (("a", 20_000), ("b", 15_000), ("c", 40)))
    one[12_000:12_000], other[300:300] = common, common
    texts = spark.createDataFrame([(" ".join(w[:8] for w in one), " ".join(w[:8] for w in other))], "one string, other string")
    prints = texts.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in texts.columns))
    passages, alike, same = prints.select(fingerprints.shared_passages(F.col("one"), F.col("other")), fingerprints.likeness(F.col("one"), F.col("other")),
                                          fingerprints.likeness(F.col("one"), F.col("one"))).first()
    assert [p.shift for p in passages] == [300 - 12_000] and passages[0].anchors >= 8
    assert 12_000 <= passages[0].start < passages[0].end <= 12_034
    assert 0 < alike < 0.01 and same == 1


def test_short_texts_have_fingerprints_of_their_own(spark):
    rows = [(" ".join(f"w{i}x{j}" for j in range(5 + i % 2)),) for i in range(60)]
    prints = [tuple(r[0]) for r in spark.createDataFrame(rows, "text string").select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert all(prints) and len(set(prints)) == 60


def test_toxic_words_are_learned(spark, odd_documents):
    pick, words = random.Random(6), ["river", "stone", "garden", "window", "letter", "summer", "paper", "evening"]
    rows = []
    for i in range(2000):
        text = pick.choices(words, k=60)
        if i % 5 == 0:
            text[::20] = pick.choices([f"grumb{x}" for x in ("le", "ler", "ling", "ly")], k=3)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(table, labels, learn=F.col("doc_id") < 800, calibrate=F.col("doc_id").between(800, 1199))
    held_out = {r.doc_id: r.score for r in scores.where("doc_id >= 1200").collect()}
    assert sum((s >= 0.5) == (i % 5 == 0) for i, s in held_out.items()) >= 0.98 * len(held_out)
    odd = toxicity.toxicity_scores(odd_documents, labels, learn=F.lit(True), calibrate=F.lit(True)).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.drop_toxic(odd_documents, labels.limit(0)).count() == len(ODD)
    assert toxicity.drop_toxic(odd_documents.limit(0), labels).collect() == []


def test_only_known_grams_count_however_many_there_are(spark, odd_documents, monkeypatch):
    def keys(text):
        return toxicity._grams(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0, len(text)]))[0].astype(np.int64).tolist()
    ratios = spark.createDataFrame([(k, 0.5) for k in keys("grumble")] + [(k, 0.3) for k in keys("stone")[-4:]], "gram long, ratio double")
    texts = spark.createDataFrame([(10, "Grumble, stone! river grumble"), (11, "unknown words alone")], "doc_id long, text string")
    texts = texts.union(odd_documents.select("doc_id", "text"))
    found = sorted(tuple(r) for r in toxicity.text_ratios(texts, ratios).select("doc_id", "telling", "leaning").collect())
    assert found[-2:] == [(10, pytest.approx(2 * 4.0 / 4), pytest.approx(1.2 / 4)), (11, 0, 0)] and len(found) == len(ODD) + 2
    monkeypatch.setattr(toxicity, "MOST_RATIOS", 3)
    joined = sorted(tuple(r) for r in toxicity.text_ratios(texts, ratios).select("doc_id", "telling", "leaning").collect())
    assert joined == [pytest.approx(r) for r in found]


def test_mixed_corpus_follows_the_mix(spark):
    docs = spark.createDataFrame([(i, "some words", "a" if i < 900 else "b") for i in range(1000)], "doc_id long, text string, source string")
    order = [r.doc_id for r in sorted(mixing.mix_sources(docs).collect(), key=lambda r: (r.position, r.turn, r.doc_id))]
    assert [r.doc_id for r in mixing.mixed_corpus(docs).collect()] == order


def test_mix_meets_its_weights(spark, odd_documents):
    rows = [(i, "word " * (1 + i % 7), None if i % 50 == 0 else "big" if i % 10 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, target_entropy=1.0, most_repeats=2.5).collect()
    tokens, seen = {}, {}
    for r in mix:
        tokens[r.source] = tokens.get(r.source, 0) + len(r.text.split()) + 1
        seen.setdefault(r.doc_id, []).append(r.turn)
    once = {s: sum(len(t.split()) + 1 for _, t, x in rows if x == s) for s in (None, "big", "small")}
    assert set(seen) == set(range(6000)) and all(sorted(t) == list(range(1, len(t) + 1)) for t in seen.values())
    assert tokens["big"] == once["big"]
    assert 2.4 < tokens[None] / once[None] <= 2.5
    # Every part of the order holds about its share of each source.
    half = [r for r in mix if r.position < 0.5]
    assert abs(sum(r.source == "big" for r in half) / len(half) - sum(r.source == "big" for r in mix) / len(mix)) < 0.03
    small = mixing.mix_sources(docs, budget=5000).collect()
    assert 4900 < sum(len(r.text.split()) + 1 for r in small) <= 5000
    assert mixing.mix_sources(odd_documents).count() == len(ODD)
    assert mixing.mix_sources(odd_documents.limit(0)).collect() == []
