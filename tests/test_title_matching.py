import os
import random
import re
import unicodedata

import pytest

from saletide.plans import title_matching
from saletide.plans.title_matching import closest_texts, match_missing_titles, match_missing_titles_job


def faults(a, b, most):
    """Edit distance by the textbook table, or None above ``most``."""
    if abs(len(a) - len(b)) > most:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return None
    return row[-1] if row[-1] <= most else None


def numbers(text):
    return [w for w in text.split(" ") if re.search(r"\d", w) or re.fullmatch("[ivx]+", w)]


def nearest(wanted, known):
    found = [(d, k) for k in known if numbers(k) == numbers(wanted) and (d := faults(wanted, k, max(len(wanted), len(k)) // 8)) is not None]
    return {(d, k) for d, k in found if d == min(found)[0]}


def test_no_match_is_lost_among_random_texts(spark):
    pick = random.Random(3)
    known = sorted({"".join(pick.choices("ab c", k=pick.choice([3, 7, 8, 13, 14, 20, 21, 29, 40, 90, 160]))).strip() or "a" for _ in range(250)})
    wanted = set()
    for text in known:
        letters = list(text)
        for _ in range(pick.randint(0, len(text) // 7 + 1)):
            at = pick.randrange(len(letters) + 1)
            letters[at:at + pick.randint(0, 1)] = pick.choice(["", "a", "z"])
        wanted.add("".join(letters))
    found = closest_texts(spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(k,) for k in known], "known string"))
    pairs = {(r.wanted, r.distance, r.known) for r in found.collect()}
    assert pairs == {(w, d, k) for w in wanted if w for d, k in nearest(w, known)} and len(pairs) > 150


def test_pieces_of_titles_are_not_broadcast(spark, monkeypatch):
    plans, write = [], title_matching.materialize_table

    def keep(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(title_matching, "materialize_table", keep)
    found = closest_texts(spark.createDataFrame([("hungry beacom",)], "wanted string"), spark.createDataFrame([("hungry beacon",)], "known string"))
    assert [tuple(r) for r in found.collect()] == [("hungry beacom", "hungry beacon", 1)]
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_handmade_titles(spark):
    stored = [("Hungry Beacon", " a ", 1), ("Reef III", "b", 2), ("Café Royale Deluxe", "c", 3), ("The Long Dark Road", "d", 4), ("The Long Dark Toad", "e", 5),
              ("Twin  Title Edition", "f", 6), ("Twin Title® Edition", "f", 7), ("No ID", None, 8), ("™", "g", 9)]
    asked = ["HUNGRY BEACON", "Reef II", "Café Royal Deluxe", "The Long Dark Load", "twin title edition", "No ID", "®", "Reef III", None]
    responses = spark.createDataFrame([(1, asked, "{}")], "response_id long, titles array<string>, body string").selectExpr("*", "timestamp'2025-01-01' as requested_at")
    found = match_missing_titles(responses, spark.createDataFrame(stored, "title string, itad_uuid string, source_seq long"))
    assert {r.title: tuple(r)[1:] for r in found.collect()} == {
        "HUNGRY BEACON": (0, 1, "a", "Hungry Beacon"), "Reef II": (None, 0, None, None), "Café Royal Deluxe": (1, 1, "c", "Café Royale Deluxe"),
        "The Long Dark Load": (1, 2, None, None), "twin title edition": (0, 1, "f", "Twin  Title Edition"), "No ID": (None, 0, None, None), "®": (None, 0, None, None)}
