import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from saletide.llm import conversation_repair
from saletide.llm.conversation_repair import cheapest_plan, repair_conversations

# All turns are made up for the tests.


def best_by_trying_all(initials, faults):
    """Cost and edit string of the best repair without insertions, and with up to two."""
    found = []
    for inserted in range(3):
        for places in itertools.combinations_with_replacement(range(len(initials) + 1), inserted):
            for roles in itertools.product("ua", repeat=inserted):
                for edits in itertools.product("DKUA", repeat=len(initials)):
                    result, audit, cost = "", "", 5 * inserted
                    for i, edit in enumerate([*edits, ""]):
                        for place, role in zip(places, roles):
                            if place == i:
                                result, audit = result + role, audit + "I"
                        if not edit:
                            continue
                        cost += {"D": 2, "K": 0}.get(edit, 1) + 5 * (edit != "D" and faults[i] == "t") + 1000 * (edit != "D" and faults[i] in "bd")
                        result += {"D": "", "K": initials[i]}.get(edit, edit.lower())
                        audit += {"U": "R", "A": "R"}.get(edit, edit)
                    if re.fullmatch("(s?(ua)+)?", result):
                        found.append((cost, audit))
    return min(found)


def test_plans_are_the_best_of_all(monkeypatch):
    pick = random.Random(2)
    cases = [("".join(p), "-" * len(p)) for n in range(1, 4) for p in itertools.product("suax", repeat=n)]
    cases += [("".join(pick.choices("suax", k=n)), "".join(pick.choices("--tbd", k=n))) for n in (1, 2, 3, 4) for _ in range(20)]
    for turns in (1, 2, 16):
        monkeypatch.setattr(conversation_repair, "AUCTION_TURNS", turns)
        cheapest_plan.cache_clear()
        for initials, faults in cases:
            cost, plan = cheapest_plan(initials, faults)
            assert (cost, "".join(plan).translate(conversation_repair.EDITS)) == best_by_trying_all(initials, faults), (initials, faults)
    # Where insertions are cheap, they are used and belong to the turn that follows.
    monkeypatch.setattr(conversation_repair, "REROLE", 9)
    monkeypatch.setattr(conversation_repair, "DELETE", 9)
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    cheapest_plan.cache_clear()
    assert cheapest_plan("uu", "--") == (2, ("K", "aKa"))
    cheapest_plan.cache_clear()


@pytest.mark.parametrize("run", [2, 1_000])
def test_handmade_conversations(spark, monkeypatch, run):
    monkeypatch.setattr(conversation_repair, "RUN", run)
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 4, "user", "Two"), (2, 5, "assistant", "Yes.\n "),
        (3, None, None, None), (3, None, "user", ""),
        (4, 7, "tool", "Ran."), (4, 8, "assistant", "Done."),
    ]
    audits, repaired = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("at", F.lit(1)))
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hi.", "assistant:Hello!")),
        2: (3, 0, 1, 1, 2, 4, "KDDK", sha("user:One?", "assistant:Yes.\n ")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 0, 1, 1, "RK", sha("user:Ran.", "assistant:Done."))}
    assert [(r.role, r.text) for r in repaired.where("conv_id = 4").orderBy("position").collect()] == [("user", "Ran."), ("assistant", "Done.")]


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair_conversations(turns)[0].first()
    # Deleting the last turn is as cheap as any other repair; deleting the first would give the rest wrong roles.
    assert (found.cost, found.audit) == (2, "K" * 5_000 + "D")
    assert repair_conversations(turns.limit(0))[0].collect() == []
