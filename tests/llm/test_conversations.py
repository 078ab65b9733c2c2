"""Conversation repair against a search that keeps whole edit strings. All chat turns are made up."""

import random
from hashlib import sha256

from reelflow.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """Report of one conversation; keeps the least (cost, edits) per state as complete strings."""
    seen, faults = set(), []
    for _, role, text in rows:
        shown = (text or "").strip(SPACE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [(role or "")[:1] for _, role, _ in rows]
    speaker = lambda state: ("assistant", 3) if state == 2 else ("user", 2)

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, edits, out) in list(ways.items()):
                role, after = speaker(state)
                way = (cost + 3, edits + "I", (*out, f"{role}:"))
                ways[after] = min(way, ways.get(after, way), key=lambda x: x[:2])
        return ways

    ways = with_inserts({0: (0, "", ())})
    for (_, role, text), fault, initial in zip(rows, faults, initials):
        found = []
        for state, (cost, edits, out) in ways.items():
            found.append((state, (cost + 4, edits + "D", out)))
            if fault in ("blank", "duplicate"):
                continue
            more, (name, after) = 3 * (fault == "truncated"), speaker(state)
            found.append((after, (cost + 3 + more, edits + "R", (*out, f"{name}:{text}"))))
            if initial == name[0] or initial == "s" and state == 0:
                found.append((1 if initial == "s" else after, (cost + more, edits + "K", (*out, f"{role}:{text}"))))
        ways = {}
        for state, way in found:
            ways[state] = min(way, ways.get(state, way), key=lambda x: x[:2])
        ways = with_inserts(ways)
    cost, edits, out = min((ways[s] for s in (0, 3) if s in ways), key=lambda x: x[:2])
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, edits, sha256("\n".join(out).encode()).hexdigest())


def in_order(rows):
    return sorted(rows, key=lambda x: [(v is not None, v if v is not None else 0) for v in x])


def test_reports_equal_a_search_with_whole_strings(spark):
    dice = random.Random(8)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None, ""], ["", " \t", "yes.", "no", "why?", None, "so\n", "é!"]
    talks = {}
    for i in range(400):
        n = dice.choice([1, 1, 2, 3, 5, 8, 13, 30])
        talks[i] = [(dice.choice([None, j, j, j]), dice.choice(roles), (dice.choice(texts) or "x") + str(j) * dice.randint(0, 1) if dice.random() < 0.8 else dice.choice(texts)) for j in range(n)]
    rows = [(i, *row) for i, talk in talks.items() for row in talk] + [(None, 1, "user", "no conversation")]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' place", "map('a', 1) step").repartition(7)
    got = conversations.conversation_report(conversations.repair_conversations(turns))
    assert sorted(map(tuple, got.collect())) == [(i, *cheapest(in_order(talk))) for i, talk in talks.items()]


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "user", "Who?")]
    got = conversations.repair_conversations(spark.createDataFrame(rows, TURNS)).orderBy("step")
    assert [tuple(r) for r in got.select("edit", "role", "text", "turn", "fault", "cost").collect()] == [
        ("I", "user", "", None, None, 3), ("K", "assistant", "Hello.", 0, None, 0), ("K", "user", "Hi.", 1, None, 0),
        ("D", None, None, 2, "duplicate", 4), ("R", "assistant", "Who?", 4, None, 3),
    ]


def test_only_undecided_edits_are_held():
    repair, given = conversations.Repair(), 0
    for i in range(5_000):
        given += sum(1 for _ in repair.add("ua"[i % 2], (None, "truncated", None)[i % 3]))
        assert i + 1 - given < 10
    repair = conversations.Repair()
    edits = [e for _ in range(3_000) for _, e in repair.add("t", None)] + [e for _, e in repair.finish()]
    assert "".join(edits) == "R" * 3_000  # two ways stay open to the end


def test_no_turns(spark):
    nothing = conversations.repair_conversations(spark.createDataFrame([], TURNS))
    assert nothing.count() == 0 and conversations.conversation_report(nothing).count() == 0
