"""Conversation repair against a search through all edits. The chat turns are made up for the tests."""

import random
import re

from viewpulse.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The least (cost, audit) over all edits of (initial, fault) with up to three insertions, and the roles it gives."""
    best = (3 * len(turns), "D" * len(turns), [])

    def go(i, cost, audit, roles, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and SOUND.fullmatch("".join(roles)):
            best = min(best, (cost, audit, roles))
        if inserts:
            for role in "ua":
                go(i, cost + 2, audit + "I", [*roles, role], inserts - 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, cost + 3, audit + "D", roles, inserts)
            if fault != "gone":
                extra = fault == "cut"
                go(i + 1, cost + extra, audit + "K", [*roles, initial], inserts)
                for role in "ua":
                    go(i + 1, cost + 2 + extra, audit + "R", [*roles, role], inserts)

    go(0, 0, "", [], 3)
    return best


def rows_of(rng, n):
    """Turns as (turn, role, text) with blank, repeated and cut texts among them."""
    texts = ["Hello.", "Well?", "cut off", " \n", "Yes!  ", "no stop.x", None]
    return [(rng.choice([i, i, i, i + 1, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(texts)) for i in range(n)]


def test_faults_and_edits_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE_BITS", 1)  # so that even short conversations are cut into pieces
    rng = random.Random(4)
    given = {c: rows_of(rng, rng.randint(1, 5)) for c in range(150)}
    table = spark.createDataFrame([(c, *r, "x") for c, rows in given.items() for r in rows],
                                  "conv_id long, turn long, role string, text string, piece string")
    repaired, report = repair.repair_conversations(table)
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.piece, r.step)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    reports = {r.conv_id: r for r in report.collect()}
    assert reports.keys() == given.keys()
    for c, rows in given.items():
        rows = sorted(((t, role or " ", text or " ") for t, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in rows:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            turns.append((role[0], {"truncated": "cut", None: "fine"}.get(fault, "gone")))
        cost, audit, roles = cheapest(turns)
        got, numbers = reports[c], [t for t, _, _ in rows if t is not None]
        assert (got.cost, got.audit) == (cost, audit), (turns, got)
        assert {k: got[k] for k in counts} == counts
        assert got.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        kept = iter([r for r, e in zip(rows, audit.replace("I", "")) if e != "D"])
        want = [(("", "") if e == "I" else next(kept)[1:]) for e in audit if e != "D"]
        names = {"s": "system", "u": "user", "a": "assistant"}
        assert lines.get(c, []) == [(names[role], text) for role, (_, text) in zip(roles, want)]


def test_a_very_long_conversation_and_an_empty_table(spark):
    table = spark.range(20_001).selectExpr("CAST(NULL AS INT) AS conv_id", "id AS turn",
                                           "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    repaired, report = repair.repair_conversations(table)
    assert [(r.cost, r.audit, r.illegal) for r in report.collect()] == [(2, "K" * 20_001 + "I", 0)]
    assert repaired.count() == 20_002
    assert [x.count() for x in repair.repair_conversations(table.limit(0))] == [0, 0]
