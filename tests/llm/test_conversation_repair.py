"""Repair of made-up conversations against a search over single rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from brewlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, part int, audit string"
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plainly(rows: list[tuple]) -> tuple:
    """Gaps, fault counts, cost, audit and repaired rows, by trying every edit of every row in turn."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0

    def put(ways, state, way):
        ways[state] = min(ways.get(state, way), way)

    def inserted(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, audit, out) in list(ways.items()):
                for role in ("user", "assistant"):
                    if role[0] in FOLLOWS[state]:
                        put(ways, role[0], (cost + 2, audit + "I", out + ((role, ""),)))
        return ways

    ways = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        after: dict = {}
        for state, (cost, audit, out) in inserted(ways).items():
            put(after, state, (cost + 3, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if role[:1] in FOLLOWS[state]:
                put(after, role[0], (cost, audit + "K", out + ((role, text),)))
            for other in ("user", "assistant"):
                if other[0] in FOLLOWS[state]:
                    put(after, other[0], (cost + 2, audit + "R", out + ((other, text),)))
        ways = after
    cost, audit, out = min(way for state, way in inserted(ways).items() if state in ("", "a"))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def conversations() -> dict[int | None, list[tuple]]:
    draw = random.Random(8)
    texts = ["Yes.", "No?", "Well", " \n", "", "Ok!  ", "Then é"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    found: dict[int | None, list[tuple]] = {}
    for i in range(250):
        turns = sorted(draw.sample(range(-5, 40), draw.randint(1, 12)))
        found[i] = [(t, draw.choice(roles), draw.choice(texts) + (str(t) + "." if draw.random() < 0.6 else "")) for t in turns]
    found[250] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(600) if t % 97]
    found[251] = [(None, "user", "Hello."), (3, "assistant", "Hello.")]
    found[None] = [(0, "user", "Who?"), (1, "assistant", "Nobody.")]
    return found


@pytest.mark.parametrize("turns,batch", [(4096, 10_000), (5, 7)])
def test_repair(spark, monkeypatch, turns, batch):
    monkeypatch.setattr(repair, "TURNS", turns)
    expected = {k: plainly(rows) for k, rows in conversations().items()}
    rows = [(k, *row, 1, "x") for k, found in conversations().items() for row in found]
    random.Random(1).shuffle(rows)
    talks = spark.createDataFrame(rows, SCHEMA).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        report = repair.repair_report(talks, talks.union(spark.createDataFrame([(999, 1, "user", "x", 1, "x")], SCHEMA))).collect()
        repaired = defaultdict(list)
        for r in repair.repaired(talks).collect():
            repaired[r.conv_id].append((r.place, r.edit, r.role, r.text))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    digest = lambda out: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    wanted = {k: (*counts, digest(out)) for k, (counts, out) in expected.items()} | {999: (0, 0, 0, 0, 0, 0, "", digest(()))}
    assert {r.conv_id: tuple(r)[1:] for r in report} == wanted
    for k, ((*_, audit), out) in expected.items():
        found = sorted(repaired[k])
        assert [(role, text) for _, _, role, text in found] == list(out)
        assert all(audit[place] == edit for place, edit, _, _ in found)


def test_rows_of_one_turn_and_copies(spark):
    # Copies in one turn count as repeated, whatever their number.
    rows = [(1, None, "user", "Hi.", 1, "x")] * 5 + [(1, None, None, None, 1, "x"), (1, 2, "assistant", "Hi.", None, None)]
    (found,) = repair.repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.blank, found.duplicate, found.cost, sorted(found.audit)) == (1, 4, 15, sorted("DDDDDKK"))
    assert repair.repair_plans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_repeat_the_patterns():
    draw = random.Random(2)
    patterns = [bytes(draw.choices(range(repair.SYMBOLS), weights=[1, 1, 1, 9, 1, 9, 1, 1, 1], k=draw.randint(1, 60))) for _ in range(80)] + [bytes([3]) * 41]
    rules, written = repair.grammar(patterns)
    expand = lambda s: [s] if s < repair.SYMBOLS else [x for part in rules[s - repair.SYMBOLS] for x in expand(part)]
    assert rules and [bytes(x for s in w for x in expand(int(s))) for w in written] == patterns
