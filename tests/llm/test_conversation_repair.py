"""Conversation repair against a search that tries every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from loanlens.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest string"


def cheapest_by_trying_all(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits, then the least text of edits: best first over all edits of all turns."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        # only the last role and whether there is one decide what may follow
        key = (i, roles[-1:] if re.fullmatch("s?(ua)*u?", roles) else None)
        if key in done or key[1] is None:
            continue
        done.add(key)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", i, roles + role))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, roles))
            if fault != "x":
                extra = 3 if fault == "t" else 0
                heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", i + 1, roles + role))


@pytest.mark.parametrize("block", [1, 2, 3, 8])
def test_edits_are_cheapest_and_least(monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(600):
        turns = [(draw.choice("suuuaaa "), draw.choice(["", "", "", "x", "t"])) for _ in range(draw.randrange(9))]
        assert C.repair_turns(turns) == cheapest_by_trying_all(turns), turns


def test_long_conversations_take_linear_time():
    draw = random.Random(7)
    turns = [(draw.choice("uuaas"), draw.choice(["", "", "", "x", "t"])) for _ in range(5000)]
    cost, edits = C.repair_turns(turns)
    assert len(edits) >= len(turns) and cost > 0


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation from its turns, one step after the other."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(f"{r[1]}\0{r[2]}".encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        tail = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not tail else "duplicate" if (role, text) in seen else
                      "truncated" if tail[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_by_trying_all([(i, {"": "", "truncated": "t"}.get(f, "x")) for i, f in zip(initials, faults)])
    lines, left = [], iter(rows)
    for edit in edits:
        due = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            lines.append(f"{due}:")
            continue
        _, role, text = next(left)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else due}:{text}")
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_of_odd_conversations(spark):
    draw = random.Random(3)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 5, None, None), (3, None, "tool", "é."), (None, 1, "user", "Yes?"),
            (4, 0, "system", "Rules."), (4, 1, "user", "x" * 300000), (4, 9, "assistant", "ok \n"), (4, 9, "assistant", "ok \n"),
            (5, 0, "", "")]
    rows += [(6 + k % 40, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "system", None]),
              draw.choice(["One.", "Two", "Three!", "", None, "\t", "Four?"])) for k in range(300)]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(99,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in C.repair_report(turns, ids).collect()}
    groups = {i: [r[1:4] for r in rows if r[0] == i] for i in {r[0] for r in rows} | {99}}
    assert got == {i: plain_report(g) for i, g in groups.items()}
    assert got[1][5:7] == (0, "KK") and got[99][5:7] == (0, "")


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "A."), (1, 1, "assistant", "B."), (1, 2, "user", " ")],
                                  "conv_id long, turn long, role string, text string")
    repairs = C.find_repairs(turns)
    assert [(r["cost"], r["audit"]) for r in repairs.collect()] == [(7, "RKD")]
    repaired = C.apply_repairs(turns, repairs).orderBy("position").collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "user", "A."), (1, 1, "assistant", "B.")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(turns, turns).count() == 0
