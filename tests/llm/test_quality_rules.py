"""Rule measurements and bitwise policies against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from loanlens.llm import quality_rules as Q

SCHEMA = "doc_id long, text string, n_words string, measured string"
WORD = r"[^\x20\x09-\x0D]+"


def plain(text: str | None) -> tuple:
    """Words, word characters, symbols, repeated lines and words in repeated three-word windows."""
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), sum(lines.values()) - len(lines), len(repeated))


def texts() -> list:
    draw = random.Random(11)
    words = ["tree", "Tree", "é", "漢字", "🙂", "#", "a|b", "12", "\x1f", " ", "<x>"]
    rows = [(k, "".join(draw.choice(words[:draw.randrange(1, 12)]) + draw.choice([" ", " ", "\n", "\r\n", "\t", "\n\n"])
                        for _ in range(draw.randrange(120)))) for k in range(300)]
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "one two"), (303, "one two"), (304, "w " * 100000),
                   (None, "\n".join("same line" for _ in range(60)))]


def test_measurements_and_verdicts(spark):
    rows = texts()
    ledger = Q.rule_ledger(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    got = ledger.select("doc_id", *Q.MEASURES[:5], "failed_rules", Q.passes("base").alias("base")).collect()
    assert Counter((r[0], *tuple(r)[1:6]) for r in got) == Counter((i, *plain(t)) for i, t in rows)
    for r in got:
        assert r["base"] == (r["n_words"] >= 50 and 100 * r["n_repeat_words"] <= 50 * r["n_words"])
        assert bool(r["failed_rules"] & Q.rule_bits(("symbols",))) == (100 * r["n_symbols"] > 10 * r["n_words"])


def test_ablation_equals_counting_without_the_rule(spark):
    ledger = Q.rule_ledger(spark.createDataFrame([(*r, "x", "y") for r in texts()], SCHEMA))
    failed = [r["failed_rules"] for r in ledger.select("failed_rules").collect()]
    for r in Q.ablation(ledger, "v1").collect():
        rest = Q.rule_bits(tuple(x for x in Q.RULES if x != r["rule"]))
        assert r["failed"] == sum(f & Q.rule_bits((r["rule"],)) > 0 for f in failed)
        assert r["only_this"] == sum(f & rest == 0 for f in failed) - sum(f == 0 for f in failed)


def test_empty_table(spark):
    ledger = Q.rule_ledger(spark.createDataFrame([], SCHEMA))
    assert ledger.count() == 0 and Q.ablation(ledger, "v1").count() == 0
