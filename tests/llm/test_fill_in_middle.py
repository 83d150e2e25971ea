"""Fill-in-middle texts against a plain version, and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from loanlens.llm import fill_in_middle as M

SCHEMA = "doc_id long, text string, output string, n string, cuts string"


def plain(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts() -> list:
    draw = random.Random(5)
    parts = ["word", "A", "é", "漢字", "🙂", " ", "\n", "...", "<", "<P", "S>", "1234", "x" * 40, "\r\n", "\\1", "$2"]
    rows = [(k, "".join(draw.choices(parts, k=draw.randrange(60)))) for k in range(400)]
    rows += [(400, None), (401, ""), (402, "a <M> b"), (None, "some words here"), (403, "x" * 200000 + " 1" * 90000 + "y" * 5),
             (404, "z"), (404, "z"), (405, "aZ[`{@")]
    return rows


def test_output_and_restored_text(spark):
    rows = texts()
    made = M.fill_in_middle(spark.createDataFrame([(*r, "o", "n", "c") for r in rows], SCHEMA))
    assert made.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("restored", M.restored_text(made["output"], made["form"])).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[2:7] == plain(r["doc_id"], r["text"]), r["doc_id"]
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_index_finds_every_boundary():
    for some in (["ab " * 5000 + "!" * 3000, "", "q", "é" * 10, "w" * 9000 + "-" + "w" * 9000], [""], ["", "a"], ["a b"]):
        index, first = M.boundary_index(some)
        expected = [0 if not k else end for text in some
                    for k, end in enumerate([0, *[m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]])]
        assert index[np.arange(len(expected))].tolist() == expected and first[-1] == len(expected)
        assert index.residuals.dtype == np.int8 and len(index.ranks) <= len(expected) // 50 + len(some)


def test_empty_table(spark):
    assert M.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
