"""Find license notices: fixed phrases, and places that contain most words of a template.

A place is a run of words little longer than the template, whatever line breaks are in it,
since longer notices are usually wrapped. Words that lie further apart are no notice.

The template search is an exact set-similarity join. Words are ordered by how often they
occur in the whole corpus. A place that holds ``needed`` of a template's words must hold one
of its ``size - needed + 1`` rarest (prefix filter), and the template's words around that
one must be enough for their number (length filter) and lie within reach of it (positional
filter). Only such places are compared in full, so the join finds every one above the threshold.

Null text has no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents
from loanlens.llm.words import ALPHANUMERIC, Words, pieces, split_words, text_function

#: Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening words of common license notices.
TEMPLATES = (
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
)
CONTAINMENT = 0.9

FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
         "labels array<string>, score double")


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of ``words`` occurs in all texts."""
    wanted = pa.array(words, pa.large_string())

    def count(batches):
        total = np.zeros(len(words) + 1, np.int64)
        for piece in pieces(batches):
            found = split_words(piece.column("text"), ALPHANUMERIC)
            known = pc.fill_null(pc.index_in(found.vocabulary, wanted), len(words)).to_numpy()
            total += np.bincount(known, np.bincount(found.codes, minlength=len(known)), len(words) + 1).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words))), pa.array(total[:-1])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {words[r["word"]]: r["n"] for r in rows}


class Template:
    """A template's words from rare to frequent, and what a place needs of them."""

    def __init__(self, label: str, text: str, threshold: float, frequency: dict[str, int]):
        own = split_words(pa.array([text]), ALPHANUMERIC)
        words = set(own.vocabulary.to_pylist())
        self.label = label
        self.window = math.ceil(len(own.codes) / threshold)
        self.words = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        self.needed = math.ceil(threshold * len(words) - 1e-9)
        self.prefix = self.words[:len(words) - self.needed + 1]

    def in_windows(self, words: Words) -> Iterator[tuple[int, float]]:
        """Texts with a word of the prefix, and the shares of the template in runs of ``window`` words near it."""
        starts = words.starts
        known = pc.fill_null(pc.index_in(words.vocabulary, pa.array(self.words, words.vocabulary.type)), -1).to_numpy()
        word = known[words.codes] if len(words.codes) else np.zeros(0, int)
        at = np.flatnonzero(word >= 0)
        rare = np.flatnonzero((word >= 0) & (word < len(self.prefix)))
        at = at[np.searchsorted(rare, at + self.window) > np.searchsorted(rare, at - self.window, side="right")]
        near = np.searchsorted(at, at + self.window) - np.searchsorted(at, at - self.window, side="right")
        at = at[near >= self.needed]
        text_of = np.searchsorted(starts, at, side="right") - 1
        last = [-1] * len(self.words)
        for place, k, text, start in zip(at.tolist(), word[at].tolist(), text_of.tolist(), starts[text_of].tolist()):
            last[k] = place
            first = max(start, place - self.window + 1)
            yield text, sum(p >= first for p in last) / len(self.words)


def with_licenses(docs: DataFrame, column: str, phrases: dict[str, str] = PHRASES, templates=TEMPLATES,
                  threshold: float = CONTAINMENT) -> DataFrame:
    """``docs`` with a struct ``column``: number of words, phrase places and labels, template labels and best score."""
    vocabulary = sorted({w for _, t in templates for w in split_words(pa.array([t]), ALPHANUMERIC).vocabulary.to_pylist()})
    frequency = word_frequencies(docs, vocabulary)
    made = [Template(label, text, threshold, frequency) for label, text in templates]
    split_phrases = [(phrase.split(), label) for phrase, label in phrases.items()]

    def convert(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        starts, text_of = words.starts, words.text_of
        base = [[] for _ in range(len(texts))]
        for phrase, label in split_phrases:
            codes = pc.index_in(pa.array(phrase, pa.large_string()), words.vocabulary)
            if codes.null_count:
                continue
            at = np.flatnonzero(words.codes == codes[0].as_py())
            for k, code in enumerate(codes.to_pylist()[1:], 1):
                at = at[at + k < len(words.codes)]
                at = at[(words.codes[at + k] == code) & (text_of[at + k] == text_of[at])]
            for place in at.tolist():
                base[text_of[place]].append((place - int(starts[text_of[place]]), label))

        best, labels = np.zeros(len(texts)), [set() for _ in range(len(texts))]
        for template in made:
            for text, share in template.in_windows(words):
                best[text] = max(best[text], share)
                if share >= threshold:
                    labels[text].add(template.label)
        rows = []
        for k, found in enumerate(base):
            places, own = [p for p, _ in found], {label for _, label in found}
            rows.append({"n_words": int(starts[k + 1] - starts[k]), "n_base": len(found),
                         "first_word": min(places, default=None), "last_word": max(places, default=None),
                         "base_labels": sorted(own), "labels": sorted(own | labels[k]),
                         "score": 1.0 if own else float(best[k])})
        strings = pa.list_(pa.string())
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                                         ("last_word", pa.int64()), ("base_labels", strings), ("labels", strings),
                                         ("score", pa.float64())]))

    return docs.withColumn(column, text_function(convert, FOUND)("text"))


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where the named ones stand."""
    found = with_licenses(read_documents(spark, data_dir).select("doc_id", "text"), "found")
    joined = [F.array_join(f"found.{c}", ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word", *joined, "found.score")
