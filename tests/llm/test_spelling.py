"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventide.llm import spelling
from eventide.llm.spelling import count_words, letter_runs, near_words, spelling_variants


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    return shorter | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def plain_variants(counts, ratio=10):
    letters = set("".join(counts))
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [other for other in edits(word, letters) if other in counts and other != word and other]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form = best if best and word and counts[best] >= ratio * n else None
        rows[word], forms[word] = (form, n, len(near) if word else 0, counts.get(form)), form
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (row[0], root, *row[1:])
    return rows


def found_variants(spark, counts):
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("most_words, most_between", [(20_000, 100), (3, 2)])
def test_all_near_words_are_found(spark, monkeypatch, most_words, most_between):
    monkeypatch.setattr(spelling, "MOST_WORDS", most_words)
    monkeypatch.setattr(spelling, "MOST_BETWEEN", most_between)
    pick = random.Random(3)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))) for _ in range(900)}
    counts = {word: 10 ** pick.randrange(5) * pick.randrange(1, 9) for word in sorted(words)}
    assert found_variants(spark, counts) == plain_variants(counts)


def test_very_long_words(spark):
    long_word = "ab" * 3000
    counts = {long_word: 500, long_word[:2000] + "x" + long_word[2000:]: 20, long_word[:-5] + "y" + long_word[-4:]: 2, "z" + long_word: 3, "": 4}
    assert found_variants(spark, counts) == plain_variants(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("The naïve naïve co-op's naïve",), (None,), ("",), ("naïve 12 ÉTÉ été",)], "text string")
    runs = docs.select(letter_runs("text").alias("runs"))
    words = [word for r in runs.collect() for word in r.runs]
    assert Counter(words) == Counter(["The", "naïve", "naïve", "co", "op", "s", "naïve", "naïve", "ÉTÉ", "été"])
    counted = count_words(runs.selectExpr("explode(runs) AS word"), 5, 2)
    assert [tuple(r) for r in counted.collect()] == [("naïve", 4)]


def test_empty_and_null_vocabularies(spark):
    for rows in ([], [(None, 5)]):
        assert spelling_variants(spark.createDataFrame(rows, "word string, n long")).count() == 0
