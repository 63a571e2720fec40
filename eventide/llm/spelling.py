"""Grouping spelling variants: which words are one letter apart, and which is the usual form.

Two words are near if one letter is inserted, deleted or replaced. They are
found by composing finite-state machines: an acceptor of the vocabulary, a
transducer that makes one edit, and the acceptor again. What the composition
accepts are the pairs of near words.

A vocabulary is too large for one machine, so it is cut into cells. A cell holds
words of ``short`` letters, and of one more, that begin with the same ``head``
letters and end with the same ``tail`` letters; its machine starts in the state
that the head leads to, and its edit lies in the letters between. Every edit is
in one half of the shorter word, so each word goes to the cell of either half,
and each pair is found in just one cell. Crowded cells are halved again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import stored, whole_text

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Cells with more words than this, or more letters between head and tail, are halved.
MOST_WORDS = 20_000
MOST_BETWEEN = 100

NEAR = "word string, n_near long, best_n long, best_word string"


def letter_runs(text: Column | str) -> Column:
    """The runs of Latin letters in a text, as written. Null texts have none."""
    return F.regexp_extract_all(whole_text(text), F.lit(LETTERS), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all else unchanged."""
    return F.translate(word, UPPER, LOWER)


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the long enough and frequent enough values of column ``word``."""
    long_enough = words.filter(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


class Machine:
    """An acceptor of words, minimised: states with the same endings are one state.

    A state is a pair of whether a word may end there and its arcs by letter.
    """

    def __init__(self):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str], start: int = 0, end: int | None = None, depth: int = 0) -> int:
        """The state that accepts the endings, from ``depth`` on, of sorted ``words[start:end]``."""
        end = len(words) if end is None else end
        final = start < end and len(words[start]) == depth
        at, arcs = start + final, {}
        while at < end:
            letter, first = words[at][depth], at
            while at < end and words[at][depth] == letter:
                at += 1
            arcs[letter] = self.add(words, first, at, depth + 1)
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append((final, arcs))
        return self.known[key]

    def common(self, p: int, q: int) -> list[str]:
        """Endings that both states accept."""
        key = (p, q) if p < q else (q, p)
        if key not in self.shared:
            (final_p, arcs_p), (final_q, arcs_q) = self.states[p], self.states[q]
            found = [""] if final_p and final_q else []
            for letter, after in arcs_p.items():
                if letter in arcs_q:
                    found += [letter + rest for rest in self.common(after, arcs_q[letter])]
            self.shared[key] = found
        return self.shared[key]

    def replaced(self, p: int, done: dict[int, list]) -> list[tuple[str, str]]:
        """Pairs of endings of one state with one letter replaced."""
        if p not in done:
            arcs = self.states[p][1]
            found = [(letter + x, letter + y) for letter, after in arcs.items() for x, y in self.replaced(after, done)]
            for (one, after), (other, after_other) in combinations(arcs.items(), 2):
                found += [(one + rest, other + rest) for rest in self.common(after, after_other)]
            done[p] = found
        return done[p]

    def inserted(self, p: int, q: int, at_end: bool, done: dict[tuple[int, int], list]) -> list[tuple[str, str]]:
        """Pairs of an ending of ``p`` and one of ``q`` that has one letter more.

        A letter put into a run of its own kind counts as put behind the run, so
        each pair comes once. With ``at_end`` false, none is put behind the last letter.
        """
        if (p, q) not in done:
            arcs_p, arcs_q = self.states[p][1], self.states[q][1]
            found = []
            for letter, after in arcs_q.items():
                found += [(rest, letter + rest) for rest in self.common(p, after) if (rest[0] != letter if rest else at_end)]
                if letter in arcs_p:
                    found += [(letter + x, letter + y) for x, y in self.inserted(arcs_p[letter], after, at_end, done)]
            done[p, q] = found
        return done[p, q]


def near_pairs(words: list[str], short: int, at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart among words of ``short`` letters, and between them and words of one more."""
    machine = Machine()
    shorter = machine.add(sorted(word for word in words if len(word) == short))
    longer = machine.add(sorted(word for word in words if len(word) > short))
    yield from machine.replaced(shorter, {})
    yield from machine.inserted(shorter, longer, at_end, {})


def _near_in_cell(words: list[str], counts: list[int], short: int, head: int, tail: int) -> list[tuple]:
    """Per word of a cell, how many of the cell's words are near it, and the most frequent of them."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 4 * (short - head - tail)))
    n_of = dict(zip(words, counts))
    start, end = words[0][:head], words[0][len(words[0]) - tail :]
    found: dict[str, tuple] = {}
    for x, y in near_pairs([word[head : len(word) - tail] for word in words], short - head - tail, tail == 0):
        pair = start + x + end, start + y + end
        for word, other in (pair, pair[::-1]):
            near, best = found.get(word, (0, (0, "")))
            rank = (-n_of[other], other)
            found[word] = near + 1, min(best, rank)
    return [(word, near, -best[0], best[1]) for word, (near, best) in found.items()]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of all cells of a task, whose rows come cell by cell."""
    names = NEAR.replace(" long", "").replace(" string", "").split(", ")
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds)], names)

    cell, words, counts, found = None, [], [], []
    for batch in batches:
        for key, word, n in zip(*(batch[name].to_pylist() for name in ("cell", "word", "n"))):
            if key != cell:
                if len(words) > 1:
                    found += _near_in_cell(words, counts, *map(int, cell.split(" ", 3)[:3]))
                cell, words, counts = key, [], []
            words.append(word)
            counts.append(n)
        yield rows(found)
        found = []
    if len(words) > 1:
        yield rows(_near_in_cell(words, counts, *map(int, cell.split(" ", 3)[:3])))


def _placed(words: DataFrame, cells: Column) -> DataFrame:
    """(word, n, short, head, tail, cell) for each cell of each word."""
    placed = words.select("word", "n", F.explode(F.array_distinct(cells)).alias("at")).select("word", "n", "at.*")
    ends = F.left("word", F.col("head")), F.right("word", F.col("tail"))
    return placed.withColumn("cell", F.concat_ws(" ", "short", "head", "tail", F.concat(*ends)))


def _halves(short: Column, head: Column, tail: Column) -> list[Column]:
    """The two cells that halve what lies between head and tail."""
    between = short - head - tail
    half = F.floor(between / 2).cast("int")
    return [
        F.struct(short.alias("short"), head.alias("head"), (tail + between - half).alias("tail")),
        F.struct(short.alias("short"), (head + half).alias("head"), tail.alias("tail")),
    ]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best_word) of all words that have a near word.

    ``vocabulary`` holds each ``word`` once, with its count ``n``. The best near
    word is the most frequent one, on ties the first by code points.
    """
    length, none = F.char_length("word"), F.lit(0)
    named = vocabulary.filter("word <> ''")
    cells = _placed(named, F.array(*_halves(length, none, none), *_halves(length - 1, none, none)))
    while True:
        between = F.col("short") - F.col("head") - F.col("tail")
        sizes = cells.groupBy("cell").agg(F.count("*").alias("words"), F.first(between).alias("between"))
        crowded = sizes.filter((F.col("words") > 1) & (F.col("between") > 1) & ((F.col("words") > MOST_WORDS) | (F.col("between") > MOST_BETWEEN)))
        crowded = stored(crowded.select("cell"), "crowded_cells")
        if crowded.isEmpty():
            break
        halved = _placed(cells.join(crowded, "cell", "left_semi"), F.array(*_halves(F.col("short"), F.col("head"), F.col("tail"))))
        cells = stored(cells.join(crowded, "cell", "left_anti").unionByName(halved), "cells")
    dealt = cells.select("cell", "word", "n").repartition("cell").sortWithinPartitions("cell")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best_word")).alias("best")
    found = dealt.mapInArrow(_near_words, NEAR).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", (-F.col("best.rank")).alias("best_n"), F.col("best.best_word").alias("best_word"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) from word to form ends.

    Each step doubles the distance covered. Forms must not run in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "roots")
        roots = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return roots


def spelling_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word of a vocabulary (word, n).

    A word's ``form`` is its most frequent near word, if that is at least
    ``ratio`` (above 1) times as frequent; else null. ``root`` is the word at the
    end of the forms. ``n_near`` counts the near words. Null words are left out,
    and the empty word is near none.
    """
    known = stored(vocabulary.filter("word IS NOT NULL").select("word", "n"), "vocabulary")
    usual = F.col("best_n") >= F.col("n") * ratio
    judged = known.join(near_words(known), "word", "left").select(
        "word",
        F.when(usual, F.col("best_word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    roots = follow_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
