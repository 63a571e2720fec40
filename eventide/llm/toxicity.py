"""Toxicity scores from class-conditional Kneser-Ney models.

Two models read a word letter by letter: one learnt from toxic documents, one
from ordinary ones. Both fall back on the same counts of letter pairs and
triples, taken over all words, so a rare expression looks alike to both and
weighs little. A word speaks against a document as far as the toxic model
explains it better than chance allows; a document's evidence is the mean over
its words, so long and short texts compare. A logistic curve, fitted on labelled
documents that the counts did not see, turns the evidence into a score.

The shared counts are taken over all documents, the class counts over a bounded
sample of labelled ones. So the ratios that the models learn are few enough to send
to every task, and each text is scored where it is read.

Comparing the likelihoods of whole texts, word by word, was tried first and misses
most toxic documents: a few insults are lost among hundreds of ordinary words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored
from eventide.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Every ASCII character that is no letter, to be replaced by a blank.
BLANKS = {code: " " for code in range(128) if not chr(code).isalpha()}
START, END = "\x02", "\x03"
#: Letters a model sees at once: five of context and the next one.
ORDER = 6
#: A word's first letters have these marks for the context that they lack.
MARKS = START * (ORDER - 1)
#: Counts taken off before smoothing, from a class's own counts and the shared ones.
CLASS_DISCOUNT = 2.0
SHARED_DISCOUNT = 0.75
#: Log-likelihood ratio that a word must exceed to count.
LEAST_RATIO = 2.0
#: Ratios are kept in whole parts of this size, so that sums don't depend on their order.
PARTS = 1_000_000
#: Labelled documents that the logistic curve is fitted on, at most.
CURVE_ROWS = 20_000
#: Evidence is taken on a log scale from here.
LEAST_EVIDENCE = 0.01
THRESHOLD = 0.7
#: Labelled documents that the models learn from, at most (about).
MOST_LABELLED = 50_000
#: Letters of a word that are cut into n-grams at a time; longer words are cut in pieces.
PIECE = 32
#: Words whose excess a task remembers.
KNOWN_WORDS = 1 << 18


def _words(text: str | None) -> list[str]:
    """The words of a text in lower case; none of a null text."""
    text = (text or "").lower()
    # Plain ASCII is split much faster without the pattern.
    return text.translate(BLANKS).split() if text.isascii() else WORD.findall(text)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of a batch, with the documents of each class that hold it; rows without a class add none."""
    for batch in batches:
        held: set[str] = set()
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = _words(text.as_py())
            held.update(words)
            if toxic is not None:
                counts[toxic].update(set(words))
        found = list(held)
        yield pa.record_batch(
            [pa.array(found, pa.string()), *(pa.array([counts[c].get(w, 0) for w in found], pa.int64()) for c in (0, 1))],
            ["word", "ordinary", "toxic"],
        )


def _grams(words: Iterable[str]) -> tuple[pa.Array, pa.Array]:
    """Each letter of the words, and each end, after five letters of context; and the number of its word."""
    pieces, numbers = [], []
    for number, word in enumerate(words):
        marked = MARKS + word + END
        for at in range(0, len(word) + 1, PIECE):
            pieces.append(marked[at : at + PIECE + ORDER - 1])
            numbers.append(number)
    cut = pa.table({"gram": pa.array(pieces, pa.string()), "word": pa.array(numbers, pa.int64()), "length": pa.array(map(len, pieces), pa.int64())})
    # With the shortest first, those that go on to the next letter are the rest of the table.
    cut = cut.sort_by("length")
    ended = np.searchsorted(cut["length"], np.arange(PIECE) + ORDER)
    left = [cut.slice(int(rows)).select(["gram", "word"]) for rows in ended]
    grams = pa.concat_tables(t.set_column(0, "gram", pc.utf8_slice_codeunits(t["gram"], at, at + ORDER)) for at, t in enumerate(left))
    return grams["gram"].combine_chunks(), grams["word"].combine_chunks()


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of context and next letter, and how many different words have them."""
    for batch in batches:
        grams, numbers = _grams(batch.column("word").to_pylist())
        found = pa.table({"gram": grams, **{c: batch.column(c).take(numbers) for c in ("ordinary", "toxic")}})
        counts = found.group_by("gram", use_threads=False).aggregate([("ordinary", "sum"), ("toxic", "sum"), ("gram", "count")])
        yield from counts.rename_columns(["gram", "ordinary", "toxic", "words"]).to_batches()


def learn(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gram, ratio), how much likelier an n-gram's last letter is in toxic words, and (context, otherwise).

    ``words`` are all words of the corpus with the labelled documents of each
    class that hold them. Words of no labelled document still count for what
    both classes share. Where the discount takes both classes' own counts, only
    the context's shares of the shared counts differ: such n-grams have the
    context's ratio. Contexts that are left out have a ratio of 0.
    """
    grams = words.mapInArrow(_gram_counts, "gram string, ordinary long, toxic long, words long")
    grams = stored(grams.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "words"))), "letter-counts")

    next_letter, context = F.right("gram", F.lit(1)), F.expr("left(gram, length(gram) - 1)")
    parts = grams.select("*", next_letter.alias("next"), context.alias("context"), F.right(context, F.lit(2)).alias("pair"))
    triples = parts.groupBy("pair", "next").agg(F.sum("words").alias("n"))
    letters = triples.groupBy("next").agg(F.sum("n").alias("n"))
    letters = letters.select("next", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("p_letter"))
    pairs = triples.groupBy("pair").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    shared = (F.col("n") - SHARED_DISCOUNT + SHARED_DISCOUNT * F.col("kinds") * F.col("p_letter")) / F.col("total")
    triples = triples.join(pairs, "pair").join(letters, "next").select("pair", "next", shared.alias("shared"))

    def taken(count: str) -> Column:
        return F.least(F.col(count).cast("double"), F.lit(CLASS_DISCOUNT))

    contexts = parts.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_total") for c in ("ordinary", "toxic")), *(F.sum(taken(c)).alias(f"{c}_taken") for c in ("ordinary", "toxic"))
    )

    def spare(count: str) -> Column:
        """The part of a class's probability that the shared counts hand out."""
        total = F.col(f"{count}_total")
        return F.when(total > 0, F.col(f"{count}_taken") / total).otherwise(1.0)

    def chance(count: str) -> Column:
        own = F.when(F.col(f"{count}_total") > 0, (F.col(count) - taken(count)) / F.col(f"{count}_total")).otherwise(0.0)
        return own + spare(count) * F.col("shared")

    def ratio(toxic: Column, ordinary: Column) -> Column:
        return F.round(F.log(toxic / ordinary) * PARTS).cast("long")

    contexts = stored(contexts.filter("ordinary_total > ordinary_taken OR toxic_total > toxic_taken"), "letter-contexts")
    own = parts.filter(F.greatest("ordinary", "toxic") > CLASS_DISCOUNT).join(contexts, "context").join(triples, ["pair", "next"])
    seen = stored(own.select("gram", ratio(chance("toxic"), chance("ordinary")).alias("ratio")), "letter-ratios")
    return seen, contexts.select("context", ratio(spare("toxic"), spare("ordinary")).alias("otherwise"))


def with_evidence(docs: DataFrame, seen: DataFrame, contexts: DataFrame) -> DataFrame:
    """(doc_id, toxic, evidence) of every row of (doc_id, text, toxic), by the tables of ``learn``.

    Evidence is the mean excess of the words; 0 for a text without words. The tables
    are bounded by ``MOST_LABELLED`` and go to every task.
    """
    tables = [table.toArrow().to_pydict() for table in (seen, contexts)]
    held = docs.sparkSession.sparkContext.broadcast([dict(zip(*table.values())) for table in tables])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, contexts = held.value

        @lru_cache(KNOWN_WORDS)
        def excess(word: str) -> int:
            marked = MARKS + word + END
            total = -int(LEAST_RATIO * PARTS)
            for at in range(len(word) + 1):
                gram = marked[at : at + ORDER]
                ratio = seen.get(gram)
                total += contexts.get(gram[:-1], 0) if ratio is None else ratio
            return max(0, total)

        for batch in batches:
            evidence = []
            for text in batch.column(2):
                words = _words(text.as_py())
                evidence.append(sum(map(excess, words)) / max(len(words), 1) / PARTS)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(evidence, pa.float64())], ["doc_id", "toxic", "evidence"])

    return docs.select("doc_id", "toxic", "text").mapInArrow(weigh, "doc_id long, toxic int, evidence double")


def fit_curve(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight pull to 0.

    Both classes weigh the same, however rare toxic documents are.
    Without both classes there is nothing to learn, and every score is close to 0.
    """
    if len(set(toxic.tolist())) < 2:
        return 0.0, -10.0
    x = np.stack([values, np.ones(len(values))], 1)
    weights = np.zeros(2)
    share = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (toxic - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, known: Column) -> DataFrame:
    """(doc_id, evidence, score) of every row of ``docs``.

    ``labels`` are (doc_id, toxic); only documents for which ``known`` holds
    teach the model, three quarters of them the counts and the rest the curve. Of
    more than ``MOST_LABELLED`` labelled documents, a sample of about as many is used.
    Null and empty texts have no evidence and score lowest. Rows without an id
    are scored but teach nothing.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    marks = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    marks = stored(marks, "labels")
    # Chosen by a hash of the id, and all of them unless there are more than the bound.
    share = MOST_LABELLED / max(marks.count(), 1)
    marks = marks.filter(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)
    # A bounded sample, so it can go to every task and the texts stay where they are.
    rows = docs.select("doc_id", "text", known.alias("known")).join(F.broadcast(marks), "doc_id", "left")
    counted = F.when(F.col("known") & (part > 0), F.col("toxic")).alias("toxic")
    words = rows.select("text", counted).mapInArrow(_word_counts, "word string, ordinary long, toxic long")
    words = stored(words.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "words")
    on_curve = F.when(F.col("known") & (part == 0), F.col("toxic"))
    found = stored(with_evidence(rows.select("doc_id", "text", on_curve.alias("toxic")), *learn(words)), "evidence")
    sample = found.filter("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(1)), "evidence").limit(CURVE_ROWS).toArrow()
    slope, offset = fit_curve(np.log(sample["evidence"].to_numpy() + LEAST_EVIDENCE), sample["toxic"].to_numpy())
    score = 1 / (1 + F.exp(-(slope * F.log(F.col("evidence") + LEAST_EVIDENCE) + offset)))
    return found.select("doc_id", "evidence", score.alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
