"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("amber birch cedar delta ember fjord grove heath inlet knoll lagoon marsh".split()) + str(pick.randrange(40)) for _ in range(words))


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, ties, repeated rows and repeated ids."""
    long_text = sentence(1, 30_000)
    rows = [
        (1, sentence(2, 80), "en", "a", 1),
        (1, sentence(2, 80), "en", "a", 1),
        (2, sentence(2, 80), "en", "b", 1),
        (2, sentence(3, 70), None, None, None),
        (3, None, "en", "a", 0),
        (4, "", "en", None, 0),
        (5, " \t\n ", "en", "b", 3),
        (None, sentence(4, 60), "en", "a", 1),
        (None, None, None, None, None),
        (6, long_text, "en", "a", 1),
        (7, long_text + " end", "en", "a", 1),
        (8, "été   œuvre", "fr", "b", 1),
    ]
    return spark.createDataFrame(rows, DOCS)


def clashing(docs):
    """The same documents with columns named like those that operators make."""
    names = ("size", "shard", "failures", "n_words", "copies", "slot", "fingerprint", "hash", "words", "odd.name")
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit("x") for name in names})
