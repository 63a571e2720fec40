"""Jobs over a folder of tables, compared with plain Python on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from rows import DOCS, odd_documents, sentence

from eventide.llm.quality import document_quality
from eventide.llm.simhash import document_fingerprint_groups, fingerprint


@pytest.fixture()
def folder(spark, scratch):
    draw = random.Random(8)
    texts = ["\n".join(" ".join(draw.choices(["a", "b#", "<c>", "d e f g", "  "], k=draw.randint(0, 30))) for _ in range(4)) for _ in range(40)]
    texts += [sentence(9, 400) + f" end{i}" for i in range(10)]
    docs = spark.createDataFrame([(100 + i, text, "en", "a", 0) for i, text in enumerate(texts)], DOCS)
    docs.unionByName(odd_documents(spark)).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_quality_measures_equal_a_plain_count(spark, folder):
    wanted = Counter()
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        text = row.text or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)})
        failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        wanted[row.doc_id, len(tokens), sum(map(len, tokens)), symbols, len(lines) - len(set(lines)), repeated, failed] += 1
    found = document_quality(spark, folder)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, found.select(*names).collect())) == wanted
    assert found.filter("base_failed AND kept").count() == 0


def test_near_duplicate_groups_equal_a_plain_search(spark, folder):
    rows = [(row.doc_id, fingerprint(row.text.encode() if row.text else None) % 2**64) for row in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    group = {value: value for _, value in rows}
    near = [(a, b) for a in group for b in group if a < b and (a ^ b).bit_count() <= 4]
    while moved := [(a, b) for a, b in near if group[a] != group[b]]:
        for a, b in moved:
            group[a] = group[b] = min(group[a], group[b])
    least = {}
    for doc_id, value in rows:
        if doc_id is not None:
            least[group[value]] = min(doc_id, least.get(group[value], doc_id))
    wanted = Counter((doc_id, f"{value:016x}", least.get(group[value])) for doc_id, value in rows)
    assert Counter(map(tuple, document_fingerprint_groups(spark, folder).collect())) == wanted
