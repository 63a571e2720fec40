"""Token alignment against walking both token lists side by side."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from rows import clashing, odd_documents, sentence
from tokenizers import Tokenizer

from eventide.llm import alignment
from eventide.llm.alignment import Aligner, ByteTokens, PieceTokens, align_tokens, shared_cuts, with_link_counts
from eventide.llm.text import stored

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="no vocabulary files")
A, B = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

ODD_TEXTS = [
    "plain words, and 12345 more.\n\n  Two  spaces\tand a tab ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "été œuvre ﬁn 日本語 🙂🙂 é    ",
    "a▁b",
    "\x00\x01 \x7f",
    " ",
    "'ll don't WE'LL",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def sides():
    return ByteTokens(open(A, "rb").read()), PieceTokens(open(B, "rb").read())


def random_texts(count):
    pick = random.Random(9)
    letters = "abc ABC  \n\t'.,-0129éÀßœ▁日本🙂́ ​"
    return ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 60))) for _ in range(count)]


def test_byte_tokens_are_those_of_the_vocabulary_file(sides):
    own = Tokenizer.from_file(A)
    own.encode_special_tokens = True
    texts = ODD_TEXTS + random_texts(2000) + [sentence(i, 300) for i in range(20)]
    wanted = [found.ids for found in own.encode_batch([" " + text for text in texts], add_special_tokens=False)]
    assert sides[0].encode(texts) == wanted


def plain_groups(sides, text):
    """Groups of both sides' ids, by walking along both token lists."""
    a, b = sides[0].encode([text])[0], sides[1].encode([text])[0]
    pieces = [[side.pieces[t] for t in ids] for side, ids in zip(sides, (a, b))]
    if not text or not b"".join(pieces[0]) == b"".join(pieces[1]) == b" " + text.encode():
        return []
    groups, i, j, group_a, group_b, at_a, at_b = [], 0, 0, [], [], 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            group_a.append(a[i])
            at_a += len(pieces[0][i])
            i += 1
        else:
            group_b.append(b[j])
            at_b += len(pieces[1][j])
            j += 1
        if at_a == at_b:
            groups.append((group_a, group_b))
            group_a, group_b = [], []
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_groups_of_odd_and_random_texts(sides):
    texts = [None, "", *ODD_TEXTS, *random_texts(500), sentence(1, 400)]
    found = {name: column.to_pylist() for name, column in Aligner(*sides).align(texts).items()}
    for i, text in enumerate(texts):
        groups = plain_groups(sides, text or "")
        assert found["groups"][i] == written(groups), text
        assert found["n_groups"][i] == len(groups)
        assert list(zip(found["linked_a"][i], found["linked_b"][i])) == [(a[-1], b[-1]) for a, b in groups]
    assert found["n_groups"][texts.index("a▁b")] == 0 < found["n_groups"][texts.index(ODD_TEXTS[1])]


def test_shared_cuts_of_random_ends():
    pick = np.random.default_rng(4)
    for share in (0.05, 0.5, 0.95):
        ends = [np.flatnonzero(pick.random(3000) < share) for _ in range(2)]
        lasts = [700, 701, 2999]
        a, b = (np.union1d(side, lasts) for side in ends)
        found = shared_cuts(a, b, np.searchsorted(a, lasts))
        assert found.tolist() == np.searchsorted(a, np.intersect1d(a, b)).tolist()


def test_link_counts_of_a_corpus(spark, sides, monkeypatch):
    monkeypatch.setattr(alignment, "PORTION_CHARS", 500)
    docs = clashing(odd_documents(spark))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    groups = [plain_groups(sides, text or "") for _, text in texts]
    links = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    wanted = Counter()
    for (doc, _), own in zip(texts, groups):
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in own]
        size = [sum(map(len, side)) for side in zip(*own)] or [0, 0]
        wanted[doc, *size, len(own), len(own), sum(n == top for n, top in counts), sum(n for n, _ in counts), written(own)] += 1
    found = with_link_counts(stored(align_tokens(docs, A, B), "alignments")).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == wanted
    assert align_tokens(docs.limit(0), A, B).count() == 0


def test_digest_of_documents(spark, sides, tmp_path):
    docs = odd_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignments(spark, str(tmp_path), FOLDER)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    digest = lambda text: hashlib.sha256(written(plain_groups(sides, text)).encode()).hexdigest() if text else ""
    assert Counter((r.doc_id, r.groups_sha256) for r in found.collect()) == Counter((r.doc_id, digest(r.text)) for r in docs.collect())
