"""Document operators against plain versions of themselves, on small and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import DOCS, clashing, odd_documents, sentence

from eventide.llm import stretches
from eventide.llm.components import components
from eventide.llm.decontamination import contaminated, without_items
from eventide.llm.mixing import mix, source_targets, take_copies
from eventide.llm.quality import LATEST_POLICY, ablation, passes, quality_ledger
from eventide.llm.sharding import assign_shards, shard_keys
from eventide.llm.simhash import close_pairs, fingerprint, keep_one_per_group, near_duplicates, spanning_links
from eventide.llm.substrings import remove_repeats
from eventide.llm.text import looked_up, words
from eventide.llm.toxicity import END, ORDER, PARTS, START, score_toxicity, with_evidence

ITEMS = "item_id long, text string"


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_fingerprint_follows_its_definition():
    text = "The cat SAT on\tthe mat\nand the cat sat"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64(" ".join(tokens[i : i + 4]), seed=42).intdigest() for i in range(len(tokens) - 3)]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % 2**64 == wanted
    assert fingerprint(None) == fingerprint(b" \n") == 0


@pytest.mark.parametrize("segments", [(21, 21, 22), (32, 32), (11, 11, 11, 11, 10, 10)])
def test_close_pairs_finds_every_pair(spark, segments):
    values = [0, 1, 0b11111, -1, (1 << 63) - 1, 0xF << 30, 5 << 50, (5 << 50) ^ (0b1111 << 20), (5 << 50) ^ (0b11111 << 20)]
    found = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, segments)
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 4}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(50 + i, 40) for i in range(5)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {40: 40} | {50 + i: 40 for i in range(5)}


def test_near_copies_leave_few_links(spark):
    draw = random.Random(3)
    bases = [draw.getrandbits(64) for _ in range(5)]
    values = {base ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(0, 3))) for base in bases for _ in range(60)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    links = spanning_links(close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).coalesce(2))
    assert links.count() < 2 * len(signed) < len(pairs)
    root = {v: v for v in signed}
    while moved := [(a, b) for a, b in pairs if root[a] != root[b]]:
        for a, b in moved:
            root[a] = root[b] = min(root[a], root[b])
    linked = {v for pair in pairs for v in pair}
    assert {r.node: r.root for r in components(links).collect()} == {v: root[v] for v in linked}


def test_frequent_keys_are_looked_up_like_others(spark, scratch):
    spark.range(6000).selectExpr("id", "IF(id % 2 = 0, 7, id) AS key").write.parquet(f"{scratch}/rows")
    table = spark.range(0, 4000).selectExpr("id AS key", "id * 2 AS value")
    found = looked_up(spark.read.parquet(f"{scratch}/rows"), table, "key").collect()
    assert len(found) == 6000
    assert all(r.value == (14 if r.id % 2 == 0 else 2 * r.id if r.id < 4000 else None) for r in found)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    groups = near_duplicates(docs).collect()
    assert len(groups) == docs.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {3}
    kept = keep_one_per_group(clashing(docs))
    assert kept.count() == len({r.root for r in groups}) and kept.columns == clashing(docs).columns


def test_items_are_found_whole_changed_and_not_by_chance(spark):
    item = sentence(10, 30)
    changed = item.split()
    changed[0] = "other"
    half = " ".join(item.split()[:15])
    texts = [f"{sentence(11, 500)} {item.upper().replace(' ', ', ')}! {sentence(12, 500)}", " ".join(changed), half, sentence(13, 40), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(5, item), (4, item.upper()), (4, sentence(14, 30)), (6, "too short"), (7, None), (None, item)], ITEMS)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 4), (0, 5), (1, 4), (1, 5)}
    assert {r.doc_id for r in without_items(clashing(docs), items).collect()} == {2, 3, 4, 5}
    assert contaminated(odd_documents(spark), items.limit(0)).count() == 0


def test_short_items_are_found_whole(spark):
    docs = spark.createDataFrame([(1, "It is, THE answer now"), (2, "the answer is"), (3, "answer the"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "The answer!"), (2, "is the answer now"), (3, "?"), (4, "answer")], ITEMS)
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (1, 2), (1, 4), (2, 4), (3, 4)}
    assert without_items(docs, items).count() == 4
    assert {r.doc_id for r in without_items(docs, items, least_words=2).collect()} == {3, 4}


def test_items_are_counted_as_a_plain_search_counts_them(spark):
    items = {i: sentence(100 + i, 8 + i) for i in range(12)}
    texts = [(i, f"{sentence(i, 30)} {' '.join(items[i % 12].split()[i % 4 :])} {items[(i * 5) % 12]}") for i in range(40)]
    # One id with two texts that hold half an item each, and a document that holds every item.
    half = items[11].split()
    texts += [(50, " ".join(half[:10])), (50, " ".join(half[9:])), (51, " ".join(items.values())), (None, items[3])]
    cut = lambda text: {tuple(text.split()[j : j + 5]) for j in range(len(text.split()) - 4)}
    wanted = {}
    for doc_id, text in texts:
        for item_id, item in items.items():
            held = len(cut(item) & cut(text))
            if doc_id is not None and held >= 0.8 * len(cut(item)):
                wanted[doc_id, item_id] = (len(cut(item)), held)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(list(items.items()), ITEMS)
    assert {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in contaminated(docs, table).collect()} == wanted
    assert without_items(docs, table).filter("doc_id IS NULL").count() == 0


def test_repeated_windows_go_from_later_documents(spark):
    passage = sentence(20, 40)
    texts = {i: f"{sentence(30 + i, 20)} {passage if i % 2 else ''} {sentence(60 + i, 20)}" for i in range(8)} | {9: passage, 10: "short", 11: None}
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in texts.items()], DOCS).unionByName(odd_documents(spark))
    rows = [(r.doc_id, plain_words(r.text)) for r in docs.collect()]
    first = {}
    for doc_id, tokens in rows:
        for j in range(len(tokens) - 12) if doc_id is not None else ():
            window = tuple(tokens[j : j + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    wanted = Counter()
    for doc_id, tokens in rows:
        gone = {k for j in range(len(tokens) - 12) if doc_id is not None and first[tuple(tokens[j : j + 13])] < doc_id for k in range(j, j + 13)}
        wanted[doc_id, len(tokens), len(gone), " ".join(t for k, t in enumerate(tokens) if k not in gone)] += 1
    assert Counter(map(tuple, remove_repeats(docs).collect())) == wanted


def test_edges_of_a_common_passage_are_spread(spark, monkeypatch):
    passage = sentence(20, 40)
    docs = spark.createDataFrame([(i, f"{sentence(100 + i, 30)} before{i} {passage} after{i} {sentence(900 + i, 30)}") for i in range(300)], "doc_id long, text string")
    sent, spans = [], stretches.stored

    def watched(frame, name):
        table = spans(frame, name)
        sent.extend([table.filter("string IS NOT NULL").count()] if name == "spans" else [])
        return table

    monkeypatch.setattr(stretches, "stored", watched)
    monkeypatch.setattr(stretches, "PORTION_BYTES", 6000)
    monkeypatch.setattr(stretches, "BUCKET_BYTES", 6000)
    for most, spread in ((6000, True), (10**9, False)):
        monkeypatch.setattr(stretches, "MOST_BYTES", most)
        sent.clear()
        found = {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()}
        assert found == {i: 40 if i else 0 for i in range(300)}
        # Only a bucket too large for one task sends its windows on one by one.
        assert (sent[0] > 0) == spread


def test_ledger_measures_and_ablates(spark):
    texts = ["a b c a b c x", "#a $b\nline\nline\n \n", sentence(1, 60), "LOUD " * 60, None]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    ledger = quality_ledger(clashing(docs))
    found = {r.doc_id: r for r in ledger.collect()}
    assert (found[0].n_repeat_words, found[1].n_symbols, found[1].n_dup_lines, found[1].n_words) == (6, 2, 1, 4)
    assert (found[4].n_words, found[4].word_chars) == (0, 0)
    assert [r.doc_id for r in ledger.filter(passes(LATEST_POLICY)).collect()] == [2]
    worth = {r.rule: (r.rejected, r.rejected_alone) for r in ablation(ledger).collect()}
    assert worth["too_short"][0] == 3 and worth["repeated_phrases"][0] == 2


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, sentence(i % 300, 20 + i % 50), "en", "a", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    keys = shard_keys(docs)
    found = assign_shards(keys, 6).collect()
    slots, sizes, shards_of = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards_of[r.group_key].add(r.shard)
    assert len(found) == 900 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values()) and len(sizes) == 6
    assert all(len(shards) == 1 for shards in shards_of.values())


def test_a_text_larger_than_a_shard_is_divided(spark):
    rows = [(i, "same text again" if i % 3 else sentence(i, 5), "en", "a", 0) for i in range(3000)]
    found = assign_shards(shard_keys(spark.createDataFrame(rows, DOCS)), 8).groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(found) == 8 and max(r.size for r in found) < 1.2 * min(r.size for r in found)


def test_targets_stop_at_twice_the_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 300, None: 90}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        level = (left - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert {r.source: r.target for r in found} == pytest.approx({s: 2 * sizes[s] if s in full else level * w for s, w in weights.items()})


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, sentence(i, 5 + i % 90), "en", "abc"[min(i % 5, 2)], 0) for i in range(900)], DOCS)
    taken = take_copies(docs, F.size(words("text")))
    by_source = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 200 for r in by_source) and taken.filter("copies > 2 or copies < 0").count() == 0
    assert mix(docs).exceptAll(mix(docs)).count() == 0 and mix(docs).count() == taken.agg(F.sum("copies")).first()[0]


def test_toxic_words_are_learnt_and_clean_documents_left_alone(spark):
    # Made-up insults stand for toxic words.
    rows = [(i, sentence(i, 60) + (" grumblewort snarlface" * 2 if i % 4 == 0 else ""), "en", "a", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels, F.col("doc_id") < 400).collect()}
    held = range(400, 600)
    assert sum(scores[i] >= 0.7 for i in held if i % 4 == 0) >= 45 and sum(scores[i] >= 0.7 for i in held if i % 4) <= 3


def test_unseen_words_are_no_evidence(spark):
    # Made-up insults stand for toxic words; the last text is random letters.
    rows = [(i, sentence(i, 60) + (" grumblewort snarlface" * 2 if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, "χφσφβθασνωελ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels, F.lit(True)).collect()}
    assert found[400].evidence == 0 and found[400].score < 0.5 < found[0].score


def test_evidence_is_the_mean_excess_of_all_words(spark):
    def windows(word):
        marked = START * (ORDER - 1) + word + END
        return [marked[i : i + ORDER] for i in range(len(word) + 1)]

    def evidence(text):
        found = re.findall(r"[^\W\d_]+", (text or "").lower())
        ratios = [sum(seen.get(gram, contexts.get(gram[:-1], 0)) for gram in windows(word)) for word in found]
        return sum(max(0, ratio - 2 * PARTS) for ratio in ratios) / max(len(found), 1) / PARTS

    pick = random.Random(5)
    long_words = ["".join(pick.choices("abé", k=k)) for k in (30, 31, 32, 33, 64, 65, 500)]
    texts = [None, "", " \n", "ab_ba7AB-ba\x00ab\x1fba", "ÉAB²ab³ba٣ab’ba", "\u212aab", "İab ab", "ab ab ab", " ".join(long_words), *long_words]
    grams = sorted({gram for word in [*long_words, "ab", "ba", "éab"] for gram in windows(word)})
    contexts = {gram[:-1]: pick.randrange(-PARTS, PARTS) for gram in grams[::2]}
    seen = {gram: pick.randrange(-PARTS, 3 * PARTS) for gram in grams[::3]}
    docs = spark.createDataFrame([(i % 5 or None, text, None) for i, text in enumerate(texts)], "doc_id long, text string, toxic int")
    tables = [spark.createDataFrame(list(table.items()), f"{key} string, {value} long") for table, key, value in ((seen, "gram", "ratio"), (contexts, "context", "otherwise"))]
    found = with_evidence(docs, *tables).collect()
    wanted = [evidence(text) for text in texts]
    assert [row.evidence for row in found] == wanted and sum(value > 0 for value in wanted) > 5


def test_odd_rows_and_empty_tables_pass_through_all(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    for table in (docs, clashing(docs), docs.limit(0)):
        n = table.count()
        assert quality_ledger(table).count() == n
        assert remove_repeats(table).count() == n
        assert assign_shards(shard_keys(table)).count() == n
        assert take_copies(table, F.size(words("text"))).count() == n
        assert mix(table).columns == table.columns
        assert near_duplicates(table).count() == n
        assert score_toxicity(table, labels, F.lit(True)).count() == n
