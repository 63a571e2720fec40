"""Page operators on small made-up pages."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import time

import pytest
from pyspark.sql import functions as F

from eventide.llm.archives import arc_archive, archived_pages, convert_arc, mark_revisits, page_archives, parse_arc, parse_warc, read_warc, write_warc
from eventide.llm.main_text import blocks, content_side, extract_main_text, main_text
from eventide.llm.reputation import host_reputation, judge_urls
from eventide.llm.text import stored

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_are_cut_by_their_lengths(version):
    bodies = [b"one\n\nhttp://x 0.0.0.0 1 text/html 3\n", b"", b"\x00\xff three"]
    archive = arc_archive("t.arc", version, [(f"http://x/a b{i}", "text/html", body) for i, body in enumerate(bodies)])
    found = [(header["URL"], body) for _, header, body in parse_arc(archive)]
    assert found == [(f"http://x/a b{i}", body) for i, body in enumerate(bodies)]
    with pytest.raises(ValueError):
        list(parse_arc(archive[:-4]))


def test_pages_survive_both_formats(spark, scratch):
    texts = ["<p>\r\n\r\nWARC/1.0\r\n é</p>", "same", "same", "", None, None]
    pages = spark.createDataFrame([(i, "http://x/\n" if i else None, t) for i, t in enumerate(texts)] + [(None, "u", "same")], PAGES)
    rank = F.regexp_extract("head", "X-Page-Id: ([0-9]+)", 1).try_cast("long")
    write_warc(mark_revisits(stored(convert_arc(page_archives(pages)), "records"), rank), f"{scratch}/warc")
    found = read_warc(spark, f"{scratch}/warc").withColumn("page_id", rank).collect()
    assert {r.page_id: r.payload.decode() for r in found if r.type == "response"} == {0: texts[0], 2: "same", 5: ""}
    ids = {r.record_id: r.page_id for r in found}
    assert sorted((r.page_id or -1, ids[r.refers_to], r.payload_bytes) for r in found if r.type == "revisit") == [(-1, 2, 4), (1, 2, 4), (3, 5, 0), (4, 5, 0)]


def test_cut_warc_is_refused():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nContent-Length: 9\r\n\r\nshort"
    with pytest.raises(ValueError):
        list(parse_warc(io.BytesIO(record)))


def test_content_is_kept_and_boilerplate_dropped(spark):
    page = """<html><body class="with-sidebar"><header>Site</header><div id=menu><a href=x>Home</a></div>
    <div class="cookie-notice">We use cookies</div><div class="post-content"><h2>Title &amp; more</h2>
    <p>First <b>bold</b>\n words.<p>Short.<script>if (a < b) "</p>"</script><form>Mail</form><ul><li>one<li>two</ul></div>
    <div class="comments"><p>A long comment that a reader has left under the article.</p></div><footer>(c)</footer>"""
    assert main_text(page) == "Title & more\nFirst bold words.\nShort.\none\ntwo"
    found = extract_main_text(spark.createDataFrame([(1, None, None), (None, "u", ""), (2, "u", "<p")], PAGES)).collect()
    assert [r.text for r in found] == ["", "", ""]


def test_one_word_in_a_class_does_not_lose_an_article():
    for start in ('<article class="post category-news tag-social">', '<div class="content no-sidebar">', '<div class="social-story-wrapper">'):
        story = " ".join(["Some words of a story."] * 30)
        assert main_text(f"{start}<p>{story}<p>In between.<p>{story}") == f"{story}\nIn between.\n{story}"


def test_adverts_are_dropped_wherever_they_stand():
    advert = "Buy this, it is cheap. " * 30
    page = f"""<article><h1>Title</h1><p>One two.</p><p class="advert">{advert}</p><h2 class=ad>{advert}</h2>
    <p>Three <span class="ad-label">an <span>ad</span></span>four <a class="link" href=x>five</a>.</p>
    <ul><li><a href=x>six</a></ul><article class=comment><p>{advert}</article></article>"""
    assert main_text(page) == "Title\nOne two.\nThree four five.\nsix"


def test_the_cut_corrects_what_single_blocks_seem_to_be():
    story = "<p>" + "A long paragraph of the story. " * 10
    page = f"<div>{story}<p>Short.{story}<p><a href=x>A linked remark</a>{story}</div><div><a href=x>Home</a></div><div>Short.</div><div><a href=x>About us</a></div>"
    found = blocks(page)
    assert [block.score > 0 for block in found] == [True, False, True, False, True, False, False, False]
    kept = main_text(page).split("\n")
    assert len(kept) == 5 and kept[1] == "Short." and kept[3] == "A linked remark"


@pytest.mark.parametrize(
    "page, kept",
    [
        ("<article>" + "<p>word word</p><p class=ad>buy</p>" * 50000, 50000),
        ("<div>" * 200000 + "</span></b></section>" * 50000, 0),
        ("<" + "a" * 2000000, 0),
        ('<a x=">" ' * 200000, 0),
        ("<p " + 'class="a-b" ' * 150000 + ">" + "word " * 50, 1),
    ],
    ids=["adverts", "unclosed", "endless name", "open quotes", "attributes"],
)
def test_long_and_broken_pages_take_seconds(page, kept):
    begun = time.process_time()
    assert len(main_text(page).splitlines()) == kept
    assert time.process_time() - begun < 30


def test_minimum_cut_is_minimal():
    draw = random.Random(5)
    for _ in range(200):
        n = draw.randint(1, 7)
        scores = [round(draw.uniform(-3, 3), 2) for _ in range(n)]
        edges = [(a, b, draw.choice([0.25, 0.6, 1.5])) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def price(side):
            return sum(abs(s) for s, keep in zip(scores, side) if (s > 0) != keep) + sum(p for a, b, p in edges if side[a] != side[b])

        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert price(content_side(scores, edges)) == pytest.approx(best)


def test_rules_come_before_reputation(spark):
    urls = {
        "http://A.example.com/en/1": "block", "http://www.example.com/en/1": "allow", "http://x.www.example.com/en/": "allow",
        "http://x.org?q": "allow", "http://notexample.com/en/": "allow", "http://a.net/es/1": "block", "http://bad.org/1": "block", "nothing": "allow", None: "allow",
    }
    outcomes = spark.createDataFrame([(f"http://bad.org/{i}", True) for i in range(60)] + [(f"http://h{i}.org/", False) for i in range(60)] + [("http://x.org", None)], "url string, bad boolean")
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], PAGES).withColumn("verdict", F.lit("old"))
    assert {r.url: r.verdict for r in judge_urls(pages, outcomes).collect()} == urls
    assert judge_urls(pages, outcomes.limit(0)).count() == len(urls)


def test_few_outcomes_are_shrunk_towards_the_domain(spark):
    rows = [(f"h{i}.good.org", False) for i in range(40) for _ in range(20)] + [(f"h{i}.bad.org", True) for i in range(40) for _ in range(20)] + [("new.good.org", True)]
    found = {r.host: r.rate for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["h1.good.org"] < found["new.good.org"] < found["h1.bad.org"]


def test_hosts_without_outcomes_are_judged_by_their_domain(spark):
    outcomes = [(f"http://h{i}.{name}.org/{k}", name == "bad") for name in ("bad", "good", "fine") for i in range(20) for k in range(20)]
    outcomes += [(f"http://d{i}.xyz/{k}", True) for i in range(40) for k in range(20)] + [(f"http://e{i}.com/{k}", False) for i in range(60) for k in range(20)]
    urls = {"http://new.bad.org/": "block", "http://new.good.org/": "allow", "http://new.org/": "allow", "http://new.xyz/": "block", "http://new.info/": "allow", None: "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad boolean")).collect()} == urls


def test_archived_copies_point_to_the_page_with_the_largest_id(spark, scratch):
    texts = {i: "<p>copied" if i % 3 else f"<p>{i}" for i in range(3000)} | {3000: None, 3001: ""}
    spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in texts.items()], PAGES).write.parquet(f"{scratch}/pages.parquet")
    last = {text or "": i for i, text in texts.items()}
    wanted = {
        (i, len(t or ""), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(), *(("response", None) if last[t or ""] == i else ("revisit", last[t or ""])))
        for i, t in texts.items()
    }
    found = archived_pages(spark, scratch).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(found) == len(texts) and set(map(tuple, found)) == wanted
