"""Cleaning, classifying and extracting operators on small made-up tables."""

import random
import time

import pytest
from pyspark.sql import functions as F

from paperlens.llm import html_text, license_scan, line_dedup, quality_classifier, url_filter
from paperlens.llm.components import connected_components
from paperlens.llm.license_texts import TEXTS


def lines(rng, n):
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randint(4, 12))) for _ in range(n)]


def test_chunks_join_to_the_text(spark, docs):
    chunks = docs.select("text", line_dedup.chunks_of(F.col("text"), 3).alias("chunks"))
    rows = chunks.select("text", F.array_join("chunks", "\n").alias("joined")).collect()
    assert all(r["joined"] == (r["text"] or "") for r in rows)


def test_repeated_chunks_go_wherever_they_are_shifted_to(spark):
    rng = random.Random(2)
    passage = lines(rng, 40)
    rows = [(i, "\n".join(lines(rng, i) + passage + lines(rng, 3))) for i in range(1, 8)] + [(9, "\n".join(lines(rng, 30)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert found[1] == rows[0][1] and found[9] == rows[-1][1]
    for i, text in rows[1:-1]:
        left = found[i].split("\n")
        assert sum(line in passage for line in left) < 20
        assert [x for x in text.split("\n") if x not in passage] == [x for x in left if x not in passage]


def test_line_dedup_keeps_rows_and_columns(docs, no_docs, repeated_docs):
    assert line_dedup.remove_repeated_chunks(no_docs).count() == 0
    found = line_dedup.remove_repeated_chunks(repeated_docs)
    assert found.columns == docs.columns
    assert found.count() == repeated_docs.count()
    assert found.filter("text is null").count() == repeated_docs.filter("text is null").count()


def test_licenses(spark):
    mit = TEXTS["MIT"]
    texts = [mit, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n\n", "\n"), mit + " And more.", None, "", "...",
             "Some text.\nReleased under the MIT Licence\nLicensed under the Apache License,  Version 2.0!\nMore.", "The copyright holders"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["license"], r["notices"]) for r in license_scan.scan_licenses(docs.union(docs)).collect()}
    assert found[0] == ("MIT", []) and found[1] == ("MIT", [])
    assert found[6] == (None, ["Apache-2.0", "MIT"])
    assert all(found[i] == (None, []) for i in (2, 3, 4, 5, 7))
    assert license_scan.scan_licenses(docs.union(docs)).count() == 16
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(4)

    def text(good):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(rng.randint(30, 90))]
        return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$", " |"]) for w in words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)] + [(1000, None, 1), (1001, "", 0), (1002, "ok", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.filter("doc_id < 300 or doc_id > 999").select("doc_id", "quality")
    found = quality_classifier.score_documents(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r["quality_score"] <= 1 for r in found)
    assert all((r["quality_score"] >= 0.7) == r["quality"] for r in found if 300 <= r["doc_id"] < 400)
    assert {r["quality_score"] for r in quality_classifier.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_classifier.score_documents(docs.limit(0), labels).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]
URLS = {
    "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "https://Example.ORG/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
    "https://casino-win.org/": ("casino-win.org", "/", "org/", "allow"),
    "https://casino-win.org": ("casino-win.org", "", None, "block"),
    "http://x.com/fr/?a": ("x.com", "/fr/", "com/fr/", "allow"),
    "http://x.com/FR/": ("x.com", "/FR/", None, "allow"),
    "http://cheap-pills.example.com#/fr/": ("cheap-pills.example.com", "", None, "block"),
    "x.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls(spark):
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages.union(pages), RULES).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        assert tuple(r[1:]) == list(URLS.values())[r["page_id"]]
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_digest_collisions_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_digests", lambda keys: __import__("numpy").array([len(k) for k in keys], dtype="uint64"))
    (tmp_path / "list").write_bytes(url_filter.build_list([("aa", "/", "allow"), ("bb", "/", "block")], ["ccc"]))
    known = url_filter.DigestList(str(tmp_path / "list"))
    assert known.find([b"rbb/", b"raa/", b"rcc/", b"wccc"]) == {0: "block", 1: "allow", 3: "block"}


ARTICLE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body class="has-sidebar">
<nav><ul><li>Menu</ul></nav><div class="cookie-notice"><div>We use</div> cookies</div><article><h1>Head&amp;line</h1>
<p>One <b>bo</b>ld&nbsp;word<br>two<p>three<!-- not <p>this --><div class="ad">Buy <div>now</div></div><form><input name=q>Search</form>
<table><tr><td>a<td>b</table><aside>Side</aside><section class="comments"><article>Nice!</article></section><p title="a>b">end</p></article>
<footer>&copy; site</footer></body></html>"""


@pytest.mark.parametrize("page, text", [
    (ARTICLE, "Head&line One bold word two three a b end"),
    ("<body><div id=content role='main'>a<div>b</div>c</div><div>out</div>", "a b c"),
    ("<article>cut off in <b>the mid", "cut off in the mid"),
    ("<div class=ad>open advert <article>text</article> more", "text"),
    ('<article class="post ad-free"><p>Text</p></article>', "Text"),
    ('<article class="ad"><p>Text</p></article><article class="comment">Nice!</article>', "Text"),
    ('<div class="page no-sidebar"><article>Text</article></div>', "Text"),
    ("<article>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math> then</article>", "If x=1 then"),
    ("<article>One <div><nav>Menu</div><p>two</p></article>", "One two"),
    ("<article>One</div> two <svg/>three <p class=ads>Buy<p>four</article> out", "One two three four"),
    ("<article>wo<span class=ad>a<span>d</span>s</span>rd</article><section id=comments><article>Nice!</article></section>", "word"),
    ("<article><p>1 < 2 &amp;lt; <b title='a>b' x=\">3</b></article>", "1 < 2 &lt; 3"),
    ("", ""),
])
def test_articles(page, text):
    assert html_text.split_page(page)[:2] == (text, [])


def test_doubtful_parts_of_an_article():
    page = '<nav>Menu</nav><article>a b<p class="share-price">c d</p>e</article>'
    assert html_text.split_page(page) == ("a b c d e", [2, 4], "Menu c d")


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a '", "<a \"'", "<svg>", "<div>", "<div></p>", "<article>", "</main><article>", "<!--", "&"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    html_text.split_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def plain_host_step(pages, run_words, min_pages):
    """The undecided words that no repeated run covers, by comparing words."""
    runs = lambda words: {tuple(words[i:i + run_words]) for i in range(len(words) - run_words + 1)}
    host = lambda url: url.split("/")[2]
    split = {url: html_text.split_page(page) for url, page in pages.items()}
    out = {}
    for url, (text, undecided, _) in split.items():
        words, gone = text.split(), set()
        for first, end in zip(undecided[::2], undecided[1::2]):
            for i in range(first, end - run_words + 1):
                run = tuple(words[i:i + run_words])
                if sum(run in runs(f.split()) for u, (_, _, f) in split.items() if host(u) == host(url)) >= min_pages:
                    gone |= set(range(i, i + run_words))
        out[url] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_repeated_runs_equal_plain_python(spark):
    rng = random.Random(3)
    shared = [" ".join(rng.choices("abcdef", k=rng.randint(6, 14))) for _ in range(6)]
    pages = {}
    for i in range(60):
        part = lambda: rng.choice([*shared, " ".join(rng.choices("abcdefgh", k=9))])
        body = rng.choice(["<p>{}</p><div>{}</div>{}", "<nav>{}</nav><article>{}<div class=no-ads>{}</div>end</article>"])
        pages[f"http://{rng.choice('xyz')}.org/{i}"] = body.format(part(), part(), part())
    rows = [(i, url, page) for i, (url, page) in enumerate(pages.items())]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = plain_host_step(pages, 8, 3)
    assert {r["url"]: r["text"] for r in found} == want
    assert want != {url: html_text.split_page(page)[0] for url, page in pages.items()}


def test_host_boilerplate_of_pages_without_article(spark):
    menu = "home about contact products services imprint privacy terms"
    own = ["alpha beta gamma", "delta epsilon", "zeta eta theta iota", ""]
    rows = [(i, f"http://a.org/{i}", f"<div>{menu}</div><p>{t}</p>") for i, t in enumerate(own)]
    rows += [(10, "http://b.org/", f"<p>{menu}</p>"), (11, None, None), (12, "http://b.org/2", "<article>x</article>")]
    # Menus that other pages mark as such count as well.
    rows += [(20, "http://c.org/", f"<p>{menu}</p>own"), *((i, f"http://c.org/{i}", f"<nav>{menu}</nav>") for i in (21, 22))]
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert found == {**dict(enumerate(own)), 10: menu, 11: "", 12: "x", 20: "own", 21: "", 22: ""}
    assert html_text.extract_text(pages.union(pages)).count() == 2 * len(rows)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 200)
    links = [*zip(names, names[1:]), (20_000, 20_001), (20_001, 20_000), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(names, min(names)), 20_000: 20_000, 20_001: 20_000}
