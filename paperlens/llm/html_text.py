"""Main text of web pages.

The pages of a host share their furniture: menus, notices, teasers. All words that
stand outside of articles form one stream per host, and word sequences that are found
on several of its pages are boilerplate. They are found as in a suffix array, by
bringing together all suffixes that begin alike; only their first words matter, so
each suffix travels as a digest of those.

Markup settles the clear cases. An article's own passages are protected, since
articles are copied within a host too, and elements that hold a menu, an advert or
the like by their name go even if no other page repeats them. What is left, pages
without an article and parts of articles with a doubtful class name, is cut where
the host repeats it and kept where it does not.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import hash_bytes, hash_windows, slices, text_bytes, word_spans
from paperlens.session import materialize, ship_package

#: Comments, declarations and tags. What is left open runs to the end of the page, so
#: no part of a page is searched twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|itemprop|hidden|aria-hidden|style)(?![^\s=/])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements whose content is no text of the page, up to their end tag.
RAW = frozenset("script style textarea title iframe noembed noframes noscript template svg object annotation annotation-xml".split())
#: Elements that hold no main text wherever they stand.
DROPPED = frozenset("nav header footer aside form menu dialog button select datalist audio video canvas".split())
#: Elements inside a line of text: they do not part words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr math semantics mrow mstyle mi mn mo ms mtext msup msub mfrac msqrt".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of the named ones begins; a paragraph ends at any block.
UNCLOSED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in class, id or role that name boilerplate.
MARKS = frozenset("ad ads advert adverts advertisement adsense banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
                  "notice notices pagination popup promo promotion related replies respond search share sharing sidebar social sponsor "
                  "sponsored subscribe toolbar widget".split())
REPLIES = frozenset("comment comments disqus replies respond".split())
#: Words that may stand beside them in one name ("comment-list", "site-header") without a doubt.
PARTS = frozenset("area bar block bottom box button buttons container content form inner item items left links list main outer page "
                  "primary right secondary section site slot thread top unit wrap wrapper".split())

# What the text at some place of a page is: outside of any article, an article's own,
# doubtful, boilerplate, or reader comments, in which no article begins.
OUTSIDE, OWN, DOUBTFUL, BOILERPLATE, COMMENTS = range(5)


def _kind(attributes: str) -> tuple[int, bool]:
    """What an element's attributes say of its text, and whether they call it the main text."""
    kind, main = OUTSIDE, False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("hidden", "aria-hidden"):
            kind = max(kind, BOILERPLATE if value in ("", "hidden", "true") else OUTSIDE)
        elif name == "style":
            kind = max(kind, BOILERPLATE if "display:none" in value.replace(" ", "") else OUTSIDE)
        else:
            main |= value in ("main", "articlebody")
            for label in value.split():
                parts = {p for p in re.split(r"[_\-\d]+", label) if p}
                if not parts.isdisjoint(MARKS):
                    clear = parts <= MARKS | PARTS
                    kind = max(kind, DOUBTFUL if not clear else BOILERPLATE if parts.isdisjoint(REPLIES) else COMMENTS)
    return kind, main


def _pieces(page: str) -> Iterator[tuple[int, str]]:
    """The page's text in order, each piece with what it is."""
    open_ = [("", OUTSIDE, False)]  # name, kind of text, whether an article begins here
    names = [Counter()]  # open elements by name: of the page, and of each article in it
    found = False
    endless: set[str] = set()
    at = 0

    def close() -> None:
        name, _, article = open_.pop()
        names[-1][name] -= 1
        if article:
            names.pop()

    while True:
        tag = TAG.search(page, at)
        kind = open_[-1][1]
        text = page[at:tag.start() if tag else len(page)]
        if text:
            yield kind, html.unescape(text) if "&" in text else text
        if not tag:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield kind, " "
        if tag[1]:
            # An end tag ends what it left open, but no article other than by its own name.
            if names[-1][name] or name in ("article", "main") and any(n[name] for n in names[-9:]):
                while open_[-1][0] != name:
                    close()
                close()
            continue
        if name in RAW:
            if name == "svg" and tag[3].endswith("/") or name in endless:
                continue
            end = re.compile(f"</{name}\\b", re.I).search(page, at)
            if end:
                at = end.start()
            elif name in ("script", "style", "textarea", "title"):
                return
            else:
                endless.add(name)
            continue
        if name in VOID:
            continue
        while open_[-1][0] == "p" and name not in INLINE or name in UNCLOSED.get(open_[-1][0], ()):
            close()
        kind = open_[-1][1]
        said, main = _kind(tag[3]) if tag[3] else (OUTSIDE, False)
        main |= name in ("article", "main")
        if name in ("html", "body") or main and not found or name in INLINE and said == DOUBTFUL:
            said = OUTSIDE
        article = main and said <= DOUBTFUL and (kind <= DOUBTFUL or kind == BOILERPLATE and not found)
        if article:
            kind, found = OWN, True
            names.append(Counter())
        elif name in DROPPED:
            kind = max(kind, BOILERPLATE)
        else:
            kind = max(kind, said) if said > DOUBTFUL or kind == OWN else kind
        if name not in INLINE or said > DOUBTFUL or names[-1][name]:
            open_.append((name, kind, article))
            names[-1][name] += 1
        if name not in INLINE:
            yield kind, " "


def split_page(page: str) -> tuple[str, list[int], str]:
    """The page's text without clear boilerplate; the beginnings and ends, in words, of
    its parts that markup leaves undecided; and all text outside of its articles. White
    space is one space."""
    pieces = list(_pieces(page))
    has_article = any(kind == OWN for kind, _ in pieces)
    own = (OWN, DOUBTFUL) if has_article else (OUTSIDE, DOUBTFUL)
    words: list[str] = []
    undecided: list[int] = []
    for open_, part in groupby((p for p in pieces if p[0] in own), key=lambda p: p[0] != OWN):
        start = len(words)
        words += "".join([text for _, text in part]).split()
        if open_ and len(words) > start:
            undecided += start, len(words)
    return " ".join(words), undecided, " ".join("".join([text for kind, text in pieces if kind != OWN]).split())


def _parse(pages: DataFrame) -> DataFrame:
    """page_id, url, and the three results of ``split_page``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            text, undecided, furniture = zip(*(split_page(h or "") for h in part.column("html").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(text, pa.string()), pa.array(undecided, pa.list_(pa.int32())),
                 pa.array(furniture, pa.string())], names=["page_id", "url", "text", "undecided", "furniture"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").alias("html")).mapInArrow(
        run, "page_id long, url string, text string, undecided array<int>, furniture string")


def _suffixes(pages: DataFrame, column: str, run_words: int) -> DataFrame:
    """``(host, page, start, head)``: a digest of the ``run_words`` words from each word on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            data, offsets = text_bytes(part.column(column))
            words = word_spans(data, offsets)
            at = np.flatnonzero(words.windows_fit(run_words))
            row = words.rows()[at]
            heads = hash_windows(hash_bytes(data, words.starts, words.ends), run_words)[at]
            yield pa.RecordBatch.from_arrays(
                [part.column("host").take(pa.array(row)), part.column("page").take(pa.array(row)),
                 pa.array(at - words.first[row]), pa.array(heads.view(np.int64))], names=["host", "page", "start", "head"])

    return pages.select("host", "page", column).mapInArrow(run, "host long, page long, start long, head long")


def drop_repeated_runs(pages: DataFrame, run_words: int = 8, min_pages: int = 3) -> DataFrame:
    """``pages`` (url, text, undecided, furniture) with the undecided words of ``text``
    removed where they lie in a sequence of ``run_words`` words that stands outside of
    articles on ``min_pages`` different pages of the host. Pages are told apart by url
    and text; those without a host share nothing."""
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    keyed = pages.withColumns({"host": F.when(host != "", F.xxhash64(host)), "page": F.xxhash64("url", "text", "furniture")})
    hosted = keyed.where("host is not null")
    shared = (_suffixes(hosted, "furniture", run_words).select("host", "head", "page").distinct()
              .groupBy("host", "head").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages).select("host", "head"))
    asked = _suffixes(hosted.where(F.size("undecided") > 0), "text", run_words)
    covered = asked.join(shared, ["host", "head"]).groupBy("page").agg(F.collect_set("start").alias("starts"))

    @F.pandas_udf("string")
    def keep(texts: pd.Series, undecided: pd.Series, starts: pd.Series) -> pd.Series:
        out = []
        for text, parts, begin in zip(texts, undecided, starts):
            if begin is not None:
                words = text.split(" ")
                gone = np.zeros(len(words), dtype=bool)
                begin = np.sort(np.asarray(begin, dtype=np.int64))
                for first, end in zip(parts[::2], parts[1::2]):
                    inside = begin[np.searchsorted(begin, first):np.searchsorted(begin, end - run_words, side="right")]
                    for i in range(run_words):
                        gone[inside + i] = True
                text = " ".join([words[i] for i in np.flatnonzero(~gone)])
            out.append(text)
        return pd.Series(out, dtype=object)

    open_pages = keyed.where(F.size("undecided") > 0).join(covered, "page", "left").withColumn("text", keep("text", "undecided", "starts"))
    return open_pages.select(pages.columns).unionByName(pages.where(F.size("undecided") == 0))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space becomes one space, and blocks
    are joined by one space in page order. Pages without main text, null and
    empty ones have an empty text. Repeated rows are returned each; other columns
    are ignored.
    """
    ship_package(pages.sparkSession)
    return drop_repeated_runs(materialize(_parse(pages), "parsed-pages")).select("page_id", "url", "text")
