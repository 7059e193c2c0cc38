"""Catalog, reading list, keyword tags and search comparison on small made-up tables."""

import datetime
import os
from collections import Counter

import pytest

from paperlens.functions.text import keyword_keys
from paperlens.plans import corpus, trends
from paperlens.sources import tables
from testdata_paths import sf_dir

NESTED = "entry_id bigint, year int, month int, title string, authors array<string>, subjects array<string>, abstract string"


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2021, 1, n)


def record(number, title, abstract, year=2021, month=1, authors=None, subjects=None, crawled=1):
    return (number, "/archive/part-0.csv", year, month, title, authors, subjects, "cs.AA", abstract, None, day(crawled))


@pytest.fixture()
def write(spark, tmp_dir):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(tables.table_path(tmp_dir, name))
    return save


def test_catalog_fills_gaps_from_later_copies(spark, tmp_dir, write):
    write("paper_records", [
        record(1, "Title: Deep Maps ", "NaN", 2021, 5, "Authors: , ", None, 2),
        record(2, "Deep Maps", " Abstract : Late. ", None, 3, None, "Subjects: Robots (cs.RO);  Maps (cs.MA) ", 3),
        record(3, None, "No title."), record(4, "deep maps", "Other case.", None, None)], tables.PAPER_RECORDS_SCHEMA)
    write("nested_papers", [(7, 2020, 9, "Deep Maps", ["", " A. Bee\n", None], ["Late (cs.LA)"], "Third."),
                            (8, 2022, 1, "Only Here", [], None, None)], NESTED)
    html = ('<dl><dd><div class="list-title mathjax"><span class="descriptor">Title:</span> Only Here</div>'
            '<p class="mathjax">From the page.</p></dd></dl>')
    write("listing_pages", [(9, "u", 2021, 12, 1, day(1), 200, None, html)], tables.LISTING_PAGES_SCHEMA)
    got = {r.title: tuple(r)[1:] for r in corpus.unified_paper_catalog(spark, tmp_dir).collect()}
    assert got == {
        "Deep Maps": (2020, 9, ["A. Bee"], ["Robots (cs.RO)", "Maps (cs.MA)"], "Late.", 3),
        "deep maps": (None, None, None, None, "Other case.", 1),
        "Only Here": (2021, 12, None, None, "From the page.", 2)}


def test_reading_list_counts_each_title_once(spark, tmp_dir, write):
    text = "graph model query "
    write("paper_records", [record(1, "Same", text), record(2, "Title: Same", text * 3), record(3, None, text * 2),
                            record(4, None, text * 2), record(5, "Other", "graph model")], tables.PAPER_RECORDS_SCHEMA)
    write("pos_lexicon", [("graph", "NN")], "term string, tag string")
    rows = trends.trend_reading_list(spark, tmp_dir, k=2).where("keyword = 'graph_model_query'").collect()
    assert sorted((r.place, r.paper_id, r.uses) for r in rows) == [(1, 2, 3), (2, 3, 2)]


def test_reading_list_covers_every_trend(spark):
    root = sf_dir("sf0.001")
    rows = trends.trend_reading_list(spark, root).collect()
    top = {(r.year, r.keyword, r["rank"]) for r in trends.yearly_trigram_trends(spark, root).collect()}
    assert {(r.year, r.keyword, r.keyword_rank) for r in rows} == top
    titles = Counter((r.year, r.keyword, r.title.replace("Title: ", "").strip()) for r in rows
                     if r.title and "Title not found" not in r.title)
    assert max(titles.values()) == 1


def test_keyword_keys_keep_the_first_place(spark):
    words = spark.createDataFrame([(["deep graph", "map", "deep_graph", "Map"],)], "w array<string>")
    assert words.select(keyword_keys("w")).first()[0] == ["deep_graph", "map", "Map"]


def test_more_texts_make_more_tasks(spark):
    from paperlens.operators.grouping import dealt_by_key
    assert dealt_by_key(spark.range(100), "id", per_task=5).rdd.getNumPartitions() == 20
