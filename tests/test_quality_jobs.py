"""Repeated titles and the crawl backlog, with expected rows written by hand."""

import datetime

from paperlens.operators.grouping import group_positions
from paperlens.plans import quality
from paperlens.sources.tables import PAPER_RECORDS_SCHEMA, LISTING_PAGES_SCHEMA


def test_repeated_titles(spark, tmp_dir):
    day = lambda n: datetime.datetime(2020, 1, n)
    rows = [(4, "A", "x", day(3)), (1, "A", "x", day(5)), (2, "A", None, day(3)), (3, "a", "x", day(1)), (5, None, "y", day(1)),
            (6, None, "y", day(2)), (7, "B", "p", day(2)), (8, "B", "q", day(1))]
    rows = [(i, "f", 2020, 1, title, None, None, None, abstract, None, at) for i, title, abstract, at in rows]
    spark.createDataFrame(rows, PAPER_RECORDS_SCHEMA).write.parquet(f"{tmp_dir}/paper_records.parquet")
    found = {tuple(r) for r in quality.repeated_title_review(spark, tmp_dir).collect()}
    assert found == {(2, "A", 1, 3, 1), (4, "A", 2, 3, 1), (1, "A", 3, 3, 1), (8, "B", 1, 2, 2), (7, "B", 2, 2, 2)}
    later = {r["record_id"] for r in quality.duplicate_report(spark, tmp_dir).collect()}
    assert later == {r[0] for r in found if r[2] > 1}


def test_crawl_backlog(spark, tmp_dir):
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "u", 2020, 2, 28, at, 200, None, "<dl>"), (2, "u", 2020, 2, 29, at, 500, None, None), (3, "u", 2020, 2, 29, at, None, "e", None),
            (4, "u", 2021, 2, 29, at, 200, None, "<dl>"), (5, "v", 2020, 2, 28, at, 500, None, None)]
    spark.createDataFrame(rows, LISTING_PAGES_SCHEMA).write.parquet(f"{tmp_dir}/listing_pages.parquet")
    found = [tuple(r) for r in quality.crawl_backlog(spark, tmp_dir, "2020-02-28", "2020-03-01").orderBy("day").collect()]
    url = "https://listings.example.net/catchup?syear=2020&smonth=%d&sday=%d&num=1500&archive=cs&method=with"
    assert found == [(datetime.date(2020, 2, 29), url % (2, 29), 2), (datetime.date(2020, 3, 1), url % (3, 1), 0)]
    assert quality.crawl_backlog(spark, tmp_dir).count() == 3986 - 1


def test_positions_do_not_depend_on_reused_exchanges(spark):
    """A hot key over many ranges keeps all its rows when Spark recomputes plans."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 'hot', string(id % 50)) AS k")
        found = group_positions(rows, ["k"], ["id"], "id")
        assert found.count() == 20_000
        assert found.filter("k = 'hot'").selectExpr("max(position)", "count(distinct position)").first()[:] == (6667, 6667)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
