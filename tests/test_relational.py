"""Small relational operators on hand-made rows."""

from paperlens.operators import relational as R


def test_project_repairs_header_and_drops_index(spark):
    df = spark.createDataFrame([(0, "t", "a")], "`Unnamed: 0` long, title string, `abstract\r` string")
    assert R.project_papers(df).columns == ["title", "abstract"]
    assert R.project_papers(df, keep=["abstract"]).columns == ["abstract"]


def test_filter_lookup_stamp(spark):
    df = spark.createDataFrame([(2020, "A"), (2021, "a"), (None, "A ")], "year int, title string")
    assert R.filter_year(df, 2021).count() == 1
    assert R.lookup_papers(df, "title", "A").count() == 1
    assert {r.subjects for r in R.stamp_columns(df, subjects="cs").collect()} == {"cs"}


def test_explode_and_sort_keywords(spark):
    df = spark.createDataFrame([(2020, "a_b c_d"), (2020, "")], "year int, kw string")
    rows = R.explode_keywords(df, "kw", sep=" ").collect()
    assert sorted(r.keyword for r in rows) == ["a_b", "c_d"]


def test_dedup_keeps_first_and_null_titles(spark):
    df = spark.createDataFrame([(3, "T"), (1, "T"), (2, None), (4, None)], "record_id long, title string")
    got = sorted((r.record_id, r.title) for r in R.dedup_papers(df).collect())
    assert got == [(1, "T"), (2, None), (4, None)]
    again = sorted((r.record_id, r.title) for r in R.dedup_papers(R.dedup_papers(df)).collect())
    assert again == got


def test_append_queries_and_attach(spark):
    papers = spark.createDataFrame([(1, "P", "abs")], "record_id long, title string, abstract string")
    queries = spark.createDataFrame([(9, "query text")], "query_id long, query_text string")
    both = R.append_queries(papers, queries).collect()
    assert sorted((r.record_id, r.is_query) for r in both) == [(1, False), (9, True)]
    hits = spark.createDataFrame([(9, 1, 0.5)], "query_id long, paper_id long, score double")
    assert R.attach_papers(hits, papers).first().title == "P"
    assert R.count_papers(papers).first().papers == 1
    assert R.union_batches(papers, papers).count() == 2
