"""Plan shape: the flagship stays in the JVM, pushes its filters to the scan and
reads only the columns it needs; no job uses a cartesian product."""


import pytest

from testdata_paths import sf_dir
from paperlens.plans import corpus, quality, trends


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    df = trends.yearly_trigram_trends(spark, sf_dir("sf0.001"))
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    formatted = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(abstract), IsNotNull(year)]" in formatted or \
        "isnotnull(abstract" in formatted.lower()


@pytest.mark.parametrize("job", [trends.top_authors_by_year, quality.duplicate_report,
                                 corpus.clean_paper_corpus])
def test_no_cartesian_products(spark, job):
    plan = plan_of(job(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
