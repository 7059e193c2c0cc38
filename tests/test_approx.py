"""Approximate jobs stay within their stated error bounds."""

import numpy as np
import pandas as pd

from testdata_paths import sf_dir
from paperlens.plans import trends


def test_approx_trigrams_within_bounds(spark):
    root = sf_dir("sf0.1")
    exact_counts = trends.trigram_counts(spark, root).toPandas()
    approx = trends.approx_trigram_trends(spark, root).toPandas()
    for year, grp in exact_counts.groupby("year"):
        total = grp["n"].sum()
        ranked = grp.sort_values(["n", "keyword"], ascending=[False, True]).reset_index(drop=True)
        c30 = ranked["n"].iloc[min(29, len(ranked) - 1)]
        exact = dict(zip(grp["keyword"], grp["n"]))
        got = approx[approx["year"] == year]
        assert len(got) <= 30
        for kw, n in zip(got["keyword"], got["n"]):
            assert abs(n - exact[kw]) <= 0.001 * total
            assert exact[kw] >= c30 - 0.002 * total
        must = set(ranked[ranked["n"] > c30 + 0.002 * total]["keyword"])
        assert must <= set(got["keyword"])


def test_approx_distinct_within_five_percent(spark):
    root = sf_dir("sf0.01")
    import re
    df = spark.read.parquet(f"{root}/paper_records.parquet").toPandas()
    est = trends.approx_distinct_terms_per_year(spark, root).toPandas().set_index("year")["distinct_terms"]
    for year, grp in df[df["abstract"].notna() & df["year"].notna()].groupby("year"):
        exact = len({t for a in grp["abstract"] for t in re.findall(r"[\w]{2,}", a.lower())})
        assert abs(est[year] - exact) <= 0.05 * exact
    authors = trends.approx_distinct_authors_per_year(spark, root).toPandas().set_index("year")
    for year, grp in df[df["authors"].notna() & df["year"].notna()].groupby("year"):
        names = {n.strip() for a in grp["authors"] for n in a.replace("Authors: ", "").split(",") if n.strip()}
        assert abs(authors.loc[year, "distinct_authors"] - len(names)) <= 0.05 * len(names)
