"""Crawl manifest and page fetching.

The manifest is a table of one listing URL per requested day; fetching is a
``mapInPandas`` over a repartitioned manifest, so requests are spread over the
cluster, each task rate-limits its own requests, and every response is stored
(status, error, body) before anything is extracted from it. A re-run of the
extraction never repeats a request. A fetcher is any function ``url ->
(status, body)`` that may raise; the default uses ``urllib``.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.session import ship_package

# Query keys of a daily listing request: year, month and day of the listing,
# the page size, the archive and the listing method.
DEFAULT_URL_TEMPLATE = ("https://listings.example.net/catchup?syear=%d&smonth=%d&sday=%d"
                        "&num=%d&archive=%s&method=with")

FETCH_SCHEMA = ("page_id long, url string, year int, month int, day int, fetched_at timestamp, "
                "status int, error string, html string")


def crawl_manifest(spark: SparkSession, start: str, end: str, url_template: str = DEFAULT_URL_TEMPLATE,
                   archive: str = "cs", page_size: int = 25) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` (inclusive, ISO dates)."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("interval 1 day"))).alias("day_date"))
    return days.select(
        "day_date", F.year("day_date").alias("year"), F.month("day_date").alias("month"),
        F.dayofmonth("day_date").alias("day"),
        F.format_string(url_template, F.year("day_date"), F.month("day_date"), F.dayofmonth("day_date"),
                        F.lit(page_size), F.lit(archive)).alias("url"))


def http_fetcher(timeout: float = 30.0, user_agent: str = "paperlens-crawler") -> Callable:
    """A fetcher over HTTP(S): returns (status, body text); non-2xx give no body."""
    def fetch(url: str):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
    return fetch


def fetch_pages(manifest: DataFrame, fetcher: Callable | None = None, parallelism: int | None = None,
                min_interval: float = 0.0) -> DataFrame:
    """Add ``page_id, fetched_at, status, error, html`` to a manifest.

    Only status 200 keeps a body; other statuses keep their code with no body,
    and an exception gives a null status and its text in ``error``. The job
    never stops on a failed request. ``min_interval`` seconds separate the
    requests of one task (politeness towards the remote site).
    """
    spark = manifest.sparkSession
    ship_package(spark)
    fetch = fetcher or http_fetcher()
    n = parallelism or spark.sparkContext.defaultParallelism

    def run(batches):
        last = 0.0
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                wait = min_interval - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                status, body, error = None, None, None
                try:
                    status, body = fetch(r.url)
                    if status != 200:
                        body = None
                except Exception as exc:  # recorded, never raised
                    error = f"{type(exc).__name__}: {exc}"
                rows.append((r.url, int(r.year), int(r.month), int(r.day), started, status, error, body))
            yield pd.DataFrame(rows, columns=["url", "year", "month", "day", "fetched_at", "status",
                                              "error", "html"])

    fetched = manifest.select("url", "year", "month", "day").repartition(n).mapInPandas(
        run, "url string, year int, month int, day int, fetched_at timestamp, status int, "
             "error string, html string")
    page_id = F.xxhash64("url", "fetched_at")
    return fetched.select(page_id.alias("page_id"), "url", "year", "month", "day", "fetched_at",
                          "status", "error", "html")


def fetch_and_store(manifest: DataFrame, path: str, fetcher: Callable | None = None,
                    parallelism: int | None = None, min_interval: float = 0.0) -> DataFrame:
    """Fetch once and append the responses to the fetch log at ``path``; the
    returned table is read back from storage, so later steps never re-request."""
    fetch_pages(manifest, fetcher, parallelism, min_interval).write.mode("append").parquet(path)
    return manifest.sparkSession.read.parquet(path)
