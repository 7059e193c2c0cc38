"""Keyword trends and publication counts per listing year.

Every job reads the archive once and runs as one Spark plan: row-wise text
work, a partially aggregated count, and a per-group top-k window whose limit is
applied before the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.functions import text as T
from paperlens.operators import trends as K
from paperlens.operators.pos import NOUN_ADJ_TAGS, NOUN_TAGS, PosFilter
from paperlens.operators.ranking import top_k_per_group
from paperlens.session import materialize, ship_package, work_dir
from paperlens.sources import tables
from paperlens.sources.csv_io import write_counts_json, write_result_csv

# Boilerplate phrases that say nothing about a topic, removed before counting.
DEFAULT_BLOCKLIST = (
    "e_g", "log_n", "et_al", "1_2", "n_1", "n_2", "n_log", "2_n", "paper_present",
    "paper_presents", "paper_propose", "results show", "state_art", "well_known",
    "real_world", "proposed_method",
)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.paper_records(spark, root)


def trigram_occurrences(papers: DataFrame, pos: PosFilter, text: str = "abstract",
                        by: Iterable[str] = ("year",)) -> DataFrame:
    """One row per noun/adjective trigram occurrence, with the grouping columns."""
    by = list(by)
    cond = F.col(text).isNotNull()
    for c in by:
        cond = cond & F.col(c).isNotNull()
    rows = K.spread(papers.where(cond).select("record_id", *by, text))
    return K.ngram_keywords(rows, text, by, pos, n=3)


def trigram_counts(spark: SparkSession, root: str, text: str = "abstract",
                   by: Iterable[str] = ("year",)) -> DataFrame:
    pos = PosFilter(tables.pos_lexicon(spark, root), NOUN_ADJ_TAGS)
    return K.keyword_counts(trigram_occurrences(_records(spark, root), pos, text, by), list(by))


def yearly_trigram_trends(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k most frequent noun and adjective trigrams of each year's abstracts."""
    return K.top_keywords(trigram_counts(spark, root), ["year"], k)


def title_trigram_trends(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """As ``yearly_trigram_trends`` over titles (labels kept, so 'title' is a word)."""
    return K.top_keywords(trigram_counts(spark, root, text="title"), ["year"], k)


def subject_trigram_trends(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent trigrams of each primary subject, over all years."""
    return K.top_keywords(trigram_counts(spark, root, by=("primary_subject",)), ["primary_subject"], k)


def trigram_trends_with_blocklist(spark: SparkSession, root: str, k: int = 30,
                                  blocklist: Iterable[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """Yearly top-k trigrams after removing boilerplate occurrences, so ranks close up."""
    pos = PosFilter(tables.pos_lexicon(spark, root), NOUN_ADJ_TAGS)
    occ = K.drop_keywords(trigram_occurrences(_records(spark, root), pos), blocklist)
    return K.top_keywords(K.keyword_counts(occ, ["year"]), ["year"], k)


def keyword_rank_page(spark: SparkSession, root: str, start: int = 20, stop: int = 40) -> DataFrame:
    """Ranks start + 1 to stop of each year's full trigram ranking."""
    top = K.top_keywords(trigram_counts(spark, root), ["year"], stop)
    return top.where(F.col("rank") > start)


def trigram_year_over_year(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """Each year's top trigrams with the keyword's full count in the year before."""
    counts = trigram_counts(spark, root)
    top = K.top_keywords(counts, ["year"], k)
    prev = counts.select((F.col("year") + 1).alias("year"), "keyword", F.col("n").alias("prev_n"))
    # The top table has at most k rows per year; the join probes only those keys.
    joined = top.join(prev, ["year", "keyword"], "left")
    prev_n = F.coalesce(F.col("prev_n"), F.lit(0)).cast("long")
    return joined.select("year", "keyword", "n", "rank", prev_n.alias("prev_n"),
                         (F.col("n") - prev_n).alias("change"))


def cleaned_bigram_trends(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent noun bigrams of each year's cleaned abstracts."""
    from paperlens.operators.cleaning import clean_papers

    records = _records(spark, root).where(F.col("year").isNotNull() & F.col("abstract").isNotNull())
    cleaned = clean_papers(K.spread(records.select("record_id", "year", "title", "abstract",
                                                   "month", "authors", "subjects")))
    words = T.remove_stop_words(T.word_tokens("clean_abstract"))
    pos = PosFilter(tables.pos_lexicon(spark, root), NOUN_TAGS)
    occ = K.word_ngram_keywords(cleaned, words, ["year"], pos, n=2)
    return K.top_keywords(K.keyword_counts(occ, ["year"]), ["year"], k)


# Counting error allowed per year, as a fraction of the year's trigram occurrences.
APPROX_EPSILON = 0.0005


def _frequent_keywords(eps: float):
    """Misra-Gries counts per year: at most 1 / eps keywords of a year are kept."""
    room = math.ceil(1 / eps)

    def run(batches):
        kept: dict[int, pd.Series] = {}
        for pdf in batches:
            for year, keywords in pdf.groupby("year")["keyword"]:
                counts = keywords.value_counts()
                if year in kept:
                    counts = counts.add(kept[year], fill_value=0)
                if len(counts) > room:
                    # More than ``room`` keywords lose this much each, so all such cuts
                    # of a year sum to less than eps times its occurrences.
                    cut = counts.nlargest(room + 1).iloc[-1]
                    counts = counts[counts > cut] - cut
                kept[year] = counts
        for year, counts in kept.items():
            yield pd.DataFrame({"year": year, "keyword": counts.index, "n": counts.to_numpy().astype("int64")})
    return run


def approx_trigram_trends(spark: SparkSession, root: str, k: int = 30,
                          eps: float = APPROX_EPSILON) -> DataFrame:
    """Yearly top-k trigrams with each count under-estimated by at most eps * T.

    Each task keeps a summary of fixed size of its own occurrences, so neither its
    memory nor the exchange grows with the number of distinct trigrams. The losses
    of all tasks sum to at most eps * T per keyword, T being the year's occurrences.
    """
    pos = PosFilter(tables.pos_lexicon(spark, root), NOUN_ADJ_TAGS)
    occ = trigram_occurrences(_records(spark, root), pos)
    ship_package(spark)
    local = occ.mapInPandas(_frequent_keywords(eps), "year int, keyword string, n long")
    counts = local.groupBy("year", "keyword").agg(F.sum("n").alias("n"))
    return K.top_keywords(counts, ["year"], k)


def yearly_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per non-null listing year, every row counted, exported as CSV and JSON."""
    counts = materialize(_records(spark, root).where(F.col("year").isNotNull())
                         .groupBy("year").agg(F.count(F.lit(1)).alias("n")), "publication_counts")
    out = work_dir(spark, "publication_counts")
    export_publication_counts(counts, f"{out}/csv", f"{out}/json")
    return counts


def export_publication_counts(counts: DataFrame, csv_path: str, json_path: str) -> None:
    """Write the series as header-less ``year,count`` CSV and as one JSON object."""
    write_result_csv(counts.select("year", "n").orderBy("year").coalesce(1), csv_path)
    write_counts_json(counts, json_path)


def monthly_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per (year, month), both non-null."""
    return (_records(spark, root).where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")))


def subject_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per (year, primary subject) and the subject's share of its year."""
    counts = (_records(spark, root)
              .where(F.col("year").isNotNull() & F.col("primary_subject").isNotNull())
              .groupBy("year", "primary_subject").agg(F.count(F.lit(1)).alias("n")))
    # The year totals come from the aggregated table (one row per year and subject).
    totals = counts.groupBy("year").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "year")
            .select("year", "primary_subject", "n", (F.col("n") / F.col("_total")).alias("share")))


def top_authors_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k authors named by the most records of each year (each name once per record)."""
    rows = K.spread(_records(spark, root).where(F.col("year").isNotNull() & F.col("authors").isNotNull())
                    .select("year", "authors"))
    names = rows.select("year", F.explode(F.array_distinct(T.author_names("authors"))).alias("author"))
    counts = names.groupBy("year", "author").agg(F.count(F.lit(1)).alias("n"))
    return (top_k_per_group(counts, ["year"], [F.desc("n"), F.asc("author")], k)
            .select("year", "author", "n", F.col("rank").cast("int").alias("rank")))


def approx_distinct_terms_per_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each year's abstract vocabulary size."""
    rows = K.spread(_records(spark, root).where(F.col("year").isNotNull() & F.col("abstract").isNotNull())
                    .select("year", "abstract"))
    terms = rows.select("year", F.explode(T.tfidf_terms("abstract")).alias("term"))
    present = rows.select("year").distinct()
    est = terms.groupBy("year").agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))
    return (present.join(est, "year", "left")
            .select("year", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms")))


def approx_distinct_authors_per_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct author names of each year."""
    rows = _records(spark, root).where(F.col("year").isNotNull() & F.col("authors").isNotNull())
    names = rows.select("year", F.explode_outer(T.author_names("authors")).alias("author"))
    return (names.groupBy("year")
            .agg(F.approx_count_distinct("author", rsd).cast("long").alias("distinct_authors")))


def trend_reading_list(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each yearly trending trigram, the k papers whose abstract uses it most.
    Records of one title and year are one paper, shown by the record with most uses."""
    top = materialize(yearly_trigram_trends(spark, root), "trending_trigrams").select(
        "year", "keyword", F.col("rank").alias("keyword_rank"))
    pos = PosFilter(tables.pos_lexicon(spark, root), NOUN_ADJ_TAGS)
    records = _records(spark, root).where(F.col("year").isNotNull() & F.col("abstract").isNotNull())
    found = K.ngram_keywords(K.spread(records.select("record_id", "year", "abstract")), "abstract",
                             ["record_id", "year"], pos, n=3).join(top, ["year", "keyword"])
    uses = found.groupBy("year", "keyword", "keyword_rank", "record_id").agg(F.count("*").alias("uses"))
    titled = uses.join(records.select("record_id", "title"), "record_id")
    paper = F.struct(T.title_key("title"), F.when(T.title_key("title").isNull(), F.col("record_id")))
    shown = titled.groupBy("year", "keyword", "keyword_rank", paper.alias("_paper")).agg(
        F.min(F.struct((-F.col("uses")).alias("less"), "record_id", "title")).alias("_r"))
    papers = shown.select("year", "keyword", "keyword_rank", F.col("_r.record_id").alias("paper_id"), "_r.title",
                          (-F.col("_r.less")).alias("uses"))
    ranked = top_k_per_group(papers, ["year", "keyword"], [F.desc("uses"), F.asc("paper_id")], k, name="place")
    return ranked.select("year", "keyword", "keyword_rank", "place", "paper_id", "title", "uses")


def emerging_trigrams(spark: SparkSession, root: str, k: int = 20, min_count: int = 3) -> DataFrame:
    """Per year, the k trigrams whose count grew most over the previous year
    (rising topics), among keywords seen at least ``min_count`` times that year.
    Ranked by growth descending, then count descending, then keyword."""
    counts = trigram_counts(spark, root)
    prev = counts.select((F.col("year") + 1).alias("year"), "keyword", F.col("n").alias("prev_n"))
    grown = (counts.where(F.col("n") >= min_count).join(prev, ["year", "keyword"], "left")
             .withColumn("prev_n", F.coalesce("prev_n", F.lit(0)).cast("long"))
             .withColumn("growth", F.col("n") - F.col("prev_n")))
    top = top_k_per_group(grown, ["year"], [F.desc("growth"), F.desc("n"), F.asc("keyword")], k)
    return top.select("year", "keyword", "n", "prev_n", "growth", F.col("rank").cast("int").alias("rank"))
