"""paperlens: research-paper corpus analytics on Apache Spark.

The package turns crawled listing pages and archived CSV exports into a clean,
de-duplicated paper table; tracks publication counts and keyword trends per
listing year; finds related papers and words with TF-IDF and dense vectors; and
produces report-ready tables. Everything is a lazy DataFrame transformation so
that Catalyst can prune, push down and pipeline the whole job.

Layout
------
functions/  Column -> Column expressions (text cleaning, tokens, n-grams, vectors)
sources/    readers and writers (CSV trees, listing pages, word vectors, stores)
operators/  DataFrame -> DataFrame building blocks (ranking, TF-IDF, YAKE, ...)
plans/      named jobs over the archive tables, each ``job(spark, root)``
streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
