"""Quality rules for documents, with a second verdict for whole hosts.

A document fails if it is too short or repeats itself. Hosts are then judged by
how often their documents fail: the rate of a small host is shrunk towards the
corpus by a beta prior that is fitted to the rates of all hosts, so a host is
condemned only on enough evidence. All documents of a condemned host go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import (
    CODE_POINT, byte_class, hash_bytes, hash_windows, line_spans, slices, sum_rows, text_bytes, word_spans,
)
from paperlens.session import materialize, ship_package

SYMBOL = byte_class(lambda b: chr(b) in "#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def first_of_kind(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one stands earlier in its row, and
    whether it has an equal one in its row at all."""
    order = np.lexsort((hashes, rows))
    same = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    later, twice = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    later[order[1:]] = same  # lexsort is stable: the first of equals stays first
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return later, twice


def count_text(column: pa.Array, window: int = 3) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text; see :func:`text_counts`."""
    data, offsets = text_bytes(column)
    words, lines = word_spans(data, offsets), line_spans(data, offsets)
    letters = np.concatenate([[0], np.cumsum(CODE_POINT[data])])

    begun = np.searchsorted(words.starts, np.stack([lines.starts, lines.ends]))
    filled = begun[0] < begun[1]
    repeated, _ = first_of_kind(lines.rows(), hash_bytes(data, lines.starts, lines.ends))

    hashes = hash_windows(hash_bytes(data, words.starts, words.ends), window)
    fits = np.flatnonzero(words.windows_fit(window))
    _, twice = first_of_kind(words.rows()[fits], hashes[fits])
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[fits[twice] + i] = True
    return {
        "n_words": words.per_row(),
        "word_chars": sum_rows(letters[words.ends] - letters[words.starts], words.first),
        "n_symbols": sum_rows(SYMBOL[data], offsets),
        "n_dup_lines": sum_rows(filled & repeated, lines.first),
        "n_repeat_words": sum_rows(covered, words.first),
    }


def text_counts(docs: DataFrame, host: str) -> DataFrame:
    """Counts of every row's whole text, with its ``host`` column.

    Words end at ASCII white space. ``word_chars``: code points in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in three-word windows
    that the text holds twice or more. Null texts count as empty.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = count_text(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)],
                names=["doc_id", "host", *COUNTS])

    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"),
                       F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def base_failure(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or more than the given share of words in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_verdicts(judged: DataFrame, max_failure_rate: float = 0.8) -> DataFrame:
    """(host, host_failed) from ``judged`` (host, base_failed).

    The prior is fitted to all hosts by moments: its mean is the corpus's failure
    rate, its weight follows from how far the hosts' rates spread beyond what
    chance explains. If they do not, every host is taken to fail as the corpus
    does. Rows without a host are left out.
    """
    hosts = judged.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * F.col("n")).alias("squares"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("spread")).first()
    if not total["n"]:
        return hosts.select("host", F.lit(False).alias("host_failed"))
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    between = total["spread"] - total["n"] * mean ** 2 - (total["hosts"] - 1) * chance
    between /= max(total["n"] - total["squares"] / total["n"], 1e-9)
    weight = max(chance / between - 1, 0.0) if between > 1e-9 else None
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight) if weight is not None else F.lit(mean)
    return hosts.select("host", (rate > max_failure_rate).alias("host_failed"))


def judge_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = 0.8) -> DataFrame:
    """doc_id, the counts of :func:`text_counts`, base_failed, kept and
    host_failed for every row of ``docs``.

    A row is kept if neither it nor its host fails. Rows without a host are
    judged by their text alone. Repeated rows are judged and counted each; an
    empty table gives an empty result; other columns are ignored.
    """
    judged = materialize(text_counts(docs, host).withColumn("base_failed", base_failure()), "quality-counts")
    out = judged.join(host_verdicts(judged, max_failure_rate), "host", "left")
    failed = F.coalesce("host_failed", F.lit(False))
    return out.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~failed).alias("kept"),
                      failed.alias("host_failed"))
