"""Spelling variants of a corpus: words that differ by one letter, and the form that
each of them should have.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Each word is a path in a trie, and read backwards a path in a second one. A
word cut at some place is a pair of nodes: one for what stands before the cut, one
for what follows. If a letter is skipped at the cut, all words that differ in just
this letter have the same pair, and so has the word that lacks it. Grouping the pairs
of integers therefore finds all near words, and only those.

A group holds one word per letter of the alphabet at most, and its members learn of
each other within it, so no table of word pairs is made.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.operators.ranking import global_row_number
from paperlens.session import materialize, ship_package

#: Words with the same first letters are numbered in one task, in streaming order.
HEAD_LETTERS = 3


def latin_words(text: Column) -> Column:
    """The maximal runs of Latin letters, with only A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit("([a-zÀ-ÿ]+)"))


def trie_nodes(words: DataFrame, id: str, word: str) -> DataFrame:
    """``(id, nodes array<long>)``: the trie nodes on the path of each word, from the
    root on. Equal beginnings have equal numbers, different ones different numbers."""

    def short(prefix: str) -> int:
        """Nodes above those of a single task are named by their letters."""
        code = len(prefix)
        for letter in prefix:
            code = code << 21 | ord(letter)
        return -1 - code

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words come in order, so what a word shares with any earlier one it shares with the last.
        made = TaskContext.get().partitionId() << 40
        last, path = "", [short("")]
        for batch in batches:
            found = []
            for current in batch.column(1).to_pylist():
                shared = len(os.path.commonprefix([last, current]))
                path = path[:shared + 1]
                path += [short(current[:n]) for n in range(shared + 1, min(HEAD_LETTERS, len(current) + 1))]
                new = len(current) + 1 - len(path)
                path += range(made, made + new)
                made += new
                last = current
                found.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "nodes"])

    ordered = words.select(F.col(id).cast("long").alias("id"), F.col(word).alias("word"))
    ordered = ordered.repartition(F.left("word", F.lit(HEAD_LETTERS))).sortWithinPartitions("word")
    return ordered.mapInArrow(number, "id long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, best struct<n, id>)`` for each of the ``words`` (id, word, n) that
    has near words: their number, and the most frequent of them, the smallest id first."""
    after = trie_nodes(words.withColumn("word", F.reverse("word")), "id", "word").withColumnRenamed("nodes", "after")
    paths = words.join(trie_nodes(words, "id", "word"), "id").join(after, "id")
    letters = F.regexp_extract_all("word", F.lit("(?s)(.)"))
    paths = paths.select("id", "n", "nodes", "after", letters.alias("letters"), F.size("letters").alias("size"))

    def cut(at: Column, skipped: int, first: Column) -> Column:
        return F.struct(F.get("nodes", at).alias("before"), F.get("after", F.col("size") - at - skipped).alias("after"),
                        F.lit(not skipped).alias("whole"), first.alias("first"))

    # Of equal letters in a row, each can be left out with the same result: only the first counts.
    first = lambda i: (i == 0) | (F.get("letters", i) != F.get("letters", i - 1))
    cuts = F.concat(F.transform(F.sequence(F.lit(0), "size"), lambda i: cut(i, 0, F.lit(True))),
                    F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: cut(i, 1, first(i))))
    groups = (paths.select("id", "n", F.inline(cuts)).groupBy("before", "after")
              .agg(F.collect_list(F.struct("id", "n", "whole", "first")).alias("members")).where(F.size("members") > 1))

    near = lambda a, b: (a["id"] != b["id"]) & F.when(a["whole"], b["first"]).when(b["whole"], a["first"]).otherwise(True)
    others = lambda a: F.transform(F.filter("members", lambda b: near(a, b)), lambda b: F.struct(b["n"], (-b["id"]).alias("id")))
    found = groups.select(F.inline(F.transform("members", lambda a: F.struct(a["id"].alias("id"), others(a).alias("near")))))
    found = found.where(F.size("near") > 0).groupBy("id").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best"))
    return found.select("id", "n_near", F.struct("best.n", (-F.col("best.id")).alias("id")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where the links (id, form) of each id lead in the end. Every
    round doubles the distance that is covered."""
    reached = materialize(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = materialize(reached.join(onward, "root", "left"), "spelling-roots")
        if joined.where("next is not null").isEmpty():
            return reached
        reached = joined.select("id", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, word: str = "word", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the words of a corpus.

    ``occurrences`` has a row for each time that a word occurs. Words of fewer than
    ``min_letters`` code points or ``min_count`` occurrences are left out. ``n`` counts
    a word's occurrences and ``n_near`` its near words. Its ``form`` is the near word
    that occurs most often (of several, the first in code-point order) if that occurs
    ``ratio`` times as often or more, else null. ``root`` follows the forms to the last.

    ``ratio`` must be above 1, so that forms never lead in a circle. Null words are
    ignored, and an empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    ship_package(occurrences.sparkSession)
    counted = (occurrences.select(F.col(word).cast("string").alias("word")).where(F.length("word") >= min_letters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    words = materialize(global_row_number(counted, ["word"], "id"), "spelling-words")
    near = near_words(words).withColumnRenamed("id", "near_id")
    form = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best.id"))
    known = materialize(words.join(near, words["id"] == near["near_id"], "left")
                        .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                form.alias("form_id")), "spelling-forms")
    roots = last_forms(known.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    named = lambda id, name, *more: words.select(F.col("id").alias(id), F.col("word").alias(name), *more)
    return (known.join(roots.withColumnRenamed("root", "root_id"), "id", "left")
            .join(named("form_id", "form", F.col("n").alias("form_n")), "form_id", "left")
            .join(named("root_id", "root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
