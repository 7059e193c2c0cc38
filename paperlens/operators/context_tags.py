"""Part-of-speech tags chosen by context.

A word's possible tags come from a lexicon or its suffix. Which tags follow each other
is learnt from the texts themselves, from neighbours that leave no choice; each sentence
then gets its likeliest sequence of tags.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.operators.pos import suffix_tag
from paperlens.operators.word_context import words_in_context
from paperlens.session import materialize, ship_package

#: Stands before the first word of a sentence. No tag is empty.
START = ""
#: Sums closer than this are ties; they differ only by the order of their summands.
TIE = 1e-9


class TagModel:
    """Logarithms of how likely one tag follows another."""

    def __init__(self, counts: dict[tuple[str, str], int], n_tags: int):
        self.counts, self.n_tags = counts, n_tags
        self.totals: dict[str, int] = {}
        for (a, _), n in counts.items():
            self.totals[a] = self.totals.get(a, 0) + n

    def weight(self, a: str, b: str) -> float:
        return math.log((1 + self.counts.get((a, b), 0)) / (self.n_tags + self.totals.get(a, 0)))

    def best_path(self, choices: Sequence[Sequence[str]]) -> list[str]:
        """One tag per word with the greatest sum of weights; of equal sequences the
        alphabetically first."""
        following: list[dict[str, str]] = []
        value = dict.fromkeys(choices[-1], 0.0) if len(choices) else {}
        for tags in [*reversed(choices[:-1]), [START]] if len(choices) else []:
            step, reached = {}, {}
            for a in tags:
                sums = {b: self.weight(a, b) + v for b, v in value.items()}
                top = max(sums.values())
                step[a] = min(b for b, s in sums.items() if s >= top - TIE)
                reached[a] = top
            following.append(step)
            value = reached
        path, at = [], START
        for step in reversed(following):
            at = step[at]
            path.append(at)
        return path


def tag_words(docs: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """``(key, word_no, sentence_no, word, tag)`` for every word of the non-null texts.

    ``lexicon`` (term, tag) may list several tags for a term. Case does not matter, and
    equal sentences get equal tags.
    """
    ship_package(docs.sparkSession)
    known = (lexicon.select(F.lower(F.trim("term")).alias("term"), F.trim("tag").alias("tag")).where("term != '' and tag != ''")
             .groupBy("term").agg(F.sort_array(F.collect_set("tag")).alias("tags")))
    words = words_in_context(docs, key, text).drop("gap").withColumn("term", F.lower("word"))
    # The lexicon has the words of a language, whatever the number of texts: a join that
    # shuffles would move every word twice.
    words = words.join(F.broadcast(known), "term", "left").withColumn("tags", F.coalesce("tags", F.array(suffix_tag(F.col("term")))))
    word = F.struct("word_no", "word", "tags")
    sentences = materialize(words.groupBy(key, "sentence_no").agg(F.sort_array(F.collect_list(word)).alias("words")), "tagged-sentences")

    sure = F.transform("words", lambda w: F.when(F.size(w["tags"]) == 1, w["tags"][0]))
    pairs = sentences.select(sure.alias("b")).select(
        F.explode(F.arrays_zip(F.concat(F.array(F.lit(START)), F.slice("b", F.lit(1), F.size("b") - 1)).alias("a"), "b")).alias("pair"))
    # Both tables are as large as the tag set allows, not as the texts.
    counts = pairs.select("pair.a", "pair.b").where("a is not null and b is not null").groupBy("a", "b").count().collect()
    n_tags = sentences.select(F.explode(F.flatten("words.tags")).alias("tag")).distinct().count()
    model = TagModel({(r["a"], r["b"]): r["count"] for r in counts}, n_tags)

    @F.pandas_udf("array<string>")
    def choose(choices: pd.Series) -> pd.Series:
        return choices.map(model.best_path)

    tagged = sentences.withColumn("tags", choose("words.tags"))
    rows = tagged.select(key, "sentence_no", F.explode(F.arrays_zip(F.col("words").alias("w"), F.col("tags").alias("tag"))).alias("x"))
    return rows.select(key, F.col("x.w.word_no").alias("word_no"), "sentence_no", F.col("x.w.word").alias("word"), F.col("x.tag").alias("tag"))
