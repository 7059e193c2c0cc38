"""Words of texts with their sentences, and what a word's place says about its weight.

Between two words there may be white space only; anything else ends a chunk, and
``.``, ``!`` or ``?`` before white space also ends the sentence. Each text is dealt
to one task once and all steps reuse that, so a corpus costs one shuffle. A larger one
makes more tasks, each of which sorts its words in memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlens.functions import text as T
from paperlens.operators.grouping import dealt_by_key

#: A word and everything up to the next one.
WORD_AND_GAP = rf"({T.WORD_PATTERN})([^\p{{L}}\p{{N}}]*)"
MIN_TERM_CHARS = 3


def words_in_context(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, word_no, word, gap, sentence_no)``: every word of the non-null texts, from
    1, with the characters after it. Sentences count from 0 and hold a word each. Rows
    that repeat another one's key and text count once."""
    texts = dealt_by_key(docs.where(F.col(text).isNotNull()).select(key, text), key).dropDuplicates([key, text])
    pieces = texts.select(key, F.posexplode(F.regexp_extract_all(text, F.lit(WORD_AND_GAP), 0)).alias("word_no", "piece"))
    words = pieces.select(key, (F.col("word_no") + 1).alias("word_no"), F.regexp_extract("piece", WORD_AND_GAP, 1).alias("word"),
                          F.regexp_extract("piece", WORD_AND_GAP, 2).alias("gap"))
    before = Window.partitionBy(key).orderBy("word_no").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.count_if(F.col("gap").rlike(r"(?U)[.!?]\s")).over(before), F.lit(0))
    return words.withColumn("sentence_no", ended.cast("int"))


def term_scores(docs: DataFrame, key: str, text: str, stop_words: Iterable[str] = T.ENGLISH_STOP_WORDS) -> DataFrame:
    """Per text and term, how strongly the term marks the text's topic (lower is stronger).

    Terms are lower-cased words without a digit; those in ``stop_words`` or under three
    characters only count as neighbours. Returns ``key, term, n`` and the features

    * ``casing``: use in capitals or with a capital inside a sentence, damped by n,
    * ``position``: how late its median sentence stands,
    * ``frequency``: n against the text's usual n,
    * ``relatedness``: how varied its neighbours are; words without a topic meet many,
    * ``spread``: share of the sentences that hold it,

    and their combination ``score``. Texts without such a term have no rows.
    """
    everything = Window.partitionBy(key)
    ordered = everything.orderBy("word_no")
    is_term = ~F.col("word").rlike(r"\p{N}")
    term = F.when(is_term, F.lower("word"))
    words = words_in_context(docs, key, text).select(
        key, "word_no", "word", "sentence_no", term.alias("term"), (~F.col("gap").rlike(r"(?U)\S")).alias("joined"))
    words = words.select(
        "*", F.max("sentence_no").over(everything).alias("last_sentence"),
        F.when(F.lag("joined").over(ordered), F.lag("term").over(ordered)).alias("left"),
        F.when(F.col("joined"), F.lead("term").over(ordered)).alias("right"),
        (F.coalesce(F.lag("sentence_no").over(ordered), F.lit(-1)) < F.col("sentence_no")).alias("opens"))
    in_capitals = F.col("word").rlike(r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$")
    capitalized = F.col("word").rlike(r"^\p{Lu}[^\p{Lu}]*$") & ~F.col("opens")
    varied = lambda side: F.coalesce(F.try_divide(F.size(F.collect_set(side)), F.count(side)), F.lit(0.0))
    terms = words.where(F.col("term").isNotNull()).groupBy(key, "term").agg(
        F.count("*").alias("n"), F.greatest(F.count_if(in_capitals), F.count_if(capitalized)).alias("capitals"),
        F.sort_array(F.collect_set("sentence_no")).alias("held"), (F.first("last_sentence") + 1).alias("sentences"),
        (varied("left") + varied("right")).alias("varied"))

    stop = F.col("term").isin(sorted(set(stop_words))) | (F.length("term") < MIN_TERM_CHARS)
    terms = terms.withColumn("most", F.max("n").over(everything)).where(~stop)
    usual = F.avg("n").over(everything) + F.stddev_pop("n").over(everything)
    size = F.size("held")
    median = (F.get("held", F.floor((size - 1) / 2).cast("int")) + F.get("held", F.floor(size / 2).cast("int"))) / 2
    features = terms.select(
        key, "term", "n", (F.col("capitals") / (1 + F.log("n"))).alias("casing"), F.log(F.log(3 + median)).alias("position"),
        (F.col("n") / usual).alias("frequency"), (1 + F.col("varied") * F.col("n") / F.col("most")).alias("relatedness"),
        (size / F.col("sentences")).alias("spread"))
    score = F.col("relatedness") * F.col("position") / (F.col("casing") + (F.col("frequency") + F.col("spread")) / F.col("relatedness"))
    return features.withColumn("score", score)
