"""Text expressions on small hand-made rows, including null and empty input."""

import pytest
from pyspark.sql import functions as F

from paperlens.functions import text as T
from paperlens.operators.cleaning import clean_text


def one(spark, expr, value, schema="s string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr(F.col(df.columns[0])).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("Title: A Title: B", "A B"), (None, None), ("", ""), ("No label", "No label")])
def test_remove_all_labels(spark, value, expected):
    assert one(spark, lambda c: T.remove_all(c, "Title: "), value) == expected


@pytest.mark.parametrize("value,expected", [
    (" 3 May 2021 ; v2", "3 May 2021"), ("3 May 2021", "3 May 2021"), (None, None), (";x", "")])
def test_first_date_segment(spark, value, expected):
    assert one(spark, T.first_date_segment, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("/store/2021/part-0.csv", 2021), ("crawl_202004.csv", None), ("/a/2020-04/x.csv", None),
    ("/a/12345/2019/x.csv", 2019), (None, None)])
def test_year_from_path(spark, value, expected):
    assert one(spark, T.year_from_path, value) == expected


def test_letters_only(spark):
    assert one(spark, T.letters_only, "real-time 3D café") == "realtime D caf"


def test_tokenize_and_stop_words(spark):
    assert one(spark, T.tokenize, "(The) real-time a_b") == ["the", "real", "time", "a", "b"]
    assert one(spark, lambda c: T.remove_stop_words(T.tokenize(c)), "We'll rank the rank") == ["ll", "rank", "rank"]
    assert one(spark, T.tokenize, None) is None
    assert one(spark, T.tokenize, "") == []


def test_clean_text(spark):
    assert one(spark, clean_text, "(The) real-time a_b") == "real time b"
    assert one(spark, clean_text, "the of and") == ""
    assert one(spark, clean_text, None) is None


def test_word_tokens(spark):
    assert one(spark, T.word_tokens, "Real-time, at 0.88.") == ["Real-time", "at", "0.88"]


def test_long_words(spark):
    assert one(spark, T.long_words, "An old\nGraph db") == ["old", "graph"]


def test_ngrams(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(T.ngrams("t", 3)).collect()]
    assert got == [["a_b_c", "b_c_d"], [], []]


def test_clean_for_embedding(spark):
    assert one(spark, T.clean_for_embedding, "so fast so.") == "fast so "


def test_sentences(spark):
    assert one(spark, T.sentences, "Score is 0.88. It holds.") == ["Score is 0.88", "It holds."]
    assert one(spark, T.sentences, "") == []


def test_keyword_label(spark):
    assert one(spark, T.keyword_label, " deep__graph_model ") == "deep graph model"


def test_author_names(spark):
    assert one(spark, T.author_names, "Authors: A. One, , B. Two ") == ["A. One", "B. Two"]


def test_sequence_tokens_keep_apostrophes(spark):
    assert one(spark, T.sequence_tokens, "It's a-b\tc\r") == ["it's", "a", "b", "c\r"]


def test_stop_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert tuple(StopWordsRemover.loadDefaultStopWords("english")) == T.ENGLISH_STOP_WORDS
