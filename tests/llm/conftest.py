"""Small tables for the document operators. All texts are made up for the tests."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, bucket int, host string"


def sentence(rng, n, words=400):
    return " ".join(f"w{int(rng.random() ** 2 * words)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Documents with copies, near copies, shared passages and odd content."""
    rng = random.Random(7)
    shared = sentence(rng, 70)
    out = {}
    for i in range(60):
        text = "\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 8)))
        if i % 7 == 0:
            text += "\n" + shared + " " + sentence(rng, 5)
        if i % 11 == 0 and i:
            text = out[i - 11]
        if i % 13 == 0 and i:
            text = out[i - 13].replace(" w1 ", " w2 ", 1)
        out[i] = text
    odd = [None, "", " \t\n\x0b ", "One", "Two words", "É #1 | É #1 | É #1 | É #1", "x " * 5000, "line\nline\n\nline\n",
           "no\xa0break space \U0001f600 <tag> &amp;", "ABC def " * 30, "\x1cabc\x1d D'LL don't", shared.upper(), shared]
    out.update({100 + i: t for i, t in enumerate(odd)})
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators also use inside."""
    rows = [(i, t, None, f"site{i % 3}" if i % 5 else None, len(t or ""), "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def repeated_docs(spark, docs):
    """The same rows twice, and two rows without a doc_id."""
    rows = [(None, "a text without an id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return docs.union(docs).union(spark.createDataFrame(rows, DOCS)).cache()
