"""Spelling variants, SentencePiece tokens and ranked search, against plain Python."""

import os
import random

import numpy as np
import plain_versions as plain
import pyarrow as pa
import pytest

from paperlens.llm import lexical_search, sentence_pieces, spelling

ITEMS = "item_id string, text string"


def variants(df):
    return {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(df, min_letters=4, min_count=2, ratio=2).collect()}


def test_spelling_variants(spark):
    rng = random.Random(2)
    # Made-up words of few letters, so that many are near each other, with long runs of one letter.
    words = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    words += ["aaaaa"] * 40 + ["aaaa"] * 9 + ["x" * 3000] * 3 + ["x" * 2999] * 9 + ["\0\0\0\0", "\0\0\0\0\0"] * 2 + ["\U0001f600abc"] * 2 + [None, ""] * 3
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert variants(df) == plain.spellings(words, 4, 2, 2)
    assert variants(df.limit(0)) == {}
    with pytest.raises(ValueError):
        spelling.spelling_variants(df, ratio=1)


def test_latin_words(spark):
    df = spark.createDataFrame([("Éa ÀB x2y ÿ×ΩIJ",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(spelling.latin_words("text")).collect()] == [["Éa", "Àb", "x", "y", "ÿ×", "ij"], [], None]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_match_the_library(docs, no_docs, repeated_docs, texts, model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    found = {r.doc_id: (r.ids, r.decoded) for r in sentence_pieces.encode_documents(docs, model_path).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_eos=True)
        assert found[i] == (ids, library.decode(ids)), i
    assert sentence_pieces.encode_documents(no_docs, model_path).count() == 0
    assert sentence_pieces.encode_documents(repeated_docs, model_path).count() == 2 * len(texts) + 2


def test_pieces_of_unusual_texts(model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as f:
        model = sentence_pieces.PieceModel(f.read())
    rng = np.random.default_rng(1)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["<s> </s> <0x41>", "a▁ b", "▁" * 40, " " * 1000 + "the", (" " * 33 + "x") * 20, "economy" * 30, "the" * 999, "a" * 3000,
             "日本語\0 \U0001f600x", *("".join(rng.choice(pieces, 40)) for _ in range(1500)),
             *("".join(rng.choice(list("abcdeinorsth'!#. ñéä1"), 300)) for _ in range(300))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts, add_eos=True)
    broken = [[3 + 0xE2, 3 + 0x82, 400, 3 + 0xFF], [2], [], [1, 264, 2]]
    assert model.decode(pa.array(broken, pa.large_list(pa.int32()))).to_pylist() == [library.decode(ids) if ids else "" for ids in broken]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_ranked_search(spark, docs, no_docs, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 2000)
    items = [(str(i), " ".join(texts[i].split()[:n])) for i, n in [(1, 9), (2, 30), (3, 1), (5, 60), (8, 4)]]
    items += [("twice", "W1 w2"), ("twice", "w3, w1"), ("none", "unheard-of"), ("empty", ""), ("null", None), (None, "É w5")]
    table = spark.createDataFrame(items, ITEMS)
    found = [tuple(r) for r in lexical_search.search_documents(docs, table, 7, block_bytes).select("item_id", "rank", "doc_id", "score").collect()]
    assert sorted(found, key=repr) == sorted(plain.ranked(texts.items(), items, 7), key=repr)
    assert lexical_search.search_documents(no_docs, table).count() == 0
    assert lexical_search.search_documents(docs, table.limit(0)).count() == 0


def test_ranked_search_of_repeated_rows(spark, repeated_docs):
    table = spark.createDataFrame([("a", "text without an id")], ITEMS)
    assert [r.doc_id for r in lexical_search.search_documents(repeated_docs, table, 3).orderBy("rank").collect()][0] is None


def test_weak_terms_are_left_out():
    """With a good document known, the list of a weak term is not read for new ones."""
    # Four documents of ten words: term 0 is in all, term 1 in the last.
    row = {"doc_ids": [1, 2, 3, 4], "lengths": [10] * 4, "terms": [0, 1], "sizes": [4, 1], "places": [0, 1, 2, 3, 3], "counts": [1] * 5}
    segment = lexical_search.Segment({n: np.array(v) for n, v in row.items()}, np.array([5, 900]), lexical_search.Corpus(4, 40))
    every = segment.search([0, 1], 4, 1)
    assert every[0].tolist() == [4, 1, 2, 3]
    assert segment.search([0, 1], 4, int(every[1][0]))[0].tolist() == [4]
    assert segment.pair_bound(0, 1) == every[1][0]
