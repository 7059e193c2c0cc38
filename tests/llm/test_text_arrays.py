"""Hashes of spans tell different strings apart."""

import random

import numpy as np

from paperlens.llm import text_arrays as arrays


def thue_morse(n: int) -> str:
    """Words over two letters that collide modulo every power of two."""
    return "".join("ab"[i.bit_count() % 2] for i in range(n))


def test_regular_strings_do_not_collide():
    word = thue_morse(2048)
    other = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((word + other + word).encode(), np.uint8)
    starts = np.arange(3) * len(word)
    for values in (arrays.BYTE_VALUES, arrays.byte_values(5)):
        one, two, again = arrays.hash_bytes(data, starts, starts + len(word), values)
        assert one == again != two
    letters = arrays.hash_bytes(data, np.arange(len(data)), np.arange(len(data)) + 1)
    runs = arrays.hash_windows(letters, len(word))
    assert runs[0] == runs[2 * len(word)] != runs[len(word)]


def test_equal_spans_have_equal_hashes():
    rng = random.Random(4)
    words = ["".join(rng.choices("ab\0", k=rng.randint(0, 6))) for _ in range(60_000)] + ["x" * 300_000, "x" * 300_001, "x" * 300_000]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    hashes = arrays.hash_bytes(np.frombuffer("".join(words).encode(), np.uint8), starts, ends)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
