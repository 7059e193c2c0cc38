"""Byte-pair encoding of whole texts, and decoding, with a public vocabulary.

Instead of replaying merges, each pre-token is encoded by dynamic programming
over its prefixes. For every prefix there is exactly one token that can stand
last in its encoding: of the vocabulary entries that are suffixes of the prefix
(an automaton over the vocabulary lists them), the one whose predecessor, the
last token of the shorter prefix, would not have merged with it differently.
Following these last tokens back from the end gives the encoding.

The vocabulary is a tokenizers JSON file of a BPE model with word ends
(``end_of_word_suffix``), NFC, lower case and a split pattern.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import slices
from paperlens.session import ship_package

#: Stands for the end of a word inside the automaton; byte-level text has no such character.
_END = "\0"
WHITE_SPACE = regex.compile(r"\s+")
#: str.split takes these for white space, the vocabulary's patterns do not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: What a worker remembers: so many strings of each kind, of this length at most.
CACHE_ENTRIES, LONGEST_KEPT = 250_000, 64


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte:
    visible Latin-1 characters stand for themselves, the others are numbered on
    from 256."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class SuffixMatches:
    """An automaton that lists, for every prefix of a text, the entries of a
    vocabulary that are suffixes of it, longest first. Transitions past an
    entry's end are worked out when a text first needs them."""

    def __init__(self, entries: dict[tuple[str, ...], int]):
        self.next: list[dict[str, int]] = [{}]
        own: dict[int, tuple[int, int]] = {}
        for symbols, name in entries.items():
            state = 0
            for c in symbols:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                state = self.next[state][c]
            own[state] = name, len(symbols)
        self.shorter = [0] * len(self.next)
        self.found: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        level = list(self.next[0].values())
        for state in level:
            self.found[state] = (own[state],) if state in own else ()
        while level:
            below = []
            for state in level:
                for c, child in list(self.next[state].items()):
                    self.shorter[child] = s = self.step(self.shorter[state], c)
                    self.found[child] = ((own[child],) if child in own else ()) + self.found[s]
                    below.append(child)
            level = below

    def step(self, state: int, symbol: str) -> int:
        """The longest suffix of what was read that begins an entry."""
        path = []
        while symbol not in self.next[state] and state:
            path.append(state)
            state = self.shorter[state]
        found = self.next[state].get(symbol, 0)
        for s in path:
            self.next[s][symbol] = found
        return found


class BpeModel:
    """Encodes texts with one vocabulary; keeps the pieces of frequent words."""

    def __init__(self, spec: str, cache_entries: int = CACHE_ENTRIES):
        config = json.loads(spec)
        model = config["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.names.update({i: t for t, i in self.special.items()})
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.bytes = dict(enumerate(byte_alphabet()))
        # Merges by pair of ids, with their rank; each token comes from one merge at most.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            ids = self.vocab[a], self.vocab[b]
            self.rank[ids] = r
            self.parts[self.vocab[a + b]] = (*ids, r)
        self.matches = SuffixMatches({
            self._symbols(token.removesuffix(self.suffix), token.endswith(self.suffix)): i
            for token, i in self.vocab.items() if i in self.parts or len(token.removesuffix(self.suffix)) == 1})
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.cache_entries = cache_entries

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives back the two.

        Both are taken apart from the boundary outwards, latest merge first. If
        two pieces that touch at some moment have a merge that would have come
        before the merge undone last, the boundary would not have survived.
        """
        a, b, undone = left, right, None
        while True:
            merge = self.rank.get((a, b))
            if merge is not None and (undone is None or (merge, 1) < undone):
                return False
            left_rank = self.parts[a][2] if a in self.parts else -1
            right_rank = self.parts[b][2] if b in self.parts else -1
            if left_rank < 0 and right_rank < 0:
                return True
            # Equal merges apply from left to right, so the right one is undone first.
            if left_rank > right_rank:
                undone, a = (left_rank, 0), self.parts[a][1]
            else:
                undone, b = (right_rank, 2), self.parts[b][0]

    @staticmethod
    def _symbols(text: str, ends_word: bool) -> tuple[str, ...]:
        """Single characters; a word's last one and its end are one symbol."""
        return (*text[:-1], text[-1] + _END) if ends_word else tuple(text)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token, given in the byte alphabet."""
        tokens, starts = [0], [0]
        known, forward, found = self.pairs.get, self.matches.next, self.matches.found
        state = end = 0
        for symbol in self._symbols(word, True):
            end += 1
            after = forward[state].get(symbol)
            state = self.matches.step(state, symbol) if after is None else after
            for token, length in found[state]:
                start = end - length
                if start:
                    pair = tokens[start] << 32 | token
                    fits = known(pair)
                    if fits is None:
                        fits = self.pairs[pair] = self.compatible(tokens[start], token)
                    if not fits:
                        continue
                tokens.append(token)
                starts.append(start)
                break
        ids = []
        while end:
            ids.append(tokens[end])
            end = starts[end]
        return ids[::-1]

    def _keep(self, cache: dict[str, tuple[bytes, str]], text: str, found: tuple[bytes, str]) -> tuple[bytes, str]:
        if len(text) <= LONGEST_KEPT:
            if len(cache) >= self.cache_entries:
                cache.clear()
            cache[text] = found
        return found

    def piece(self, text: str) -> tuple[bytes, str]:
        """The ids of one pre-token, as 32-bit integers, and its tokens' names."""
        ids = self.encode_word("".join(map(self.bytes.__getitem__, text.encode())))
        return self._keep(self.pieces, text, (array("i", ids).tobytes(), " ".join(map(self.names.__getitem__, ids))))

    def chunk(self, text: str) -> tuple[bytes, str]:
        """The same for a string without white space."""
        get, make = self.pieces.get, self.piece
        pieces = [get(w) or make(w) for w in self.pattern.findall(text)]
        return self._keep(self.chunks, text, (b"".join(p[0] for p in pieces), " ".join(p[1] for p in pieces)))

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        if not text.isascii():
            # Lower case letter by letter: a sigma at a word's end is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        # Pre-tokens never hold white space, so what stands between is looked up whole.
        words = WHITE_SPACE.split(text.lower()) if _SEPARATORS.search(text) else text.lower().split()
        get, make = self.chunks.get, self.chunk
        return [get(w) or make(w) for w in words if w]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a whole text, as 32-bit integers, and the text they decode
        to: without a decoder in the vocabulary file, the tokens joined by
        spaces. Special tokens written out in the text count as such."""
        if not self.special or not any(s in text for s in self.special):
            found = self._plain(text)
        else:
            found = []
            for part in self.special_pattern.split(text):
                if part in self.special:
                    found.append((array("i", [self.special[part]]).tobytes(), part))
                elif part:
                    found += self._plain(part)
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found])


_MODELS: dict[str, BpeModel] = {}


def _model(name: str) -> BpeModel:
    """The model of a distributed vocabulary file, built once in each worker."""
    if name not in _MODELS:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _MODELS[name] = BpeModel(f.read())
    return _MODELS[name]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded) for every row of ``docs``.

    ``vocabulary`` is the path of the vocabulary file on the submitting machine;
    Spark hands it to the executors. Texts of any length are encoded whole; null
    counts as empty and has no ids. Repeated rows are returned each, and other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name)
        for part in slices(batches, "text"):
            found = [model.encode(t or "") for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)]).astype(np.int32)
            ids = np.frombuffer(b"".join(ids for ids, _ in found), np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                 pa.array([text for _, text in found], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
