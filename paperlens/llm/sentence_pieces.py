"""SentencePiece encoding of whole texts, and decoding, with a public BPE model.

The merges of all words of a slice of rows are made together, on flat arrays. Each
round finds the best-ranked pair of every word, merges it wherever it stands in
that word, from left to right, and closes the gaps; words without a further pair
leave the arrays, and the rounds end when none is left.

A word here is a stretch of text that no vocabulary piece reaches across, so words
never influence each other. Equal strings of a slice are encoded once.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import slices, text_bytes
from paperlens.session import ship_package

SPACE = "▁"
#: Rank of a pair that has no merge.
NO_MERGE = np.iinfo(np.int32).max
CODE_POINTS = 0x110000
#: Text that is encoded together: more of it repeats more words, but takes more memory.
SLICE_BYTES = 4 << 20

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback.

    Symbols are piece ids; a character without a piece is its code point plus the
    size of the vocabulary, and becomes one id per UTF-8 byte in the end.
    """

    def __init__(self, spec: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = ModelProto.FromString(spec)
        kind = ModelProto.SentencePiece
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)):
            raise ValueError("only BPE models with byte fallback that take the text as it is are supported")
        self.size, self.end = len(model.pieces), model.trainer_spec.eos_id
        pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces must not reach from one word into the next")
        self.byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == kind.BYTE])
        surface = [bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else
                   p.piece.replace(SPACE, " ").encode() if p.type == kind.NORMAL else b"" for p in model.pieces]
        surface[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        self.surface = pa.array(surface, pa.large_binary())
        self.opens_with_space = np.array([p.piece.startswith(SPACE) for p in model.pieces])

        self.symbol = np.arange(self.size, self.size + CODE_POINTS)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]
        self._number_merges(pieces, {p: model.pieces[i].score for p, i in pieces.items()})
        self._find_cuts(pieces)

    def _number_merges(self, pieces: dict[str, int], score: dict[str, float]) -> None:
        """Every way to make a piece of two symbols; equal scores have equal ranks."""
        rank = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        merges = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = (pieces.get(part, self.size + ord(part) if len(part) == 1 else None)
                        for part in (piece[:cut], piece[cut:]))
                if a is not None and b is not None:
                    merges[self._pair(a, b)] = rank[score[piece]], i
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks, self.results = np.array([merges[p] for p in self.pairs.tolist()]).T.copy()

    def _find_cuts(self, pieces: dict[str, int]) -> None:
        """Which characters stand side by side in a piece, as a table of their numbers."""
        inner = sorted({c for p in pieces if len(p) > 1 for c in p})
        number = {c: k for k, c in enumerate(inner, 1)}
        self.inner = np.zeros(CODE_POINTS, dtype=np.int32)
        self.inner[[ord(c) for c in inner]] = range(1, len(inner) + 1)
        self.inner[ord(" ")] = number.get(SPACE, 0)
        self.touching = np.zeros((len(inner) + 1,) * 2, dtype=bool)
        for p in pieces:
            for a, b in zip(p, p[1:]):
                self.touching[number[a], number[b]] = True
        # If pieces of spaces alone come last, all with one rank, and make one piece of the
        # longest length, then a longer run of spaces is taken from the left in such pieces.
        longest = max((len(p) for p in pieces if not p.strip(SPACE)), default=0)
        spaces = {r for r, i in zip(self.ranks.tolist(), self.results.tolist()) if i in {pieces.get(SPACE * n) for n in range(longest + 1)}}
        alone = self.merge(np.full(longest, self.symbol[ord(" ")]), np.zeros(longest, dtype=np.int64))
        self.space_run = longest if spaces == {self.ranks.max()} and (alone >= 0).sum() == 1 else None

    def _pair(self, a, b):
        return a * (self.size + CODE_POINTS) + b

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols."""
        wanted = self._pair(a, b)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE), self.results[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The symbols that are left when no word has a pair to merge, each at the
        place of its first character; -1 elsewhere. ``word`` rises from word to word."""
        out = np.full(len(symbols), -1, dtype=np.int64)
        place = np.arange(len(symbols))
        rank, result = np.full(len(symbols), NO_MERGE), np.zeros(len(symbols), dtype=np.int64)
        changed = np.flatnonzero(word[1:] == word[:-1])
        while len(symbols):
            rank[changed], result[changed] = self._merge_of(symbols[changed], symbols[changed + 1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            open_ = best < NO_MERGE
            if not open_.all():
                out[place[~open_]] = symbols[~open_]
                symbols, word, place, rank, result, best = (x[open_] for x in (symbols, word, place, rank, result, best))
                if not len(symbols):
                    break
            at = self._chosen(symbols, word, np.flatnonzero(rank == best), rank, result)
            symbols[at], rank[at] = result[at], NO_MERGE
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            made = (np.cumsum(keep) - 1)[at]
            symbols, word, place, rank, result = (x[keep] for x in (symbols, word, place, rank, result))
            # Merged symbols have new pairs with both neighbours.
            rank[made] = rank[np.maximum(made - 1, 0)] = NO_MERGE
            new = np.zeros(len(word), dtype=bool)
            new[made] = new[np.maximum(made - 1, 0)] = True
            changed = np.flatnonzero(new[:-1])
            same = word[changed] == word[changed + 1]
            rank[changed[~same]] = NO_MERGE
            changed = changed[same]
        return out

    def _chosen(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray, rank: np.ndarray,
                result: np.ndarray) -> np.ndarray:
        """Of the best pairs of each word, those to merge in this round: from left to
        right, none twice, up to one whose result has a merge of its own that comes
        before the others."""
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        several = np.zeros(len(at), dtype=bool)
        repeated = word[at[1:]] == word[at[:-1]]
        several[1:] |= repeated
        several[:-1] |= repeated
        if not several.any():
            return at
        many = at[several]
        after_merge = np.diff(many, prepend=-9) == 2
        left = np.where(after_merge, result[np.maximum(many - 2, 0)], symbols[many - 1])
        right = np.minimum(many + 2, len(word) - 1)
        sooner = (word[many - 1] == word[many]) & (many > 0) & (self._merge_of(left, result[many])[0] <= rank[many])
        sooner |= (word[right] == word[many]) & (right == many + 2) & (self._merge_of(result[many], symbols[right])[0] <= rank[many])
        begins = np.flatnonzero(np.diff(word[many], prepend=-1))
        before = np.cumsum(sooner) - sooner
        several[several] = before > np.repeat(before[begins], np.diff(begins, append=len(many)))
        return at[~several]

    def encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """The ids of each string; spaces stand only at its beginning."""
        text = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        ends = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(), dtype=np.int64)])
        if not len(text):
            return pa.LargeListArray.from_arrays(pa.array(ends), pa.array([], pa.int32()))
        cut = np.ones(len(text), dtype=bool)
        kind = self.inner[text]
        cut[1:] = ~self.touching[kind[:-1], kind[1:]]
        cut[ends[:-1][ends[:-1] < len(text)]] = True
        if self.space_run:
            spaces = np.flatnonzero(text == ord(" "))
            inside = spaces - ends[np.searchsorted(ends, spaces, side="right") - 1]
            cut[spaces[inside % self.space_run == 0]] = True
        symbols = self.merge(self.symbol[text], np.cumsum(cut))
        left = np.flatnonzero(symbols >= 0)
        symbols = symbols[left]
        counts = np.ones(len(symbols), dtype=np.int64)
        strange = np.flatnonzero(symbols >= self.size)
        spelled = [chr(c).encode() for c in (symbols[strange] - self.size).tolist()]
        counts[strange] = [len(b) for b in spelled]
        ids = np.repeat(symbols, counts)
        ids[np.repeat(symbols >= self.size, counts)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(left, ends)]
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of each text, the end id last; null counts as empty."""
        one_space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(one_space, texts, nothing))
        data, offsets = text_bytes(texts)
        space = data == ord(" ")
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        words = words.dictionary_encode()
        found = self.encode_words(words.dictionary).take(words.indices)
        ids = found.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(), dtype=np.int64)])[np.searchsorted(starts, offsets)]
        return pa.LargeListArray.from_arrays(pa.array(ends + np.arange(len(ends))), pa.array(np.insert(ids, ends[1:], self.end)))

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The text of each list of ids. Bytes that are no UTF-8 become U+FFFD each."""
        flat = ids.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])
        _, stops, data = self.surface.take(pa.array(flat)).buffers()
        stops, data = np.frombuffer(stops, np.int64)[:len(flat) + 1], (data or b"") and data.to_pybytes()
        # The space that encoding puts before a text goes again.
        starts = stops[ends[:-1]]
        filled = np.flatnonzero(starts < stops[ends[1:]])
        opening = flat[np.searchsorted(stops, starts[filled], side="right") - 1]
        starts[filled] += self.opens_with_space[opening]
        return pa.array([data[a:b].decode("utf-8", "each-byte") for a, b in zip(starts.tolist(), stops[ends[1:]].tolist())],
                        pa.large_string())


_MODELS: dict[str, PieceModel] = {}


def _model(name: str) -> PieceModel:
    """The model of a distributed file, built once in each worker."""
    if name not in _MODELS:
        with open(SparkFiles.get(name), "rb") as f:
            _MODELS[name] = PieceModel(f.read())
    return _MODELS[name]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded) for every row of ``docs``: the ids of the
    whole text with the end id last, and the text that they decode to.

    ``model`` is the path of the model file on the submitting machine; Spark hands it
    to the executors. Null counts as empty. Repeated rows are returned each, and
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(name)
        for part in slices(batches, "text", SLICE_BYTES):
            ids = pieces.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids.cast(pa.list_(pa.int32())), pieces.decode(ids).cast(pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
