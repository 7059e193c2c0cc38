"""Quality scores by nearest-neighbour voting among labelled documents.

A text is described by its writing pattern, in any language: how letters,
capitals, digits, punctuation and white space follow each other, and how many
words repeat. Weighted by rarity and reduced to latent factors (a truncated
singular value decomposition), the labelled examples are small enough for every
task to hold, and each document is compared with all of them exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.quality_rules import first_of_kind
from paperlens.llm.text_arrays import hash_bytes, hash_windows, slices, sum_rows, text_bytes, word_spans
from paperlens.session import ship_package

#: Kinds of characters; letters beyond ASCII count as small letters.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,;:", "!?", "'\"()-",
         "#$%&*@^~+=", "|<>{}[]\\/_`"]
N_KINDS = len(KINDS)
KIND_OF = np.zeros(256, dtype=np.int64)
for _i, _chars in enumerate(KINDS):
    KIND_OF[list(_chars.encode())] = _i
N_TERMS = N_KINDS ** 3 + 2


def pattern_counts(column: pa.Array) -> np.ndarray:
    """For each text, how often each three kinds follow each other (runs of one
    kind count once), and how many words are repeats or not."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    kind = KIND_OF[data]
    row = np.repeat(np.arange(n), np.diff(offsets))
    change = np.concatenate([[True], (np.diff(kind) != 0) | (np.diff(row) != 0)])[:len(kind)]
    kind, row = kind[change], row[change]
    whole = row[:-2] == row[2:]
    term = ((kind[:-2] * N_KINDS + kind[1:-1]) * N_KINDS + kind[2:])[whole]
    counts = np.bincount(row[:-2][whole] * N_TERMS + term, minlength=n * N_TERMS).reshape(n, N_TERMS).astype(np.float32)
    words = word_spans(data, offsets)
    pairs = hash_windows(hash_bytes(data, words.starts, words.ends), 2)
    at = np.flatnonzero(words.windows_fit(2))
    later, _ = first_of_kind(words.rows()[at], pairs[at])
    again = np.zeros(len(words), dtype=bool)
    again[at] = later
    counts[:, -2] = sum_rows(again, words.first)
    counts[:, -1] = words.per_row() - counts[:, -2]
    return counts


@dataclass
class QualityModel:
    """Labelled examples as unit vectors of latent factors."""

    rarity: np.ndarray
    factors: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, factors: int, neighbours: int) -> QualityModel:
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = cls._weigh(counts, rarity)
        _, vectors = np.linalg.eigh(weighted.T @ weighted)
        model = cls(rarity, np.ascontiguousarray(vectors[:, ::-1][:, :factors], dtype=np.float32), weighted[:0], labels, neighbours)
        model.examples = model.place(counts)
        return model

    @staticmethod
    def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return np.sqrt(share) * rarity

    def place(self, counts: np.ndarray) -> np.ndarray:
        at = self._weigh(counts, self.rarity) @ self.factors
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, block: int = 1024) -> np.ndarray:
        """The similarity-weighted share of good ones among the nearest examples."""
        places, out = self.place(counts), np.empty(len(counts))
        k = min(self.neighbours, len(self.examples))
        for i in range(0, len(places), block):
            cosine = places[i:i + block] @ self.examples.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** 16 + 1e-12
            voted = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
            out[i:i + block] = np.where(cosine.max(axis=1) > 0, voted, self.labels.mean())
        return np.clip(out, 0, 1)


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pattern counts and labels of at most ``limit`` labelled texts, chosen by
    the hash of their doc_id."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("quality").cast("double").alias("quality"))
              .dropna().orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(limit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts = [c.tobytes() for c in pattern_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("labelled_id"), part.column("quality"), pa.array(counts, pa.binary())],
                                             names=["labelled_id", "quality", "counts"])

    texts = docs.select(F.col("doc_id").alias("own_id"), F.col("text").cast("string").alias("text"))
    rows = (texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled_id"))  # limit rows at most
            .select("labelled_id", "quality", "text")
            .mapInArrow(run, "labelled_id long, quality double, counts binary").toPandas())
    rows = rows.sort_values(["labelled_id", "quality", "counts"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, N_TERMS)
    return counts, rows["quality"].to_numpy(dtype=np.float64)


def score_documents(docs: DataFrame, labels: DataFrame, max_examples: int = 4000, factors: int = 64, neighbours: int = 15) -> DataFrame:
    """All columns of ``docs`` with ``quality_score``: how likely quality is 1,
    from 0 to 1.

    ``labels`` has doc_id and quality (0 or 1). The model is fitted to at most
    ``max_examples`` labelled texts, which bounds what every task holds; every
    document is scored from its whole text and nothing else. Texts that are null,
    empty or like no example get the examples' mean, and 0.5 if there are none.
    Repeated rows are scored each; a ``quality_score`` column is replaced.
    """
    ship_package(docs.sparkSession)
    counts, known = _examples(docs, labels, max_examples)
    model = QualityModel.fit(counts, known, factors, neighbours) if len(known) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        return pd.Series(np.concatenate([model.score(pattern_counts(p.column(0))) for p in slices(iter([column]), "text")] or [[]]))

    return docs.withColumn("quality_score", score(F.col("text").cast("string")))
