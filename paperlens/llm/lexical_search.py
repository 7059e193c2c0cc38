"""Ranked lexical search over whole documents: the exact top k of every query.

The documents are cut into segments, each with the postings of the queries' terms. A
segment knows the greatest impact of each term, and for pairs of terms that queries
hold also the documents with both and their greatest joint impact. As the two terms
of a pair seldom peak in one document, joint bounds are tighter than the sum of the
terms' own.

A query first reads the lists of its strongest terms. The others are left out as long
as their bounds say that no document with them alone could reach the k best found so
far; then only documents that can still get there are looked up in them, pair by pair.

Scores are integers, so results are equal for any way of cutting segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import byte_class, run_strings, slices, text_bytes
from paperlens.operators.ranking import top_k_per_group
from paperlens.session import materialize, ship_package

#: Bytes of terms: ASCII letters and digits, and all that is not ASCII.
TERM = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SEGMENT_BYTES = 8 << 20
#: Queries that are answered in one pass over the index, by the size of their texts.
BLOCK_BYTES = 4 << 20
#: Stands for a missing doc_id while results are compared: after all others.
NO_ID = np.iinfo(np.int64).max

SEGMENT = ("doc_ids array<long>, lengths array<int>, terms array<int>, sizes array<int>, "
           "places array<int>, counts array<int>")


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, A-Z in lower case, and the first one of each text."""
    data, offsets = text_bytes(texts)
    return run_strings(LOWER[data], offsets, TERM[data])


def build_index(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """One row per segment of documents: their lengths, and for each of the ``terms``
    found the places of its documents in the segment and its counts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SEGMENT_BYTES):
            words, first = terms_of(part.column("text"))
            found = pc.fill_null(pc.index_in(words, terms), -1).to_numpy()
            place = np.repeat(np.arange(part.num_rows), np.diff(first))
            pairs, counts = np.unique((found.astype(np.int64) * part.num_rows + place)[found >= 0], return_counts=True)
            numbers, sizes = np.unique(pairs // part.num_rows, return_counts=True)
            columns = [pc.fill_null(part.column("doc_id"), NO_ID), np.diff(first), numbers, sizes, pairs % part.num_rows, counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], pa.list_(pa.int32() if i else pa.int64())) for i, c in enumerate(columns)],
                names=["doc_ids", "lengths", "terms", "sizes", "places", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(run, SEGMENT)


@dataclass
class Corpus:
    """Counts over all documents with a term: how many, and their terms."""

    documents: int
    length: int


class Segment:
    """The postings of one segment with their impacts, and those of term pairs."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, corpus: Corpus):
        lengths = row["lengths"].astype(np.int64)
        m = 10 + 90 * lengths * corpus.documents // max(1, corpus.length)
        ends = np.cumsum([0, *row["sizes"]])
        places, tf = row["places"], row["counts"].astype(np.int64)
        impacts = np.repeat(weights[row["terms"]], row["sizes"]) * (1_000_000_000 * tf // (1000 * tf + 8 * m[places]))
        self.doc_ids = row["doc_ids"]
        self.lists = {t: (places[a:b], impacts[a:b]) for t, a, b in zip(row["terms"].tolist(), ends, ends[1:])}
        self.best = {t: int(i.max()) for t, (_, i) in self.lists.items()}
        self.joint: dict[tuple[int, int], int] = {}

    def pair_bound(self, a: int, b: int) -> int:
        """The most that the two terms add to one document's score. The documents with
        both are found once per segment, for all queries with this pair."""
        if (a, b) not in self.joint:
            (pa_, ia), (pb, ib) = self.lists[a], self.lists[b]
            _, i, j = np.intersect1d(pa_, pb, assume_unique=True, return_indices=True)
            self.joint[a, b] = max(self.best[a], self.best[b], int((ia[i] + ib[j]).max(initial=0)))
        return self.joint[a, b]

    def search(self, query: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least``, the k best among them."""
        terms = sorted((t for t in query if t in self.lists), key=lambda t: (self.best[t], t))
        pairs = [tuple(terms[i:i + 2]) for i in range(0, len(terms), 2)]
        # What the weakest pairs can add together, for each number of them.
        bounds = np.cumsum([0] + [self.pair_bound(*p) if len(p) == 2 else self.best[p[0]] for p in pairs])
        skipped = int(np.searchsorted(bounds, least, side="left")) - 1
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        for pair in pairs[skipped:]:
            for t in pair:
                places, impacts = self.lists[t]
                scores[places] += impacts
        alive = np.flatnonzero(scores)
        for n in range(skipped, 0, -1):
            alive = alive[scores[alive] + bounds[n] >= least]
            for t in pairs[n - 1]:
                places, impacts = self.lists[t]
                at = np.minimum(np.searchsorted(places, alive), len(places) - 1)
                scores[alive] += np.where(places[at] == alive, impacts[at], 0)
        alive = alive[scores[alive] >= least]
        return best_of(self.doc_ids[alive], scores[alive], k)


def best_of(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by doc_id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        doc_ids, scores = doc_ids[near], scores[near]
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def search_index(index: DataFrame, queries: list[list[int]], weights: np.ndarray, corpus: Corpus, k: int) -> DataFrame:
    """``(query, doc_id, score)``: the k best documents of each task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                segment = Segment(row, weights, corpus)
                for q, query in enumerate(queries):
                    docs, scores = best[q]
                    least = int(scores[-1]) if len(scores) == k else 1
                    more = segment.search(query, k, least)
                    if len(more[0]):
                        best[q] = best_of(np.append(docs, more[0]), np.append(scores, more[1]), k)
        owner = np.repeat(np.arange(len(queries)), [len(d) for d, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(owner), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))],
                                         names=["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    spark = docs.sparkSession
    words, first = terms_of(items.column("text").combine_chunks())
    coded = words.dictionary_encode()
    terms = coded.dictionary
    owners: dict = {}
    for item, a, b in zip(items.column("item_id").to_pylist(), first, first[1:]):
        owners.setdefault(item, set()).update(coded.indices[a:b].to_pylist())

    index = materialize(build_index(docs, terms), "lexical-index")
    # lengths counts terms: documents without one don't count.
    lengths = index.select(F.explode("lengths").alias("n")).where("n > 0")
    total = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    corpus = Corpus(*total)
    df = np.zeros(len(terms), dtype=np.int64)
    held = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("df")).toArrow()
    df[held.column("terms").to_numpy()] = held.column("df").to_numpy()
    weights = np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * df + 1))).astype(np.int64)

    found = search_index(index, [sorted(t) for t in owners.values()], weights, corpus, k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(owners)), pa.int64()),
                                            "item_id": pa.array(list(owners), items.schema.field("item_id").type)}))
    best = top_k_per_group(found, "query", [F.desc("score"), F.asc("doc_id")], k)
    # One row per query of the block.
    return best.join(F.broadcast(names), "query").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that answer each item
    best, with scores above 0; equal scores by doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item's score for a
    document is the sum over its distinct terms of the term's weight (rarer terms weigh
    more) times a share that rises with the term's count in the document and falls with
    the document's length.

    Null texts have no terms. Rows with the same item_id are one item with the terms of
    all; a null item_id is an item of its own. Each row of ``docs`` is a document, also
    if it repeats; one without doc_id comes after others of the same score. An item
    with no known term, and an empty table, gives no rows.

    Each ``block_bytes`` of item texts take one pass over the documents.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    # All rows of an item are in one block.
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for i in range(blocks):
        part = _search_block(docs, items.where(block == i).toArrow(), k)
        found = part if found is None else found.unionByName(part)
    return found
