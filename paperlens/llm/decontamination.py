"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document can hold a
window only if it holds each of the window's shingles, so it is enough to look
for one of them: the one that is rarest in the corpus (the necessary prefix when
everything must be contained). Where it occurs, its position fixes where the
window would begin; length and position rule out starts that leave the document,
and the words themselves decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import (
    FOLDED_VALUES, Spans, byte_class, hash_bytes, hash_windows, slices, text_bytes, word_spans,
)
from paperlens.session import ship_package

#: Letters, digits and everything beyond ASCII.
WORD = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
SHINGLE_WORDS = 3
#: Benchmark text that is held by every task at once; a larger benchmark is
#: searched in so many blocks.
BLOCK_BYTES = 32 << 20


def _words(column: pa.Array) -> tuple[Spans, np.ndarray]:
    data, offsets = text_bytes(column)
    spans = word_spans(data, offsets, WORD)
    return spans, hash_bytes(data, spans.starts, spans.ends, FOLDED_VALUES)


def _find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` that are among the keys, and where they are."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    hit = np.flatnonzero(sorted_keys[at] == values)
    return hit, at[hit]


class Windows:
    """The distinct windows of a block of benchmark items.

    ``words[i, :length[i]]`` are the word hashes of window i; ``owners`` and
    ``first_owner`` list the items that hold it.
    """

    def __init__(self, items: pa.Table, size: int):
        spans, hashes = _words(items.column("text").combine_chunks())
        counts = spans.per_row()
        starts = np.concatenate([np.arange(max(0, c - size + 1) or min(c, 1)) + f for c, f in zip(counts, spans.first)]
                                or [np.zeros(0)]).astype(np.int64)
        item = np.searchsorted(spans.first, starts, side="right") - 1
        length = np.minimum(counts[item], size)
        words = np.zeros((len(starts), size), dtype=np.uint64)
        for i in range(size):
            inside = i < length
            words[inside, i] = hashes[starts[inside] + i]
        both, self.kind = np.unique(np.column_stack([words, length.astype(np.uint64)]), axis=0, return_inverse=True)
        self.words, self.length = np.ascontiguousarray(both[:, :size]), both[:, size].astype(np.int64)
        order = np.argsort(self.kind.ravel(), kind="stable")
        self.owners = item[order]
        self.first_owner = np.searchsorted(self.kind.ravel()[order], np.arange(len(both) + 1))
        self.names = [str(x) for x in items.column("item_id").to_pylist()]
        self.shingles = {s: self._shingles(s) for s in np.unique(np.minimum(self.length, SHINGLE_WORDS)).tolist()}

    def _shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, window and offset of the shingles of windows that use this size."""
        width = self.words.shape[1]
        flat = hash_windows(self.words.ravel(), size)
        own = np.flatnonzero(np.minimum(self.length, SHINGLE_WORDS) == size)
        window, offset = np.repeat(own, width), np.tile(np.arange(width), len(own))
        fits = offset + size <= self.length[window]
        window, offset = window[fits], offset[fits]
        return flat[window * width + offset], window, offset

    def keys(self) -> dict[int, np.ndarray]:
        return {s: np.unique(h) for s, (h, _, _) in self.shingles.items()}

    def rarest(self, counts: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The rarest shingle of each window, sorted by hash: hash, window, offset."""
        chosen = {}
        for s, (hashes, window, offset) in self.shingles.items():
            seen = counts[s][np.searchsorted(np.unique(hashes), hashes)]
            order = np.lexsort((offset, hashes, seen, window))
            first = order[np.flatnonzero(np.diff(window[order], prepend=-1))]
            first = first[np.argsort(hashes[first], kind="stable")]
            chosen[s] = hashes[first], window[first], offset[first]
        return chosen


def _corpus_counts(texts: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in the corpus. What comes back is
    one number for each shingle of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {s: np.zeros(len(k), dtype=np.int64) for s, k in keys.items()}
        for part in slices(batches, "text"):
            spans, hashes = _words(part.column("text"))
            for s, k in keys.items():
                hit, at = _find(k, hash_windows(hashes, s))
                found[s] += np.bincount(at[spans.windows_fit(s)[hit]], minlength=len(k))
        for s, n in found.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), s)), pa.array(at), pa.array(n[at])],
                                             names=["size", "at", "n"])

    rows = texts.mapInArrow(run, "size long, at long, n long").groupBy("size", "at").agg(F.sum("n").alias("n"))
    out = {s: np.zeros(len(k), dtype=np.int64) for s, k in keys.items()}
    for r in rows.toLocalIterator():
        out[r["size"]][r["at"]] = r["n"]
    return out


def _occurrences(spans: Spans, hashes: np.ndarray, windows: Windows, prefix: dict) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every window that the texts hold."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    rows = spans.rows()
    for s, (keys, window, offset) in prefix.items():
        hit, at = _find(keys, hash_windows(hashes, s))
        stop = np.searchsorted(keys, keys[at], side="right")
        many = stop - at
        pos = np.repeat(hit, many)
        at = np.repeat(at - (np.cumsum(many) - many), many) + np.arange(many.sum())
        start, own = pos - offset[at], window[at]
        last = start + windows.length[own] - 1
        fits = (start >= 0) & (last < len(spans))
        start, own, last = start[fits], own[fits], last[fits]
        same = rows[start] == rows[last]
        start, own = start[same], own[same]
        for i in range(windows.words.shape[1]):
            inside = i < windows.length[own]
            equal = hashes[np.minimum(start + i, len(hashes) - 1)] == windows.words[own, i]
            start, own = start[equal | ~inside], own[equal | ~inside]
        found.append((start, own))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search_block(texts: DataFrame, items: pa.Table, window_words: int) -> DataFrame:
    windows = Windows(items, window_words)
    prefix = windows.rarest(_corpus_counts(texts, windows.keys()))
    shared = texts.sparkSession.sparkContext.broadcast((windows, prefix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, prefix = shared.value
        for part in slices(batches, "text"):
            spans, hashes = _words(part.column("text"))
            start, own = _occurrences(spans, hashes, windows, prefix)
            # Covered words: +1 where a window begins, -1 after its end.
            depth = np.zeros(len(spans) + 1, dtype=np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + windows.length[own], -1)
            covered = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
            row = spans.rows()
            edge = np.flatnonzero(np.diff(covered.astype(np.int8)))
            begin, end = edge[::2], edge[1::2]
            ranges: dict[int, list] = {}
            for a, b in zip(begin.tolist(), end.tolist()):
                while a < b:  # a run may go on into the next text
                    r = int(row[a])
                    stop = min(b, int(spans.first[r + 1]))
                    f = int(spans.first[r])
                    ranges.setdefault(r, []).append({"start": a - f, "end": stop - f})
                    a = stop
            items_of: dict[int, set] = {}
            for r, w in zip(row[start].tolist(), own.tolist()):
                items_of.setdefault(r, set()).update(windows.owners[windows.first_owner[w]:windows.first_owner[w + 1]].tolist())
            names = [sorted({windows.names[i] for i in items_of.get(r, ())}) for r in range(part.num_rows)]
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(spans.per_row().astype(np.int64)),
                 pa.array([ranges.get(r, []) for r in range(part.num_rows)], spans_type),
                 pa.array(names, pa.list_(pa.string()))],
                names=["doc_id", "text_hash", "n_words", "hits", "items"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, n_words long, "
                                 "hits array<struct<start: long, end: long>>, items array<string>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of ``docs``: the ranges of
    words that lie in benchmark windows, and the items whose windows occur.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Case of A-Z
    and everything between words are ignored. An item with fewer than
    ``window_words`` words is one window; one without words, or null, has none.
    Null documents have no words. Rows without an item_id are named ``None``.
    Repeated rows are returned each; empty tables are allowed.

    The corpus is read twice for each ``block_bytes`` of benchmark text, which is
    what every task holds; nothing of the documents is shuffled.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.lit(None).cast("long"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    if blocks == 1:
        return _search_block(texts, items.toArrow(), window_words).drop("text_hash")

    # Several blocks: the parts of each document's answer are put together.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        block = _search_block(texts, items.filter(part == i).toArrow(), window_words)
        found = block if found is None else found.unionByName(block)
    merged = found.groupBy("doc_id", "text_hash").agg(
        F.first("n_words").alias("n_words"), F.count("*").alias("n"),
        F.array_sort(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return merged.select(F.explode(F.array_repeat(F.lit(0), (F.col("n") / blocks).cast("int"))),
                         "doc_id", "n_words", "hits", "items").drop("col")


def count_covered(hits):
    """The number of words in sorted ranges that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, r: F.struct(
        F.greatest(acc["end"], r["end"]).alias("end"),
        (acc["n"] + F.greatest(r["end"] - F.greatest(acc["end"], r["start"]), F.lit(0))).alias("n"))
    return F.aggregate(hits, start, step, lambda acc: acc["n"])
