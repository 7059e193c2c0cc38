"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words. All windows of the corpus are
compared without sending each of them: consecutive windows that share a
minimiser (the smallest hash among their short word runs) travel together as one
packed string to the bucket of that minimiser. Equal windows have equal
minimisers, so each bucket can sort its windows and count them on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.text_arrays import (
    NOT_SPACE, Spans, byte_values, hash_bytes, hash_windows, mix, slices, text_bytes, word_spans,
)
from paperlens.session import ship_package

SEED_WORDS = 8
#: Text whose strings are packed together, and buckets for each shuffle partition:
#: a task holds the strings of one bucket at a time.
PACK_BYTES, BUCKETS_PER_PARTITION = 16 << 20, 4
#: Rows without a doc_id count as the last ones.
LAST = np.iinfo(np.int64).max


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:len(low) - step], low[step:])
        done += step
    return low


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, Spans]:
    """The bytes with one space after each word, and the words in them."""
    words = word_spans(data, offsets)
    length = words.ends - words.starts
    keep = NOT_SPACE[data]
    out = np.full(int(length.sum()) + len(words), 0x20, dtype=np.uint8)
    starts = np.cumsum(length + 1) - length - 1
    taken = np.flatnonzero(keep)
    out[np.arange(len(taken)) + np.repeat(np.arange(len(words)), length)] = data[taken]
    return out.tobytes(), Spans(starts, starts + length, words.first)


def _runs(breaks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``n`` items, given where an item does not follow the one before."""
    first = np.flatnonzero(np.concatenate([[True], breaks])) if n else np.zeros(0, np.int64)
    return first, np.append(first[1:], n) if n else first


def super_strings(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[bytes, Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same minimiser: the spaced text, its words, each
    run's first word and last word (exclusive), and the minimiser."""
    seed = min(SEED_WORDS, window)
    text, words = single_spaced(data, offsets)
    hashes = hash_bytes(np.frombuffer(text, np.uint8), words.starts, words.ends)
    least = sliding_minimum(hash_windows(hashes, seed), window - seed + 1)
    at = np.flatnonzero(words.windows_fit(window))
    least, rows = least[at], words.rows()[at]
    a, b = _runs((np.diff(at) != 1) | (np.diff(least) != 0) | (np.diff(rows) != 0), len(at))
    return text, words, at[a] if len(a) else a, at[b - 1] + window if len(a) else a, least[a] if len(a) else least


def _packed(strings: dict[int, dict[bytes, int]], owners: list[np.ndarray]) -> pa.RecordBatch:
    press = zstandard.ZstdCompressor(level=1).compress
    rows = np.concatenate(owners, axis=1)
    rows = rows[:, np.argsort(rows[4], kind="stable")]
    cuts = np.flatnonzero(np.diff(rows[4])) + 1
    parts = [(int(own[4, 0]), press(b"\n".join(strings[int(own[4, 0])])), press(own[:4].tobytes()))
             for own in np.split(rows, cuts, axis=1)]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), (pa.int32(), pa.binary(), pa.binary()))],
                                      names=["bucket", "strings", "owners"])


def pack(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """(bucket, strings, owners): the strings of a bucket from one piece of the
    corpus, each distinct one once, and the documents and positions they are from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings, owners, held = defaultdict(dict), [], 0
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            text, words, first, last, least = super_strings(data, offsets, window)
            if not len(first):
                continue
            bucket = (mix(least) % np.uint64(buckets)).astype(np.int64)
            spans = zip(bucket.tolist(), words.starts[first].tolist(), words.ends[last - 1].tolist())
            number = [(known := strings[k]).setdefault(text[a:b], len(known)) for k, a, b in spans]
            row = np.searchsorted(words.first, first, side="right") - 1
            ids = part.column("doc_id").fill_null(int(LAST)).to_numpy()
            versions = part.column("text_hash").to_numpy()
            owners.append(np.stack([ids[row], versions[row], first - words.first[row], number, bucket]).astype(np.int64))
            held += len(data)
            if held >= PACK_BYTES:
                yield _packed(strings, owners)
                strings, owners, held = defaultdict(dict), [], 0
        if owners:
            yield _packed(strings, owners)

    return docs.mapInArrow(run, "bucket int, strings binary, owners binary")


def equal_windows(text: bytes, words: Spans, at: np.ndarray, window: int) -> np.ndarray:
    """A number for each window (given by its first word) that equal windows, and
    only they, share. Windows are sorted by hash; then runs of them are compared
    with the bytes of the first of their kind. Should different windows ever
    share a hash, all are hashed anew with other values."""
    data, seed = np.frombuffer(text, np.uint8), 2
    while True:
        hashes = hash_windows(hash_bytes(data, words.starts, words.ends, byte_values(seed)), window)[at]
        _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
        here, there = at, at[one[kind]]
        a, b = _runs((np.diff(here) != 1) | (np.diff(there) != 1), len(at))
        a, b = a[here[a] != there[a]], b[here[a] != there[a]]
        spans = (words.starts[here[a]], words.ends[here[b - 1] + window - 1], words.starts[there[a]], words.ends[there[b - 1] + window - 1])
        if all(text[p:q] == text[r:s] for p, q, r, s in zip(*(x.tolist() for x in spans))):
            return kind
        seed += 1


def covered_ranges(strings: list[bytes], owners: list[np.ndarray], window: int) -> tuple[np.ndarray, ...]:
    """Document, text version, first word and last word (exclusive) of every run
    of windows that also start in a document with a smaller id."""
    lines = [s.count(b"\n") + 1 for s in strings]
    base = np.cumsum([0, *lines])
    doc, version, start, string = np.concatenate([o + np.array([[0], [0], [0], [n]]) for o, n in zip(owners, base)], axis=1)
    text = b"\n".join(strings)
    data = np.frombuffer(text, np.uint8)
    offsets = np.concatenate([[0], np.flatnonzero(data == 10) + 1, [len(data)]])
    words = word_spans(data, offsets)
    at = np.flatnonzero(words.windows_fit(window))
    line = words.rows()[at]
    kind = equal_windows(text, words, at, window)

    least = np.full(base[-1], LAST)
    np.minimum.at(least, string, doc)
    first_doc = np.full(kind.max() + 1, LAST)
    np.minimum.at(first_doc, kind, least[line])
    earliest = first_doc[kind]
    begins = np.searchsorted(line, np.arange(base[-1] + 1))
    found = []
    late = np.flatnonzero(np.minimum.reduceat(earliest, begins[:-1])[string] < doc)
    for part in np.array_split(late, len(late) // 100_000 + 1):
        n = (begins[1:] - begins[:-1])[string[part]]
        own = np.repeat(part, n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        hit = earliest[begins[string[own]] + offset] < doc[own]
        own, offset = own[hit], offset[hit]
        a, b = _runs((np.diff(own) != 0) | (np.diff(offset) != 1), len(own))
        if len(a):
            found.append((doc[own[a]], version[own[a]], start[own[a]] + offset[a], start[own[a]] + offset[b - 1] + window))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_hash, ranges): the words of each document that lie in
    windows which a document with a smaller doc_id holds as well."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION

    def count(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        strings = [unpack(x) for x in group.column("strings").to_pylist()]
        owners = [np.frombuffer(unpack(x), np.int64).reshape(4, -1) for x in group.column("owners").to_pylist()]
        return pa.table(dict(zip(("doc_id", "text_hash", "start", "end"), map(pa.array, covered_ranges(strings, owners, window)))))

    found = pack(docs, window, buckets).groupBy("bucket").applyInArrow(
        count, "doc_id long, text_hash long, start long, end long")
    doc_id = F.when(F.col("doc_id") != int(LAST), F.col("doc_id"))
    return found.groupBy(doc_id.alias("doc_id"), "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``.

    Every word inside a window of ``window`` words whose sequence also starts in a
    document with a smaller doc_id is removed; the first document keeps its
    passage. Windows are judged on the texts as given. ``text`` is the remaining
    words joined by single spaces. Words end at ASCII white space; null texts have
    none. Repeats within one document stay. Rows that repeat a doc_id are told
    apart by their text; a row without a doc_id comes after all others. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    ranges = repeated_ranges(texts, window).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    joined = texts.join(ranges, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            totals, removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                words = (text or "").encode().split()
                totals.append(len(words))
                if spans:
                    gone = np.zeros(len(words), dtype=bool)
                    for s in spans:
                        gone[s["start"]:s["end"]] = True
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return joined.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
