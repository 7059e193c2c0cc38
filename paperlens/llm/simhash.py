"""SimHash fingerprints and the groups of documents that lie a few bits apart.

Fingerprints are found by a self-join of binary tries. Two fingerprints that
differ in at most ``k`` bits agree on at least two of ``k + 2`` blocks of bits,
so every pair of blocks gives one trie whose upper levels, the two blocks, are
walked without an error and serve as Spark's partitioning key. Below them, pairs
of trie nodes are traversed together; a pair is dropped as soon as its
differing bits exceed the budget. Each bucket returns a spanning set of links
(one per fingerprint at most), never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.llm.components import connected_components, local_components
from paperlens.llm.text_arrays import slices
from paperlens.session import materialize, ship_package

BITS = 64
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of ``counts`` hashes: a bit is set if over
    half of the run's hashes set it. An empty run gives zero.

    Eight bits are summed at once in the bytes of 64-bit lanes, over pieces of
    at most 255 hashes so that no byte overflows.
    """
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    pieces = -(-counts // 255)
    first = np.cumsum(pieces) - pieces
    begins = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    found = np.zeros(len(counts), dtype=np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, begins)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for lane in range(8):
            found |= (2 * sums[:, lane] > counts).astype(np.uint64) << np.uint64(8 * lane + bit)
    out[full] = found
    return out


def shingle_hashes(text: bytes, size: int) -> bytes:
    """XXH64 (seed 42) of every run of ``size`` words of a lower-cased text, as
    big-endian bytes; a shorter text is one run."""
    words = text.split()
    if len(words) > size:
        runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    else:
        runs = [b" ".join(words)] if words else []
    return b"".join(map(xxhash.xxh64_digest, runs, repeat(42)))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row: words end at ASCII white space, A-Z
    are lower-cased. Texts without words, null included, get fingerprint 0.
    Repeated rows stay repeated; other columns are ignored."""

    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            # bytes.lower and bytes.split know ASCII only, as wanted here.
            found = [shingle_hashes((t or "").encode().lower(), shingle_words) for t in part.column("text").to_pylist()]
            counts = np.array([len(x) // 8 for x in found])
            hashes = np.frombuffer(b"".join(found), ">u8").astype(np.uint64)
            bits = majority_bits(hashes, counts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def trie_masks(max_bits: int) -> list[int]:
    """Masks of the bits that the upper levels of each trie hold: every pair of
    ``max_bits + 2`` blocks. One pair at least is free of errors for any two
    fingerprints within ``max_bits`` bits."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _gather_bits(values: np.ndarray, positions: list[int]) -> np.ndarray:
    out = np.zeros(len(values), dtype=np.uint64)
    for p in positions:
        out = (out << np.uint64(1)) | ((values >> np.uint64(p)) & np.uint64(1))
    return out


def join_tries(keys: np.ndarray, width: int, roots: np.ndarray, max_bits: int,
               frontier: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Links between the leaves of tries: every two leaves below one root that
    differ in at most ``max_bits`` of ``width`` bits are linked, directly or
    through other links returned.

    ``keys`` are the leaves' bits, sorted below each root; ``roots`` holds the
    first leaf of each root and the total. A node is a range of leaves. Pairs of
    nodes go down together, one level at a time, with the bits that differ so
    far; ``frontier`` bounds the pairs in memory at once.
    """
    lo, hi = roots[:-1], roots[1:]
    many = hi - lo > 1
    zeros = np.zeros(many.sum(), dtype=np.int64)
    stack = [(width, lo[many], hi[many], lo[many], hi[many], zeros)]
    left, right = [], []
    while stack:
        level, alo, ahi, blo, bhi, diff = stack.pop()
        if len(alo) > frontier:
            for i in range(0, len(alo), frontier // 2):
                stack.append((level, *(x[i:i + frontier // 2] for x in (alo, ahi, blo, bhi, diff))))
            continue
        single = (ahi - alo == 1) & (bhi - blo == 1)
        a, b = alo[single], blo[single]
        differ = np.bitwise_count((keys[a] ^ keys[b]) & np.uint64((1 << level) - 1))
        close = diff[single] + differ <= max_bits
        left.append(a[close])
        right.append(b[close])
        alo, ahi, blo, bhi, diff = (x[~single] for x in (alo, ahi, blo, bhi, diff))
        # Pairs that can no longer exceed the budget are linked whole: all
        # leaves of both nodes to the first one.
        near = diff + level <= max_bits
        for a, b, c, d in zip(alo[near], ahi[near], blo[near], bhi[near]):
            leaves = np.unique(np.concatenate([np.arange(a, b), np.arange(c, d)]))
            left.append(np.repeat(leaves[:1], len(leaves) - 1))
            right.append(leaves[1:])
        alo, ahi, blo, bhi, diff = (x[~near] for x in (alo, ahi, blo, bhi, diff))
        if not len(alo):
            continue
        level -= 1
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
        same = alo == blo
        pairs = [(alo, amid, blo, bmid, diff), (amid, ahi, bmid, bhi, diff), (alo, amid, bmid, bhi, diff + 1),
                 tuple(x[~same] for x in (amid, ahi, blo, bmid, diff + 1))]
        new = [np.concatenate(x) for x in zip(*pairs)]
        keep = (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= max_bits)
        keep &= ~((new[0] == new[2]) & (new[1] - new[0] == 1))
        if keep.any():
            stack.append((level, *(x[keep] for x in new)))
    return np.concatenate(left or [np.zeros(0, np.int64)]), np.concatenate(right or [np.zeros(0, np.int64)])


def near_links(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b), a < b, that connect every two of the distinct fingerprints
    in ``points`` (node long, fingerprint long) within ``max_bits`` bits."""
    ship_package(points.sparkSession)
    masks = trie_masks(max_bits)
    below = [[p for p in reversed(range(BITS)) if not mask >> p & 1] for mask in masks]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def links(trie: np.ndarray, key: np.ndarray, node: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        for t in np.unique(trie):
            own = np.flatnonzero(trie == t)
            leaves = _gather_bits(bits[own], below[t])
            order = np.lexsort((leaves, key[own]))
            own, leaves = own[order], leaves[order]
            roots = np.concatenate([[0], np.flatnonzero(np.diff(key[own])) + 1, [len(own)]])
            x, y = join_tries(leaves, len(below[t]), roots, max_bits)
            a.append(own[x])
            b.append(own[y])
        a, b = np.concatenate(a), np.concatenate(b)
        least = local_components(node, a, b)
        moved = least < node
        return pa.RecordBatch.from_arrays([pa.array(least[moved]), pa.array(node[moved])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by trie and key; whole buckets are joined as soon as
        enough rows are there."""
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(x.shape[1] for x in held) < 200_000:
                continue
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(rows[0, :cut], rows[1, :cut], rows[2, :cut], rows[3, :cut].view(np.uint64))
            held = [rows[:, cut:]]
        if held and held[0].size:
            rows = np.concatenate(held, axis=1)
            yield links(rows[0], rows[1], rows[2], np.ascontiguousarray(rows[3]).view(np.uint64))

    keys = F.array(*(F.struct(F.lit(t).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for t, m in enumerate(signed)))
    rows = points.select("node", "fingerprint", F.explode(keys).alias("k"))
    rows = rows.select("k.trie", "k.key", "node", "fingerprint").repartition("trie", "key")
    return rows.sortWithinPartitions("trie", "key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that can be reached over links.
    Texts without words share fingerprint 0 and are linked like any other. A
    row without a doc_id joins the group of its fingerprint but carries no link.
    Repeated rows are returned each; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    points = materialize(points, "simhash-points")
    groups = connected_components(near_links(points.filter("node is not null"), max_bits))
    named = (points.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
