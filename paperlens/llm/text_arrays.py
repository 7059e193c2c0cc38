"""Words and lines of Arrow text columns as NumPy arrays.

The operators that run inside Arrow tasks look at a text column as one UTF-8
byte buffer: word and line boundaries, counts and hashes of a whole slice of
rows are computed together, without a Python object per word.

Hashes are polynomial hashes taken from prefix sums, so the hash of any span costs
two look-ups. They are taken modulo two primes: modulo a power of two, some regular
strings (such as Thue-Morse words) would collide whatever the base. They identify
spans within one job run and are never stored; where a result must be exact beyond
62 bits, the operator compares the bytes or the word hashes of the whole span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLOCK_ITEMS = 1 << 17

_U = np.uint64
#: Two primes below 2**31, so that products fit into 64 bits, each with a base for
#: bytes and one for words.
_FIELDS = ((2147483647, 1640531527, 1181783497), (2147483629, 1779033703, 1013904242))


def byte_class(is_member: Callable[[int], bool]) -> np.ndarray:
    """A table of 256 booleans: which UTF-8 byte values belong to a class."""
    return np.array([is_member(b) for b in range(256)], dtype=bool)


#: Bytes of words that end at ASCII white space (space, tab to carriage return).
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes that begin a code point.
CODE_POINT = byte_class(lambda b: b & 0xC0 != 0x80)


def byte_values(seed: int) -> np.ndarray:
    """A random odd 64-bit value for each byte."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


#: The values for hashing; in ``FOLDED_VALUES``, A-Z have those of a-z.
BYTE_VALUES = byte_values(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def _modulo(x: np.ndarray, prime: int) -> np.ndarray:
    """``x % prime``; NumPy divides by a constant much faster than it takes remainders."""
    return x - x // _U(prime) * _U(prime)


class _Powers:
    """Powers of a base and of its inverse modulo a prime, grown as needed."""

    def __init__(self, prime: int, base: int):
        self.prime, self.base, self.inverse = prime, base, pow(base, -1, prime)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        while len(self.up) <= n:
            size = len(self.up)
            self.up = np.append(self.up, _modulo(self.up * _U(pow(self.base, size, self.prime)), self.prime))
            self.down = np.append(self.down, _modulo(self.down * _U(pow(self.inverse, size, self.prime)), self.prime))


_BYTE_POWERS, _WORD_POWERS = ([_Powers(field[0], field[i]) for field in _FIELDS] for i in (1, 2))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> _U(32))
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(29)
    h *= _U(0x94D049BB133111EB)
    return h ^ (h >> _U(32))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fields: list[_Powers],
                values: np.ndarray | None = None) -> np.ndarray:
    """Hashes of spans given in order of their starts. Sums are taken block by
    block, so that working memory does not grow with the data."""
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = np.flatnonzero(np.diff(starts // BLOCK_ITEMS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(starts)] if len(starts) else []):
        low, first, last = starts[a], starts[a:b] - starts[a], ends[a:b] - starts[a]
        part = data[low:low + last.max()]
        found = (last - first).astype(np.uint64) << _U(62)
        for powers in fields:
            powers.grow(len(part))
            small = _modulo(part, powers.prime) if values is None else _modulo(values, powers.prime)[part]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_modulo(small * powers.up[:len(part)], powers.prime), out=sums[1:])
            own = _modulo(_modulo(sums[last] - sums[first], powers.prime) * powers.down[first], powers.prime)
            found = found ^ own if powers is fields[0] else found ^ (own << _U(31))
        out[a:b] = mix(found)
    return out


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return _hash_spans(data, starts, ends, _BYTE_POWERS, values)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - size + 1))
    return _hash_spans(words, starts, starts + size, _WORD_POWERS)


@dataclass
class Spans:
    """Half-open byte spans in row order; row ``r`` owns ``first[r]:first[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_row())

    def windows_fit(self, size: int) -> np.ndarray:
        """For each run of ``size`` spans, whether it stays within one row."""
        rows = self.rows()
        n = max(0, len(rows) - size + 1)
        return rows[:n] == rows[size - 1:size - 1 + n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null
    counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> Spans:
    """The maximal runs of member bytes within each row."""
    inside = members[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    edges = offsets[:-1][full], offsets[1:][full] - 1
    begins[edges[0]] = inside[edges[0]]
    stops[edges[1]] = inside[edges[1]]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """The lines of each row, split at line feeds; a row has one at least."""
    breaks = np.flatnonzero(data == 10)
    rows = np.searchsorted(offsets, breaks, side="right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    owner = np.concatenate([np.arange(len(offsets) - 1), rows])
    order = np.lexsort((starts, owner))
    end_owner = np.concatenate([rows, np.arange(len(offsets) - 1)])
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))]).astype(np.int64)
    return Spans(starts[order], ends[np.lexsort((ends, end_owner))], first)


def sum_rows(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` over each row's part of them."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that a slice holds about ``limit`` bytes of
    text or a single row: working memory follows the longest text, not the
    number of rows that Spark puts into a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def run_strings(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The maximal runs of bytes marked ``inside``, as strings, and the first run of
    each row. Marked bytes must form whole characters."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    kept = data[inside]
    ends = np.append((np.cumsum(inside, dtype=np.int64) - 1)[starts], len(kept))
    strings = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(kept))
    return strings, np.searchsorted(starts, offsets)
