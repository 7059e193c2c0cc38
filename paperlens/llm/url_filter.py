"""URL filtering against a large rule list.

The keys of the list (hosts, hosts with the beginning of a path, and telling
words of host names) are kept as a sorted array of 64-bit digests in a file that
every executor maps into memory, so its Python workers share one copy. Each URL
asks for its own suffixes of the host and prefixes of the path by binary search;
a digest that is found is confirmed by the string stored beside it.
"""

from __future__ import annotations

import mmap
import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.session import ship_package, work_dir

#: Words in host names that mark sites of no use for training text.
UNWANTED_WORDS = ["adult", "ads", "bet", "bets", "betting", "casino", "dating", "escort", "gambling", "jackpot", "loan", "loans",
                  "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx"]

_HEADER = struct.Struct("<QQ")


def _digests(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), dtype=np.uint64)


def build_list(rules: Iterable[tuple[str, str, str]], words: Iterable[str]) -> bytes:
    """The file: number of keys and longest path, sorted digests, offsets, and
    strings of the form ``kind verdict key``."""
    entries = {f"r{host}{path}": (verdict, len(path)) for host, path, verdict in rules}
    entries |= {f"w{word}": ("block", 0) for word in words}
    keys = [k.encode() for k in entries]
    digests = _digests(keys)
    order = np.argsort(digests, kind="stable")
    stored = [list(entries.values())[i][0][:1].encode() + keys[i] for i in order]
    offsets = np.cumsum([0, *map(len, stored)], dtype=np.uint64)
    longest = max((n for _, n in entries.values()), default=0)
    return _HEADER.pack(len(keys), longest) + digests[order].tobytes() + offsets.tobytes() + b"".join(stored)


class DigestList:
    """A mapped file written by :func:`build_list`."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        n, self.longest_path = _HEADER.unpack_from(self.data)
        self.digests = np.frombuffer(self.data, np.uint64, n, _HEADER.size)
        self.offsets = np.frombuffer(self.data, np.uint64, n + 1, _HEADER.size + 8 * n).astype(np.int64)
        self.strings = _HEADER.size + 8 * (2 * n + 1)

    def find(self, keys: list[bytes]) -> dict[int, str]:
        """Verdict by position in ``keys`` of those that the list holds."""
        wanted, found = _digests(keys), {}
        at = np.searchsorted(self.digests, wanted)
        stop = np.searchsorted(self.digests, wanted, side="right")
        for i in np.flatnonzero(at < stop).tolist():
            for k in range(at[i], stop[i]):  # more than one only if digests collide
                stored = self.data[self.strings + self.offsets[k]:self.strings + self.offsets[k + 1]]
                if stored[1:] == keys[i]:
                    found[i] = "allow" if stored[:1] == b"a" else "block"
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, sep, rest = (url or "").partition("://")
    if not sep:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def judge(urls: pd.Series, known: DigestList) -> pd.DataFrame:
    """host, path, rule and verdict of each URL."""
    split = [split_url(u) for u in urls]
    distinct: dict[bytes, int] = {}
    asked: list[list[tuple[int, str]]] = []
    for host, path in split:
        labels = host.split(".")
        suffixes = [".".join(labels[i:]) for i in range(len(labels))]
        # Longest first: by host, then by path.
        keys = [f"r{s}{path[:n]}" for s in suffixes for n in range(min(len(path), known.longest_path), -1, -1)] if host else []
        keys += [f"w{w}" for w in re.split(r"[.\-_]", host) if w]
        asked.append([(distinct.setdefault(k.encode(), len(distinct)), k) for k in keys])
    found = known.find(list(distinct))
    out = []
    for (host, path), keys in zip(split, asked):
        hits = [(k, found[i]) for i, k in keys if i in found]
        rule = max((h for h in hits if h[0][0] == "r"), key=lambda h: len(h[0]), default=None)
        verdict = rule[1] if rule else "block" if hits else "allow"
        out.append((host, path, rule and rule[0][1:], verdict))
    return pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])


def _distribute(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared folder and let Spark bring it to every
    executor, also to those that start later; returns its name there."""
    name = f"url-list-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'url-filter')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for i in range(0, len(content), 1 << 24):
        out.write(content[i:i + (1 << 24)])
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


_OPEN: dict[str, DigestList] = {}


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], words: Iterable[str] = tuple(UNWANTED_WORDS)) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` are (host, path, verdict) with verdict allow or block. A rule fits
    its host and all subdomains if the URL's path starts with the rule's path; the
    longest rule wins. Where none fits, a host whose name holds one of ``words``
    between dots or hyphens is blocked and all others are allowed. URLs that are
    null or no URLs have an empty host and path and are allowed.

    The list is configuration that the caller holds in memory; the URLs may be any
    number. Repeated rows are judged each; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    name = _distribute(pages.sparkSession, build_list(rules, words))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if name not in _OPEN:
            _OPEN[name] = DigestList(SparkFiles.get(name))
        for batch in batches:
            found = judge(batch["url"], _OPEN[name])
            found.insert(0, "page_id", batch["page_id"].to_numpy())
            yield found

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url")).mapInPandas(
        run, "page_id long, host string, path string, rule string, verdict string")
