"""URL rules judged by a cascade of Bloom filters, without joins.

A rule names a host and a path start, such as ``example.org/fr/``. The first
filter of a cascade encodes the listed rules; the next one the keys of the
corpus that the first lets through by mistake; the next the listed keys that
this one catches, and so on until no mistake is left. As the second filter is
built from every key that occurs in the corpus, the answer is exact for all its
URLs, while the filters stay as small as the rule list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    before_query = min((i for i in (rest.find("?"), rest.find("#")) if i >= 0), default=len(rest))
    slash = rest.find("/", 0, before_query)
    slash = before_query if slash < 0 else slash
    return rest[:slash].translate(LOWER), rest[slash:before_query]


class Bloom:
    """A Bloom filter of fixed size for a given set of keys and rate of false positives."""

    def __init__(self, keys: Iterable[str], rate: float, seed: int):
        keys = list(keys)
        self.seed = seed
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = max(64, math.ceil(len(keys) * -math.log(rate) / math.log(2) ** 2))
        self.bits = np.zeros((self.size + 7) // 8, np.uint8)
        for key in keys:
            for at in self._places(key):
                self.bits[at >> 3] |= 1 << (at & 7)

    def _places(self, key: str) -> list[int]:
        both = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), self.seed)
        a, b = both >> 64, both & (1 << 64) - 1 | 1
        return [(a + i * b) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[at >> 3] >> (at & 7) & 1 for at in self._places(key))


class Cascade:
    """Exact membership in ``listed`` for every key of a known universe."""

    def __init__(self, listed: set[str], first: Bloom, mistaken: set[str]):
        self.levels = [first]
        inside, outside = listed, mistaken
        while outside:
            self.levels.append(Bloom(outside, 0.5, len(self.levels)))
            inside, outside = outside, {k for k in inside if k in self.levels[-1]}

    def __contains__(self, key: str) -> bool:
        depth = next((i for i, level in enumerate(self.levels) if key not in level), len(self.levels))
        return depth % 2 == 1


class KeyShape:
    """The keys under which rules could list a URL: its host's ends and its path's starts of the lengths in use."""

    def __init__(self, rules: Iterable[str]):
        parts = [r.partition("/") for r in rules]
        self.hosts = sorted({len(h) for h, _, _ in parts}, reverse=True)
        self.paths = sorted({1 + len(p) for _, _, p in parts}, reverse=True)

    def keys(self, host: str, path: str) -> list[str]:
        """From the longest to the shortest; of equal lengths the longer host first."""
        ends = [host[-n:] for n in self.hosts if n and (n == len(host) or n < len(host) and host[-n - 1] == ".")]
        starts = [path[:n] for n in self.paths if n <= len(path)]
        return sorted((e + s for e in ends for s in starts), key=len, reverse=True)


def build_cascade(pages: DataFrame, listed: set[str], shape: KeyShape) -> Cascade:
    """A cascade for ``listed`` that is exact over the keys of all URLs of ``pages``.

    The first filter is sized so that about as many other keys pass it as there
    are listed ones; those, and no other keys, are gathered.
    """
    keys = max(1, pages.count()) * len(shape.hosts) * len(shape.paths)
    first = Bloom(listed, min(0.5, max(1, len(listed)) / keys), 0)

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k for url in batch.column(0).to_pylist() for k in shape.keys(*split_url(url))
                     if k in first and k not in listed}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["key"])

    passed = pages.select("url").mapInArrow(mistaken, "key string").distinct()
    return Cascade(listed, first, {r.key for r in passed.collect()})


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = ALLOW) -> DataFrame:
    """The rule that decides each URL: ``page_id, host, path, rule, verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest wins. URLs that no rule fits, null ones included, get
    ``default``. One row per input row.
    """
    shape = KeyShape(rules)
    cascades = [(v, build_cascade(pages, {r for r, w in rules.items() if w == v}, shape))
                for v in sorted(set(rules.values()))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rows.append((host, path, *next(
                    ((k, v) for k in shape.keys(host, path) for v, cascade in cascades if k in cascade), (None, default))))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page of a corpus folder."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
