"""URL rules looked up in Bloom filter cascades instead of joins.

A rule is a host and the beginning of a path; it fits the host, all its subdomains, and
every path that begins so. A url's keys are all rules that could fit it, so judging a
url means finding its longest key that is listed.

A Bloom filter answers that with false positives. As the keys of the whole corpus are
known, a second filter holds the first one's false positives, a third the listed keys
that the second takes for such, and so on until none is left. The cascade is exact for
every key of the corpus. Its first filter is sized so that false positives are about as
many as listed keys, so the whole cascade grows with the list and only by the logarithm
of the corpus.

Edge cases: a url that is null or lacks ``://`` has an empty host and path, and no rule
fits it. Repeated rules count once; if a rule is listed to allow and to block, it blocks.
An empty list gives every url the default verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import free_name, write_once
from paysift.llm.words import mix

DEFAULT_VERDICT = "allow"
_LATER_RATE = 0.5


@dataclass
class Bloom:
    """A filter; ``level`` makes its places differ from those of other levels of the same size."""

    bits: np.ndarray
    hashes: int
    level: int

    def places(self, one: np.ndarray, other: np.ndarray) -> Iterator[np.ndarray]:
        one = mix(one + np.uint64(self.level))
        for k in range(self.hashes):
            yield (one + np.uint64(k) * other) % np.uint64(len(self.bits) * 8)

    def holds(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        found = np.ones(len(one), bool)
        for at in self.places(one, other):
            found &= (self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


@dataclass
class Cascade:
    """Filters that hold, in turn, listed keys and others."""

    levels: list[Bloom]

    def holds(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        listed, left = np.zeros(len(one), bool), np.arange(len(one))
        for depth, level in enumerate(self.levels):
            left = left[level.holds(one[left], other[left])]
            listed[left] = depth % 2 == 0
        return listed


def host_of(url: str) -> Column:
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keys(host: str, path: str, lengths: list[int]) -> Column:
    """All rules that could fit, longest first: each suffix of the host with each beginning of the path."""
    labels = F.split(F.col(host), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.char_length(F.col(path)))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda n: F.concat(s, F.substr(path, F.lit(1), n)))))
    order = F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("size"), k.alias("key")))
    return F.when(F.col(host) != "", F.transform(F.array_sort(order), lambda x: x.key)).otherwise(F.array().cast("array<string>"))


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("one"), F.xxhash64("key", F.lit("other")).alias("other"))


def _hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table[c].to_numpy().view(np.uint64) for c in ("one", "other"))


def build_bloom(keys: DataFrame, n: int, rate: float, level: int) -> Bloom:
    """A filter for ``n`` keys: tasks find the bits to set, and only set bytes are gathered."""
    hashes = max(1, round(-math.log2(rate)))
    size = max(64, math.ceil(n * hashes / math.log(2) / 8))
    layout = Bloom(np.zeros(size, np.uint8), hashes, level)

    def mark(batches):
        bits = np.zeros(size, np.uint8)
        for batch in batches:
            for at in layout.places(*_hashes(batch)):
                np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].astype(np.int64))], names=["at", "bits"])

    found = keys.select("one", "other").mapInArrow(mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    layout.bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return layout


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters that tell ``listed`` keys from all others of ``universe`` (both distinct, hashed)."""
    others = universe.join(listed.select("key"), "key", "left_anti")
    sides, counts, levels = [listed, write_once(others, "other-keys")], [listed.count(), 0], []
    counts[1] = sides[1].count()
    rate = min(0.5, max(counts[0], 1) * math.sqrt(0.5) / max(counts[1], 1))
    while counts[len(levels) % 2]:
        side = len(levels) % 2
        levels.append(build_bloom(sides[side], counts[side], rate if not levels else _LATER_RATE, len(levels)))
        level = listed.sparkSession.sparkContext.broadcast(levels[-1])

        def taken(batches, level=level):
            for batch in batches:
                yield batch.filter(pa.array(level.value.holds(*_hashes(batch))))

        mistaken = sides[1 - side].mapInArrow(taken, sides[1 - side].schema)
        sides[1 - side] = write_once(mistaken, "mistaken-keys")
        left = sides[1 - side].count()
        if len(levels) > 200:
            raise ValueError("two different keys have the same hashes")
        counts[1 - side] = left
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the one that decides, else null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Existing columns
    with the names of the added ones are replaced.
    """
    rules = write_once(rules.select(F.concat("host", "path").alias("key"), F.char_length("path").alias("length"), "verdict").where("key IS NOT NULL"), "url-rules")
    lengths = [r.length for r in rules.select("length").distinct().orderBy("length").collect()]
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    keys = free_name(pages, "keys")
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    parts = parts.select(*kept, "host", "path", _keys("host", "path", lengths).alias(keys))
    universe = write_once(_hashed(parts.select(F.explode(keys).alias("key")).distinct()), "url-keys")
    blocked = rules.where("verdict = 'block'").select("key").distinct()
    allowed = rules.where("verdict = 'allow'").select("key").distinct().join(blocked, "key", "left_anti")
    cascades = [build_cascade(write_once(universe.join(side, "key", "left_semi"), "listed-keys"), universe) for side in (blocked, allowed)]
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("array<int>")
    def look_up(one: pa.Array, other: pa.Array) -> pa.Array:
        """1 for each blocked key, 2 for each allowed one, else 0."""
        hashes = [x.flatten().to_numpy().view(np.uint64) for x in (one, other)]
        block, allow = (cascade.holds(*hashes) for cascade in shared.value)
        sizes = np.append(0, np.cumsum(one.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(sizes.astype(np.int32), np.where(block, 1, np.where(allow, 2, 0)).astype(np.int32))

    found = look_up(F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(k, F.lit("other"))))
    name = free_name(parts, "found")
    hits = F.filter(F.arrays_zip(F.col(keys).alias("key"), F.col(name).alias("found")), lambda x: x.found > 0)
    judged = parts.withColumn(name, found).withColumn(name, F.get(hits, F.lit(0)))
    verdict = F.when(F.col(name)["found"] == 1, "block").when(F.col(name)["found"] == 2, "allow").otherwise(default)
    return judged.select(*kept, "host", "path", F.col(name)["key"].alias("rule"), verdict.alias("verdict"))
