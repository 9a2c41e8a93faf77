"""Near-duplicate documents: sets of word shingles with a high Jaccard similarity.

1. Every text's shingle set is reduced to a SetSketch: per register, the least of the
   shingles' exponential hash values, stored as the exponent of a power of ``BASE``.
   Equal registers are about as likely as the sets are similar, so texts that agree on
   a whole band of registers are candidates.
2. Each band's candidates are compared with one of them, the centre: first by the
   similarity that is most likely given the registers, then on the full sets.
3. Where a band still holds several groups, its members are compared on the full sets:
   all with each other if the band is small. Members of larger bands, such as pages
   built on one template, first have to share one of their rarest shingles. Similar
   sets always do, and sets that only share frequent shingles never meet.

Texts with equal sets are one node throughout, so exact copies cost a row each and no
comparison. A pair at the threshold shares no band with a probability of
(1 - 0.75**4)**32, or 5 in a million; groups have many pairs.

Edge cases: texts without words (or null) have an empty set and link with nothing; a
text shorter than a shingle is one shingle. Rows without an id link with nothing
either, and stay. Rows that share an id are one document. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.components import connected_components
from paysift.llm.tables import free_name, write_once
from paysift.llm.words import hash_windows, hash_words, mix, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
BANDS = 32
BAND_REGISTERS = 4
BASE = 1.001
RATE = 20.0
MAX_EXPONENT = 65_535
# Up to this size, the members of a band are all compared with each other in one task.
BAND_MEMBERS = 512
BAND_SHINGLES = 4_000_000
SIZE_STEP = 1.1
# Pairs that look less alike than this are not compared on their sets. It lies five
# standard deviations of the estimate below the least similarity of a link.
MIN_ESTIMATE = MIN_SIMILARITY - 5 * (MIN_SIMILARITY * (1 - MIN_SIMILARITY) / (BANDS * BAND_REGISTERS)) ** 0.5

_FACTORS = np.random.default_rng(11).integers(0, 1 << 64, BANDS * BAND_REGISTERS, np.uint64) | np.uint64(1)
_BAND_FACTORS = np.random.default_rng(12).integers(0, 1 << 64, BAND_REGISTERS, np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and each text's bounds."""
    words, bounds = hash_words(texts)
    runs, run_bounds = hash_windows(words, bounds, SHINGLE_WORDS)
    sizes, n_runs = np.diff(bounds), np.diff(run_bounds)
    sets = [np.unique(runs[a:b]) for a, b in zip(run_bounds[:-1], run_bounds[1:])]
    for i in np.flatnonzero((sizes > 0) & (n_runs == 0)):
        short, _ = hash_windows(words[bounds[i] : bounds[i + 1]], np.array([0, sizes[i]]), int(sizes[i]))
        sets[i] = short + np.uint64(sizes[i])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(s) for s in sets]))


def sketch(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each non-empty set."""
    at = bounds[:-1][np.diff(bounds) > 0]
    least = np.empty((len(at), len(_FACTORS)), np.uint64)
    for i, factor in enumerate(_FACTORS if len(at) else []):
        least[:, i] = np.minimum.reduceat(shingles * factor, at)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, MAX_EXPONENT).astype(np.uint16)


def estimate_similarity(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of each pair are most likely."""
    above, below = (one > other).sum(axis=1), (one < other).sum(axis=1)
    equal = one.shape[1] - above - below
    u = (n_one / (n_one + n_other))[:, None]
    tried = np.linspace(0, 1, 65)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(u - (1 - u) * tried), chance((1 - u) - u * tried)
    parts = ((above, more), (below, less), (equal, 1 - more - less))
    likelihood = sum(k[:, None] * np.log(np.maximum(p, 1e-12)) for k, p in parts)
    return tried[np.arange(len(one)), likelihood.argmax(axis=1)]


def describe_sets(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Per document: ``n_shingles``, ``set_id`` (equal for equal sets) and its band keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            shingles, bounds = shingle_sets(batch[text])
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes > 0)
            registers = sketch(shingles, bounds).reshape(len(full), BANDS, BAND_REGISTERS)
            bands = mix((registers.astype(np.uint64) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(_FACTORS[0]))
            ids = np.zeros(len(sizes), np.uint64)
            if len(full):
                ids[full] = mix(np.add.reduceat(mix(shingles), bounds[:-1][full]))
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum((sizes > 0) * BANDS)).astype(np.int32), bands.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes), pa.array(ids.view(np.int64), mask=sizes == 0), lists],
                names=["id", "n_shingles", "set_id", "bands"],
            )

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias(text if text != "id" else "text"))
    text = rows.columns[1]
    return rows.mapInArrow(describe, f"id {kind}, n_shingles long, set_id long, bands array<long>")


def _pack(shingles: np.ndarray) -> bytes:
    """Shingle hashes cut to 48 bits, six bytes each."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def fetch_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text: str) -> DataFrame:
    """``set_id``, packed ``shingles`` and ``registers`` of the sets in ``wanted`` (set_id, id)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, bounds = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["set_id"],
                    pa.array([_pack(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    pa.array([x.tobytes() for x in sketch(shingles, bounds)], pa.binary()),
                ],
                names=["set_id", "shingles", "registers"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    found = texts.join(wanted, "id").select("set_id", "text")
    return found.mapInArrow(extract, "set_id long, shingles binary, registers binary")


def _similar(common: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    percent = round(100 * MIN_SIMILARITY)
    return 100 * common >= percent * (n_one + n_other - common)


def confirm_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            one, other = ([_unpack(x) for x in batch[c].to_pylist()] for c in ("shingles", "other_shingles"))
            sketches = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(len(batch), -1) for c in ("registers", "other_registers"))
            n_one, n_other = np.array([len(x) for x in one]), np.array([len(x) for x in other])
            likely = estimate_similarity(*sketches, n_one, n_other) >= MIN_ESTIMATE
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) if ok else 0 for x, y, ok in zip(one, other, likely)])
            yield batch.select(["a", "b"]).filter(pa.array(likely & _similar(common, n_one, n_other)))

    first = sets.select(F.col("set_id").alias("a"), "shingles", "registers")
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other_shingles"), F.col("registers").alias("other_registers"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(confirm, "a long, b long")


def _link_band(members: pa.Table) -> pa.Table:
    """Compare all members of a band; link each to the first that it reaches."""
    ids = members["set_id"].to_numpy()
    _, at = np.unique(ids, return_index=True)
    ids, groups = ids[at], members["component"].to_numpy()[at]
    shingles = members["shingles"].take(pa.array(at)).to_pylist()
    sets = [_unpack(x) for x in shingles]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, again = np.repeat(np.arange(len(ids)), sizes), times > 1
    place = (np.cumsum(again) - 1)[column]
    common, n = np.zeros((len(ids), len(ids)), np.float32), int(again.sum())
    owner, place = owner[again[column]], place[again[column]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, n, 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        has = np.zeros((len(ids), 4096), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        common += has @ has.T
    linked = _similar(common, sizes[:, None], sizes[None, :]) | (groups[:, None] == groups[None, :])
    first, before = np.arange(len(ids)), None
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first[None, :], len(ids)).min(axis=1)
    joins = groups[first] != groups
    return pa.table({"a": ids[joins], "b": ids[first[joins]]})


def _spread_shingles(sets: DataFrame) -> DataFrame:
    """A row for each shingle of each set, with the set's ``component`` and size ``n``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            parts = [_unpack(x) for x in batch["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in parts])
            owner = pa.array(np.repeat(np.arange(len(parts)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"].take(owner), batch["component"].take(owner), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(parts).view(np.int64))],
                names=["set_id", "component", "n", "shingle"],
            )

    return sets.select("set_id", "component", "shingles").mapInArrow(spread, "set_id long, component long, n long, shingle long")


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / F.log(F.lit(SIZE_STEP))).cast("int")


def find_possible_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets from different components that may be similar.

    ``sets`` holds ``set_id``, ``component`` and packed ``shingles``. Each set's shingles
    are put in one common order, the rarest first. If two sets are similar, the first
    shingle that they share comes so early in both that enough others can follow. How
    early depends on both sizes, so sets meet by shingle and by classes of sizes.
    Members of the component that has most of a meeting's sets only meet the others.
    """
    percent = round(100 * MIN_SIMILARITY)
    held = write_once(_spread_shingles(sets), "set-shingles")
    repeated = write_once(held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1"), "repeated-shingles")
    own = Window.partitionBy("set_id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "shingle")) - 1
    placed = held.join(repeated, "shingle").withColumn("place", place)
    placed = placed.withColumn("least", F.expr(f"(n * {percent} + 99) div 100"))
    placed = placed.withColumn("most", F.expr(f"(n - place) * {100 + percent} div {percent} - n")).where("least <= most")
    classes = F.sequence(_size_class(F.col("least")), _size_class(F.col("most")))
    early = placed.select("shingle", _size_class(F.col("n")).alias("size"), F.explode(classes).alias("other_size"), "set_id", "component", "n", "least", "most")
    early = write_once(early, "early-shingles")

    meeting = [F.col("shingle"), F.least("size", "other_size").alias("low"), F.greatest("size", "other_size").alias("high")]
    shares = early.groupBy(*meeting, "component").agg(F.count("*").alias("sets"))
    main = shares.groupBy("shingle", "low", "high").agg(F.max_by("component", F.struct("sets", "component")).alias("main"), F.count("*").alias("components"))
    main = write_once(main.where("components > 1").drop("components"), "meetings")
    met = early.join(main, (early.shingle == main.shingle) & (F.least("size", "other_size") == main.low) & (F.greatest("size", "other_size") == main.high))
    met = write_once(met.select(early["*"], "main"), "met-shingles")
    one, other = met.where("component != main").alias("one"), met.alias("other")
    fits = F.expr(
        "one.shingle = other.shingle AND one.size = other.other_size AND one.other_size = other.size AND one.component != other.component"
        " AND one.n BETWEEN other.least AND other.most AND other.n BETWEEN one.least AND one.most"
    )
    return one.join(other, fits).select(F.least("one.set_id", "other.set_id").alias("a"), F.greatest("one.set_id", "other.set_id").alias("b")).distinct()


def link_sets(described: DataFrame, first: DataFrame, docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Components of similar sets: ``node`` (a set id) and ``component``.

    ``first`` names one document of each set.
    """
    members = described.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last")).where("centre < last")
    shared = write_once(shared.select("band", "centre"), "shared-bands")
    members = write_once(members.join(shared, "band").distinct(), "band-members")
    pairs = members.where("set_id != centre").select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct()
    wanted = first.join(members.select("set_id").distinct(), "set_id").select("set_id", F.col("first_id").alias("id"))
    sets = write_once(fetch_sets(docs, wanted, id_col, text), "shingle-sets")
    links = write_once(confirm_pairs(pairs, sets), "links")
    groups = connected_components(links)

    component = F.coalesce("component", "set_id").alias("component")
    grouped = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("band", "set_id", "n_shingles", component)
    grouped = write_once(grouped, "grouped-members")
    sizes = [F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"), F.min("component").alias("low"), F.max("component").alias("high")]
    small = (F.col("size") <= BAND_MEMBERS) & (F.col("shingles") <= BAND_SHINGLES)
    open_bands = grouped.groupBy("band").agg(*sizes).where("low < high AND size > 2").select("band", small.alias("small"))
    grouped = grouped.join(write_once(open_bands, "open-bands"), "band").select("band", "small", "set_id", "component")
    packed = sets.select("set_id", "shingles")
    more = grouped.where("small").join(packed, "set_id").groupBy("band").applyInArrow(_link_band, "a long, b long")
    large = write_once(grouped.where("NOT small").select("set_id", "component").distinct(), "large-band-members")
    if not large.isEmpty():
        possible = write_once(find_possible_pairs(large.join(packed, "set_id")), "possible-pairs")
        more = more.unionByName(confirm_pairs(possible, sets))
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to; ``kept`` marks that document.
    """
    described = write_once(describe_sets(docs, id_col, text), "shingle-counts")
    named = described.where("id IS NOT NULL AND set_id IS NOT NULL")
    first = write_once(named.groupBy("set_id").agg(F.min("id").alias("first_id")), "first-documents")
    components = link_sets(named, first, docs, id_col, text)
    first = first.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = write_once(first, "set-components")
    smallest = write_once(first.groupBy("component").agg(F.min("first_id").alias("component_id")), "smallest-ids")
    by_set = write_once(first.join(smallest, "component").select("set_id", "component_id"), "set-components")
    component = F.coalesce("component_id", "id")
    return described.join(by_set, "set_id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with its columns as they were."""
    gone = find_near_duplicates(docs, id_col, text).where(~F.col("kept")).select(F.col(id_col).alias(free_name(docs, "gone")))
    gone = write_once(gone.distinct(), "duplicates")
    key = gone.columns[0]
    left = docs.join(gone, F.col(id_col) == F.col(key), "left_anti")
    return left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
