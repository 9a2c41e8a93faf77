"""Finding benchmark passages in documents, as a prefix-filtered set join.

A benchmark text is cut into windows of ``WINDOW_WORDS`` words, and a document is
contaminated where it contains one. A window can only occur where all of its shingles
(runs of ``SHINGLE_WORDS`` words) occur, so it is enough to look for one of them: the
rarest in the whole corpus. Each place where a document has that shingle is checked for
room for the window around it, and then word by word.

The documents are never shuffled: their words stream past a table of shingles, which
is broadcast in blocks of about ``BLOCK_SHINGLES`` rows. So a larger benchmark takes more
passes over the documents, but no more memory.

Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z.

Edge cases: null and empty texts have no words, in no window and with nothing hit. A
benchmark text shorter than a window is one window. Repeated benchmark rows count once,
and items without an id are found but not listed. Documents that share an id, or have
none, are judged together. With an empty benchmark, every document is clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import write_once

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_SHINGLES = 1_000_000
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _GAPS), "")


def fold_case(words: Column) -> Column:
    """A-Z as a-z and nothing else; ``lower`` does just that where all characters are ASCII."""
    return F.when(F.octet_length(words) == F.char_length(words), F.lower(words)).otherwise(F.translate(words, _UPPER, _LOWER))


def _joined(words: str, at: Column, size: int) -> Column:
    """The ``size`` words from ``at`` on, null if there are fewer."""
    parts = [F.get(F.col(words), at + k) for k in range(size)]
    return fold_case(reduce(lambda a, b: F.concat(a, F.lit(" "), b), parts))


def benchmark_windows(benchmark: DataFrame, text: str, item: str) -> DataFrame:
    """Distinct (``item``, ``window``, ``length``): each window's words joined by blanks."""
    n = F.size("words")
    items = benchmark.select(F.col(item).cast("string").alias("item"), split_words(text).alias("words")).where(n > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n - WINDOW_WORDS + 1, F.lit(1)))).alias("start")
    windows = items.select("item", "words", starts)
    window = fold_case(F.array_join(F.slice("words", F.col("start"), F.lit(WINDOW_WORDS)), " "))
    return windows.select("item", window.alias("window"), F.least(n, F.lit(WINDOW_WORDS)).alias("length")).distinct()


def _join_in_blocks(places: DataFrame, table: DataFrame) -> DataFrame:
    """Join places with a table of shingles, one broadcast block of the table after another."""
    n = max(1, -(-table.count() // BLOCK_SHINGLES))
    block = F.pmod(F.xxhash64(F.lit("block"), *table.columns), F.lit(n))
    blocks = [table.where(block == i) for i in range(n)] if n > 1 else [table]
    return reduce(DataFrame.unionByName, [places.join(F.broadcast(x), "shingle") for x in blocks])


def _places(docs: DataFrame, size: int) -> DataFrame:
    """Every place in every document, with a hash of the shingle that begins there."""
    places = docs.select("id", "words", F.posexplode("words").alias("at", "word"))
    return places.select("id", "words", "at", F.xxhash64(_joined("words", F.col("at"), size)).alias("shingle"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: ``id``, ``window``, ``start`` (from 0) and ``length``."""
    found = []
    sizes = [r.size for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("size")).distinct().orderBy("size").collect()]
    for size in sizes:
        own = windows.where(F.least("length", F.lit(SHINGLE_WORDS)) == size).select("window", "length").distinct()
        own = own.select("*", F.split("window", " ").alias("words"))
        own = own.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - size)).alias("offset"))
        own = own.select("window", "length", "offset", F.xxhash64(_joined("words", F.col("offset"), size)).alias("shingle"))
        own = write_once(own, "benchmark-shingles")
        counts = _join_in_blocks(_places(docs, size).select("shingle"), own.select("shingle").distinct()).groupBy("shingle").count()
        # a window with a shingle that no document has can't occur: the inner join and the count drop it
        rarest = own.join(write_once(counts, "shingle-counts"), "shingle").groupBy("window", "length").agg(
            F.count("*").alias("n"), F.min(F.struct("count", "offset", "shingle")).alias("rarest")
        )
        rarest = rarest.where(F.col("n") == F.col("length") - size + 1).select("window", "length", "rarest.offset", "rarest.shingle")
        rarest = write_once(rarest, "rarest-shingles")
        start = F.col("at") - F.col("offset")
        room = (start >= 0) & (start + F.col("length") <= F.size("words"))
        same = fold_case(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")) == F.col("window")
        found.append(_join_in_blocks(_places(docs, size), rarest).where(room & same).select("id", "window", start.alias("start"), "length"))
    if not found:
        return docs.select("id", F.lit("").alias("window"), F.lit(0).alias("start"), F.lit(0).alias("length")).limit(0)
    return reduce(DataFrame.unionByName, found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per contaminated document: its id, ``n_hit`` words inside windows, and its ``items``."""
    windows = write_once(benchmark_windows(benchmark, item_text, item), "benchmark-windows")
    words = docs.select(F.col(id_col).alias("id"), split_words(text).alias("words"))
    found = write_once(find_windows(words, windows), "benchmark-hits")

    end = F.col("start") + F.col("length")
    before = Window.partitionBy("id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select("id", "start", "length").distinct()
    spans = spans.withColumn("seen", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = spans.groupBy("id").agg(F.sum(F.greatest(end - F.greatest("start", "seen"), F.lit(0))).cast("long").alias("n_hit"))
    items = found.select("id", "window").distinct().join(windows.select("window", "item"), "window").groupBy("id")
    items = items.agg(F.array_sort(F.collect_set("item")).alias("items")).withColumnRenamed("id", "i")
    return hits.join(items, F.col("id").eqNullSafe(F.col("i"))).select(F.col("id").alias(id_col), "n_hit", "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark window, with their columns as they were."""
    hit = write_once(find_contamination(docs, benchmark, id_col, text).select(F.col(id_col).alias("hit_id")), "contaminated")
    return docs.alias("d").join(hit.alias("h"), F.col(f"d.{id_col}").eqNullSafe(F.col("h.hit_id")), "left_anti")
