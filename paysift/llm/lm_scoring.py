"""Scoring texts with a hidden Markov language model trained on the corpus.

Every word of the training texts is a symbol of the model, with a probability of its
own in each state, whatever the size of the vocabulary. All words not seen in training
are one further symbol.

The table of words grows with the corpus, so no task holds all of it. Texts are stored
in blocks of some million tokens, each a file with a list of its distinct words. Tokens are
never shuffled: tasks read them from the block's file. In each round of Baum-Welch training a
block fetches the sums of the words in its training texts, and sends back what it expects of
them; both travel in ranges of the words' hashes, as arrays. Only the sums of each state and
range reach the driver.

Edge cases: a null text counts as an empty one, which is only its end token. Repeated
rows are counted and scored each. If there are no training texts, every word is
unknown. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm import hmm
from paysift.llm.files import create_file, open_file
from paysift.llm.tables import free_name
from paysift.llm.words import hash_words, per_text, text_slices, utf8
from paysift.session import run_dir

STATES = 6
ROUNDS = 5
BLOCK_TOKENS = 2_500_000
RANGE_WORDS = 500_000
ADDED = 0.1
_PRIOR = 5.0  # occurrences that say as much of a word's states as the states' overall shares do
_STEPS = -1  # in place of a range: expected moves and starts
_END = np.uint64(0)  # the hash of no letters, which no word has

ADDED_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_BLOCK = "block long, path string, n_words long, n_training long"
_SUMS = "range long, words binary, sums binary"
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Model:
    """All but the words' own sums: those have a row per word, of its expected count in each state.

    A word's sums add up to its count plus ``ADDED``, so the count itself is never sent.
    ``unseen`` is the expected count of all words not seen in training, ``totals`` that of all words.
    """

    start: np.ndarray
    move: np.ndarray
    unseen: np.ndarray
    totals: np.ndarray
    tokens: int
    distinct: int

    def for_words(self, sums: np.ndarray) -> hmm.Hmm:
        """The model with the emissions of these words."""
        return hmm.Hmm(self.start, self.move, np.where(sums.any(axis=1, keepdims=True), sums, self.unseen) / self.totals)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; its shuffle files go at once, as every round makes new ones."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        # rows are large: look at the size of a row group after each
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all cells as one array, and the bounds of each cell."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = [utf8(c) for c in chunks]
    data = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.uint8)
    sizes = np.concatenate([np.diff(p[1]) for p in parts]) if parts else np.zeros(0, np.int64)
    return data.view(kind), np.append(0, np.cumsum(sizes)) // np.dtype(kind).itemsize


def _cells(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary cell of the rows between each two bounds."""
    width = rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    offsets = pa.py_buffer((bounds * width).astype(np.int64))
    cells = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(rows))])
    return cells.cast(pa.binary())


def encode(docs: DataFrame, text: str, training: str) -> DataFrame:
    """Write blocks of texts to files; returns a row per file.

    A file holds a block's distinct words, how often each is in its training texts, each token's
    place among these words, and the other columns.
    """
    kept = [f.name for f in docs.schema.fields if f.name not in (text, training)]
    folder = run_dir(docs.sparkSession, "encoded-texts")

    def write(number: int, held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows, path = pa.Table.from_batches([h[0] for h in held]).combine_chunks(), f"{folder}/block-{number}.arrow"
        column = lambda name: pa.concat_arrays(rows[name].chunks)
        words, tokens = np.unique(np.concatenate([h[1] for h in held]), return_inverse=True)
        sizes, used = np.concatenate([h[2] for h in held]), column(training).to_numpy(zero_copy_only=False)
        others = pa.StructArray.from_arrays([*(column(c) for c in kept), pa.array(sizes)], names=[*kept, "n_tokens"])
        tokens = tokens.astype(np.uint32)
        counts = np.bincount(_training_tokens(tokens, sizes, used)[0], minlength=len(words)).astype(np.uint32)
        cells = {"words": words, "counts": counts, "tokens": tokens, "sizes": sizes, "training": used}
        columns = {name: _cells(c, np.array([0, len(c)])) for name, c in cells.items()}
        columns["texts"] = pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), others)
        block = pa.RecordBatch.from_pydict(columns)
        with create_file(path) as out, pa.ipc.new_file(out, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
            file.write_batch(block)
        return pa.RecordBatch.from_pydict({"block": [number], "path": [path], "n_words": [len(words)], "n_training": [int(sizes[used].sum())]})

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, text):
            words, bounds = hash_words(batch[text])
            held.append((batch.drop_columns([text]), np.insert(words, bounds[1:], _END), np.diff(bounds) + 1))
            size += len(held[-1][1])
            if size >= BLOCK_TOKENS:
                yield write(number, held)
                held, size, number = [], 0, number + 1
        if held:
            yield write(number, held)

    return _write(docs.mapInArrow(convert, _BLOCK), run_dir(docs.sparkSession, "blocks"))


def _open(path: str, *columns: str) -> pa.Table:
    """These columns of a block's file, in their order in the file."""
    with open_file(path) as file:
        places = [i for i, name in enumerate(("words", "counts", "tokens", "sizes", "training", "texts")) if name in columns]
        return pa.ipc.open_file(file, options=pa.ipc.IpcReadOptions(included_fields=places)).read_all()


def _training_tokens(tokens: np.ndarray, sizes: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tokens[np.repeat(training, sizes)], np.append(0, np.cumsum(sizes[training]))


class _Ranges:
    """Equal ranges of the words' hashes, each with about ``RANGE_WORDS`` words of all blocks.

    ``tasks`` is how many tasks the blocks are dealt out to: their rows are small, but stand for much work.
    """

    def __init__(self, words: int, tasks: int):
        self.tasks = max(1, tasks)
        self.count = words // RANGE_WORDS + 1
        self.first = np.array([(k << 64) // self.count for k in range(self.count)], np.uint64)

    def cut(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges that these sorted words are in, and the bounds of each."""
        bounds = np.append(np.searchsorted(words, self.first), len(words))
        used = np.flatnonzero(np.diff(bounds))
        return used, np.append(bounds[used], len(words))

    def message(self, words: np.ndarray, sums: np.ndarray) -> dict[str, pa.Array]:
        used, bounds = self.cut(words)
        return {"range": pa.array(used), "words": _cells(words, bounds), "sums": _cells(sums.astype(np.float32), bounds)}


def _add_up(messages: DataFrame, path: str, shares: np.ndarray) -> DataFrame:
    """The sums of each word over all blocks, and of all words of a range (``totals``).

    A word seen a few times says little of the states it belongs to, so its expected
    counts are drawn towards the states' overall ``shares``. Plain counts, one a word, are
    dealt out to the states first.
    """

    def add(table: pa.Table) -> pa.Table:
        sent, bounds = _joined(table["words"], np.uint64)
        words, place = np.unique(sent, return_inverse=True)
        sums = _joined(table["sums"], np.float32)[0].reshape(len(place), -1)
        if sums.shape[1] == 1:  # a message at a time, as this takes many times the room of the counts
            sums = np.concatenate([hmm.deal_out(sent[a:b], sums[a:b, 0], len(shares)).astype(np.float32) for a, b in pairwise(bounds)])
        sums = np.stack([np.bincount(place, s, len(words)) for s in sums.T], axis=1)
        if table["range"][0].as_py() != _STEPS:
            n = np.rint(sums.sum(axis=1, keepdims=True))
            sums = (n + ADDED) * (sums + _PRIOR * shares) / (n + _PRIOR)
        cell = lambda x: _cells(x, np.array([0, len(x)]))
        columns = [table["range"][:1].combine_chunks(), cell(words), cell(sums.astype(np.float32)), pa.array([len(words)]), cell(sums.sum(axis=0))]
        return pa.Table.from_arrays(columns, names=["range", "words", "sums", "n_words", "totals"])

    return _write(messages.groupBy("range").applyInArrow(add, _SUMS + ", n_words long, totals binary"), path)


def _with_sums(
    blocks: DataFrame, table: DataFrame, ranges: _Ranges, states: int, use: Callable, schema: T.StructType | str, only_trained: bool = False
) -> DataFrame:
    """Call ``use`` with each block's file, and the sums of its words (0 for those not in ``table``).

    With ``only_trained``, these are the words of its training texts alone.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, path in zip(batch["block"].to_pylist(), batch["path"].to_pylist()):
                words, counts = _read(path, "words", "counts")
                words = words[counts > 0] if only_trained else words
                used, bounds = ranges.cut(words)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), block)), _cells(words, bounds)], names=["range", "block", "words"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        wanted, bounds = _joined(asked["words"], np.uint64)
        words, sums = _joined(known["words"], np.uint64)[0], _joined(known["sums"], np.float32)[0].reshape(-1, states)
        found = np.zeros((len(wanted), states), np.float32)
        if len(words):
            at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
            same = words[at] == wanted
            found[same] = sums[at[same]]
        return pa.table({"range": asked["range"], "block": asked["block"], "sums": _cells(found, bounds)})

    def work(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.take(np.argsort(answers["range"].to_numpy()))
        return use(block["path"][0].as_py(), _joined(answers["sums"], np.float32)[0].reshape(-1, states))

    asked = blocks.select("block", "path").repartition(ranges.tasks).mapInArrow(ask, "range long, block long, words binary")
    answers = asked.groupBy("range").cogroup(table.select("range", "words", "sums").groupBy("range")).applyInArrow(answer, "range long, block long, sums binary")
    blocks, answers = (x.repartition(ranges.tasks, "block") for x in (blocks.select("block", "path"), answers))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)


def _read(path: str, *names: str) -> list[np.ndarray]:
    kinds, block = {"words": np.uint64, "counts": np.uint32, "tokens": np.uint32, "sizes": np.int64, "training": np.bool_}, _open(path, *names)
    return [_joined(block[n], kinds[n])[0] for n in names]


def train(blocks: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> tuple[Model, DataFrame, _Ranges]:
    """Baum-Welch training over the training texts of all blocks."""
    spark, folder = blocks.sparkSession, run_dir(blocks.sparkSession, "word-sums")
    size = blocks.agg(F.sum("n_words").alias("words"), F.sum("n_training").alias("tokens"), F.count("*").alias("blocks")).first()
    blocks = blocks.where("n_training > 0")
    ranges, tokens = _Ranges(size.words or 0, min(size.blocks, 8 * spark.sparkContext.defaultParallelism)), size.tokens or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                words, n = _read(path, "words", "counts")
                yield pa.RecordBatch.from_pydict(ranges.message(words[n > 0], n[n > 0]))

    def totals(table: DataFrame) -> tuple[int, np.ndarray]:
        rows = table.where("range >= 0").select("n_words", "totals").collect()
        return sum(r.n_words for r in rows), sum((np.frombuffer(r.totals) for r in rows), np.zeros(states))

    table = _add_up(blocks.select("path").repartition(ranges.tasks).mapInArrow(count, _SUMS), f"{folder}/0", np.full(states, 1 / states))
    distinct, expected = totals(table)
    unseen = np.full(states, ADDED / states)
    guess = hmm.first_guess(np.zeros(0), states)
    model = Model(guess.start, guess.move, unseen, expected + unseen, tokens, distinct)
    for k in range(rounds if tokens else 0):

        def expect(path: str, sums: np.ndarray, model: Model = model) -> pa.Table:
            words, counts, *texts = _read(path, "words", "counts", "tokens", "sizes", "training")
            tokens, bounds = _training_tokens(*texts)
            tokens = (np.cumsum(counts > 0) - 1).astype(np.uint32)[tokens]  # places among the words of training texts
            starts, moves, emitted = hmm.expected_counts(model.for_words(sums), tokens, bounds)
            sent = ranges.message(words[counts > 0], emitted)
            # the moves and starts go as one more range, with their row numbers for words
            steps = np.vstack([moves, starts]).astype(np.float32)
            ends = np.array([0, states + 1])
            own = {"range": pa.array([_STEPS]), "words": _cells(np.arange(states + 1, dtype=np.uint64), ends), "sums": _cells(steps, ends)}
            return pa.concat_tables([pa.table(sent), pa.table(own)])

        shares = model.totals / model.totals.sum()
        table = _add_up(_with_sums(blocks, table, ranges, states, expect, _SUMS, only_trained=True), f"{folder}/{k + 1}", shares)
        last = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{k}")  # written above, and not read again
        last.getFileSystem(spark._jsc.hadoopConfiguration()).delete(last, True)
        steps = np.frombuffer(table.where(F.col("range") == _STEPS).first().sums, np.float32).reshape(states + 1, -1)
        start, move = hmm.maximize(steps[-1].astype(float), steps[:-1].astype(float))
        model = Model(start, move, ADDED * shares, totals(table)[1] + ADDED * shares, tokens, distinct)
    return model, table, ranges


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds, then score all rows.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score`` (the model), both
    log10 probabilities of the whole text. The text column is left out, and existing
    columns with the names in ``ADDED_COLUMNS`` are replaced.
    """
    used = free_name(docs, "training")
    docs = docs.withColumn(used, F.coalesce(training, F.lit(False))).drop(*(c for c in ADDED_COLUMNS if c != text))
    blocks = encode(docs, text, used)
    model, table, ranges = train(blocks)
    kept = [f for f in docs.schema.fields if f.name not in (text, used)]
    added = T._parse_datatype_string("n_tokens long, n_known long, train_tokens long, base_score double, score double").fields

    def score(path: str, sums: np.ndarray) -> pa.Table:
        tokens, sizes = _read(path, "tokens", "sizes")
        bounds = np.append(0, np.cumsum(sizes))
        counts = np.rint(np.maximum(sums.sum(axis=1, dtype=float) - ADDED, 0))
        everything = np.log10(model.tokens + ADDED * (model.distinct + 1))
        others = pa.concat_arrays(_open(path, "texts")["texts"].chunks).flatten().flatten()
        found = [
            per_text((counts > 0)[tokens], bounds),
            np.full(len(sizes), model.tokens),
            per_text((np.log10(counts + ADDED) - everything)[tokens], bounds),
            hmm.log10_likelihood(model.for_words(sums), tokens, bounds),
        ]
        return pa.Table.from_arrays([*others, *map(pa.array, found)], names=[f.name for f in [*kept, *added]])

    return _with_sums(blocks, table, ranges, STATES, score, T.StructType([*kept, *added]))
