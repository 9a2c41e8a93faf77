"""A quality score for texts: logistic regression over hashed word n-grams.

Features are single words, pairs of neighbouring words, word shapes (``Abc!!`` is
``Aa!``), pairs of shapes, and whether a word repeats one of the words just before
it. Each hashes to one of ``2**BITS`` weights, and a feature's value is its share of
the text's features, so texts of any length compare. Training is
follow-the-regularized-leader (FTRL-Proximal), which leaves most weights at zero; a
score is a sparse dot product, computed in the tasks that read the texts.

Edge cases: null and empty texts have no feature but the intercept, and get the
score that it gives. Rows without a label are not used for training. With no
labelled row at all, every score is 0.5. Repeated rows each count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.words import hash_spans, mix, per_text, text_slices, utf8, word_spans

BITS = 18
MAX_TRAINING_ROWS = 10_000
EPOCHS = 3

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58], _SHAPES[128:] = 65, 97, 48, 97


def _pairs(words: np.ndarray, bounds: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's predecessor ``gap`` places before it, and whether it has one."""
    before = np.zeros_like(words)
    before[gap:] = words[:-gap] if gap < len(words) else words[:0]
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    return before, place >= gap


def feature_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of feature ids per word, and the bounds of each text's words."""
    data, bounds = utf8(texts)
    starts, ends, words = word_spans(data, bounds)
    shape = _SHAPES[data]
    first = np.ones(len(data), bool)
    first[1:] = shape[1:] != shape[:-1]
    first[starts] = True
    kept = np.concatenate([[0], np.cumsum(first)])
    surface = hash_spans(data, starts, ends, fold_case=False)
    shapes = hash_spans(shape[first], kept[starts], kept[ends], fold_case=False)
    before, inner = _pairs(surface, words, 1)
    shape_before, _ = _pairs(shapes, words, 1)
    repeats = np.zeros(len(surface), np.uint64)
    for gap in (3, 2, 1):
        earlier, there = _pairs(surface, words, gap)
        repeats[there & (earlier == surface)] = gap
    three = np.uint64(3)
    columns = [
        surface,
        mix(before * three + surface) * inner,
        shapes + np.uint64(1),
        mix(shape_before * three + shapes + np.uint64(2)) * inner,
        mix(repeats + np.uint64(99)),
    ]
    return np.stack([c >> np.uint64(64 - BITS) for c in columns], axis=1).astype(np.int32), words


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        ids, words = feature_ids(texts)
        total = per_text(self.weights[ids].sum(axis=1, dtype=np.float64), words)
        size = np.maximum(np.diff(words) * ids.shape[1], 1)
        return 1 / (1 + np.exp(-(total * SCALE / size + self.intercept)))


SCALE = 10.0


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.0) -> Model:
    """Train on (feature ids, values, label) rows in the given order, ``EPOCHS`` times."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(EPOCHS):
        for ids, values, label in rows:
            w = weights(ids)
            gradient = (1 / (1 + np.exp(-(w @ values))) - label) * values
            squares = gradient * gradient
            z[ids] += gradient - (np.sqrt(n[ids] + squares) - np.sqrt(n[ids])) / alpha * w
            n[ids] += squares
    w = weights(slice(None))
    return Model(w[:-1].astype(np.float32), float(w[-1]))


def sparse_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature ids and their values for each text, the intercept last."""
    ids, words = feature_ids(texts)
    for low, high in zip(words[:-1], words[1:]):
        found, times = np.unique(ids[low:high], return_counts=True)
        yield np.append(found, 2**BITS), np.append(times * (SCALE / max(1, times.sum())), 1.0)


def draw_rows(labels: DataFrame, key: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` rows, or all if there are fewer, drawn by a hash of ``key``."""
    share = min(1.0, max_rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1_000_000)) < round(share * 1_000_000))


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> Model:
    """Fit on ``labelled``, a table of bounded size such as ``draw_rows`` gives.

    Tasks extract the features; only each text's sparse row reaches the driver, which
    runs the sequential updates in an order that a hash of the text sets.
    """
    text_column = F.coalesce(F.col(text), F.lit("")).alias("text")
    rows = labelled.where(F.col(label).isNotNull()).select(text_column, F.col(label).cast("int").alias("label"))
    sample = rows.withColumn("rank", F.xxhash64("text", F.lit("order")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            ids, values = zip(*sparse_rows(batch["text"]))
            yield pa.RecordBatch.from_pydict({
                "rank": batch["rank"], "label": batch["label"],
                "ids": pa.array([x.astype(np.int32).tobytes() for x in ids], pa.binary()),
                "shares": pa.array([x.astype(np.float32).tobytes() for x in values], pa.binary()),
            })

    found = sample.mapInArrow(extract, "rank long, label int, ids binary, shares binary").toArrow().sort_by([("rank", "ascending"), ("label", "ascending")])
    columns = (found[c].to_pylist() for c in ("ids", "shares", "label"))
    return fit_ftrl([(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32), y) for i, v, y in zip(*columns)])


def add_score(docs: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """Add the model's score (0 to 1) of every text as column ``output``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != output]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            columns = [batch[f.name] for f in kept] + [pa.array(shared.value.score(batch[text]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), output])

    return docs.select([f.name for f in kept]).mapInArrow(score, T.StructType([*kept, T.StructField(output, T.DoubleType())]))
