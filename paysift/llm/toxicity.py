"""A toxicity score for texts, by a weighted grammar of insults and threats.

A lexicon gives each word a class: insult, threat, target (whom it is said to), negation,
reported speech, or none. Three transducers read the classes clause by clause and are
composed into one: reported speech weakens the insults after it and takes back threats,
so does a negation just before them, and a target strengthens an insult and completes
a threat. So "you are an idiot" weighs more than "idiot", and "he is no idiot" hardly
counts. A text's score depends on the summed weight of its matched clauses.

Insults are word beginnings, so that inflected forms match too. A few are given; the
others, and all weights, are learned from labelled texts: beginnings that clearly more
toxic texts hold than others. A logistic regression turns the sums into probabilities.

Edge cases: null and empty texts match nothing, and get the score of such texts. Rows
without a label are not used for training. Without both kinds of labelled texts, the
given insults and fixed coefficients are used. Repeated rows each count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.transducers import Transducer, compose
from paysift.llm.words import text_slices

INSULT, THREAT, TARGET, NOT, SAID, OTHER, END = "insult", "threat", "target", "not", "said", "other", "end"
SYMBOLS = (INSULT, THREAT, TARGET, NOT, SAID, OTHER, END)

# Words of each class, in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting dumm trottel abschaum crétin débile ordure estúpido imbécil basura"
THREATS = "kill hurt beat destroy töten umbringen schlagen tuer frapper détruire matar golpear destruir"
TARGETS = "you your yourself they them du dich dir euch toi vous tu te usted ustedes ellos"
NEGATIONS = "not no never isn aren nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote called claimed quoted sagte schrieb nannte behauptete dit écrit appelé affirmé dijo escribió llamó afirmó"

GIVEN_WEIGHT = 3.0
STEM_LETTERS = range(3, 11)
MIN_TEXTS = 4  # toxic texts that must hold a learned insult
MIN_DEVIATIONS = 5.0  # how far beyond chance that number must be
MIN_LOG_ODDS = 2.0
_KNOWN_WORDS = 500_000

_WORDS = re.compile(r"[^\W\d_]+|[.!?;:\n]")

REPORTED = Transducer({
    ("start", SAID): ("told", OTHER, 1.0),
    ("told", INSULT): ("told", INSULT, 0.3),
    ("told", THREAT): ("told", OTHER, 1.0),
    ("told", END): ("start", END, 1.0),
})
NEGATED = Transducer({
    ("start", NOT): ("just", OTHER, 1.0),
    **{(s, NOT): ("just", OTHER, 1.0) for s in ("just", "before")},
    **{(s, INSULT): ("start", INSULT, 0.2) for s in ("just", "before")},
    **{(s, THREAT): ("start", OTHER, 1.0) for s in ("just", "before")},
    **{(s, END): ("start", END, 1.0) for s in ("just", "before")},
    **{("just", x): ("before", x, 1.0) for x in (OTHER, TARGET)},
    **{("before", x): ("start", x, 1.0) for x in (OTHER, TARGET)},
})
AIMED = Transducer({
    ("start", TARGET): ("aimed", OTHER, 1.0),
    ("aimed", INSULT): ("aimed", INSULT, 1.5),
    ("start", THREAT): ("threat", OTHER, 1.0),  # not a threat yet: nobody is meant
    ("threat", TARGET): ("aimed", THREAT, 1.0),
    ("aimed", END): ("start", END, 1.0),
    ("threat", END): ("start", END, 1.0),
})
GRAMMAR = compose(compose(REPORTED, NEGATED, SYMBOLS), AIMED, SYMBOLS)


class Lexicon(dict):
    """Class and weight of words, looked up by their beginnings when first met."""

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems = stems
        self.listed = {w: (c, 1.0) for c, words in ((TARGET, TARGETS), (NOT, NEGATIONS), (SAID, REPORTS), (THREAT, THREATS)) for w in words.split()}
        self.listed |= {mark: (END, 1.0) for mark in ".!?;:\n"}

    def __missing__(self, word: str) -> tuple[str, float]:
        found = self.listed.get(word)
        if found is None:
            weight = max((self.stems.get(word[:n], 0.0) for n in range(STEM_LETTERS.start, len(word) + 1)), default=0.0)
            found = (INSULT, weight) if weight else (OTHER, 0.0)
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found


def match_clauses(text: str | None, lexicon: Lexicon) -> tuple[int, int, float]:
    """Words of a text, clauses that match the grammar, and their summed weight."""
    words = _WORDS.findall((text or "").lower())
    classes = [lexicon[w] for w in words]
    if not any(c in (INSULT, THREAT) for c, _ in set(classes)):
        return len(words), 0, 0.0
    clauses, total, matched = 0, 0.0, False
    for (written, factor), (_, weight) in zip(GRAMMAR.run(c for c, _ in classes), classes):
        if written == INSULT or written == THREAT:
            total += factor * (weight if written == INSULT else GIVEN_WEIGHT)
            clauses, matched = clauses + (not matched), True
        elif written == END:
            matched = False
    return len(words), clauses, total


@dataclass
class Model:
    """Learned insults (word beginnings with weights), and the coefficients of the score."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS.split(), GIVEN_WEIGHT))
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 1.0]))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.coefficients)))


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row per text: 1, its matched weight, and that weight's share of the text, on log scales."""
    found = np.array([match_clauses(t, lexicon) for t in texts.to_pylist()], float).reshape(-1, 3)
    return np.column_stack([np.ones(len(found)), np.log1p(found[:, 2]), np.log1p(100 * found[:, 2] / (found[:, 0] + 20))])


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that clearly more toxic texts hold, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = {w for w in _WORDS.findall((text or "").lower()) if len(w) >= STEM_LETTERS.start}
                seen[label].update({w[:n] for w in words for n in STEM_LETTERS if n <= len(w)})
                seen[label][""] += 1  # the number of texts
            for label, stems in seen.items():
                yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()), "label": pa.array([label] * len(stems), pa.int32()), "n": pa.array(stems.values(), pa.int64())})

    texts = labelled.mapInArrow(count, "stem string, label int, n long").groupBy("stem")
    texts = texts.agg(F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum("n").alias("both"))
    total = texts.where("stem = ''").first()
    if total is None or total.toxic in (0, total.both):
        return {}
    share = total.toxic / total.both
    deviations = (F.col("toxic") - F.col("both") * share) / F.sqrt(F.col("both") * (share * (1 - share)))
    odds = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("both") - F.col("toxic") + 0.5) / (total.both - total.toxic + 1))
    found = texts.where((F.col("toxic") >= MIN_TEXTS) & (deviations >= MIN_DEVIATIONS) & (odds >= MIN_LOG_ODDS) & (F.col("stem") != ""))
    return {r.stem: r.odds for r in found.select("stem", odds.alias("odds")).collect()}


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(features @ w)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w))
        w += np.linalg.solve(curvature, features.T @ (labels - p) - ridge * w)
    return w


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> Model:
    """Learn from ``labelled``, a table of bounded size, where ``label`` is 1 for toxic texts."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    model, learned = Model(), learn_stems(rows)
    if not learned:
        return model
    model.stems |= learned

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.stems)
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*_features(batch["text"], lexicon).T[1:], batch["label"]], names=["total", "share", "label"])

    found = rows.mapInArrow(measure, "total double, share double, label int").toPandas()
    features = np.column_stack([np.ones(len(found)), found["total"], found["share"]])
    model.coefficients = _fit(features, found["label"].to_numpy())
    return model


def add_score(docs: DataFrame, model: Model, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that a text is toxic (0 to 1) as column ``output``, replacing one of that name."""
    kept = [f for f in docs.schema.fields if f.name != output]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.stems)
        for batch in text_slices(batches, text):
            scores = pa.array(model.score(_features(batch[text], lexicon)))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), scores], names=[*(f.name for f in kept), output])

    return docs.select([f.name for f in kept]).mapInArrow(score, T.StructType([*kept, T.StructField(output, T.DoubleType())]))
