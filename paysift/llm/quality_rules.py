"""Quality rules applied as a short-circuit cascade.

Every rule can reject a text on its own, so their order changes the work but
never the verdict. A sample of the table tells how long each rule takes and how
many texts it rejects; the rules then run in descending order of rejections per
second, each only on the texts that all rules before it passed.

Edge cases: a null text counts as an empty one. An empty text has no words, and
``too_short`` rejects it. Repeated rows are judged separately, each with the same
verdict. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.llm.tables import free_name
from paysift.llm.words import IS_GAP, hash_spans, hash_windows, per_text, text_slices, utf8, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MIN_LETTER_WORDS = 0.7
MAX_CAPITALS = 0.5
MAX_REPEATED_LINES = 0.5
SAMPLE_ROWS = 2000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _byte_set(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


_SYMBOL = _byte_set(b"#*$%&|<>")
_CAPITAL = _byte_set(bytes(range(65, 91)))
_SMALL = _byte_set(bytes(range(97, 123)))
_LETTER = _CAPITAL | _SMALL | _byte_set(bytes(range(128, 256)))
_CHAR_START = ~_byte_set(bytes(range(0x80, 0xC0)))


def count_words(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    return np.diff(word_spans(data, bounds)[2])


def count_word_chars(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    return per_text(_CHAR_START[data] & ~IS_GAP[data], bounds)


def count_symbols(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    return per_text(_SYMBOL[data], bounds)


def count_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = (text or b"").split(b"\n")
        if len(set(lines)) < len(lines):
            out[i] = sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.split())
    return out


def count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Words inside any run of three words that its text has twice or more."""
    data, bounds = utf8(texts)
    starts, ends, words = word_spans(data, bounds)
    runs, run_bounds = hash_windows(hash_spans(data, starts, ends, fold_case=False), words, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(run_bounds))
    keyed = runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keyed)
    equal = keyed[order][1:] == keyed[order][:-1]
    found = np.zeros(len(runs), bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    first = np.flatnonzero(found) + (words[:-1] - run_bounds[:-1])[owner[found]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[first + k] = True
    return per_text(covered, words)


COUNTERS = dict(zip(COUNTS, (count_words, count_word_chars, count_symbols, count_repeated_lines, count_repeated_words)))


def too_short(texts: pa.Array) -> np.ndarray:
    return count_words(texts) < MIN_WORDS


def repeats_itself(texts: pa.Array) -> np.ndarray:
    return 100 * count_repeated_words(texts) > MAX_REPEATED_PERCENT * count_words(texts)


def many_symbols(texts: pa.Array) -> np.ndarray:
    return count_symbols(texts) > MAX_SYMBOLS_PER_WORD * count_words(texts)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Too many words without any letter, as in tables and number lists."""
    data, bounds = utf8(texts)
    starts, ends, words = word_spans(data, bounds)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    return per_text(letters[ends] > letters[starts], words) < MIN_LETTER_WORDS * np.diff(words)


def mostly_capitals(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    capitals, small = per_text(_CAPITAL[data], bounds), per_text(_SMALL[data], bounds)
    return capitals > MAX_CAPITALS * (capitals + small)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    return count_repeated_lines(texts) > MAX_REPEATED_LINES * (per_text(data == 10, bounds) + 1)


Rule = Callable[[pa.Array], np.ndarray]
RULES: dict[str, Rule] = {
    f.__name__: f for f in (too_short, repeats_itself, many_symbols, few_letters, mostly_capitals, repeated_lines)
}


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_rows`` rows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            for name, rule in rules.items():
                start = time.perf_counter()
                rejected = int(rule(batch[text]).sum())
                yield pa.RecordBatch.from_pydict({"rule": [name], "seconds": [time.perf_counter() - start], "rejected": [rejected]})

    n = max(1, docs.count())
    sample = docs.select(F.col(text).cast("string").alias(text)).sample(min(1.0, sample_rows / n), seed=1)
    found = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule")
    rate = {r.rule: r.rejected / r.seconds for r in found.agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def apply_rules(
    docs: DataFrame,
    rules: dict[str, Rule] = RULES,
    text: str = "text",
    order: list[str] | None = None,
    counts: tuple[str, ...] = (),
    output: str = "rejected_by",
) -> DataFrame:
    """Add the first rule that rejects the text as column ``output``, null if none does.

    ``order`` skips the measurement on a sample. ``counts`` names text counts to
    add for every row. Existing columns of these names are replaced.
    """
    order = order or order_rules(docs, rules, text)
    added = [*counts, output]
    kept = [f for f in docs.schema.fields if f.name not in added]
    fields = [T.StructField(c, T.LongType()) for c in counts] + [T.StructField(output, T.StringType())]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts, by = batch[text], np.full(len(batch), -1)
            left = np.arange(len(batch))
            for i, name in enumerate(order):
                if len(left):
                    rejected = rules[name](texts.take(pa.array(left)) if len(left) < len(batch) else texts)
                    by[left[rejected]] = i
                    left = left[~rejected]
            names = pa.array(order, pa.string()).take(pa.array(by, mask=by < 0))
            columns = [batch[f.name] for f in kept] + [pa.array(COUNTERS[c](texts), pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([*columns, names], names=[f.name for f in kept] + added)

    return docs.select([f.name for f in kept]).mapInArrow(judge, T.StructType(kept + fields))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    verdict = free_name(docs, "rejected_by")
    return apply_rules(docs, text=text, output=verdict).where(F.col(verdict).isNull()).select(docs.columns)
