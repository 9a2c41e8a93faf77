"""Operators on documents, against plain-Python versions. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import decontamination, hmm, lm_scoring, mixing, near_duplicates, quality_classifier, quality_rules

SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_words STRING, rejected_by STRING"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(300)]
    base = [" ".join(pick.choices(vocabulary, k=pick.randint(60, 120))) for _ in range(12)]
    texts = [None, "", "  \n\t", "One", "one", "a b c d", "A b\nc d", "é É", "x" * 70_000, *base, *base[:3]]
    for text in base:
        for edits in (1, 2, 4, 8):
            parts = text.split()
            for _ in range(edits):
                parts[pick.randrange(len(parts))] = "new"
            texts.append(" ".join(parts))
    texts += ["same line here\n" * 30, "la " * 90, "AB!! CD!! " * 40, " | ".join(vocabulary[:80]), "long " * 20_000]
    return [(i, t, [None, "a", "b", "c"][min(i % 7, 3)], "kept?", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("members", [near_duplicates.BAND_MEMBERS, 2])
def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch, members):
    monkeypatch.setattr(near_duplicates, "BAND_MEMBERS", members)
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_possible_pairs_hold_all_similar_sets(spark):
    pick, sets = random.Random(9), {}
    for i in range(240):  # families around a common stock, so that many pairs lie near the threshold
        stock = range(100 * (i % 5), 100 * (i % 5) + pick.choice([4, 30, 60, 90]))
        sets[i] = {x << 16 for x in stock if pick.random() < 0.93} | {pick.randrange(10**6, 10**9) << 16 for _ in range(pick.randrange(12))}
    pack = lambda s: near_duplicates._pack(np.array(sorted(s), np.uint64))
    rows = [(i, i % 7, bytearray(pack(s))) for i, s in sets.items() if s]
    table = spark.createDataFrame(rows, "set_id BIGINT, component BIGINT, shingles BINARY")
    found = {tuple(r) for r in near_duplicates.find_possible_pairs(table).collect()}
    similar = {(i, j) for i in sets for j in sets if i < j and i % 7 != j % 7 and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert similar and similar <= found
    assert all(i % 7 != j % 7 for i, j in found)


def test_texts_on_one_template_do_not_meet(spark):
    pick = random.Random(5)
    template = " ".join(f"t{i}" for i in range(80))
    rows = [(i, i, " ".join([template, *(f"own{pick.randrange(10**9)}" for _ in range(25))])) for i in range(300)]
    docs = spark.createDataFrame(rows, "set_id BIGINT, component BIGINT, text STRING")
    wanted = docs.select("set_id", F.col("set_id").alias("id"))
    sets = near_duplicates.fetch_sets(docs.select("set_id", "text"), wanted, "set_id", "text")
    assert near_duplicates.find_possible_pairs(sets.withColumn("component", F.col("set_id"))).count() == 0


def test_near_duplicates_without_ids_or_rows(spark, docs):
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id BIGINT, text STRING")
    assert sorted(r.doc_id or 0 for r in near_duplicates.keep_one_of_each(odd).collect()) == [0, 0, 1]
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_quality_counts_and_verdicts(docs, rows):
    judged = quality_rules.apply_rules(docs, counts=quality_rules.COUNTS, output="why")
    found = {r.doc_id: r for r in judged.collect()}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == expected
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in kept.collect()}
    assert good == {i for i, r in found.items() if r.why is None}
    assert good == {r.doc_id for r in quality_rules.apply_rules(docs, order=[*quality_rules.RULES][::-1]).where("rejected_by IS NULL").collect()}
    assert set(range(9, 60)) <= good and not good & {0, 1, 2, 3, len(rows) - 4, len(rows) - 3, len(rows) - 2}


@pytest.mark.parametrize("block", [decontamination.BLOCK_SHINGLES, 9])
def test_decontamination_equals_brute_force(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block)
    passage = rows[9][1].upper().replace("É", "é").split()
    items = [(1, " ".join(passage[5:30])), (2, "A, b!"), (3, None), (4, ""), (None, " ".join(passage[:12])), (1, " ".join(passage[5:30]))]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for i, text, *_ in rows:
        w, hit, names = cut(text), set(), set()
        for item, content in items:
            x = cut(content)
            for k in range(max(1, len(x) - 9)) if x else ():
                window = x[k : k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names |= {str(item)} if item else set()
        if hit:
            expected[i] = (len(hit), sorted(names))
    found = decontamination.find_contamination(docs, benchmark)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == expected and len(expected) > 3
    clean = decontamination.keep_clean(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len(expected)
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == len(rows)


def test_mixing_reaches_targets(spark, docs):
    many = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 50)) AS text", "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' END AS source")
    mixed = mixing.count_copies(many, mixing.word_count("text"))
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 100 and r.target <= 3 * r["size"]
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    once, again = (sorted((r.doc_id, r.source or "") for r in mixing.mix_sources(docs).collect()) for _ in range(2))
    assert once == again and mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hidden_markov_likelihood_equals_enumeration():
    model = hmm.first_guess(np.ones(4), 2)
    symbols = np.array([0, 3, 1, 1])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[symbols[t], path[t]]
        total += p
    found = hmm.log10_likelihood(model, symbols, np.array([0, 0, 4]))
    assert found[0] == 0 and abs(found[1] - np.log10(total)) < 1e-9


def test_hidden_markov_counts_cover_whole_sequences():
    model, pick = hmm.first_guess(np.ones(5), 3), np.random.default_rng(1)
    sizes = [1, 200, 0, 64, 130]
    symbols, bounds = pick.integers(0, 5, sum(sizes)), np.append(0, np.cumsum(sizes))
    starts, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for a, b in zip(bounds[:-1], bounds[1:]):
        seen = symbols[a:b]
        ahead, back = [model.start], [np.ones(3)]
        for t, x in enumerate(seen):
            ahead.append((ahead[-1] @ model.move if t else ahead[-1]) * model.emit[x])
        for x in seen[:0:-1]:
            back.insert(0, model.move @ (model.emit[x] * back[0]))
        for t, x in enumerate(seen):
            share = ahead[t + 1] * back[t] / ahead[-1].sum()
            emitted[x] += share
            if t:
                moves += np.outer(ahead[t], model.emit[x] * back[t]) * model.move / ahead[-1].sum()
            else:
                starts += share
    found = hmm.expected_counts(model, symbols, bounds)
    for x, y in zip(found, (starts, moves, emitted)):
        assert np.allclose(x, y, rtol=1e-3, atol=1e-3)
    assert found[0].sum() == pytest.approx(4, abs=1e-3)


def test_language_model_scores(docs, rows):
    training = F.col("doc_id") % 4 != 0
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, training).collect()}
    seen = Counter(x for i, text, *_ in rows if i % 4 for x in [*words(text), None])
    total, distinct = sum(seen.values()), len(seen)
    for i, text, *_ in rows:
        tokens = [*words(text), None]
        base = sum(np.log10((seen[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(seen[x] > 0 for x in tokens), total)
        assert found[i].base_score == pytest.approx(base) and np.isfinite(found[i].score)


def test_language_model_tells_rare_words_apart(spark):
    pick = random.Random(2)
    mixed = lambda common, rare: " ".join(x for r in rare for x in (f"common{common}{pick.randrange(50)}", r))
    rows = []
    for topic in "ab":  # 70,000 rare words, each six times and only beside the common words of its topic
        stream = [f"{topic}{i}" for _ in range(6) for i in pick.sample(range(35_000), 35_000)]
        rows += [("", mixed(topic, stream[k : k + 200]), True) for k in range(0, len(stream), 200)]
        for other in "ab":
            rows += [("own" if topic == other else "other", mixed(topic, [f"{other}{pick.randrange(35_000)}" for _ in range(200)]), False) for _ in range(20)]
    docs = spark.createDataFrame(rows, "kind STRING, text STRING, training BOOLEAN").repartition(3)
    scored = lm_scoring.score_texts(docs, F.col("training")).where("kind != ''")
    gain = F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))
    found = {r.kind: r.gain for r in scored.groupBy("kind").agg(gain.alias("gain")).collect()}
    assert found["own"] > max(0, found["other"] + 0.05), found


def test_classifier_separates_held_out_texts(spark):
    pick = random.Random(1)
    text = lambda good: " ".join(pick.choices(["the", "cat", "sat", "on", "it"], k=40) if good else pick.choices(["WIN!!", "$$$", "now!!"], k=40))
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(400, None, None), (401, "", 1)]
    labelled = spark.createDataFrame(rows, "doc_id INT, text STRING, label INT")
    model = quality_classifier.train(labelled.where("doc_id < 300"))
    scores = quality_classifier.add_score(labelled, model).where("doc_id >= 300").collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scores if r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scores)


def test_language_model_is_the_same_in_one_block_and_in_many(docs, monkeypatch):
    training = F.col("doc_id") % 4 != 0
    (one, many) = ({}, {})
    for found, tokens, words_at_once in ((one, 10**9, 10**9), (many, 300, 50)):
        monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", tokens)
        monkeypatch.setattr(lm_scoring, "RANGE_WORDS", words_at_once)
        rows = docs.where("doc_id < 40").coalesce(1 if found is one else 3)
        found.update({r.doc_id: (r.base_score, r.score) for r in lm_scoring.score_texts(rows, training).collect()})
    assert one.keys() == many.keys()
    for i in one:
        assert many[i] == pytest.approx(one[i], rel=1e-3, abs=1e-3)


def test_language_model_sends_only_words_of_training_texts(docs, monkeypatch):
    sent, add_up = [], lm_scoring._add_up

    def noted(messages, *rest):
        sizes = [F.sum(F.length(c)) for c in ("words", "sums")]
        sent.append(tuple(messages.where("range >= 0").select(*sizes).first()))
        return add_up(messages, *rest)

    monkeypatch.setattr(lm_scoring, "_add_up", noted)
    monkeypatch.setattr(lm_scoring, "BLOCK_TOKENS", 300)
    blocks = lm_scoring.encode(docs.where("doc_id < 40").withColumn("used", F.col("doc_id") % 4 == 1).coalesce(2), "text", "used")
    lm_scoring.train(blocks, rounds=2)
    n = sent[0][0] // 8
    assert sent == [(8 * n, 4 * n), (8 * n, 24 * n), (8 * n, 24 * n)]  # first a count a word, then a number for each state


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert quality_rules.apply_rules(none, counts=quality_rules.COUNTS).count() == 0
    assert lm_scoring.score_texts(none, F.lit(True)).count() == 0
    unlabelled = none.withColumn("label", F.lit(1))
    assert quality_classifier.add_score(none, quality_classifier.train(unlabelled)).count() == 0
