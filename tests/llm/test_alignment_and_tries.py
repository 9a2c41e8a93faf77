"""Token alignment, the trie of conversations, transducers and toxicity, against plain versions.

All texts are made up for the tests; the insults in them too.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paysift.llm import prefix_trie, token_alignment, toxicity
from paysift.llm.transducers import Transducer, compose

TEXTS = [
    None, "", " ", "a  b\tc \n\n d ", "<|endoftext|> is <s>text</s> here", "▁odd blank", "日本 𝔘 é é ﬁ ½", "Don't 'stop' 12345!!",
    "\nline\r\nline", "word " * 3000, "internationalisation antidisestablishmentarianism", "same words here", "same words here", "<0x41> A",
]


def plain_alignment(texts: dict[int, str | None], folder: str) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    letters, links, groups, counts = token_alignment.byte_letters(), {}, {}, Counter()

    def spans(pieces: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        ends = [0]
        for _, piece in pieces:
            ends.append(ends[-1] + len(piece))
        return [(low, high, i) for low, high, (i, _) in zip(ends, ends[1:], pieces)]

    for key, text in texts.items():
        found = a.encode(" " + (text or ""), add_special_tokens=False)
        one = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        two = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        two = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in two]
        whole = text and all(b"".join(p for _, p in side) == (" " + text).encode() for side in (one, two))
        x, y = (spans(side) if whole else [] for side in (one, two))
        ends = sorted({s[1] for s in x} & {s[1] for s in y})
        cut = lambda side, low, high: ",".join(str(i) for _, end, i in side if low < end <= high)
        groups[key] = (len(x), len(y), len(ends), ";".join(f"{cut(x, low, high)}|{cut(y, low, high)}" for low, high in zip([0, *ends], ends))) if len(x) < 999 else (len(x), len(y), len(ends), None)
        links[key], first = [], 0
        for low, high, i in x:
            while y[first][1] <= low:
                first += 1
            k = first
            while k < len(y) and y[k][0] < high:
                links[key].append((i, y[k][2]))
                k += 1
        counts.update(links[key])
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return {k: (*groups[k], len(v), sum(counts[p] == most[p[1]] for p in v), sum(counts[p] for p in v)) for k, v in links.items()}


def test_alignment_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 2000)
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id BIGINT, text STRING, block STRING").repartition(3)
    found = {r.doc_id: r for r in token_alignment.weigh_links(token_alignment.align_documents(docs, *paths)).collect()}
    for i, (*sizes, groups, n_links, n_best, count_sum) in plain_alignment(dict(enumerate(TEXTS)), folder).items():
        row = found[i]
        assert [row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum] == [*sizes, n_links, n_best, count_sum], TEXTS[i]
        assert groups is None or row.groups == groups
    assert token_alignment.weigh_links(token_alignment.align_documents(docs.limit(0), *paths)).count() == 0


def plain_trie(conversations: list[tuple[int, tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for i, turns in sorted(conversations):
        for k in range(len(turns) + 1):
            members[turns[:k]].append((i, len(turns)))
            if k:
                children[turns[: k - 1]].add(turns[:k])
    leaves, saved, nodes = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, held = children[node], members[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(held) - 1) * (len((node[-1][1] or "").encode()) if node else 0)
        ends = sha256(",".join(str(i) for i, n in held if n == len(node)).encode()).hexdigest()
        parent = members[node[:-1]][0][0] if node else None
        nodes.add((held[0][0], len(node), parent, len(held), len(below), leaves[node], saved[node], ends))
    return nodes


@pytest.mark.parametrize("block", [3, 500_000])
def test_trie_equals_plain_version(spark, block):
    pick = random.Random(6)
    turns = [("user", "é" * k) for k in range(3)] + [("assistant", "x"), ("userx", ""), ("user", "x")]
    rows = [(i * 40_000 - 90_000, tuple(pick.choices(turns, k=pick.choice([0, 1, 2, 3, 3, 9])))) for i in range(150)]
    rows += [(i, (turns[0],) * 5) for i in range(1, 200)] + [(10**12, (turns[0],) * 4)]
    table = spark.createDataFrame([(i, list(t), "x") for i, t in rows], "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth STRING")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.build_trie(table.repartition(4), block).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(rows)


def test_trie_of_odd_rows(spark):
    schema = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
    rows = [(5, None), (4, []), (3, [(None, "a")]), (3, [("", "a")]), (None, [("", "a")])]
    found = {r.depth: r for r in prefix_trie.build_trie(spark.createDataFrame(rows, schema)).collect()}
    assert (found[0].conv_id, found[0].n_convs, found[0].n_children) == (3, 5, 1)
    assert found[0].ends_sha256 == sha256(b"4,5").hexdigest() and found[1].ends_sha256 == sha256(b"3,3").hexdigest()
    assert (found[1].n_convs, found[1].saved_tokens) == (3, 2)
    assert prefix_trie.build_trie(spark.createDataFrame([], schema)).count() == 0


def test_composed_transducer_does_both_steps():
    pick, symbols = random.Random(7), "abc"
    make = lambda: Transducer({(s, x): (pick.choice("pqr"), pick.choice(symbols), pick.choice([0.5, 1, 2])) for s in ("start", *"pqr") for x in symbols if pick.random() < 0.8})
    for _ in range(30):
        first, second = make(), make()
        text = pick.choices(symbols, k=12)
        between = list(first.run(text))
        want = [(y, v * w) for (_, v), (y, w) in zip(between, second.run(x for x, _ in between))]
        assert list(compose(first, second, symbols).run(text)) == want


def test_clauses_weigh_more_than_words():
    lexicon = toxicity.Lexicon(dict.fromkeys(toxicity.INSULTS.split(), 3.0))
    weight = lambda text: toxicity.match_clauses(text, lexicon)[2]
    assert weight("You are an idiot.") > weight("An idiot.") > weight("He said an idiot came.") > 0
    assert weight("He is not an idiot.") < weight("An idiot.") / 2
    assert weight("I will kill you") > 0 and weight("I will not kill you") == 0 and weight("to kill time") == 0
    assert weight("Not now. An idiot.") == weight("An idiot.")
    assert weight(None) == weight("") == weight("kind words for you") == 0


def test_toxicity_of_held_out_texts(spark):
    pick = random.Random(9)
    plain = [f"{a}{b}" for a in ("ma", "lo", "ti", "ru") for b in ("ne", "ka", "sol", "ver", "dim")]

    def text(toxic: bool) -> str:
        words = pick.choices(plain, k=60)
        for _ in range(4 * toxic):
            words.insert(pick.randrange(60), "grumbo" + pick.choice(["l", "st", "ren", "x"]))  # an insult no list has
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0), "x") for i in range(500)] + [(500, None, 0, "x"), (501, "", None, "x"), (502, "calm " * 50_000, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, label INT, score STRING")
    model = toxicity.train(docs.where("doc_id < 300"))
    scored = toxicity.add_score(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert all((found[i] >= 0.7) == (i % 5 == 0) for i in range(300, 500)) and max(found[i] for i in (500, 501, 502)) < 0.3
    untrained = toxicity.add_score(docs.limit(0), toxicity.train(docs.limit(0)))
    assert untrained.count() == 0
