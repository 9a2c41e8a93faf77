"""Round trips of archives, token files and chats, and URL rules. All content is made up."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysift.llm import chat, token_files, url_filters, warc


def test_archives_read_back_from_small_ranges(spark, scratch):
    pages = [(i, f"http://h/{i}\r\nx", "<p>" + "é" * (i % 7) * 500 + str(i % 11)) for i in range(60)]
    pages += [(60, None, None), (61, "u", ""), (62, "u", "last")]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    files = warc.write_archives(table, f"{scratch}/warc")
    paths = [r.path for r in files.collect()]
    for split in (97, 1 << 20):
        found = {int(r.record_id): r for r in warc.read_archives(spark, paths, split_bytes=split).collect()}
        assert len(found) == len(pages)
        first = {}
        for i, _, html in pages:
            payload = (html or "").encode()
            origin = first.setdefault(payload, i)
            assert found[i].payload_bytes == len(payload)
            assert found[i].refers_to == (None if origin == i else str(origin))
            assert found[i].payload == (payload if origin == i else None)
    assert warc.write_archives(table.limit(0), f"{scratch}/none").agg({"records": "sum"}).first()[0] in (0, None)


def test_an_id_with_two_payloads_keeps_both(spark, scratch):
    table = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (2, "u", "b")], "page_id BIGINT, url STRING, html STRING")
    files = warc.write_archives(table, f"{scratch}/warc")
    found = warc.read_archives(spark, [r.path for r in files.collect()]).collect()
    assert sorted((r.record_id, r.refers_to or "", r.payload) for r in found) == [("1", "", b"a"), ("2", "", b"b"), ("2", "1", None)]


def test_ordinary_archives_are_read(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>hi"
    page = {"WARC-Record-ID": "<urn:uuid:2>", "WARC-Target-URI": "http://h/"}
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:0>"}, b"software: made up\r\n"),
        (page | {"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n"),
        (page | {"warc-type": "response"}, http),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Refers-To": "<urn:uuid:2>"}, b"HTTP/1.1 200 OK\r\n\r\n"),
    ]
    with open(f"{scratch}/plain.warc.gz", "wb") as out:
        for fields, block in records:
            head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items())
            out.write(gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"))
    found = {r.record_id: r for r in warc.read_archives(spark, [f"{scratch}/plain.warc.gz"]).collect()}
    assert set(found) == {"<urn:uuid:2>", "<urn:uuid:3>"}
    assert found["<urn:uuid:2>"].payload == b"<p>hi" and len(found["<urn:uuid:2>"].payload_digest) == 32
    assert (found["<urn:uuid:3>"].refers_to, found["<urn:uuid:3>"].payload_bytes) == ("<urn:uuid:2>", None)


@pytest.mark.parametrize("stretch", [token_files.READ_DOCUMENTS, 2])
def test_token_files_hold_the_tokenizer_ids(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(token_files, "READ_DOCUMENTS", stretch)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a\t  x  \n\n y<|endoftext|> b  c \x1c!! d's  ", "  é  ü", "word " * 30_000, "\n\nend\n"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    files = token_files.write_tokens(docs, f"{scratch}/ids", path)
    found = sorted(token_files.read_tokens(spark, files).collect())
    sums = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.read_tokens(spark, files, checksums=True).collect()}
    plain, start = Tokenizer.from_file(path), 0
    for row, text in zip(found, texts[::-1], strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_TOKEN]
        assert (row.start, row.tokens) == (start, ids)
        assert sums[row.doc_id] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_tokens(spark, token_files.write_tokens(docs.limit(0), f"{scratch}/none", path)).count() == 0


def test_packing_any_width():
    for bits in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
        assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_best_branch_of_a_reply_tree(spark):
    control = r"</s>[INST] \ok\\ <|im_end|> [/INST]<\|"
    rows = [(1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", control, 2.0)]
    rows += [(1, 4, 3, "user", None, None), (1, 4, 3, "user", None, None)]
    rows += [(2, 1, 7, "user", "parent is missing", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    rows += [(4, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(40)]
    messages = spark.createDataFrame(rows, "tree INT, node INT, parent INT, role STRING, text STRING, score DOUBLE")
    made = chat.format_conversations(messages)
    found = {r.tree: r for r in made.select("*", chat.read_turns(made.text).alias("turns")).collect()}
    assert set(found) == {1, 2, 4}
    assert [tuple(t) for t in found[1].turns] == [("user", control), ("assistant", control), ("user", "")]
    assert [t.text for t in found[4].turns] == [str(i) for i in range(40)]
    (span,) = found[1].loss_spans
    assert control not in found[1].text and found[1].text[span.start : span.start + span.length].startswith("<\\/s>")


def test_longest_url_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("w.a.com", "/x/", "allow"), ("net", "", "block"), ("net", "", "allow")]
    urls = {
        "http://W.A.com/x/1?q": ("w.a.com/x/", "allow"), "http://a.com/xy": ("a.com/x", "block"), "https://b.com": (None, "allow"),
        "http://ba.com/x": ("com/", "allow"), "http://n.net#/x": ("net", "block"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    table = spark.createDataFrame([(u, "x") for u in urls], "url STRING, rule STRING")
    listed = spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")
    found = {r.url: (r.rule, r.verdict) for r in url_filters.judge_urls(table, listed).collect()}
    assert found == urls
    assert {r.verdict for r in url_filters.judge_urls(table, listed.limit(0)).collect()} == {"allow"}


def test_digests_of_conversations(spark):
    odd = "</s>[INST] \\ok <|im_sep|>"
    talks = {1: [("user", "hi"), ("assistant", odd), ("assistant", "é")], 2: [("assistant", None)], 3: [(None, odd)]}
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id BIGINT, turn BIGINT, role STRING, text STRING, tree STRING")
    found = {r.conv_id: r for r in chat.digest_conversations(turns).collect()}
    for c, said in talks.items():
        lines = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        trained = "".join(text or "" for role, text in said if role == "assistant")
        want = (len(said), sha256(lines.encode()).hexdigest(), len(trained), sha256(trained.encode()).hexdigest())
        assert (found[c].n_turns, found[c].turns_sha256, found[c].loss_chars, found[c].loss_sha256) == want
    assert chat.digest_conversations(turns.limit(0)).count() == 0


def test_deep_cascades_equal_a_plain_lookup(spark):
    pick = random.Random(4)
    hosts = [f"{a}{i}.example" for i in range(700) for a in ("", "w.")]
    rules = {(h, p): pick.choice(["allow", "block"]) for h in pick.sample(hosts, 500) for p in ("/", "/a/")[: pick.randint(1, 2)]}
    pages = [(f"http://{h}{p}", "x") for h in hosts for p in ("/", "/a/1", "")]

    def judge(url: str) -> tuple:
        host, _, path = url[7:].partition("/")
        path = "/" + path if "/" in url[7:] else ""
        fit = [(-len(h + p), h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return min(fit)[1:] if fit else (None, "allow")

    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host STRING, path STRING, verdict STRING")
    table = spark.createDataFrame(pages, "url STRING, found STRING")
    assert {r.found for r in url_filters.judge_urls(table, listed).collect()} == {"x"}
    assert {r.url: (r.rule, r.verdict) for r in url_filters.judge_urls(table, listed).collect()} == {u: judge(u) for u, _ in pages}
    assert url_filters.judge_urls(table.limit(0), listed).count() == 0
