"""Aligning two tokenizers' tokens of the same texts.

Tokenizer A is a byte-level one, which gets a blank before each text; B is a piece tokenizer
that adds this blank itself. Both then cover the same bytes. A merge-as-of join by document
finds, for the start of every token, the token of the other side that covers it; both
directions together give every pair of tokens that overlap. Where tokens of both sides end
at the same byte, a group ends: the smallest parts of the text that both can exchange.

How often two ids are linked in the whole corpus tells which token of A fits a token of B
best. Texts are aligned in blocks of some million links. Each block counts its distinct pairs
of ids before they are shuffled, and gets the counts of these pairs back.

Edge cases: a null or empty text has no tokens. Nor has a text that a tokenizer doesn't give
back byte by byte. Repeated rows are aligned and counted each. An empty table gives an
empty result. Other columns of the input are left out, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysift.llm.tables import write_once
from paysift.llm.token_files import Encoder
from paysift.llm.words import per_text, text_slices

BLOCK_LINKS = 2_000_000
ALIGNED_BYTES = 1 << 20  # of text at once: tokens take some hundred times the memory
BLANK = "\u2581"  # stands for a blank in pieces

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_ALIGNED = f"block long, {_DOCUMENTS}, links binary, place int, a int, b int, n int"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_ROWS = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in _ALIGNED.split(", "))])


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: visible Latin-1 ones for
    themselves, and those from U+0100 on for the other bytes in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Side:
    """A tokenizer: the ids of texts, and the bytes that each id stands for."""

    def __init__(self, encoder: Encoder, entries: list[bytes]) -> None:
        self.encoder, self.entries = encoder, np.array(entries, object)
        self.lengths = np.array([len(e) for e in entries])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which begin with a blank, and the bounds of each text's ids."""
        return self.encoder.encode(texts)

    def covers(self, ids: np.ndarray, text: str) -> bool:
        return b"".join(self.entries[ids]) == text.encode()


class PieceEncoder(Encoder):
    """Encodes and remembers pieces of texts with a piece tokenizer, whose entries have blanks only in front."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self.hashes, self.ids, self.bounds = np.zeros(0, np.uint64), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> tuple[list[int], int]:
        # after a line break, the tokenizer adds no blank; it gives an added blank and the break first
        ids = [np.array(found[2:], "<u4") for found in self.model.encode(["\n" + p for p in pieces], num_threads=1)]
        self._append(ids, [np.array([len(x) for x in ids], np.int64)])
        return list(range(len(pieces))), len(pieces)


def byte_tokens(path: str) -> Side:
    encoder, letters = Encoder(path), byte_letters()
    encoder.tokenizer.encode_special_tokens = True  # their strings in a text are text
    entries = [b""] * encoder.tokenizer.get_vocab_size()
    for entry, i in encoder.tokenizer.get_vocab().items():
        entries[i] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
    return Side(encoder, entries)


def piece_tokens(path: str) -> Side:
    model = SentencePieceProcessor(model_file=path)
    pieces, byte = [model.id_to_piece(i) for i in range(model.get_piece_size())], re.compile("<0x([0-9A-F]{2})>")
    if any("\n" in p or BLANK in p.lstrip(BLANK) for p in pieces):
        raise ValueError(f"{path} has pieces that reach over blanks or line breaks")
    return Side(PieceEncoder(model), [bytes([int(m[1], 16)]) if (m := byte.fullmatch(p)) else p.replace(BLANK, " ").encode() for p in pieces])


@cache
def _load(byte_path: str, piece_path: str) -> tuple[Side, Side]:
    """One pair of tokenizers per worker process."""
    return byte_tokens(byte_path), piece_tokens(piece_path)


@cache
def _written(ids: int) -> np.ndarray:
    """Every id in decimal, followed by each of the three marks."""
    return np.array([b"%d%c" % (i, mark) for i in range(ids) for mark in b",|;"], object)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Each of ``tokens`` with the one of ``others`` that covers its first byte."""
    return pd.merge_asof(tokens, others, on="start", by="doc")


class Alignment:
    """Links and groups of some texts, whose tokens lie one after the other at byte offsets."""

    def __init__(self, a: Side, b: Side, texts: list[str | None]) -> None:
        texts = [" " + t if t else "" for t in texts]
        column, self.n = pa.array(texts, pa.string()), len(texts)
        found = [side.encode(column) for side in (a, b)]
        kept = np.array([all(side.covers(ids[at[i] : at[i + 1]], t) for side, (ids, at) in zip((a, b), found)) for i, t in enumerate(texts)], bool)
        (self.a, self.a_ends, self.a_bounds), (self.b, self.b_ends, self.b_bounds) = (
            self._tokens(*f, kept, side, name) for f, side, name in zip(found, (a, b), "ab")
        )

    @staticmethod
    def _tokens(ids: np.ndarray, bounds: np.ndarray, kept: np.ndarray, side: Side, name: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        counts = np.diff(bounds)
        ids, counts = ids[np.repeat(kept, counts)].astype(np.int64), counts * kept
        sizes = side.lengths[ids]
        ends = np.cumsum(sizes)
        tokens = pd.DataFrame({"start": ends - sizes, "doc": np.repeat(np.arange(len(kept)), counts), name: ids})
        return tokens, ends, np.append(0, np.cumsum(counts))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Both ids (``a << 32 | b``) of every pair of overlapping tokens, text by text, and each text's bounds."""
        inner = self.b[~np.isin(self.b["start"], self.a["start"])]  # pairs with equal starts are found from the side of a
        found = pd.concat([covering(self.a, self.b), covering(inner, self.a)])
        docs = found["doc"].to_numpy()
        order = np.argsort(docs, kind="stable")
        return (found["a"].to_numpy() << 32 | found["b"].to_numpy())[order], np.append(0, np.cumsum(np.bincount(docs, minlength=self.n)))

    def groups(self) -> tuple[np.ndarray, list[bytes]]:
        """The number of groups of every text, and the groups written as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = np.isin(self.a_ends, self.b_ends), np.isin(self.b_ends, self.a_ends)
        first_a, first_b = (np.append(0, np.flatnonzero(x) + 1) for x in (last_a, last_b))  # of each group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(last_a) + len(last_b), np.int64)
        written[np.arange(len(last_a)) + first_b[group_a]] = self.a["a"] * 3 + last_a
        written[np.arange(len(last_b)) + first_a[group_b + 1]] = self.b["b"] * 3 + 2 * last_b
        words, cuts = _written(1 << int(written.max(initial=0) // 3).bit_length()), self.a_bounds + self.b_bounds
        n_groups = per_text(last_a, self.a_bounds)
        return n_groups, [b"".join(words[written[a:b]])[:-1] for a, b in zip(cuts, cuts[1:])]


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", digests: bool = False) -> DataFrame:
    """Rows of documents and rows of pairs of ids, by block; use ``documents`` and ``pair_counts`` on it.

    ``groups`` holds each document's groups, or with ``digests`` their SHA-256 in hex.
    """
    def rows(n: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ROWS], schema=_ROWS)

    def block(number: int, held: list[tuple[dict, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        place, pairs = pd.factorize(np.concatenate([h[2] for h in held]))
        place, times, at = place.astype(np.int32), np.bincount(place), 0
        for columns, bounds, _ in held:
            cells = [place[at + a : at + b].tobytes() for a, b in zip(bounds, bounds[1:])]
            at += bounds[-1]
            yield rows(len(cells), columns | {"block": np.full(len(cells), number), "links": cells})
        yield rows(len(pairs), {"block": np.full(len(pairs), number), "place": np.arange(len(pairs)), "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": times})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", ALIGNED_BYTES):
            found = Alignment(*_load(byte_path, piece_path), batch["text"].to_pylist())
            (links, bounds), (n_groups, groups) = found.links(), found.groups()
            written = [sha256(g).hexdigest() if g and digests else g.decode() for g in groups]
            held.append(({"doc_id": batch["doc_id"], "n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": n_groups, "n_links": np.diff(bounds), "groups": written}, bounds, links))
            size += len(links)
            if size >= BLOCK_LINKS:
                yield from block(number, held)
                held, size, number = [], 0, number + 1
        if held:
            yield from block(number, held)

    return write_once(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(align, _ALIGNED), "aligned-tokens")


def documents(aligned: DataFrame) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` of every document."""
    return aligned.where("place IS NULL").select("doc_id", *COUNTS, "groups")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often ids ``a`` and ``b`` are linked (``count``), and whether no other ``a`` is linked more often with this ``b``."""
    counts = write_once(aligned.where("place IS NOT NULL").groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # at most a row per piece of the vocabulary
    return counts.join(F.broadcast(most), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``documents``, with ``n_best`` (links that are best for their ``b``) and ``count_sum`` (summed counts of all links)."""

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        place = pairs["place"].to_numpy()
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links = [np.frombuffer(x.as_buffer(), np.int32) for x in docs["links"]]
        sums = {"n_best": [int(best[x].sum()) for x in links], "count_sum": [int(count[x].sum()) for x in links]}
        return pa.table({c: docs[c] for c in ("doc_id", *COUNTS, "groups")} | {c: pa.array(v, pa.int64()) for c, v in sums.items()})

    pairs = aligned.where("place IS NOT NULL").select("block", "place", "a", "b").join(pair_counts(aligned), ["a", "b"])
    pairs = pairs.select(F.col("block").alias("block_of_pair"), "place", "count", "best")
    docs = aligned.where("place IS NULL").select("block", "doc_id", *COUNTS, "groups", "links")
    return docs.groupBy("block").cogroup(pairs.groupBy("block_of_pair")).applyInArrow(add_up, f"{_DOCUMENTS}, n_best long, count_sum long")
