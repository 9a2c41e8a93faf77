"""Texts as token ids in bit-packed files.

Each file holds the documents of one range of ids, in order. A token takes as many
bits as the vocabulary needs. Tokens lie in blocks of ``BLOCK_TOKENS``, each starting
at a byte, so any stretch is found and unpacked by a few NumPy operations:

    blocks | document ids (int64) | first token of each document, and the end (int64)
    | first byte of each block, and the end (int64) | bits, documents, tokens, blocks (int64)

Edge cases: a null text counts as an empty one, which is only its end token. Rows with
a null or repeated id are documents of their own, nulls first. An empty table gives no
document.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm.files import create_file, open_file
from paysift.llm.tables import write_once
from paysift.llm.words import hash_spans, text_slices, utf8

BLOCK_TOKENS = 1 << 16
END_TOKEN = 2
READ_DOCUMENTS = 4096
_CACHED_PIECES = 2_000_000
_JOINED_PIECES = 2_000
_NO_ID = -(2**63)
_FOOTER = 4 * 8

_OTHER_SPACE = re.compile(r"[^\S \n]|[\x1c-\x1f]")


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each piece, and the bounds of each text's pieces.

    A piece runs up to the next blank or line break that follows other characters.
    Byte-level tokenizers never join characters across such a place.
    """
    blank = (data == 32) | (data == 10)
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts, len(data))[1:], np.searchsorted(starts, bounds)


class Encoder:
    """Token ids of texts by a byte-level tokenizer, remembering the pieces it has met.

    Pieces are looked up by a 64-bit hash. New ones are encoded together, as one long text
    per call; a token's length in bytes tells where each piece ends in the result.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = added.get(i, len(token))  # a character stands for a byte
        self.hashes, self.ids, self.bounds = np.zeros(0, np.uint64), np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _append(self, ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        self.ids = np.concatenate([self.ids, *ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])

    def _learn(self, pieces: list[str]) -> tuple[list[int], int]:
        """Append the ids of new pieces; returns their order, and how many may be kept.

        Those with other white space come last, without ids: their texts are encoded whole.
        """
        joined, alone, odd = [], [], []
        for i, piece in enumerate(pieces):
            if _OTHER_SPACE.search(piece):
                odd.append(i)
            elif piece[0] in " \n" and piece[-1] not in " \n":
                joined.append(i)
            else:
                alone.append(i)
        ids, sizes = [], [np.zeros(0, np.int64)]
        for low in range(0, len(joined), _JOINED_PIECES):
            part = [pieces[i] for i in joined[low : low + _JOINED_PIECES]]
            ids.append(self._encode("".join(part)))
            ends = np.cumsum(self.lengths[ids[-1]])
            cuts = np.searchsorted(ends, np.cumsum([len(x.encode()) for x in part])) + 1
            sizes.append(np.diff(cuts, prepend=0))
        single = [self._encode(pieces[i]) for i in alone]
        sizes.append(np.array([len(x) for x in single] + [0] * len(odd), np.int64))
        self._append(ids + single, sizes)
        return joined + alone + odd, len(joined) + len(alone)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text's."""
        data, text_bounds = utf8(texts)
        starts, ends, pieces = split_pieces(data, text_bounds)
        hashes, n_known = hash_spans(data, starts, ends, fold_case=False), len(self.hashes)
        at = pc.index_in(pa.array(hashes), pa.array(self.hashes)).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        found, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        raw, first = data.tobytes(), new[first]
        order, n_kept = self._learn([raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at[new] = n_known + place[which]
        odd = np.flatnonzero(at >= n_known + n_kept)
        if len(odd):
            owners, empty = np.unique(np.searchsorted(pieces, odd, "right") - 1), at[odd[0]]
            whole = [self._encode(raw[text_bounds[i] : text_bounds[i + 1]].decode()) for i in owners]
            for k, i in enumerate(owners):
                at[pieces[i] : pieces[i + 1]] = empty
                at[pieces[i]] = n_known + len(order) + k
            self._append(whole, [np.array([len(x) for x in whole], np.int64)])
        total = np.append(0, np.cumsum(self.bounds[at + 1] - self.bounds[at]))
        ids = self.ids[np.repeat(self.bounds[at] - total[:-1], np.diff(total)) + np.arange(total[-1])]
        if n_known < _CACHED_PIECES:  # frequent pieces come early
            self.hashes = np.append(self.hashes, found[order[:n_kept]])
        self.bounds = self.bounds[: len(self.hashes) + 1]
        self.ids = self.ids[: self.bounds[-1]]
        return ids, total[pieces]


@cache
def load_encoder(path: str) -> Encoder:
    """One encoder per worker process, which keeps its pieces from task to task."""
    return Encoder(path)


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    whole = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(whole[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", n).astype("<u4")
    whole = np.zeros((n, 32), np.uint8)
    whole[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(whole, axis=1).view(">u4").ravel().astype("<u4")


class TokenFile:
    """Random access to one file."""

    def __init__(self, uri: str) -> None:
        self.file = open_file(uri)
        size = self.file.size()
        self.bits, self.n_docs, self.n_tokens, n_blocks = self._numbers(size - _FOOTER, 4).tolist()
        tables = size - _FOOTER - 8 * (2 * self.n_docs + 1 + n_blocks + 1)
        self.ids = self._numbers(tables, self.n_docs)
        self.starts = self._numbers(tables + 8 * self.n_docs, self.n_docs + 1)
        self.blocks = self._numbers(tables + 8 * (2 * self.n_docs + 1), n_blocks + 1)

    def _numbers(self, at: int, n: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(8 * n), "<i8")

    def tokens(self, low: int, high: int) -> np.ndarray:
        """The ids of tokens ``low`` to ``high`` of the file."""
        found = [np.zeros(0, "<u4")]
        for block in range(low // BLOCK_TOKENS, -(-high // BLOCK_TOKENS)):
            first = block * BLOCK_TOKENS
            self.file.seek(int(self.blocks[block]))
            data = self.file.read(int(self.blocks[block + 1] - self.blocks[block]))
            ids = unpack(data, self.bits, min(BLOCK_TOKENS, self.n_tokens - first))
            found.append(ids[max(low - first, 0) : high - first])
        return np.concatenate(found)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text: str = "text", end_token: int = END_TOKEN) -> DataFrame:
    """Write all texts to ``folder`` in ascending order of ids.

    Returns the list of files: ``part`` (their order), ``path``, ``n_docs``, ``n_tokens``.
    """
    bits = max(1, (Tokenizer.from_file(tokenizer).get_vocab_size() - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, sizes, blocks = load_encoder(tokenizer), [], [], [0]
        left = np.zeros(0, "<u4")
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.ids"
        with create_file(path) as out:

            def add(ids: np.ndarray) -> None:
                packed = pack(ids, bits)
                out.write(packed)
                blocks.append(blocks[-1] + len(packed))

            for batch in text_slices(batches, "text"):
                ids, bounds = encoder.encode(batch["text"])
                doc_ids.append(batch["id"].fill_null(_NO_ID).to_numpy())
                sizes.append(np.diff(bounds) + 1)
                left = np.concatenate([left, np.insert(ids, bounds[1:], end_token)])
                full = len(left) - len(left) % BLOCK_TOKENS
                for at in range(0, full, BLOCK_TOKENS):
                    add(left[at : at + BLOCK_TOKENS])
                left = left[full:]
            if len(left):
                add(left)
            starts = np.cumsum(np.concatenate([[0], *sizes]), dtype="<i8")
            n_docs, n_tokens = len(starts) - 1, int(starts[-1])
            for table in (np.concatenate([np.zeros(0, "<i8"), *doc_ids]), starts, blocks, [bits, n_docs, n_tokens, len(blocks) - 1]):
                out.write(np.asarray(table, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    return write_once(rows.mapInArrow(write, "part long, path string, n_docs long, n_tokens long"), "token-files")


def _read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Document ids, bounds and tokens, about a million tokens or one document at a time,
    and how many tokens lie before."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        file = TokenFile(row["path"])
        low, high = row["low"], row["high"]
        while low < high:
            end = min(high, max(low + 1, int(np.searchsorted(file.starts, file.starts[low] + (1 << 20), "right")) - 1))
            starts = file.starts[low : end + 1]
            yield file.ids[low:end], starts - starts[0], file.tokens(int(starts[0]), int(starts[-1])), int(starts[0]) + row["start"]
            low = end


def read_tokens(spark: SparkSession, files: DataFrame, id_col: str = "doc_id", checksums: bool = False) -> DataFrame:
    """Per document: its id, ``start`` (tokens of all documents before it) and ``tokens``.

    With ``checksums``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit
    integers) take the place of the tokens.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # a row per file
    low = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_docs") - 1, F.lit(READ_DOCUMENTS).cast("long")))
    stretches = files.select("path", "n_docs", before.alias("start")).where("n_docs > 0").select("path", "n_docs", "start", low.alias("low"))
    high = F.least("n_docs", F.col("low") + READ_DOCUMENTS).alias("high")
    stretches = write_once(stretches.select("path", "low", high, "start"), "token-stretches")
    tasks = min(stretches.count(), 16 * spark.sparkContext.defaultParallelism)  # each takes several stretches

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds, tokens, before in _read_stretches(batches):
            columns = {id_col: pa.array(ids, mask=ids == _NO_ID), "start": pa.array(bounds[:-1] + before)}
            if checksums:
                columns["n_tokens"] = pa.array(np.diff(bounds))
                columns["ids_crc32"] = pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
            else:
                columns["tokens"] = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(tokens.view("<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    kinds = "n_tokens long, ids_crc32 long" if checksums else "tokens array<int>"
    return stretches.repartition(max(1, tasks)).mapInArrow(read, f"{id_col} long, start long, {kinds}")
