"""Pack tokenized documents into training sequences of one length, with balanced cost.

The cost of a piece of n tokens is estimated as linear work plus attention work that grows with
its square. Within a shard of documents, pieces are placed from the most expensive down, each
into the cheapest sequence that has room for it; if none has, it is cut at the room of the
cheapest one. The room of all sequences together is exactly the tokens of the shard: full
sequences, and a rest split into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
SHARD_TOKENS = 1_000_000
LINEAR_COST = 1.0
# Attention between all pairs of a piece costs as much as the linear part at 2,048 tokens.
SQUARE_COST = 1 / 2048
END_OF_TEXT = 0

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
ROW = "doc_id long, start long, tokens array<int>, doc_tokens long, sequence_id long, offset long"


class Tokenizer:
    """Byte-level BPE ids of texts; special tokens in a text count as ordinary characters."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # Without white space in a row, a pattern that needs no look-ahead splits alike, faster.
        self.exact = tiktoken.Encoding("exact", pat_str=SPLIT + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT + r"|\s", mergeable_ranks=ranks, special_tokens={})
        self.spaces = re.compile(r"\s\s")

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text, closed by ``END_OF_TEXT``."""
        found = (self.exact if self.spaces.search(text) else self.plain).encode_ordinary(text)
        found.append(END_OF_TEXT)
        return np.array(found, np.int32)


def room(tokens: int, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Lengths of the sequences that hold exactly so many tokens: full ones, then powers of two."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], np.int64)


def pack(lengths: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) rows.

    Every token lies in exactly one piece, pieces fill each sequence from 0 without gaps, and no
    sequence has room left. Equally expensive documents are placed in their order.
    """
    free = room(int(lengths.sum()), length)
    used = np.zeros(len(free), np.int64)
    cost = np.zeros(len(free))
    out = []
    full, n_full = 0, int((free == length).sum())

    def place(doc: int, start: int, n: int, to: int) -> None:
        out.append((doc, start, n, to, int(used[to])))
        used[to] += n
        free[to] -= n
        cost[to] = np.inf if free[to] == 0 else cost[to] + LINEAR_COST * n + SQUARE_COST * n * n

    rest = []
    for doc, n in enumerate(lengths.tolist()):  # what fills sequences alone costs the same anywhere
        start = 0
        while n - start >= length and full < n_full:
            place(doc, start, length, full)
            start, full = start + length, full + 1
        if n > start:
            rest.append((n - start, doc, start))
    queue = deque(sorted(rest, key=lambda x: -x[0]))
    while queue:
        n, doc, start = queue.popleft()
        while n:
            fits = free >= n
            to = int(np.where(fits, cost, np.inf).argmin())
            if not fits[to]:
                to = int(cost.argmin())
            part = min(n, int(free[to]))
            place(doc, start, part, to)
            start, n = start + part, n - part
    return out


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every document and pack all tokens: one row per piece, with its ``tokens``.

    ``start`` counts the document's tokens before the piece, ``offset`` those before it in its
    sequence, ``doc_tokens`` all of the document with the closing token. Null and empty texts are
    the closing token alone. Repeated rows are packed row by row; other columns are dropped.
    Each task packs shards of about ``SHARD_TOKENS`` tokens as it reads them, so memory stays
    bounded and nothing is shuffled. The folder of the vocabulary defaults to ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def packed(ids: list, texts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(t) for t in texts])
        pieces = pack(lengths, length)
        doc, start, n, sequence, offset = np.array(pieces, np.int64).T
        ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
        tokens = np.concatenate([texts[d][s : s + k] for d, s, k, _, _ in pieces])
        columns = [
            pa.array([ids[d] for d in doc], pa.int64()),
            pa.array(start),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
            pa.array(lengths[doc]),
            pa.array(sequence + first),
            pa.array(offset),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(folder)
        first = TaskContext.get().partitionId() << 33  # sequences of different tasks never share an id
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(tokenizer.ids(text.as_py() or ""))
                size += len(texts[-1])
                if size >= SHARD_TOKENS:
                    out, first = packed(ids, texts, first)
                    yield out
                    ids, texts, size = [], [], 0
        if ids:
            yield packed(ids, texts, first)[0]

    return docs.select("doc_id", "text").mapInArrow(run, ROW)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and CRC-32 of their tokens (little-endian, 32 bits each)
    instead of the tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            at = tokens.offsets.to_numpy()
            flat = tokens.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at, at[1:], strict=False)]
            kept = {name: batch.column(name) for name in ("doc_id", "start", "doc_tokens", "sequence_id", "offset")}
            yield pa.RecordBatch.from_pydict({**kept, "length": pa.array(np.diff(at).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})

    schema = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, length long, ids_crc32 long"
    return pieces.mapInArrow(run, schema).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.col("offset"))
