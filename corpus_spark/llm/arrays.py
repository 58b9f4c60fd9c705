"""NumPy views of Arrow text columns, and hashes of the words and word n-grams in them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, so that temporary arrays stay small.
SLICE_BYTES = 250_000
# An odd base and its inverse modulo 2^64, for hashes of byte ranges from one running sum.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them (null: empty)."""
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    size = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together; a longer text makes a range alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in order, and the number of words of each text.

    A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters count
    alike in either case.
    """
    n = len(data)
    codes = np.arange(256)
    wordlike = (codes >= 128) | np.isin(codes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    values = np.where(wordlike, mix(folded + np.uint64(1)), np.uint64(0))
    inside = wordlike[data]
    edge = np.zeros(n + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:n] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, n), out=running[1:])
    words = mix((running[ends] - running[starts]) * powers(BASE_INVERSE, n)[starts]) if n else starts.astype(np.uint64)
    return words, np.diff(np.searchsorted(starts, offsets))


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``n`` words, in order, and the number of runs of each text.

    A text of fewer words has one run that holds them all; a text without words has none.
    """
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    ends = np.cumsum(counts)
    firsts = ends - counts
    runs = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    at = np.repeat(firsts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    last = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    for k in range(n):
        out += np.where(at + k < last, padded[at + k], np.uint64(0)) * weights[k]
    return mix(out), runs
