"""Document fingerprints that add up over paragraphs.

The fingerprint of a text is the sum of one wide vector per paragraph (line), modulo a power of
two. So it does not depend on the order of paragraphs, and a paragraph is put in or taken out by
adding or subtracting its vector, without the rest of the text. A vector has two parts:

* ``EXACT`` lanes of a cryptographic hash of the paragraph, which tell different texts apart, and
* ``ALIKE`` lanes to which every 8-byte window of the paragraph adds or subtracts one. Their
  cosine estimates the share of windows that two texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import mix, slices, text_bytes

EXACT = 8
ALIKE = 128
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def vectors(texts: pa.Array) -> np.ndarray:
    """One row of ``EXACT + ALIKE`` lanes (modulo 2^32) per text; null counts as empty."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), EXACT + ALIKE), np.uint32)
    for first, last in slices(offsets):
        out[first:last] = _slice_vectors(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
    return out


def _slice_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n, texts = len(data), len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate((breaks, offsets[1:])))  # one paragraph more than breaks in each text
    counts = np.diff(np.searchsorted(breaks, offsets)) + 1
    owner = np.repeat(np.arange(texts), counts)
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts[np.cumsum(counts)[:-1]] = offsets[1:-1]
    out = np.zeros((texts, EXACT + ALIKE), np.uint64)

    raw = data.tobytes()
    digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=4 * EXACT).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
    np.add.at(out[:, :EXACT], owner, np.frombuffer(digests, "<u4").reshape(-1, EXACT).astype(np.uint64))

    if n:
        padded = np.concatenate((data, np.zeros(16, np.uint8)))
        windows = np.empty(n + 8, np.uint64)
        for k in range(8):
            windows[k::8] = padded[k : k + (n + 15 - k) // 8 * 8].view("<u8")[: len(windows[k::8])]
        windows = windows[:n]
        for left in range(1, 8):  # windows end with their paragraph
            at = ends - left
            windows[at[at >= starts]] &= np.uint64((1 << 8 * left) - 1)
        hashed = mix(windows)
        cell = np.repeat(np.arange(texts) * ALIKE, np.diff(offsets)) + (hashed >> np.uint64(57)).astype(np.int64)
        sign = (hashed & np.uint64(1)).astype(np.float64) * 2 - 1
        sign[breaks] = 0
        sums = np.bincount(cell, sign, texts * ALIKE).reshape(texts, ALIKE)
        out[:, EXACT:] = sums.astype(np.int64).view(np.uint64)
    return out.astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common content, row by row, from 0 to 1; 1 for equal fingerprints."""
    x, y = (v[:, EXACT:].view(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.clip((x * y).sum(1) / np.where(size == 0, 1, size), 0, 1)
    return np.where((a == b).all(1), 1.0, cosine)


def encode(vectors_: np.ndarray) -> list[str]:
    """Fingerprints as text (base 64 of the lanes, little-endian)."""
    return [base64.b64encode(row.astype("<u4").tobytes()).decode() for row in vectors_]


def decode(fingerprints: list[str]) -> np.ndarray:
    return np.array([np.frombuffer(base64.b64decode(x), "<u4") for x in fingerprints], np.uint32)


def edit(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_reading_order(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents dealt by ranges of ``doc_id`` and sorted; each range ends with the first
    document of the next one (``extra``), and the last range with the first of all.

    The bounds are ids that occur, so every range is filled and begins with its bound. Each text
    is shuffled once. Null ids come first.
    """
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    places = docs.select("place")
    found = places.where("place > double('-inf')").approxQuantile("place", [k / partitions for k in range(1, partitions)], 0.1 / partitions) if partitions > 1 else []
    least = places.agg(F.min("place")).first()[0]
    bounds = sorted({x for x in found if least is not None and x > least})
    n = len(bounds) + 1
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        docs = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(docs).withColumn("range", F.col("range").cast("int"))
    else:
        docs = docs.withColumn("range", F.lit(0))
    first = F.col("place").isin([*bounds, least]) if least is not None else F.lit(False)
    own = F.struct(F.col("range").alias("at"), F.lit(False).alias("extra"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(n)).cast("int").alias("at"), F.lit(True).alias("extra"))
    return (
        docs.select("doc_id", "text", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))).alias("to"))
        .select("doc_id", "text", "to.at", "to.extra")
        .repartitionById(n, F.col("at"))
        .sortWithinPartitions("at", "extra", "doc_id", "text")
    )


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str], list[str]]]:
    """Ids, texts and following texts of sorted ranges; at most one row waits for the next batch."""
    held: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True))
        rows = [held, *rows] if held else rows
        pairs = [(a[0], a[1] or "", b[1] or "") for a, b in zip(rows, rows[1:], strict=False) if not a[3]]
        held = rows[-1]
        for k in range(0, len(pairs), 500):
            yield tuple(map(list, zip(*pairs[k : k + 500], strict=True)))


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, following in _followed(batches):
        edited = [edit(a, b) for a, b in zip(texts, following, strict=True)]
        own, changed, after = (vectors(pa.array(x, pa.large_string())) for x in (texts, edited, following))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array(encode(own)),
                pa.array(encode(changed)),
                pa.array(likeness(own, changed)),
                pa.array(likeness(own, after)),
            ],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text (see ``edit``), with the document that
    follows it in the order of ``doc_id``; the last is followed by the first.

    Null texts count as empty, null ids come first, documents of one id follow in the order of
    their texts, and a single document follows itself. Other columns are dropped.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_reading_order(docs.select("doc_id", "text"), partitions).mapInArrow(_fingerprint, RESULT)
