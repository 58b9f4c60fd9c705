"""Groups of near-identical documents, by b-bit MinHash signatures and an exact check.

1. Each distinct set of word shingles gets a MinHash signature. Bands of whole minima propose texts
   that may be alike; their number and height make it very unlikely to miss a pair at the threshold.
2. Of every minimum only the lowest bits are kept, packed into a few machine words. Counting equal
   bits estimates the similarity of two texts, once chance agreement is taken out.
3. Texts that share a band meet, with their full sets. A pair is compared in full only if its estimate
   comes near the threshold and nothing has connected the two texts before, so a family of thousands
   of near copies takes about one full comparison for each.

Documents with equal sets count as one text from the start.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import mix
from corpus_spark.llm.components import connected_components
from corpus_spark.llm.word_slices import utf8_texts, word_slices
from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

WORDS = 3
THRESHOLD = 0.85
# 42 bands of 6 minima find a pair at the threshold with a probability of 1 - 2e-9.
BANDS, BAND_ROWS = 42, 6
MINIMA = 256  # the signature's; the bands use the first 252
LOW_BITS = 2
# A pair is left alone if its estimate is this many standard errors below the threshold.
CAUTION = 6
# Largest block of texts that meet in one task, in texts and in shingles together.
BLOCK_TEXTS = 4096
BLOCK_SHINGLES = 2_000_000
# Shingles whose minima are worked out at once.
SLICE_SHINGLES = 250_000

SPACE = re.compile(rb"[\x20\x09-\x0D]")


class WordHashes(dict):
    """A 64-bit hash of each word, worked out when it is first asked for."""

    MOST = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return found


def shingle_set(text: bytes, hashes: WordHashes, n: int = WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``n`` words of a whole text, sorted.

    Words are separated by white space, and A-Z count as a-z. Fewer words are one run.
    """
    parts = []
    for part in word_slices(text, SPACE):
        words = part.lower().split()
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
    words = np.concatenate(parts)
    if not len(words):
        return words
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = max(1, len(words) - n + 1)
    total = np.full(runs, min(n, len(words)), np.uint64)
    for k, factor in enumerate(factors[: len(words)]):
        total += words[k : k + runs] * factor
    return np.unique(mix(total))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each (non-empty) set under ``MINIMA`` hash functions, as 32-bit numbers."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    folded = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), MINIMA), np.uint32)
    for k, key in enumerate(mix(np.arange(1, MINIMA + 1, dtype=np.uint64))):
        turned = (folded ^ np.uint32(key & np.uint64(0xFFFFFFFF))) * np.uint32((key >> np.uint64(32)) | np.uint64(1))
        out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One hash for each text and band of minima."""
    rows = values[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return out


def pack(values: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, packed: a row per text, with the words of each bit in turn."""
    # The smallest values are far from random in their high bits only, but multiplied hashes are
    # alike in the low ones, so the minima are mixed first.
    bits = mix(values.astype(np.uint64))[:, None] >> np.arange(LOW_BITS, dtype=np.uint64)[:, None]
    return np.packbits(bits.astype(np.uint8) & 1, axis=2).view(np.uint64).reshape(len(values), -1)


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature with others, a row for each.

    Unequal minima agree in their low bits once in 2^b; that share is taken out.
    """
    differ = (one ^ others).reshape(len(others), LOW_BITS, -1)
    equal = 1 - np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(1, dtype=np.int64) / MINIMA
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """The estimate below which a pair is practically certain to lie below the threshold."""
    chance = 0.5**LOW_BITS
    equal = chance + (1 - chance) * threshold
    return threshold - CAUTION * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def shingle_sets(texts: pa.Array, n: int = WORDS, most: int = SLICE_SHINGLES) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sets of all texts in order, in lists of about ``most`` shingles, each with its first place."""
    hashes, sets, start, held = WordHashes(), [], 0, 0
    for text in utf8_texts(texts):
        sets.append(shingle_set(text, hashes, n))
        held += len(sets[-1])
        if held >= most:
            yield start, sets
            start, sets, held = start + len(sets), [], 0
    if sets:
        yield start, sets


def set_id(shingles: np.ndarray) -> int:
    """Equal sets have equal ids; different ones practically never do."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


SIGNED = "doc_id long, text_hash long, set_id long, n_shingles long, packed binary, bands array<long>"
FULL = "set_id long, full_set binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, sets in shingle_sets(batch.column("text")):
            filled = np.array([len(s) > 0 for s in sets])
            values = minima([s for s in sets if len(s)]) if filled.any() else np.zeros((0, MINIMA), np.uint32)
            packed, bands = iter(pack(values)), band_hashes(values).view(np.int64)
            ends = np.concatenate(([0], np.cumsum(filled * BANDS))).astype(np.int32)
            columns = [
                *(batch.column(c).slice(start, len(sets)) for c in ("doc_id", "text_hash")),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([next(packed).tobytes() if one else None for one in filled], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "set_id", "n_shingles", "packed", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in shingle_sets(batch.column("text")):
            columns = [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "full_set"])


class Links:
    """Groups of texts connected so far, merged link by link."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def connect(self, k: int, others: np.ndarray) -> None:
        groups = np.append(self.group[others], self.group[k])
        self.group[np.isin(self.group, groups)] = groups.min()


def connect_alike(packed: np.ndarray, sets: list[np.ndarray], blocks: np.ndarray, threshold: float) -> np.ndarray:
    """For each text the first text of its group, by links between texts at the threshold.

    Texts of one block are compared with those of the other, or with each other if there is one.
    """
    n, least = len(sets), least_estimate(threshold)
    sizes = np.array([len(s) for s in sets])
    links, across = Links(n), blocks.min() != blocks.max()

    def near(k: int) -> np.ndarray:
        # Sets whose sizes differ too much cannot reach the threshold.
        fits = (np.minimum(sizes, sizes[k]) >= threshold * np.maximum(sizes, sizes[k]) - 1e-6) & (estimates(packed[k], packed) >= least)
        fits[k] = False
        return fits & (blocks != blocks[k]) if across else fits

    # Texts with the most neighbours come first: the original of edited copies connects them all.
    for k in np.argsort([-near(k).sum() for k in range(n)], kind="stable"):
        others = np.flatnonzero(near(k) & (links.group != links.group[k]))
        if len(others):
            held = np.concatenate([sets[o] for o in others])
            at = np.minimum(np.searchsorted(sets[k], held), sizes[k] - 1)
            both = np.add.reduceat(sets[k][at] == held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            alike = others[100 * both >= round(100 * threshold) * (sizes[k] + sizes[others] - both)]
            links.connect(k, alike)
    return links.group


def _links_of(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        _, first = np.unique(table["set_id"].to_numpy(), return_index=True)  # repeated rows
        table = table.take(first).combine_chunks()
        ids, blocks = table["set_id"].to_numpy(), table["block"].to_numpy()
        packed = np.stack([np.frombuffer(p.as_py(), np.uint64) for p in table["packed"]])
        group = connect_alike(packed, [np.frombuffer(s.as_py(), np.uint64) for s in table["full_set"]], blocks, threshold)
        linked = group != np.arange(len(group))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return run


def near_copy_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if their sets of three-word runs have a Jaccard similarity of at least
    ``threshold`` (a whole number of hundredths). ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included. Null texts and texts without words have an empty set
    and are linked with nothing; one or two words are a single run. Repeated rows are copies of each
    other. Rows without an id take part; their group has the smallest id of the others, or none.
    Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = write_table(texts.mapInArrow(_sign, SIGNED), "packed_signatures")
    named = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(named, F.max("n_shingles").alias("n_shingles"), F.any_value("packed").alias("packed"), F.any_value("bands").alias("bands"))
    sets = write_table(sets.select("set_id", "first.doc_id", "first.text_hash", "n_shingles", "packed", "bands"), "distinct_sets")

    # The smallest set of a band leads it. Every text goes once to each of its leaders.
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader != last")
    led = write_table(banded.join(shared, "band").select("set_id", "leader").distinct().join(sets.drop("bands"), "set_id"), "led_sets")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    meetings = led.groupBy("leader").agg(parts.alias("parts"))
    # A block meets itself once and every other block once.
    led = led.join(meetings, "leader").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), parts) AS int)")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    led = led.select("set_id", "leader", "packed", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    # One document of each set that has somebody to meet is read again for the full set.
    wanted = sets.join(banded.join(shared, "band").select("set_id"), "set_id", "left_semi").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    chosen = texts.join(bounded_broadcast(wanted), F.expr("doc_id <=> _id AND text_hash = _hash"), "left_semi").select("text")
    full = chosen.mapInArrow(_full_sets, FULL)
    links = led.join(full, "set_id").groupBy("leader", "low", "high").applyInArrow(_links_of(threshold), "a long, b long")

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    rooted = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    groups = bounded_broadcast(write_table(groups, "near_copy_groups"))
    filled = signed.where("set_id IS NOT NULL").join(groups, "set_id").select("doc_id", "n_shingles", "component_id")
    return filled.unionByName(signed.where("set_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
