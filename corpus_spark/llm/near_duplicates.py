"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

1. Each text gets a MinHash signature, cut into bands. Band and row counts are chosen so that a
   pair at the threshold shares a band with the target probability.
2. Texts are shuffled by band hash. The smallest text of a band leads it, and every text is sent,
   with its full n-gram set, once to each of its leaders: two texts that share a band meet there.
3. Where texts meet, the exact similarity of all pairs comes from a product of their incidence
   matrices. Only counts and groups leave the task, never pairs.

Equal texts count as one text with several copies throughout, so large groups of copies cost
nothing. Meetings of many texts are split into blocks and every pair of blocks gets its own task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import mix, ngram_hashes, slices, text_bytes, word_hashes
from corpus_spark.llm.components import connected_components
from corpus_spark.llm.tables import packed_rows, same_document, without_documents
from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.995
MOST_HASHES = 256
# Largest meeting of texts in one task, in texts and in n-grams together.
BLOCK_TEXTS = 1024
BLOCK_NGRAMS = 1_000_000


def band_plan(threshold: float = THRESHOLD, recall: float = TARGET_RECALL, hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Number of bands, and of rows in each, for signatures of at most ``hashes`` values.

    More rows let fewer dissimilar pairs through, so the largest number is taken for which the
    bands that ``recall`` at the threshold needs still fit.
    """
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _ngrams(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets):
        yield a, b, *ngram_hashes(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), n)


def band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text (with n-grams) and band, from the smallest hashes of its n-grams."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    keys = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    folded = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(starts), bands), np.uint64)
    for k, key in enumerate(keys):
        shuffled = (folded ^ np.uint32(key & np.uint64(0xFFFFFFFF))) * np.uint32((key >> np.uint64(32)) | np.uint64(1))
        out[:, k // rows] = mix(out[:, k // rows] + np.minimum.reduceat(shuffled, starts) + key)
    return out


def signatures(docs: DataFrame, threshold: float, n: int) -> DataFrame:
    """``doc_id, text_hash, ngrams`` (their number) and ``bands`` of every document."""
    bands, rows = band_plan(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, grams, counts in _ngrams(batch.column("text"), n):
                hashes = band_hashes(grams, counts, bands, rows) if len(grams) else np.zeros((0, bands), np.uint64)
                ends = np.concatenate(([0], np.cumsum((counts > 0) * bands))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], batch.column("text_hash")[a:b], pa.array(counts.astype(np.int64)), lists], names=["doc_id", "text_hash", "ngrams", "bands"]
                )

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    return hashed.mapInArrow(run, "doc_id long, text_hash long, ngrams long, bands array<long>")


def leaders(signed: DataFrame) -> DataFrame:
    """The texts that share a band with a different text: ``text_hash, copies, ngrams, leaders``.

    ``leaders`` holds the smallest text of each such band, once each, in order.
    """
    texts = signed.where("ngrams > 0").groupBy("text_hash").agg(F.count("*").alias("copies"), F.max("ngrams").alias("ngrams"), F.any_value("bands").alias("bands"))
    texts = write_table(texts, "distinct_texts")
    banded = texts.select("text_hash", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_hash").alias("leader"), F.max("text_hash").alias("last")).where("leader != last")
    found = banded.join(shared, "band").groupBy("text_hash").agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    return texts.select("text_hash", "copies", "ngrams").join(found, "text_hash")


def _shared_counts(ids: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many ids each pair of the ``n`` owners has in common (each owner has an id once)."""
    _, columns, df = np.unique(ids, return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, size = owners[order], df[columns[order]]
    rare = size <= 24  # ids of few owners are counted pair by pair, the others by matrix products
    for k in np.unique(size[rare & (size > 1)]):
        group = owners[size == k].reshape(-1, k)
        for i in range(k):
            for j in range(k):
                np.add.at(common, (group[:, i], group[:, j]), 1)
    rank = np.cumsum(df > 24) - 1
    columns, heavy = rank[columns[order]], ~rare
    columns, owners = columns[heavy], owners[heavy]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, 8192):
        a, b = np.searchsorted(columns, (first, first + 8192))
        part = np.zeros((n, min(8192, columns[-1] + 1 - first)), np.float32)
        part[owners[a:b], columns[a:b] - first] = 1
        common += part @ part.T
    return common


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        if root[k] < 0:
            member = np.zeros(len(linked), bool)
            fresh = member.copy()
            fresh[k] = True
            while fresh.any():
                member |= fresh
                fresh = linked[fresh].any(0) & ~member
            root[member] = k
    return root


def _verifier(threshold: float):
    def verify(key: tuple, table: pa.Table) -> pa.Table:
        leader, low, high = (k.as_py() for k in key)
        table = table.combine_chunks().sort_by("text_hash")
        hashes = table["text_hash"].to_numpy()
        table = table.filter(pa.array(np.append(True, hashes[1:] != hashes[:-1])))  # repeated rows
        n = len(table)
        hashes, block = table["text_hash"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["grams"].combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        common = _shared_counts(np.concatenate(sets), np.repeat(np.arange(n), sizes), n)
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if low != high:  # pairs within a block belong to another task
            linked &= block[:, None] != block
        root = _groups(linked)
        # A pair that meets at several leaders is counted at the smallest of them.
        lists = table["leaders"].combine_chunks()
        owner, earlier = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        earlier, owner = earlier[earlier < leader], owner[earlier < leader]
        if len(earlier):
            linked &= _shared_counts(earlier, owner, n) == 0
        links = linked @ table["copies"].to_numpy().astype(np.float64)
        return pa.table({"text_hash": hashes, "links": links.astype(np.int64), "root": hashes[root]})

    return verify


def _ngram_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, grams, counts in _ngrams(batch.column("text"), n):
                parts = np.split(grams, np.cumsum(counts)[:-1])
                kept = [c for c in batch.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[a:b] for c in kept), pa.array([np.unique(p).tobytes() for p in parts], pa.binary())], names=[*kept, "grams"])

    return run


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, n: int = WORDS) -> DataFrame:
    """``doc_id, text_hash, class_id, class_hash, links`` of every document.

    Two documents are linked if the sets of their runs of ``n`` words (ignoring case and
    punctuation) have a Jaccard similarity of at least ``threshold``. ``links`` counts the
    documents linked to this one, copies included. Documents connected by links form a class,
    named by its smallest ``doc_id``; ``class_hash`` is the smallest hash of its texts with that id.
    A text of fewer words is one run; a null text, or one
    without words, is linked to nothing and a class of its own. Repeated rows are copies of each
    other. Texts are told apart by a 64-bit hash.
    """
    signed = write_table(signatures(docs, threshold, n), "signatures")
    led = write_table(leaders(signed), "band_leaders")
    meetings = led.select("ngrams", F.explode("leaders").alias("leader")).groupBy("leader")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("ngrams") / BLOCK_NGRAMS)).cast("int")
    meetings = meetings.agg(F.count("*").alias("met"), parts.alias("parts")).where("met > 1")

    # One document of each text that has somebody to meet, with its n-gram set.
    first = signed.join(led.select("text_hash"), "text_hash", "left_semi").groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    wanted = led.join(first, "text_hash").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    chosen = texts.join(bounded_broadcast(wanted), F.expr("doc_id <=> _id AND text_hash = _hash")).drop("doc_id", "_id", "_hash")
    sets = chosen.mapInArrow(_ngram_sets(n), "text_hash long, copies long, ngrams long, leaders array<long>, grams binary").drop("ngrams")
    sent = sets.withColumn("leader", F.explode("leaders")).join(meetings.drop("met"), "leader").withColumn("block", F.expr("pmod(hash(text_hash), parts)"))
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    # A block meets itself once and every other block once.
    sent = sent.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    met = sent.select("leader", "low", "high", "text_hash", "copies", "leaders", "grams", "block").groupBy("leader", "low", "high")
    linked = write_table(met.applyInArrow(_verifier(threshold), "text_hash long, links long, root long"), "verified_links")

    roots = connected_components(linked.select(F.col("text_hash").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("text_hash").agg(F.sum("links").alias("others"))
    texts = signed.where("ngrams > 0").groupBy("text_hash").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    texts = texts.join(links, "text_hash", "left").join(roots.withColumnRenamed("node", "text_hash"), "text_hash", "left")
    texts = texts.withColumns({"root": F.coalesce("root", "text_hash"), "links": F.col("copies") - 1 + F.coalesce("others", F.lit(0))})
    texts = write_table(texts.select("text_hash", "first", "root", "links"), "linked_texts")
    smallest = F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "text_hash"))
    classes = texts.groupBy("root").agg(smallest.alias("smallest")).select("root", F.col("smallest.first").alias("class_id"), F.col("smallest.text_hash").alias("class_hash"))
    found = texts.join(classes, "root").select("text_hash", "class_id", "class_hash", "links")
    return (
        signed.select("doc_id", F.when(F.col("ngrams") > 0, F.col("text_hash")).alias("text_hash"))
        .join(found, "text_hash", "left")
        .select("doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), "class_hash", F.coalesce("links", F.lit(0)).alias("links"))
    )


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD, n: int = WORDS) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest ``doc_id``.

    Of several texts with that id, or of a class without ids, the text with the smallest hash
    stays. All columns are kept. Documents without words stay. Of repeated rows one stays.
    """
    keys = ["doc_id", "text_hash"]
    classes = write_table(near_duplicate_classes(docs, threshold, n), "document_classes")
    repeated = classes.groupBy(keys).count().where("text_hash IS NOT NULL AND count > 1").select(keys)
    kept = without_documents(docs, classes.where("text_hash IS NOT NULL AND NOT (doc_id <=> class_id AND text_hash = class_hash)").select(keys).distinct())
    if repeated.isEmpty():
        return kept
    again = packed_rows(kept).join(*same_document(repeated), "left_semi").dropDuplicates(keys).select("row.*")
    return without_documents(kept, repeated).unionByName(again)
