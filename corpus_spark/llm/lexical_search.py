"""The documents that match each of many short items best, in one pass over the documents.

The search is reversed: the items are indexed by their terms, and the documents stream through that
index as if they were the queries. Every task keeps a bounded heap of the best documents of each
item, and the heaps of all tasks are merged at the end, so no document list is ever stored or
sorted.

A document's weight for a term grows with its occurrences, levels off, and shrinks with the length
of the document (the BM25 formula in integers, so every engine gives the same scores).
"""

from __future__ import annotations

import heapq
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.llm.word_slices import utf8_texts, word_slices
from corpus_spark.sources.output import write_table

# Items are indexed in groups of about this many bytes, since a whole index is sent to every task.
INDEX_BYTES = 32_000_000
# Scores that are added up at once: documents times items.
SCORE_CELLS = 1_000_000

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_OTHERS = bytes(c for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
FOLDED = bytes.maketrans(_OTHERS + string.ascii_uppercase.encode(), b" " * len(_OTHERS) + string.ascii_lowercase.encode())

COUNTED = "doc_id long, words long, terms array<int>, counts array<long>"


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in the whole text; only A-Z are lower-cased."""
    counts: Counter[bytes] = Counter()
    for part in word_slices(text, SEPARATOR):
        counts.update(part.translate(FOLDED).split())
    return counts


@dataclass(frozen=True)
class ItemIndex:
    """For each term the places of the items that hold it: ``postings[ends[t] : ends[t + 1]]``."""

    item_ids: list[int | None]
    terms: dict[bytes, int]
    ends: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> ItemIndex:
        held: dict[int | None, set[bytes]] = {}
        for item_id, text in zip(items["item_id"].to_pylist(), utf8_texts(items["text"].combine_chunks()), strict=True):
            held.setdefault(item_id, set()).update(term_counts(text))
        by_term: dict[bytes, list[int]] = {}
        for place, terms in enumerate(held.values()):
            for term in terms:
                by_term.setdefault(term, []).append(place)
        ends = np.concatenate(([0], np.cumsum([len(p) for p in by_term.values()]))).astype(np.int64)
        postings = np.array([place for places in by_term.values() for place in places], np.int64)
        return cls(list(held), {term: k for k, term in enumerate(by_term)}, ends, postings)


def count_item_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents with a term: their number of ``words``, and the indexed ``terms`` with ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
                counts = term_counts(text)
                if counts:
                    found = [term for term in counts if term in terms]
                    rows.append((doc_id, counts.total(), [terms[t] for t in found], [counts[t] for t in found]))
            columns = zip(*rows, strict=True) if rows else [[], [], [], []]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "words", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTED)


class BestDocuments:
    """A heap of the ``k`` best documents of every item; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.floors = np.ones(items)  # a document needs this score to enter
        self.k = k

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents: a row per document, a column per item."""
        for row, item in zip(*np.nonzero(scores >= self.floors), strict=True):
            heap, entry = self.heaps[item], (int(scores[row, item]), -int(doc_ids[row]))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.floors[item] = heap[0][0]


def _scorer(index: ItemIndex, weights: np.ndarray, documents: int, words: int, k: int):
    per_block = max(1, SCORE_CELLS // len(index.item_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(index.item_ids), k)
        for batch in batches:
            for start in range(0, len(batch), per_block):
                part = batch.slice(start, per_block)
                terms, tf = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                rows = np.repeat(np.arange(len(part)), np.diff(part.column("terms").offsets.to_numpy()))
                length = 10 + 90 * part.column("words").to_numpy() * documents // words
                gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[rows]))
                # Every gain counts for each item that holds the term.
                sizes = index.ends[terms + 1] - index.ends[terms]
                at = np.repeat(index.ends[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                cells = np.repeat(rows, sizes) * len(index.item_ids) + index.postings[at]
                # Sums stay far below 2^53, so doubles add them exactly.
                scores = np.bincount(cells, np.repeat(gains, sizes), len(part) * len(index.item_ids))
                best.add(part.column("doc_id").to_numpy(), scores.reshape(len(part), -1))
        found = [(index.item_ids[item], -doc, score) for item, heap in enumerate(best.heaps) for score, doc in heap]
        columns = zip(*found, strict=True) if found else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return run


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    counted = write_table(count_item_terms(docs, index.terms), "item_term_counts")
    documents, words = counted.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = np.zeros(len(index.terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # a row per indexed term
        held[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    scored = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return scored.mapInArrow(_scorer(index, weights, documents, words, k), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are compared in whole texts, ignoring the case of A-Z. Only scores above 0 count,
    and equal ones go to the smaller ``doc_id``. Null and empty texts have no terms: such a document
    is never found and does not count towards the averages, and such an item finds nothing. Rows
    with the same ``item_id`` (null ids included) are one item with the terms of all of them.
    Repeated document rows are documents of their own; one without an id counts towards the
    averages but cannot be named in a result. Empty tables give an empty result.
    """
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(size / INDEX_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):  # mostly one
        index = ItemIndex.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow())
        if index.terms:
            found = found.unionByName(_search(docs, index, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOWER = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

# The ten best documents of every benchmark item.
BEST_DOCUMENTS_SQL = f"""
WITH terms AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS words FROM counts GROUP BY ALL),
total AS (SELECT count(*) AS documents, CAST(sum(words) AS BIGINT) AS words FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
  FROM counts, total GROUP BY term, documents
),
wanted AS (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * l.words * documents) // t.words)))) AS BIGINT) AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths l USING (doc_id), total t
  GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER w <= 10
"""
