"""Languages of texts from several kinds of evidence, fused by Bayes' rule.

The text counts with the likelihood of its three-letter runs in each language. To that come the
declared language of the markup, the suffix of the address, and a prior for the host. The tables
behind these three are counted over the whole input by grouped aggregation, with the language
that the text alone suggests. Host priors are smoothed towards the domain, and the domain towards
all pages, so a host with few pages says little; a page does not count for its own host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.arrays import slices, text_bytes
from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

CELLS = 1 << 15
TRAINING_TEXTS = 1_000  # of each language
LEAST_DOCUMENTS = 3
# Neighbouring letter runs repeat each other's evidence, and long texts add little: so many count.
MOST_RUNS = 300
# Pages that the prior of the level above is worth.
SMOOTHING = 20.0
UNKNOWN_PRIOR = 1e-3


@dataclass(frozen=True)
class TextModel:
    """Log probability of every cell of letter runs in each language."""

    languages: tuple[str, ...]
    table: np.ndarray


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the run of three bytes at every place, and whether it holds two letters."""
    codes = np.arange(256)
    upper, lower = (codes >= 65) & (codes <= 90), (codes >= 97) & (codes <= 122)
    letters = upper | lower | (codes >= 128)
    kind = np.where(letters, np.where(upper, codes + 32, codes), 32).astype(np.uint32)[data]
    letter = letters[data].astype(np.int8)
    kind, letter = np.concatenate((kind, [32, 32])).astype(np.uint32), np.concatenate((letter, [0, 0]))
    mixed = (kind[:-2] * 65536 + kind[1:-1] * 256 + kind[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(17), letter[:-2] + letter[1:-1] + letter[2:] >= 2


def _declared(column: Column) -> Column:
    """The language code that a declaration begins with, or an empty string."""
    return F.lower(F.regexp_extract(F.coalesce(column, F.lit("")), r"^\s*([A-Za-z]{2,3})\b", 1))


def fit_text_model(docs: DataFrame) -> TextModel:
    """Learn the letter runs of every language that ``LEAST_DOCUMENTS`` documents declare in ``lang``.

    Documents are counted over the whole table. A language with at most ``TRAINING_TEXTS``
    different texts is learned from all of them, any other from about so many, chosen by hash.
    """
    texts = docs.where("text IS NOT NULL").select(_declared(F.col("lang")).alias("lang"), F.xxhash64("text").alias("text_hash"), "text").where("lang != ''")
    counts = texts.groupBy("lang", "text_hash").count().groupBy("lang").agg(F.sum("count").alias("documents"), F.count("*").alias("different"))
    known = write_table(counts.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "different"), "declared_languages")
    sample = texts.join(F.broadcast(known), "lang").where(F.expr(f"pmod(text_hash, different) < {TRAINING_TEXTS}"))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("lang").to_pandas()
            for language in found.unique():
                data, offsets = text_bytes(batch.column("text").filter(pa.array(found == language)))
                for a, b in slices(offsets):
                    cells, lettered = _letter_runs(data[offsets[a] : offsets[b]])
                    used, times = np.unique(cells[lettered], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(times)], names=["lang", "cell", "times"])

    runs = sample.dropDuplicates(["lang", "text_hash"]).select("lang", "text").mapInArrow(count_runs, "lang string, cell int, times long")
    runs = runs.groupBy("lang", "cell").agg(F.sum("times").alias("times")).toArrow()
    languages = tuple(sorted(set(runs["lang"].to_pylist())))  # those with texts that have letters
    table = np.full((CELLS, len(languages)), 0.05)
    table[runs["cell"].to_numpy(), np.searchsorted(languages, runs["lang"].to_pylist())] += runs["times"].to_numpy()
    return TextModel(languages, np.asfortranarray(np.log(table / table.sum(0)), np.float32))


def text_evidence(model: TextModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each text in each language, less that of random letters; and the number
    of letter runs."""
    data, offsets = text_bytes(texts)
    out, runs = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    for a, b in slices(offsets):
        cells, lettered = _letter_runs(data[offsets[a] : offsets[b]])
        at = np.concatenate(([0], np.cumsum(lettered)))[offsets[a : b + 1] - offsets[a]]
        runs[a:b], cells = np.diff(at), cells[lettered]
        for k in range(len(model.languages)):  # one at a time, so memory does not grow with their number
            scores = model.table[:, k] + np.float32(np.log(CELLS))
            out[a:b, k] = np.diff(np.concatenate(([0], np.cumsum(scores[cells], dtype=np.float64)))[at])
    return out * (np.minimum(runs, MOST_RUNS) / np.maximum(runs, 1))[:, None], runs


def _shares(logs: np.ndarray) -> np.ndarray:
    """Rows of log weights as shares that sum to one."""
    weights = np.exp(logs - logs.max(1, keepdims=True))
    return weights / weights.sum(1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))


LEVELS = ("declared", "suffix", "domain", "host")


def fuse(text: np.ndarray, votes: np.ndarray, counts: dict[str, np.ndarray], given: dict[str, np.ndarray], overall: np.ndarray) -> np.ndarray:
    """Posterior share of each language, and of none in the last column.

    ``counts`` holds the votes of all rows with the same value at each level; a row's own are
    taken out first. ``given`` tells where the declared language and the suffix are known.
    """
    others = {level: np.maximum(0, n - votes) for level, n in counts.items()}

    def smoothed(level: str, above: np.ndarray) -> np.ndarray:
        return (others[level] + SMOOTHING * above) / (others[level].sum(1, keepdims=True) + SMOOTHING)

    logs = text + np.log(smoothed("host", smoothed("domain", overall)))
    for level, known in given.items():  # how often pages of each language have this value
        logs += np.where(known[:, None], np.log(smoothed(level, overall) / overall), 0)
    return _shares(np.column_stack((logs, np.full(len(logs), np.log(UNKNOWN_PRIOR)))))


def identify_languages(rows: DataFrame, model: TextModel) -> DataFrame:
    """The language of every row, with its probability.

    ``rows`` holds ``key`` (any columns that tell rows apart, as one struct), ``text``,
    ``declared``, ``suffix``, ``domain`` and ``host``; all may be null. ``language`` is null for a
    text without letters, or one that is likelier to be random letters than any known language.
    """
    n = len(model.languages)
    if not n:
        return rows.select("key", "declared", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    kept = ["key", *LEVELS]

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, runs = text_evidence(model, batch.column("text"))
            votes = _shares(text) * (runs > 0)[:, None]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(runs), _lists(text), _lists(votes)], names=[*kept, "runs", "evidence", "votes"])

    prepared = rows.select("key", "text", _declared(F.col("declared")).alias("declared"), *(F.coalesce(c, F.lit("")).alias(c) for c in LEVELS[1:]))
    key = prepared.schema["key"].dataType.simpleString()
    schema = f"key {key}, declared string, suffix string, domain string, host string, runs long, evidence array<double>, votes array<double>"
    scored = write_table(prepared.mapInArrow(read_texts, schema), "language_evidence")

    def votes_by(*level: str) -> DataFrame:
        sums = F.array(*(F.coalesce(F.sum(F.col("votes")[k]), F.lit(0.0)) for k in range(n)))
        return scored.groupBy(*level).agg(sums.alias("_".join(["votes", *level])))

    overall = np.array(votes_by().first()[0]) + 1
    overall /= overall.sum()
    for level in LEVELS:
        scored = scored.join(bounded_broadcast(votes_by(level)), level)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, None], object)
        for batch in batches:
            text, votes = _matrix(batch.column("evidence"), n), _matrix(batch.column("votes"), n)
            counts = {level: _matrix(batch.column(f"votes_{level}"), n) for level in LEVELS}
            given = {level: np.array([x != "" for x in batch.column(level).to_pylist()], bool) for level in LEVELS[:2]}
            chances = fuse(text, votes, counts, given, overall)
            lettered = batch.column("runs").to_numpy() > 0
            best = np.where(lettered, chances.argmax(1), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("declared"), pa.array(names[best], pa.string()), pa.array(np.where(lettered, chances.max(1), 0.0))],
                names=["key", "declared", "language", "probability"],
            )

    return scored.mapInArrow(decide, f"key {key}, declared string, language string, probability double")


# What is not text on a page. An unclosed script, style or comment reaches to the end of the page, and
# a tag ends before the next "<", so broken pages take no longer than others.
MARKUP = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"


def languages_of_pages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of every web page: ``page_id, host, declared, language, probability``.

    The text model is learned from documents with a declared language. Scripts, styles, comments
    and tags of the markup do not count as text. A page with null markup has no language.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    text = F.regexp_replace(html, MARKUP, " ")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#:]*)", 1))
    rows = pages.select(
        F.struct("page_id", host.alias("host")).alias("key"),
        text.alias("text"),
        F.regexp_extract(html, r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
    )
    return identify_languages(rows, fit_text_model(docs)).select("key.page_id", "key.host", "declared", "language", "probability")


def without_known_language(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` of the documents whose text is in no known language.

    The declared language is ``lang`` and the host ``source``; documents have no address.
    """
    none = F.lit(None).cast("string")
    rows = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        "text",
        F.col("lang").alias("declared"),
        none.alias("suffix"),
        none.alias("domain"),
        F.col("source").alias("host"),
    )
    return identify_languages(rows, fit_text_model(docs)).where("language IS NULL").select("key.doc_id", "key.text_hash")
