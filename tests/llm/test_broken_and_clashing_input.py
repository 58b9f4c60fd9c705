"""Broken pages, texts made to collide, high repetition rates and clashing column names (all made up)."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_spark.llm import fingerprints, languages, mixing, near_duplicates, quality
from corpus_spark.llm.tables import without_documents


def test_broken_markup_takes_linear_time(spark):
    pages = [("a <b>bold</b> word<script>var x = '<p>'", "a  bold  word "), ("x<!-- <i> never closed", "x "), ("1 < 2 <p class='y' <br>z", "1 < 2 <p class='y'  z"), ("<" * 1_000_000, "<" * 1_000_000)]
    pages += [("<script>" * 100_000, " "), ("<!--" * 200_000, " "), ("<html " * 150_000, "<html " * 150_000)]
    table = spark.createDataFrame(pages, "html string, expected string")
    begun = time.time()
    text = F.regexp_replace("html", languages.MARKUP, " ")
    assert table.where(text != F.col("expected")).count() == 0
    assert time.time() - begun < 60


def test_texts_built_to_collide_have_different_fingerprints():
    # The Thue-Morse word and its complement have equal polynomial hashes modulo a power of two.
    a = "".join("ab"[bin(k).count("1") % 2] for k in range(4096))
    b = a.translate(str.maketrans("ab", "ba"))
    p = "0123456789"
    one, other = fingerprints.vectors(pa.array([p + a + p + b + p, p + b + p + a + p]))
    assert (one != other).any()


def test_fingerprints_follow_their_definition():
    texts = ["one line\n\nanother", "", "\n", "éa"]
    found = fingerprints.vectors(pa.array(texts))[:, : fingerprints.EXACT]
    for text, lanes in zip(texts, found, strict=True):
        parts = [np.frombuffer(fingerprints.hashlib.blake2b(p.encode(), digest_size=4 * fingerprints.EXACT).digest(), "<u4") for p in text.split("\n")]
        assert (np.sum(parts, axis=0, dtype=np.uint32) == lanes).all()


def test_every_operator_keeps_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "_id", "_hash", "_source", "_copies", "text_hash", "row", "rated", "steps", "copies", "a.b"]
    words = " ".join(f"w{k}" for k in range(50))
    rows = [(k, words if k < 3 else f"text {k}", "s", *(f"{n}{k}" for n in names[3:])) for k in [0, 0, 1, 2, 3, 4]]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    removed = docs.where("doc_id = 3").select("doc_id", F.xxhash64("text").alias("text_hash"))
    assert sorted(map(tuple, without_documents(docs, removed).collect())) == sorted(r for r in rows if r[0] != 3)
    assert sorted(map(tuple, near_duplicates.keep_one_of_each_class(docs).collect())) == [rows[0], rows[4], rows[5]]
    mixed = mixing.mix_sources(docs, epochs=20)
    assert mixed.columns == [*names, "copy", "position"]
    assert {tuple(r)[:-2] for r in mixed.collect()} == set(rows)


@pytest.mark.parametrize("rate", [0.3, 3, 250])
def test_copies_follow_a_poisson_distribution(spark, rate):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'same length' AS text", "'a' AS source")
    counts = mixing.mix_sources(docs, epochs=rate).groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last")).collect()
    assert all(r.n == r.last for r in counts)
    n = np.array([r.n for r in counts] + [0] * (2000 - len(counts)))
    assert abs(n.mean() - rate) < 5 * (rate / 2000) ** 0.5
    assert 0.85 < n.var() / rate < 1.15


def test_long_texts_are_scored_in_parts_as_if_whole():
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdefgh  "), 900)) for _ in range(60)] + ["zq" * 450 for _ in range(60)]
    model = quality.fit_quality(pa.array(texts), np.repeat([1, 0], 60))
    for length in (128 * 64, 128 * 64 + 1, 20_000):
        text = np.frombuffer("".join(rng.choice(list("abcdefghzq  "), length)).encode(), np.uint8)
        whole, _ = quality.chunk_evidence(model, text, np.array([0, length]))
        for size in (1, 7, 64, 1000):
            assert quality.strongest_chunk(model, text, size) == pytest.approx(whole.max(), abs=1e-5)
