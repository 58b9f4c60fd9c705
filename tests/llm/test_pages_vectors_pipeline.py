"""URL rules, vector search, connected components and the pipeline against plain versions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_spark.llm import url_rules, vector_search
from corpus_spark.llm.components import connected_components


def test_automaton_matches_regular_expressions():
    rng = np.random.default_rng(3)
    patterns = ["*a", "a*b", "**", "a**b", "/*", "*/b*", "ab", "a", *("".join(rng.choice(list("ab/*"), 6)) for _ in range(60))]
    texts = ["", "a", *("".join(rng.choice(list("ab/"), rng.integers(1, 9))) for _ in range(300))]
    fits = url_rules.Automaton(patterns).match(pa.array(texts))
    for k, pattern in enumerate(patterns):
        plain = re.compile("".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|.", pattern)))
        assert fits[:, k].tolist() == [bool(plain.fullmatch(t)) for t in texts], pattern


def test_url_verdicts(spark):
    urls = {
        "https://www.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/fr/x/../y": ("a.org", "/fr/x/../y", "org/fr/", "allow"),
        "http://a.com/x.net//": ("a.com", "/x.net//", None, "allow"),
        "http://best-casino.com/": ("best-casino.com", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_rules.judge_urls(pages).collect())
    assert [tuple(r)[1:] for r in rows] == list(urls.values())
    assert url_rules.judge_urls(pages.limit(0)).isEmpty()


@pytest.mark.parametrize("training_rows", [20_000, 600])
def test_vector_search_against_all_pairs(spark, monkeypatch, training_rows):
    monkeypatch.setattr(vector_search, "TRAINING_ROWS", training_rows)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1)) + 3 * rng.normal(size=(6, 24))[rng.integers(0, 6, 3000)]
    rows = rows.astype(np.float32)
    rows[100] = rows[200]  # a tie
    data = [(k, [float(x) for x in row]) for k, row in enumerate(rows)]
    # Made-up vectors that take no part.
    data += [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0]), (None, data[0][1])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    exact = rows.astype(float)
    hits = 0
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(s == scores[v] for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
    assert hits / 1500 >= 0.95


def test_vectors_are_found_by_the_scan_alone(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "scan", lambda *_: iter(()))
    vectors = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(50)], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [2.0, 0.0])]])
def test_vector_search_with_few_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    expected = {(0, 1, 20), (0, 2, 1), (20, 1, 0), (20, 2, 1)} if len(rows) == 3 else set()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == expected


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(50)] + [(k, 100) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 140)}


def test_pipeline_on_made_up_documents(spark):
    words = "der die und ist nicht mit ein haus baum wasser".split(), "the and of with house tree water is not one".split()
    rng = np.random.default_rng(8)
    rows = [(k, " ".join(rng.choice(words[k % 2], 60)), ("de", "en")[k % 2], f"s{k % 3}", 0) for k in range(40)]
    # Made-up additions: a copy, personal data, an empty text and a null row.
    rows += [(100, rows[0][1], "de", "s0", 0), (101, rows[1][1] + " mail joe@site.com now", "en", "s1", 0), (102, "", "en", "s1", 0), (103, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "").checkpoint()
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == columns or name == "packing"
        if name == "private_data":
            assert docs.where("text LIKE '%@%'").isEmpty()
    assert sorted(kept["language"]) == [*range(40), 100, 101]
    assert 100 not in kept["near_duplicates"] and sorted(kept["private_data"]) == sorted(kept["near_duplicates"])
    assert set(kept["packing"]) == set(kept["mixing"])
