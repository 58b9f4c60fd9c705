"""Lexical search, hard negatives and near-copy groups against plain versions, on made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_spark.llm import hard_negatives, lexical_search, packed_minhash
from corpus_spark.llm.word_slices import word_slices

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    counts = [(doc, Counter(re.findall(TERM, (text or "").translate(UPPER)))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, words = len(counts), sum(c.total() for _, c in counts)
    held: dict = {}
    for item, text in items:
        held.setdefault(item, set()).update(re.findall(TERM, (text or "").translate(UPPER)))
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item, terms in held.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def made_up_texts(seed, n, words=60):
    rng = np.random.default_rng(seed)
    vocabulary = [*(f"w{k}" for k in range(40)), "Été", "THE", "x-y", "naïve", "1,5"]
    return [" ".join(rng.choice(vocabulary, rng.integers(1, words))) for _ in range(n)]


# Made-up rows: nulls, nothing but marks, repeated rows, a long text and one without an id.
ODD_DOCS = [(900, None), (901, ""), (902, "?! --"), (903, "w1 w2 été"), (903, "w1 w2 été"), (904, "w3, W4 " * 400_000), (None, "w1 w1 w1")]
ODD_ITEMS = [(1, None), (2, "..."), (None, "w7 w8"), (3, "w1 W1 w2"), (3, "naïve"), (4, "unheard-of")]


@pytest.mark.parametrize("settings", [{}, {"INDEX_BYTES": 300, "SCORE_CELLS": 7}])
def test_search_matches_plain_scores(spark, monkeypatch, settings):
    for name, value in settings.items():  # several indexes, and few scores at once
        monkeypatch.setattr(lexical_search, name, value)
    docs = [*enumerate(made_up_texts(1, 120)), *ODD_DOCS]
    items = [*((k + 10, t) for k, t in enumerate(made_up_texts(2, 25, 12))), *ODD_ITEMS]
    rows = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(3)
    found = lexical_search.best_documents(rows, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(docs, items, 5)


def test_search_in_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, items in ((none, one), (one, none)):
        assert lexical_search.best_documents(docs, items.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_slices_keep_words_whole():
    text = b"alpha  beta\tgamma" * 50
    parts = list(word_slices(text, re.compile(rb"\s"), 16))
    assert len(parts) > 10 and b"".join(parts) == text
    assert [w for p in parts for w in p.split()] == text.split()


def plain_negatives(rows, is_anchor, positives, negatives, low=50, high=95):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows]
    out = []
    for anchor, own, a in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            near = [(i, -s) for s, i, label in scored if label != own and -low * p <= -100 * s <= -high * p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 2048), (40, 7)])
def test_hard_negatives_match_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", blocks[1])
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 2)  # so that reading stops early
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(4, 6))
    rows = [(k, k % 4 if k % 9 else (k + 1) % 4, [float(x) for x in np.round(centers[k % 4] + rng.normal(size=6) / 2, 1)]) for k in range(300)]
    rows += [(300 + k, k % 2, rows[k][2]) for k in range(30)]  # equal vectors, so equal scores
    rows += [(400, 1, [0.0] * 6), (405, 9, rows[5][2])]
    # Made-up rows that take no part.
    nan, inf = float("nan"), float("inf")
    odd = [(500, None, rows[0][2]), (505, 1, None), (510, 1, [1.0] * 5 + [None]), (515, 1, [nan] * 6), (520, 1, [inf] * 6), (525, 1, [1.0]), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, 4, 3)
    expected = plain_negatives(rows, lambda i: i % 5 == 0, 4, 3)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_sorted_lists_read_only_what_they_need():
    rng = np.random.default_rng(1)
    rows = np.floor(256 * rng.normal(size=(5000, 3))).astype(np.int64)
    lists = hard_negatives.SortedLists(np.arange(5000), np.zeros(5000, int), rows, 1000)
    scored = []
    ((ids, scores),) = lists.best(np.array([300, -200, 0]), lambda new: scored.append(len(new)) or np.ones(len(new), bool), np.array([[-(2**62), 2**62]]), 3)
    exact = rows @ np.array([300, -200, 0])
    assert list(ids) == list(np.lexsort((np.arange(5000), -exact))[:3]) and list(scores) == list(exact[ids])
    assert sum(scored) < 1000


def plain_groups(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((d for (d, _), q in zip(docs, root) if q == r and d is not None), default=None) for r in root}
    return sorted(((d, len(s), least[r]) for (d, _), s, r in zip(docs, sets, root)), key=str)


def edited_copies(seed, size, words=150, edits=6):
    """Made-up texts with some words exchanged; most are linked only through the first, their original."""
    rng = np.random.default_rng(seed)
    base = [f"v{x}" for x in rng.integers(0, 10_000, words)]
    out = [" ".join(base)]
    for _ in range(size):
        text = list(base)
        for at in rng.integers(0, words, rng.integers(1, edits)):
            text[at] = f"y{rng.integers(0, 10_000)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("block", [4096, 9])
def test_near_copy_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(packed_minhash, "BLOCK_TEXTS", block)
    texts = [t for seed in range(6) for t in edited_copies(seed, 25)]
    docs = [(1000 - k, t) for k, t in enumerate(texts)]
    # Made-up rows: nulls, blanks, one and two words, repeated rows, other case, no id, long.
    docs += [(1, None), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "One\ntwo"), (6, "One\ntwo"), (7, "É é"), (8, "é é")]
    docs += [(None, texts[0]), (None, "only here without an id"), (9, "same words again " * 200_000), (10, "same words again")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, set_id string").repartition(3)
    found = packed_minhash.near_copy_groups(rows)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_groups(docs)


def test_no_documents_have_no_groups(spark):
    assert packed_minhash.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimates_are_close_to_the_true_similarity():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 2**63, 900).astype(np.uint64)
    for common in (0, 300, 600, 900):
        sets = [np.unique(np.concatenate((shared[:common], rng.integers(0, 2**63, 900 - common).astype(np.uint64)))) for _ in range(2)]
        signed = packed_minhash.pack(packed_minhash.minima(sets))
        assert abs(packed_minhash.estimates(signed[0], signed[1:])[0] - common / (1800 - common)) < 0.15
