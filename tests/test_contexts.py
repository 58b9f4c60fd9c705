"""Words in their context, over line ends, blank lines and block borders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_spark.operators.contexts import neighbouring_words, words_in_context
from corpus_spark.operators.scan import deal_by_block
from corpus_spark.plans import sentiment, vocabulary
from corpus_spark.session import kept
from tests.tables import at, write_tables


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_contexts_ignore_lines_and_blocks(spark, levels):
    rng = random.Random(levels)
    lines = [(w, pos, [f"w{rng.randint(0, 99)}" for _ in range(rng.choice([0, 0, 1, 1, 2, 9]))]) for w in (1, 2) for pos in sorted(rng.sample(range(200), 80))]
    table = spark.createDataFrame(lines, "work long, pos long, words array<string>").repartition(5)
    found = words_in_context(neighbouring_words(table, ["work"], "pos", 3, block_bits=2, levels=levels), 3).collect()
    expected = set()
    for work in (1, 2):
        text = [(pos, k, word) for w, pos, words in lines if w == work for k, word in enumerate(words)]
        words = [word for *_, word in text]
        expected |= {(work, *t, tuple(words[max(0, k - 3) : k]), tuple(words[k + 1 : k + 4])) for k, t in enumerate(text)}
    assert {(r.work, r.pos, r.word_index, r.word, tuple(r.before), tuple(r.after)) for r in found} == expected
    assert len(found) == len(expected)


def _steps_above_kept_rows(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]


def test_kept_lines_are_not_shuffled_again(spark):
    table = spark.createDataFrame([(1, pos, f"a{pos} b c") for pos in range(20)], "work_id long, pos long, text string")
    with kept(deal_by_block(table, ["work_id"], "pos")) as lines:
        split = lines.withColumn("words", F.split("text", " ")).drop("text")
        assert "Exchange hashpartitioning" not in _steps_above_kept_rows(neighbouring_words(split, ["work_id"], "pos", 3))
        pairs = vocabulary.neighbouring_words(lines)
        assert "Exchange hashpartitioning" not in _steps_above_kept_rows(pairs)
        assert pairs.count() == 59


# Made-up lines: "Miss" is listed as negative, but stands beside good words in this text.
LINES = ["", "Miss", "Bell", "", "is kind, very very kind!", "   ", "CHAPTER I", "A good, good Miss", None, "Evil"]
ENTRIES = [("polar", "miss", "negative", None), ("polar", "evil", "Negative", None), ("polar", "kind", "positive", None), ("polar", " Good", "positive", None)]


def test_contributing_words_in_context(spark):
    folder = write_tables(spark, text_lines=[(7, 10 * k, text, at(0)) for k, text in enumerate(LINES)], lexicon_entries=ENTRIES)
    found = sentiment.sentiment_word_contexts(spark, folder)
    assert found.columns == ["sentiment", "word", "work_id", "linenumber", "word_index", "before", "after"]
    rows = {(r.word, r.linenumber, r.word_index): (r.sentiment, r.before, r.after) for r in found.collect()}
    assert len(rows) == 7
    assert rows["miss", 2, 0] == ("negative", "", "bell is kind very very")
    assert rows["kind", 5, 4] == ("positive", "bell is kind very very", "chapter i a good good")
    assert rows["miss", 8, 3] == ("negative", "chapter i a good good", "evil")
    assert rows["evil", 10, 0] == ("negative", "i a good good miss", "")


def test_doubtful_labels_by_hand(spark):
    folder = write_tables(spark, text_lines=[(7, 10 * k, text, at(0)) for k, text in enumerate(LINES)], lexicon_entries=ENTRIES)
    rows = {r.word: r for r in sentiment.doubtful_lexicon_labels(spark, folder).collect()}
    # miss bell is kind very very kind chapter i a good good miss evil
    counts = {w: (r.n, r.near_positive, r.near_negative) for w, r in rows.items()}
    assert counts == {"miss": (2, 3, 1), "evil": (1, 2, 1), "kind": (2, 2, 1), "good": (2, 2, 4)}
    p = 9 / 16
    assert rows["miss"].doubt == pytest.approx((3 - 4 * p) / (4 * p * (1 - p)) ** 0.5)
    assert rows["kind"].doubt == pytest.approx(-(2 - 3 * p) / (3 * p * (1 - p)) ** 0.5)
    alone = write_tables(spark, text_lines=[(7, 0, "evil", at(0))], lexicon_entries=ENTRIES)
    assert [tuple(r) for r in sentiment.doubtful_lexicon_labels(spark, alone).collect()] == [("evil", "negative", 1, 0, 0, None)]
    assert sentiment.doubtful_lexicon_labels(spark, write_tables(spark)).where(F.col("n") > 0).count() == 0
