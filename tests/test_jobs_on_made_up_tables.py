"""Whole jobs on a small made-up corpus with dirty rows, against hand-computed results."""

from __future__ import annotations

import pytest

from corpus_spark.plans import corpus, frequency, sentiment
from tests.tables import at, write_tables

# Made-up lines: a title, two headings (one lower case), a NULL line, a line re-delivered later
# with corrected text (plus an exact copy of the correction), and a second work.
LINES = [
    (1000, 1, "My Book", at(0)),
    (1000, 2, "CHAPTER I", at(1)),
    (1000, 3, "Good day. Bad night!", at(2)),
    (1000, 4, None, at(3)),
    (1000, 5, "chapter ii", at(4)),
    (1000, 6, "bad bad GOOD the", at(5)),
    (1000, 6, "bad good the the", at(9)),
    (1000, 6, "bad good the the", at(9)),
    (2000, 1, "Nothing here", at(0)),
]
# Made-up lexicon rows with stray spaces, capitals and a repeated row.
LEXICON = [
    ("polar", " Good", "Positive", None),
    ("polar", "bad", "negative", None),
    ("polar", "bad", "negative", None),
    ("scored", "good", None, 3),
    ("scored", "BAD ", None, -2),
    ("emotive", "good", "joy", None),
    ("emotive", "good", "positive", None),
]
STOP = [("the ", "core"), ("THE", "long"), ("my", "short")]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, text_lines=LINES, lexicon_entries=LEXICON, stop_words=STOP)


def test_top_words(spark, folder):
    got = [(r["rank"], r.word, r.n) for r in frequency.top_words(spark, folder).collect()]
    words = ["bad", "chapter", "good", "book", "day", "here", "i", "ii", "night", "nothing"]
    assert got == [(i + 1, w, 2 if i < 3 else 1) for i, w in enumerate(words)]


def test_chapter_sentiment_and_most_negative(spark, folder):
    got = {(r.work_id, r.chapter): (r.positive, r.negative, r.sentiment, r.words) for r in sentiment.chapter_sentiment(spark, folder).collect()}
    assert got == {(1000, 0): (0, 0, 0, 2), (1000, 1): (1, 1, 0, 6), (1000, 2): (1, 1, 0, 6), (2000, 0): (0, 0, 0, 2)}
    worst = sorted((r.chapter, r.negativewords, r.words) for r in sentiment.most_negative_chapters(spark, folder).collect())
    assert worst == [(1, 1, 6), (2, 1, 6)]


def test_three_lexicon_arc(spark, folder):
    got = sorted(tuple(r) for r in sentiment.compare_lexicon_arcs(spark, folder).collect())
    assert got == [("emotive", 0, 2, 0, 2), ("polar", 0, 0, 2, 2), ("scored", 0, 2, None, None)]


def test_annotated_lines_use_latest_delivery(spark, folder):
    rows = {r.pos: (r.linenumber, r.chapter, r.text) for r in corpus.annotate_lines(spark, folder).where("work_id = 1000").collect()}
    assert rows[6] == (6, 2, "bad good the the")
    assert rows[4] == (4, 1, None)


def test_lexicon_balance_fills_missing_labels(spark, folder):
    got = {(r.lexicon, r.sentiment): r.n for r in sentiment.lexicon_balance(spark, folder).collect()}
    assert got == {
        ("polar", "positive"): 1,
        ("polar", "negative"): 1,
        ("emotive", "positive"): 1,
        ("emotive", "negative"): 0,
        ("fiscal", "positive"): 0,
        ("fiscal", "negative"): 0,
    }


def test_stop_lists_normalized_and_extended(spark, folder):
    base = sorted(tuple(r) for r in corpus.normalize_stop_words(spark, folder).collect())
    assert base == [("my", "short"), ("the", "core"), ("the", "long")]
    extended = sorted(tuple(r) for r in corpus.extend_stop_words(spark, folder, words=["Miss", "the"]).collect())
    assert extended == [("miss", "custom"), ("my", "short"), ("the", "core"), ("the", "custom"), ("the", "long")]


def test_conflicting_versions_and_heading_check(spark, folder):
    (row,) = corpus.conflicting_line_versions(spark, folder).collect()
    assert (row.work_id, row.pos, row.versions, row.deliveries) == (1000, 6, 2, 3)
    assert (row.first_fetch, row.last_fetch) == (at(5), at(9))
    checks = {r.work_id: (r.strict, r.loose, r.indented) for r in corpus.chapter_heading_check(spark, folder).collect()}
    assert checks == {1000: (2, 2, 0), 2000: (0, 0, 0)}


def test_parameters_of_selection_jobs(spark, folder):
    picked = sorted((r.work_id, r.pos) for r in corpus.select_works_by_id(spark, folder, work_ids=[2000, 3000]).collect())
    assert picked == [(2000, 1)]
    third = [(r.work_id, r.sentence) for r in corpus.nth_sentence(spark, folder, work_ids=[1000], i=3).collect()]
    # Work 1000 reads "My Book CHAPTER I Good day. Bad night!  chapter ii bad good the the".
    assert third == []
    second = [(r.work_id, r.sentence) for r in corpus.nth_sentence(spark, folder, work_ids=[1000], i=2).collect()]
    assert second == [(1000, "bad night!  chapter ii bad good the the")]


def test_uncatalogued_works_and_profile(spark, folder):
    works = sorted(tuple(r) for r in corpus.corpus_works(spark, folder).collect())
    assert works == [(1000, None, 6), (2000, None, 1)]
    profile = {r.work_id: r for r in corpus.corpus_profile(spark, folder).collect()}
    p = profile[1000]
    assert (p.lines, p.blank_lines, p.chapters, p.words, p.distinct_words) == (6, 1, 2, 14, 10)
    assert p.stop_share == 3 / 14
    assert frequency.author_word_counts(spark, folder).count() == 0


def test_work_sentiment_summary(spark, folder):
    got = {r.work_id: (r.words, r.positive, r.negative, r.net, r.score) for r in sentiment.work_sentiment_summary(spark, folder).collect()}
    assert got == {1000: (14, 2, 2, 0, 2), 2000: (2, 0, 0, 0, 0)}
