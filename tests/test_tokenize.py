"""Word, sentence and chapter tokenizers on hand-made lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpus_spark.functions import patterns
from corpus_spark.operators.lines import annotate
from corpus_spark.operators.tokenize import chapter_piece_counts, regex_pieces, sentences, tokenize_words

LINES = [
    "Seven grey geese flew over the mill -",
    "the miller counted them -",
    "Nobody in the village believed him -",
    "nor his dog",
]


def _words(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line int, text string")
    return tokenize_words(df, "text").orderBy("line", "word_index").collect()


def test_tokens_per_line(spark):
    rows = _words(spark, LINES)
    per_line = Counter(r.line for r in rows)
    assert [per_line[i] for i in range(4)] == [7, 4, 6, 3]
    counts = Counter(r.word for r in rows)
    assert len(counts) == 18
    assert [w for w, n in counts.items() if n > 1] == ["the"]
    assert all(r.word == r.word.lower() for r in rows)




def test_inner_punctuation_and_numbers(spark):
    rows = _words(spark, ["Don't _any_ well-known 3.14 1,000 e.g. Brontë's 'quoted'"])
    assert [r.word for r in rows] == ["don't", "_any_", "well", "known", "3.14", "1,000", "e.g", "brontë's", "quoted"]
    assert [r.word_index for r in rows] == list(range(9))


def test_null_blank_and_very_long_lines(spark):
    rows = _words(spark, [None, "", "   ", " - ; ", "a1" * 20000])
    assert len(rows) == 1
    assert rows[0].line == 4 and rows[0].word == "a1" * 20000


def _lines(spark, works):
    rows = [(w, pos, t) for w, texts in works.items() for pos, t in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, "work_id long, pos long, text string")


def test_sentences_break_after_abbreviation(spark):
    lines = _lines(spark, {1: ['Mr. Gray left at 3.15 p.m. today. "Why?" Nobody knew']})
    got = [r.sentence for r in sentences(lines, block_bits=1).orderBy("sentence_index").collect()]
    assert got == ["mr.", "gray left at 3.15 p.m. today.", '"why?"', "nobody knew"]


def test_sentences_across_lines_blank_and_null(spark):
    # Sentences run over line breaks; blank, space-only and NULL lines add only white space.
    texts = ["It was late.", "", None, "  Then she", "left!  ", "   ", "And so", "ended. The End"]
    lines = _lines(spark, {7: texts, 8: ["no capital after this. see", "more."]})
    got = sentences(lines, block_bits=1).orderBy("work_id", "sentence_index").collect()
    by_work = {}
    for r in got:
        by_work.setdefault(r.work_id, []).append((r.sentence_index, r.sentence))
    assert by_work[7] == [(1, "it was late."), (2, "then she left!"), (3, "and so ended."), (4, "the end")]
    assert by_work[8] == [(1, "no capital after this. see more.")]


def test_sentence_joining_keeps_inner_spacing(spark):
    lines = _lines(spark, {1: ["one", "", "two"]})
    got = sentences(lines).collect()
    assert [r.sentence for r in got] == ["one  two"]


def test_chapter_numbers_strict_and_loose(spark):
    texts = ["Title", "CHAPTER 1", "", "Chapter IV", "chapter closed", "Chapter One", None, "   Chapter 2"]
    lines = _lines(spark, {1: texts})
    strict = [r.chapter for r in annotate(lines, block_bits=1).orderBy("pos").collect()]
    loose = [r.chapter for r in annotate(lines, heading=patterns.HEADING_LOOSE, block_bits=1).orderBy("pos").collect()]
    assert strict == [0, 1, 1, 2, 3, 3, 3, 3]
    assert loose == [0, 1, 1, 2, 3, 4, 4, 4]


def test_line_numbers_follow_positions_with_gaps(spark):
    rows = [(5, p, f"l{p}") for p in (3, 10, 11, 5000, 5001, 90000)] + [(6, 2, "x")]
    lines = spark.createDataFrame(rows, "work_id long, pos long, text string")
    got = {(r.work_id, r.pos): r.linenumber for r in annotate(lines, block_bits=2).collect()}
    assert [got[(5, p)] for p in (3, 10, 11, 5000, 5001, 90000)] == [1, 2, 3, 4, 5, 6]
    assert got[(6, 2)] == 1


def test_chapter_pieces(spark):
    lines = _lines(spark, {1: ["T Chapter 1 a CHAPTER XII b CHAPTER the c"], 2: ["   ", None], 3: ["Chapter", "x"]})
    got = {r.work_id: r.chapters for r in chapter_piece_counts(lines).collect()}
    assert got == {1: 3, 3: 1}


def test_chapter_pieces_span_lines(spark):
    texts = ["front", "", "CHAPTER I", "body", "more", "CHAPTER II", "", "  ", "CHAPTER III", "end"]
    lines = _lines(spark, {4: texts})
    got = chapter_piece_counts(lines, block_bits=1).collect()
    # The delimiter takes one numeral letter, so "CHAPTER II" leaves "I" in the next piece:
    # pieces are "front", "body more", "I" and "II end".
    assert [(r.work_id, r.chapters) for r in got] == [(4, 4)]


def test_clean_word_core(spark):
    df = spark.createDataFrame([("_the_",), ("zaïro",), ("42",)], "w string")
    got = [r.c for r in df.select(F.regexp_substr("w", F.lit(patterns.CLEAN_WORD)).alias("c")).collect()]
    assert got == ["the", "za", None]


def test_regex_pieces_keep_text_as_is(spark):
    lines = _lines(spark, {1: ["T Chapter 1 a CHAPTER XII b CHAPTER the c"]})
    got = [r.piece for r in regex_pieces(lines).orderBy("piece_index").collect()]
    assert got == ["T ", " 1 a ", "II b CHAPTER the c"]


def test_regex_pieces_agree_with_piece_counts(spark, sf001):
    from corpus_spark.plans.common import lines_of

    lines = lines_of(spark, sf001)
    counted = {r.work_id: r.chapters for r in chapter_piece_counts(lines).collect()}
    pieces = regex_pieces(lines, block_bits=3).groupBy("work_id").agg(F.count(F.lit(1)).alias("n"), F.max("piece_index").alias("hi"))
    assert {r.work_id: r.n for r in pieces.collect()} == counted
    assert all(r.n == r.hi for r in pieces.collect())


def test_very_long_lines_in_sentences_and_pieces(spark):
    long_run = "a1" * 20000
    lines = _lines(spark, {1: [long_run, "Next. Then more " * 2000]})
    got = sentences(lines).orderBy("sentence_index").collect()
    assert got[0].sentence.startswith("a1a1") and len(got[0].sentence) > 40000
    assert len(got) == 2001
    pieces = regex_pieces(lines).collect()
    assert len(pieces) == 1 and len(pieces[0].piece) == 40000 + 1 + len("Next. Then more " * 2000)


def test_sentences_cut_after_a_mark_at_a_line_start(spark):
    # Made-up lines: the mark that ends a sentence stands alone at the start of the next line.
    lines = [(1, 0, "Quoi"), (1, 1, "? Non, dit-il."), (2, 0, "so it was"), (2, 1, ". And then"), (3, 0, "he said"), (3, 1, '." Then off')]
    found = sentences(spark.createDataFrame(lines, "work_id long, pos long, text string"))
    text = {}
    for r in found.orderBy("work_id", found.columns[1]).collect():
        text.setdefault(r["work_id"], []).append(r["sentence"])
    assert text == {1: ["quoi ?", "non, dit-il."], 2: ["so it was .", "and then"], 3: ['he said ."', "then off"]}
