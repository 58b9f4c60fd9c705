"""Each deterministic job matches its reference SQL run by DuckDB on the same tables.

The jobs run on the regular tables and on a small copy with NULLs, repeated rows and repeated
keys.
"""

from __future__ import annotations

import os

import pytest

from corpus_spark.plans import corpus, frequency, matrix, misprints, sentiment, streams, topic_tables, vocabulary
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root

CASES = [
    (topic_tables.topic_terms_in_order, topic_tables.TOPIC_TERMS_IN_ORDER_SQL),
    (frequency.corpus_word_counts, frequency.CORPUS_WORD_COUNTS_SQL),
    (frequency.top_words, frequency.TOP_WORDS_SQL),
    (frequency.frequent_words, frequency.FREQUENT_WORDS_SQL),
    (frequency.cloud_weights, frequency.CLOUD_WEIGHTS_SQL),
    (frequency.author_word_counts, frequency.AUTHOR_WORD_COUNTS_SQL),
    (frequency.author_word_shares, frequency.AUTHOR_WORD_SHARES_SQL),
    (frequency.author_top_words, frequency.AUTHOR_TOP_WORDS_SQL),
    (frequency.shared_vocabulary, frequency.SHARED_VOCABULARY_SQL),
    (frequency.common_top_words, frequency.COMMON_TOP_WORDS_SQL),
    (frequency.compare_author_frequencies, frequency.COMPARE_AUTHOR_FREQUENCIES_SQL),
    (sentiment.sentiment_arc, sentiment.SENTIMENT_ARC_SQL),
    (sentiment.scored_sentiment_arc, sentiment.SCORED_SENTIMENT_ARC_SQL),
    (sentiment.compare_lexicon_arcs, sentiment.COMPARE_LEXICON_ARCS_SQL),
    (sentiment.normalize_lexicon, sentiment.NORMALIZE_LEXICON_SQL),
    (sentiment.lexicon_balance, sentiment.LEXICON_BALANCE_SQL),
    (sentiment.emotion_words, sentiment.EMOTION_WORDS_SQL),
    (sentiment.sentiment_contributions, sentiment.SENTIMENT_CONTRIBUTIONS_SQL),
    (sentiment.sentiment_word_contexts, sentiment.SENTIMENT_WORD_CONTEXTS_SQL),
    (sentiment.doubtful_lexicon_labels, sentiment.DOUBTFUL_LEXICON_LABELS_SQL),
    (sentiment.word_sentiment_matrix, sentiment.WORD_SENTIMENT_MATRIX_SQL),
    (sentiment.comparison_weights, sentiment.COMPARISON_WEIGHTS_SQL),
    (sentiment.most_negative_chapters, sentiment.MOST_NEGATIVE_CHAPTERS_SQL),
    (sentiment.chapter_sentiment, sentiment.CHAPTER_SENTIMENT_SQL),
    (sentiment.emotion_profile, sentiment.EMOTION_PROFILE_SQL),
    (sentiment.lexicon_coverage, sentiment.LEXICON_COVERAGE_SQL),
    (sentiment.lexicon_conflicts, sentiment.LEXICON_CONFLICTS_SQL),
    (sentiment.sentiment_tagged_tokens, sentiment.SENTIMENT_TAGGED_TOKENS_SQL),
    (sentiment.work_sentiment_summary, sentiment.WORK_SENTIMENT_SUMMARY_SQL),
    (corpus.ingest_text_lines, corpus.INGEST_TEXT_LINES_SQL),
    (corpus.annotate_lines, corpus.ANNOTATE_LINES_SQL),
    (corpus.tokenize_corpus, corpus.TOKENIZE_CORPUS_SQL),
    (corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    (corpus.words_per_chapter, corpus.WORDS_PER_CHAPTER_SQL),
    (corpus.corpus_profile, corpus.CORPUS_PROFILE_SQL),
    (corpus.chapter_heading_check, corpus.CHAPTER_HEADING_CHECK_SQL),
    (corpus.conflicting_line_versions, corpus.CONFLICTING_LINE_VERSIONS_SQL),
    (corpus.corpus_works, corpus.CORPUS_WORKS_SQL),
    (corpus.select_works_by_id, corpus.SELECT_WORKS_BY_ID_SQL),
    (corpus.select_works_by_title, corpus.SELECT_WORKS_BY_TITLE_SQL),
    (corpus.split_title_lines, corpus.SPLIT_TITLE_LINES_SQL),
    (corpus.normalize_stop_words, corpus.NORMALIZE_STOP_WORDS_SQL),
    (corpus.extend_stop_words, corpus.EXTEND_STOP_WORDS_SQL),
    (corpus.tokenize_sentences, corpus.TOKENIZE_SENTENCES_SQL),
    (corpus.sentence_stats, corpus.SENTENCE_STATS_SQL),
    (corpus.nth_sentence, corpus.NTH_SENTENCE_SQL),
    (corpus.chapter_counts, corpus.CHAPTER_COUNTS_SQL),
    (corpus.chapter_pieces, corpus.CHAPTER_PIECES_SQL),
    (matrix.tidy_dtm, matrix.TIDY_DTM_SQL),
    (matrix.load_term_matrix, matrix.LOAD_TERM_MATRIX_SQL),
    (matrix.dtm_vocabulary, matrix.DTM_VOCABULARY_SQL),
    (matrix.term_document_frequency, matrix.TERM_DOCUMENT_FREQUENCY_SQL),
    (matrix.document_terms, matrix.DOCUMENT_TERMS_SQL),
    (matrix.chapter_word_counts, matrix.CHAPTER_WORD_COUNTS_SQL),
    (topic_tables.top_topic_terms, topic_tables.TOP_TOPIC_TERMS_SQL),
    (topic_tables.topic_log_ratio, topic_tables.TOPIC_LOG_RATIO_SQL),
    (topic_tables.split_document_keys, topic_tables.SPLIT_DOCUMENT_KEYS_SQL),
    (topic_tables.topic_distribution, topic_tables.TOPIC_DISTRIBUTION_SQL),
    (topic_tables.classify_documents, topic_tables.CLASSIFY_DOCUMENTS_SQL),
    (topic_tables.consensus_topics, topic_tables.CONSENSUS_TOPICS_SQL),
    (topic_tables.misclassified_documents, topic_tables.MISCLASSIFIED_DOCUMENTS_SQL),
    (topic_tables.consensus_agreement, topic_tables.CONSENSUS_AGREEMENT_SQL),
    (topic_tables.top_documents_per_topic, topic_tables.TOP_DOCUMENTS_PER_TOPIC_SQL),
    (vocabulary.distinctive_words, vocabulary.DISTINCTIVE_WORDS_SQL),
    (vocabulary.changed_word_counts, vocabulary.CHANGED_WORD_COUNTS_SQL),
    (vocabulary.attribute_unsigned_works, vocabulary.ATTRIBUTE_UNSIGNED_WORKS_SQL),
    (vocabulary.word_pair_counts, vocabulary.WORD_PAIR_COUNTS_SQL),
    (misprints.proofreading_list, misprints.PROOFREADING_LIST_SQL),
    (streams.streaming_line_ingest, streams.STREAMING_LINE_INGEST_SQL),
    (streams.streaming_word_counts, streams.STREAMING_WORD_COUNTS_SQL),
    (streams.streaming_sentiment_arc, streams.STREAMING_SENTIMENT_ARC_SQL),
    (streams.hourly_fetch_volume, streams.HOURLY_FETCH_VOLUME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
