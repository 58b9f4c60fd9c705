"""Loading deliveries: batch merges and streams give the clean line table whatever the order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from corpus_spark.operators.lines import clean_lines
from corpus_spark.sources.ingest import (
    BLOCK_BITS,
    BLOCK_KEYS,
    compact_lines,
    current_blocks,
    current_lines,
    ingest_lines,
    merge_lines,
    numbered_lines,
    read_block_rows,
    read_log,
    read_quarantine,
    stored_lines,
    unused_files,
)
from corpus_spark.sources.tables import TEXT_LINES
from corpus_spark.streaming import lines as st
from tests.compare import rows_of
from tests.tables import at

# Made-up deliveries: a re-delivery with corrected text, a later NULL text that still wins,
# an exact repeat, a late row that must not replace a newer one, and rows without keys.
DELIVERIES = [
    (1, 1, "first", at(0)),
    (1, 1, "first fixed", at(50)),
    (1, 2, "kept", at(1)),
    (1, 2, None, at(60)),
    (1, 3, "same", at(2)),
    (1, 3, "same", at(2)),
    (2, 1, "new\r", at(90)),
    (2, 1, "old", at(10)),
    (None, 4, "no work", at(3)),
    (2, None, "no pos", at(4)),
    (2, 5, "no time", None),
]
EXPECTED = {(1, 1): "first fixed", (1, 2): None, (1, 3): "same", (2, 1): "new\r"}


def _df(spark, rows):
    return spark.createDataFrame(rows, TEXT_LINES)


def _as_dict(df):
    return {(r.work_id, r.pos): r.text for r in df.collect()}


def test_clean_lines_keep_latest_delivery(spark):
    assert _as_dict(clean_lines(_df(spark, DELIVERIES))) == EXPECTED


def test_ingest_is_idempotent_and_order_free(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    table, quarantine = os.path.join(folder, "t"), os.path.join(folder, "q")
    late_first = [DELIVERIES[i] for i in (1, 3, 6, 8)]
    early_later = [DELIVERIES[i] for i in (0, 2, 4, 5, 7, 9, 10)]
    ingest_lines(_df(spark, late_first), table, quarantine)
    once = ingest_lines(_df(spark, early_later), table, quarantine)
    assert _as_dict(once) == EXPECTED
    again = ingest_lines(_df(spark, DELIVERIES), table, quarantine)
    assert _as_dict(again) == EXPECTED
    reasons = read_quarantine(spark, table, quarantine).groupBy("reason").count().collect()
    counts = {r.reason: r["count"] for r in reasons}
    # Rows without keys: one in the first load, two in the second, three in the third; the
    # NULL-text delivery is reported by the first and third loads.
    assert counts == {"missing_key": 6, "null_text": 2}


def test_a_half_written_load_is_ignored(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    table, quarantine = os.path.join(folder, "t"), os.path.join(folder, "q")
    ingest_lines(_df(spark, DELIVERIES), table, quarantine)
    before = read_quarantine(spark, table, quarantine).count()
    # Made-up remains of a load that stopped before its last step: one line, one rejected row.
    unfinished = F.lit("999999999999-stopped").alias("load")
    rest = _df(spark, [(1, 1, "half", at(999))])
    rest.select("*", F.lit(0).cast("long").alias("block"), unfinished).write.mode("append").partitionBy("load").parquet(f"{table}/lines")
    rejected = rest.select("*", F.lit("null_text").alias("reason"), unfinished)
    rejected.write.mode("append").partitionBy("load").parquet(quarantine)
    assert read_quarantine(spark, table, quarantine).count() == before
    again = _as_dict(ingest_lines(_df(spark, [(3, 1, "next", at(1))]), table, quarantine))
    assert again == EXPECTED | {(3, 1): "next"}


def test_a_load_rewrites_only_the_blocks_it_touches(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    table, quarantine = os.path.join(folder, "t"), os.path.join(folder, "q")
    far = 10 * 2**BLOCK_BITS
    ingest_lines(_df(spark, [(1, 1, "a", at(0)), (1, 2, "b", at(0)), (1, far, "c", at(0)), (2, 1, "d", at(0))]), table, quarantine)
    now = ingest_lines(_df(spark, [(1, 2, "new", at(1)), (3, 1, None, at(1))]), table, quarantine)
    assert _as_dict(now) == {(1, 1): "a", (1, 2): "new", (1, far): "c", (2, 1): "d", (3, 1): None}
    stored = spark.read.parquet(f"{table}/lines").groupBy("load").count().orderBy("load").collect()
    assert [r["count"] for r in stored] == [4, 3]


FAR = 2**BLOCK_BITS


def _three_blocks(spark, folder):
    """A table of three blocks from three loads, of which the last one only adds a late line."""
    table = os.path.join(folder, "t")
    keep = {"lengths": lambda lines: lines.select(*BLOCK_KEYS, "place", F.length("text").alias("length"))}
    for rows in (
        [(1, 5, "e", at(0)), (1, 7, "gg", at(0)), (2, 1, "other", at(0))],
        [(1, FAR + 3, "late", at(0)), (1, 9 * FAR, None, at(0))],
        [(1, 2, "first", at(0))],
    ):
        merge_lines(_df(spark, rows), table, os.path.join(folder, "q"), block_rows=keep)
    return table


def _loads_read(lines):
    return {path.split("load=")[1].split("-")[0][-1] for path in lines.inputFiles() if "/lines/" in path}


def test_only_files_of_the_wanted_blocks_are_opened(spark, tmp_path):
    table = _three_blocks(spark, str(tmp_path))
    blocks = current_blocks(spark, table)
    assert sorted((r.work_id, r.block, r.lines, r.load[:12][-1]) for r in blocks.collect()) == [(1, 0, 3, "3"), (1, 1, 1, "2"), (1, 9, 1, "2"), (2, 0, 1, "1")]
    assert _loads_read(stored_lines(spark, table, blocks.where("work_id = 1 AND block = 0"))) == {"3"}
    assert _loads_read(stored_lines(spark, table, blocks.where("block > 0"))) == {"2"}
    assert stored_lines(spark, table, blocks.where("block = 7")).collect() == []


def test_late_lines_shift_the_numbers_after_them(spark, tmp_path):
    table = _three_blocks(spark, str(tmp_path))
    numbers = {(r.work_id, r.pos): r.linenumber for r in numbered_lines(spark, table).collect()}
    assert numbers == {(1, 2): 1, (1, 5): 2, (1, 7): 3, (1, FAR + 3): 4, (1, 9 * FAR): 5, (2, 1): 1}


def test_compaction_moves_lines_out_of_mostly_replaced_files(spark, tmp_path):
    table = _three_blocks(spark, str(tmp_path))

    def state():
        kept = read_block_rows(spark, table, "lengths", "work_id long, block long, place long, length int")
        return _as_dict(current_lines(spark, table)), sorted(map(str, kept.collect())), sorted(map(str, numbered_lines(spark, table).collect()))

    before = state()
    assert len(before[1]) == 6 and unused_files(spark, table).count() == 0
    assert compact_lines(spark, table) == 1  # work 2, whose file also holds the old block of work 1
    assert state() == before
    (unused,) = unused_files(spark, table).collect()
    assert os.path.exists(unused.path) and "load=000000000001-" in unused.path
    os.remove(unused.path)
    assert compact_lines(spark, table) == 0 and state() == before
    merge_lines(_df(spark, [(2, 1, "newer", at(9))]), table, str(tmp_path / "q"))
    assert _as_dict(current_lines(spark, table)) == before[0] | {(2, 1): "newer"}


def test_a_load_of_rejected_rows_only(spark, tmp_path):
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    assert _as_dict(ingest_lines(_df(spark, [(None, 1, "no work", at(0))]), table, quarantine)) == {}
    assert read_quarantine(spark, table, quarantine).count() == 1
    assert _as_dict(ingest_lines(_df(spark, [(1, 1, "a", at(0))]), table, quarantine)) == {(1, 1): "a"}


def test_a_repeated_batch_changes_no_derived_table(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    table = os.path.join(folder, "t")

    def texts(changes):
        return changes.select("work_id", "text", "sign")

    for rows in (DELIVERIES, DELIVERIES, [(1, 1, "third", at(70)), (1, 3, "older", at(1))]):
        merge_lines(_df(spark, rows), table, os.path.join(folder, "q"), {"texts": texts})
    log = read_log(spark, table, f"{table}/texts", "work_id long, text string, sign int")
    found = sorted((r.load[:12], r.work_id, r.text or "", r.sign) for r in log.collect())
    first, third = "000000000001", "000000000003"
    assert found == [
        (first, 1, "", 1),
        (first, 1, "first fixed", 1),
        (first, 1, "same", 1),
        (first, 2, "new\r", 1),
        (third, 1, "first fixed", -1),
        (third, 1, "third", 1),
    ]


def test_stream_restart_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    source, sink, checkpoint = (os.path.join(folder, n) for n in ("in", "out", "chk"))
    _df(spark, DELIVERIES[:5]).coalesce(1).write.mode("append").parquet(source)
    st.run_line_ingest(spark, source, sink, checkpoint)
    first = _as_dict(current_lines(spark, sink))
    assert first[(1, 1)] == "first fixed"
    # A second file arrives; the restarted stream picks up only what is new.
    _df(spark, DELIVERIES[5:]).coalesce(1).write.mode("append").parquet(source)
    st.run_line_ingest(spark, source, sink, checkpoint)
    assert _as_dict(current_lines(spark, sink)) == EXPECTED
    # Running again with nothing new changes nothing.
    st.run_line_ingest(spark, source, sink, checkpoint)
    assert _as_dict(current_lines(spark, sink)) == EXPECTED


def test_streaming_word_counts_replace_old_versions(spark):
    folder = tempfile.mkdtemp(prefix="stream-words-")
    source, sink, checkpoint = (os.path.join(folder, n) for n in ("in", "out", "chk"))
    stop = spark.createDataFrame([("the",)], "word string")
    first = [(1, 1, "the cat sat", at(0)), (1, 2, "cat", at(1))]
    _df(spark, first).coalesce(1).write.mode("append").parquet(source)
    st.run_word_counts(spark, source, stop, sink, checkpoint)
    second = [(1, 1, "the dog sat", at(5)), (1, 2, "cat", at(0)), (1, 1, "the cat sat", at(0))]
    _df(spark, second).coalesce(1).write.mode("append").parquet(source)
    st.run_word_counts(spark, source, stop, sink, checkpoint)
    got = {(r.work_id, r.word): r.n for r in st.read_word_counts(spark, sink).collect()}
    assert got == {(1, "dog"): 1, (1, "sat"): 1, (1, "cat"): 1}


def test_streamed_polarity_arc_renumbers_late_lines(spark):
    folder = tempfile.mkdtemp(prefix="stream-arc-")
    source, sink, checkpoint = (os.path.join(folder, n) for n in ("in", "out", "chk"))
    flags = spark.createDataFrame(
        [("good", True, False), ("bad", False, True)], "word string, polar_positive boolean, polar_negative boolean"
    )
    rows = [(1, p, "good" if p % 2 else "bad", at(p)) for p in range(2, 200, 2)]
    _df(spark, rows).coalesce(1).write.mode("append").parquet(source)
    st.run_polarity_counts(spark, source, flags, sink, checkpoint)
    # A late line at the front shifts every later line by one.
    _df(spark, [(1, 1, "good", at(999))]).coalesce(1).write.mode("append").parquet(source)
    st.run_polarity_counts(spark, source, flags, sink, checkpoint)
    got = {r["index"]: (r.negative, r.positive) for r in st.read_polarity_arc(spark, sink).collect()}
    all_rows = sorted(rows + [(1, 1, "good", at(999))], key=lambda r: r[1])
    expected = {}
    for n, r in enumerate(all_rows, start=1):
        neg, pos = expected.get(n // 80, (0, 0))
        expected[n // 80] = (neg + (r[2] == "bad"), pos + (r[2] == "good"))
    assert got == expected


def test_line_table_columns(spark):
    df = clean_lines(_df(spark, DELIVERIES))
    assert df.columns == ["work_id", "pos", "text"]
    assert df.where(F.col("text").isNull()).count() == 1
    assert rows_of(df.toPandas(), ["work_id", "pos"])


def test_continuous_stream_picks_up_new_files(spark):
    folder = tempfile.mkdtemp(prefix="stream-live-")
    source, sink, checkpoint = (os.path.join(folder, n) for n in ("in", "out", "chk"))
    _df(spark, DELIVERIES[:4]).coalesce(1).write.mode("append").parquet(source)
    query = st.run_line_ingest(spark, source, sink, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        _df(spark, DELIVERIES[4:]).coalesce(1).write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _as_dict(current_lines(spark, sink)) == EXPECTED
