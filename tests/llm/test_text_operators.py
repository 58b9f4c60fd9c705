"""Operators on document texts against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_spark.llm import fingerprints, languages, mixing, near_duplicates, packing, private_data, quality, tables, toxicity
from corpus_spark.llm.labelled import fold, training_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "of the river and then the bank " * 3000
# Made-up rows with nulls, empty and very long texts, repeated rows and ties.
ODD = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, LONG, "en", "a", len(LONG)),
    (4, "One two three four five six.", "en", None, 28),
    (4, "One two three four five six.", "en", None, 28),
    (5, "one TWO three, four five six", "EN; fr", "b", 28),
    (6, "!!! ??? ...", "", "b", 11),
    (None, "été 😀 über alles", "de", "b", 16),
    (7, "short", "xx", "", 5),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


def words_of(text):
    plain = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower())
    return plain.split()


def ngrams(text, n=5):
    words = words_of(text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_classes(rows):
    """Class and number of links of each document, by comparing all pairs."""
    ids, sets = [r[0] for r in rows], [ngrams(r[1]) for r in rows]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}
    for i in range(len(ids)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= 0.8 * len(sets[i] | sets[j]):
                links[ids[i]] += 1
                links[ids[j]] += 1
                old, new = sorted((root[ids[i]], root[ids[j]]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (root[i], links[i]) for i in ids}


def family(seed, size, words=120, edits=8):
    """Made-up texts that share most of their words, with an exact copy among them."""
    rng = np.random.default_rng(seed)
    base = [f"w{x}" for x in rng.integers(0, 10_000, words)]
    out = []
    for _ in range(size):
        text = list(base)
        for at in rng.integers(0, words, rng.integers(0, edits)):
            text[at] = f"x{rng.integers(0, 10_000)}"
        out.append(" ".join(text))
    return [*out, out[0]]


@pytest.mark.parametrize("block", [1024, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)  # small blocks split the families
    texts = [t for seed in range(4) for t in family(seed, 12)] + ["alone in the world of texts", "", "few words"]
    rows = list(enumerate(texts))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["links"]) for r in found} == brute_classes(rows)


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates.near_duplicate_classes(odd).collect()
    assert len(found) == len(ODD)
    assert {(r["doc_id"], r["class_id"], r["links"]) for r in found if r["doc_id"] in (1, 2, 4, 5, 6)} == {(1, 1, 0), (2, 2, 0), (4, 4, 2), (5, 4, 2), (6, 6, 0)}
    kept = near_duplicates.keep_one_of_each_class(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]


def test_documents_without_an_id_have_near_duplicates(spark):
    one = " ".join(f"w{n}" for n in range(100))
    rows = spark.createDataFrame([(None, one), (None, one), (5, one + " more"), (6, "something else")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(rows).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"], r["links"]) for r in found) == [(0, 5, 2), (0, 5, 2), (5, 5, 2), (6, 6, 0)]


def test_one_of_each_class_stays_whatever_the_ids(spark):
    # Made-up texts: near copies under one id, near copies without an id, and two unlike texts under one id.
    one, two = (" ".join(f"{c}{n}" for n in range(100)) for c in "vw")
    rows = [(1, one), (1, one + " more"), (2, one + " again"), (None, two), (None, two + " more"), (7, "something else"), (7, "quite another text")]
    kept = near_duplicates.keep_one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"][:2]) for r in kept) == [(0, "w0"), (1, "v0"), (7, "qu"), (7, "so")]


def test_band_plan_reaches_its_recall():
    bands, rows = near_duplicates.band_plan()
    assert bands * rows <= near_duplicates.MOST_HASHES
    assert 1 - (1 - 0.8**rows) ** bands >= near_duplicates.TARGET_RECALL


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) < 256 for x in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield f"{kind}:{m.start()}:{m.end()}"


def test_private_data_matches_plain_patterns(spark):
    # Made-up texts: random runs of the characters that the patterns care about.
    rng = np.random.default_rng(1)
    parts = [*"0123456789", "4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.1", "a@b.com", "@", ".", "-", " ", "_", "+", "(", ")", "x", "é", "😀"]
    texts = [None, "", "a@" + "b." * 20_000 + "c", "1" * 50_000, *("".join(rng.choice(parts, 40)) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = private_data.propose_spans(docs).select("doc_id", private_data.spelled("base").alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {k: ",".join(plain_spans(t)) for k, t in enumerate(texts)}


def test_private_data_is_masked(spark):
    # Made-up addresses, numbers and a made-up secret.
    text = "Mail joe@site.com or call +1 (555) 010-9999. password: 9f86d081884c7d659a2feaa0c55ad015"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "none here", 9)], "doc_id long, text string, n_chars long")
    docs = docs.withColumns({"base": F.col("doc_id"), "spans": F.lit("kept"), "others": F.lit(1)})
    masked = private_data.mask_private_data(docs)
    assert masked.columns == docs.columns
    rows = {r["doc_id"]: r for r in masked.collect()}
    assert all((r["base"], r["spans"], r["others"]) == (k, "kept", 1) for k, r in rows.items())
    assert rows[1]["text"].startswith("Mail <email> or call <phone>.") and "9f86" not in rows[1]["text"]
    assert rows[1]["n_chars"] == len(rows[1]["text"]) and rows[2]["text"] is None and rows[3]["text"] == "none here"


def test_reliability_favours_agreeing_labelers():
    votes = np.array([[1, 1, 1], [0, 0, 0], [1, 1, 0], [1, -1, -1]])
    private = private_data.estimate_reliability(["a"] * 4, votes, np.array([50.0, 50, 5, 5]))
    assert private[0] > 0.9 and private[1] < 0.1 and private[2] > 0.5


def test_classifier_tells_apart_spans_with_equal_votes(spark):
    # Made-up secrets. No list holds "vault" or "ledger"; what stands beside them elsewhere gives them away.
    rng = np.random.default_rng(2)
    known = [f"{word} vault: " for word in ("password", "login", "token")] * 20 + [f"{word} ledger: " + "0" * 8 for word in ("checksum", "hash", "digest")] * 20
    starts = [*known, "our vault: ", "our ledger: "]
    docs = [(k, start + "".join(rng.choice(list("0123456789")) + rng.choice(list("abcdef")) for _ in range(16 - 4 * ("000" in start)))) for k, start in enumerate(starts)]
    proposed = private_data.propose_spans(spark.createDataFrame(docs, "doc_id long, text string")).cache()
    votes = {r["votes"] for r in proposed.where("doc_id >= 120").select(F.explode("proposed.votes").alias("votes")).collect()}
    assert len(votes) == 1
    found = private_data.with_private_spans(proposed, private_data.fit_classifier(proposed)).collect()
    assert {r["doc_id"] for r in found if r["spans"]} == {k for k, start in enumerate(starts) if "vault" in start}
    nothing = private_data.propose_spans(spark.createDataFrame([(1, "a@b.com"), (2, None)], "doc_id long, text string"))
    assert private_data.fit_classifier(nothing) == []
    assert {r["doc_id"]: len(r["spans"]) for r in private_data.with_private_spans(nothing, []).collect()} == {1: 1, 2: 0}


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "if(id % 3 = 0, 'small', 'large') AS source", "0 AS copy")
    mixed = mixing.mix_sources(docs, {"small": 1.0, "large": 1.0}, epochs=2.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] / counts["large"] - 1) < 0.08 and abs(sum(counts.values()) / 12_000 - 1) < 0.05
    again = mixing.mix_sources(docs.repartition(7), {"small": 1.0, "large": 1.0}, epochs=2.0)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    positions = [r["position"] for r in mixed.select("position").collect()]
    assert positions == sorted(positions)


def test_mixing_keeps_null_sources(odd):
    rates = {r["source"]: r["rate"] for r in mixing.repetition_rates(odd, {None: 1.0}).collect()}
    assert rates[None] > 0 and rates["a"] == 0
    assert mixing.mix_sources(odd, {None: 1.0}).where("source IS NOT NULL").isEmpty()


@pytest.mark.parametrize("lengths", [[1], [1024], [5000, 3, 3, 3], [1023, 1, 1024, 700, 700, 700], [1] * 3000, []])
def test_packing_fills_every_sequence(lengths):
    pieces = packing.pack(np.array(lengths, np.int64))
    covered, filled = {}, {}
    for doc, start, n, sequence, offset in sorted(pieces):
        assert start == covered.get(doc, 0) and n > 0
        covered[doc] = start + n
    for _, _, n, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + n
    assert [covered[k] for k in range(len(lengths))] == lengths
    assert all(n == 1024 or n & (n - 1) == 0 for n in filled.values())


def test_packed_tokens_are_those_of_the_tokenizer(odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(odd.dropDuplicates(["doc_id"])).collect()
    digests = packing.piece_digests(packing.pack_documents(odd.dropDuplicates(["doc_id"]))).collect()
    for doc_id, text in {r[0]: r[1] for r in ODD}.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r["start"], r["tokens"]) for r in rows if r["doc_id"] == doc_id)
        assert [t for _, tokens in pieces for t in tokens] == ids
        for r in digests:
            if r["doc_id"] == doc_id:
                assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())


def test_fingerprints_add_up_over_paragraphs():
    a, b, both, swapped, longer = fingerprints.vectors(pa.array(["one line", "another one", "one line\nanother one", "another one\none line", "one line\nanother one\n"]))
    assert (a + b == both).all() and (both == swapped).all() and (longer != both).any()
    assert (fingerprints.decode(fingerprints.encode(np.array([a]))) == a).all()


def test_fingerprints_of_edited_documents(odd):
    rows = sorted(((r[0], r[1] or "") for r in ODD), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    texts = [t for _, t in rows]
    expected = sorted((str(i), len(t), hashlib.sha256(fingerprints.edit(t, n).encode()).hexdigest()) for (i, t), n in zip(rows, texts[1:] + texts[:1], strict=True))
    found = fingerprints.fingerprint_documents(odd).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in found) == expected
    assert all(0 <= r[c] <= 1 for r in found for c in ("near_edited", "near_next"))


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels.where(f"{label} IS NOT NULL"), "doc_id").select("predicted", label).collect()
    return np.mean([r[0] == r[1] for r in rows])


def test_classifiers_on_held_out_labels(spark, sf001):
    docs, labels = tables.read(spark, sf001, "documents"), tables.read(spark, sf001, "labels")
    assert accuracy(quality.quality_of(docs, labels), labels, "quality") > 0.95
    assert accuracy(toxicity.toxicity_of(docs, labels), labels, "toxic") > 0.95


def test_classifiers_never_see_held_out_labels(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "'t' AS text")
    sample = training_sample(docs, docs.selectExpr("doc_id", "1 AS toxic"), "toxic", fold(5) != 0, 1000)
    seen = {r["doc_id"] for r in sample.collect()}
    assert seen == {k for k in range(200) if zlib.crc32(str(k).encode()) % 5 != 0}


def test_disguised_insults_are_found(spark):
    model = toxicity.ToxicityModel({f"{toxicity.fold_word('idiot')} ": 3.0, f"{toxicity.fold_word('clown')} ": 3.0}, (toxicity.fold_word("clown fish"),))
    texts = ["you 1d10t!", "уоu іdіоt", "a clown fish swims", "idiotic? no", None, "IDIOT"]
    rows = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert [r["predicted"] for r in sorted(rows)] == [1, 1, 0, 0, 0, 1]


def test_languages_of_documents(spark, sf001):
    docs = tables.read(spark, sf001, "documents")
    made_up = spark.createDataFrame([(-1, None, "en", "src0", 0), (-2, "12 34 !!", "en", "src0", 8), (-3, "xq zkj qqx wvz kxj zzq " * 30, None, None, 1)], SCHEMA)
    gone = languages.without_known_language(docs.unionByName(made_up)).select("doc_id").collect()
    assert {r["doc_id"] for r in gone} == {-1, -2, -3}
    pages = languages.languages_of_pages(tables.read(spark, sf001, "pages"), docs)
    assert pages.where("language = declared").count() >= 0.98 * pages.count()


def test_rare_languages_of_large_tables_are_known(spark):
    # Made-up documents: two common languages, and one with five documents of 40,005.
    common = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'the house and the water of the tree ', 'das haus und der baum ist nicht ') || id AS text", "if(id % 2 = 0, 'en', 'de') AS lang", "'a' AS source")
    greek = [(-k, f"το σπίτι και το δέντρο είναι κοντά στο νερό {k}", "el", "a") for k in range(1, 6)]
    docs = common.unionByName(spark.createDataFrame(greek, common.schema))
    assert languages.fit_text_model(docs).languages == ("de", "el", "en")
    assert languages.without_known_language(docs).isEmpty()


def test_every_operator_takes_empty_tables_and_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert quality.quality_of(docs, labels).count() == n
        assert toxicity.toxicity_of(docs, labels).count() == n
        assert fingerprints.fingerprint_documents(docs).count() == n
        assert near_duplicates.near_duplicate_classes(docs).count() == n
        assert private_data.mask_private_data(docs).count() == n
        assert (packing.pack_documents(docs).count() >= n) and (n or packing.pack_documents(docs).isEmpty())
        assert mixing.mix_sources(docs).columns == [*docs.columns, "copy", "position"] and mixing.mix_sources(docs).count() >= 0
        assert languages.without_known_language(docs).select(F.count("*")).first()[0] <= n
