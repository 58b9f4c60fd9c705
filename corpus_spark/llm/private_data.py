"""Personal data in texts: exact patterns, and further spans learned by weak supervision.

E-mail and IP addresses, card and phone numbers are found by fixed rules. Looser patterns propose
further spans: phone numbers without a country code, spelled-out e-mail addresses and secrets.
Labelers vote on every span: a regular expression on its shape, lists of words that announce
private or harmless numbers (a gazetteer), and the characters around it. None of them is right
always, so expectation-maximisation estimates how far each can be trusted, from their agreement
over the whole corpus. A classifier trained on the resulting probabilities picks the spans. It sees
no votes but the span and the words around it, so it also learns from words on no list.

Texts are only touched by SQL functions. What reaches the driver is one count per combination of
kind and votes, and the numbered features of a bounded sample of spans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.llm.logistic import fit_logistic
from corpus_spark.sources.output import write_table

# Possessive forms, and starts only where a run of characters begins or the last match ended: the
# matches are those of the plain patterns, but long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to match at all.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
PROPOSALS = {
    "local_phone": r"(?<![0-9A-Za-z+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9A-Za-z])",
    "spelled_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?i:at)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?i:dot)[)\]]) ?[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9]{24,}+",
}
KINDS = (*PATTERNS, *PROPOSALS)
# Words that announce private data, and words before harmless numbers and codes.
PRIVATE_WORDS = (
    "account", "address", "api", "apikey", "call", "card", "cell", "contact", "credential", "email",
    "e-mail", "fax", "key", "login", "mail", "mastercard", "mobile", "passwd", "password", "phone",
    "private", "reach", "secret", "tel", "telephone", "text", "token", "visa", "whatsapp", "write",
)
HARMLESS_WORDS = (
    "article", "build", "chapter", "checksum", "commit", "digest", "doi", "edition", "figure", "hash",
    "isbn", "issn", "item", "md5", "no", "number", "order", "page", "pages", "part", "revision",
    "section", "serial", "sha", "sha1", "sha256", "table", "version", "volume", "years",
)
CONTEXT = 30
# Numbers that the features of the classifier are hashed to, and the spans of each kind it learns from.
FEATURES = 512
TRAINING_SPANS = 4000
LABELERS = ("shape", "announced", "harmless", "bounded", "varied")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _located(pieces: str, found: str) -> str:
    """Matches with their places: the pieces between them (one more) tell where each begins."""
    return f"""
        if(size({found}) = 0, array(), aggregate(
            sequence(0, size({found}) - 1),
            struct(0 AS at, cast(array() AS array<struct<start: int, end: int, found: string, before: string, after: string>>) AS spans),
            (done, i) -> struct(
                done.at + length({pieces}[i]) + length({found}[i]) AS at,
                concat(done.spans, array(struct(
                    done.at + length({pieces}[i]) AS start,
                    done.at + length({pieces}[i]) + length({found}[i]) AS end,
                    {found}[i] AS found,
                    right({pieces}[i], {CONTEXT}) AS before,
                    left({pieces}[i + 1], {CONTEXT}) AS after))) AS spans),
            done -> done.spans))"""


def _digits(found: Column) -> Column:
    return F.translate(found, " ()+.-", "")


def _passes_luhn(digits: Column) -> Column:
    """The last digit counts once, the one before it twice (with its digits added up), and so on."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    digits = _digits(span["found"])
    if kind == "ip":
        return span["found"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return span["found"].rlike("[0-9]") & span["found"].rlike("[A-Za-z]")
    return F.lit(True)


def _votes(kind: str, span: Column) -> Column:
    """One vote per labeler: 1 for private, 0 against, -1 for none."""
    found = span["found"]
    shape = {
        "local_phone": found.rlike(r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
        "secret": found.rlike("^[0-9a-f]+$") | found.rlike("(?:[0-9]+[A-Za-z]+){3}"),
    }.get(kind, F.lit(True))
    # The last two words before the span.
    before = F.lower(span["before"])

    def announced(words: Sequence[str]) -> Column:
        return before.rlike(rf"\b(?:{'|'.join(words)})\b[^\p{{L}}]*(?:\p{{L}}+[^\p{{L}}]*)?$")

    glued = span["before"].rlike(r"[\p{L}\p{N}]$") | span["after"].rlike(r"^[\p{L}\p{N}]")
    repeated = found.rlike(r"^(.)\1*$") | F.regexp_replace(found, r"[^A-Za-z0-9]", "").rlike(r"(.)\1{7}")
    votes = (
        F.when(shape, 1).otherwise(0),
        F.when(announced(PRIVATE_WORDS), 1).otherwise(-1),
        F.when(announced(HARMLESS_WORDS), 0).otherwise(-1),
        F.when(glued, 0).otherwise(1),
        F.when(repeated, 0).otherwise(1),
    )
    return F.concat_ws(" ", F.lit(kind), *(v.cast("string") for v in votes))


def _features(kind: str, span: Column) -> Column:
    """What the classifier knows of a span, as numbers below ``FEATURES``: its form, the two words
    before it and the one after it, and the character before it."""
    found, before = span["found"], F.lower(span["before"])
    form = F.when(F.length(found) < 24, F.regexp_replace(F.regexp_replace(found, "[0-9]", "9"), r"\p{L}+", "a")).otherwise(
        F.concat_ws(" ", F.least(F.length(found), F.lit(100)).cast("string"), *(found.rlike(letters).cast("string") for letters in ("[g-z]", "[A-Z]", "[a-f]")))
    )
    facts = {
        "kind": F.lit(""),
        "form": form,
        "last": F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1),
        "second": F.regexp_extract(before, r"(\p{L}+)[^\p{L}]+\p{L}+[^\p{L}]*$", 1),
        "next": F.regexp_extract(F.lower(span["after"]), r"^[^\p{L}]*(\p{L}+)", 1),
        "mark": F.right(before, F.lit(1)),
    }
    return F.array(*(F.pmod(F.hash(F.lit(f"{kind} {name}"), value), F.lit(FEATURES)) for name, value in facts.items()))


def propose_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans found by the fixed rules, and ``proposed``, further ones that do
    not overlap them: arrays of ``kind, start, end, votes``, the latter with ``features`` too. Places count code points from 0, the
    end is exclusive. A null text has no spans."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = PATTERNS | PROPOSALS
    columns = {}
    for kind, pattern in patterns.items():
        likely = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike(r"[(\[](?i:at)[)\]]") if kind == "spelled_email" else F.lit(True)
        columns[f"_{kind}_found"] = F.when(likely, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    docs = docs.withColumns(columns)
    docs = docs.withColumns({f"_{k}_pieces": F.when(F.size(f"_{k}_found") > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    docs = docs.withColumns({f"_{k}": F.expr(_located(f"_{k}_pieces", f"_{k}_found")) for k in patterns})

    def spans(kinds: Sequence[str]) -> Column:
        def of(kind: str) -> Column:
            kept = F.filter(f"_{kind}", lambda s: _valid(kind, s))
            features = (lambda s: [_features(kind, s).alias("features")]) if kind in PROPOSALS else lambda s: []
            return F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _votes(kind, s).alias("votes"), *features(s)))

        return F.concat(*map(of, kinds))

    docs = docs.withColumns({"base": spans(tuple(PATTERNS)), "proposed": spans(tuple(PROPOSALS))})
    apart = F.expr("filter(proposed, p -> NOT exists(base, b -> p.start < b.end AND b.start < p.end))")
    return docs.withColumn("proposed", apart).drop(*(f"_{k}{part}" for k in patterns for part in ("", "_found", "_pieces")))


def estimate_reliability(kinds: Sequence[str], votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each combination of votes is private, by expectation-maximisation.

    ``votes`` has a row per combination and a column per labeler. Every labeler votes for, against or
    not at all with chances of its own for private and for harmless spans, and every kind has its own
    share of private ones. Not voting counts as an answer: a labeler that only ever votes one way tells
    something by when it does. Estimates start on the side of the votes and count a few imagined
    spans, so that labelers who always agree stay short of certainty.
    """
    names, kind = np.unique(list(kinds), return_inverse=True)
    cast = votes >= 0
    given = np.stack([votes == answer for answer in (-1, 0, 1)]).astype(float)
    imagined = np.array([[4.0, 4.0, 1.0], [4.0, 1.0, 4.0]])  # harmless, private
    private = np.where(cast.any(1), (votes * cast).sum(1) / np.maximum(cast.sum(1), 1), 0.5) * 0.8 + 0.1
    for _ in range(rounds):
        weight = np.stack((counts * (1 - private), counts * private))
        share = (np.bincount(kind, weight[1], len(names)) + 2) / (np.bincount(kind, counts, len(names)) + 4)
        chance = np.einsum("cr,arl->cal", weight, given) + imagined[:, :, None]
        chance /= chance.sum(1, keepdims=True)
        odds = np.log(share / (1 - share))[kind] + np.einsum("arl,al->r", given, np.log(chance[1] / chance[0]))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - private).max() < 1e-9:
            break
        private = updated
    return private


def fit_classifier(spans: DataFrame) -> list[float]:
    """Intercept and weight of each feature; none without proposed spans.

    ``spans`` has the columns ``base`` and ``proposed``. The labelers' reliability comes from all
    spans: their combinations of votes are few, three votes of five labelers for each kind. The
    classifier learns from at most ``TRAINING_SPANS`` proposed spans of each kind, chosen at random.
    """
    voted = F.concat("base.votes", "proposed.votes")
    rows = spans.select(F.explode(voted).alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    if not rows:
        return []
    held = Counter()
    for r in rows:
        held[r["votes"].split(" ")[0]] += r["count"]
    # A random share of about twice the sample goes on, so that no task sorts spans from the whole corpus.
    share = F.create_map(*(F.lit(x) for kind, n in held.items() for x in (kind, 2.0 * TRAINING_SPANS / n)))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("start", "end", "features", "votes"), "start", "end", "features", "votes"))
    sample = spans.select(F.inline("proposed")).where(F.rand(7) < share[F.col("kind")]).withColumn("place", place).where(F.col("place") <= TRAINING_SPANS).select("votes", "features").collect()
    if not sample:
        return []
    parts = [r["votes"].split(" ") for r in rows]
    private = estimate_reliability([p[0] for p in parts], np.array([p[1:] for p in parts], int), np.array([r["count"] for r in rows], float))
    believed = dict(zip((r["votes"] for r in rows), private, strict=True))
    inputs = np.zeros((len(sample), FEATURES))
    for row, r in zip(inputs, sample, strict=True):
        np.add.at(row, r["features"], 1)
    # A penalty as heavy as one span: a word seen once or twice can't outweigh what is seen often.
    return fit_logistic(inputs, np.array([believed[r["votes"]] for r in sample]), ridge=1 / len(sample)).tolist()


def with_private_spans(proposed: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Replace ``proposed`` by ``spans``: the base ones and the proposed ones that the classifier
    takes for private, by kind and then by start."""
    if not weights:
        return proposed.withColumnRenamed("base", "spans").withColumn("base", F.col("spans")).drop("proposed")

    def plain(span: Column) -> Column:
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "votes")))

    learned = F.array(*map(F.lit, weights[1:]))
    private = F.filter("proposed", lambda s: F.aggregate(s["features"], F.lit(weights[0]), lambda total, f: total + learned[f]) > 0)
    kept = F.transform(private, plain)
    return proposed.withColumn("spans", F.concat("base", kept)).drop("proposed")


def spelled(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, such as ``<email>``.

    All columns are kept, whatever their names, ``n_chars`` is counted anew, and null texts stay
    null. Where spans overlap, the first names the kind and everything up to the end of the last is
    replaced. The documents are written once with their proposed spans, so each text is searched once.
    """
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    proposed = write_table(propose_spans(docs.select("text", others)), "proposed_spans")
    found = with_private_spans(proposed, fit_classifier(proposed))
    masked = F.expr("""
        aggregate(
            array_sort(transform(spans, s -> struct(s.start AS start, s.end AS end, s.kind AS kind))),
            struct(0 AS at, '' AS out),
            (done, s) -> struct(
                greatest(done.at, s.end) AS at,
                if(s.start < done.at, done.out, concat(done.out, substring(text, done.at + 1, s.start - done.at), '<', s.kind, '>')) AS out),
            done -> concat(done.out, substring(text, done.at + 1)))""")
    found = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns))
