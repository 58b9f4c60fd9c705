"""Toxicity scores from a weighted word list, found in one pass over each text.

Texts are folded first, so that disguised spellings (digits or look-alike letters of other
scripts for Latin ones) match. An Aho-Corasick automaton then finds all listed words and phrases
at once. Exception phrases cover the listed words inside them. The weights found are summed, set
against the length of the text, and turned into a probability that is calibrated on labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_spark.llm.labelled import fold, training_sample
from corpus_spark.llm.logistic import fit_logistic

# Common English insults, the starting list; labels set their weights and add further words.
INSULTS = (
    "arsehole", "asshole", "bastard", "bitch", "bullshit", "clown", "coward", "cretin", "creep",
    "cunt", "degenerate", "dickhead", "disgusting", "dumb", "dumbass", "failure", "fool", "freak",
    "garbage", "idiot", "idiotic", "idiots", "imbecile", "jerk", "loser", "losers", "lunatic",
    "moron", "moronic", "morons", "motherfucker", "nitwit", "pathetic", "pig", "prick", "psycho",
    "retard", "retarded", "scum", "scumbag", "shithead", "slut", "stupid", "subhuman", "trash",
    "twat", "ugly", "useless", "vermin", "vile", "wanker", "whore", "worthless",
)
# Harmless phrases that hold listed words.
EXCEPTIONS = (
    "clown fish", "trash can", "trash bin", "trash bag", "trash collection", "garbage collection",
    "garbage collector", "garbage can", "garbage truck", "guinea pig", "ugly duckling", "pig iron",
    "failure rate", "failure mode", "fool proof", "sore loser", "class clown",
)
# Look-alike characters and the letters they stand for. l, 1, | and i are one letter after folding.
LOOKALIKES = {
    "a": "4@àáâãäåāаα", "b": "вβ", "c": "çćčсς", "e": "3èéêëēеєε", "g": "9ğ", "h": "һн", "i": "1|lìíîïīıіι",
    "k": "кκ", "m": "м", "n": "ñńηп", "o": "0òóôõöøōоο", "p": "рρ", "s": "5śšşѕ", "t": "7тτ", "u": "ùúûüūυ",
    "v": "ν", "x": "хχ", "y": "ýÿуγ", "z": "2žźż",
}
BREAKS = "\n\r\t!\"#$%&'()*+,-./:;<=>?[\\]^_`{}~“”‘’«»…–—"
TRAINING_ROWS = 10_000
LEARNED_STEMS = 1_000
STEM_LETTERS = range(4, 9)
# A listed word without labelled evidence counts like this many toxic documents.
PRIOR_DOCUMENTS = 2.0


def folded(text: Column) -> Column:
    """Lower-case text with look-alikes replaced and punctuation turned into spaces."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    inner = F.when(F.contains(lower, F.lit("$")), F.regexp_replace(lower, r"\$(?<=\p{L}\$)(?=\p{L})", "s")).otherwise(lower)
    old = "".join(LOOKALIKES.values())
    new = "".join(k * len(v) for k, v in LOOKALIKES.items())
    spaced = F.translate(inner, old + BREAKS, new + " " * len(BREAKS))
    return F.concat(F.lit(" "), spaced, F.lit(" "))


def fold_word(word: str) -> str:
    """The same folding for an entry of a word list."""
    old = "".join(LOOKALIKES.values())
    new = "".join(k * len(v) for k, v in LOOKALIKES.items())
    return " ".join(word.lower().translate(str.maketrans(old + BREAKS, new + " " * len(BREAKS))).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by folded stem (whole words end with a space), folded exception phrases, and the
    calibration of the sum."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...]
    intercept: float = -3.0
    slopes: tuple[float, float] = (2.0, 1.0)

    def automaton(self):
        import ahocorasick

        out = ahocorasick.Automaton()
        for phrase in self.exceptions:
            out.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        for stem, weight in self.weights.items():
            out.add_word(f" {stem}", (len(stem), weight))
        out.make_automaton()
        return out


def features(texts: Sequence[str], automaton) -> np.ndarray:
    """For each folded text: log of one plus the weights found, and their density.

    The density sets the weights against the square root of the number of words, so that a long
    text needs more hits than a short one for the same value.
    """
    out = np.zeros((len(texts), 2))
    for k, text in enumerate(texts):
        total, harmless = 0.0, []
        hits = [(end - size, end, weight) for end, (size, weight) in automaton.iter(text)]
        if hits:
            harmless = [(a, b) for a, b, w in hits if w == 0]
            total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in harmless))
            out[k] = math.log1p(max(total, 0.0)), total / math.sqrt(text.count(" ") + 1)
    return out


def _stems(text: str) -> dict[str, str]:
    """The words of a folded text, each closed by a space, and their first 4 to 8 letters; with
    the word before the first place of each."""
    out: dict[str, str] = {}
    before = ""
    for word in text.split():
        if f"{word} " not in out:
            for stem in (f"{word} ", *(word[:n] for n in STEM_LETTERS if n <= len(word))):
                out.setdefault(stem, before)
        before = word
    return out


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean texts hold each stem, and a row for each toxic text that does."""
    for batch in batches:
        clean: Counter[str] = Counter()
        toxic: list[tuple[str, str]] = []
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if label:
                toxic += _stems(text).items()
            else:
                clean.update(_stems(text).keys())
        stems = [*clean, *(stem for stem, _ in toxic)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(stems, pa.string()),
                pa.array([0] * len(clean) + [1] * len(toxic), pa.int64()),
                pa.array([*clean.values(), *[0] * len(toxic)], pa.int64()),
                pa.array([None] * len(clean) + [before for _, before in toxic], pa.string()),
            ],
            names=["stem", "toxic", "clean", "before"],
        )


def _learn_weights(sample: DataFrame) -> dict[str, float]:
    """Weights of the insults, and of words and stems that labels show to be toxic.

    A weight is the logarithm of how much likelier the stem is in toxic documents. A stem that is
    not listed needs five toxic documents and 2% of all, a lead far beyond chance, and different words before it
    in most documents: the words of a passage that was copied always follow the same one. Of
    stems that begin alike, the one that finds most toxic documents is kept.
    """
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    found = (
        sample.select("label", folded(F.col("text")).alias("text"))
        .mapInArrow(_count_stems, "stem string, toxic long, clean long, before string")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.countDistinct("before").alias("places"))
    )
    listed = {f"{fold_word(w)} " for w in INSULTS}
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    chance = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    known = F.col("stem").isin(sorted(listed))
    learned = (F.col("toxic") >= max(5, toxic // 50)) & (F.col("places") >= 0.6 * F.col("toxic")) & (weight > 1 + 2 * chance)
    rows = found.where(known | learned).orderBy(known.desc(), F.col("toxic").desc(), "clean", F.length("stem").desc(), "stem").limit(len(listed) + LEARNED_STEMS).collect()

    counts = {stem: (0, 0) for stem in listed} | {r["stem"]: (r["toxic"], r["clean"]) for r in rows}
    prior = PRIOR_DOCUMENTS / (max(toxic, 20) + 1)
    out: dict[str, float] = {}
    for stem, (t, c) in counts.items():
        if stem not in listed and any(stem.startswith(x) or x.startswith(stem) for x in out):
            continue
        extra = prior if stem in listed else 0.0
        out[stem] = math.log((t + 0.5) / (toxic + 1) + extra) - math.log((c + 0.5) / (clean + 1) + extra / 20)
    return {stem: x for stem, x in out.items() if x > 0.5}


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn weights and calibration from a bounded sample with ``doc_id``, ``text``, ``label``.

    Without toxic or without clean rows the starting weights and calibration are kept.
    """
    model = ToxicityModel(_learn_weights(sample), tuple(fold_word(x) for x in EXCEPTIONS))
    rows = sample.select("label", folded(F.col("text")).alias("text")).mapInArrow(_features_of(model, "label"), "label int, amount double, density double").toArrow()
    y, x = rows["label"].to_numpy().astype(float), np.column_stack((rows["amount"], rows["density"]))
    if not 0 < y.sum() < len(y):
        return model
    beta = fit_logistic(x, y)
    return ToxicityModel(model.weights, model.exceptions, float(beta[0]), (float(beta[1]), float(beta[2])))


def _features_of(model: ToxicityModel, kept: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = features(batch.column("text").to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([batch.column(kept), pa.array(found[:, 0]), pa.array(found[:, 1])], names=[kept, "amount", "density"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    The whole text counts; null and empty texts hold no listed word and get the lowest score.
    Repeated rows are scored row by row, and other columns are dropped.
    """
    found = docs.select("doc_id", folded(F.col("text")).alias("text")).mapInArrow(_features_of(model, "doc_id"), "doc_id long, amount double, density double")
    logit = F.lit(model.intercept) + model.slopes[0] * F.col("amount") + model.slopes[1] * F.col("density")
    return found.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score")).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labels outside the held-out fold (fold 0 of 5) and score every document."""
    model = fit_toxicity(training_sample(docs, labels, "toxic", fold(5) != 0, TRAINING_ROWS))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")
