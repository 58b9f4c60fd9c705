"""Latent Dirichlet allocation on sparse document-term matrices.

Documents are turned into MLlib sparse vectors once and fitted by variational Bayes: each iteration is one
Spark job, in which the tasks infer the topics of their documents in batches
(:mod:`corpus_spark.operators.variational`) and the weights of the terms are added up by a shuffle. Several
fits share the jobs. The fitted model is read back as tidy tables: ``beta`` (term probabilities per
topic) and ``gamma`` (topic shares per document). Topic numbers start at 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from corpus_spark.operators.dtm import cast_matrix
from corpus_spark.operators.variational import batches, expected_log, infer, log_gamma, trigamma
from corpus_spark.session import new_output_dir

DEFAULT_SEED = 1234
# Terms whose weights travel in one row.
BLOCK_TERMS = 1 << 14
# How fast later iterations lose influence.
LEARNING_DECAY = 0.51


def matrix_vectors(matrix: DataFrame, doc: str, vocab_size: int) -> DataFrame:
    """The rows of a matrix (``term_ids``, ``counts``) as MLlib vectors: ``doc, features``.

    A sparse vector is stored as a struct of its type (0), size, indices and values. Writing that
    struct and reading it back as vectors needs no Python code per document.
    """
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(vocab_size).cast("int").alias("size"),
        F.col("term_ids").cast("array<int>").alias("indices"),
        F.col("counts").cast("array<double>").alias("values"),
    )
    path = new_output_dir(matrix.sparkSession, "document_vectors")
    matrix.select(doc, vector.alias("features")).write.parquet(path)
    schema = StructType([matrix.schema[doc], StructField("features", VectorUDT())])
    return matrix.sparkSession.read.schema(schema).parquet(path)


def _batches(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, terms and counts of the documents of a ``features`` column, in batches."""
    features = rows["features"]
    terms, counts = features.field("indices"), features.field("values")
    if terms.null_count:  # dense vectors do not list their terms
        terms = pa.array([range(len(n)) if t is None else t for t, n in zip(terms.to_pylist(), counts.to_pylist())], pa.list_(pa.int32()))
    first = terms.offsets.to_numpy()
    return batches(first - first[0], terms.flatten().to_numpy(), counts.flatten().to_numpy())


@dataclass
class Topics:
    """Weights of the terms in each topic (one row per topic), and the priors of topics and terms."""

    weights: np.ndarray
    prior: np.ndarray
    term_prior: float

    def logLikelihood(self, vectors: DataFrame) -> float:
        """The variational lower bound of the documents' log-likelihood."""
        return log_likelihoods(vectors, [self])[0]


def log_likelihoods(vectors: DataFrame, fits: Sequence[Topics]) -> list[float]:
    """The variational lower bound of the documents' log-likelihood under each of the fits."""
    shared = vectors.sparkSession.sparkContext.broadcast([(expected_log(fit.weights), fit.prior) for fit in fits])

    def bounds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value))
        for part in parts:
            for _, terms, counts in _batches(part):
                for i, (logs, prior) in enumerate(shared.value):
                    topics = np.exp(logs)
                    weights, _ = infer(topics, prior, terms, counts)
                    shares = expected_log(weights)
                    chances = (np.exp(shares)[:, None] @ np.take(topics, terms, axis=1).swapaxes(0, 1))[:, 0]
                    total[i] += (counts * np.log(chances + 1e-100)).sum() + ((prior - weights) * shares).sum()
                    total[i] += (log_gamma(weights) - log_gamma(prior)).sum()
                    total[i] += (log_gamma(prior.sum()) - log_gamma(weights.sum(1))).sum()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "bounds": [total]})

    found = vectors.select("features").mapInArrow(bounds, "part long, bounds array<double>").collect()
    shared.destroy()
    documents = np.sum([row.bounds for row in sorted(found)], axis=0) if found else np.zeros(len(fits))
    return [float(total + _topics_bound(fit)) for total, fit in zip(documents, fits)]


def _topics_bound(fit: Topics) -> float:
    weights, prior = fit.weights, fit.term_prior
    terms = ((prior - weights) * expected_log(weights)).sum() + (log_gamma(weights) - log_gamma(prior)).sum()
    return terms + (log_gamma(prior * weights.shape[1]) - log_gamma(weights.sum(1))).sum()


def _term_weights(vectors: DataFrame, fits: Sequence[Topics]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """What the documents say about each fit: the weight of each term in each topic, the sum of the
    expected log shares of the topics, and the number of documents with a term."""
    topics = [np.exp(expected_log(fit.weights)) for fit in fits]
    shared = vectors.sparkSession.sparkContext.broadcast([(t, fit.prior) for t, fit in zip(topics, fits)])

    def inferred(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [(np.zeros(t.shape), np.zeros(len(t) + 1)) for t, _ in shared.value]
        for part in parts:
            for _, terms, counts in _batches(part):
                filled = counts.any(1)
                terms, counts = terms[filled], counts[filled]
                for (topics, prior), (weights, shares) in zip(shared.value, sums):
                    found, ratios = infer(topics, prior, terms, counts)
                    logs = expected_log(found)
                    for k, share in enumerate(np.exp(logs).T):
                        weights[k] += np.bincount(terms.ravel(), (ratios * share[:, None]).ravel(), weights.shape[1])
                    shares += [*logs.sum(0), len(terms)]
        for i, (weights, shares) in enumerate(sums):
            blocks = [shares, *(weights[:, at : at + BLOCK_TERMS].ravel() for at in range(0, weights.shape[1], BLOCK_TERMS))]
            for block, values in enumerate(blocks):
                yield pa.RecordBatch.from_pydict({"fit": [i], "block": [block], "part": [TaskContext.get().partitionId()], "sums": [values.tobytes()]})

    def added(parts: pa.Table) -> pa.Table:
        # In the order of the partitions, so that rounding is the same in every run.
        total = sum(np.frombuffer(values) for values in parts.sort_by("part")["sums"].to_pylist())
        return pa.table({"fit": parts["fit"][:1], "block": parts["block"][:1], "sums": [total.tobytes()]})

    rows = vectors.select("features").mapInArrow(inferred, "fit long, block long, part long, sums binary")
    rows = rows.groupBy("fit", "block").applyInArrow(added, "fit long, block long, sums binary").collect()
    shared.destroy()
    sums = {(row.fit, row.block): np.frombuffer(row.sums) for row in rows}
    out = []
    for i, t in enumerate(topics):
        blocks = range(1, 1 + -(-t.shape[1] // BLOCK_TERMS))
        weights = [sums[i, block].reshape(len(t), -1) for block in blocks] if sums else [np.zeros(t.shape)]
        shares = sums.get((i, 0), np.zeros(len(t) + 1))
        out.append((np.concatenate(weights, axis=1) * t, shares[:-1], int(shares[-1])))
    return out


def _better_prior(prior: np.ndarray, shares: np.ndarray, documents: int, step: float) -> np.ndarray:
    """The prior of the topics after a Newton step towards the shares that documents have."""
    slope = shares - documents * expected_log(prior)
    bend, common = -documents * trigamma(prior), documents * trigamma(prior.sum())
    change = -(slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    new = prior + step * change
    return new if (new > 0).all() else prior


@dataclass
class TopicModel:
    """A fitted model with the vocabulary it was fitted on."""

    model: Topics
    vocabulary: DataFrame
    k: int

    def _rows(self, weights: np.ndarray) -> DataFrame:
        """Values by topic and term, in blocks of terms: ``topic, first, prior, term_prior, weights``."""
        cuts = [(k, at) for k in range(len(weights)) for at in range(0, weights.shape[1], BLOCK_TERMS)]
        rows = {
            "topic": pa.array([k + 1 for k, _ in cuts], pa.int32()),
            "first": pa.array([at for _, at in cuts], pa.int32()),
            "prior": pa.array([self.model.prior[k] for k, _ in cuts], pa.float64()),
            "term_prior": pa.array([self.model.term_prior] * len(cuts), pa.float64()),
            "weights": pa.array([weights[k, at : at + BLOCK_TERMS] for k, at in cuts], pa.list_(pa.float64())),
        }
        return self.vocabulary.sparkSession.createDataFrame(pa.table(rows))

    def beta(self) -> DataFrame:
        """``(topic, term, beta)`` for every topic and vocabulary term; each topic sums to 1."""
        shares = self.model.weights / self.model.weights.sum(1, keepdims=True)
        cells = self._rows(shares).select("topic", "first", F.posexplode("weights").alias("_at", "beta"))
        cells = cells.select("topic", (F.col("first") + F.col("_at")).alias("term_id"), "beta")
        return cells.join(self.vocabulary, on="term_id", how="inner").select("topic", "term", "beta")

    def gamma(self, vectors: DataFrame, doc: str) -> DataFrame:
        """``(doc, topic, gamma)``: each document's topic shares, summing to 1."""
        model = self.model
        shared = vectors.sparkSession.sparkContext.broadcast((np.exp(expected_log(model.weights)), model.prior))

        def shares(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for places, terms, counts in _batches(part):
                    weights, _ = infer(*shared.value, terms, counts)
                    found = weights / weights.sum(1, keepdims=True)
                    yield pa.RecordBatch.from_arrays([part[doc].take(pa.array(places)), pa.array(list(found))], [doc, "_g"])

        schema = StructType([vectors.schema[doc], StructField("_g", ArrayType(DoubleType()))])
        return vectors.select(doc, "features").mapInArrow(shares, schema).select(doc, F.posexplode("_g").alias("_t", "gamma")).select(
            doc, (F.col("_t") + 1).cast("int").alias("topic"), "gamma"
        )

    def save(self, path: str) -> None:
        """Save the model and its vocabulary under ``path``."""
        self._rows(self.model.weights).write.parquet(f"{path}/model")
        self.vocabulary.write.parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """A model saved under ``path``."""
        rows = spark.read.parquet(f"{path}/model").orderBy("topic", "first").toArrow().to_pylist()
        topics = [[row for row in rows if row["topic"] == k] for k in sorted({row["topic"] for row in rows})]
        weights = np.array([np.concatenate([row["weights"] for row in topic]) for topic in topics])
        model = Topics(weights, np.array([topic[0]["prior"] for topic in topics]), rows[0]["term_prior"])
        return cls(model=model, vocabulary=spark.read.parquet(f"{path}/vocabulary"), k=len(topics))

    def gamma_of_counts(self, cells: DataFrame, doc: str, term: str, n: str) -> DataFrame:
        """``(doc, topic, gamma)`` of documents given by their term counts. Terms that the model does
        not know are left out, and so are documents without any that it knows."""
        matrix = cast_matrix(cells.select(doc, F.col(term).alias("term"), n), self.vocabulary, doc, "term", n)
        return self.gamma(matrix_vectors(matrix, doc, self.model.weights.shape[1]), doc)


def fit_each(
    vectors: DataFrame,
    vocabulary: DataFrame,
    starts: Sequence[tuple[int, int]],
    max_iter: int = 20,
    subsampling_rate: float = 1.0,
    learning_offset: float = 1.0,
) -> list[TopicModel]:
    """One variational fit for each number of topics and seed in ``starts``. All fits share the jobs, so
    the documents are read once per iteration."""
    first = vectors.select("features").first()
    terms = first.features.size if first else 0
    documents = vectors.count() if subsampling_rate < 1 else None
    fits = [Topics(np.random.default_rng(seed).gamma(100, 0.01, (k, terms)), np.full(k, 1 / k), 1 / k) for k, seed in starts]
    for i in range(1, max_iter + 1 if terms else 1):
        seen = vectors if documents is None else vectors.sample(subsampling_rate, starts[0][1] + i)
        step = (learning_offset + i) ** -LEARNING_DECAY
        for fit, (weights, shares, n) in zip(fits, _term_weights(seen, fits)):
            if n:
                scale = 1 if documents is None else documents / n
                fit.weights = (1 - step) * fit.weights + step * (weights * scale + fit.term_prior)
                fit.prior = _better_prior(fit.prior, shares, n, step)
    return [TopicModel(model=fit, vocabulary=vocabulary, k=k) for fit, (k, _) in zip(fits, starts)]


def fit_topics(
    vectors: DataFrame,
    vocabulary: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    optimizer: str = "online",
    max_iter: int = 20,
    subsampling_rate: float = 1.0,
    learning_offset: float = 1.0,
) -> TopicModel:
    """Fit LDA with ``k`` topics on a ``features`` column.

    The default is variational Bayes over all documents in every iteration (``online`` with a
    subsampling rate of 1); ``em`` fits by expectation-maximisation on a graph with MLlib. A small
    ``learning_offset`` lets the first iterations take large steps, which suits
    iterations over all documents; small samples need a large one (1024 is usual). One seed
    reproduces the same model on the same partitioning, so callers should fix the input's
    partitioning and row order.
    """
    if optimizer == "online":
        return fit_each(vectors, vocabulary, [(k, seed)], max_iter, subsampling_rate, learning_offset)[0]
    lda = LDA(k=k, seed=seed, optimizer=optimizer, maxIter=max_iter, featuresCol="features").setKeepLastCheckpoint(False)
    model = lda.fit(vectors).toLocal()
    topics = Topics(model.topicsMatrix().toArray().T, model.estimatedDocConcentration().toArray(), model.getTopicConcentration() or 1 / k)
    return TopicModel(model=topics, vocabulary=vocabulary, k=k)


def fit_best_topics(vectors: DataFrame, vocabulary: DataFrame, k: int, seeds: Sequence[int], max_iter: int = 20) -> TopicModel:
    """The best of several fits, one from each seed.

    A fit can settle where one topic covers two subjects and another half of one. Of all fits the one
    with the highest likelihood bound of the documents is kept. ``vectors`` is read by every
    iteration, so it should be persisted.
    """
    fits = fit_each(vectors, vocabulary, [(k, seed) for seed in seeds], max_iter)
    if len(fits) == 1:
        return fits[0]
    bounds = log_likelihoods(vectors, [fit.model for fit in fits])
    return fits[bounds.index(max(bounds))]
