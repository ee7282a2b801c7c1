"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. Its context vector is the
sum of the index vectors of the words around it, over the whole corpus. A
document is described by the mean and the spread of its words' context vectors.
A network of two layers, trained here with numpy on a bounded sample of labels,
turns that into a score, and a temperature fitted on rows that training left
out makes the scores match observed frequencies.

Words are dealt into a fixed number of buckets by a hash, so the vectors have a
size set by parameters, however large the vocabulary is.

Defined results: null and empty texts have no words and are scored like any
other; without labels of both kinds every score is the share of label 1, or 0.5;
other columns pass through, but one with the name of the score is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pulseboard.llm.hashing import text_groups, word_hashes

BUCKETS = 1 << 14
SIZE = 32
NEAR = (-2, -1, 1, 2)
LETTERS = np.array([0 if i in (32, *range(9, 14)) else 1 if chr(i).isalnum() or i > 127 else 2
                    for i in range(256)], np.uint8)
"""Words are runs of letters and digits, or runs of other visible characters."""
GROUP = 1 << 19


def index_vectors(seed: int = 3) -> np.ndarray:
    """Four random signs among ``SIZE`` places for each bucket; the last row is no word."""
    rng = np.random.default_rng(seed)
    places = rng.random((BUCKETS, SIZE)).argsort(1)[:, :4]
    vectors = np.zeros((BUCKETS + 1, SIZE), "f4")
    np.put_along_axis(vectors[:-1], places, rng.choice([-1, 1], (BUCKETS, 4)), 1)
    return vectors


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = word_hashes(texts, LETTERS, lower=False)
    return (hashes >> np.uint64(50)).astype(np.int64), first


def context_vectors(documents: DataFrame, column: str = "text") -> np.ndarray:
    """Context vectors of all buckets over every whole text, as unit vectors.

    Each task adds up its own texts first; Spark sums the parts. The result has a
    fixed size of ``BUCKETS x SIZE`` numbers.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, SIZE))
        for _, texts in text_groups(batches, 0, GROUP):
            words, first = word_buckets(texts)
            if not len(words):
                continue
            gap = np.full(2, BUCKETS)
            parts = [part for a, b in zip(first[:-1], first[1:]) for part in (words[a:b], gap)]
            line = np.concatenate([gap, *parts])
            at = np.flatnonzero(line < BUCKETS)
            at = at[np.argsort(line[at], kind="stable")]
            around = sum(index[line[at + step]] for step in NEAR)
            own = line[at]
            begin = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            total[own[begin]] += np.add.reduceat(around, begin)
        used = np.flatnonzero(np.abs(total).sum(1))
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype("i4")), *(pa.array(x) for x in total[used].T)],
                ["bucket", *(f"v{i}" for i in range(SIZE))])

    schema = "bucket int, " + ", ".join(f"v{i} double" for i in range(SIZE))
    sums = (documents.select(column).mapInArrow(gather, schema).groupBy("bucket")
            .agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(SIZE)))).toPandas()
    vectors = np.zeros((BUCKETS, SIZE), "f4")
    vectors[sums["bucket"]] = sums.drop(columns="bucket")
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def describe(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text."""
    words, first = word_buckets(texts)
    out = np.zeros((len(texts), 2 * SIZE), "f4")
    filled = np.flatnonzero(first[1:] > first[:-1])
    if len(filled):
        seen = vectors[words]
        count = (first[1:] - first[:-1])[filled, None]
        out[filled, :SIZE] = mean = np.add.reduceat(seen, first[filled]) / count
        square = np.add.reduceat(seen * seen, first[filled]) / count
        out[filled, SIZE:] = np.sqrt(np.maximum(square - mean * mean, 0))
    return out


@dataclass
class Scorer:
    """Context vectors, scaling, two layers and a temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.middle) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 32,
        steps: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 3) -> Scorer:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    width = 2 * SIZE
    model = Scorer(vectors, np.zeros(width), np.ones(width),
                   [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or len(labels) < 10:
        model.layers[3][0] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return model
    rest = np.arange(len(labels)) % 5 == 0
    x, y = features[~rest].astype("f8"), labels[~rest]
    model.middle, model.scale = x.mean(0), x.std(0) + 1e-6
    x = (x - model.middle) / model.scale
    model.layers[0] = rng.normal(0, width ** -0.5, (width, hidden))
    model.layers[2] = rng.normal(0, hidden ** -0.5, hidden)
    first = [np.zeros_like(w) for w in model.layers]
    second = [np.zeros_like(w) for w in model.layers]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(y), batch)
        w1, b1, w2, b2 = model.layers
        inner = np.tanh(x[chosen] @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[chosen]) / batch
        back = np.outer(error, w2) * (1 - inner * inner)
        grads = [x[chosen].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
        for i, grad in enumerate(grads):
            first[i] += 0.1 * (grad - first[i])
            second[i] += 0.001 * (grad * grad - second[i])
            model.layers[i] = model.layers[i] - rate * (1 - (step - 1) / steps) * (
                first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    logits, truth = model.logits(features[rest]), labels[rest]
    sign = np.where(truth == 1, -1, 1)
    choices = np.geomspace(0.25, 8, 60)
    model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, sign * logits / t).sum()))
    return model


def label_sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids, spread evenly by a hash: ``doc_id, label``."""
    draw = F.xxhash64("doc_id")
    kept = F.min_by(F.struct("doc_id", "label"), F.struct(F.xxhash64(draw), "label"))
    return (labels.where("doc_id is not null and label is not null")
            .groupBy(F.pmod(draw, F.lit(most))).agg(kept.alias("kept")).select("kept.*"))


def train(documents: DataFrame, labels: DataFrame, sample: int = 16384) -> Scorer:
    """Context vectors from all ``documents``, the network from a bounded sample of ``labels``.

    ``labels`` has ``doc_id, label`` with labels 0 and 1. At most ``sample`` of
    them are learned from.
    """
    vectors = context_vectors(documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, 2, GROUP):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:2], pa.array(list(describe(texts, vectors)), pa.list_(pa.float32()))],
                ["doc_id", "label", "features"])

    chosen = F.broadcast(label_sample(labels, sample))
    found = (documents.join(chosen, "doc_id").select("doc_id", F.col("label").cast("int"), "text")
             .mapInArrow(features, "doc_id long, label int, features array<float>").toPandas()
             .sort_values(["doc_id", "label"]))
    stacked = np.stack(found["features"]) if len(found) else np.zeros((0, 2 * SIZE))
    return fit(vectors, stacked, found["label"].to_numpy())


def add_score(df: DataFrame, model: Scorer, column: str = "text",
              output: str = "score") -> DataFrame:
    """Append the calibrated probability of label 1 for each whole text."""
    df = df.drop(output)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, at, GROUP):
            scores = pa.array(model.scores(describe(texts, model.vectors)), pa.float64())
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, output])

    return df.mapInArrow(run, StructType([*df.schema, StructField(output, DoubleType())]))
