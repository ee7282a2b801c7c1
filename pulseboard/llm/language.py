"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads windows of bytes forwards and another backwards. Together
they label every position with a probability for each language; a document's
probabilities are the means over all its letters. The network is trained here,
with numpy, by backpropagation through time on a bounded sample of rows.

Defined results: a text that is null or has no letter is ``und`` with score 0;
only rows with a text and a language are learned from; without any, every text
is ``und``; other columns pass through, but those with the names of added ones are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, MapType, StringType, StructField, StructType

from pulseboard.llm.hashing import text_groups

HIDDEN = 8
WINDOW = 128
"""Bytes that one pass of the network reads; texts are cut into windows of this length."""
BATCH = 1024
LETTER = np.array([chr(i).isalpha() or i > 127 for i in range(256)])
ONE_HOT = np.eye(256, dtype="f4")


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script; numerals such as ½ and ① are none."""
    return any(map(str.isalpha, text))


class ByteTagger:
    """Two gated recurrent networks and a softmax over languages at each position.

    Arrays have the direction first and the windows last: the backward network
    reads the same window from its end, so both take a step at the same time.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        k = len(languages)
        self.languages, self.hidden = languages, hidden
        self.weights = {
            "bytes": rng.normal(0, 0.3, (2, 3 * hidden, 256)),
            "state": rng.normal(0, hidden ** -0.5, (2, 3 * hidden, hidden)),
            "bias": np.zeros((2, hidden, 1)),
            "out": rng.normal(0, 0.3, (2, k, hidden)), "prior": np.zeros((k, 1))}
        self.weights = {name: w.astype("f4") for name, w in self.weights.items()}

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions after each step, for bytes of shape (time, window)."""
        w, size = self.weights, self.hidden
        steps, windows = data.shape
        out = np.empty((steps, 2, size, windows), "f4")
        state = np.zeros((2, size, windows), "f4")
        for t in range(steps):
            seen = np.stack([w["bytes"][0].take(data[t], axis=1),
                             w["bytes"][1].take(data[steps - 1 - t], axis=1)])
            inner = w["state"] @ state
            gates = seen[:, :2 * size]
            gates += inner[:, :2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:, :size], gates[:, size:]
            inner = inner[:, 2 * size:]
            inner += w["bias"]
            new = np.tanh(seen[:, 2 * size:] + reset * inner)
            if keep is not None:
                keep.append((state, update, reset, inner, new))
            state = np.subtract(state, new, out=out[t])
            state *= update
            state += new
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at each position, of shape (time, language, window)."""
        out = self.weights["out"]
        scores = out[0] @ states[:, 0] + (out[1] @ states[:, 1])[::-1] + self.weights["prior"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions, back through time."""
        w, size = self.weights, self.hidden
        steps, windows = data.shape
        kept: list = []
        states = self.states(data, kept)
        error = self.probabilities(states)
        error[:, labels, np.arange(windows)] -= 1
        error /= steps * windows
        errors = np.stack([error, error[::-1]])
        grad = {name: np.zeros_like(x) for name, x in w.items()}
        grad["prior"] = error.sum((0, 2))[:, None]
        for d in (0, 1):
            grad["out"][d] = np.einsum("tkn,thn->kh", errors[d], states[:, d], optimize=True)
        back = np.zeros((2, size, windows), "f4")
        for t in range(steps - 1, -1, -1):
            state, update, reset, inner, new = kept[t]
            back = back + w["out"].transpose(0, 2, 1) @ errors[:, t]
            d_new = back * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([back * (state - new) * update * (1 - update),
                                      d_new * inner * reset * (1 - reset)], 1)
            d_inner = np.concatenate([d_gates, d_new * reset], 1)
            d_seen = np.concatenate([d_gates, d_new], 1)
            grad["state"] += d_inner @ state.transpose(0, 2, 1)
            grad["bias"] += d_inner[:, 2 * size:].sum(2, keepdims=True)
            for d, row in ((0, data[t]), (1, data[steps - 1 - t])):
                grad["bytes"][d] += d_seen[d] @ ONE_HOT[row]
            back = back * update + w["state"].transpose(0, 2, 1) @ d_inner
        return grad

    def fit(self, data: np.ndarray, labels: np.ndarray, steps: int = 150, batch: int = 256,
            rate: float = 0.02, seed: int = 5) -> None:
        """Adam over random batches of windows, with a falling learning rate."""
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(x) for name, x in self.weights.items()}
        second = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(labels), batch)
            pace = rate * (1 - (step - 1) / steps)
            for name, grad in self.gradients(data[chosen].T, labels[chosen]).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                self.weights[name] -= pace * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)

    def documents(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Mean probabilities over the letters of each text, and the letters labelled each way."""
        counts = np.array([max(1, -(-len(x) // WINDOW)) for x in texts])
        data = np.frombuffer(b"".join(x.ljust(n * WINDOW) for x, n in zip(texts, counts)),
                             np.uint8).reshape(-1, WINDOW)
        pooled = np.zeros((len(data), len(self.languages)), "f4")
        labelled = np.zeros((len(data), len(self.languages)), "i4")
        for at in range(0, len(data), BATCH):
            part = np.ascontiguousarray(data[at:at + BATCH].T)
            found = self.probabilities(self.states(part))
            letters = LETTER[part][:, None]
            best = found == found.max(1, keepdims=True)
            labelled[at:at + BATCH] = (best & letters).sum(0).T
            found *= letters
            pooled[at:at + BATCH] = found.sum(0).T
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        sums = np.add.reduceat(pooled, first)
        return (sums / np.maximum(sums.sum(1, keepdims=True), 1e-9),
                np.add.reduceat(labelled, first))


def training_sample(rows: DataFrame, per_language: int = 256, length: int = 640) -> DataFrame:
    """At most ``per_language`` passages of each language: ``lang, passage``.

    Rows are dealt into that many buckets by a hash, and one row of each is kept
    while partitions are still being aggregated. The passage starts at a place
    that the same hash chooses.
    """
    draw = F.xxhash64("doc_id", "text")
    start = F.pmod(draw, F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    passages = rows.where("text is not null and lang is not null").select(
        "lang", draw.alias("draw"), F.substring("text", start, F.lit(length)).alias("passage"))
    return (passages.groupBy("lang", F.pmod("draw", F.lit(per_language)))
            .agg(F.min_by("passage", F.xxhash64("draw")).alias("passage")).select("lang", "passage"))


def train(rows: DataFrame, per_language: int = 256, window: int = 64, steps: int = 150,
          ) -> ByteTagger:
    """Fit a network to a bounded sample of ``doc_id, text, lang``.

    The sample holds at most ``per_language`` passages of 640 characters of each
    language; it is all that reaches the driver.
    """
    found = sorted((r.lang, r.passage) for r in training_sample(rows, per_language).collect())
    languages = sorted({lang for lang, _ in found})
    model = ByteTagger(languages or ["und"])
    data, labels = [], []
    for lang, passage in found:
        raw = passage.encode()
        for at in range(0, max(1, len(raw) - window + 1), window):
            if has_letter(raw[at:at + window].decode(errors="ignore")):
                data.append(raw[at:at + window].ljust(window))
                labels.append(languages.index(lang))
    if labels:
        model.fit(np.frombuffer(b"".join(data), np.uint8).reshape(-1, window), np.array(labels),
                  steps)
    return model


def identify(df: DataFrame, model: ByteTagger, column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``letters_by_language`` (how positions were labelled)."""
    added = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()),
                       ("letters_by_language", pa.map_(pa.string(), pa.int64()))])
    df = df.drop(*added.names)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, at):
            means, labelled = model.documents(texts)
            known = [has_letter(x.decode()) for x in texts]
            names = [model.languages[k] if ok else "und" for k, ok in zip(means.argmax(1), known)]
            scores = np.where([ok and name != "und" for ok, name in zip(known, names)],
                              np.clip(means.max(1), 0, 1), 0).astype("f8")
            counts = [[(lang, int(n)) for lang, n in zip(model.languages, row) if n]
                      for row in labelled]
            new = [pa.array(names), pa.array(scores), pa.array(counts, added.types[2])]
            yield pa.RecordBatch.from_arrays([*rows.columns, *new],
                                             [*rows.schema.names, *added.names])

    schema = StructType([*df.schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()),
                         StructField("letters_by_language", MapType(StringType(), LongType()))])
    return df.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by a checksum of the id, that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
