"""Document quality from a small byte-level convolutional network in numpy.

Bytes are embedded, learned filters run over overlapping chunks that cover the
whole document, each filter's highest response is kept, and a logistic layer
combines them into one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.training import fold, labelled_sample

WIDTH, STRIDE, EMBEDDING, FILTERS = 16, 8, 6, 24
BLOCK = 1 << 13  # chunks convolved at once, so a long document needs no more memory
TRAINING_TEXTS = 1500  # per class


def chunk_bytes(text: str | None) -> np.ndarray:
    """The text's bytes as overlapping rows; the last one is filled up with zeros."""
    raw = (text or "").encode("utf-8", "replace")
    chunks = max(1, -(-(len(raw) - WIDTH) // STRIDE) + 1)
    padded = np.zeros((chunks - 1) * STRIDE + WIDTH, "uint8")
    padded[:len(raw)] = np.frombuffer(raw, "uint8")
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[::STRIDE]


class ByteNetwork:
    """Weights with the forward pass and training by back-propagation through the maxima."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.5, (256, EMBEDDING)).astype("float32")
        self.filters = rng.normal(0, 0.12, (WIDTH * EMBEDDING, FILTERS)).astype("float32")
        self.offsets = np.zeros(FILTERS, "float32")
        self.output = rng.normal(0, 0.3, FILTERS).astype("float32")
        self.bias = np.zeros(1, "float32")

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter and the chunk that gave it."""
        best, where = np.full(FILTERS, -np.inf, "float32"), np.zeros(FILTERS, "int64")
        for at in range(0, len(chunks), BLOCK):
            block = chunks[at:at + BLOCK]
            response = self.embedding[block].reshape(len(block), -1) @ self.filters
            top = response.argmax(axis=0)
            value = response[top, np.arange(FILTERS)]
            where, best = np.where(value > best, at + top, where), np.maximum(best, value)
        return np.tanh(best + self.offsets), where

    def probability(self, text: str | None) -> float:
        logit = float(self.pooled(chunk_bytes(text))[0] @ self.output + self.bias[0])
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 16, rate: float = 0.01):
        weights = [self.embedding, self.filters, self.offsets, self.output, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        inputs, rng, step = [chunk_bytes(t) for t in texts], np.random.default_rng(1), 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                grads = [np.zeros_like(w) for w in weights]
                for i in order[at:at + batch]:
                    found, where = self.pooled(inputs[i])
                    error = 1 / (1 + np.exp(-(found @ self.output + self.bias[0]))) - labels[i]
                    back = error * self.output * (1 - found ** 2)
                    chosen = inputs[i][where]
                    grads[1] += self.embedding[chosen].reshape(FILTERS, -1).T * back
                    np.add.at(grads[0], chosen, (self.filters.T * back[:, None]).reshape(FILTERS, WIDTH, EMBEDDING))
                    grads[2] += back
                    grads[3] += error * found
                    grads[4] += error
                step += 1
                pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
                for w, g, m, v in zip(weights, grads, first, second):
                    g = g / batch + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def fit_network(documents: DataFrame, labels: DataFrame, label: str = "quality",
                texts_per_class: int = TRAINING_TEXTS) -> ByteNetwork:
    """Train on at most ``texts_per_class`` labelled texts of each class (see ``labelled_sample``).

    The bias is then moved to the classes' shares among all labels. Without
    texts of both classes the network only knows the larger class."""
    shares = {r[0]: r[1] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    rows = labelled_sample(documents, labels, label, texts_per_class)
    target = rows["label"].to_numpy("float32")
    network = ByteNetwork()
    prior = np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1))
    if len(set(target)) < 2:
        network.output[:] = 0
        network.bias[:] = prior
        return network
    network.fit(rows["text"].tolist(), target)
    network.bias += prior - np.log(target.sum() / (len(target) - target.sum()))
    return network


def quality_score(text: Column, network: ByteNetwork, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is good. NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(network.__dict__)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        held = ByteNetwork.__new__(ByteNetwork)
        held.__dict__.update(shared.value)
        return pd.Series([held.probability(t) for t in texts], dtype="float64")
    return score(text)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality; one fold of three is held out from learning.

    Repeated rows are scored each; other columns are left out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    network = fit_network(documents, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"),
                            quality_score(F.col("text"), network, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
