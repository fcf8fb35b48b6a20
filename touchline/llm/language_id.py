"""Language identification with error-correcting output codes.

Every language gets a codeword; one binary classifier per bit, over hashed
byte n-grams of the whole text, predicts that bit. Decoding picks the
language whose codeword has the least loss, weighing each bit by its margin.
A text whose best two codewords are close is flagged as ambiguous.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.training import fold

BUCKETS = 1 << 13
TEXTS_PER_LANGUAGE = 400
LONGEST = 1 << 14  # characters of a text used for fitting; predictions read all of every text
AMBIGUOUS = 0.1
LETTER = regex.compile(r"\p{L}")


def codewords(classes: int) -> np.ndarray:
    """A +1/-1 codeword per class: every split of the classes for up to 6, else rows of a Hadamard matrix."""
    if classes <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=classes) if s[0] == 1 and -1 in s]
        return np.array(splits or [(1,)] * 1, "float32").T.reshape(classes, -1)
    table = np.ones((1, 1), "float32")
    while len(table) < 2 * classes:
        table = np.block([[table, table], [table, -table]])
    return table[1:classes + 1, 1:]


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of hashed byte 1- to 3-gram shares of the whole text, at unit length."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", "uint8").astype("uint32")
    pairs = raw[:-1] * np.uint32(256) + raw[1:]
    triples = pairs[:-1] * np.uint32(256) + raw[2:]
    hashed = np.concatenate([(x * np.uint32(2654435761)) >> np.uint32(19) for x in (pairs, triples)])
    counts = np.bincount(hashed, minlength=BUCKETS)
    return np.sqrt(counts / len(hashed)).astype("float32")


def fit_bits(profiles: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 4.0) -> np.ndarray:
    """Logistic regressions, one column per codeword bit, by gradient descent."""
    x = np.hstack([profiles, np.ones((len(profiles), 1), "float32")])
    weights = np.zeros((x.shape[1], targets.shape[1]), "float32")
    for _ in range(steps):
        margin = targets * (x @ weights)
        weights += rate * (x.T @ (targets / (1 + np.exp(margin))) / len(x) - 1e-5 * weights)
    return weights


class LanguageModel:
    """Codewords, bit classifiers and the loss-weighted decoder."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        self.codes = codewords(len(self.languages)) if self.languages else np.ones((0, 1), "float32")
        if self.languages:
            of = {name: k for k, name in enumerate(self.languages)}
            self.weights = fit_bits(np.stack([ngram_profile(t) for t in texts]),
                                    self.codes[[of[name] for name in languages]])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, share of belief from 0 to 1, and whether another language is close."""
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0, True
        margins = ngram_profile(text) @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-np.clip(self.codes * margins, -30, 30))).sum(axis=1)
        belief = np.exp(loss.min() - loss)
        belief /= belief.sum()
        best = int(loss.argmin())
        others = np.delete(belief, best)
        return self.languages[best], float(belief[best]), bool(len(others) and belief[best] - others.max() < AMBIGUOUS)


def fit_language_model(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``texts_per_language`` texts (up to 16,384 characters) of each language in ``lang``."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                            & F.length("text").between(1, LONGEST)).select("doc_id", "lang", "text")
    # The smallest hashes per language, kept in a bounded aggregate instead of ranking whole languages.
    order = F.xxhash64("doc_id", F.length("text"))
    lowest = known.select("lang", order.alias("order")).groupBy("lang", F.pmod("order", F.lit(texts_per_language)).alias(
        "slot")).agg(F.min("order").alias("order"))
    sample = known.withColumn("order", order).join(lowest.select("lang", "order"), ["lang", "order"])
    rows = sample.select("lang", "order", "text").dropDuplicates(["lang", "order"]).toPandas()
    rows = rows.sort_values(["lang", "order"])
    return LanguageModel(rows["text"].tolist(), rows["lang"].tolist())


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row.

    NULL texts, texts without a letter and an untrained model give 'und' with
    score 0; repeated rows are predicted each; other columns are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(
        {"languages": model.languages, "codes": model.codes, "weights": getattr(model, "weights", None)})

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        held = LanguageModel.__new__(LanguageModel)
        held.__dict__.update(shared.value)
        return pd.DataFrame([held.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])
    return documents.select("doc_id", predict(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language; one fold of five is held out from learning."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_language_model(documents.where(~held_out))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                      "ambiguous")
