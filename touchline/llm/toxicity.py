"""Toxicity of texts whose offensive words may be disguised.

Disguised writing is treated as a noisy channel: look-alike digits and signs,
letters set apart by spaces or marks, and stretched letters. Each suspicious
string becomes a lattice of what its characters may stand for, and Viterbi
decoding under a character trigram model of the corpus restores the likeliest
word. A classifier learned from labels then scores the restored words.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.training import fold, labelled_sample

# What a sign may stand for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
SUBSTITUTED, DROPPED, SHORTENED = 0.5, 6.0, 0.5  # channel costs in nats
SPACED_DROPPED = 15.0  # for signs with spaces around them, which mostly stand for letters
EDGES = re.compile(r"^[^\w@$!|+(€£*]+|^[^\w]{2,}|[^\w]+$")
SPACED = re.compile(r"(?<![^\s])(?:[^\s][ ._*-]){2,}[^\s](?![^\s])")
LETTER = re.compile(r"[^\W\d_]")
LONGEST_WORD = 48  # longer strings of letters and signs hold several words
TRAINING_TEXTS, FEATURES = 3000, 2000
STEMS = (5, 7)
CACHED_WORDS = 600_000

# Letter classes of the trigram model: a to z, 27 for other letters, 0 between words.
CLASSES = np.zeros(256, "uint32")
CLASSES[ord("a"):ord("z") + 1] = range(1, 27)
CLASSES[0xDF:0x100] = 27


def letter_class(c: str) -> int:
    return int(CLASSES[ord(c)]) if ord(c) < 256 else 27


def letter_trigrams(documents: DataFrame) -> DataFrame:
    """How often each trigram of letter classes occurs in all texts: (code, n), at most 28^3 rows."""
    @F.pandas_udf("array<struct<code: int, n: long>>")
    def count(texts: pd.Series) -> pd.Series:
        total = np.zeros(28 ** 3, "int64")
        for text in texts:
            x = CLASSES[np.frombuffer(f" {text or ''} ".lower().encode("latin-1", "replace"), "uint8")]
            total += np.bincount((x[:-2] * 28 + x[1:-1]) * 28 + x[2:], minlength=28 ** 3)
        found = np.flatnonzero(total)
        rows = [{"code": int(k), "n": int(total[k])} for k in found]
        return pd.Series([rows] + [[]] * (len(texts) - 1))
    return (documents.select(F.explode(count(F.col("text"))).alias("t"))
            .groupBy("t.code").agg(F.sum("t.n").alias("n")))


def trigram_costs(counts: dict[int, int]) -> np.ndarray:
    """Negative log probability of a letter after two others, smoothed by the pair and single counts."""
    three = np.zeros(28 ** 3)
    three[list(counts)] = list(counts.values())
    three = three.reshape(28, 28, 28)
    one = (three.sum(axis=(0, 1)) + 1) / (three.sum() + 28)
    two = (three.sum(axis=0) + 20 * one) / (three.sum(axis=(0, 2))[:, None] + 20)
    return -np.log((three + 20 * two[None]) / (three.sum(axis=2, keepdims=True) + 20))


def restore(word: str, costs: np.ndarray, several: bool = False, dropped: float = DROPPED) -> str:
    """The likeliest plain word behind ``word`` (lower case), or ``several`` with spaces between them."""
    paths = {(0, 0): (0.0, "")}
    for sign, run in groupby(word):
        n = len(list(run))
        letters = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
        arcs = [(x * k, SUBSTITUTED * (x != sign) + SHORTENED * (k != n))
                for x in letters for k in ({n} if n < 3 else {1, 2})]
        if not sign.isalpha():
            arcs.append(("", dropped * min(n, 2)))
        if several:
            arcs += [(" " + x, extra) for x, extra in arcs if x]
        step: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in paths.items():
            for out, extra in arcs:
                p, q, total = a, b, cost + extra
                for c in out:
                    k = letter_class(c)
                    p, q, total = q, k, total + costs[p, q, k]
                if (p, q) not in step or total < step[p, q][0]:
                    step[p, q] = (total, text + out)
        paths = step
    return min((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]


def restore_all(signs: str, costs: np.ndarray, dropped: float = DROPPED) -> set[str]:
    """The words behind a string that may hold several, decoded in blocks that overlap by half."""
    out, half = set(), LONGEST_WORD // 2
    for at in range(0, max(len(signs) - half, 1), half):
        words = restore(signs[at:at + LONGEST_WORD], costs, True, dropped).split(" ")
        # Words that a block's edge may cut are whole in the next block.
        out.update(words[at > 0:len(words) - (at + LONGEST_WORD < len(signs))])
    return out


def squeezed(word: str) -> str:
    """The word with every repeated letter once."""
    return "".join(c for c, _ in groupby(word))


def traits(word: str) -> list[str]:
    """A word and its stems: inflected insults share their first letters."""
    return [word, *(word[:k] + "-" for k in STEMS if len(word) > k)]


class ToxicityModel:
    """Restores the words of a text and adds up the learned weights of its features."""

    def __init__(self, costs: np.ndarray, weights: dict[str, float], bias: float):
        self.costs, self.bias, self.known = costs, bias, {}
        self.learn(weights)

    def learn(self, weights: dict[str, float]) -> None:
        self.weights, self.known = weights, {}
        self.once = {squeezed(w): w for w in weights if w.isalpha()}

    def weighted(self, word: str) -> str:
        """The word if it has a weight, else the one with a weight that it is with letters doubled, else ""."""
        once = squeezed(word)
        for w in (word, self.once.get(once, once)) if len(once) < len(word) else (word,):
            if len(w) <= len(word) and any(t in self.weights or t + "+" in self.weights for t in traits(w)):
                return w
        return ""

    def plain(self, token: str) -> str:
        """One string without white space as a plain word."""
        word = EDGES.sub("", token)
        if (word.isalpha() and not re.search(r"(.)\1\1", word)) or not LETTER.search(word):
            return word
        return restore(word, self.costs)

    def words(self, text: str | None) -> set[str]:
        """The distinct restored words of a whole text; once weights are set, only those that have some."""
        lowered = (text or "").lower()
        known, out = self.known, set()
        for token in set(lowered.split()):
            word = known.get(token)
            if word is None:
                if len(token) > LONGEST_WORD:  # marks may stand between words or for letters
                    out.update(map(self.plain, re.split(r"[\W_]+", token)))
                    out |= restore_all(token, self.costs) if LETTER.search(token) else set()
                    continue
                word = self.plain(token)
                known[token] = word = self.weighted(word) if self.weights else word  # others need not be kept
            out.add(word)
        if len(known) > CACHED_WORDS:
            known.clear()
        for spaced in SPACED.findall(lowered):
            signs = spaced[::2]
            if LETTER.search(signs):
                out |= restore_all(signs, self.costs, SPACED_DROPPED)
                if len(signs) <= LONGEST_WORD:
                    out.add(restore(signs, self.costs, dropped=SPACED_DROPPED))
        return out

    def features(self, text: str | None) -> set[str]:
        """Words and stems of the text; "stem-+" where two or more of its words share the stem."""
        counts = Counter(t for w in self.words(text) for t in traits(w))
        return counts.keys() | {t + "+" for t, n in counts.items() if n > 1}

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in self.features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def logistic(x: np.ndarray, target: np.ndarray, sparse: float = 0.0, steps: int = 600, rate: float = 4.0):
    """Weights and bias of a logistic regression; ``sparse`` sets the weights of unneeded columns to 0."""
    weights, bias = np.zeros(x.shape[1]), 0.0
    for _ in range(steps):
        error = (target - 1 / (1 + np.exp(-(x @ weights + bias)))) / len(target)
        weights = weights * (1 - rate * 1e-4) + rate * (x.T @ error)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparse, 0)
        bias += rate * error.sum()
    return weights, bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 texts_per_class: int = TRAINING_TEXTS, features: int = FEATURES) -> ToxicityModel:
    """Character statistics of all documents; word weights from a bounded labelled sample.

    The ``features`` words and stems that differ most between the classes get weights by
    logistic regression. Without texts of both classes only the shares count."""
    costs = trigram_costs({r["code"]: r["n"] for r in letter_trigrams(documents).collect()})
    shares = {r[0]: r[1] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    prior = float(np.log((shares.get(1, 0) + 1) / (shares.get(0, 0) + 1)))
    rows = labelled_sample(documents, labels, label, texts_per_class).drop_duplicates("text")
    target = rows["label"].to_numpy("float64")
    model = ToxicityModel(costs, {}, prior)
    if len(set(target)) < 2:
        return model
    found = [model.features(t) for t in rows["text"]]
    seen = {k: Counter(w for words, y in zip(found, target) if y == k for w in words) for k in (0, 1)}
    n0, n1 = (target == 0).sum(), (target == 1).sum()

    def contrast(word):
        a, b = seen[1][word] / n1, seen[0][word] / n0
        return (a - b) ** 2 / (a + b)
    chosen = sorted((w for w in seen[0] | seen[1] if seen[0][w] + seen[1][w] >= 5), key=lambda w: (-contrast(w), w))
    chosen = chosen[:features]
    place = {w: k for k, w in enumerate(chosen)}
    x = np.zeros((len(found), len(chosen)), "float32")
    for i, words in enumerate(found):
        x[i, [place[w] for w in words if w in place]] = 1
    picked, _ = logistic(x, target, sparse=0.002)
    chosen, x = [w for w, v in zip(chosen, picked) if v], x[:, picked != 0]
    weights, bias = logistic(x, target)
    model.learn({w: float(v) for w, v in zip(chosen, weights)})
    model.bias = bias + prior - float(np.log(n1 / n0))
    return model


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability from 0 to 1 that a text is toxic. NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast({"costs": model.costs, "weights": model.weights, "bias": model.bias})

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        kept = shared.value
        if "model" not in kept:
            kept["model"] = ToxicityModel(kept["costs"], kept["weights"], kept["bias"])
        return pd.Series([kept["model"].score(t) for t in texts], dtype="float64")
    return score(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's toxicity; one fold of five is held out from learning.

    Repeated rows are scored each; other columns are left out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(documents, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"),
                            toxicity_score(F.col("text"), model, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
