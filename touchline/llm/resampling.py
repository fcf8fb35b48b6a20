"""Draw documents that resemble a target collection (importance resampling).

Texts are bags of word n-grams, hashed into a fixed number of buckets. A
bucket's gain is the log ratio of its share in the target to its share in all
documents; a document's weight is the sum of the gains of its n-grams. Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement, in favour of those that the target makes likelier.

The hashing runs on whole Arrow batches. Words become indices of a dictionary,
and shifted indices form the n-grams. Each distinct word and pair gets a checksum
once, and those of n-grams are made from their parts, so none is ever written out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices
from touchline.llm.ordering import numbered
from touchline.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters
LONGEST, BUCKETS = 3, 10_000  # words an n-gram; hash buckets
LEAST_WORDS, PERCENT, SEED = 20, 5, 42
SHORT = 64  # string lengths below this have a lookup table of their own


class ChecksumJoiner:
    """CRC-32 of joined strings, from the CRC-32 of each.

    Appending zero bytes to a string is a linear map of its checksum. The map for
    each length is held as what every value of each of the four bytes becomes."""

    def __init__(self):
        byte = np.arange(256, dtype="uint32")
        for _ in range(8):
            byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0))  # the polynomial of CRC-32
        maps = [np.arange(256, dtype="uint32") << np.arange(0, 32, 8, dtype="uint32")[:, None]]
        for _ in range(SHORT):
            maps.append((maps[-1] >> 8) ^ byte[maps[-1] & 255])
        self.short, self.long = np.stack(maps[:SHORT]), maps[SHORT]

    def join(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Checksums of left + right; ``length`` is that of the right strings in bytes."""
        low, high = length % SHORT, length // SHORT
        moved = np.bitwise_xor.reduce([self.short[low, k, (left >> (8 * k)) & 255] for k in range(4)])
        power = self.long  # the map for SHORT bytes, then for twice as many and so on
        while high.any():
            odd = high % 2 == 1
            moved[odd] = np.bitwise_xor.reduce([power[k, (moved[odd] >> (8 * k)) & 255] for k in range(4)])
            power = np.bitwise_xor.reduce([power[k, (power >> (8 * k)) & 255] for k in range(4)])
            high = high // 2
        return moved ^ right


JOINER = ChecksumJoiner()


def hashed_ngrams(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 word, 2 words and so on to ``longest``: the bucket of every run in a batch, and its text's number."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), pattern=SEPARATORS)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(flat, "")
    coded, owner = flat.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    word = coded.indices.to_numpy().astype("int64")
    distinct = coded.dictionary.cast(pa.binary())
    length = pc.binary_length(distinct).to_numpy().astype("int64")
    sums = np.fromiter(map(zlib.crc32, distinct.to_pylist()), "uint32", len(distinct))
    after = JOINER.join(np.full(len(distinct), zlib.crc32(b" "), "uint32"), sums, length)  # of a space and the word
    at, gram = np.arange(len(word)), word  # where each run starts, and which distinct run it is
    for size in range(1, longest + 1):
        yield (sums % np.uint32(buckets)).astype("int64")[gram], owner[at]
        if size == longest:
            return
        at, gram = at[at + size < len(word)], gram[at + size < len(word)]
        whole = owner[at] == owner[at + size]
        at, gram = at[whole], gram[whole]
        if size == 1:  # longer runs seldom repeat
            pairs = pa.array(gram * len(distinct) + word[at + 1]).dictionary_encode()
            start, end = np.divmod(pairs.dictionary.to_numpy(), max(1, len(distinct)))
            gram = pairs.indices.to_numpy().astype("int64")
        else:
            start, end, gram = gram, word[at + size], np.arange(len(at))
        sums = JOINER.join(sums[start], after[end], length[end] + 1)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket; each task sends one count per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, "int64")
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for bucket, _ in hashed_ngrams(texts):
                    total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])
    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, "int64")
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in ``target`` over its share in ``documents``, rounded down."""
    source, wanted = bucket_counts(documents), bucket_counts(target)
    s, t = float(source.sum()) + BUCKETS, float(wanted.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((float(b) + 1) * s / ((float(a) + 1) * t)))
                     for a, b in zip(source, wanted)], "int64")


def importance_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document, by its likeness to the ``target`` texts.

    Both frames have a text; NULL texts are empty. A text without words has no
    features and the weight 0. Repeated rows count, and are answered, each.
    Other columns are left out; texts are never moved between tasks."""
    gains = bucket_gains(documents, target)

    def weigh_slice(texts: pa.Array) -> np.ndarray:
        counts, weight = [], np.zeros(len(texts), "int64")
        for bucket, owner in hashed_ngrams(texts):
            counts.append(np.bincount(owner, minlength=len(texts)))
            first = np.cumsum(counts[-1]) - counts[-1]
            held = counts[-1] > 0
            if held.any():
                weight[held] += np.add.reduceat(gains[bucket], first[held])
        return np.stack([counts[0], sum(counts), weight])

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((3, 0), "int64"), *map(weigh_slice, text_slices(texts))], axis=1)
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["n_words", "n_features", "weight"])
    return documents.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def drawn(weighted: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Adds score and rank to documents with weights: ``percent`` of those with enough words are drawn.

    The score is the weight plus noise that only depends on seed and doc_id, so
    a draw can be repeated. Drawn documents are ranked from 1 by falling score,
    ties by doc_id; the rank of all others is NULL."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scores")
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    among = scored.where(enough)
    most = among.count() * percent // 100
    ranked = numbered(among, "rank", [F.desc("score"), F.asc_nulls_last("doc_id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a twentieth of them."""
    documents, target = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return drawn(importance_weights(documents, target)).select("doc_id", "n_features", "weight", "score", "rank")
