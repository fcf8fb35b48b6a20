"""Similarity-preserving fingerprints of documents (SimHash), and search among them.

Every distinct word and pair of neighbouring words of a text votes on each bit
with its hash, weighted by how often it occurs. Texts that share most of their
terms agree in most bits; unrelated texts agree in about half of them.

To find all fingerprints within a Hamming radius, the bits are cut into more
blocks than may differ, so some blocks of each match are equal. One table per
choice of blocks, with these in front, brings the candidates together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.batches import text_slices
from touchline.llm.ngram_join import spread

BITS = 256
BLOCKS_PER_TASK = 4  # ranges of neighbouring documents, per shuffle partition
# What each value of a byte votes on its eight bits: 1 for a set bit, else -1.
VOTES = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little") * 2.0 - 1


def weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of the distinct words and word pairs of a batch of texts."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(flat, "")
    coded, owner = flat.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    words, index = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype("int64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = pa.array(index[inside] * len(words) + index[inside + 1]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(words)))
    hashes = np.concatenate([hashes, spread(hashes[first] * np.uint64(3) + hashes[second])])
    term = np.concatenate([index, pairs.indices.to_numpy() + len(words)])
    held, count = np.unique(np.concatenate([owner, owner[inside]]) * max(1, len(hashes)) + term, return_counts=True)
    owner, term = np.divmod(held, max(1, len(hashes)))
    return owner, hashes[term], np.round(16 * (1 + np.log(count)))  # whole numbers add up alike in any order


def fingerprint(text: Column, bits: int = BITS) -> Column:
    """A text's fingerprint, as whole numbers of 64 bits each.

    Equal texts have equal ones. Case and the amount of white space make no
    difference. All bits are 0 for NULL and texts without words."""
    def vote_slice(texts: pa.Array) -> np.ndarray:
        owner, hashes, weight = weighted_terms(texts)
        columns = []
        for k in range(bits // 64):
            more = spread(hashes + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)).view("uint8").reshape(-1, 8)
            for byte in more.T:  # the total weight behind every value of this byte, then its bits
                behind = np.bincount(owner * 256 + byte, weights=weight, minlength=len(texts) * 256)
                columns.append(behind.reshape(-1, 256) @ VOTES > 0)
        return np.packbits(np.concatenate(columns, axis=1), axis=1, bitorder="little").view("int64").ravel()

    @F.arrow_udf("array<long>")
    def vote(texts: pa.Array) -> pa.Array:
        ends = np.arange(len(texts) + 1, dtype="int32") * (bits // 64)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, "int64"), *map(vote_slice, text_slices(texts))])))
    return vote(text)


def as_hex(bits: Column) -> Column:
    return F.lower(F.array_join(F.transform(bits, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def likeness(a: Column, b: Column, bits: int = BITS) -> Column:
    return 1 - distance(a, b) / bits


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int, shared: int = 1) -> DataFrame:
    """(query, bits, distance) of all distinct fingerprints that differ from a query in at most ``radius`` bits.

    Both frames have ``bits``. Each table sorts by ``shared`` blocks of
    radius + shared; more of them give more tables of smaller groups. Equal
    fingerprints are answered once: join the result with the rows that hold
    them. NULL matches nothing. Large groups are left to adaptive execution,
    which splits them between tasks."""
    def tables(frame: DataFrame) -> DataFrame:
        distinct = frame.where("bits is not null").select("bits").distinct().withColumn("text", as_hex(F.col("bits")))
        edges = [BITS // 4 * k // (radius + shared) for k in range(radius + shared + 1)]
        keys = [F.concat(*[F.substring("text", edges[b] + 1, edges[b + 1] - edges[b]) for b in chosen])
                for chosen in combinations(range(radius + shared), shared)]
        return distinct.select("bits", F.array(*keys).alias("keys")).select("*", F.posexplode("keys").alias("table", "key"))
    a = tables(queries).withColumnsRenamed({"bits": "query", "keys": "own"})
    pairs = a.join(tables(fingerprints), ["table", "key"])
    first = F.array_position(F.zip_with("own", "keys", lambda x, y: x == y), True) == F.col("table") + 1
    return pairs.where(first).select("query", "bits", distance(F.col("query"), F.col("bits")).alias("distance")).where(
        F.col("distance") <= radius)


def with_next(documents: DataFrame, *carried: str) -> DataFrame:
    """Adds next_<name> for each column ``carried``, from the document with the next smaller doc_id.

    The last document is followed by the first. Documents with one id follow
    each other by their first carried column, those without an id come last.
    Ranges of ids are dealt to tasks; the top document of each range also goes,
    as a guest, to the range before it. So every text moves once. Other columns
    are left out."""
    spark = documents.sparkSession
    ranges = BLOCKS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.where("doc_id is not null").select("doc_id").repartitionByRange(ranges, F.desc("doc_id"))
    found = ids.groupBy(F.spark_partition_id().alias("range")).agg(F.max("doc_id").alias("top")).collect()  # one per range
    tops = np.array(sorted({r["top"] for r in found}) or [0], "int64")

    @F.arrow_udf("array<int>")
    def places(doc_ids: pa.Array) -> pa.Array:
        own = np.searchsorted(tops, doc_ids.fill_null(tops[0]).to_numpy())
        top = (doc_ids.is_valid().to_numpy(False)) & (doc_ids.fill_null(0).to_numpy() == tops[own])
        return pa.array([[a, (a + 1) % len(tops)] if guest else [a] for a, guest in zip(own.tolist(), top.tolist())])
    order = ["guest", F.desc_nulls_last("doc_id"), carried[0]]
    placed = documents.select("doc_id", *carried, F.posexplode(places("doc_id")).alias("guest", "range"))
    within = Window.partitionBy("range").orderBy(*order)
    followed = placed.withColumns({f"next_{c}": F.lead(c).over(within) for c in carried})
    return followed.where("guest = 0").drop("guest", "range")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How alike are a document's fingerprint, that of the text half replaced by the next one's, and the next one's."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", text.alias("text"))
    pairs = with_next(documents.withColumn("bits", fingerprint(F.col("text"))), "text", "bits")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = pairs.select("doc_id", "bits", F.length("text").cast("long").alias("n_chars"), "next_bits", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    both = edited.withColumn("edited_bits", fingerprint(F.col("edited")))
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_hex(F.col("bits")).alias("fingerprint"),
                       as_hex(F.col("edited_bits")).alias("edited_fingerprint"),
                       likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
                       likeness(F.col("bits"), F.col("next_bits")).alias("near_next"))
