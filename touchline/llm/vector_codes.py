"""Compress vectors to short codes (product quantisation).

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of its position's codebook. Entries move to the mean of their
parts in a few rounds.

Equal parts are looked up once, and parts that begin alike share work: the
distinct parts of a batch, in lexicographic order, form a trie whose levels are
the dimensions. A depth-first walk carries the squared distances to all entries,
summed up to the current dimension, from each prefix to those that extend it. At a
leaf the smallest sum names the entry. Only sums per entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 24  # components are held within this, so that sums of squares stay exact
SIBLINGS = 4096  # trie nodes that the walk opens at once, which bounds its memory


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and squared distance to it, for distinct parts in lexicographic order.

    Ties go to the lower index."""
    rows, dims = parts.shape
    opens = np.ones((rows, dims), bool)  # whether a row is the first with its prefix of each length
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    first = [np.flatnonzero(opens[:, d]) for d in range(dims)]  # of each level's nodes
    parent = [np.zeros(len(first[0]), "int64"), *[np.cumsum(opens[:, d - 1])[first[d]] - 1 for d in range(1, dims)]]
    index, distance = np.empty(rows, "int64"), np.empty(rows, "int64")

    def walk(level: int, start: int, end: int, above: np.ndarray, offset: int) -> None:
        for at in range(start, end, SIBLINGS):
            stop = min(at + SIBLINGS, end)
            value = parts[first[level][at:stop], level]
            summed = above[parent[level][at:stop] - offset] + (value[:, None] - entries[:, level]) ** 2
            if level == dims - 1:  # each leaf is one row
                index[at:stop] = summed.argmin(axis=1)
                distance[at:stop] = np.take_along_axis(summed, index[at:stop, None], axis=1)[:, 0]
            else:
                below = np.searchsorted(parent[level + 1], [at, stop])
                walk(level + 1, *below.tolist(), summed, at)
    walk(0, 0, len(first[0]), np.zeros((1, len(entries)), "int64"), 0)
    return index, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    which = np.empty(len(parts), "int64")
    which[order] = np.cumsum(new) - 1
    return ordered[new], which, np.bincount(which)


def cut(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """A batch of vectors as an array of (part, row, position within the part)."""
    return vectors.flatten().to_numpy().reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def moved_entries(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, entries, dims = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, dims), "int64"), np.zeros((parts, entries), "int64")
        for batch in batches:
            for k, rows in enumerate(cut(batch.column(0), parts) if len(batch) else []):
                distinct, _, often = distinct_parts(rows)
                nearest, _ = nearest_entries(distinct, books[k])
                np.add.at(sums[k], nearest, distinct * often[:, None])
                np.add.at(counts[k], nearest, often)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), pa.array(
            list(sums.reshape(-1, dims)[used]), pa.list_(pa.int64()))], ["entry", "n", "total"])
    found = vectors.select("vector").mapInArrow(run, "entry long, n long, total array<long>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[d]) for d in range(dims)]).alias("total"))
    moved = books.reshape(-1, dims).copy()
    for row in found.collect():  # at most one row per entry
        moved[row["entry"]] = [x // row["n"] for x in row["total"]]
    return moved.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of (part, entry, position), from ``vectors`` with vec_id and vector (whole numbers).

    They start as the parts of the vectors with the smallest vec_ids, and have
    fewer entries if there are fewer vectors (none for an empty table). All
    vectors must have one length, which ``parts`` divides."""
    start = vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not start:
        return np.zeros((parts, 0, 0), "int64")
    books = np.array([r["vector"] for r in start], "int64").reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = moved_entries(vectors, books)
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``codes``, the entry of each part in order, and ``error``, the squared distance to them.

    Repeated rows are answered each; other columns stay, but for those of the same names."""
    @F.arrow_udf("struct<codes: array<int>, error: long>")
    def encode(batch: pa.Array) -> pa.Array:
        codes, error = np.zeros((len(batch), len(books)), "int32"), np.zeros(len(batch), "int64")
        for k, rows in enumerate(cut(batch, len(books)) if len(batch) else []):
            distinct, which, _ = distinct_parts(rows)
            nearest, distance = nearest_entries(distinct, books[k])
            codes[:, k] = nearest[which]
            error += distance[which]
        ends = np.arange(len(batch) + 1, dtype="int32") * len(books)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(codes.ravel())), pa.array(error)],
                                          ["codes", "error"])
    return vectors.withColumn("codes", encode("vector")).withColumns(
        {"error": F.col("codes.error"), "codes": F.col("codes.codes")})


def whole_vectors(rows: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """``rows`` with their vector scaled and rounded down in ``vector``.

    Rows whose vector is NULL, empty or has a NULL or non-finite component are left out."""
    x = F.col(vector)
    usable = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(usable).withColumn("vector", F.transform(x, lambda v: F.floor(
        F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v.cast("double") * scale)))))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, with the error of every vector and of its label."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "label", "embedding")
    vectors = materialize(whole_vectors(rows, "embedding").select("vec_id", "label", "vector"), "whole-vectors")
    books = fit_codebooks(vectors)
    coded = materialize(encoded(vectors, books).select("vec_id", "label", "codes", "error"), "codes")
    # Stored, so that the planner knows its size and joins by broadcast only where it is small.
    labels = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
