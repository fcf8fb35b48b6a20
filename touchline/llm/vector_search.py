"""Exact top-k inner-product search as a Voronoi join.

Every vector belongs to the cell of its nearest pivot. A summary of each cell
(its radius and the distances of the vectors closest to its pivot) bounds the
scores a query can find there from above and below, so a query is sent only to
cells that may hold one of its best k. Cells are solved locally in blocks of
bounded size and the local winners merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import materialize

PIVOTS = 1024  # at most; the square root of the number of vectors if less
BLOCK = 8192  # vectors, and queries, that one task compares at once
SCALE = 1024


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) per component; NULL for vectors that are NULL or hold a NULL or non-finite component."""
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype("int64") if len(rows) else np.zeros((0, 0), "int64")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; by floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype("float64") @ b.T.astype("float64")).astype("int64")
    return a @ b.T


def best_in_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of ``data``: highest score first, then smallest id."""
    out = []
    if len(queries) and len(data):
        ids, x = data["vec_id"].to_numpy(), matrix(data["vector"])
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            for q, scores in zip(part["query_id"], products(matrix(part["vector"]), x)):
                others = np.flatnonzero(ids != q)
                own = scores[others]
                if len(own) > k:
                    keep = own >= np.partition(own, len(own) - k)[len(own) - k]
                    others, own = others[keep], own[keep]
                top = np.argsort(-own, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": q, "vec_id": ids[others[top]], "score": own[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and vector (array of whole numbers), ``queries``
    query_id and vector, all of one length. Ties go to the smaller vec_id. Rows
    without an id or vector take no part, nor do rows with the query's own id;
    repeated vectors count each, repeated queries once; with fewer than ``k`` candidates all are returned."""
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    queries = queries.where("query_id is not null and vector is not null").select("query_id", "vector").distinct()
    total, asked = vectors.count(), queries.count()
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, int(total ** 0.5) + 1)).toPandas()
    pivots = spark.sparkContext.broadcast(matrix(picked["vector"]).astype("float64"))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = pivots.value
        for batch in batches:
            x = matrix(batch["vector"]).astype("float64")
            if len(x):
                near = ((p ** 2).sum(axis=1) - 2 * x @ p.T).argmin(axis=1)
                yield batch.assign(cell=near, distance=np.sqrt(((x - p[near]) ** 2).sum(axis=1)))
    placed = materialize(vectors.mapInPandas(assign, "vec_id long, vector array<long>, cell int, distance double"),
                         "cells")
    # Of each cell: size, radius and the distances of the k + 1 vectors nearest to the pivot.
    near = placed.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius"),
        F.min_by("distance", "distance").alias("closest"))
    cells = near.groupBy("cell").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"),
                                     F.sort_array(F.collect_list("closest")).alias("closest")).toPandas()
    summary = spark.sparkContext.broadcast({
        "cell": cells["cell"].to_numpy(), "blocks": -(-cells["n"].to_numpy() // BLOCK) if len(cells) else np.zeros(0),
        "radius": cells["radius"].to_numpy("float64"), "closest": [np.array(c[:k + 1]) for c in cells["closest"]]})
    blocks = F.create_map(*[F.lit(int(v)) for c, n in zip(cells["cell"], cells["n"]) for v in (c, -(-n // BLOCK))]) \
        if len(cells) else F.create_map(F.lit(0), F.lit(1))
    query_blocks = max(1, -(-asked // BLOCK))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p, s = pivots.value, summary.value
        for batch in batches:
            q = matrix(batch["vector"]).astype("float64")
            if not len(q) or not len(s["cell"]):
                continue
            centre, size = q @ p[s["cell"]].T, np.sqrt((q ** 2).sum(axis=1))
            slack = 1e-9 * (1 + np.abs(centre).max()) + 1e-6
            known = np.concatenate([c - 0.0 for c in s["closest"]])
            owner = np.repeat(np.arange(len(s["cell"])), [len(c) for c in s["closest"]])
            chosen = []
            for i in range(len(q)):
                sure = centre[i, owner] - size[i] * known  # scores that some vector reaches at least
                floor = np.partition(sure, len(sure) - k - 1)[len(sure) - k - 1] if len(sure) > k else -np.inf
                open_cells = np.flatnonzero(centre[i] + size[i] * s["radius"] + slack >= floor)
                chosen.append([[int(s["cell"][c]), b] for c in open_cells for b in range(int(s["blocks"][c]))])
            yield batch.assign(to=chosen)
    asked_at = materialize(queries.mapInPandas(route, "query_id long, vector array<long>, to array<array<int>>")
                .select("query_id", "vector", F.explode("to").alias("to"))
                .select("query_id", "vector", F.col("to")[0].alias("cell"), F.col("to")[1].alias("block"),
                        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("turn")), "routed-queries")
    turns = asked_at.groupBy("cell", "block").agg(F.collect_set("turn").alias("turns"))  # vectors go where queries do
    held = placed.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int").alias("block")
                         ).join(turns, ["cell", "block"]).withColumn("turn", F.explode("turns")).drop("turns")
    local = asked_at.groupBy("cell", "block", "turn").cogroup(held.groupBy("cell", "block", "turn")).applyInPandas(
        lambda q, x: best_in_block(q, x, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select(
        F.col("vec_id").cast("long"), quantized(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"))
