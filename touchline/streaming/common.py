"""Shared plumbing for the file-fed streams."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.session import list_dirs, path_exists
from touchline.sources.tables import SCHEMAS

FOLD_EVERY = 32  # micro-batches after which their outputs are merged into one folder


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one export from ``source_dir``.

    ``file_glob`` selects the files (default ``<table>.parquet``, which may
    also be a folder of part files); files are
    picked up in modification order, ``max_files_per_trigger`` at a time.
    """
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", file_glob or f"{table}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob is None and f"{table}.parquet" in list_dirs(spark, source_dir):
        return reader.option("pathGlobFilter", "*.parquet").parquet(f"{source_dir}/{table}.parquet")
    return reader.parquet(source_dir)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Idempotent per-batch write: a replay replaces the same folder."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(batch_dir(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{n}" for n in list_dirs(spark, root)
            if n.startswith("batch_id=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of all committed batch folders (empty when there are none)."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.fieldNames())


def _batch_id(path: str) -> int:
    return int(path.rsplit("=", 1)[1])


def read_merged(spark: SparkSession, root: str, schema, merge: Callable[[DataFrame], DataFrame],
                upto: int | None = None) -> DataFrame:
    """All rows of the batches in ``root`` (to batch ``upto``), put together by ``merge``.

    ``merge`` keeps the schema and may be applied in steps. Only the newest fold
    (see ``fold_batches``) and the batches after it are read."""
    def held(folder: str, below: int | None) -> list[str]:
        return [p for p in committed_batches(spark, folder) if below is None or _batch_id(p) < below]
    folds = held(f"{root}-folded", upto)[-1:]
    done = _batch_id(folds[0]) if folds else -1
    newer = [p for p in held(root, None if upto is None else upto + 1) if _batch_id(p) > done]
    parts = [spark.read.schema(schema).parquet(*paths) for paths in (folds, newer) if paths]
    if not parts:
        return spark.createDataFrame([], schema)
    return merge(reduce(DataFrame.unionByName, parts))


def fold_batches(spark: SparkSession, root: str, schema, merge: Callable[[DataFrame], DataFrame], batch_id: int,
                 every: int = FOLD_EVERY) -> None:
    """Every so many batches, write the merged rows up to ``batch_id`` as one folder, so that reads stay short."""
    if (batch_id + 1) % every == 0:
        write_batch(read_merged(spark, root, schema, merge, batch_id), f"{root}-folded", batch_id)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress survives in
    ``checkpoint`` so the next call resumes where this one ended."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
