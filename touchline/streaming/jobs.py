"""The streaming jobs: latest touch, touch counts with a late-rows side
table, payment totals, movie upserts and to-do lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import channel_key, is_live, utc_date
from touchline.operators import payments as pm
from touchline.operators import tasks as tk
from touchline.session import list_dirs, scratch_path
from touchline.sources import movies as mv
from touchline.sources.tables import SCHEMAS
from touchline.streaming.common import (batch_dir, committed_batches, fold_batches, read_batches, read_merged,
                                        read_stream, run_until_caught_up, write_batch)

LATE_AFTER = "3 days"


# --- latest live touch per entity ------------------------------------------------

_LATEST = T.StructType([T.StructField("entity_id", T.StringType()), T.StructField("touch_id", T.LongType()),
                        T.StructField("created_at", T.TimestampType()),
                        T.StructField("channel_key", T.StringType())])


def latest_touch_stream(spark: SparkSession, source_dir: str, out_root: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest live touch per entity from the touch stream.

    A streaming max-aggregate per entity (state in the checkpoint) in update
    mode; each micro-batch writes the entities it changed. A late row can
    never replace a newer touch, and copies change nothing, because the
    state holds the maximum of (created_at, touch_id).
    """
    src = read_stream(spark, source_dir, "touches", file_glob, max_files_per_trigger)
    live = (src.where(is_live("is_deleted") & (F.col("lead_id").isNotNull() | F.col("account_id").isNotNull()))
            .select(F.coalesce("account_id", "lead_id").alias("entity_id"),
                    F.struct("created_at", "touch_id", channel_key("channel").alias("channel_key")).alias("k")))
    latest = live.groupBy("entity_id").agg(F.max("k").alias("k"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("entity_id", "k.touch_id", "k.created_at", "k.channel_key"),
                    f"{out_root}/changes", batch_id)
        fold_batches(spark, f"{out_root}/changes", _LATEST, _newest_touch, batch_id)

    run_until_caught_up(latest, handle, f"{out_root}/checkpoint", "update")
    return read_latest_touch(spark, out_root)


def _newest_touch(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("entity_id").agg(F.max(F.struct("created_at", "touch_id", "channel_key")).alias("k"))
            .select("entity_id", "k.touch_id", "k.created_at", "k.channel_key"))


def read_latest_touch(spark: SparkSession, out_root: str) -> DataFrame:
    return read_merged(spark, f"{out_root}/changes", _LATEST, _newest_touch)


# --- live touches per day and channel, late rows to a side table ----------------------

_COUNTED = T.StructType([T.StructField("touch_id", T.LongType()), T.StructField("channel_key", T.StringType()),
                         T.StructField("created_date", T.DateType())])
_COUNT_ROWS = T.StructType([T.StructField("created_date", T.DateType()),
                            T.StructField("channel_key", T.StringType()), T.StructField("touches", T.LongType())])


def touch_count_stream(spark: SparkSession, source_dir: str, out_root: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Count live touches per UTC day and channel key; rows loaded more than
    three days after they happened go to ``late`` and are not counted.

    Counted touch ids are kept by day, and a batch recounts only the days it
    touches. So a copy counts once and no row is dropped, however far behind
    the others its file arrives.
    """
    live = read_stream(spark, source_dir, "touches", file_glob, max_files_per_trigger).where(is_live("is_deleted"))
    late = F.col("loaded_at") > F.col("created_at") + F.expr(f"INTERVAL {LATE_AFTER}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(late), f"{out_root}/late", batch_id)
        counted = batch.where(~late).select("touch_id", channel_key("channel").alias("channel_key"),
                                            utc_date("created_at").alias("created_date")).distinct()
        write_batch(counted.hint("rebalance", "created_date"), f"{out_root}/counted", batch_id, "created_date")
        days = [name.partition("=")[2] for name in list_dirs(spark, batch_dir(f"{out_root}/counted", batch_id))
                if name.startswith("created_date=")]
        counts = (read_batches(spark, f"{out_root}/counted", _COUNTED)
                  .where(F.col("created_date").isin([dt.date.fromisoformat(day) for day in days]))
                  .groupBy("created_date", "channel_key").agg(F.countDistinct("touch_id").alias("touches")))
        write_batch(counts, f"{out_root}/counts", batch_id)

    run_until_caught_up(live, handle, f"{out_root}/checkpoint")
    return read_touch_counts(spark, out_root)


def read_touch_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest count of each day and channel, which is the highest as counts only grow."""
    parts = read_batches(spark, f"{out_root}/counts", _COUNT_ROWS)
    return parts.groupBy("created_date", "channel_key").agg(F.max("touches").alias("touches"))


def read_late_touches(spark: SparkSession, out_root: str) -> DataFrame:
    """Late touches as delivered; a touch delivered again is here again."""
    return read_batches(spark, f"{out_root}/late", SCHEMAS["touches"])


# --- payment totals -------------------------------------------------------------------

_PAY_TOTALS = T.StructType([T.StructField("payment_date", T.DateType()), T.StructField("method", T.StringType()),
                            T.StructField("payments", T.LongType()), T.StructField("gmv", T.DecimalType(38, 2))])
_PAYERS = T.StructType([T.StructField("payment_date", T.DateType()), T.StructField("method", T.StringType()),
                        T.StructField("org_id", T.LongType())])


def payment_totals_stream(spark: SparkSession, source_dir: str, out_root: str, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily qualifying payment count, volume and distinct payers per method.

    Each micro-batch writes its partial sums and its distinct payers; the
    checkpoint guarantees every source row lands in exactly one batch, so
    summing the partials never counts a row twice.
    """
    src = read_stream(spark, source_dir, "payments", file_glob, max_files_per_trigger)
    q = pm.qualifying(src)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("payment_date", "method")
                    .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("gmv")),
                    f"{out_root}/totals", batch_id)
        write_batch(batch.select("payment_date", "method", "org_id").distinct(), f"{out_root}/payers", batch_id)
        fold_batches(spark, f"{out_root}/totals", _PAY_TOTALS, _added_totals, batch_id)
        fold_batches(spark, f"{out_root}/payers", _PAYERS, DataFrame.distinct, batch_id)

    run_until_caught_up(q, handle, f"{out_root}/checkpoint")
    return read_payment_totals(spark, out_root)


def _added_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("payment_date", "method").agg(F.sum("payments").cast("bigint").alias("payments"),
                                                        F.sum("gmv").cast("decimal(38,2)").alias("gmv"))


def read_payment_totals(spark: SparkSession, out_root: str) -> DataFrame:
    totals = read_merged(spark, f"{out_root}/totals", _PAY_TOTALS, _added_totals)
    payers = (read_merged(spark, f"{out_root}/payers", _PAYERS, DataFrame.distinct)
              .groupBy("payment_date", "method").agg(F.count(F.lit(1)).alias("payers")))
    return totals.join(payers, ["payment_date", "method"]).select("payment_date", "method", "payments", "gmv",
                                                                  "payers")


# --- movie upserts ------------------------------------------------------------------

def movie_upsert_stream(spark: SparkSession, source_dir: str, out_root: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply responses to the movies table one micro-batch at a time.

    Merge on read: each batch writes only its accepted rows (and its
    rejects) to folders keyed by the batch id, so a batch costs its own size
    and a replayed batch replaces its own folders. The table is the row with
    the largest seq per title over all batches, whatever the arrival order.
    """
    src = read_stream(spark, source_dir, "movie_responses", file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = mv.validate_responses(batch).persist()
        write_batch(mv.rejects(validated), f"{out_root}/rejects", batch_id)
        write_batch(mv.accepted(validated), f"{out_root}/accepted", batch_id)
        fold_batches(spark, f"{out_root}/accepted", mv.MOVIES, mv.newest_per_title, batch_id)
        validated.unpersist()

    run_until_caught_up(src, handle, f"{out_root}/checkpoint")
    return read_movies(spark, out_root)


def read_movies(spark: SparkSession, out_root: str) -> DataFrame:
    """The movies table: newest accepted row per title."""
    return read_merged(spark, f"{out_root}/accepted", mv.MOVIES, mv.newest_per_title)


def compact_movies(spark: SparkSession, out_root: str) -> None:
    """Merge all batches so far into one folder now, instead of after the next few."""
    last = len(committed_batches(spark, f"{out_root}/accepted")) - 1
    if last >= 0:
        fold_batches(spark, f"{out_root}/accepted", mv.MOVIES, mv.newest_per_title, last, every=1)


def read_movie_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("lookup_key", T.StringType()),
                           T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{out_root}/rejects", schema)


# --- to-do lists ---------------------------------------------------------------------

_SEQS = T.ArrayType(T.LongType())
_ITEM_STATES = T.StructType([
    T.StructField("list_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("added", T.StructType([T.StructField("seq", T.LongType()), T.StructField("text", T.StringType())])),
    T.StructField("completes", _SEQS), T.StructField("deletes", _SEQS),
    T.StructField("last_delete_all", T.LongType()), T.StructField("last_delete_completed", T.LongType())])


def task_log_stream(spark: SparkSession, source_dir: str, out_root: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep to-do lists current from the change log stream.

    The stream's own state, kept in the checkpoint, holds per item what decides
    its fate, and per list its last bulk deletes. A micro-batch updates and
    writes only the items and lists it names, so it costs its own size however
    long the log is; a bulk delete is one row, not one per item. Changes may
    arrive repeatedly and in any order.
    """
    states = tk.item_states(read_stream(spark, source_dir, "task_log", file_glob, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/states", batch_id)
        fold_batches(spark, f"{out_root}/states", _ITEM_STATES, tk.merge_states, batch_id)

    run_until_caught_up(states, handle, f"{out_root}/checkpoint", "update")
    return read_items(spark, out_root)


def read_items(spark: SparkSession, out_root: str) -> DataFrame:
    """The items now in each list."""
    return tk.items_of_states(read_merged(spark, f"{out_root}/states", _ITEM_STATES, tk.merge_states))


# --- entry points over an export folder ----------------------------------------------

def streaming_last_touch(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return latest_touch_stream(spark, tables_dir, out_root or scratch_path(spark, "stream-last-touch"))


def streaming_touch_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return touch_count_stream(spark, tables_dir, out_root or scratch_path(spark, "stream-touch-counts"))


def streaming_payment_totals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return payment_totals_stream(spark, tables_dir, out_root or scratch_path(spark, "stream-payments"))


def streaming_movie_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return movie_upsert_stream(spark, tables_dir, out_root or scratch_path(spark, "stream-movies"))


def streaming_task_log_apply(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return task_log_stream(spark, tables_dir, out_root or scratch_path(spark, "stream-tasks"))
