"""To-do lists rebuilt from their ordered change log.

Ops: 'add' (item with text; blank or over-long text is invalid), 'complete'
and 'delete' by item id, 'delete_completed' and 'delete_all' per list.
Instead of replaying the log row by row, the final state follows from a few
per-item and per-list aggregates:

* an item starts anew with each valid add, so only its last one counts;
* it is gone if a 'delete' of it, or a 'delete_all' of its list, comes later;
* it is complete from its first 'complete' after the add, and gone if a
  'delete_completed' of its list comes after that;
* changes to unknown ids, or before the id's add, are ignored.

All steps are grouped aggregates and equi-joins, so a busy list is combined
map-side rather than replayed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TEXT = 40
LOG_COLUMNS = ("seq", "list_id", "op", "item_id", "text", "logged_at")


def _trimmed() -> Column:
    """The text without leading and trailing white space of any kind."""
    return F.regexp_replace("text", r"(?U)^\s+|\s+$", "")


def _valid_text(max_text: int = MAX_TEXT) -> Column:
    return F.coalesce(F.length(_trimmed()).between(1, max_text), F.lit(False))


def _valid_add(max_text: int = MAX_TEXT) -> Column:
    return (F.col("op") == "add") & F.col("item_id").isNotNull() & _valid_text(max_text)


def item_events(log: DataFrame, max_text: int = MAX_TEXT, dedupe: bool = True) -> DataFrame:
    """Per created item: its last add and the first later complete/delete seqs,
    with its list's last bulk deletes."""
    if dedupe:
        log = log.dropDuplicates(["seq"])
    adds = (log.where(_valid_add(max_text))
            .groupBy("list_id", "item_id").agg(F.max(F.struct("seq", _trimmed().alias("text"))).alias("_a"))
            .select("list_id", "item_id", F.col("_a.seq").alias("added_seq"), F.col("_a.text").alias("text")))
    by_id = (log.where(F.col("op").isin("complete", "delete") & F.col("item_id").isNotNull())
             .select("list_id", "item_id", "op", "seq"))
    first_after = (adds.join(by_id, ["list_id", "item_id"])
                   .where(F.col("seq") > F.col("added_seq"))
                   .groupBy("list_id", "item_id")
                   .agg(F.min(F.when(F.col("op") == "complete", F.col("seq"))).alias("completed_seq"),
                        F.min(F.when(F.col("op") == "delete", F.col("seq"))).alias("deleted_seq")))
    bulk = (log.where(F.col("op").isin("delete_completed", "delete_all"))
            .groupBy("list_id")
            .agg(F.max(F.when(F.col("op") == "delete_all", F.col("seq"))).alias("last_delete_all"),
                 F.max(F.when(F.col("op") == "delete_completed", F.col("seq"))).alias("last_delete_completed")))
    return adds.join(first_after, ["list_id", "item_id"], "left").join(bulk, "list_id", "left")


def snapshot_as_log(snapshot: DataFrame, first_seq: int) -> DataFrame:
    """Existing items as changes ahead of a log starting at ``first_seq``: an
    add per item, and a complete right after it for completed items (only
    the order of sequence numbers matters, so all items share the two)."""
    def rows(seq: int, op: str, items: DataFrame, text):
        return items.select(F.lit(seq).cast("long").alias("seq"), "list_id", F.lit(op).alias("op"), "item_id",
                            text.alias("text"), F.lit(None).cast("timestamp").alias("logged_at"))
    return (rows(first_seq - 2, "add", snapshot, F.col("text"))
            .unionByName(rows(first_seq - 1, "complete", snapshot.where(F.col("complete")),
                              F.lit(None).cast("string"))))


def apply_task_log(log: DataFrame, max_text: int = MAX_TEXT, snapshot: DataFrame | None = None) -> DataFrame:
    """Surviving items with their completion state after the whole log,
    starting from empty lists or from the items of ``snapshot``."""
    log = log.select(*LOG_COLUMNS).dropDuplicates(["seq"])
    if snapshot is not None:
        first = log.agg(F.min("seq")).first()[0]
        log = log.unionByName(snapshot_as_log(snapshot, 0 if first is None else first))
    return surviving_items(item_events(log, max_text, dedupe=False))


def surviving_items(events: DataFrame) -> DataFrame:
    """The items that the events of ``item_events`` leave in their lists."""
    # completion only counts while the item still exists
    completed = F.col("completed_seq").isNotNull() & (
        F.col("deleted_seq").isNull() | (F.col("completed_seq") < F.col("deleted_seq")))
    gone = (F.col("deleted_seq").isNotNull()
            | F.coalesce(F.col("last_delete_all") > F.col("added_seq"), F.lit(False))
            | (completed & F.coalesce(F.col("last_delete_completed") > F.col("completed_seq"), F.lit(False))))
    return events.where(~gone).select("list_id", "item_id", "text", completed.alias("complete"))


def item_states(log: DataFrame, max_text: int = MAX_TEXT) -> DataFrame:
    """All that decides the fate of an item, per list and item; the row without an item has the list's bulk deletes.

    Works on batches and streams. States of parts of a log merge into that of
    the whole (``merge_states``), in whatever order or number its rows arrive."""
    bulk = F.col("op").isin("delete_completed", "delete_all")

    def seqs(op: str) -> Column:
        return F.when(F.col("op") == op, F.col("seq"))
    return (log.where(bulk | F.col("item_id").isNotNull())
            .withColumn("item_id", F.when(~bulk, F.col("item_id"))).groupBy("list_id", "item_id").agg(
                F.max(F.when(_valid_add(max_text), F.struct("seq", _trimmed().alias("text")))).alias("added"),
                F.collect_set(seqs("complete")).alias("completes"), F.collect_set(seqs("delete")).alias("deletes"),
                F.max(seqs("delete_all")).alias("last_delete_all"),
                F.max(seqs("delete_completed")).alias("last_delete_completed")))


def merge_states(states: DataFrame) -> DataFrame:
    """One state per list and item from several of them."""
    together = {c: F.array_distinct(F.flatten(F.collect_list(c))) for c in ("completes", "deletes")}
    return states.groupBy("list_id", "item_id").agg(*[
        together.get(c, F.max(c)).alias(c) for c in ("added", "completes", "deletes", "last_delete_all", "last_delete_completed")])


def items_of_states(states: DataFrame) -> DataFrame:
    """The surviving items of merged states, as ``apply_task_log`` gives them for the whole log."""
    def first(c: str) -> Column:
        return F.array_min(F.filter(c, lambda seq: seq > F.col("added.seq")))
    bulk = states.where("item_id is null").select("list_id", "last_delete_all", "last_delete_completed")
    items = states.where("item_id is not null and added is not null").select(
        "list_id", "item_id", F.col("added.seq").alias("added_seq"), "added.text", first("completes").alias("completed_seq"),
        first("deletes").alias("deleted_seq"))
    return surviving_items(items.join(bulk, "list_id", "left"))


def task_list_counts(log: DataFrame, max_text: int = MAX_TEXT) -> DataFrame:
    """Per list: open and completed items after the log, adds ignored for their
    text, completes and deletes of items not in the list at that point, and all
    changes. Running maxima give each change the state it met, so no list is
    replayed row by row."""
    log = log.select(*LOG_COLUMNS).dropDuplicates(["seq"])
    items = apply_task_log(log, max_text).groupBy("list_id").agg(
        F.count_if(~F.col("complete")).alias("open_items"), F.count_if("complete").alias("completed_items"))

    def seq_of(op: str) -> Column:
        return F.when(F.col("op") == op, F.col("seq"))
    so_far = Window.partitionBy("list_id").orderBy("seq")
    before = Window.partitionBy("list_id", "item_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy("list_id", "item_id", "added").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    met = (log.withColumns({"cleared": F.max(seq_of("delete_all")).over(so_far),
                            "swept": F.max(seq_of("delete_completed")).over(so_far)})
           .where(F.col("op").isin("add", "complete", "delete"))
           .withColumn("added", F.max(F.when(_valid_add(max_text), F.col("seq"))).over(before))
           .withColumns({"deleted": F.max(seq_of("delete")).over(since),
                         "completed": F.min(seq_of("complete")).over(since)}))
    gone = (F.col("added").isNull() | F.col("deleted").isNotNull()
            | F.coalesce(F.col("cleared") > F.col("added"), F.lit(False))
            | F.coalesce(F.col("swept") > F.col("completed"), F.lit(False)))
    ignored = met.groupBy("list_id").agg(
        F.count_if((F.col("op") == "add") & ~_valid_text(max_text)).alias("ignored_adds"),
        F.count_if((F.col("op") != "add") & gone).alias("ignored_ops"))
    lists = log.groupBy("list_id").agg(F.count(F.lit(1)).alias("changes"))
    joined = lists.join(items, "list_id", "left").join(ignored, "list_id", "left")
    return joined.select("list_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "open_items", "completed_items", "ignored_adds", "ignored_ops", "changes")])
