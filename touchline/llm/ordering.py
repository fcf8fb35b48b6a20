"""Number the rows of a table in a global order, without gathering them in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize

ROW_BITS = 33  # of monotonically_increasing_id: the row within its partition


def numbered(rows: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """``rows`` with their place in ``order``, from 1, in the column ``name``.

    Rows are dealt to tasks by ranges of the order and counted there; the
    counts, one per task, give each task its first number. Equal rows get
    different numbers. ``rows`` is read twice, so store it if it is costly."""
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")), "ordered")
    task = F.shiftright("at", ROW_BITS).alias("task")
    sizes = placed.groupBy(task).count().orderBy("task").collect()  # a row per task
    before = accumulate((r["count"] for r in sizes), initial=0)
    starts = spark.createDataFrame([(r["task"], b) for r, b in zip(sizes, before)], "task long, before long")
    number = (F.col("before") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1) + 1).alias(name)
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").select("row.*", number)
