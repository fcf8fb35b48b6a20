"""Calendar rollups: whole-period, period-to-date and running totals.

Reports are asked for at five calendar grains (day, Monday week, month,
quarter, year) and as all-time running totals. Facts are first reduced to
one row per dimension and day -- the only step whose cost grows with the
data, done with map-side partial aggregation -- and every later window runs
on that small daily table, partitioned by the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import GRAINS, period_start

ALL_GRAINS = GRAINS + ("running",)


def rollup_to_grid(grid: DataFrame, daily: DataFrame, dims: list[str], measures: list[str],
                   grains: tuple[str, ...] = GRAINS, running: bool = False, date_col: str = "date") -> DataFrame:
    """Attach period totals of ``daily`` measures to every ``grid`` row.

    ``grid`` has one row per (dims, date); ``daily`` holds additive measures
    per (dims, date) and may hold dates outside the grid (they still count
    toward the periods and running totals that cover them). Output columns
    are ``<measure>_<grain>`` and, with ``running``, ``<measure>_running``.
    Missing values are 0.

    Grid and facts are stacked (no join) and hash-partitioned once by the
    dimensions; every window spec then partitions by the dimensions plus a
    period, which that single exchange already satisfies. Frames are RANGE
    frames on the date, so a grid row and a fact row of the same day see the
    same total.
    """
    zeros = {m: F.lit(0).cast(daily.schema[m].dataType) for m in measures}
    stacked = (grid.select(*dims, date_col).withColumns(zeros).withColumn("_in_grid", F.lit(True))
               .unionByName(daily.select(*dims, date_col, *measures).withColumn("_in_grid", F.lit(False)))
               .repartition(*dims))
    cols: dict[str, Column] = {}
    upto = (Window.unboundedPreceding, Window.currentRow)
    for g in grains:
        w = Window.partitionBy(*dims, period_start(date_col, g))
        for m in measures:
            cols[f"{m}_{g}"] = F.sum(m).over(w)
    if running:
        w = Window.partitionBy(*dims).orderBy(date_col).rangeBetween(*upto)
        for m in measures:
            cols[f"{m}_running"] = F.sum(m).over(w)
    return stacked.withColumns(cols).where("_in_grid").drop("_in_grid", *measures)


def dates_as_known(first: DataFrame, start, end, key: str) -> DataFrame:
    """Every date from ``start`` to ``end`` on or after the ``first`` one of each key."""
    begin = F.greatest("first", F.lit(start).cast("date"))
    last = F.lit(end).cast("date")
    return first.where(begin <= last).select(F.explode(F.sequence(begin, last)).alias("date"), key)


def rollup_as_known(grid: DataFrame, facts: DataFrame, dims: list[str], measures: list[str]) -> DataFrame:
    """Attach to every ``grid`` row what a report of its date showed at that time.

    ``facts`` has the dims, ``date`` (the day a fact belongs to), ``known`` (the
    first day on which reports could count it) and additive measures. A fact
    counts toward a period that holds its date, from the day it is known until
    the period ends, and toward the running total from that day on. A fact that
    is taken back is a second one with negative measures. Output columns and
    the single shuffle are those of :func:`rollup_to_grid`."""
    known = F.greatest("known", "date")
    sums = [F.sum(F.when(period_start("date", g) == period_start(known, g), F.col(m)).otherwise(0)).alias(f"{m}_{g}")
            for g in GRAINS for m in measures] + [F.sum(m).alias(f"{m}_running") for m in measures]
    daily = facts.groupBy(*dims, known.alias("day")).agg(*sums).withColumnRenamed("day", "date")
    totals = [f"{m}_{g}" for g in ALL_GRAINS for m in measures]
    stacked = (grid.select(*dims, "date").withColumns({c: F.lit(0).cast(daily.schema[c].dataType) for c in totals})
               .withColumn("_in_grid", F.lit(True)).unionByName(daily.withColumn("_in_grid", F.lit(False)))
               .repartition(*dims))
    upto = (Window.unboundedPreceding, Window.currentRow)
    units = {g: [period_start("date", g)] if g != "running" else [] for g in ALL_GRAINS}
    return stacked.select(*dims, "date", "_in_grid", *[
        F.sum(f"{m}_{g}").over(Window.partitionBy(*dims, *units[g]).orderBy("date").rangeBetween(*upto)).alias(f"{m}_{g}")
        for g in ALL_GRAINS for m in measures]).where("_in_grid").drop("_in_grid")


def to_long(wide: DataFrame, keys: list[str], measures: dict[str, str],
            grains: tuple[str, ...] = ALL_GRAINS) -> DataFrame:
    """Turn ``<measure>_<grain>`` columns into rows keyed by a ``grain`` column.

    ``measures`` maps an output name to the wide-column prefix.
    """
    per_grain = [F.struct(F.lit(g).alias("grain"),
                          *[F.col(f"{src}_{g}").alias(name) for name, src in measures.items()])
                 for g in grains]
    return wide.select(*keys, F.inline(F.array(*per_grain)))
