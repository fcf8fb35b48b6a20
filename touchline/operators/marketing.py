"""Lead and spend rollups per channel category, and daily channel facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import rounded_ratio, GRAINS, channel_key, is_live, round_half_up, utc_date
from touchline.operators.periods import dates_as_known, rollup_as_known, rollup_to_grid
from touchline.operators.touches import (LEAD_DEFAULT, SPEND_DEFAULT, categorize, first_touch_date,
                                         last_touch_per_entity, live_touches, touch_channel_keys)


def _category_grid(touches: DataFrame, channel_groups: DataFrame, as_of, default: str, start=None) -> DataFrame:
    """Every grid date (first touch date, or ``start``, to ``as_of``) x every
    category some touch channel maps to."""
    start = first_touch_date(touches) if start is None else start
    cats = (categorize(touch_channel_keys(touches), channel_groups, "channel_key", default)
            .select("category").distinct())
    return cats.select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))).alias("date"),
        "category")


def lead_counts(touches: DataFrame, channel_groups: DataFrame, as_of, start=None) -> DataFrame:
    """Last-touch leads per category at five grains, zero-filled to ``as_of``."""
    leads = categorize(last_touch_per_entity(touches, as_of), channel_groups, "channel", LEAD_DEFAULT)
    daily = (leads.groupBy(F.col("last_touch_date").alias("date"), "category")
             .agg(F.count(F.lit(1)).alias("leads")))
    grid = _category_grid(touches, channel_groups, as_of, LEAD_DEFAULT, start)
    out = rollup_to_grid(grid, daily, ["category"], ["leads"])
    return out.select("date", "category", *[F.col(f"leads_{g}").cast("bigint") for g in GRAINS])


def daily_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Exact spend, clicks and impressions per date and lower-cased channel."""
    return (ad_spend.groupBy("date", F.lower("channel").alias("channel_key"))
            .agg(F.sum("spend").cast("decimal(38,2)").alias("spend"),
                 F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))


def lead_spend(ad_spend: DataFrame, touches: DataFrame, channel_groups: DataFrame, as_of,
               start=None) -> DataFrame:
    """Spend per spend category at five grains, rounded to whole units.

    Only spend on channels that touches have seen counts; the rest is ignored.
    """
    keys = touch_channel_keys(touches)
    spend = (ad_spend.where(F.col("date") <= F.lit(as_of).cast("date"))
             .select("date", F.lower("channel").alias("channel_key"), "spend")
             .join(keys, "channel_key", "left_semi"))
    spend = categorize(spend, channel_groups, "channel_key", SPEND_DEFAULT)
    daily = spend.groupBy("date", "category").agg(F.sum("spend").alias("spend"))
    grid = _category_grid(touches, channel_groups, as_of, SPEND_DEFAULT, start)
    out = rollup_to_grid(grid, daily, ["category"], ["spend"])
    return out.select("date", "category",
                      *[round_half_up(f"spend_{g}").cast("bigint").alias(f"spend_{g}") for g in GRAINS])


def _first_seen(touches: DataFrame) -> DataFrame:
    """Every channel key of the touches with the date of its first one."""
    return touches.groupBy(channel_key("channel").alias("channel_key")).agg(F.min(utc_date("created_at")).alias("first"))


def _categories_as_known(touches: DataFrame, channel_groups: DataFrame, start, end, default: str) -> DataFrame:
    """Every date from ``start`` to ``end`` x the categories that touches had by then."""
    seen = categorize(_first_seen(touches), channel_groups, "channel_key", default)
    return dates_as_known(seen.groupBy("category").agg(F.min("first").alias("first")), start, end, "category")


def lead_spend_history(ad_spend: DataFrame, touches: DataFrame, channel_groups: DataFrame, start, end) -> DataFrame:
    """``lead_spend`` for every report date from ``start`` to ``end``, as it was on that date.

    Spend on a channel is counted from the channel's first touch on."""
    facts = (ad_spend.select("date", F.lower("channel").alias("channel_key"), "spend")
             .groupBy("date", "channel_key").agg(F.sum("spend").alias("spend"))
             .join(_first_seen(touches).withColumnRenamed("first", "known"), "channel_key"))
    facts = categorize(facts, channel_groups, "channel_key", SPEND_DEFAULT)
    grid = _categories_as_known(touches, channel_groups, start, end, SPEND_DEFAULT)
    out = rollup_as_known(grid, facts, ["category"], ["spend"])
    return out.select("date", "category",
                      *[round_half_up(f"spend_{g}").cast("bigint").alias(f"spend_{g}") for g in GRAINS])


def _guarded_ratio(num, den, present, scale: int, factor: int = 1):
    q = rounded_ratio(num * factor, den, scale)
    return F.when(den > 0, F.when(present, q)).otherwise(F.lit(0))


def cost_per_lead(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Rounded spend / leads per category and grain; 0 without leads, NULL
    when there are leads but the category has no spend row."""
    j = leads.join(spend.withColumn("_has", F.lit(True)), ["date", "category"], "left")
    cols = [_guarded_ratio(F.col(f"spend_{g}"), F.col(f"leads_{g}"), F.col("_has").isNotNull(), 0)
            .cast("bigint").alias(f"cpl_{g}") for g in GRAINS]
    return j.select("date", "category", *cols)


def funnel_conversion(leads: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Enrollments per hundred leads (one decimal) per category and grain."""
    j = leads.join(enrolled.withColumn("_has", F.lit(True)), ["date", "category"], "left")
    cols = [_guarded_ratio(F.col(f"enrolled_{g}"), F.col(f"leads_{g}"), F.col("_has").isNotNull(), 1, 100)
            .cast("decimal(9,1)").alias(f"ffc_{g}") for g in GRAINS]
    return j.select("date", "category", *cols)


def channel_daily_performance(touches: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Live touches, distinct leads and spend per date and channel key."""
    t = (touches.where(is_live("is_deleted"))
         .groupBy(utc_date("created_at").alias("date"), channel_key("channel").alias("channel_key"))
         .agg(F.count_distinct("touch_id").alias("touches"), F.count_distinct("lead_id").alias("leads")))
    s = daily_ad_spend(ad_spend)
    j = t.join(s, ["date", "channel_key"], "full")
    return j.select(
        "date", "channel_key",
        F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.when(F.coalesce("touches", F.lit(0)) > 0,
               F.coalesce("spend", F.lit(0)).cast("double") / F.col("touches")).alias("spend_per_touch"))


def prior_month_spend(touches: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Spend of each touch day's channel on the same day a month earlier."""
    days = (touches.where(is_live("is_deleted") & F.col("channel").isNotNull())
            .select(utc_date("created_at").alias("date"), F.lower("channel").alias("channel_key"))
            .distinct()
            .withColumn("prior_date", F.add_months("date", -1)))
    spend = daily_ad_spend(ad_spend).select(F.col("date").alias("prior_date"), "channel_key",
                                            F.col("spend").alias("prior_spend"))
    return days.join(spend, ["prior_date", "channel_key"], "left").select(
        "date", "channel_key", "prior_date", "prior_spend")


def channel_ltv(touches: DataFrame, leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean predicted lifetime value of prospects and of accounts per day and channel.

    Entities are first made distinct per (date, channel) so each counts once,
    then joined to their score; the means are exact decimals.
    """
    src = (touches.where(is_live("is_deleted") & F.col("channel").isNotNull())
           .select(utc_date("created_at").alias("date"), F.lower("channel").alias("channel_key"),
                   "lead_id", "account_id"))
    base = src.select("date", "channel_key").distinct()
    prospects = (src.where(F.col("account_id").isNull() & F.col("lead_id").isNotNull())
                 .select("date", "channel_key", F.col("lead_id").alias("_id")).distinct()
                 .join(leads.select(F.col("lead_id").alias("_id"), "predicted_ltv"), "_id")
                 .groupBy("date", "channel_key")
                 .agg(F.avg("predicted_ltv").alias("prospect_ltv")))
    accts = (src.where(F.col("account_id").isNotNull())
             .select("date", "channel_key", F.col("account_id").alias("_id")).distinct()
             .join(accounts.select(F.col("account_id").alias("_id"), "predicted_ltv"), "_id")
             .groupBy("date", "channel_key")
             .agg(F.avg("predicted_ltv").alias("account_ltv")))
    return (base.join(prospects, ["date", "channel_key"], "left")
            .join(accts, ["date", "channel_key"], "left")
            .select("date", "channel_key", F.col("prospect_ltv").cast("double"),
                    F.col("account_ltv").cast("double")))


def approx_distinct_leads_by_month(touches: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct leads touched per month and channel key.

    A DataSketches HLL sketch per group (partial sketches merge map-side):
    small groups are counted through their exact coupon list, large ones
    with about 0.8% relative error at the default size.
    """
    src = touches.where(is_live("is_deleted") & F.col("lead_id").isNotNull())
    return (src.groupBy(F.trunc(utc_date("created_at"), "month").alias("month"),
                        channel_key("channel").alias("channel_key"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", lg_config_k)).cast("double").alias("leads")))


def _next_period_start(d, grain: str):
    if grain == "day":
        return F.date_add(d, 1)
    if grain == "week":
        return F.date_add(F.trunc(d, "week"), 7)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return F.add_months(F.trunc(d, grain), months)


def lead_counts_history(touches: DataFrame, channel_groups: DataFrame, start, end) -> DataFrame:
    """For every date d from ``start`` to ``end``: the lead counts that d had
    as its own report date (``lead_counts(as_of=d)`` at date d), in one pass.

    With last touches taken as of d, an entity is counted for grain g exactly
    when its newest touch on or before d falls in d's g-period. So each
    entity-day D (the entity's newest touch that day, of its own kind)
    counts for the report dates from D until the entity's next active day or
    the end of D's period, whichever comes first. Those intervals become +1/-1
    events per (grain, category, day) and a running sum over the calendar
    gives every date at once. The entity-day table is bounded by the calendar
    per entity, so a hot owner stays one row per day.
    """
    src = (live_touches(touches).where(utc_date("created_at") <= F.lit(end).cast("date"))
           .select("created_at", "touch_id", "channel", "lead_id", "account_id",
                   utc_date("created_at").alias("d")))
    packed = F.max(F.struct("created_at", "touch_id", "channel", "account_id")).alias("_k")
    acc = (src.where(F.col("account_id").isNotNull()).groupBy(F.col("account_id").alias("entity_id"), "d")
           .agg(packed).select(F.lit("account").alias("entity_type"), "entity_id", "d", "_k"))
    lead = (src.where(F.col("lead_id").isNotNull()).groupBy(F.col("lead_id").alias("entity_id"), "d")
            .agg(packed).select(F.lit("lead").alias("entity_type"), "entity_id", "d", "_k"))
    w = Window.partitionBy("entity_type", "entity_id").orderBy("d")
    days = (acc.unionByName(lead)
            .withColumn("_next", F.lead("d").over(w))
            .where((F.col("entity_type") == "account") | F.col("_k.account_id").isNull())
            .select("d", "_next", channel_key("_k.channel").alias("channel")))
    days = categorize(days, channel_groups, "channel", LEAD_DEFAULT)
    stops = F.array(*[F.struct(F.lit(g).alias("grain"),
                               F.least(F.coalesce("_next", _next_period_start(F.col("d"), g)),
                                       _next_period_start(F.col("d"), g)).alias("stop"))
                      for g in GRAINS])
    spans = days.select("d", "category", F.inline(stops))
    events = (spans.select("grain", "category", F.col("d").alias("date"), F.lit(1).alias("delta"))
              .unionByName(spans.select("grain", "category", F.col("stop").alias("date"), F.lit(-1).alias("delta")))
              .groupBy("grain", "category", "date").agg(F.sum("delta").alias("delta")))
    grid = _categories_as_known(touches, channel_groups, start, end, LEAD_DEFAULT)
    grid = grid.select("date", "category", F.explode(F.array(*[F.lit(g) for g in GRAINS])).alias("grain"))
    wr = (Window.partitionBy("grain", "category").orderBy("date")
          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    stacked = (grid.withColumn("delta", F.lit(0).cast("long")).withColumn("_in", F.lit(True))
               .unionByName(events.withColumn("_in", F.lit(False)))
               .repartition("grain", "category")
               .withColumn("leads", F.sum("delta").over(wr))
               .where("_in"))
    return (stacked.groupBy("date", "category")
            .agg(*[F.max(F.when(F.col("grain") == g, F.col("leads"))).cast("bigint").alias(f"leads_{g}")
                   for g in GRAINS]))
