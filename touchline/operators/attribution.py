"""Multi-touch attribution: paths, linear and rolling weights, outcomes and
the per-touch marketing performance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import is_live, utc_date
from touchline.operators.marketing import channel_ltv, daily_ad_spend
from touchline.operators.touches import LEAD_DEFAULT, categorize, dedupe_in_buckets, dedupe_touches_first, \
    dedupe_touches_last, live_touches
from touchline.session import materialize

SLICE_MICROS = 3_600_000_000  # one hour
DAY_MICROS = 86_400_000_000


def _latest_own_kind(df: DataFrame, id_col: str, order: list[str], carry: list[str]) -> DataFrame:
    """Rank-1 row per entity where accounts rank their own rows and leads rank
    all rows of the lead (also those carrying an account); a lead yields a row
    only when its newest row has no account. Grouped max, so skew-safe."""
    packed = F.max(F.struct(*order, "account_id", *carry)).alias("_k")
    acc = (df.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(packed)
           .select(F.col("account_id").alias("entity_id"), F.lit("account").alias("entity_type"), "_k.*"))
    lead = (df.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(packed)
            .where(F.col("_k.account_id").isNull())
            .select(F.col("lead_id").alias("entity_id"), F.lit("lead").alias("entity_type"), "_k.*"))
    return acc.unionByName(lead).drop("account_id")


def latest_demo(demos: DataFrame, record_type: str = "Demo") -> DataFrame:
    """Newest live demo of the given record type per entity, with booked and attended dates."""
    src = demos.where(is_live("is_deleted") & (F.col("record_type") == record_type)
                      & (F.col("lead_id").isNotNull() | F.col("account_id").isNotNull()))
    picked = _latest_own_kind(src, "demo_id", ["created_at", "demo_id"], ["attended_at"])
    return picked.select("entity_id", "demo_id", utc_date("created_at").alias("booked_date"),
                         utc_date("attended_at").alias("attended_date"))


def latest_enrollment_opportunity(opportunities: DataFrame, record_type: str = "New Business",
                                  excluded_families: tuple[str, ...] = ("hardware", "services")) -> DataFrame:
    """Each account's newest closed, live, dated opportunity of ``record_type``
    having a live product whose family is known and not excluded."""
    qualifying_item = F.exists("line_items", lambda li: (~li["is_deleted"]) & li["family"].isNotNull()
                               & ~F.lower(li["family"]).isin(*excluded_families))
    src = opportunities.where(F.col("is_closed") & ~F.col("is_deleted") & (F.col("record_type") == record_type)
                              & F.col("close_date").isNotNull() & qualifying_item)
    picked = (src.groupBy("account_id")
              .agg(F.max(F.struct("close_date", "opportunity_id", "amount", "pod", "loss_type")).alias("_k")))
    return picked.select("account_id", "_k.opportunity_id", F.col("_k.close_date").alias("enrollment_date"),
                         "_k.amount", "_k.pod", "_k.loss_type")


def lead_path_touches(touches: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Path elements of leads: first live touch per lead, channel and bucket."""
    return dedupe_touches_first(touches, bucket_minutes).select(
        F.col("lead_id").alias("entity_id"), F.lit("lead").alias("entity_type"), "touch_id", "created_at",
        "channel_key")


def account_path_touches(touches: DataFrame, enrollment: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Path elements of accounts: first live touch per account, raw channel,
    raw subchannel and bucket, up to the account's latest enrollment date."""
    src = live_touches(touches).where(F.col("account_id").isNotNull() & F.col("channel").isNotNull())
    kept = dedupe_in_buckets(src, ["account_id", "channel", "subchannel"], "first", bucket_minutes)
    cut = enrollment.select("account_id", F.col("enrollment_date").alias("_cut"))
    kept = (kept.join(cut, "account_id", "left")
            .where(F.col("_cut").isNull() | (utc_date("created_at") <= F.col("_cut"))))
    return kept.select(F.col("account_id").alias("entity_id"), F.lit("account").alias("entity_type"),
                       "touch_id", "created_at", F.lower("channel").alias("channel_key"))


def touch_paths(elements: DataFrame) -> DataFrame:
    """Ordered channel path per entity, first to last (created_at, then touch_id).

    The elements are sorted within each entity's day, so a busy entity's
    path is sorted by many tasks. Only the days, each with its sorted channels,
    are then put in order per entity.
    """
    item = F.struct("created_at", "touch_id", "channel_key")
    days = elements.groupBy("entity_id", utc_date("created_at").alias("day")).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["channel_key"]).alias("channels"))
    paths = days.groupBy("entity_id").agg(F.array_sort(F.collect_list(F.struct("day", "channels"))).alias("_days"))

    def dated(day):
        return F.transform(day["channels"], lambda c: F.concat(c, F.lit(" : "), F.date_format(day["day"], "yyyy-MM-dd")))
    channels = F.flatten(F.transform("_days", lambda day: day["channels"]))
    return paths.select("entity_id", channels.alias("channels"), F.flatten(F.transform("_days", dated)).alias("channel_dates"),
                        F.size(channels).alias("path_length"))


def path_outlines(elements: DataFrame) -> DataFrame:
    """Per entity: its path length and its channels in the order in which they first appear, with those dates.

    An outline is never longer than the list of channels, so a report can carry
    it on every touch."""
    first = F.min(F.struct("created_at", "touch_id")).alias("_first")
    channels = elements.groupBy("entity_id", "entity_type", "channel_key").agg(first, F.count(F.lit(1)).alias("_n"))
    outline = F.array_sort(F.collect_list(F.struct("_first", "channel_key")))
    return channels.groupBy("entity_id", "entity_type").agg(F.sum("_n").cast("int").alias("path_length"), outline.alias("_o")).select(
        "entity_id", "entity_type", "path_length", F.transform("_o", lambda x: x["channel_key"]).alias("path"),
        F.transform("_o", lambda x: utc_date(x["_first"]["created_at"])).alias("path_dates"))


def path_lengths(elements: DataFrame) -> DataFrame:
    """Path length per entity without building the path (a partial count)."""
    return elements.groupBy("entity_id", "entity_type").agg(F.count(F.lit(1)).cast("int").alias("path_length"))


def linear_touch_weights(lead_elements: DataFrame, account_elements: DataFrame) -> DataFrame:
    """Equal share of one for every element of every lead and account path."""
    lengths = path_lengths(lead_elements.unionByName(account_elements))
    return lengths.select("entity_id", "entity_type", "path_length",
                          (F.lit(1.0) / F.col("path_length")).alias("weight"))


def rolling_touch_weights(report_touches: DataFrame, days: int = 30) -> DataFrame:
    """Weight 1 / (touches of the entity in [t - days, t) + in [t, t + days]).

    Exact at microsecond precision without a per-entity window over touches
    (which would sort a hot entity in one task): time is cut into hour slices,
    and the window has one row per entity-hour. Running counts give the whole
    slices inside the 30 days; the touch's own hour and the two boundary hours
    ``days`` away are counted from their lists of touches. These are short, as
    report touches have one row per channel and bucket.
    """
    span = days * DAY_MICROS // SLICE_MICROS
    src = (report_touches.where(F.col("channel_key").isNotNull())
           .select("entity_id", "touch_id", F.unix_micros("created_at").alias("_u"))
           .withColumns({"_sl": F.floor(F.col("_u") / SLICE_MICROS).cast("long")})
           .withColumn("_off", F.col("_u") - F.col("_sl") * SLICE_MICROS))
    hourly = (src.groupBy("entity_id", "_sl").agg(F.collect_list(F.struct("_off", "touch_id")).alias("_touches"))
              .withColumns({"_n": F.size("_touches"), "_offs": F.col("_touches._off")}))
    w = Window.partitionBy("entity_id").orderBy("_sl")

    def up_to(hours: int):
        return F.coalesce(F.sum("_n").over(w.rangeBetween(Window.unboundedPreceding, hours)), F.lit(0))

    def hour(away: int):
        return F.coalesce(F.first("_offs").over(w.rangeBetween(away, away)), F.array().cast("array<bigint>"))
    near = hourly.select("entity_id", "_n", "_offs", "_touches", (up_to(-1) - up_to(-span)).alias("_before"),
                         (up_to(span - 1) - up_to(0)).alias("_after"), hour(-span).alias("_first"), hour(span).alias("_last"))
    each = near.select("entity_id", "_n", "_offs", "_before", "_after", "_first", "_last", F.inline("_touches"))
    earlier = F.size(F.filter("_offs", lambda x: x < F.col("_off")))
    prior = (F.size(F.filter("_first", lambda x: x >= F.col("_off"))) + F.col("_before") + earlier).cast("bigint")
    nxt = (F.col("_n") - earlier + F.col("_after") + F.size(F.filter("_last", lambda x: x <= F.col("_off")))).cast("bigint")
    return each.select("touch_id", "entity_id", prior.alias("prior_30"), nxt.alias("next_30")).withColumn(
        "weight", F.lit(1.0) / (F.col("prior_30") + F.col("next_30")))


def entity_outcomes(weights: DataFrame, enrollment: DataFrame, demo: DataFrame) -> DataFrame:
    """Outcome facts per path entity: enrollment, amount, pod, demo dates, loss flags."""
    e = enrollment.select(F.col("account_id").alias("_eid"), "pod", "amount", "enrollment_date",
                          F.lower("loss_type").alias("_loss"), F.lit(True).alias("_enrolled"))
    d = demo.select(F.col("entity_id").alias("_did"), "booked_date", "attended_date")
    j = (weights.select("entity_id", "entity_type")
         .join(e, (F.col("entity_id") == F.col("_eid")) & (F.col("entity_type") == "account"), "left")
         .join(d, F.col("entity_id") == F.col("_did"), "left"))

    def flag(loss_type: str):
        return F.when(F.col("_enrolled").isNotNull() & (F.col("_loss") == loss_type), 1).otherwise(0)
    return j.select("entity_id", "entity_type", "pod", "amount", "enrollment_date", "booked_date", "attended_date",
                    flag("went dark").alias("loss_1"), flag("chose competitor").alias("loss_2"))


def touch_funnel_flags(report_touches: DataFrame, enrollment: DataFrame, demo: DataFrame) -> DataFrame:
    """Per report touch: 1 when a demo booking, a demo attendance or an
    enrollment of its entity exists on or after the touch date."""
    d = demo.select(F.col("entity_id").alias("_did"), "booked_date", "attended_date")
    e = enrollment.select(F.col("account_id").alias("_eid"), "enrollment_date")
    j = (report_touches.withColumn("touch_date", utc_date("created_at"))
         .join(d, F.col("entity_id") == F.col("_did"), "left")
         .join(e, (F.col("entity_id") == F.col("_eid")) & (F.col("entity_type") == "account"), "left"))

    def on_or_after(c: str):
        return F.when(F.col(c).isNotNull() & (F.col("touch_date") <= F.col(c)), 1).otherwise(0)
    return j.select("touch_id", "entity_id", on_or_after("booked_date").alias("booked"),
                    on_or_after("attended_date").alias("attended"),
                    on_or_after("enrollment_date").alias("enrolled"))


def report_entities(report_touches: DataFrame, elements: DataFrame, enrollment: DataFrame, demo: DataFrame,
                    leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per entity of the report: organisation, vertical, path outline, linear weight and outcomes."""
    def owner(table: DataFrame, key: str, kind: str) -> DataFrame:
        return table.select(F.col(key).alias("entity_id"), F.lit(kind).alias("entity_type"), "org_id",
                            F.lower(F.trim("vertical")).alias("vertical"))
    owners = owner(leads, "lead_id", "lead").unionByName(owner(accounts, "account_id", "account"))
    known = (report_touches.select("entity_id", "entity_type").distinct()
             .join(owners, ["entity_id", "entity_type"], "left")
             .join(path_outlines(elements), ["entity_id", "entity_type"], "left"))
    outcomes = entity_outcomes(known, enrollment, demo)
    return known.join(outcomes, ["entity_id", "entity_type"]).withColumn("linear_weight", F.lit(1.0) / F.col("path_length"))


def attribution_report(touches: DataFrame, leads: DataFrame, accounts: DataFrame, demos: DataFrame,
                       opportunities: DataFrame, ad_spend: DataFrame, channel_groups: DataFrame,
                       bucket_minutes: int = 10, days: int = 30) -> DataFrame:
    """One wide row per report touch with a channel: label and category, the
    organisation, vertical, path outline, linear weight and outcomes of its
    entity, rolling weight, funnel flags, same-day and prior-month spend of its
    channel, and the channel's lifetime values that day.

    The outline has each channel once, in the order of first touch; whole paths
    are in the path reports. Spend columns describe the channel-day and repeat
    on each of its touches; sum them per channel-day, never per touch.

    Facts about entities and about channel-days are each gathered in one table
    first, so touches are joined once with either.
    """
    enrollment, demo = latest_enrollment_opportunity(opportunities), latest_demo(demos)
    rt = materialize(dedupe_touches_last(touches, bucket_minutes).where(F.col("channel_key").isNotNull())
                     .withColumn("touch_date", utc_date("created_at")), "report-touches")
    elements = lead_path_touches(touches, bucket_minutes).unionByName(account_path_touches(touches, enrollment, bucket_minutes))
    entities = materialize(report_entities(rt, elements, enrollment, demo, leads, accounts), "report-entities")
    rolling = rolling_touch_weights(rt, days).select(
        "touch_id", "prior_30", "next_30", F.col("weight").alias("rolling_weight"))
    spend = materialize(daily_ad_spend(ad_spend), "daily-spend")
    same_day = spend.withColumnRenamed("date", "touch_date")
    prior = spend.select(F.col("date").alias("_prior_date"), "channel_key", F.col("spend").alias("prior_spend"))
    ltv = channel_ltv(touches, leads, accounts).withColumnRenamed("date", "touch_date")
    channel_days = materialize(
        categorize(rt.select("touch_date", "channel_key").distinct(), channel_groups, "channel_key", LEAD_DEFAULT)
        .withColumn("_prior_date", F.add_months("touch_date", -1))
        .join(same_day, ["touch_date", "channel_key"], "left").join(prior, ["_prior_date", "channel_key"], "left")
        .join(ltv, ["touch_date", "channel_key"], "left"), "channel-days")
    out = (rt.join(rolling, "touch_id").join(entities, ["entity_id", "entity_type"])
           .join(channel_days, ["touch_date", "channel_key"]))

    def by(day: str, name: str):
        return F.coalesce(F.col("touch_date") <= F.col(day), F.lit(False)).cast("int").alias(name)
    return out.select(
        "touch_id", "entity_id", "entity_type", "org_id", "vertical", "created_at", "touch_date", "channel_key", "subchannel",
        F.concat("channel_key", F.lit(" : "), "subchannel").alias("channel_label"), "category",
        "path", "path_dates", "path_length", "linear_weight", "prior_30", "next_30", "rolling_weight",
        by("booked_date", "booked"), by("attended_date", "attended"), by("enrollment_date", "enrolled"),
        "booked_date", "attended_date", "enrollment_date",
        "amount", "pod", "loss_1", "loss_2", "spend", "clicks", "impressions", "prior_spend",
        "prospect_ltv", "account_ltv")


def channel_attributed_credit(touches: DataFrame, opportunities: DataFrame, bucket_minutes: int = 10,
                              days: int = 30) -> DataFrame:
    """Monthly credit per channel under linear and rolling attribution.

    Linear credit is computed from path elements and per-entity lengths (a
    partial count), never from the path arrays.
    """
    enrollment = latest_enrollment_opportunity(opportunities)
    elements = materialize(lead_path_touches(touches, bucket_minutes).unionByName(
        account_path_touches(touches, enrollment, bucket_minutes)), "path-elements")
    lengths = path_lengths(elements)
    linear = (elements.join(lengths, ["entity_id", "entity_type"])
              .groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "channel_key")
              .agg(F.sum(F.lit(1.0) / F.col("path_length")).alias("linear_credit")))
    rt = materialize(dedupe_touches_last(touches, bucket_minutes).where(F.col("channel_key").isNotNull()), "report-touches")
    w = rolling_touch_weights(rt, days).select("touch_id", "weight")
    rolling = (rt.select("touch_id", "created_at", "channel_key").join(w, "touch_id")
               .groupBy(F.trunc(utc_date("created_at"), "month").alias("month"), "channel_key")
               .agg(F.count(F.lit(1)).alias("touches"), F.sum("weight").alias("rolling_credit")))
    j = linear.join(rolling, ["month", "channel_key"], "full")
    return j.select("month", "channel_key", F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches"),
                    F.coalesce("linear_credit", F.lit(0.0)).alias("linear_credit"),
                    F.coalesce("rolling_credit", F.lit(0.0)).alias("rolling_credit"))


def attributed_enrollments_by_channel(touches: DataFrame, opportunities: DataFrame,
                                      bucket_minutes: int = 10) -> DataFrame:
    """Enrollments and revenue credited in equal shares over each enrolled
    account's path elements."""
    enrollment = latest_enrollment_opportunity(opportunities)
    elements = account_path_touches(touches, enrollment, bucket_minutes)
    lengths = path_lengths(elements)
    e = enrollment.select(F.col("account_id").alias("entity_id"), "amount")
    j = elements.join(lengths, ["entity_id", "entity_type"]).join(e, "entity_id")
    share = F.lit(1.0) / F.col("path_length")
    return (j.groupBy("channel_key")
            .agg(F.sum(share).alias("enrollments"),
                 F.sum(share * F.coalesce(F.col("amount"), F.lit(0)).cast("double")).alias("revenue"),
                 F.count_distinct("entity_id").alias("accounts")))
