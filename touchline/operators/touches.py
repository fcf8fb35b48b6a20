"""Marketing touches: owners, de-duplication, last touch and channel mapping.

Touch volume is dominated by a few owners (a shared inbound-queue lead can
own a large share of all touches), so per-owner "pick one row" steps are
written as grouped ``max``/``min`` over a struct rather than as ranking
windows: a grouped aggregate combines map-side before the shuffle, while a
window would sort the whole hot owner inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import bucket_start, channel_key, is_live, utc_date

LEAD_DEFAULT = "Organic Other"
SPEND_DEFAULT = "Other"


def live_touches(touches: DataFrame) -> DataFrame:
    """Touches whose soft-delete flag is exactly 'False' (NULL counts as deleted)."""
    return touches.where(is_live("is_deleted"))


def with_entity(df: DataFrame) -> DataFrame:
    """Add ``entity_id`` (account if set, else lead) and ``entity_type``."""
    return df.withColumns({
        "entity_id": F.coalesce("account_id", "lead_id"),
        "entity_type": F.when(F.col("account_id").isNotNull(), F.lit("account")).otherwise(F.lit("lead")),
    })


def resolve_touch_entities(touches: DataFrame) -> DataFrame:
    """Every live touch with its owning entity; ownerless touches are dropped.

    A row-local filter and projection: no shuffle, repeated rows stay.
    """
    owned = live_touches(touches).where(F.col("lead_id").isNotNull() | F.col("account_id").isNotNull())
    return with_entity(owned).select("touch_id", "entity_id", "entity_type", "created_at")


def _pick(keep: str, *fields: Column | str) -> Column:
    packed = F.struct(*fields)
    if keep == "last":
        return F.max(packed)
    if keep == "first":
        return F.min(packed)
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def dedupe_in_buckets(df: DataFrame, keys: list[str], keep: str = "last", bucket_minutes: int = 10,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``keys`` and ``bucket_minutes``-wide UTC bucket of ``created_at``.

    ``keep='last'`` keeps the latest ``created_at`` (ties to the larger
    ``touch_id``), ``keep='first'`` the earliest (ties to the smaller). Grouping
    keys keep their NULLs as a value of their own. Columns in ``carry`` come from
    the kept row.
    """
    picked = (df.withColumn("bucket_start", bucket_start("created_at", bucket_minutes))
                .groupBy(*keys, "bucket_start")
                .agg(_pick(keep, "created_at", "touch_id", *carry).alias("_k")))
    return picked.select(*keys, "bucket_start", "_k.*")


def dedupe_touches_last(touches: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Report touches: latest live touch per entity, channel key and bucket."""
    owned = live_touches(touches).where(F.col("lead_id").isNotNull() | F.col("account_id").isNotNull())
    keyed = with_entity(owned).withColumn("channel_key", F.lower("channel"))
    out = dedupe_in_buckets(keyed, ["entity_id", "channel_key"], "last", bucket_minutes,
                            carry=("entity_type", "subchannel", "lead_id", "account_id"))
    return out.select("touch_id", "entity_id", "channel_key", "subchannel", "created_at", "bucket_start",
                      "entity_type", "lead_id", "account_id")


def dedupe_touches_first(touches: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Lead-path touches: earliest live touch per lead, channel key and bucket."""
    src = (live_touches(touches)
           .where(F.col("lead_id").isNotNull() & F.col("channel").isNotNull())
           .withColumn("channel_key", F.lower("channel")))
    out = dedupe_in_buckets(src, ["lead_id", "channel_key"], "first", bucket_minutes)
    return out.select("touch_id", "lead_id", "channel_key", "created_at", "bucket_start")


def account_touch_categories(touches: DataFrame, channel_groups: DataFrame,
                             bucket_minutes: int = 10) -> DataFrame:
    """Account touches, latest per account, raw channel and bucket, with category."""
    src = live_touches(touches).where(F.col("account_id").isNotNull())
    kept = dedupe_in_buckets(src, ["account_id", "channel"], "last", bucket_minutes)
    out = kept.withColumn("channel", channel_key("channel"))
    return (categorize(out, channel_groups, "channel", LEAD_DEFAULT)
            .select("touch_id", "account_id", "created_at", "channel", "category"))


def channel_lookup(channel_groups: DataFrame) -> DataFrame:
    """The category dimension keyed by lower-cased channel (a small, fixed table)."""
    return (channel_groups
            .select(F.lower("channel").alias("_cg_key"), F.col("super_group").alias("_cg_group"))
            .where(F.col("_cg_key").isNotNull())
            .dropDuplicates(["_cg_key"]))


def categorize(df: DataFrame, channel_groups: DataFrame, key_col: str, default: str,
               out_col: str = "category") -> DataFrame:
    """Map a lower-cased channel column to its category, ``default`` when
    unmapped or mapped to NULL. The mapping is a small dimension: the
    planner broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise."""
    lookup = channel_lookup(channel_groups)
    return (df.join(lookup, F.col(key_col) == F.col("_cg_key"), "left")
              .withColumn(out_col, F.coalesce("_cg_group", F.lit(default)))
              .drop("_cg_key", "_cg_group"))


def channel_categories(touches: DataFrame, channel_groups: DataFrame) -> DataFrame:
    """Every channel key seen in touches with its lead and spend category."""
    keys = touches.select(channel_key("channel").alias("channel_key")).distinct()
    lookup = channel_lookup(channel_groups)
    return (keys.join(lookup, F.col("channel_key") == F.col("_cg_key"), "left")
                .select("channel_key",
                        F.coalesce("_cg_group", F.lit(LEAD_DEFAULT)).alias("category"),
                        F.coalesce("_cg_group", F.lit(SPEND_DEFAULT)).alias("spend_category")))


def last_touch_per_entity(touches: DataFrame, as_of, leads: DataFrame | None = None,
                          accounts: DataFrame | None = None, segments: tuple[str, ...] = ()) -> DataFrame:
    """Newest live touch per entity on or before ``as_of``.

    With ``leads`` and ``accounts``, rows get the owner's org_id and, on request,
    its ``segments`` (vertical, pod), trimmed and in lower case.

    Accounts rank their own touches. Leads rank all of the lead's touches,
    including those that also carry an account, and yield a row only when the
    newest one has no account (it is then credited to the account instead).
    Both rankings are grouped max-aggregates, so a hot owner is combined
    map-side instead of being sorted in one task.
    """
    src = (live_touches(touches)
           .where(utc_date("created_at") <= F.lit(as_of))
           .select("touch_id", "created_at", "lead_id", "account_id", "channel"))
    packed = F.max(F.struct("created_at", "touch_id", "channel", "account_id")).alias("_k")
    by_account = (src.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(packed)
                  .select(F.col("account_id").alias("entity_id"), F.lit("account").alias("entity_type"),
                          "_k.touch_id", "_k.created_at", "_k.channel"))
    by_lead = (src.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(packed)
               .where(F.col("_k.account_id").isNull())
               .select(F.col("lead_id").alias("entity_id"), F.lit("lead").alias("entity_type"),
                       "_k.touch_id", "_k.created_at", "_k.channel"))
    picked = by_account.unionByName(by_lead).select(
        "entity_id", "entity_type", "touch_id",
        utc_date("created_at").alias("last_touch_date"),
        channel_key("channel").alias("channel"))
    owners = [table.select(F.col(f"{kind}_id").alias("_owner"), F.lit(kind).alias("_otype"), F.col("org_id").alias("_org"),
                           *[F.lower(F.trim(c)).alias(c) for c in segments])
              for kind, table in (("account", accounts), ("lead", leads)) if table is not None]
    if not owners:
        return picked.withColumn("org_id", F.lit(None).cast("bigint")).withColumn("leads", F.lit(1))
    owner = owners[0] if len(owners) == 1 else owners[0].unionByName(owners[1])
    joined = picked.join(owner, (F.col("entity_id") == F.col("_owner"))
                         & (F.col("entity_type") == F.col("_otype")), "left")
    return joined.select("entity_id", "entity_type", "touch_id", "last_touch_date", "channel",
                         F.col("_org").alias("org_id"), F.lit(1).alias("leads"), *segments)


def calendar(spark_df: DataFrame, start, end) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive (a generator, no scan)."""
    spark = spark_df.sparkSession
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))


def first_touch_date(touches: DataFrame):
    """Earliest UTC touch date (one aggregate, a single value to the driver)."""
    return touches.agg(F.min(utc_date("created_at"))).first()[0]


def touch_channel_keys(touches: DataFrame) -> DataFrame:
    """Distinct channel keys over every touch row, deleted ones included."""
    return touches.select(channel_key("channel").alias("channel_key")).distinct()


def date_channel_grid(touches: DataFrame, as_of) -> DataFrame:
    """Every date from the first touch date to ``as_of`` x every channel key.

    The date range is generated per key with ``sequence``/``explode``, so the
    grid is built without a join; both factors are calendar- or
    dimension-sized whatever the touch volume.
    """
    start = first_touch_date(touches)
    keys = touch_channel_keys(touches)
    return keys.select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))).alias("date"),
        "channel_key")


def curate_touches(touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw touch export into a curated table and a quarantine.

    Curated: one row per touch id (copies collapse) with owner, channel key
    and a boolean live flag. Quarantined, with the reason: 'no_owner' or
    'bad_delete_flag' (neither 'True' nor 'False').
    """
    one = touches.dropDuplicates(["touch_id"])
    reason = (F.when(F.col("lead_id").isNull() & F.col("account_id").isNull(), "no_owner")
              .when(~F.coalesce(F.col("is_deleted").isin("True", "False"), F.lit(False)), "bad_delete_flag"))
    tagged = one.withColumn("reason", reason)
    curated = tagged.where(F.col("reason").isNull()).select(
        "touch_id", "created_at", utc_date("created_at").alias("created_date"), "loaded_at", "lead_id", "account_id",
        F.coalesce("account_id", "lead_id").alias("entity_id"), "channel", F.lower("channel").alias("channel_key"),
        "subchannel", "campaign", (F.col("is_deleted") == "False").alias("is_live"))
    return curated, tagged.where(F.col("reason").isNotNull()).select(*touches.columns, "reason")
