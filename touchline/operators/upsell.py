"""Upsell analysis over subscription history: feature flags and changes,
plan moves, classifications and whether a change was sales-attached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import utc_date
from touchline.functions.features import FEATURES, SHADOWED_BY, UNLISTED_CHANGES
from touchline.operators.subscriptions import distinct_history


def feature_flag(text: Column, feature: str) -> Column:
    """'free' when the JSON text holds the feature at price 0, '1' when it
    names the feature, else '0' (also for NULL). Plain substring tests."""
    free = text.contains(f'"{feature}","price":0')
    named = text.contains(feature)
    if feature in SHADOWED_BY:
        named = named & ~text.contains(SHADOWED_BY[feature])
    return (F.when(F.coalesce(free, F.lit(False)), F.lit("free"))
            .when(F.coalesce(named, F.lit(False)), F.lit("1"))
            .otherwise(F.lit("0")))


def with_feature_flags(history: DataFrame, features=FEATURES) -> DataFrame:
    """Add one ``f_<feature>`` flag column per feature."""
    return history.withColumns({f"f_{f}": feature_flag(F.col("additional_features"), f) for f in features})


def feature_flags(plan_history: DataFrame, features=FEATURES) -> DataFrame:
    """Long form: one row per history row and feature."""
    flagged = with_feature_flags(distinct_history(plan_history), features)
    per = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"f_{f}").alias("flag")) for f in features])
    return flagged.select("history_id", "org_id", F.inline(per))


def plan_display_names(plan_history: DataFrame) -> DataFrame:
    """Display name per plan id: the most frequent non-NULL plan_name among
    distinct history rows of that plan, ties to the smallest name."""
    counts = (distinct_history(plan_history).where(F.col("plan_name").isNotNull())
              .groupBy("plan_id", "plan_name").agg(F.count(F.lit(1)).alias("_n")))
    top = counts.groupBy("plan_id").agg(F.max("_n").alias("_top"))
    return (counts.join(top, "plan_id").where(F.col("_n") == F.col("_top"))
            .groupBy("plan_id").agg(F.min("plan_name").alias("display_name")))


def plan_transitions(plan_history: DataFrame) -> DataFrame:
    """Previous and current plan display names for every history row."""
    names = plan_display_names(plan_history)
    h = distinct_history(plan_history)
    cur = names.select(F.col("plan_id").alias("_cid"), F.col("display_name").alias("current_plan_name"))
    prev = names.select(F.col("plan_id").alias("_pid"), F.col("display_name").alias("previous_plan_name"))
    return (h.join(cur, F.col("plan_id") == F.col("_cid"), "left")
            .join(prev, F.col("previous_plan_id") == F.col("_pid"), "left")
            .select("history_id", "org_id", "plan_id", "previous_plan_id", "current_plan_name",
                    "previous_plan_name"))


def feature_changes(plan_history: DataFrame, features=FEATURES) -> DataFrame:
    """History rows (copies collapsed) with flags, the changed-feature list,
    and feature-count deltas split into paid and free.

    One org-partitioned window serves every ``lag``; an org's history is its
    sequence of plan changes, so partitions stay small.
    """
    w = Window.partitionBy("org_id").orderBy("changed_at", "history_id")
    flagged = with_feature_flags(distinct_history(plan_history), features)
    listed = [f for f in features if f not in UNLISTED_CHANGES]
    changed = F.array_compact(F.array(*[
        F.when((F.col(f"f_{f}") != "free") & (F.lag(f"f_{f}").over(w) != F.col(f"f_{f}")), F.lit(f))
        for f in listed]))
    first = F.lag("history_id").over(w).isNull()
    out = flagged.withColumns({
        "changed": F.when(first, F.array().cast("array<string>")).otherwise(changed),
        "delta": (F.col("featurecount") - F.lag("featurecount", 1, 0).over(w)).cast("int"),
    })
    return out.withColumns({
        "paid": F.size("changed").cast("int"),
        "free": (F.abs("delta") - F.size("changed")).cast("int"),
    })


def classify_feature_change(df: DataFrame) -> Column:
    p = F.col("plan_name")
    return (F.when((F.col("delta") < 0) & (F.col("paid") > 0) & p.isNotNull() & (p != "Expired"), "downsell")
            .when((F.col("delta") < 0) & (p.isNull() | (p == "Expired")), "loss")
            .when((F.col("delta") > 0) & (F.col("paid") > 0), "upsell")
            .when((F.col("delta") > 0) & (F.col("paid") == 0) & (F.col("planchange") > 0), "plan change")
            .otherwise("same"))


def classify_plan_change() -> Column:
    moved = F.col("planchange") > 0
    return (F.when(moved & (F.col("previous_plan_id") < F.col("plan_id")), "plan upgrade")
            .when(moved & (F.col("previous_plan_id") > F.col("plan_id")), "plan downgrade")
            .otherwise("same"))


def sales_touched_orgs(opportunities: DataFrame, orgs: DataFrame, opp_type: str = "Upsell",
                       project_type: str = "Upsell Onboarding") -> DataFrame:
    """Orgs with a dated live upsell opportunity or a completed live upsell
    onboarding project, at any time (one row per org)."""
    by_opp = (opportunities.where((F.col("record_type") == opp_type) & ~F.col("is_deleted")
                                  & F.col("close_date").isNotNull() & F.col("org_id").isNotNull())
              .select("org_id"))
    done = F.exists("projects", lambda p: (p["is_deleted"] == F.lit(False))
                    & (F.lower(p["status"]) == "completed") & (p["record_type"] == project_type))
    by_project = orgs.where(F.coalesce(done, F.lit(False))).select("org_id")
    return by_opp.unionByName(by_project).distinct()


def attach_type(df: DataFrame, touched: DataFrame) -> DataFrame:
    """Add ``attach_type``: sales_attached / self_attached / not_attached."""
    attached = ((F.col("additional_features").isNotNull() & (F.col("additional_features") != "[]"))
                | (F.col("planchange") > 0))
    j = df.join(touched.select(F.col("org_id").alias("_sales_org")), F.col("org_id") == F.col("_sales_org"), "left")
    return j.withColumn("attach_type", F.when(attached & F.col("_sales_org").isNotNull(), "sales_attached")
                        .when(attached, "self_attached").otherwise("not_attached")).drop("_sales_org")


def net_headcount(orgs: DataFrame) -> DataFrame:
    """Distinct employees added minus distinct employees removed, per org."""
    def distinct_ids(kind: str) -> Column:
        ids = F.transform(F.filter("staff_changes", lambda s: (s["kind"] == kind) & s["employee_id"].isNotNull()),
                          lambda s: s["employee_id"])
        return F.size(F.array_distinct(ids)).cast("bigint")
    return orgs.select("org_id", distinct_ids("new").alias("added"), distinct_ids("old").alias("removed"),
                       (distinct_ids("new") - distinct_ids("old")).alias("net_headcount"))


def upsell_report(plan_history: DataFrame, opportunities: DataFrame, orgs: DataFrame) -> DataFrame:
    """Every history row with its feature changes, deltas, classifications,
    plan names, attach type and its org's headcount, vertical, tier and type,
    sorted by org and change time."""
    ch = feature_changes(plan_history)
    ch = ch.withColumns({"feature_change": classify_feature_change(ch), "plan_change": classify_plan_change()})
    ch = attach_type(ch, sales_touched_orgs(opportunities, orgs))
    names = plan_transitions(plan_history).select("history_id", "current_plan_name", "previous_plan_name")
    org = net_headcount(orgs).join(orgs.select("org_id", F.col("vertical").alias("org_vertical"),
                                               F.col("tier").alias("org_tier"), F.col("type").alias("org_type")),
                                   "org_id")
    out = ch.join(names, "history_id", "left").join(org, "org_id", "left")
    return out.select("history_id", "org_id", "changed_at", "plan_id", "previous_plan_id", "previous_plan_name",
                      "current_plan_name", "plan_name", "featurecount", "changed", "delta", "paid", "free",
                      "feature_change", "plan_change", "attach_type", "net_headcount", "org_vertical", "org_tier",
                      "org_type").orderBy("org_id", "changed_at", "history_id")


def upsell_monthly_summary(plan_history: DataFrame, opportunities: DataFrame, orgs: DataFrame) -> DataFrame:
    """History rows, orgs and paid feature changes per month, tier, feature change and attach type."""
    ch = feature_changes(plan_history)
    ch = attach_type(ch.withColumn("feature_change", classify_feature_change(ch)), sales_touched_orgs(opportunities, orgs))
    return (ch.groupBy(F.trunc(utc_date("changed_at"), "month").alias("month"),
                       F.coalesce("tier", F.lit("legacy")).alias("tier"), "feature_change", "attach_type")
            .agg(F.count(F.lit(1)).alias("history_rows"), F.count_distinct("org_id").alias("orgs"),
                 F.sum("paid").cast("bigint").alias("paid_changes")))
