"""Jobs for the lead, spend and channel reports: ``job(spark, tables_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marketing as mk
from touchline.operators import touches as tc
from touchline.plans.common import report_date
from touchline.sources.tables import Tables


def resolve_touch_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.resolve_touch_entities(Tables(spark, tables_dir).touches)


def dedupe_touches_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.dedupe_touches_last(Tables(spark, tables_dir).touches).select(
        "touch_id", "entity_id", "channel_key", "subchannel", "created_at", "bucket_start")


def dedupe_touches_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tc.dedupe_touches_first(Tables(spark, tables_dir).touches)


def account_touch_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tc.account_touch_categories(t.touches, t.channel_groups)


def channel_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tc.channel_categories(t.touches, t.channel_groups)


def last_touch_per_entity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tc.last_touch_per_entity(t.touches, report_date(as_of), t.leads, t.accounts)


def date_channel_grid(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tc.date_channel_grid(t.touches, report_date(as_of))


def lead_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, d = tc.first_touch_date(t.touches), report_date(as_of)
    return mk.lead_counts(t.touches, t.channel_groups, d, start)


def lead_spend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, d = tc.first_touch_date(t.touches), report_date(as_of)
    return mk.lead_spend(t.ad_spend, t.touches, t.channel_groups, d, start=start)


def cost_per_lead(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    start, d = tc.first_touch_date(t.touches), report_date(as_of)
    return mk.cost_per_lead(mk.lead_counts(t.touches, t.channel_groups, d, start),
                            mk.lead_spend(t.ad_spend, t.touches, t.channel_groups, d, start=start))


def daily_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.daily_ad_spend(Tables(spark, tables_dir).ad_spend)


def channel_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mk.channel_daily_performance(t.touches, t.ad_spend)


def prior_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mk.prior_month_spend(t.touches, t.ad_spend)


def channel_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mk.channel_ltv(t.touches, t.leads, t.accounts)


def _attributed(t: Tables) -> DataFrame:
    from touchline.operators import subscriptions as sb
    enr = sb.enrollments(sb.eligible_plan_history(t.plan_history, t.orgs))
    return sb.enrollment_attribution(enr, t.touches, t.channel_groups)


def enrollments_by_category(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from touchline.operators import subscriptions as sb
    t = Tables(spark, tables_dir)
    start, d = tc.first_touch_date(t.touches), report_date(as_of)
    return sb.enrollments_by_category(_attributed(t), t.touches, t.channel_groups, d, start=start)


def funnel_conversion(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    from touchline.operators import subscriptions as sb
    t = Tables(spark, tables_dir)
    start, d = tc.first_touch_date(t.touches), report_date(as_of)
    by_cat = sb.enrollments_by_category(_attributed(t), t.touches, t.channel_groups, d, start=start)
    return mk.funnel_conversion(mk.lead_counts(t.touches, t.channel_groups, d, start), by_cat)


def touch_entity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from touchline.operators.graph import touch_entity_components as components
    return components(Tables(spark, tables_dir).touches)


def approx_distinct_leads_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mk.approx_distinct_leads_by_month(Tables(spark, tables_dir).touches)
