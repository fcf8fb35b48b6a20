"""Catalogue of the table-level jobs, by name, for schedulers and the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import attribution, ingest, marketing, payments, scorecard, scoring, subscriptions, upsell
from touchline.sources.tables import export_constraint_violations
from touchline.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f for f in (
        marketing.resolve_touch_entities, marketing.dedupe_touches_last, marketing.dedupe_touches_first,
        marketing.account_touch_categories, marketing.channel_categories, marketing.last_touch_per_entity,
        marketing.date_channel_grid, marketing.lead_counts, marketing.lead_spend, marketing.cost_per_lead,
        marketing.daily_ad_spend, marketing.channel_daily_performance, marketing.prior_month_spend,
        marketing.channel_ltv, marketing.enrollments_by_category, marketing.funnel_conversion,
        marketing.touch_entity_components, marketing.approx_distinct_leads_by_month,
        subscriptions.eligible_plan_history, subscriptions.enrollments, subscriptions.plan_exits,
        subscriptions.enrollment_cohorts, subscriptions.lit_metrics, subscriptions.churn_metrics,
        subscriptions.gross_enrollment_metrics, subscriptions.net_enrollment_metrics,
        subscriptions.ending_accounts, subscriptions.beginning_accounts, subscriptions.churn_rate,
        subscriptions.lit_rate, subscriptions.mrr_movement_monthly, subscriptions.enrollment_cohort_retention,
        subscriptions.enrollment_attribution,
        payments.payment_attach, payments.payment_gmv, payments.gmv_per_org,
        payments.approx_attached_orgs_by_month, payments.approx_payment_quantiles, payments.payment_method_mix,
        payments.org_payment_ltv,
        attribution.latest_demo, attribution.latest_enrollment_opportunity, attribution.lead_touch_paths,
        attribution.account_touch_paths, attribution.linear_touch_weights, attribution.rolling_touch_weights,
        attribution.entity_outcomes, attribution.touch_funnel_flags, attribution.attribution_report,
        attribution.channel_attributed_credit, attribution.attributed_enrollments_by_channel,
        upsell.feature_flags, upsell.plan_transitions, upsell.changed_features, upsell.feature_deltas,
        upsell.feature_change_class, upsell.plan_change_class, upsell.attach_class, upsell.net_headcount,
        upsell.upsell_report, upsell.upsell_monthly_summary,
        scorecard.kpi_scorecard, scorecard.scorecard_daily_append,
        scoring.predicted_ltv_scoring, scoring.churn_propensity,
        ingest.movie_ingest, ingest.movie_rejects, ingest.movie_incremental_upsert, ingest.staged_bulk_load,
        ingest.movie_title_lookup, ingest.task_log_apply, ingest.task_list_counts, ingest.touch_ingest, ingest.char_profile,
        ingest.html_elements, ingest.first_html_element,
        streaming.streaming_last_touch, streaming.streaming_touch_counts, streaming.streaming_payment_totals,
        streaming.streaming_movie_upsert, streaming.streaming_task_log_apply,
        export_constraint_violations,
    )
}


def run(spark: SparkSession, name: str, tables_dir: str, **params) -> DataFrame:
    """Run one job over an export folder; ``params`` are its keyword options
    (``as_of``, ``cutoff``, ``tag``, ``start``, ``end``, output folders)."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, tables_dir, **params)
