"""Jobs for the upsell analysis: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import upsell as up
from touchline.sources.tables import Tables


def feature_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.feature_flags(Tables(spark, tables_dir).plan_history)


def plan_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.plan_transitions(Tables(spark, tables_dir).plan_history)


def changed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.feature_changes(Tables(spark, tables_dir).plan_history).select("history_id", "org_id", "changed")


def feature_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.feature_changes(Tables(spark, tables_dir).plan_history).select(
        "history_id", "org_id", "delta", "paid", "free")


def feature_change_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = up.feature_changes(Tables(spark, tables_dir).plan_history)
    return ch.select("history_id", "org_id", up.classify_feature_change(ch).alias("feature_change"))


def plan_change_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    from touchline.operators.subscriptions import distinct_history
    h = distinct_history(Tables(spark, tables_dir).plan_history)
    return h.select("history_id", "org_id", up.classify_plan_change().alias("plan_change"))


def attach_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    from touchline.operators.subscriptions import distinct_history
    t = Tables(spark, tables_dir)
    h = distinct_history(t.plan_history)
    return up.attach_type(h, up.sales_touched_orgs(t.opportunities, t.orgs)).select(
        "history_id", "org_id", "attach_type")


def net_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.net_headcount(Tables(spark, tables_dir).orgs)


def upsell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return up.upsell_report(t.plan_history, t.opportunities, t.orgs)


def upsell_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return up.upsell_monthly_summary(t.plan_history, t.opportunities, t.orgs)
