"""Jobs for multi-touch attribution: ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import attribution as at
from touchline.operators import touches as tc
from touchline.sources.tables import Tables


def latest_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.latest_demo(Tables(spark, tables_dir).demos)


def latest_enrollment_opportunity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.latest_enrollment_opportunity(Tables(spark, tables_dir).opportunities)


def lead_touch_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return at.touch_paths(at.lead_path_touches(t.touches)).withColumnRenamed("entity_id", "lead_id")


def account_touch_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enrollment = at.latest_enrollment_opportunity(t.opportunities)
    return at.touch_paths(at.account_path_touches(t.touches, enrollment)).withColumnRenamed("entity_id", "account_id")


def linear_touch_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enrollment = at.latest_enrollment_opportunity(t.opportunities)
    return at.linear_touch_weights(at.lead_path_touches(t.touches), at.account_path_touches(t.touches, enrollment))


def rolling_touch_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.rolling_touch_weights(tc.dedupe_touches_last(Tables(spark, tables_dir).touches))


def entity_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enrollment = at.latest_enrollment_opportunity(t.opportunities)
    weights = at.linear_touch_weights(at.lead_path_touches(t.touches), at.account_path_touches(t.touches, enrollment))
    return at.entity_outcomes(weights, enrollment, at.latest_demo(t.demos))


def touch_funnel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rt = tc.dedupe_touches_last(t.touches).where(F.col("channel_key").isNotNull())
    return at.touch_funnel_flags(rt, at.latest_enrollment_opportunity(t.opportunities), at.latest_demo(t.demos))


def attribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return at.attribution_report(t.touches, t.leads, t.accounts, t.demos, t.opportunities, t.ad_spend,
                                 t.channel_groups)


def channel_attributed_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return at.channel_attributed_credit(t.touches, t.opportunities)


def attributed_enrollments_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return at.attributed_enrollments_by_channel(t.touches, t.opportunities)
