"""Jobs for the payment reports: ``job(spark, tables_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import payments as pm
from touchline.plans.common import report_date
from touchline.sources.tables import Tables


def payment_attach(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pm.payment_attach(t.payments, report_date(as_of))


def payment_gmv(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pm.payment_gmv(t.payments, report_date(as_of))


def gmv_per_org(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    d = report_date(as_of)
    return pm.gmv_per_org(pm.payment_gmv(t.payments, d), pm.payment_attach(t.payments, d))


def approx_attached_orgs_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.approx_attached_orgs_by_month(Tables(spark, tables_dir).payments)


def approx_payment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.approx_payment_quantiles(Tables(spark, tables_dir).payments)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pm.payment_method_mix(Tables(spark, tables_dir).payments)


def org_payment_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pm.org_payment_ltv(t.payments, t.orgs)
