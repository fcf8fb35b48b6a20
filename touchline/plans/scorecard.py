"""The daily KPI scorecard and its scheduled history table.

The scorecard relabels the report-date rows of the lead, spend, conversion,
subscription and payment reports into one long table
(date, type, category, daily, weekly, monthly, quarterly, annually).
Every report is built once per scorecard and reduced to its report-date
rows before the union; all of them are calendar x dimension sized after
their first aggregation, so the union and the final sort are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.columns import as_date
from touchline.operators import marketing as mk
from touchline.operators import payments as pm
from touchline.operators import subscriptions as sb
from touchline.operators.touches import first_touch_date
from touchline.plans.common import report_date
from touchline.plans.subscriptions import SubscriptionHistory, SubscriptionInputs
from touchline.session import list_dirs, materialize, path_exists, scratch_path, scratch_scope
from touchline.sources.tables import Tables

VALUE_COLUMNS = ("daily", "weekly", "monthly", "quarterly", "annually")
GRAIN_OF = dict(zip(VALUE_COLUMNS, ("day", "week", "month", "quarter", "year")))
SCORECARD = T.StructType([T.StructField("date", T.DateType()), T.StructField("type", T.StringType()),
                          T.StructField("category", T.StringType())]
                         + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS])


def _wide(df: DataFrame, pick: Column, type_name: str, key: str, prefix: str) -> DataFrame:
    """Rows of a (date, key, <prefix>_<grain>) report on the report dates."""
    return df.where(pick).select(
        F.col("date"), F.lit(type_name).alias("type"), F.col(key).alias("category"),
        *[F.col(f"{prefix}_{GRAIN_OF[c]}").cast("double").alias(c) for c in VALUE_COLUMNS])


def _long(df: DataFrame, pick: Column, key: str, types: dict[str, str]) -> DataFrame:
    """Rows of a (date, key, grain, measures...) report, one type per measure."""
    on_day = df.where(pick & (F.col("grain") != "running"))
    per_type = F.array(*[F.struct(F.lit(t).alias("type"), F.col(m).cast("double").alias("v"))
                         for t, m in types.items()])
    rows = on_day.select("date", F.col(key).alias("category"), "grain", F.inline(per_type))
    return (rows.groupBy("date", "type", "category")
            .agg(*[F.max(F.when(F.col("grain") == GRAIN_OF[c], F.col("v"))).alias(c) for c in VALUE_COLUMNS]))


def _repeated(df: DataFrame, pick: Column, key: str, types: dict[str, str]) -> DataFrame:
    """Rows of a (date, key, measures...) report, the value in all five columns."""
    on_day = df.where(pick)
    per_type = F.array(*[F.struct(F.lit(t).alias("type"), F.col(m).cast("double").alias("v"))
                         for t, m in types.items()])
    rows = on_day.select("date", F.col(key).alias("category"), F.inline(per_type))
    return rows.select("date", "type", "category", *[F.col("v").alias(c) for c in VALUE_COLUMNS])


def _assemble(leads: DataFrame, spend: DataFrame, by_category: DataFrame, subs: SubscriptionInputs | SubscriptionHistory,
              attach: DataFrame, gmv: DataFrame, pick: Column) -> DataFrame:
    """Relabel the picked dates' rows of every report into scorecard rows."""
    gross, lit, churn = subs.gross(), subs.lit(), subs.churn()
    ending = subs.ending()
    net = sb.net_enrollment_metrics(gross, lit)
    rates = (sb.lit_rate(ending, lit, gross)
             .join(sb.churn_rate(churn, subs.beginning()), ["date", "tier"]))
    parts = [
        _wide(leads, pick, "lead_count", "category", "leads"),
        _wide(spend, pick, "lead_spend", "category", "spend"),
        _wide(mk.cost_per_lead(leads, spend), pick, "lead_cpl", "category", "cpl"),
        _wide(mk.funnel_conversion(leads, by_category), pick, "ffc", "category", "ffc"),
        _long(gross, pick, "tier", {"gross_saas_enrolled": "enrolled", "gross_saas_asp": "asp",
                                    "gross_saas_mrr": "mrr"}),
        _long(net, pick, "tier", {"net_saas_enrolled": "enrolled", "net_saas_asp": "asp", "net_saas_mrr": "mrr"}),
        _long(lit, pick, "tier", {"saas_lit_count": "lit_count", "saas_lit_asp": "asp", "saas_lit_mrr": "mrr"}),
        _long(churn, pick, "tier", {"saas_churn_count": "churn_count", "saas_churn_asp": "asp",
                                    "saas_churn_mrr": "mrr"}),
        _repeated(ending, pick, "tier", {"saas_ending_accounts": "accounts", "saas_ending_accounts_asp": "asp",
                                         "saas_ending_accounts_mrr": "mrr"}),
        _repeated(rates, pick, "tier", {"saas_lit_percentage": "lit_pct", "saas_churn_percentage": "churn_pct"}),
        _long(attach, pick, "method", {"fin_tech_attached": "attached"}),
        _long(gmv, pick, "method", {"fin_tech_gmv": "gmv"}),
        _long(pm.gmv_per_org(gmv, attach), pick, "method", {"fin_tech_gmv_per_org": "gmv_per_org"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SCORECARD.fieldNames())


def scorecard_rows(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The scorecard for one report date, unsorted, from the rows that existed on that date."""
    as_of = as_date(as_of)
    t = Tables(spark, tables_dir, until=as_of)
    touches, groups = t.touches, t.channel_groups
    start = first_touch_date(touches)
    leads = materialize(mk.lead_counts(touches, groups, as_of, start), "leads")
    spend = materialize(mk.lead_spend(t.ad_spend, touches, groups, as_of, start=start), "spend")
    subs = SubscriptionInputs(t, as_of)
    attributed = sb.enrollment_attribution(subs.enrollments, touches, groups)
    by_category = sb.enrollments_by_category(attributed, touches, groups, as_of, start=start)
    attach = materialize(pm.payment_attach(t.payments, as_of))
    gmv = materialize(pm.payment_gmv(t.payments, as_of))
    return _assemble(leads, spend, by_category, subs, attach, gmv, F.col("date") == F.lit(as_of).cast("date"))


def scorecard_history_rows(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """The scorecards of every report date from ``start`` to ``end`` in one
    pass: each date's rows equal ``scorecard_rows`` for that date.

    Every fact is counted from the day on which a report could know it: a
    lead's last touch until its next one, an exit from the day it happened,
    spend from the channel's first touch.
    """
    start, end = as_date(start), as_date(end)
    t = Tables(spark, tables_dir, until=end)
    touches, groups = t.touches, t.channel_groups
    leads = materialize(mk.lead_counts_history(touches, groups, start, end), "leads")
    spend = materialize(mk.lead_spend_history(t.ad_spend, touches, groups, start, end), "spend")
    subs = SubscriptionHistory(t, start, end)
    attributed = sb.enrollment_attribution(subs.versions, touches, groups)
    by_category = sb.enrollments_by_category_as_known(attributed, subs.versions, groups, start, end)
    attach = materialize(pm.payment_attach(t.payments, end, to_date=True))
    gmv = materialize(pm.payment_gmv(t.payments, end))
    pick = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return _assemble(leads, spend, by_category, subs, attach, gmv, pick)


def kpi_scorecard(spark: SparkSession, tables_dir: str, as_of=None, out_path: str | None = None) -> DataFrame:
    """Write the scorecard for ``as_of`` (default: yesterday) sorted by type and category, and return it."""
    day = report_date(as_of)
    path = out_path or scratch_path(spark, "scorecard")
    with scratch_scope(spark):
        scorecard_rows(spark, tables_dir, day).orderBy("type", "category").write.mode("overwrite").parquet(path)
    return spark.read.schema(SCORECARD).parquet(path).orderBy("type", "category")


def _written_dates(spark: SparkSession, table_path: str) -> set[dt.date]:
    done = set()
    for name in list_dirs(spark, table_path):
        if name.startswith("report_date=") and path_exists(spark, f"{table_path}/{name}/_SUCCESS"):
            done.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return done


def append_scorecards(spark: SparkSession, tables_dir: str, table_path: str, start, end,
                      recompute: bool = False) -> list[dt.date]:
    """Write one partition per report date from ``start`` to ``end``.

    The missing dates are computed together in one pass
    (``scorecard_history_rows``), then written one partition each. A
    partition counts as written once its commit marker exists, so after a
    stop the next run resumes at the first missing date; re-running a date
    (``recompute``) replaces its partition instead of adding rows. Returns
    the dates written by this run.
    """
    start, end = as_date(start), as_date(end)
    done = set() if recompute else _written_dates(spark, table_path)
    todo = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    todo = [day for day in todo if day not in done]
    if not todo:
        return []
    with scratch_scope(spark):
        rows = materialize(scorecard_history_rows(spark, tables_dir, todo[0], todo[-1]), "scorecards")
        for day in todo:
            part = f"{table_path}/report_date={day.isoformat()}"
            (rows.where(F.col("date") == F.lit(day).cast("date")).orderBy("type", "category")
             .write.mode("overwrite").parquet(part))
    return todo


def read_scorecard_history(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType(SCORECARD.fields + [T.StructField("report_date", T.DateType())])
    df = spark.read.schema(schema).option("basePath", table_path).parquet(f"{table_path}/report_date=*")
    return df.select("report_date", *[c for c in SCORECARD.fieldNames() if c != "date"])


def scorecard_daily_append(spark: SparkSession, tables_dir: str, start=None, end=None,
                           table_path: str | None = None) -> DataFrame:
    """Append the scorecards of a report-date range (default: the three days
    ending at the report date) and return the history table."""
    end = report_date(end)
    start = as_date(start) if start is not None else end - dt.timedelta(days=2)
    path = table_path or scratch_path(spark, "scorecard-history")
    append_scorecards(spark, tables_dir, path, start, end)
    return read_scorecard_history(spark, path)


