"""Jobs for the subscription metrics: ``job(spark, tables_dir, as_of=None)``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import subscriptions as sb
from touchline.plans.common import report_date
from touchline.session import materialize
from touchline.sources.tables import Tables


class SubscriptionInputs:
    """The shared lineage of the subscription jobs for one report date.

    Enrollments, exits, cohorts and the per-tier metric tables are each
    computed once and materialized, so a report built on several of them
    (revenue bridge, rates, scorecard) neither repeats the eligibility and
    cohort work nor carries its whole lineage in every plan.
    """

    def __init__(self, tables: Tables, as_of=None):
        self.history = tables.plan_history
        self.as_of = report_date(as_of)
        self.eligible = sb.eligible_plan_history(self.history, tables.orgs)

    @cached_property
    def enrollments(self) -> DataFrame:
        return materialize(sb.enrollments(self.eligible), "enrollments")

    @cached_property
    def grid(self) -> DataFrame:
        return sb.tier_grid(self.history, self.as_of)

    @cached_property
    def cohorts(self) -> DataFrame:
        exits = materialize(sb.plan_exits(self.eligible), "exits")
        return materialize(sb.enrollment_cohorts(self.grid, self.enrollments, exits))

    @cached_property
    def _lit(self) -> DataFrame:
        return materialize(sb.lit_metrics(self.grid, self.cohorts))

    @cached_property
    def _churn(self) -> DataFrame:
        return materialize(sb.churn_metrics(self.grid, self.cohorts))

    @cached_property
    def _gross(self) -> DataFrame:
        return materialize(sb.gross_enrollment_metrics(self.grid, self.enrollments, self.as_of))

    @cached_property
    def _ending(self) -> DataFrame:
        return materialize(sb.ending_accounts(self._gross, self._lit, self._churn))

    def lit(self) -> DataFrame:
        return self._lit

    def churn(self) -> DataFrame:
        return self._churn

    def gross(self) -> DataFrame:
        return self._gross

    def ending(self) -> DataFrame:
        return self._ending

    def beginning(self) -> DataFrame:
        return sb.beginning_accounts(self._ending)


class SubscriptionHistory:
    """The metrics of every report date in a range, each as a report of that date showed them.

    Exits count from the day they happened, though they belong to the day of
    their enrollment, so both dates decide what a past report could know."""

    def __init__(self, tables: Tables, start, end):
        history = tables.plan_history
        eligible = sb.eligible_plan_history(history, tables.orgs)
        self.versions = materialize(sb.enrollment_versions(eligible), "enrollment-versions")
        self.first_date = sb.history_start(history)
        facts = materialize(sb.subscription_facts(self.versions, sb.plan_exits(eligible), self.first_date), "facts")
        self._metrics = [materialize(m) for m in sb.metrics_as_known(sb.tier_grid_as_known(history, start, end), facts)]

    def gross(self) -> DataFrame:
        return self._metrics[0]

    def lit(self) -> DataFrame:
        return self._metrics[1]

    def churn(self) -> DataFrame:
        return self._metrics[2]

    def ending(self) -> DataFrame:
        return sb.ending_accounts(*self._metrics)

    def beginning(self) -> DataFrame:
        return sb.beginning_as_known(*self._metrics, self.first_date)


def eligible_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sb.eligible_plan_history(t.plan_history, t.orgs).select(*sb.ELIGIBLE_COLUMNS)


def enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sb.enrollments(sb.eligible_plan_history(t.plan_history, t.orgs))


def plan_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sb.plan_exits(sb.eligible_plan_history(t.plan_history, t.orgs))


def enrollment_cohorts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return SubscriptionInputs(Tables(spark, tables_dir), as_of).cohorts


def lit_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return SubscriptionInputs(Tables(spark, tables_dir), as_of).lit()


def churn_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return SubscriptionInputs(Tables(spark, tables_dir), as_of).churn()


def gross_enrollment_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return SubscriptionInputs(Tables(spark, tables_dir), as_of).gross()


def net_enrollment_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = SubscriptionInputs(Tables(spark, tables_dir), as_of)
    return sb.net_enrollment_metrics(s.gross(), s.lit())


def ending_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return SubscriptionInputs(Tables(spark, tables_dir), as_of).ending()


def beginning_accounts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sb.beginning_accounts(SubscriptionInputs(Tables(spark, tables_dir), as_of).ending())


def churn_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = SubscriptionInputs(Tables(spark, tables_dir), as_of)
    return sb.churn_rate(s.churn(), sb.beginning_accounts(s.ending()))


def lit_rate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = SubscriptionInputs(Tables(spark, tables_dir), as_of)
    return sb.lit_rate(s.ending(), s.lit(), s.gross())


def mrr_movement_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    s = SubscriptionInputs(Tables(spark, tables_dir), as_of)
    return sb.mrr_movement_monthly(s.ending(), s.gross(), s.lit(), s.churn(), s.as_of)


def enrollment_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    eligible = sb.eligible_plan_history(t.plan_history, t.orgs)
    return sb.enrollment_cohort_retention(sb.enrollments(eligible), sb.plan_exits(eligible))


def enrollment_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enr = sb.enrollments(sb.eligible_plan_history(t.plan_history, t.orgs))
    return sb.enrollment_attribution(enr, t.touches, t.channel_groups)
