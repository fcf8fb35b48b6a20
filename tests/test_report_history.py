"""Reports of past dates against reports on rows cut off at those dates. The history is made up for the test."""

import datetime as dt
import random
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from touchline.plans.subscriptions import SubscriptionHistory, SubscriptionInputs
from touchline.sources.tables import SCHEMAS

FIRST = dt.datetime(2023, 12, 18, tzinfo=dt.timezone.utc)


def made_up_history(spark, orgs=25):
    """Enrollments around the turn of the year, some recorded a day late or twice a day, some left days or weeks later."""
    rng = random.Random(3)
    rows = []

    def add(org, at, **values):
        row = dict.fromkeys(SCHEMAS["plan_history"].fieldNames())
        row |= {"history_id": len(rows) + 1, "org_id": org, "payment_plan_id": org, "changed_at": at, "plan_id": 1,
                "tier": rng.choice(["basic", "pro", None]), "saas": Decimal(rng.randint(10, 99)), "featuresum": Decimal(rng.randint(0, 9)),
                "featurecount": 0, "enrollment": 0, "movetofree": 0, "lit": 0, "churn": 0, "entry_point": "web", "planchange": 0}
        rows.append(tuple((row | values).values()))
    for org in range(orgs):
        at = FIRST + dt.timedelta(hours=rng.randint(0, 24 * 30))
        for _ in range(rng.randint(1, 3)):
            late = dt.timedelta(days=rng.choice([0, 0, 1, 2]))
            add(org, at + late, enrollment=1, enrollment_at=at)
            if rng.random() < 0.3:  # a second enrollment on the day, recorded later still
                at = at.replace(hour=23, minute=rng.randint(0, 59))
                add(org, at + late + dt.timedelta(days=1), enrollment=1, enrollment_at=at)
            for _ in range(rng.choice([0, 1, 1, 2])):
                gone = at + dt.timedelta(days=rng.choice([0, 3, 9, 20]), hours=1)
                lit = rng.randint(0, 1)
                add(org, gone, movetofree=1, lit=lit, churn=1 - lit, entry_point="cancel", most_recent_enrollment_at=at)
            at += dt.timedelta(days=rng.randint(1, 15))
    return spark.createDataFrame(rows, SCHEMAS["plan_history"])


def test_past_reports_only_know_what_had_happened(spark, tmp_path):
    made_up_history(spark).write.parquet(str(tmp_path / "history"))
    rows, orgs = spark.read.parquet(str(tmp_path / "history")), spark.createDataFrame([], SCHEMAS["orgs"])

    def until(day):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        return SimpleNamespace(plan_history=rows.where(F.col("changed_at") < F.lit(end)), orgs=orgs)
    start, end = dt.date(2023, 12, 28), dt.date(2024, 1, 20)
    history = SubscriptionHistory(until(end), start, end)
    for day in (start, dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 11), end):
        single = SubscriptionInputs(until(day), day)
        for name in ("gross", "lit", "churn", "ending"):
            got, want = (getattr(x, name)().where(F.col("date") == F.lit(day)) for x in (history, single))
            assert_same_rows(spark_rows(got.select(want.columns)), spark_rows(want), f"{name} {day}")
        got, want = (x.beginning().where(F.col("date") == F.lit(day)).select("tier", "accounts") for x in (history, single))
        assert_same_rows(spark_rows(got), spark_rows(want), f"beginning {day}")
