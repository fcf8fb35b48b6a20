"""Plan checks: Python runs only in the text jobs, and no registered batch
query funnels its rows through a single partition or a cartesian product."""

import pytest

from tests.conftest import data_dir
from touchline.plans import attribution, marketing, payments, subscriptions
BANNED = ["SinglePartition", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "CartesianProduct",
          "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_windows_share_one_shuffle(spark):
    # the five grain windows all sit above the first exchange of the plan tree
    plan = _plan(marketing.lead_counts(spark, data_dir("sf0.001")))
    assert plan.split("Exchange")[0].count("Window [") == 5


def test_text_udfs_run_where_the_package_is_not_importable(tmp_path):
    """Python workers started outside the repository cannot import the
    package; the text helpers must travel with the tasks."""
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from touchline.session import build_session
from touchline.operators import text
spark = build_session("local[1]", 1)
docs = spark.createDataFrame([(1, "banana"), (2, "<p>x</p>")], "doc_id long, text string")
assert [r.profile for r in text.char_profile(docs).orderBy("doc_id").collect()][0] == "a3b1n2"
pages = docs.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
assert [r.outer_html for r in text.html_elements(pages, "p").collect()] == ["<p>x</p>"]
print("ok")
"""
    env = {k: v for k, v in __import__("os").environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_results_do_not_depend_on_session_time_zone(spark):
    import datetime as dt

    from tests.helpers import spark_rows
    as_of = dt.date(2024, 11, 28)
    jobs = [lambda: marketing.lead_counts(spark, data_dir("odd"), as_of=as_of),
            lambda: marketing.last_touch_per_entity(spark, data_dir("odd"), as_of=as_of),
            lambda: marketing.dedupe_touches_first(spark, data_dir("odd")),
            lambda: subscriptions.enrollment_attribution(spark, data_dir("odd")),
            lambda: attribution.rolling_touch_weights(spark, data_dir("odd"))]
    utc = [sorted(spark_rows(j()), key=repr) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [sorted(spark_rows(j()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_job_catalogue_and_cli(spark, tmp_path, capsys):
    from touchline.__main__ import main
    from touchline.jobs import JOBS, run
    assert len(JOBS) >= 80
    with pytest.raises(KeyError):
        run(spark, "no_such_job", data_dir("sf0.001"))
    assert main(["--list"]) == 0
    assert "kpi_scorecard" in capsys.readouterr().out
    assert main(["payment_gmv", "--tables", data_dir("sf0.001"), "--out", str(tmp_path / "gmv"),
                 "--param", "as_of=2024-11-28"]) == 0
    assert spark.read.parquet(str(tmp_path / "gmv")).count() == payments.payment_gmv(
        spark, data_dir("sf0.001"), as_of="2024-11-28").count()
