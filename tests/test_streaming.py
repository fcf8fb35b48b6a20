import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows, duck_rows, spark_rows
from touchline.streaming import jobs as st


def _split_source(spark, table, order_col, parts, dest: Path, repeat_first=False):
    """Write a table as ``parts`` files in ``order_col`` order; return their paths."""
    stage = dest.parent / f"{dest.name}-stage"
    (spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
     .repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
     .write.mode("overwrite").parquet(str(stage)))
    files = sorted(stage.glob("part-*.parquet"))
    if repeat_first:
        files = files + files[:1]
    return files


def _deliver(files, dest: Path, table: str, start: int):
    dest.mkdir(parents=True, exist_ok=True)
    for i, f in enumerate(files, start):
        shutil.copy(f, dest / f"{table}-{i:04d}.parquet")


def _run_in_two_steps(spark, tmp_path, table, order_col, job, repeat_first=False):
    src, out = tmp_path / "src", str(tmp_path / "out")
    files = _split_source(spark, table, order_col, 4, src, repeat_first)
    half = len(files) // 2
    _deliver(files[:half], src, table, 0)
    job(spark, str(src), out, file_glob=f"{table}-*.parquet", max_files_per_trigger=1)
    # the job stops; more files arrive; a restart resumes from the checkpoint
    _deliver(files[half:], src, table, half)
    return job(spark, str(src), out, file_glob=f"{table}-*.parquet", max_files_per_trigger=1), out


def test_latest_touch_stream_equals_batch(spark, tmp_path):
    got, _ = _run_in_two_steps(spark, tmp_path, "touches", "loaded_at", st.latest_touch_stream)
    want = duck_rows(duck_for("sf0.001"), """
        SELECT entity_id, touch_id, created_at, channel_key FROM (
          SELECT coalesce(account_id, lead_id) AS entity_id, touch_id, created_at,
                 coalesce(lower(channel), 'null') AS channel_key,
                 row_number() OVER (PARTITION BY coalesce(account_id, lead_id)
                                    ORDER BY created_at DESC, touch_id DESC) AS rn
          FROM touches WHERE is_deleted = 'False' AND (lead_id IS NOT NULL OR account_id IS NOT NULL))
        WHERE rn = 1""")
    assert_same_rows(spark_rows(got), want, "latest touch")


def test_touch_count_stream_equals_batch(spark, tmp_path):
    got, out = _run_in_two_steps(spark, tmp_path, "touches", "loaded_at", st.touch_count_stream)
    con = duck_for("sf0.001")
    want = duck_rows(con, """
        SELECT CAST(timezone('UTC', created_at) AS DATE), coalesce(lower(channel), 'null'), count(DISTINCT touch_id)
        FROM touches WHERE is_deleted = 'False' AND loaded_at - created_at <= INTERVAL 3 DAY GROUP BY 1, 2""")
    assert_same_rows(spark_rows(got), want, "touch counts")
    late = st.read_late_touches(spark, out).select("touch_id").distinct().count()
    want_late = con.execute("""SELECT count(DISTINCT touch_id) FROM touches
                               WHERE is_deleted = 'False' AND loaded_at - created_at > INTERVAL 3 DAY""").fetchone()[0]
    assert late == want_late


def test_touch_that_arrives_far_behind_is_counted_once(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/touches.parquet").where(
        "is_deleted = 'False' and loaded_at <= created_at + interval 3 days").dropDuplicates(["touch_id"])
    old, new = rows.orderBy("loaded_at").limit(1), rows.orderBy(F.desc("loaded_at")).limit(3)
    for k, part in enumerate([new, old, old.unionByName(new)]):  # newest first, then months behind, then all again
        part.coalesce(1).write.parquet(str(tmp_path / f"part-{k}"))
        _deliver((tmp_path / f"part-{k}").glob("part-*.parquet"), src, "touches", k)
        got = st.touch_count_stream(spark, str(src), out, file_glob="touches-*.parquet")
        assert got.agg(F.sum("touches")).first()[0] == (3 if k == 0 else 4)


def test_payment_totals_stream_equals_batch(spark, tmp_path):
    got, _ = _run_in_two_steps(spark, tmp_path, "payments", "payment_date", st.payment_totals_stream)
    want = duck_rows(duck_for("sf0.001"), """
        WITH m AS (SELECT payment_date, org_id, 'Credit Card' AS method, cc_amount AS amount FROM payments
                   UNION ALL SELECT payment_date, org_id, 'Instapay', instapay_amount FROM payments
                   UNION ALL SELECT payment_date, org_id, 'ACH', ach_amount FROM payments)
        SELECT payment_date, method, count(*), sum(amount), count(DISTINCT org_id) FROM m WHERE amount > 1
        GROUP BY 1, 2""")
    assert_same_rows(spark_rows(got), want, "payment totals")


def test_movie_compaction_keeps_the_table(spark, tmp_path):
    got, out = _run_in_two_steps(spark, tmp_path, "movie_responses", "fetched_at", st.movie_upsert_stream)
    before = spark_rows(got)
    st.compact_movies(spark, out)
    assert_same_rows(spark_rows(st.read_movies(spark, out)), before, "compacted")
