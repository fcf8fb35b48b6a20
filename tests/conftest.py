import os
import sys
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
build_session = __import__("touchline.session", fromlist=["build_session"]).build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["channel_groups", "leads", "accounts", "orgs", "touches", "demos", "opportunities",
          "plan_history", "payments", "ad_spend", "movie_responses", "wanted_titles", "task_log", "pages", "documents"]


def data_dir(name: str) -> str:
    return f"{DATA_ROOT.rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    s = build_session("local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": str(ckpt), "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(ckpt))
    yield s


_duck = {}


def duck_for(name: str):
    if name not in _duck:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(name)}/{t}.parquet')")
        _duck[name] = con
    return _duck[name]
