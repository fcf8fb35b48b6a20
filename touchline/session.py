"""Spark session and storage helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning of
# joins, partition coalescing and skew splitting) and a UTC session clock.
_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "touchline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    ``master=None`` leaves the master to the launcher (spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the context's checkpoint folder, set from ``spark.checkpoint.dir``
    when the context does not have one yet. Only a local-mode session
    without that setting gets a fresh scratch folder of its own, since a
    machine-local folder is not visible to the executors of a cluster. The
    folder is set at most once per context (each ``setCheckpointDir`` call
    adds a new sub-folder).
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
            root = tempfile.mkdtemp(prefix="touchline-")
        sc.setCheckpointDir(root)
        jdir = sc._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


_SCOPES: list[list[str]] = []


@contextmanager
def scratch_scope(spark: SparkSession):
    """Delete the intermediate tables ``materialize`` writes inside the block
    once the block ends. Use it only around work whose results are written
    elsewhere before the block ends."""
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.remove(made)
        for path in made:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)


def materialize(df: DataFrame, name: str = "stage", keep: bool = False, **options: str) -> DataFrame:
    """Write ``df`` as a parquet table under the session's checkpoint folder
    and continue from the written copy. ``options`` go to the parquet writer.
    With ``keep``, the table outlives the innermost ``scratch_scope``.

    Used for intermediate results that several reports share: they are
    computed once (a single job, unlike an RDD checkpoint, which recomputes
    its input to write it), later plans start from the table (short
    lineage, small plans), and a lost executor does not send the work back
    to the raw exports.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").options(**options).parquet(path)
    around = _SCOPES[:-1] if keep else _SCOPES
    if around:
        around[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
