"""Declared schemas of the raw exports and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose
columns drift from the declared types fails at the scan instead of deep
inside a report, and Spark never has to infer a schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_STAFF_CHANGE = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])
_PROJECT = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
])
_LINE_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.TimestampType(), T.BooleanType())

SCHEMAS: dict[str, T.StructType] = {
    "channel_groups": _schema(("channel", S), ("super_group", S)),
    "leads": _schema(("lead_id", S), ("created_at", TS), ("org_id", L), ("email", S), ("company", S),
                     ("vertical", S), ("pod", S), ("predicted_ltv", MONEY)),
    "accounts": _schema(("account_id", S), ("created_at", TS), ("org_id", L), ("name", S),
                        ("vertical", S), ("pod", S), ("is_deleted", B), ("predicted_ltv", MONEY)),
    "orgs": _schema(("org_id", L), ("name", S), ("created_at", TS), ("email", S), ("contact_email", S),
                    ("vertical", S), ("tier", S), ("type", S), ("tags", T.ArrayType(S)),
                    ("payment_plan_id", L), ("billing_suspended", B),
                    ("staff_changes", T.ArrayType(_STAFF_CHANGE)), ("projects", T.ArrayType(_PROJECT))),
    "touches": _schema(("touch_id", L), ("created_at", TS), ("loaded_at", TS), ("lead_id", S),
                       ("account_id", S), ("channel", S), ("subchannel", S), ("campaign", S),
                       ("is_deleted", S)),
    "demos": _schema(("demo_id", L), ("lead_id", S), ("account_id", S), ("created_at", TS),
                     ("attended_at", TS), ("record_type", S), ("is_deleted", S)),
    "opportunities": _schema(("opportunity_id", L), ("account_id", S), ("org_id", L), ("created_at", TS),
                             ("close_date", D), ("amount", MONEY), ("pod", S), ("vertical", S),
                             ("is_closed", B), ("loss_type", S), ("record_type", S), ("is_deleted", B),
                             ("line_items", T.ArrayType(_LINE_ITEM))),
    "plan_history": _schema(("history_id", L), ("org_id", L), ("account_id", S), ("payment_plan_id", L),
                            ("changed_at", TS), ("plan_id", L), ("previous_plan_id", L), ("plan_name", S),
                            ("tier", S), ("saas", MONEY), ("featuresum", MONEY), ("featurecount", I),
                            ("additional_features", S), ("enrollment", I), ("enrollment_at", TS),
                            ("most_recent_enrollment_at", TS), ("most_recent_mtf_at", TS),
                            ("movetofree", I), ("lit", I), ("churn", I), ("entry_point", S),
                            ("planchange", I)),
    "payments": _schema(("payment_date", D), ("org_id", L), ("cc_amount", MONEY),
                        ("instapay_amount", MONEY), ("ach_amount", MONEY)),
    "ad_spend": _schema(("date", D), ("channel", S), ("campaign", S), ("spend", MONEY), ("clicks", L),
                        ("impressions", L)),
    "movie_responses": _schema(("seq", L), ("lookup_key", S), ("fetched_at", TS), ("body", S)),
    "wanted_titles": _schema(("line_id", L), ("title", S)),
    "task_log": _schema(("seq", L), ("list_id", L), ("op", S), ("item_id", L), ("text", S),
                        ("logged_at", TS)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema (column pruning and filter
    pushdown then reach the parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


# When a row of an export came about.
DATED = {"touches": "created_at", "plan_history": "changed_at", "payments": "payment_date", "ad_spend": "date"}


class Tables:
    """Lazy accessor for the exports in one folder: ``Tables(spark, d).touches``.

    With ``until`` (a date), the exports named in ``DATED`` appear as they were
    at the end of that day in UTC: later rows are left out, in the scan."""

    def __init__(self, spark: SparkSession, tables_dir: str, until: dt.date | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.until = until

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = read_table(self.spark, self.tables_dir, name)
        if self.until is None or name not in DATED:
            return rows
        end: dt.date = self.until + dt.timedelta(days=1)
        if isinstance(SCHEMAS[name][DATED[name]].dataType, T.TimestampType):
            end = dt.datetime.combine(end, dt.time(), dt.timezone.utc)
        return rows.where(F.col(DATED[name]) < F.lit(end))


def constraint_violations(df: DataFrame, table: str, key: list[str] | None, required: list[str],
                          copies: bool = True) -> DataFrame:
    """Rows breaking a table's declared constraints, one row per broken rule:
    (table, rule, column, rows). Rules: a required column holding NULLs, and
    a key value shared by several rows, where exact ``copies`` of a row may be
    allowed. Counting is a single grouped pass
    per rule, so it runs on the whole table."""
    spark = df.sparkSession
    schema = "table string, rule string, column string, rows bigint"
    parts = []
    if required:
        nulls = df.select([F.sum(F.col(c).isNull().cast("long")).alias(c) for c in required])
        stacked = nulls.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(0)).alias("rows")) for c in required])))
        parts.append(stacked.select(F.lit(table).alias("table"), F.lit("not_null").alias("rule"), "column", "rows"))
    if key:
        variants = ((df.distinct() if copies else df).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1))
        dup = variants.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))
        parts.append(dup.select(F.lit(table).alias("table"), F.lit("unique_key").alias("rule"),
                                F.lit(",".join(key)).alias("column"), "rows"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


# Exports that may repeat a row: only differing rows with one key break their promise.
REPEATING = ("touches", "plan_history", "task_log")
# Keys and required columns that the exports promise.
TABLE_CONSTRAINTS: dict[str, tuple[list[str] | None, list[str]]] = {
    "channel_groups": (["channel"], ["channel"]),
    "leads": (["lead_id"], ["company", "created_at", "lead_id"]),
    "accounts": (["account_id"], ["account_id", "created_at", "is_deleted", "name"]),
    "orgs": (["org_id"], ["created_at", "name", "org_id", "payment_plan_id", "projects", "staff_changes", "tags"]),
    "touches": (["touch_id"], ["created_at", "loaded_at", "touch_id"]),
    "demos": (["demo_id"], ["created_at", "demo_id", "record_type"]),
    "opportunities": (["opportunity_id"], ["account_id", "created_at", "is_closed", "is_deleted", "line_items",
                                           "opportunity_id", "record_type"]),
    "plan_history": (["history_id"], ["changed_at", "churn", "enrollment", "featurecount", "featuresum",
                                      "history_id", "lit", "movetofree", "org_id", "payment_plan_id", "plan_id",
                                      "planchange", "saas"]),
    "payments": (None, ["org_id", "payment_date"]),
    "ad_spend": (None, ["campaign", "channel", "clicks", "date", "impressions", "spend"]),
    "movie_responses": (["seq"], ["fetched_at", "lookup_key", "seq"]),
    "task_log": (["seq"], ["list_id", "logged_at", "op", "seq"]),
    "wanted_titles": (["line_id"], ["line_id", "title"]),
    "pages": (["page_id"], ["page_id"]),
    "documents": (["doc_id"], ["doc_id"]),
}


def export_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations over every export in a folder (empty when clean)."""
    out = None
    for name, (key, required) in TABLE_CONSTRAINTS.items():
        v = constraint_violations(read_table(spark, tables_dir, name), name, key, required, name in REPEATING)
        out = v if out is None else out.unionByName(v)
    return out
