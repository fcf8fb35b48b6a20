"""Subscription lifecycle: eligible history, enrollments, exits and the
per-tier count / selling-price / recurring-revenue metrics built on them.

Plan history is keyed by organisation and its per-org sequences are short
(one row per plan change), so ``lag`` over an org-partitioned window is the
natural tool there. The metrics are computed from one row per tier and day;
only that reduction touches the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import rounded_ratio, GRAINS, utc_date
from touchline.operators.periods import ALL_GRAINS, dates_as_known, rollup_as_known, rollup_to_grid, to_long
from touchline.operators.touches import LEAD_DEFAULT, categorize, live_touches

ELIGIBLE_COLUMNS = ["history_id", "org_id", "account_id", "payment_plan_id", "changed_at", "plan_id", "tier",
                    "saas", "featuresum", "enrollment", "enrollment_at", "most_recent_enrollment_at",
                    "most_recent_mtf_at", "movetofree", "lit", "churn", "entry_point"]


def distinct_history(plan_history: DataFrame) -> DataFrame:
    """Collapse exact repeats: rows sharing a history_id are copies."""
    return plan_history.dropDuplicates(["history_id"])


def eligible_plan_history(plan_history: DataFrame, orgs: DataFrame,
                          internal_tag: str = "internal",
                          email_patterns: tuple[str, ...] = ("%test%", "%@example.net%"),
                          entry_point_pattern: str = "%test%") -> DataFrame:
    """History rows of real, paying customers.

    Drops orgs tagged ``internal_tag`` (case-sensitive), rows whose payment
    plan belongs to a suspended billing record, orgs whose email or contact
    email matches a test pattern (ignoring case), and rows whose entry point
    is NULL or a test entry point. Missing orgs and NULL flags pass. The
    exclusion lists are org-sized and applied as anti joins.
    """
    def email_hit(c: str):
        hit = F.lit(False)
        for pattern in email_patterns:
            hit = hit | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
        return hit

    bad_orgs = (orgs.where(F.coalesce(F.array_contains("tags", internal_tag), F.lit(False))
                           | email_hit("email") | email_hit("contact_email"))
                .select("org_id"))
    suspended = orgs.where(F.col("billing_suspended").eqNullSafe(True)).select("payment_plan_id")
    rows = distinct_history(plan_history).where(
        F.col("entry_point").isNotNull() & ~F.col("entry_point").ilike(entry_point_pattern))
    return (rows.join(bad_orgs, "org_id", "left_anti")
                .join(suspended, "payment_plan_id", "left_anti"))


def enrollments(eligible: DataFrame) -> DataFrame:
    """One enrollment per org and UTC day: the latest that day (ties to the
    larger history_id), with tier (NULL as 'legacy') and rounded selling price."""
    src = (eligible.where((F.col("enrollment") == 1) & F.col("enrollment_at").isNotNull())
           .withColumn("enrollment_date", utc_date("enrollment_at")))
    picked = (src.groupBy("org_id", "enrollment_date")
              .agg(F.max(F.struct("enrollment_at", "history_id", "account_id", "tier", "saas",
                                  "featuresum")).alias("_k")))
    return picked.select(
        "_k.history_id", "org_id", "_k.account_id", "_k.enrollment_at", "enrollment_date",
        F.coalesce("_k.tier", F.lit("legacy")).alias("tier"),
        F.round(F.col("_k.saas") + F.col("_k.featuresum")).cast("bigint").alias("asp"),
        F.lit(1).alias("enrollment"))


def plan_exits(eligible: DataFrame, cancel_pattern: str = "%cancel%") -> DataFrame:
    """Moves to free through the cancel flow, with the plan held just before."""
    w = Window.partitionBy("org_id").orderBy("changed_at", "history_id")
    prev_saas = F.coalesce(F.round(F.lag("saas").over(w)), F.lit(0))
    prev_feat = F.coalesce(F.round(F.lag("featuresum").over(w)), F.lit(0))
    lagged = eligible.withColumns({
        "previous_tier": F.coalesce(F.lag("tier").over(w), F.lit("null")),
        "previous_saas": prev_saas.cast("bigint"),
        "previous_asp": (prev_saas + prev_feat).cast("bigint"),
    })
    return (lagged.where((F.col("movetofree") == 1) & F.col("entry_point").ilike(cancel_pattern))
            .select("history_id", "org_id", "changed_at", "most_recent_enrollment_at",
                    F.col("most_recent_mtf_at").alias("mtf_at"),
                    F.coalesce("tier", F.lit("legacy")).alias("tier"),
                    "previous_tier", "previous_saas", "previous_asp", "movetofree", "lit", "churn"))


def history_start(plan_history: DataFrame):
    """First UTC date of the history (one aggregate, a single value)."""
    return plan_history.agg(F.min(utc_date("changed_at"))).first()[0]


def tier_grid(plan_history: DataFrame, as_of, excluded_tiers: tuple[str, ...] = ("sandbox",),
              start=None) -> DataFrame:
    """Every date from the first history date (or ``start``) to ``as_of`` x every tier."""
    start = history_start(plan_history) if start is None else start
    tiers = (plan_history.select(F.coalesce("tier", F.lit("legacy")).alias("tier"))
             .where(~F.col("tier").isin(*excluded_tiers)).distinct())
    return tiers.select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))).alias("date"), "tier")


def _matched_exits(enr: DataFrame, exits: DataFrame) -> DataFrame:
    ex = exits.select(F.col("org_id").alias("_x_org"), F.col("most_recent_enrollment_at").alias("_x_at"),
                      F.col("history_id").alias("exit_history_id"), "previous_saas", "previous_asp",
                      F.col("movetofree").alias("_x_mtf"), F.col("lit").alias("_x_lit"),
                      F.col("churn").alias("_x_churn"))
    return enr.join(ex, (F.col("org_id") == F.col("_x_org")) & (F.col("enrollment_at") == F.col("_x_at")),
                    "left").drop("_x_org", "_x_at")


def enrollment_cohorts(grid: DataFrame, enr: DataFrame, exits: DataFrame) -> DataFrame:
    """Grid cells joined to that day's enrollments and the exits that ended them."""
    linked = _matched_exits(enr.withColumnRenamed("enrollment_date", "date"), exits)
    out = grid.join(linked, ["date", "tier"], "left")
    has_exit = F.col("exit_history_id").isNotNull()
    return out.select(
        "date", "tier", "history_id", "org_id", "enrollment_at", "asp", "enrollment", "exit_history_id",
        "previous_saas", "previous_asp",
        F.when(has_exit, F.col("_x_mtf")).otherwise(0).cast("int").alias("movetofree"),
        F.when(has_exit, F.col("_x_lit")).otherwise(0).cast("int").alias("lit"),
        F.when(has_exit, F.col("_x_churn")).otherwise(0).cast("int").alias("churn"))


def _mean_price(total: str, count: str):
    return F.coalesce(rounded_ratio(total, count), F.lit(0)).cast("bigint")


def _grain_metrics(wide: DataFrame, count_m: str, total_m: str, n_m: str, out_count: str,
                   running_total: str | None = None, running_n: str | None = None) -> DataFrame:
    cols = {}
    for g in ALL_GRAINS:
        t, n = (running_total, running_n) if (g == "running" and running_total) else (total_m, n_m)
        asp = _mean_price(f"{t}_{g}", f"{n}_{g}")
        cnt = F.col(f"{count_m}_{g}").cast("bigint")
        cols[f"c_{g}"] = cnt
        cols[f"a_{g}"] = asp
        cols[f"m_{g}"] = cnt * asp
    wide = wide.withColumns(cols)
    return to_long(wide, ["date", "tier"], {out_count: "c", "asp": "a", "mrr": "m"})


def lit_metrics(grid: DataFrame, cohorts: DataFrame) -> DataFrame:
    """LIT count, mean selling price of the period's enrollments and their product."""
    daily = (cohorts.groupBy("date", "tier")
             .agg(F.sum("lit").alias("lit"), F.sum("asp").alias("asp_total"), F.count("asp").alias("asp_n")))
    wide = rollup_to_grid(grid, daily, ["tier"], ["lit", "asp_total", "asp_n"], running=True)
    return _grain_metrics(wide, "lit", "asp_total", "asp_n", "lit_count")


def churn_metrics(grid: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Churn count, mean previous selling price and lost recurring revenue;
    the running price averages the previous subscription price alone."""
    daily = (cohorts.groupBy("date", "tier")
             .agg(F.sum("churn").alias("churn"),
                  F.sum("previous_asp").alias("pasp_total"), F.count("previous_asp").alias("pasp_n"),
                  F.sum("previous_saas").alias("psaas_total"), F.count("previous_saas").alias("psaas_n")))
    wide = rollup_to_grid(grid, daily, ["tier"], ["churn", "pasp_total", "pasp_n", "psaas_total", "psaas_n"],
                          running=True)
    return _grain_metrics(wide, "churn", "pasp_total", "pasp_n", "churn_count", "psaas_total", "psaas_n")


def gross_enrollment_metrics(grid: DataFrame, enr: DataFrame, as_of) -> DataFrame:
    """Enrollments, mean selling price and new recurring revenue per tier."""
    daily = (enr.where(F.col("enrollment_date") <= F.lit(as_of).cast("date"))
             .groupBy(F.col("enrollment_date").alias("date"), "tier")
             .agg(F.count(F.lit(1)).alias("enrolled"), F.sum("asp").alias("asp_total")))
    wide = rollup_to_grid(grid, daily, ["tier"], ["enrolled", "asp_total"], running=True)
    wide = wide.withColumns({f"asp_n_{g}": F.col(f"enrolled_{g}") for g in ALL_GRAINS})
    return _grain_metrics(wide, "enrolled", "asp_total", "asp_n", "enrolled")


def enrollment_versions(eligible: DataFrame) -> DataFrame:
    """Enrollments as reports knew them over time: ``since`` which day, ``until`` which day (NULL: still).

    A day's enrollment is the latest of that day, so a row recorded later can
    replace an earlier one. On every report date d, the versions with since <= d
    and not until <= d are the ``enrollments`` of the history up to d."""
    day = Window.partitionBy("org_id", "enrollment_date")
    rows = (eligible.where((F.col("enrollment") == 1) & F.col("enrollment_at").isNotNull())
            .withColumns({"enrollment_date": utc_date("enrollment_at"), "recorded": utc_date("changed_at")})
            .withColumn("since", F.greatest("recorded", "enrollment_date"))
            .withColumn("_pick", F.struct("enrollment_at", "history_id")))
    best = F.max("_pick").over(day.orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    picked = rows.withColumn("_best", best).where(F.col("_pick") == F.col("_best"))
    return picked.select(
        "history_id", "org_id", "account_id", "enrollment_at", "enrollment_date",
        F.coalesce("tier", F.lit("legacy")).alias("tier"), F.round(F.col("saas") + F.col("featuresum")).cast("bigint").alias("asp"),
        F.lit(1).alias("enrollment"), "since", F.lead("since").over(day.orderBy("since")).alias("until"))


def _signed(facts: DataFrame, measures: list[str]) -> DataFrame:
    """Each fact with ``known`` = since and, where it ends, one that takes it back on ``until``."""
    ended = F.col("until").isNotNull()
    turns = F.filter(F.array(F.struct(F.col("since").alias("known"), F.lit(1).alias("sign")),
                             F.struct(F.col("until").alias("known"), F.lit(-1).alias("sign"))),
                     lambda t: t["known"].isNotNull())
    lasting = facts.where(~ended | (F.col("since") < F.col("until"))).withColumn("_turn", F.explode(turns))
    return lasting.withColumns({"known": F.col("_turn.known"), **{m: F.col(m) * F.col("_turn.sign") for m in measures}}).drop("_turn")


HISTORY_MEASURES = ["enrolled", "price", "lit", "cohort_price", "cohort_n", "churn", "pasp_total", "pasp_n",
                    "psaas_total", "psaas_n"]


def subscription_facts(versions: DataFrame, exits: DataFrame, start) -> DataFrame:
    """Additive facts behind the enrollment, LIT and churn metrics, each with the day it belongs to (that of
    the enrollment) and the day from which it is known (an exit: when it happened).

    As in the cohorts, exits and cohort prices count from ``start`` on, and an
    enrollment's price counts once for each of its exits."""
    own = versions.withColumns({"enrolled": F.lit(1), "price": F.col("asp")})
    in_cohort = F.col("enrollment_date") >= F.lit(start).cast("date")
    own = own.withColumns({"cohort_price": F.when(in_cohort, F.col("asp")), "cohort_n": F.when(in_cohort & F.col("asp").isNotNull(), 1)})
    ended = exits.select(F.col("org_id").alias("_x_org"), F.col("most_recent_enrollment_at").alias("_x_at"), "lit", "churn",
                         "previous_saas", "previous_asp", utc_date("changed_at").alias("left"), F.col("history_id").alias("_x_id"))
    order = Window.partitionBy("history_id").orderBy("left", "_x_id")
    gone = (versions.where(in_cohort).join(ended, (F.col("org_id") == F.col("_x_org")) & (F.col("enrollment_at") == F.col("_x_at")))
            .withColumn("again", F.row_number().over(order) > 1)
            .withColumns({"since": F.greatest("since", "left"), "cohort_price": F.when(F.col("again"), F.col("asp")),
                          "cohort_n": F.when(F.col("again") & F.col("asp").isNotNull(), 1),
                          "pasp_total": F.col("previous_asp"), "pasp_n": F.col("previous_asp").isNotNull().cast("int"),
                          "psaas_total": F.col("previous_saas"), "psaas_n": F.col("previous_saas").isNotNull().cast("int")}))
    facts = own.unionByName(gone.drop("left", "again", "previous_asp", "previous_saas", "_x_org", "_x_at", "_x_id"),
                            allowMissingColumns=True).withColumnRenamed("enrollment_date", "date")
    facts = facts.withColumns({m: F.coalesce(F.col(m).cast("bigint"), F.lit(0)) for m in HISTORY_MEASURES})
    return _signed(facts, HISTORY_MEASURES).select("date", "known", "tier", *HISTORY_MEASURES)


def tier_grid_as_known(plan_history: DataFrame, start, end, excluded_tiers: tuple[str, ...] = ("sandbox",)) -> DataFrame:
    """Every date from ``start`` to ``end`` x the tiers that the history had by then."""
    first = (plan_history.groupBy(F.coalesce("tier", F.lit("legacy")).alias("tier"))
             .agg(F.min(utc_date("changed_at")).alias("first")).where(~F.col("tier").isin(*excluded_tiers)))
    return dates_as_known(first, start, end, "tier")


def metrics_as_known(grid: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(gross, lit, churn): the metric tables, each date's rows as they were on that date."""
    wide = rollup_as_known(grid, facts, ["tier"], HISTORY_MEASURES)
    return (_grain_metrics(wide, "enrolled", "price", "enrolled", "enrolled"),
            _grain_metrics(wide, "lit", "cohort_price", "cohort_n", "lit_count"),
            _grain_metrics(wide, "churn", "pasp_total", "pasp_n", "churn_count", "psaas_total", "psaas_n"))


def beginning_as_known(gross: DataFrame, lit: DataFrame, churn: DataFrame, first_date) -> DataFrame:
    """Accounts at the start of each date's month, less all exits known by that date.

    That is the running total without the part that belongs to the month
    itself; NULL in the month of the history's ``first_date``."""
    def before(df: DataFrame, count: str, name: str) -> DataFrame:
        part = F.when(F.col("grain") == "running", F.col(count)).when(F.col("grain") == "month", -F.col(count))
        return df.groupBy("date", "tier").agg(F.sum(part).alias(name))
    parts = (before(gross, "enrolled", "_g").join(before(lit, "lit_count", "_l"), ["date", "tier"])
             .join(before(churn, "churn_count", "_c"), ["date", "tier"]))
    known = F.date_sub(F.trunc("date", "month"), 1) >= F.lit(first_date).cast("date")
    return parts.select("date", "tier", F.when(known, F.col("_g") - F.col("_l") - F.col("_c")).alias("accounts"))


def enrollments_by_category_as_known(attributed: DataFrame, versions: DataFrame, channel_groups: DataFrame,
                                     start, end) -> DataFrame:
    """``enrollments_by_category`` for every report date from ``start`` to ``end``, as it was on that date."""
    cats = channel_groups.where(F.col("super_group").isNotNull()).select(F.col("super_group").alias("category")).distinct()
    grid = dates_as_known(cats.withColumn("first", F.lit(start).cast("date")), start, end, "category")
    facts = (attributed.select("history_id", F.col("enrollment_date").alias("date"), "category")
             .join(versions.select("history_id", "since", "until"), "history_id").withColumn("enrolled", F.lit(1).cast("bigint")))
    out = rollup_as_known(grid, _signed(facts, ["enrolled"]), ["category"], ["enrolled"])
    return out.select("date", "category", *[F.col(f"enrolled_{g}").cast("bigint") for g in GRAINS + ("running",)])


def net_enrollment_metrics(gross: DataFrame, lit: DataFrame) -> DataFrame:
    """Gross minus LIT for count and revenue, with the implied selling price."""
    j = gross.alias("g").join(lit.alias("l"), ["date", "tier", "grain"])
    enrolled = F.col("g.enrolled") - F.col("l.lit_count")
    mrr = F.col("g.mrr") - F.col("l.mrr")
    return j.select("date", "tier", "grain", enrolled.alias("enrolled"),
                    F.when(enrolled > 0, rounded_ratio(mrr, enrolled))
                    .otherwise(0).cast("bigint").alias("asp"),
                    mrr.alias("mrr"))


def ending_accounts(gross: DataFrame, lit: DataFrame, churn: DataFrame) -> DataFrame:
    """Running gross minus running LIT and churn, for accounts and revenue."""
    run = F.col("grain") == "running"
    g = gross.where(run).select("date", "tier", F.col("enrolled").alias("g_n"), F.col("mrr").alias("g_m"))
    li = lit.where(run).select("date", "tier", F.col("lit_count").alias("l_n"), F.col("mrr").alias("l_m"))
    ch = churn.where(run).select("date", "tier", F.col("churn_count").alias("c_n"), F.col("mrr").alias("c_m"))
    j = g.join(li, ["date", "tier"]).join(ch, ["date", "tier"])
    accounts = F.col("g_n") - (F.col("l_n") + F.col("c_n"))
    mrr = F.col("g_m") - (F.col("l_m") + F.col("c_m"))
    return j.select("date", "tier", accounts.alias("accounts"),
                    F.when(accounts > 0, rounded_ratio(mrr, accounts))
                    .otherwise(0).cast("bigint").alias("asp"),
                    mrr.alias("mrr"))


def beginning_accounts(ending: DataFrame) -> DataFrame:
    """Ending accounts and revenue of the previous month's last day."""
    prev = ending.select(F.col("date").alias("_prev_day"), "tier", F.col("accounts").alias("_a"),
                         F.col("mrr").alias("_m"))
    e = ending.select("date", "tier").withColumn("_prev_day", F.date_sub(F.trunc("date", "month"), 1))
    j = e.join(prev, ["_prev_day", "tier"], "left")
    return j.select("date", "tier", F.col("_a").cast("bigint").alias("accounts"),
                    F.col("_m").cast("bigint").alias("mrr"))


def churn_rate(churn: DataFrame, beginning: DataFrame) -> DataFrame:
    """Monthly churn exits per hundred accounts at the month's start."""
    c = churn.where(F.col("grain") == "month").select("date", "tier", "churn_count")
    j = beginning.join(c, ["date", "tier"], "left")
    b = F.col("accounts")
    pct = F.when(b.isNull(), F.lit(None)).when(b == 0, F.lit(0)).otherwise(
        rounded_ratio(F.col("churn_count") * 100, b))
    return j.select("date", "tier", pct.cast("bigint").alias("churn_pct"))


def lit_rate(ending: DataFrame, lit: DataFrame, gross: DataFrame) -> DataFrame:
    """Monthly LIT exits per hundred gross enrollments of the month."""
    m = F.col("grain") == "month"
    j = (ending.select("date", "tier")
         .join(lit.where(m).select("date", "tier", "lit_count"), ["date", "tier"], "left")
         .join(gross.where(m).select("date", "tier", "enrolled"), ["date", "tier"], "left"))
    n = F.col("enrolled")
    pct = F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(0)).otherwise(
        rounded_ratio(F.col("lit_count") * 100, n))
    return j.select("date", "tier", pct.cast("bigint").alias("lit_pct"))


def mrr_movement_monthly(ending: DataFrame, gross: DataFrame, lit: DataFrame, churn: DataFrame,
                         as_of) -> DataFrame:
    """Monthly revenue bridge per tier: beginning + new - LIT - churn = ending."""
    cut = F.lit(as_of).cast("date")
    months = (ending.select(F.trunc("date", "month").alias("month"), "tier").distinct()
              .withColumn("d", F.least(F.last_day("month"), cut))
              .withColumn("_prev_day", F.date_sub("month", 1)))
    m = F.col("grain") == "month"
    g = gross.where(m).select(F.col("date").alias("d"), "tier", F.col("enrolled").alias("new_accounts"),
                              F.col("mrr").alias("new_mrr"))
    li = lit.where(m).select(F.col("date").alias("d"), "tier", F.col("lit_count").alias("lit_accounts"),
                             F.col("mrr").alias("lit_mrr"))
    ch = churn.where(m).select(F.col("date").alias("d"), "tier", F.col("churn_count").alias("churn_accounts"),
                               F.col("mrr").alias("churn_mrr"))
    en = ending.select(F.col("date").alias("d"), "tier", F.col("accounts").alias("ending_accounts"),
                       F.col("mrr").alias("ending_mrr"))
    be = ending.select(F.col("date").alias("_prev_day"), "tier", F.col("accounts").alias("_ba"),
                       F.col("mrr").alias("_bm"))
    j = (months.join(g, ["d", "tier"], "left").join(li, ["d", "tier"], "left")
         .join(ch, ["d", "tier"], "left").join(en, ["d", "tier"], "left")
         .join(be, ["_prev_day", "tier"], "left"))
    return j.select("month", "tier",
                    F.coalesce("_ba", F.lit(0)).cast("bigint").alias("beginning_accounts"),
                    F.coalesce("_bm", F.lit(0)).cast("bigint").alias("beginning_mrr"),
                    "new_accounts", "new_mrr", "lit_accounts", "lit_mrr", "churn_accounts", "churn_mrr",
                    "ending_accounts", "ending_mrr")


def enrollment_cohort_retention(enr: DataFrame, exits: DataFrame) -> DataFrame:
    """Per enrollment month and tier: enrolled, LIT and churn exits, retained."""
    per_enrollment = (exits.groupBy(F.col("org_id").alias("_x_org"),
                                    F.col("most_recent_enrollment_at").alias("_x_at"))
                      .agg(F.max(F.when(F.col("lit") == 1, 1).otherwise(0)).alias("_lit"),
                           F.max(F.when(F.col("churn") == 1, 1).otherwise(0)).alias("_churn")))
    j = enr.join(per_enrollment, (F.col("org_id") == F.col("_x_org"))
                 & (F.col("enrollment_at") == F.col("_x_at")), "left")
    out = (j.groupBy(F.trunc("enrollment_date", "month").alias("cohort_month"), "tier")
           .agg(F.count(F.lit(1)).alias("enrolled"),
                F.sum(F.coalesce("_lit", F.lit(0))).alias("lit_exits"),
                F.sum(F.coalesce("_churn", F.lit(0))).alias("churn_exits"),
                F.sum(F.when(F.col("_x_org").isNull(), 1).otherwise(0)).alias("retained")))
    return out.select("cohort_month", "tier", "enrolled", F.col("lit_exits").cast("bigint"),
                      F.col("churn_exits").cast("bigint"), F.col("retained").cast("bigint"),
                      (F.col("retained") / F.col("enrolled")).alias("retained_share"))


def enrollment_attribution(enr: DataFrame, touches: DataFrame, channel_groups: DataFrame) -> DataFrame:
    """Credit each enrollment to its account's latest live touch on or before
    the enrollment date (a touch later on the enrollment day still counts).

    As-of join without an inequality join: touches are first reduced to the
    latest one per account and day (calendar-bounded per account, so a hot
    account cannot overload a task), then merged with the enrollments in one
    account-partitioned window that carries the latest touch forward.
    """
    daily = (live_touches(touches).where(F.col("account_id").isNotNull())
             .groupBy("account_id", utc_date("created_at").alias("d"))
             .agg(F.max(F.struct("created_at", "touch_id", "channel")).alias("_pick")))
    touch_rows = daily.select("account_id", "d", F.lit(0).alias("_kind"), "_pick",
                              F.lit(None).cast("bigint").alias("_hid"))
    enr_rows = (enr.where(F.col("account_id").isNotNull())
                .select("account_id", F.col("enrollment_date").alias("d"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(daily.schema["_pick"].dataType).alias("_pick"),
                        F.col("history_id").alias("_hid")))
    w = (Window.partitionBy("account_id").orderBy("d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (touch_rows.unionByName(enr_rows)
               .withColumn("_latest", F.last("_pick", ignorenulls=True).over(w))
               .where(F.col("_kind") == 1)
               .select(F.col("_hid").alias("history_id"), F.col("_latest.channel").alias("_ch"),
                       F.col("_latest.touch_id").alias("_tid")))
    j = enr.join(carried, "history_id", "left")
    j = j.withColumn("channel", F.when(F.col("_tid").isNotNull(),
                                       F.coalesce(F.lower("_ch"), F.lit("null"))))
    j = categorize(j, channel_groups, "channel", LEAD_DEFAULT)
    return j.select("history_id", "org_id", "enrollment_date", "tier", "channel", "category", "enrollment")


def enrollments_by_category(attributed: DataFrame, touches: DataFrame, channel_groups: DataFrame,
                            as_of, start=None) -> DataFrame:
    """Attributed enrollments per mapped category at five grains plus running;
    dates run from the first touch date (or ``start``) to ``as_of``."""
    if start is None:
        start = touches.agg(F.min(utc_date("created_at"))).first()[0]
    cats = channel_groups.where(F.col("super_group").isNotNull()).select(
        F.col("super_group").alias("category")).distinct()
    grid = cats.select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))).alias("date"),
                       "category")
    daily = (attributed.where(F.col("enrollment_date") <= F.lit(as_of).cast("date"))
             .groupBy(F.col("enrollment_date").alias("date"), "category")
             .agg(F.count(F.lit(1)).alias("enrolled")))
    out = rollup_to_grid(grid, daily, ["category"], ["enrolled"], running=True)
    return out.select("date", "category",
                      *[F.col(f"enrolled_{g}").cast("bigint") for g in GRAINS + ("running",)])
