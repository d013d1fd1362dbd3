"""Months that late rows change: what differs from the reported figures, and refreshed snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.functions.time import month_ordinal, month_text_ordinal, ordinal_text, ordinal_to_month, utc_date_of
from ledgerline.operators.snapshot import SNAPSHOT_COLUMNS, in_reporting_month, monthly_state
from ledgerline.plans.monthly import (DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, month_list, month_rates, priced_until,
                                      snapshot_frame)
from ledgerline.session import shared_dir
from ledgerline.sources import tables
from ledgerline.sources.sinks import read_months, replace_months, stored_months
from ledgerline.sources.warehouse import Warehouse

DEFAULT_REPORT_DAY = 2
DEFAULT_SINCE = "2022-10-01 00:00"
_STATE = ["entity", "id", "resource_version", "updated_epoch", "updated_at", "first_landed_at", "customer_id", "status",
          "currency_code", "current_term_start", "current_term_end", "deleted", "total_mrr"]


def first_report_with(landed_at: str, report_day: int) -> Column:
    """Ordinal of the first month whose report, drawn up on ``report_day`` of the next month, has seen the row."""
    day = utc_date_of(landed_at)
    return month_ordinal(day) - F.when(F.dayofmonth(day) < report_day, 1).otherwise(0)


def _counted_arr(state: DataFrame, rates: DataFrame, view: str) -> DataFrame:
    """Each snapshot row's status and ARR in EUR cents; 0 if it earns none or has no rate."""
    rows = in_reporting_month(state).where("not deleted").join(
        rates.select("month_ord", "currency_code", "rate"), ["month_ord", "currency_code"], "left")
    arr = F.when(F.col("status").isin(REVENUE_STATUSES), F.col("total_mrr") * 12 * F.col("rate"))
    return rows.select("month_ord", "entity", "id", F.col("customer_id").alias(f"{view}_customer"),
                       F.col("status").alias(f"{view}_status"), F.coalesce(arr, F.lit(0.0)).alias(f"{view}_arr_eur"))


def arr_restatements(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                     last_month: str = DEFAULT_LAST_MONTH, report_day: int = DEFAULT_REPORT_DAY) -> DataFrame:
    """Subscriptions whose ARR of a month changed through rows that landed after the month's report.

    The report of a month sees the rows landed before midnight UTC of ``report_day`` (1 to 28) of
    the next month.  A version that landed repeatedly counts from its first landing.
    """
    if not 1 <= report_day <= 28:
        raise ValueError("report_day must be a day that every month has")
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    rates = month_rates(spark, base_dir, first_ord, last_ord)
    shared_dir(spark)
    versions = priced_until(spark, base_dir, last_ord).select(*_STATE).checkpoint()
    seen = versions.where("first_landed_at is not null").withColumn(
        "seen_ord", first_report_with("first_landed_at", report_day))
    key = ["entity", "id"]
    current = _counted_arr(monthly_state(versions, key, first_ord, last_ord), rates, "current")
    reported = _counted_arr(monthly_state(seen, key, first_ord, last_ord, seen="seen_ord"), rates, "reported")
    both = current.join(reported, ["month_ord", *key], "full_outer")
    arr = {view: F.coalesce(f"{view}_arr_eur", F.lit(0.0)) for view in ("reported", "current")}
    return both.where(arr["reported"] != arr["current"]).select(
        ordinal_to_month("month_ord").alias("month"), *key,
        F.coalesce("current_customer", "reported_customer").alias("customer_id"), "reported_status", "current_status",
        *[value.alias(f"{view}_arr_eur") for view, value in arr.items()])


def _first_touched(spark: SparkSession, base_dir: str, since: dt.datetime) -> int | None:
    """Ordinal of the earliest month that rows landed from ``since`` on can change; none without such rows."""
    late = ~F.coalesce(F.col("landed_at") < F.lit(since), F.lit(False))
    feeds = [feed(spark, base_dir).where(late).select(F.col("updated_at").cast("long").alias("at"))
             for feed in (tables.subscription_feed, tables.customer_feed)]
    # A site's local month begins up to half a day after the UTC month.
    earliest = feeds[0].unionByName(feeds[1]).agg(F.min("at")).first()[0]
    if earliest is None:
        return None
    local = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=max(0, earliest - 12 * 3600))
    return local.year * 12 + local.month - 1


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month with differences: rows before and after, and how many were added, removed or changed."""
    values = [c for c in SNAPSHOT_COLUMNS if c not in ("month", "entity", "id")]
    old = before.select("month", "entity", "id", F.struct(*values).alias("old"))
    new = after.select("month", "entity", "id", F.struct(*values).alias("new"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    counts = {"rows_before": had, "rows_after": has, "added": has & ~had, "removed": had & ~has,
              "changed": had & has & ~F.col("old").eqNullSafe(F.col("new"))}
    return (old.join(new, ["month", "entity", "id"], "full_outer").groupBy("month")
            .agg(*[F.count_if(condition).alias(name) for name, condition in counts.items()])
            .where("added + removed + changed > 0"))


def refresh_snapshots(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH, since: str = DEFAULT_SINCE,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Brings stored snapshots up to date with the rows landed from ``since`` (UTC) on; returns what changed by month.

    Months not stored yet are first stored as they were before ``since``.  Only months that late
    rows can reach are computed again, and only those that differ are replaced, so a rerun
    without new rows writes nothing.
    """
    wh = warehouse or Warehouse.fresh(spark, "refresh")
    table, path = wh.table("monthly_snapshot"), wh.path("monthly_snapshot")
    instant = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc)
    months = month_list(first_month, last_month)
    missing = [m for m in months if m not in stored_months(spark, table)]
    if missing:
        start = snapshot_frame(spark, base_dir, missing[0], missing[-1], landed_before=instant)
        replace_months(spark, start, table, path, missing)
    touched = _first_touched(spark, base_dir, instant)
    again = [m for m in months if touched is not None and m >= ordinal_text(touched)]
    shared_dir(spark)
    fresh = snapshot_frame(spark, base_dir, again[0] if again else last_month, last_month).where(
        F.col("month").isin(again)).checkpoint()
    changes = snapshot_changes(read_months(spark, table, again), fresh).checkpoint()
    changed = [row[0] for row in changes.select("month").collect()]
    if changed:
        replace_months(spark, fresh, table, path, changed)
    return changes
