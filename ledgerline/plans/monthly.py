"""Monthly reporting jobs: snapshots, comparisons and KPIs.

Single-month and backfill jobs share one plan (``snapshot_frame``), so a
month's rows are the same whether it is computed alone or inside a range.
Written outputs go to month-partitioned tables (``monthly_snapshot`` in
cents, ``monthly_processed`` in major units) whose months are replaced
individually; other months stay untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import (month_text, month_text_ordinal, ordinal_text, previous_month)
from ledgerline.operators import rates as R
from ledgerline.operators import snapshot as SN
from ledgerline.operators.normalize import localize_customers, localize_subscriptions
from ledgerline.operators.pricing import price_versions
from ledgerline.plans.history import landed_customers, landed_subscriptions
from ledgerline.sources import tables
from ledgerline.sources.sinks import read_months, replace_months, stored_months
from ledgerline.sources.warehouse import Warehouse

DEFAULT_FIRST_MONTH = "2020-01"
DEFAULT_LAST_MONTH = "2022-12"
DEFAULT_YEAR, DEFAULT_MONTH = 2021, 3

# Local midnight is at most 14 hours ahead of UTC; versions updated later than
# this bound after the range's end (in UTC) can never be known before it.
_ZONE_SLACK_SECONDS = 14 * 3600


def _utc_epoch_of_ordinal(ordinal: int) -> int:
    return int(dt.datetime(ordinal // 12, ordinal % 12 + 1, 1, tzinfo=dt.timezone.utc).timestamp())


def _known(feed: DataFrame, last_ord: int | None, landed_before: dt.datetime | None) -> DataFrame:
    """Landed rows that can matter up to the end of month ``last_ord``, of those landed before an instant if given."""
    if last_ord is not None:
        feed = feed.where(F.col("updated_at") < F.lit(_utc_epoch_of_ordinal(last_ord + 1) + _ZONE_SLACK_SECONDS))
    return feed if landed_before is None else feed.where(F.col("landed_at") < F.lit(landed_before))


def priced_until(spark: SparkSession, base_dir: str, last_ord: int | None = None,
                 landed_before: dt.datetime | None = None) -> DataFrame:
    """Priced versions, reading only versions that can matter up to the end of month ``last_ord``."""
    feed = _known(landed_subscriptions(spark, base_dir), last_ord, landed_before)
    zones = tables.site_zones(spark, base_dir)
    return price_versions(localize_subscriptions(feed, zones), tables.coupon_catalog(spark, base_dir))


def customers_until(spark: SparkSession, base_dir: str, last_ord: int | None = None,
                    landed_before: dt.datetime | None = None) -> DataFrame:
    feed = _known(landed_customers(spark, base_dir), last_ord, landed_before)
    return localize_customers(feed, tables.site_zones(spark, base_dir))


def rate_series_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rate_series(R.unpivot_rates(tables.rate_feed(spark, base_dir)))


def month_rates(spark: SparkSession, base_dir: str, first_ord: int, last_ord: int,
                manual: bool = False) -> DataFrame:
    if manual:
        return R.manual_month_rates(spark, tables.rate_overrides(spark, base_dir), first_ord, last_ord)
    return R.month_end_rates(spark, rate_series_frame(spark, base_dir), first_ord, last_ord)


def snapshot_frame(spark: SparkSession, base_dir: str, first_month: str, last_month: str,
                   manual_rates: bool = False, landed_before: dt.datetime | None = None) -> DataFrame:
    """Snapshot rows of every month of the range (not written), from rows landed before an instant if given."""
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    return SN.snapshot(priced_until(spark, base_dir, last_ord, landed_before),
                       customers_until(spark, base_dir, last_ord, landed_before),
                       month_rates(spark, base_dir, first_ord, last_ord, manual_rates), first_ord, last_ord)


def month_list(first_month: str, last_month: str) -> list[str]:
    return [ordinal_text(o) for o in range(month_text_ordinal(first_month), month_text_ordinal(last_month) + 1)]


def write_snapshots(spark: SparkSession, wh: Warehouse, first_month: str, last_month: str,
                    base_dir: str, manual_rates: bool = False, table: str = "monthly_snapshot") -> DataFrame:
    """Compute and store the snapshots of a month range; returns the stored rows of the range."""
    months = month_list(first_month, last_month)
    frame = snapshot_frame(spark, base_dir, first_month, last_month, manual_rates)
    replace_months(spark, frame, wh.table(table), wh.path(table), months)
    return read_months(spark, wh.table(table), months).select(*SN.SNAPSHOT_COLUMNS)


# ----------------------------------------------------------------- snapshot jobs

def monthly_snapshot(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of one month, stored as the ``month=yyyy-MM`` partition of ``monthly_snapshot``; listed by descending id."""
    wh = warehouse or Warehouse.fresh(spark, "monthly")
    m = month_text(year, month)
    return SN.order_snapshot(write_snapshots(spark, wh, m, m, base_dir))


def monthly_snapshot_manual_rates(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                                  month: int = DEFAULT_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of one month converted at the caller's fixed EUR rates (``rate_overrides``)."""
    wh = warehouse or Warehouse.fresh(spark, "monthly-manual")
    m = month_text(year, month)
    return write_snapshots(spark, wh, m, m, base_dir, manual_rates=True, table="monthly_snapshot_manual")


def snapshot_backfill(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshots of every month of a range in one pass, each month's partition replaced."""
    wh = warehouse or Warehouse.fresh(spark, "backfill")
    return write_snapshots(spark, wh, first_month, last_month, base_dir)


# ----------------------------------------------------------------- comparison jobs

def _write_comparisons(spark: SparkSession, wh: Warehouse, base_dir: str, first_month: str,
                       last_month: str) -> DataFrame:
    """Compare stored snapshots month by month; only months not stored yet are computed, and the range's are stored."""
    table, months = wh.table("monthly_snapshot"), month_list(first_month, last_month)
    needed = [ordinal_text(month_text_ordinal(first_month) - 1), *months]
    stored = stored_months(spark, table)
    missing = [m for m in needed if m not in stored]
    fresh = snapshot_frame(spark, base_dir, missing[0], missing[-1]) if missing else None
    if new := [m for m in missing if m in months]:
        replace_months(spark, fresh, table, wh.path("monthly_snapshot"), new)
    previous = read_months(spark, table, needed[:-1]).select(*SN.SNAPSHOT_COLUMNS)
    if needed[0] in missing:  # the month before the range is compared with, but not stored
        previous = previous.unionByName(fresh.where(F.col("month") == needed[0]))
    processed = SN.compare(read_months(spark, table, months), previous)
    replace_months(spark, processed, wh.table("monthly_processed"), wh.path("monthly_processed"), months)
    return read_months(spark, wh.table("monthly_processed"), months).select(*SN.COMPARISON_COLUMNS)


def monthly_comparison(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """One month's snapshot compared with the month before, in major units (``monthly_processed``)."""
    wh = warehouse or Warehouse.fresh(spark, "comparison")
    m = month_text(year, month)
    return _write_comparisons(spark, wh, base_dir, m, m)


def comparison_backfill(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                        last_month: str = DEFAULT_LAST_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Month-over-month comparisons for every month of a range."""
    wh = warehouse or Warehouse.fresh(spark, "comparison-backfill")
    return _write_comparisons(spark, wh, base_dir, first_month, last_month)


def comparison_frame(spark: SparkSession, base_dir: str, first_month: str, last_month: str) -> DataFrame:
    """Comparisons of a month range computed in one plan (not written)."""
    before = ordinal_text(month_text_ordinal(first_month) - 1)
    snaps = snapshot_frame(spark, base_dir, before, last_month)
    return SN.compare(snaps.where(F.col("month") >= first_month), snaps.where(F.col("month") < last_month))


# ----------------------------------------------------------------- KPI jobs

def monthly_kpis(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """The seven revenue KPIs of one month, read from its stored snapshot partition."""
    m = month_text(year, month)
    snap = write_snapshots(spark, warehouse or Warehouse.fresh(spark, "monthly"), m, m, base_dir)
    return SN.kpis(snap, spark.range(1).select(F.lit(m).alias("month")))


def kpi_series(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
               last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """KPIs of every month of a range, each from that month's own point-in-time snapshot."""
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    grid = R.month_grid(spark, first_ord, last_ord).select("month")
    return SN.kpis(snapshot_frame(spark, base_dir, first_month, last_month), grid)


def kpis_by_entity(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                   last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """KPIs per month and billing site; a site without rows in a month gets zeros."""
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    months = R.month_grid(spark, first_ord, last_ord).select("month_ord", "month")
    sites = tables.site_zones(spark, base_dir).select("entity").distinct()
    grid = (sites.withColumn("month_ord", F.explode(F.sequence(F.lit(first_ord), F.lit(last_ord))))
            .join(F.broadcast(months), "month_ord").select("month", "entity"))
    return SN.kpis(snapshot_frame(spark, base_dir, first_month, last_month), grid, by=["month", "entity"])


# ----------------------------------------------------------------- as-of views

def customer_asof_month_end(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                            month: int = DEFAULT_MONTH) -> DataFrame:
    """Each customer's newest version known at the month's end, deleted ones included."""
    o = month_text_ordinal(month_text(year, month))
    state = SN.customer_as_of(customers_until(spark, base_dir, o), o, o)
    return state.select("entity", "customer_id", "company", "customer_deleted", "updated_at")


def rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean daily quote per currency and date with its EUR-per-unit inverse (EUR excluded)."""
    return rate_series_frame(spark, base_dir).select("currency_code", "date", "quote", "eur_per_unit")


def month_end_rates(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                    last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """The EUR rate of every currency each month converts with (quote of the next month's 1st, inverted)."""
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    return month_rates(spark, base_dir, first_ord, last_ord).select("month", "currency_code", "rate_date", "rate")


def priced_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct subscription version priced in cents of its currency."""
    from ledgerline.operators.pricing import PRICED_HISTORY_COLUMNS

    return priced_until(spark, base_dir).select(*PRICED_HISTORY_COLUMNS)


def previous_month_of(year: int, month: int) -> str:
    return month_text(*previous_month(year, month))
