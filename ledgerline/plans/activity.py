"""Distinct paying customers of any range of months, from stored summaries that can be merged.

A month and site has one summary: a sketch of its paying customers, which merges with those of other
months without counting anyone twice.  Ranges never read the snapshots again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.plans.monthly import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, month_list, snapshot_frame
from ledgerline.sources.sinks import read_months, replace_months, stored_months
from ledgerline.sources.warehouse import Warehouse

TABLE = "active_customers"
#: Logarithm of a sketch's size; 14 keeps the usual error below 1 %.
PRECISION = 14


def summarise(snapshots: DataFrame) -> DataFrame:
    """One row per month and site: the sketch of its paying customers, their exact number and a checksum of them."""
    paying = snapshots.where(F.col("status").isin(REVENUE_STATUSES)).select("month", "entity", "customer_id").distinct()
    return paying.groupBy("entity", "month").agg(
        F.hll_sketch_agg("customer_id", PRECISION).alias("sketch"), F.count("*").alias("customers"),
        F.bit_xor(F.xxhash64("customer_id")).alias("checksum"))


def store_summaries(spark: SparkSession, summaries: DataFrame, months: list[str], warehouse: Warehouse) -> list[str]:
    """Replaces the summaries of those months whose customers have changed; returns these months."""
    def marks(rows: DataFrame) -> dict[str, set]:
        found: dict[str, set] = {month: set() for month in months}
        for month, *mark in rows.select("month", "entity", "customers", "checksum").collect():  # one row per month and site
            found[month].add(tuple(mark))
        return found

    table, fresh = warehouse.table(TABLE), summaries.checkpoint()
    known, now = stored_months(spark, table), marks(fresh)
    before = marks(read_months(spark, table, months)) if known else {}
    changed = [m for m in months if now[m] != before.get(m, set())]
    if changed or not known:
        replace_months(spark, fresh, table, warehouse.path(TABLE), changed)
    return changed


def active_in_ranges(summaries: DataFrame, ranges: Iterable[tuple[str, str]]) -> DataFrame:
    """Estimated distinct customers of every site in each range of months, both ends included."""
    asked = summaries.sparkSession.createDataFrame(sorted(set(ranges)), "first_month string, last_month string")
    return (summaries.join(F.broadcast(asked), F.col("month").between(F.col("first_month"), F.col("last_month")))
            .groupBy("first_month", "last_month", "entity")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers_estimate")))


def quarters_and_years(first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH) -> list[tuple[str, str]]:
    """The calendar quarters and years that lie in a range of months."""
    months = month_list(first_month, last_month)
    starts = [(m, size) for m in months for size in (3, 12) if (int(m[5:]) - 1) % size == 0]
    return [(m, months[at]) for m, size in starts if (at := months.index(m) + size - 1) < len(months)]


def active_customers_any_range(spark: SparkSession, base_dir: str, ranges: list[tuple[str, str]] | None = None,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Distinct paying customers per range and site; a customer that pays in several months counts once.

    Brings the stored summaries of the months up to date first.  Without ``ranges``, all calendar
    quarters and years are answered.
    """
    ranges = ranges or quarters_and_years()
    wh = warehouse or Warehouse.fresh(spark, "activity")
    first, last = min(r[0] for r in ranges), max(r[1] for r in ranges)
    months = month_list(first, last)
    store_summaries(spark, summarise(snapshot_frame(spark, base_dir, first, last)), months, wh)
    return active_in_ranges(read_months(spark, wh.table(TABLE), months), ranges)
