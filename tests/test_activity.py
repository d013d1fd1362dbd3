"""Distinct customers of ranges of months, from summaries that are stored once a month."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import data_dir
from ledgerline.plans import activity
from ledgerline.plans.monthly import month_list, snapshot_frame
from ledgerline.sources.sinks import read_months
from ledgerline.sources.warehouse import Warehouse

FIRST, LAST = "2021-01", "2021-12"


def test_ranges_are_close_to_exact_and_only_changed_months_are_replaced(spark):
    wh, months = Warehouse.fresh(spark, "activity-test"), month_list(FIRST, LAST)
    snapshots = snapshot_frame(spark, data_dir("sf0.01"), FIRST, LAST).select("month", "entity", "customer_id", "status").checkpoint()
    assert activity.store_summaries(spark, activity.summarise(snapshots), months, wh) == months
    assert activity.store_summaries(spark, activity.summarise(snapshots), months, wh) == []
    ranges = [(FIRST, LAST), ("2021-02", "2021-04"), ("2021-02", "2021-04"), ("2021-07", "2021-07")]
    found = activity.active_in_ranges(read_months(spark, wh.table(activity.TABLE), months), ranges).collect()
    paying = snapshots.where("status in ('active', 'non_renewing')")
    assert {(r["first_month"], r["last_month"]) for r in found} == set(ranges) and len(found) == len({tuple(r)[:3] for r in found})
    for first, last, entity, estimate in found:
        exact = paying.where(F.col("month").between(first, last) & (F.col("entity") == entity)).select("customer_id").distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact
    gone = snapshots.where("month <> '2021-05'").unionByName(snapshots.where("month = '2021-06'").limit(0))
    assert activity.store_summaries(spark, activity.summarise(gone), months, wh) == ["2021-05"]
    assert read_months(spark, wh.table(activity.TABLE), ["2021-05"]).count() == 0


def test_default_ranges_are_whole_quarters_and_years():
    ranges = activity.quarters_and_years("2020-02", "2021-12")
    assert ("2021-01", "2021-12") in ranges and ("2020-04", "2020-06") in ranges
    assert len(ranges) == 8 and not any(first.startswith("2020-0") and first < "2020-04" for first, _ in ranges)
