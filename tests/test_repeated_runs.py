"""Jobs run again on one warehouse: nothing is lost, nothing is stored twice."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import snapshot as SN
from ledgerline.plans import latest, monthly, reports
from ledgerline.sources import tables
from ledgerline.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _months(spark, wh, name):
    return {r[0]: r[1] for r in spark.table(wh.table(name)).groupBy("month").count().collect()}


def test_month_ranges_leave_other_months_alone(spark, base):
    wh = Warehouse.fresh(spark, "ranges")
    monthly.snapshot_backfill(spark, base, "2021-01", "2021-02", warehouse=wh)
    first = _months(spark, wh, "monthly_snapshot")
    monthly.snapshot_backfill(spark, base, "2021-03", "2021-04", warehouse=wh)
    both = _months(spark, wh, "monthly_snapshot")
    assert set(both) == {"2021-01", "2021-02", "2021-03", "2021-04"} and first.items() <= both.items()
    monthly.monthly_comparison(spark, base, 2021, 6, warehouse=wh)
    monthly.monthly_comparison(spark, base, 2021, 2, warehouse=wh)
    after = _months(spark, wh, "monthly_snapshot")
    assert both.items() <= after.items() and set(after) - set(both) == {"2021-06"}
    assert set(_months(spark, wh, "monthly_processed")) == {"2021-02", "2021-06"}


def test_comparisons_store_versions_not_their_months(spark, base, monkeypatch):
    stored = {}

    def counted(rows, label):
        out = session.stored(rows, label)
        stored[label] = out.count()
        return out

    monkeypatch.setattr(SN, "stored", counted)
    monthly.comparison_backfill(spark, base, "2020-01", "2022-12")
    assert 0 < stored["spans"] <= monthly.priced_history(spark, base).count()


def test_raw_tables_without_rows_are_readable(spark, base, tmp_path):
    for name in tables.INPUT_TABLES:
        rows = tables.read_table(spark, base, name)
        if name == "subscription_feed":
            rows = rows.withColumns({c: F.lit(None).cast(rows.schema[c].dataType)
                                     for c in ("event_based_addons", "charged_event_based_addons", "contract_term")})
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r[0]: r[1] for r in latest.latest_tables(spark, str(tmp_path)).collect()}
    assert found["latest_subscriptions"] > 0 and 0 in found.values()


def test_rate_gap_is_neither_churn_nor_new_business(spark):
    snaps = spark.createDataFrame(
        [(m, "eu", "s", "active", "ARS", 1200.0, rate, 1200.0 * rate if rate else None)
         for m, rate in (("2021-01", 2.0), ("2021-02", None), ("2021-03", 2.0))],
        "month string, entity string, id string, status string, currency_code string, total_arr double, rate double, ARR_EUR double")
    grid = spark.createDataFrame([(r["o"], r["month"], "eu") for r in snaps.select(SN.month_of_text("month").alias("o"), "month").collect()],
                                 "month_ord int, month string, entity string")
    rates = spark.createDataFrame([], "month_ord int, currency_code string, rate double")
    moves = {r["month"]: r for r in reports.arr_movements(snaps, rates, grid).collect()}
    for month, gap in (("2021-02", -2400.0), ("2021-03", 2400.0)):
        row = moves[month]
        assert row["unpriced_arr"] == gap
        assert row["churned_arr"] == row["new_arr"] == row["new_subscriptions"] == row["churned_subscriptions"] == 0
