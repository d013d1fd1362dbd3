"""Identities between reports, and error bounds of the approximate ones, over the shared tables."""

from __future__ import annotations

import math

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from ledgerline.plans import latest, monthly, reports

SCALE = "sf0.01"
FIRST, LAST = "2021-01", "2021-12"


@pytest.fixture(scope="module")
def base():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def kpis(spark, base):
    return {r["month"]: r.asDict() for r in monthly.kpi_series(spark, base, FIRST, LAST).collect()}


def test_entity_kpis_add_up(spark, base, kpis):
    by_entity = monthly.kpis_by_entity(spark, base, FIRST, LAST).groupBy("month").sum().collect()
    for r in by_entity:
        for k in ["arr_excl_discount", "churned", "new_clients", "cross_sell"]:
            assert r[f"sum({k})"] == pytest.approx(kpis[r["month"]][k], rel=1e-9, abs=1e-6)


def test_customer_lists_add_up_to_kpis(spark, base, kpis):
    churned = {r[0]: r[1] for r in reports.churned_customers_month(spark, base, FIRST, LAST)
               .groupBy("month").agg(F.sum("cancelled_arr_eur")).collect()}
    new = {r[0]: r[1] for r in reports.new_customers_month(spark, base, FIRST, LAST)
           .groupBy("month").agg(F.sum("new_arr_eur")).collect()}
    cross = {r[0]: r[1] for r in reports.cross_sell_month(spark, base, FIRST, LAST)
             .groupBy("month").agg(F.sum("ARR_EUR")).collect()}
    for month, k in kpis.items():
        assert churned.get(month, 0.0) == pytest.approx(k["churned"], rel=1e-9, abs=1e-6)
        assert new.get(month, 0.0) == pytest.approx(k["new_clients"], rel=1e-9, abs=1e-6)
        assert (cross.get(month) or 0.0) == pytest.approx(k["cross_sell"], rel=1e-9, abs=1e-6)


def test_comparison_and_bridge_laws(spark, base):
    for r in monthly.comparison_frame(spark, base, FIRST, LAST).collect():
        terms = [r["ARR_EUR"], r["ARR_EUR_PREV"], r["RX_result"], r["ARR_DIFF_EUR"]]
        if all(t is not None for t in terms):
            assert r["ARR_EUR"] - r["ARR_EUR_PREV"] == pytest.approx(r["RX_result"] + r["ARR_DIFF_EUR"], abs=1e-6)
    for r in reports.arr_bridge_month(spark, base, FIRST, LAST).collect():
        assert r["arr_now"] == pytest.approx(r["arr_prev"] + r["fx_effect"] + r["upsell"] + r["downsell"],
                                             rel=1e-9, abs=1e-6)


def test_arr_movements_add_up_and_chain(spark, base):
    rows = reports.mrr_movements_month(spark, base, FIRST, LAST).collect()
    by_key = {(r["month"], r["entity"]): r for r in rows}
    for r in rows:
        parts = r["arr_prev"] + r["fx_effect"] + r["new_arr"] + r["expansion"] + r["contraction"] + r["churned_arr"] + r["unpriced_arr"]
        assert parts == pytest.approx(r["arr_now"], rel=1e-9, abs=1e-6)
        year, month = (int(x) for x in r["month"].split("-"))
        prev_key = (monthly.previous_month_of(year, month), r["entity"])
        if prev_key in by_key:
            assert r["arr_prev"] == pytest.approx(by_key[prev_key]["arr_now"], rel=1e-9, abs=1e-6)


def test_approximate_distinct_customers_within_five_percent(spark, base):
    snaps = monthly.snapshot_frame(spark, base, FIRST, LAST).where(F.col("status").isin("active", "non_renewing"))
    exact = {(r[0], r[1]): r[2] for r in snaps.groupBy("month", "entity")
             .agg(F.countDistinct("customer_id")).collect()}
    for r in reports.approx_active_customers_month(spark, base, FIRST, LAST).collect():
        truth = exact[(r["month"], r["entity"])]
        assert abs(r["customers_estimate"] - truth) <= 0.05 * truth


def test_approximate_quantiles_within_rank_tolerance(spark, base):
    snaps = (monthly.snapshot_frame(spark, base, FIRST, LAST)
             .where(F.col("status").isin("active", "non_renewing") & F.col("ARR_EUR").isNotNull()))
    values = {}
    for r in snaps.select("month", "entity", "ARR_EUR").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in reports.approx_arr_quantiles_month(spark, base, FIRST, LAST).collect():
        vs = sorted(values[(r["month"], r["entity"])])
        n = len(vs)
        assert r["n"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            exact = vs[target - 1]
            assert (ranks and min(abs(k - target) for k in ranks) <= slack) or \
                got == pytest.approx(exact, rel=0.01)


def test_latest_in_eur_is_latest_priced(spark, base):
    eur = latest.latest_in_eur(spark, base)
    live = latest.latest_subscriptions(spark, base)
    assert eur.count() == live.count()
    assert eur.where("currency_code = 'EUR' and rate != 1.0").count() == 0
