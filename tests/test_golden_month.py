"""March 2021 on a hand-checkable set of subscriptions (one site, UTC).

The subscriptions, customers, coupons and quotes are made up for this test;
every expected value below can be recomputed by hand from them.
"""

from __future__ import annotations

import pytest
from builders import coupon, customer, epoch, rate_payload, subscription, write_inputs

from ledgerline.plans import monthly

D = epoch


def _addon(id_, amount):
    return {"id": id_, "object": "addon", "quantity": 1, "unit_price": amount, "amount": amount}


def _coupon_ref(cid):
    return [{"coupon_id": cid, "object": "coupon", "apply_till": None, "applied_count": 1}]


def _sub(id_, cust, upd, status, ccy, plan, period, unit, started, term_from, term_to, **kw):
    return subscription(id=id_, customer_id=cust, updated_at=D(upd), status=status, currency_code=ccy,
                        plan_amount=plan, billing_period=float(period), billing_period_unit=unit,
                        started_at=D(started) if started else None,
                        current_term_start=D(term_from) if term_from else None,
                        current_term_end=D(term_to) if term_to else None, **kw)


SUBSCRIPTIONS = [
    _sub("s1", "c1", "2021-02-10", "active", "USD", 10000, 1, "month", "2021-01-10", "2021-02-10", "2021-03-10"),
    _sub("s1", "c1", "2021-03-10", "active", "USD", 12000, 1, "month", "2021-01-10", "2021-03-10", "2021-04-10",
         addons=[_addon("a1", 2000), _addon("a2", 1000), _addon("a2", 1000)], coupons=_coupon_ref("pct10")),
    _sub("s1", "c1", "2021-04-01", "cancelled", "USD", 12000, 1, "month", "2021-01-10", "2021-03-10",
         "2021-04-10"),
    _sub("s2", "c1", "2021-03-05", "active", "EUR", 120000, 1, "year", "2021-03-05", "2021-03-05", "2021-12-31",
         addons=[_addon("a1", 24000)], coupons=_coupon_ref("item50")),
    _sub("s3", "c2", "2021-01-15", "active", "GBP", 30000, 3, "month", "2021-01-15", "2021-01-15", "2021-04-15"),
    _sub("s3", "c2", "2021-03-20", "cancelled", "GBP", 30000, 3, "month", "2021-01-15", "2021-01-15",
         "2021-03-20"),
    _sub("s4", "c3", "2021-03-02", "active", "EUR", 5000, 1, "month", "2021-03-02", "2021-03-02", "2021-04-02",
         coupons=_coupon_ref("fixed1000")),
    _sub("s5", "c4", "2021-02-01", "non_renewing", "EUR", 240000, 2, "year", "2021-02-01", "2021-02-01",
         "2021-12-31", coupons=_coupon_ref("pct20old")),
    _sub("s6", "c5", "2021-03-25", "future", "EUR", 7000, 1, "month", None, None, None),
    _sub("s7", "c6", "2021-03-08", "cancelled", "EUR", 2000, 1, "month", "2021-01-08", "2021-02-08", "2021-03-08"),
    _sub("s8", "c6", "2021-03-09", "active", "EUR", 3000, 1, "month", "2021-03-09", "2021-03-09", "2021-04-09",
         deleted=True),
    _sub("s9", "c7", "2021-01-31", "cancelled", "EUR", 4000, 1, "month", "2021-01-01", "2021-01-01", "2021-01-31"),
    _sub("s10", "c8", "2021-02-20", "active", "XXX", 6000, 1, "month", "2021-01-20", "2021-02-20", "2021-03-20"),
]

CUSTOMERS = [customer(id=f"c{i}", company=f"Company {i}", updated_at=D("2020-12-01")) for i in range(1, 9)]

COUPONS = [
    coupon(id="pct10", discount_type="percentage", discount_percentage=10.0, apply_on="invoice_amount"),
    coupon(id="item50", discount_type="percentage", discount_percentage=50.0, apply_on="each_specified_item"),
    coupon(id="fixed1000", discount_type="fixed_amount", discount_amount=1000),
    coupon(id="pct20old", discount_type="percentage", discount_percentage=20.0, status="expired"),
]

RATES = [
    rate_payload("2021-03-01", {"USD": 1.25, "GBP": 0.8}),
    rate_payload("2021-04-01", {"USD": 1.6, "GBP": 0.8}),
]

EXPECTED = {  # id: plan value, discount, mrr, mrr after discount, rate, ARR_EUR, churn, new subscription, new customer
    "s1": (15000, 1500, 15000, 13500, 0.625, 112500, False, False, False),
    "s2": (144000, 60000, 12000, 7000, 1.0, 144000, False, True, False),
    "s3": (30000, 0, 10000, 10000, 1.25, 150000, True, False, False),
    "s4": (5000, 1000, 5000, 4000, 1.0, 60000, False, True, True),
    "s5": (240000, 0, 10000, 10000, 1.0, 120000, True, False, False),
    "s6": (7000, 0, 7000, 7000, 1.0, 84000, False, False, False),
    "s7": (2000, 0, 2000, 2000, 1.0, 24000, False, False, False),
    "s10": (6000, 0, 6000, 6000, None, None, False, False, False),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_inputs(spark, folder, SUBSCRIPTIONS, CUSTOMERS, COUPONS, RATES, zones={"eu": "UTC"})


def test_snapshot_rows(spark, golden):
    rows = {r["id"]: r for r in monthly.monthly_snapshot(spark, golden, 2021, 3).collect()}
    assert set(rows) == set(EXPECTED)
    for sid, (tpv, disc, mrr, mrr_d, rate, arr_eur, churn, sub_new, cust_new) in EXPECTED.items():
        r = rows[sid]
        assert r["total_plan_value"] == pytest.approx(tpv), sid
        assert r["total_discount_value"] == pytest.approx(disc), sid
        assert r["total_mrr"] == pytest.approx(mrr), sid
        assert r["total_mrr_discount"] == pytest.approx(mrr_d), sid
        assert (r["rate"] is None) if rate is None else r["rate"] == pytest.approx(rate), sid
        assert (r["ARR_EUR"] is None) if arr_eur is None else r["ARR_EUR"] == pytest.approx(arr_eur), sid
        assert (r["customer_churn"], r["subscription_new"], r["customer_new"]) == (churn, sub_new, cust_new), sid
        assert r["company"] == f"Company {r['customer_id'][1:]}"
        assert r["month"] == "2021-03"


def test_kpis(spark, golden):
    k = monthly.monthly_kpis(spark, golden, 2021, 3).first().asDict()
    assert k["month"] == "2021-03"
    expected = {"arr_excl_discount": 436500, "arr_incl_discount": 353250, "mrr_excl_discount": 36375,
                "mrr_incl_discount": 29437.5, "churned": 150000, "new_clients": 60000, "cross_sell": 144000}
    for name, value in expected.items():
        assert k[name] == pytest.approx(value), name


def test_comparison_with_february(spark, golden):
    rows = {r["id"]: r for r in monthly.monthly_comparison(spark, golden, 2021, 3).collect()}
    expected = {  # major units
        "s1": (1200, 960, 750, -210, 600, 375),
        "s3": (1200, 1500, 1500, 0, 0, 0),
        "s5": (1200, 1200, 1200, 0, 0, 0),
        "s10": (720, None, None, None, 0, None),
    }
    cols = ["total_arr_prev_month", "ARR_EUR_PREV", "ARR_EUR_COMPARE", "RX_result", "arr_diff", "ARR_DIFF_EUR"]
    for sid, values in expected.items():
        for col, value in zip(cols, values):
            got = rows[sid][col]
            assert (got is None) if value is None else got == pytest.approx(value), (sid, col)
    for sid in ["s2", "s4", "s6", "s7"]:
        assert all(rows[sid][c] is None for c in cols), sid
    # ARR_EUR - ARR_EUR_PREV = RX_result + ARR_DIFF_EUR wherever every term exists.
    for r in rows.values():
        terms = [r["ARR_EUR"], r["ARR_EUR_PREV"], r["RX_result"], r["ARR_DIFF_EUR"]]
        if all(t is not None for t in terms):
            assert r["ARR_EUR"] - r["ARR_EUR_PREV"] == pytest.approx(r["RX_result"] + r["ARR_DIFF_EUR"])


def test_backfill_month_equals_single_month(spark, golden):
    single = monthly.snapshot_frame(spark, golden, "2021-03", "2021-03")
    ranged = monthly.snapshot_frame(spark, golden, "2021-01", "2021-05").where("month = '2021-03'")
    assert single.exceptAll(ranged).count() == 0
    assert ranged.exceptAll(single).count() == 0
