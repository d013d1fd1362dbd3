"""One test per non-standard rule of version resolution, pricing, months and ingestion.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from builders import coupon, customer, epoch, rate_payload, subscription, write_inputs
from pyspark.sql import functions as F

from ledgerline.plans import history, latest, monthly
from ledgerline.sources.warehouse import Warehouse

D = epoch


def _folder(spark, tmp_path, subs, **kw):
    return write_inputs(spark, str(tmp_path / "in"), subs, **kw)


def test_newest_version_and_history(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-01"), plan_amount=1),
            subscription(id="a", customer_id="c", updated_at=D("2021-02-01"), plan_amount=2),
            subscription(id="a", customer_id="c", updated_at=D("2021-03-01"), plan_amount=3),
            subscription(id="a", customer_id="c", updated_at=D("2021-03-01"), plan_amount=3)]
    base = _folder(spark, tmp_path, subs)
    rows = latest.latest_subscriptions(spark, base).collect()
    assert [r["plan_amount"] for r in rows] == [3]
    assert latest.subscription_history(spark, base).count() == 3


def test_copies_keep_latest_landing(spark, tmp_path):
    v = dict(id="a", customer_id="c", updated_at=D("2021-01-01"), resource_version=7)
    subs = [subscription(**v, landed_at=dt.datetime(2021, 1, 2, tzinfo=dt.timezone.utc)),
            subscription(**v, landed_at=dt.datetime(2021, 1, 9, tzinfo=dt.timezone.utc))]
    row = latest.latest_subscriptions(spark, _folder(spark, tmp_path, subs)).first()
    assert row["landed_at"].replace(tzinfo=None) == dt.datetime(2021, 1, 9)


def test_child_lines_follow_latest_version(spark, tmp_path):
    line = {"id": "seat", "object": "addon", "quantity": 1, "unit_price": 5, "amount": 5}
    t = D("2021-01-01 10:00:00")
    subs = [subscription(id="a", customer_id="c", updated_at=t, addons=[line]),
            subscription(id="b", customer_id="c", updated_at=t, addons=[line]),
            subscription(id="b", customer_id="c", updated_at=t + 60, addons=[])]
    rows = latest.latest_addons(spark, _folder(spark, tmp_path, subs)).collect()
    assert [(r["subscription_id"], r["id"]) for r in rows] == [("a", "seat")]


def test_same_id_on_two_sites(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", entity="eu", updated_at=D("2021-01-01")),
            subscription(id="a", customer_id="c", entity="us", updated_at=D("2021-01-01"))]
    assert latest.latest_subscriptions(spark, _folder(spark, tmp_path, subs)).count() == 2


def test_local_time_in_repeated_hour_and_month_of_evening(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", entity="nl", updated_at=1635640200, plan_amount=1),
            subscription(id="a", customer_id="c", entity="nl", updated_at=1635643800, plan_amount=2),
            subscription(id="b", customer_id="c", entity="us", updated_at=1614567600)]
    base = _folder(spark, tmp_path, subs, zones={"nl": "Europe/Amsterdam", "us": "America/New_York"})
    local = {(r["id"], r["updated_epoch"]): r["updated_at"]
             for r in history.normalize_subscriptions(spark, base).collect()}
    assert local[("a", 1635640200)] == local[("a", 1635643800)] == dt.datetime(2021, 10, 31, 2, 30)
    assert local[("b", 1614567600)] == dt.datetime(2021, 2, 28, 22, 0)
    assert latest.latest_subscriptions(spark, base).where("id = 'a'").first()["plan_amount"] == 2


def test_session_zone_does_not_change_local_times(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", entity="us", updated_at=1614567600)]
    base = _folder(spark, tmp_path, subs)
    first = history.epoch_to_local(spark, base).first()["updated_at"]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        second = history.epoch_to_local(spark, base).first()["updated_at"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first == second == dt.datetime(2021, 2, 28, 22, 0)


def test_child_rows_carry_their_own_parent(spark, tmp_path):
    term = {"id": "ct", "status": "active", "billing_cycle": "12", "action_at_term_end": "renew",
            "object": "contract_term", "contract_start": D("2021-01-01"), "contract_end": D("2022-01-01"),
            "created_at": D("2021-01-01")}
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-01")),
            subscription(id="b", customer_id="c", updated_at=D("2021-01-02"), contract_term=term,
                         charged_event_based_addons=[{"id": "fee", "last_charged_at": D("2021-01-02")}])]
    base = _folder(spark, tmp_path, subs)
    terms = history.raw_contract_terms(spark, base).collect()
    fees = history.raw_one_off_fees(spark, base).collect()
    assert [(r["subscription_id"], r["updated_epoch"]) for r in terms] == [("b", D("2021-01-02"))]
    assert [(r["subscription_id"], r["fee_kind"]) for r in fees] == [("b", "charged")]


def test_smallest_active_coupon_applies(spark, tmp_path):
    refs = [{"coupon_id": c, "object": "coupon", "apply_till": None, "applied_count": 1} for c in ["z9", "b2", "a1"]]
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-01"), plan_amount=1000, coupons=refs)]
    coupons = [coupon(id="a1", discount_type="percentage", discount_percentage=50.0, status="archived"),
               coupon(id="b2", discount_type="fixed_amount", discount_amount=100),
               coupon(id="z9", discount_type="fixed_amount", discount_amount=300)]
    row = monthly.priced_history(spark, _folder(spark, tmp_path, subs, coupons=coupons)).first()
    assert (row["coupon_id"], row["total_discount_value"]) == ("b2", 100.0)


def test_rates_one_per_currency(spark, tmp_path):
    rates = [rate_payload("2021-04-01", {"USD": 1.5, "EUR": 1.0, "GBP": None}, "2021-04-01 06:00:00"),
             rate_payload("2021-04-01", {"USD": 2.0, "GBP": 0.5}, "2021-04-01 09:00:00")]
    base = _folder(spark, tmp_path, [subscription(id="a", customer_id="c", updated_at=D("2021-01-01"))],
                   rates=rates, overrides=[{"currency_code": "USD", "rate": 0.9}])
    month_end = {r["currency_code"]: r["rate"] for r in
                 monthly.month_end_rates(spark, base, "2021-03", "2021-03").collect()}
    assert month_end == {"USD": 0.5, "GBP": 2.0, "EUR": 1.0}
    newest = {r["currency_code"]: r["rate"] for r in latest.latest_rates(spark, base).collect()}
    assert newest == {"USD": 2.0, "GBP": 0.5, "EUR": 1.0}


def test_manual_rates_replace_the_feed(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-03-02"), currency_code="USD",
                         plan_amount=100, started_at=D("2021-03-02"), current_term_start=D("2021-03-02"),
                         current_term_end=D("2021-04-02")),
            subscription(id="b", customer_id="c", updated_at=D("2021-03-02"), currency_code="GBP",
                         plan_amount=100, started_at=D("2021-03-02"), current_term_start=D("2021-03-02"),
                         current_term_end=D("2021-04-02"))]
    base = _folder(spark, tmp_path, subs, rates=[rate_payload("2021-04-01", {"USD": 2.0, "GBP": 0.5})],
                   overrides=[{"currency_code": "USD", "rate": 0.9}])
    rates = {r["id"]: r["rate"] for r in monthly.monthly_snapshot_manual_rates(spark, base, 2021, 3).collect()}
    assert rates == {"a": 0.9, "b": None}


def test_term_bounds_are_inclusive(spark, tmp_path):
    subs = [subscription(id="starts_at_end", customer_id="c1", updated_at=D("2021-03-02"),
                         current_term_start=D("2021-04-01"), current_term_end=D("2021-05-01")),
            subscription(id="ends_at_start", customer_id="c2", updated_at=D("2021-02-02"),
                         current_term_start=D("2021-02-01"), current_term_end=D("2021-03-01")),
            subscription(id="updated_at_end", customer_id="c3", updated_at=D("2021-04-01"),
                         current_term_start=D("2021-03-01"), current_term_end=D("2021-04-01"))]
    ids = {r["id"] for r in monthly.monthly_snapshot(spark, _folder(spark, tmp_path, subs), 2021, 3).collect()}
    assert ids == {"starts_at_end", "ends_at_start"}


def test_old_tombstone_hides_from_latest_not_from_month(spark, tmp_path):
    term = dict(current_term_start=D("2021-03-01"), current_term_end=D("2021-04-01"))
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-05"), deleted=True, **term),
            subscription(id="a", customer_id="c", updated_at=D("2021-03-05"), deleted=False, **term),
            subscription(id="b", customer_id="c", updated_at=D("2021-03-05"), deleted=None, **term)]
    base = _folder(spark, tmp_path, subs)
    assert {r["id"] for r in latest.latest_subscriptions(spark, base).collect()} == {"b"}
    assert {r["id"] for r in monthly.monthly_snapshot(spark, base, 2021, 3).collect()} == {"a"}


def test_returning_customer_counts_as_new(spark, tmp_path):
    subs = [subscription(id="old", customer_id="c", updated_at=D("2020-06-01"), status="cancelled",
                         started_at=D("2020-01-01"), current_term_start=D("2020-01-01"),
                         current_term_end=D("2020-06-01")),
            subscription(id="new", customer_id="c", updated_at=D("2021-03-03"), started_at=D("2021-03-03"),
                         current_term_start=D("2021-03-03"), current_term_end=D("2021-04-03"))]
    rows = monthly.monthly_snapshot(spark, _folder(spark, tmp_path, subs), 2021, 3).collect()
    assert [(r["id"], r["customer_new"], r["subscription_new"]) for r in rows] == [("new", True, True)]


def test_january_compares_with_december_and_first_month_has_nulls(spark, tmp_path):
    term = dict(current_term_start=D("2020-12-01"), current_term_end=D("2021-02-01"))
    subs = [subscription(id="a", customer_id="c", updated_at=D("2020-12-02"), plan_amount=100, **term)]
    base = _folder(spark, tmp_path, subs, rates=[rate_payload("2021-01-01", {}), rate_payload("2021-02-01", {})])
    jan = monthly.monthly_comparison(spark, base, 2021, 1).first()
    assert jan["total_arr_prev_month"] == pytest.approx(12.0)
    dec = monthly.monthly_comparison(spark, base, 2020, 12).first()
    assert dec["total_arr_prev_month"] is None and dec["RX_result"] is None


def test_unit_and_zero_period(spark, tmp_path):
    subs = [subscription(id="w", customer_id="c", updated_at=D("2021-01-01"), plan_amount=1200,
                         billing_period=2.0, billing_period_unit="week"),
            subscription(id="z", customer_id="c", updated_at=D("2021-01-01"), plan_amount=1200,
                         billing_period=0.0),
            subscription(id="n", customer_id="c", updated_at=D("2021-01-01"), plan_amount=1200,
                         billing_period=None)]
    mrr = {r["id"]: r["total_mrr"] for r in monthly.priced_history(spark, _folder(spark, tmp_path, subs)).collect()}
    assert mrr == {"w": 50.0, "z": 0.0, "n": 0.0}


def test_null_plan_with_addons_and_fixed_coupon(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-01"), plan_amount=None,
                         addons=[{"id": "x", "object": "addon", "quantity": 1, "unit_price": 500, "amount": 500}],
                         coupons=[{"coupon_id": "f", "object": "coupon", "apply_till": None, "applied_count": 1}])]
    coupons = [coupon(id="f", discount_type="fixed_amount", discount_amount=300)]
    row = monthly.priced_history(spark, _folder(spark, tmp_path, subs, coupons=coupons)).first()
    assert row["total_addon_value"] == 500.0
    assert row["total_plan_value"] == 0.0
    assert row["total_subscription_value"] == -300.0


def test_loose_values_are_typed(spark, tmp_path):
    subs = [subscription(id="a", customer_id="c", updated_at=D("2021-01-01"), addons=[],
                         pause_date=9.9e12, cancelled_at=1609459200.0)]
    custs = [customer(id="c", updated_at=D("2021-01-01"), promotional_credits=None, refundable_credits=250.0,
                      business_customer_without_vat_number="1.0"),
             customer(id="d", updated_at=D("2021-01-01"), business_customer_without_vat_number="maybe")]
    base = _folder(spark, tmp_path, subs, customers=custs)
    sub = history.normalize_subscriptions(spark, base).first()
    assert sub["pause_date"] is None
    assert sub["cancelled_at"] == dt.datetime(2021, 1, 1)
    assert sub["addons_quantity"] is None
    assert history.raw_addons(spark, base).count() == 0
    cus = {r["id"]: r for r in history.normalize_customers(spark, base).collect()}
    assert cus["c"]["promotional_credits"] is None and cus["c"]["refundable_credits"] == 250
    assert cus["c"]["business_customer_without_vat_number"] is True
    assert cus["d"]["business_customer_without_vat_number"] is None


def test_repeated_record_does_not_double_addon_totals(spark, tmp_path):
    line = {"id": "x", "object": "addon", "quantity": 2, "unit_price": 5, "amount": 10}
    v = dict(id="a", customer_id="c", updated_at=D("2021-01-01"), addons=[line, line])
    subs = [subscription(**v), subscription(**v)]
    base = _folder(spark, tmp_path, subs)
    rows = history.normalize_subscriptions(spark, base).collect()
    assert [r["addons_amount"] for r in rows] == [20, 20]
    assert monthly.priced_history(spark, base).first()["total_addon_value"] == 10.0


def test_month_written_twice_and_emptied(spark, tmp_path):
    term = dict(current_term_start=D("2021-03-01"), current_term_end=D("2021-04-01"))
    base = _folder(spark, tmp_path, [subscription(id="a", customer_id="c", updated_at=D("2021-03-02"), **term)])
    wh = Warehouse.fresh(spark, "months-test")
    monthly.monthly_snapshot(spark, base, 2021, 3, warehouse=wh)
    monthly.monthly_snapshot(spark, base, 2021, 3, warehouse=wh)
    table = spark.table(wh.table("monthly_snapshot"))
    assert table.where("month = '2021-03'").count() == 1
    empty = _folder(spark, tmp_path / "later", [subscription(id="b", customer_id="c", updated_at=D("2022-01-01"))])
    monthly.monthly_snapshot(spark, empty, 2021, 3, warehouse=wh)
    spark.sql(f"REFRESH TABLE {wh.table('monthly_snapshot')}")
    assert spark.table(wh.table("monthly_snapshot")).where(F.col("month") == "2021-03").count() == 0


def test_unknown_raw_table_fails(spark, tmp_path):
    wh = Warehouse.fresh(spark, "unknown-raw")
    spark.range(1).write.parquet(wh.path("raw/mystery"))
    with pytest.raises(ValueError):
        latest.rebuild_latest(spark, wh.raw_dir(), wh)
