"""Invoice lines, as-of versions, credits, spells and survival on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.versions import as_of, merge_spans
from ledgerline.plans import receivables, tenure
from ledgerline.plans.invoices import normalize_invoices
from ledgerline.sources.tables import invoice_pages

from helpers import data_dir

DAY = 86400


def test_version_at_an_instant_crosses_quiet_months(spark):
    versions = spark.createDataFrame([("a", 0, 1, "v0"), ("a", 0, 2, "v1"), ("a", 400 * DAY, 3, "v2"), ("a", 400 * DAY, 3, "v2"), ("b", 5, 1, "w")],
                                     "k string, updated_epoch long, resource_version long, name string")
    events = spark.createDataFrame([(1, "a", -1), (2, "a", 0), (3, "a", 399 * DAY), (4, "a", 400 * DAY), (5, "a", 900 * DAY), (6, None, 7),
                                    (7, "b", None), (8, "c", 9), (2, "a", 0)], "n int, k string, at long")
    found = sorted(as_of(events, versions, ["k"], "at", ["name"]).select("n", "name").collect(), key=lambda r: r["n"])
    assert [tuple(r) for r in found] == [(1, None), (2, "v1"), (2, "v1"), (3, "v1"), (4, "v2"), (5, "v2"), (6, None), (7, None), (8, None)]


def test_credits_pay_the_oldest_invoices_and_add_up(spark):
    paid = receivables.credit_allocation(spark, data_dir("sf0.01")).withColumn("open", F.col("amount_left") > 0).checkpoint()
    assert paid.where("credit_applied > 0").count() > 0 and paid.where("credit_applied < 0 or amount_left < 0").isEmpty()
    # Once an invoice is left open, no later one of the same account is paid.
    account = ["month", "entity", "customer_id", "currency_code"]
    first_open = paid.where("open").groupBy(*account).agg(F.min(F.struct(F.col("due_date").isNull(), "due_date", "invoice_id")).alias("first"))
    later = paid.join(first_open, account).where(F.struct(F.col("due_date").isNull(), "due_date", "invoice_id") > F.col("first"))
    assert later.where("credit_applied > 0").isEmpty()


def test_touching_spans_are_one(spark):
    rows = [("a", 0, 10), ("a", 10, 20), ("a", 12, 13), ("a", 21, 22), ("a", 2, 3), ("b", 5, 6), ("b", 5, 6)]
    merged = merge_spans(spark.createDataFrame(rows, "k string, start long, end long"), ["k"]).collect()
    assert {tuple(r) for r in merged} == {("a", 0, 20), ("a", 21, 22), ("b", 5, 6)}


def test_survival_of_a_cohort_worked_by_hand(spark):
    # Five customers: churned after 0 and 2 months, observed for 1, 2 and 3 months.
    times = spark.createDataFrame([("eu", 0, True), ("eu", 2, True), ("eu", 1, False), ("eu", 2, False), ("eu", 3, False)],
                                  "entity string, months int, churned boolean")
    rows = tenure.survival(times).orderBy("months").collect()
    assert [(r["at_risk"], r["churned"]) for r in rows] == [(5, 1), (4, 0), (3, 1), (1, 0)]
    assert [r["survival"] for r in rows] == pytest.approx([0.8, 0.8, 0.8 * 2 / 3, 0.8 * 2 / 3])
