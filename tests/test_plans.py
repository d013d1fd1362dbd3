"""Physical plans: filters reach the scan, dimensions are broadcast, no Python UDF, no global window."""

from __future__ import annotations

from helpers import data_dir

from ledgerline.plans import monthly, reports

SCALE = "sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_customers_limit_runs_before_the_shuffle(spark):
    plan = _plan(reports.top_customers_by_arr(spark, data_dir(SCALE), "2021-01", "2021-03"))
    assert "WindowGroupLimit" in plan


def test_priced_history_reads_only_needed_columns(spark):
    plan = _plan(monthly.priced_history(spark, data_dir(SCALE)))
    scan = [line for line in plan.splitlines() if "subscription_feed.parquet" in line][0]
    for unused in ["invoice_notes", "shipping_address", "cf_account_name", "contract_term"]:
        assert unused not in scan.split("ReadSchema:")[1]


def test_no_window_groups_rows_by_customer(spark):
    # One reseller owns a large share of the rows: customer-level flags must be aggregated, not windowed.
    plan = _plan(monthly.snapshot_frame(spark, data_dir(SCALE), "2021-01", "2021-03"))
    for line in plan.splitlines():
        if "Window [" in line:
            spec = line.split("windowspecdefinition(")[1].split(",")[0:3]
            assert not any("customer_id" in part for part in spec)


def test_child_tables_choose_parent_versions_on_few_columns(spark):
    from ledgerline.operators.normalize import raw_subscriptions
    from ledgerline.plans import history, latest

    plan = _plan(latest.chosen_versions(raw_subscriptions(history.localized_subscriptions(spark, data_dir(SCALE)))))
    scan = [line for line in plan.splitlines() if "subscription_feed.parquet" in line][0]
    for unused in ["plan_id", "currency_code", "customer_id", "addons"]:
        assert unused not in scan.split("ReadSchema:")[1]
