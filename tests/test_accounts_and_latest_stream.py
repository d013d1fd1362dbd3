"""Groups of linked accounts, deferred revenue's balance, and the stream of latest states across restarts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import latest
from ledgerline.plans.accounts import group_accounts
from ledgerline.plans.invoices import deferred_revenue_month
from ledgerline.sources import tables
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.latest import current_states, follow_latest

from helpers import data_dir, diff_frames, spark_rows


def test_chains_of_holdings_and_parents_make_groups(spark):
    # Made-up accounts: a-b share a holding across sites, b's parent is c, d and e name a customer that does not exist.
    rows = [("us", "a", "h1", None), ("eu", "b", "h1", '{"parent_id": "c"}'), ("eu", "c", " ", "not json"), ("us", "c", " ", None),
            ("eu", "d", None, '{"root_id": "gone"}'), ("eu", "e", None, '{"parent_id": "gone", "root_id": ""}'),
            ("us", "f", None, '{"root_id": "gone"}'), ("eu", "g", None, '{"parent_id": "g"}'), ("eu", "gone2", "H1", '{"parent_id": null}')]
    customers = spark.createDataFrame(rows, "entity string, id string, cf_holding_id string, relationship string")
    groups = {(r[0], r[1]): (r[2], r[3]) for r in group_accounts(customers).collect()}
    assert len(groups) == len(rows)
    assert groups[("us", "a")] == groups[("eu", "b")] == groups[("eu", "c")] == ("eu", "b")
    assert groups[("eu", "d")] == groups[("eu", "e")] == ("eu", "d")
    assert all(groups[alone] == alone for alone in [("us", "c"), ("us", "f"), ("eu", "g"), ("eu", "gone2")])


def test_a_long_chain_is_one_group(spark):
    # Made-up accounts, each the child of the next.
    chain = spark.range(200).select(F.lit("eu").alias("entity"), F.format_string("%03d", "id").alias("id"), F.lit(None).cast("string").alias("cf_holding_id"),
                                    F.format_string('{"parent_id": "%03d"}', F.col("id") + 1).alias("relationship"))
    assert {r[0] for r in group_accounts(chain).select("group_customer_id").collect()} == {"000"}


def test_deferred_revenue_carries_over_from_month_to_month(spark):
    base = data_dir("sf0.01")
    rows = deferred_revenue_month(spark, base, "2018-01", "2030-12").checkpoint()
    account = Window.partitionBy("entity", "currency_code").orderBy("month")
    before = F.coalesce(F.lag("deferred").over(account), F.lit(0))
    off = F.abs(F.col("deferred") - before - F.col("invoiced") + F.col("recognised"))
    assert rows.select(off.alias("off")).where("off > 0.01").isEmpty() and rows.where("deferred > 0").count() > 0
    some = deferred_revenue_month(spark, base, "2021-02", "2021-04")
    assert not diff_frames(spark_rows(some), spark_rows(rows.where("month between '2021-02' and '2021-04'")))


def test_stream_keeps_the_latest_state_over_restarts_and_late_deletions(spark):
    base = data_dir("sf0.001")
    wh = Warehouse.fresh(spark, "latest-stream-test")
    inbox, changes, zones = wh.path("inbox"), wh.path("changes"), tables.site_zones(spark, base)
    feed = tables.subscription_feed(spark, base)
    # Newest versions arrive first, so most later files hold only versions that change nothing, or late deletions.
    for part in (feed.where("landed_at >= '2022-01-01'"), feed.where("landed_at < '2021-01-01'"),
                 feed.where("landed_at >= '2021-01-01' and landed_at < '2022-01-01'")):
        part.write.mode("append").parquet(inbox)
        for _ in range(2):  # the second run finds nothing new
            follow_latest(spark, inbox, changes, wh.path("_checkpoint"), zones, max_files_per_trigger=1)
    assert not diff_frames(spark_rows(current_states(spark, changes)), spark_rows(latest.latest_subscriptions(spark, base)))
    victim = latest.latest_subscriptions(spark, base).first()
    oldest = feed.where((F.col("entity") == victim["entity"]) & (F.col("id") == victim["id"])).orderBy("updated_at").limit(1)
    oldest.withColumns({"deleted": F.lit(True), "updated_at": F.col("updated_at") - 1}).write.mode("append").parquet(inbox)
    follow_latest(spark, inbox, changes, wh.path("_checkpoint"), zones)
    assert current_states(spark, changes).where((F.col("entity") == victim["entity"]) & (F.col("id") == victim["id"])).isEmpty()
