"""Invoice jobs: typed raw history from saved pages, and invoices against the subscriptions they bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import epoch_to_local, month_ordinal, month_text_ordinal, ordinal_to_month
from ledgerline.operators import normalize as N
from ledgerline.operators.joins import with_zone
from ledgerline.operators.versions import as_of, newest_per_key
from ledgerline.plans.ingest import quarantine_new
from ledgerline.plans.monthly import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, priced_until
from ledgerline.sources import invoices as INV
from ledgerline.sources import tables
from ledgerline.sources.sinks import append_raw, new_batch_id, read_back, run_together
from ledgerline.sources.warehouse import Warehouse


def normalize_invoices(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the invoices of all readable pages to raw history and quarantine the other pages.

    Writes ``invoices`` (one row per list element) and ``invoice_lines``; returns the lines as stored.
    """
    wh = warehouse or Warehouse.fresh(spark, "invoices")
    classified = INV.classify_pages(tables.invoice_pages(spark, base_dir))
    localized = N.localize_invoices(INV.invoice_elements(classified), tables.site_zones(spark, base_dir))
    lines, batch = N.raw_invoice_lines(localized), new_batch_id()
    run_together([lambda: append_raw(N.raw_invoices(localized), f"{wh.raw_dir()}/invoices", batch=batch),
                  lambda: append_raw(lines, f"{wh.raw_dir()}/invoice_lines", batch=batch),
                  lambda: quarantine_new(spark, classified, wh.path("quarantine"))])
    return read_back(spark, f"{wh.raw_dir()}/invoice_lines", lines.columns, schema=lines.schema)


def invoice_version_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live invoice with the subscription version in force on its date, and the difference in value.

    Later changes of the subscription never change an invoice's row.  Invoices without a date, a
    subscription or a version by then stay, with nulls; so does a difference between currencies.
    """
    records = INV.invoice_records(INV.classify_pages(tables.invoice_pages(spark, base_dir))).select(
        "entity", "id", "customer_id", "subscription_id", "status", "currency_code", "total", "invoice_date", "updated_at",
        "resource_version", "deleted")
    latest = newest_per_key(records, ["entity", "id"], order=["updated_at", "resource_version"], deleted="deleted")
    billed = latest.select("entity", F.col("id").alias("invoice_id"), "customer_id", "subscription_id", "status",
                           F.col("currency_code").alias("billed_in"), "total", "invoice_date")
    versions = priced_until(spark, base_dir).withColumnRenamed("id", "subscription_id").withColumn("version", F.col("resource_version"))
    found = as_of(billed, versions, ["entity", "subscription_id"], "invoice_date", [
        "version", "plan_id", "billing_period", "billing_period_unit", "total_subscription_value", "currency_code"])
    difference = F.when(F.col("billed_in") == F.col("currency_code"), F.col("total") - F.col("total_subscription_value"))
    return with_zone(found, tables.site_zones(spark, base_dir)).select(
        "entity", "invoice_id", "customer_id", "subscription_id", "status", F.col("billed_in").alias("currency_code"),
        epoch_to_local("invoice_date", "tz").alias("invoice_date"), "total", F.col("version").alias("resource_version"), "plan_id",
        "billing_period", "billing_period_unit", F.col("total_subscription_value").alias("subscription_value"),
        difference.alias("difference"))


def deferred_revenue_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                           last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Revenue invoiced, earned and still deferred at each month's end, by site and currency, in cents.

    An invoice is earned in equal parts over the months that it pays for, from the month of its
    date on.  Without a known billing period that is one month.  Voided invoices do not count.
    """
    period = F.col("billing_period").cast("bigint")
    months = F.when(period >= 1, F.when(F.col("billing_period_unit") == "month", period).otherwise(period * 12)).otherwise(1)
    # Invoices of one month and length are earned alike, so only their sums are spread over months.
    sums = (invoice_version_asof(spark, base_dir)
            .where(F.col("invoice_date").isNotNull() & ~F.col("status").eqNullSafe("voided"))
            .groupBy("entity", "currency_code", month_ordinal("invoice_date").alias("start"), months.alias("months"))
            .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total")))
    first = F.greatest("start", F.lit(month_text_ordinal(first_month)))
    last = F.least(F.col("start") + F.col("months") - 1, F.lit(month_text_ordinal(last_month)))
    spread = sums.where(first <= last).withColumn("month_ord", F.explode(F.sequence(first.cast("bigint"), last)))
    later = F.col("start") + F.col("months") - 1 - F.col("month_ord")
    return (spread.groupBy(ordinal_to_month("month_ord").alias("month"), "entity", "currency_code").agg(
        F.sum(F.when(F.col("month_ord") == F.col("start"), F.col("total")).otherwise(0)).alias("invoiced"),
        F.sum(F.col("total") / F.col("months")).alias("recognised"),
        F.sum(F.col("total") * later / F.col("months")).alias("deferred")))
