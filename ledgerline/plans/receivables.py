"""Money owed and money never billed: invoices against month ends and against subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.functions.time import epoch_to_local, month_ordinal, month_text_ordinal, ordinal_start, ordinal_to_month
from ledgerline.operators.joins import with_zone
from ledgerline.operators.snapshot import monthly_state
from ledgerline.operators.versions import newest_per_key
from ledgerline.plans.history import landed_subscriptions
from ledgerline.plans.latest import latest_parents
from ledgerline.plans.monthly import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, customers_until, month_rates, priced_until
from ledgerline.sources import invoices as INV
from ledgerline.sources import tables


def _issued(invoices: DataFrame) -> DataFrame:
    return invoices.where(~F.col("status").eqNullSafe("voided"))


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return INV.invoice_records(INV.classify_pages(tables.invoice_pages(spark, base_dir)))


def _owed(spark: SparkSession, base_dir: str, first_ord: int, last_ord: int) -> DataFrame:
    """Invoices with an amount due at each month end, in their state by then; ``due_date`` is local time."""
    records = _records(spark, base_dir).select(
        "entity", "id", "customer_id", "status", "currency_code", "amount_due", "deleted", "due_date", "resource_version",
        F.col("updated_at").alias("updated_epoch"))
    local = with_zone(records, tables.site_zones(spark, base_dir)).withColumns({
        "updated_at": epoch_to_local("updated_epoch", "tz"), "due_date": epoch_to_local("due_date", "tz")}).drop("tz")
    return _issued(monthly_state(local, ["entity", "id"], first_ord, last_ord)).where(
        "amount_due > 0 and not coalesce(deleted, false)")


def _credits(spark: SparkSession, base_dir: str, first_ord: int, last_ord: int) -> DataFrame:
    """Each customer's credit by currency at every month end, from the balances known by then."""
    customers = customers_until(spark, base_dir, last_ord).select(
        "entity", "id", "updated_at", "updated_epoch", "resource_version", "balances")
    state = monthly_state(customers, ["entity", "id"], first_ord, last_ord)
    kinds = ("promotional_credits", "refundable_credits", "excess_payments")
    amount = sum((F.coalesce(F.col(f"balance.{c}"), F.lit(0)) for c in kinds), F.lit(0))
    return (state.select("month_ord", "entity", F.col("id").alias("customer_id"),
                         F.explode(F.array_distinct("balances")).alias("balance"))
            .groupBy("month_ord", "entity", "customer_id", F.col("balance.currency_code").alias("currency_code"))
            .agg(F.sum(amount).alias("credit")).where("credit > 0"))


def credit_allocation(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """What is left of each open invoice once its customer's credit has paid the oldest ones, at every month end.

    A credit pays invoices of its own site and currency, by due date (none: last) and id.  Running
    totals are taken within the months in which invoices fall due and then over those months, so
    that a customer with very many invoices is spread over tasks.
    """
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    account = ["month_ord", "entity", "customer_id", "currency_code"]
    owed = (_owed(spark, base_dir, first_ord, last_ord).join(_credits(spark, base_dir, first_ord, last_ord), account, "left")
            .withColumn("due_in", F.coalesce(month_ordinal("due_date"), F.lit(1_000_000))))  # without a date: after all others

    def earlier(*order: Column | str, keys: list[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    by_month = (owed.where("credit is not null").groupBy(*account, "due_in").agg(F.sum("amount_due").alias("in_month"))
                .withColumn("earlier_months", F.sum("in_month").over(earlier("due_in", keys=account))).drop("in_month"))
    in_month = F.sum("amount_due").over(earlier(F.col("due_date").asc_nulls_last(), "id", keys=[*account, "due_in"]))
    left = F.col("credit") - F.coalesce("earlier_months", F.lit(0)) - F.coalesce("in_month", F.lit(0))
    applied = F.coalesce(F.greatest(F.lit(0), F.least("amount_due", left)), F.lit(0))
    paid = (owed.withColumn("in_month", F.when(F.col("credit").isNotNull(), in_month)).join(by_month, [*account, "due_in"], "left")
            .withColumn("credit_applied", F.when(F.col("credit").isNotNull(), applied).otherwise(0).cast("bigint")))
    return paid.select(ordinal_to_month("month_ord").alias("month"), "entity", F.col("id").alias("invoice_id"), "customer_id",
                       "currency_code", "due_date", "amount_due", "credit_applied",
                       (F.col("amount_due") - F.col("credit_applied")).alias("amount_left"))


def receivables_aging_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                            last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """What customers owed at each month end, by site, currency and days overdue.

    An invoice counts in the state last updated before the month's end, so later payments never
    change a past month.  Amounts are in cents; EUR amounts use the month-end rate.
    """
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    owed = _owed(spark, base_dir, first_ord, last_ord).withColumn("due_on", F.col("due_date").cast("date"))
    overdue = F.datediff(ordinal_start(F.col("month_ord") + 1).cast("date"), F.col("due_on"))
    age = (F.when(overdue > 90, "over_90").when(overdue > 60, "61-90").when(overdue > 30, "31-60")
           .when(overdue > 0, "1-30").otherwise("not_due"))
    sums = owed.groupBy("month_ord", "entity", "currency_code", age.alias("age")).agg(
        F.count("*").alias("invoices"), F.sum("amount_due").alias("amount_due"))
    rates = month_rates(spark, base_dir, first_ord, last_ord).select("month_ord", "currency_code", "rate")
    return sums.join(rates, ["month_ord", "currency_code"], "left").select(
        ordinal_to_month("month_ord").alias("month"), "entity", "currency_code", "age", "invoices", "amount_due",
        (F.col("amount_due") * F.col("rate")).alias("amount_due_eur"))


def unbilled_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live paying subscriptions without an invoice dated in their current term.

    The term includes its start but not its end; voided invoices do not count.
    ``last_invoice_at`` is the date of the subscription's latest invoice of any term.
    """
    feed = landed_subscriptions(spark, base_dir).select(
        "entity", "id", "customer_id", "status", "currency_code", "current_term_start", "current_term_end",
        F.col("updated_at").alias("updated_epoch"), "resource_version", "landed_at", "deleted")
    version = ["entity", "id", "resource_version"]
    value = priced_until(spark, base_dir).select(*version, "total_subscription_value")
    paying = (latest_parents(feed).where(F.col("status").isin(REVENUE_STATUSES))
              .join(value.where("total_subscription_value > 0"), version))

    records = _records(spark, base_dir).select("entity", "id", "subscription_id", "status", "updated_at",
                                               "resource_version", "invoice_date", "deleted")
    latest = newest_per_key(records, ["entity", "id"], order=["updated_at", "resource_version"], deleted="deleted")
    dates = _issued(latest).select("entity", F.col("subscription_id").alias("id"), "invoice_date").distinct()
    in_term = ((F.col("invoice_date") >= F.col("current_term_start"))
               & (F.col("invoice_date") < F.col("current_term_end")))
    kept = ["customer_id", "status", "currency_code", "current_term_start", "current_term_end",
            "total_subscription_value"]
    unbilled = paying.join(dates, ["entity", "id"], "left").groupBy("entity", "id", *kept).agg(
        F.max("invoice_date").alias("last_invoice"), F.count_if(in_term).alias("in_term")).where("in_term = 0")
    return with_zone(unbilled, tables.site_zones(spark, base_dir)).select(
        "entity", "id", "customer_id", "status", "currency_code",
        *[epoch_to_local(c, "tz").alias(c) for c in ("current_term_start", "current_term_end")],
        "total_subscription_value", epoch_to_local("last_invoice", "tz").alias("last_invoice_at"))
