"""Point-in-time monthly snapshots, month-over-month comparison and KPIs.

A month's snapshot holds, per subscription, its newest version known before
the month's end (local midnight of the next month's 1st in the site's zone),
priced and converted to EUR at the month-end rate, with churn, new-customer
and new-subscription flags.

Any range of months is computed in one pass: versions are first reduced to
the last version per key and local update month, then each survivor is
expanded over the months it stays current (until the key's next update
month).  The per-key window therefore sees at most one row per month of
history, and no month re-reads history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.pricing import CHURN_STATUSES, LIVE_STATUSES, REVENUE_STATUSES
from ledgerline.functions.time import month_ordinal, ordinal_start, ordinal_to_month
from ledgerline.operators.versions import newest_per_key
from ledgerline.session import stored

SNAPSHOT_COLUMNS = [
    "month", "entity", "id", "customer_id", "plan_id", "status", "currency_code", "started_at",
    "current_term_start", "current_term_end", "updated_at", "coupon_id", "total_addon_value",
    "total_plan_value", "total_discount_value", "total_subscription_value", "total_mrr",
    "total_mrr_discount", "total_arr", "total_arr_discount", "company", "customer_deleted", "rate",
    "total_plan_value_EUR", "total_subscription_value_EUR", "MRR_EUR", "MRR_discount_EUR", "ARR_EUR",
    "ARR_discount_EUR", "customer_churn", "customer_new", "subscription_new",
]

COMPARISON_COLUMNS = [
    "month", "entity", "id", "customer_id", "status", "currency_code", "rate", "total_mrr", "total_arr",
    "ARR_EUR", "ARR_discount_EUR", "currency_code_prev_month", "rate_prev_month", "total_arr_prev_month",
    "ARR_EUR_COMPARE", "ARR_EUR_PREV", "RX_result", "arr_diff", "ARR_DIFF_EUR",
]

KPI_COLUMNS = ["arr_excl_discount", "arr_incl_discount", "mrr_excl_discount", "mrr_incl_discount",
               "churned", "new_clients", "cross_sell"]


def month_of_text(month: str | Column) -> Column:
    """Ordinal of a 'yyyy-MM' text column."""
    c = F.col(month) if isinstance(month, str) else month
    d = F.to_date(F.concat(c, F.lit("-01")))
    return F.year(d) * 12 + F.month(d) - 1


def monthly_spans(versions: DataFrame, keys: Sequence[str], first_ord: int, last_ord: int,
                  order: Sequence[str] = ("updated_epoch", "resource_version"), seen: str | None = None) -> DataFrame:
    """Each version that is current at some month's end of the range, with its first and last such month.

    Takes what :func:`monthly_state` takes; the months are ``_from_ord`` and ``_to_ord``.
    """
    keys = list(keys)
    v = versions.where(F.col("updated_at") < ordinal_start(F.lit(last_ord + 1)))
    updated = month_ordinal("updated_at")
    v = v.withColumn("_upd_ord", F.greatest(updated, F.col(seen)) if seen else updated)
    last_of_month = newest_per_key(v, keys + ["_upd_ord"], order=list(order))
    w = Window.partitionBy(*keys).orderBy("_upd_ord")
    if seen:  # a version that comes to be known after a newer one never counts
        newest = F.max(F.struct(*order)).over(w.rowsBetween(Window.unboundedPreceding, -1))
        last_of_month = (last_of_month.withColumn("_newest", newest)
                         .where(F.col("_newest").isNull() | (F.struct(*order) > F.col("_newest"))).drop("_newest"))
    spans = (last_of_month
             .withColumn("_from_ord", F.greatest(F.col("_upd_ord"), F.lit(first_ord)))
             .withColumn("_to_ord", F.least(F.coalesce(F.lead("_upd_ord").over(w) - 1, F.lit(last_ord)),
                                            F.lit(last_ord))))
    return spans.where(F.col("_from_ord") <= F.col("_to_ord")).drop("_upd_ord")


def over_months(spans: DataFrame) -> DataFrame:
    """One row with ``month_ord`` for each month of a version's span."""
    return spans.withColumn("month_ord", F.explode(F.sequence("_from_ord", "_to_ord"))).drop("_from_ord", "_to_ord")


def monthly_state(versions: DataFrame, keys: Sequence[str], first_ord: int, last_ord: int,
                  order: Sequence[str] = ("updated_epoch", "resource_version"), seen: str | None = None) -> DataFrame:
    """Each key's current version at the end of every month of the range.

    ``versions`` has one row per version with a local ``updated_at``.  Adds
    ``month_ord``: a version appears for each month whose end it is the
    newest version with ``updated_at`` before that end.  ``seen`` names a
    column with the first month that may know the version, if that depends on
    more than ``updated_at``.
    """
    return over_months(monthly_spans(versions, keys, first_ord, last_ord, order, seen))


#: Parts over which a large customer's subscriptions are joined.
CUSTOMER_PARTS = 16
#: A customer is large in a month if it has more than one in so many of all rows, so fewer than this many are.
LARGE_CUSTOMERS = 10_000


def customer_as_of(customers: DataFrame, first_ord: int, last_ord: int) -> DataFrame:
    """Each customer's newest version known at every month end: company and deleted flag as stored."""
    c = customers.select("entity", "id", "company", "deleted", "updated_at", "updated_epoch", "resource_version")
    state = monthly_state(c, ["entity", "id"], first_ord, last_ord)
    return state.select("month_ord", "entity", F.col("id").alias("customer_id"), "company",
                        F.col("deleted").alias("customer_deleted"), "updated_at")


def in_reporting_month(state: DataFrame) -> DataFrame:
    """Subscriptions whose current term touches the row's month, and future ones."""
    start, end = ordinal_start("month_ord"), ordinal_start(F.col("month_ord") + 1)
    return state.where(((F.col("current_term_start") <= end) & (F.col("current_term_end") >= start))
                       | (F.col("status") == "future"))


def snapshot(priced: DataFrame, customers: DataFrame, month_rates: DataFrame,
             first_ord: int, last_ord: int, extra: Sequence[str] = ()) -> DataFrame:
    """Snapshots of every month in ``[first_ord, last_ord]``, keyed (month, entity, id).

    ``priced`` is the output of :func:`ledgerline.operators.pricing.price_versions`,
    ``customers`` localized customer versions, ``month_rates`` rows of
    (month_ord, currency_code, rate).  ``extra`` names further version
    columns to keep (such as ``resource_version``).
    """
    # Priced versions feed both the customer aggregation and the join back.  They are stored before
    # they are repeated for each month, so what is written grows with the versions, not the months.
    spans = stored(monthly_spans(priced.drop("first_landed_at"), ["entity", "id"], first_ord, last_ord), "spans")
    start = ordinal_start("month_ord")
    end = ordinal_start(F.col("month_ord") + 1)
    kept = in_reporting_month(over_months(spans))

    # What is known of a customer is one row per month: flags over its subscriptions, combined
    # map-side, and its newest version.  A reseller's subscriptions are dealt over many tasks, and
    # only such a customer's row is repeated for each of them.
    group = ["month_ord", "entity", "customer_id"]
    known = customer_as_of(customers, first_ord, last_ord).drop("updated_at")
    flags = stored(kept.groupBy(*group).agg(
        F.max(F.col("status").isin(CHURN_STATUSES)).alias("_any_churn"),
        F.max(F.col("status").isin(LIVE_STATUSES)).alias("_any_live"),
        F.min("started_at").alias("_first_start"), F.count("*").alias("_rows")).join(known, group, "left"), "customers")
    rows = flags.agg(F.sum("_rows")).first()[0] or 0
    large = F.col("_rows") * LARGE_CUSTOMERS > F.lit(rows)
    split = flags.where(large).select(*group, F.lit(CUSTOMER_PARTS).alias("_parts"))
    flags = flags.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.when(large, CUSTOMER_PARTS - 1).otherwise(0))))
    part = F.pmod(F.hash("id"), F.coalesce("_parts", F.lit(1)))
    kept = kept.join(F.broadcast(split), group, "left").withColumn("_part", part).join(flags, [*group, "_part"], "left")
    kept = kept.withColumns({
        "customer_churn": F.coalesce(F.col("_any_churn") & ~F.col("_any_live"), F.lit(False)),
        "customer_new": F.coalesce((F.col("_first_start") >= start) & (F.col("_first_start") < end), F.lit(False)),
        "subscription_new": F.coalesce(F.col("started_at") >= start, F.lit(False)),
    })
    live = kept.where(F.col("deleted") == F.lit(False))

    rates = month_rates.select("month_ord", "currency_code", "rate")
    live = live.join(rates, ["month_ord", "currency_code"], "left")

    rate = F.col("rate")
    out = live.withColumns({
        "month": ordinal_to_month("month_ord"),
        "total_arr": F.col("total_mrr") * 12,
        "total_arr_discount": F.col("total_mrr_discount") * 12,
    }).withColumns({
        "total_plan_value_EUR": F.col("total_plan_value") * rate,
        "total_subscription_value_EUR": F.col("total_subscription_value") * rate,
        "MRR_EUR": F.col("total_mrr") * rate,
        "MRR_discount_EUR": F.col("total_mrr_discount") * rate,
        "ARR_EUR": F.col("total_arr") * rate,
        "ARR_discount_EUR": F.col("total_arr_discount") * rate,
    })
    return out.select(*SNAPSHOT_COLUMNS, *extra)


def order_snapshot(df: DataFrame) -> DataFrame:
    """Snapshot rows in descending subscription id order, for consumers that need a stable listing."""
    return df.orderBy(F.desc("id"), "entity", "month")


def compare(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each current snapshot row with the previous month's ARR, currency effect and upsell, in major units.

    ``previous`` holds the snapshot rows of the months before those in
    ``current`` (any months; only the one before each row's month is used).
    """
    prev = (previous.where(F.col("status").isin(REVENUE_STATUSES))
            .select((month_of_text("month") + 1).alias("_mo"), "entity", "id",
                    F.col("currency_code").alias("currency_code_prev_month"),
                    F.col("rate").alias("rate_prev_month"),
                    F.col("total_arr").alias("total_arr_prev_month")))
    cur = current.withColumn("_mo", month_of_text("month"))
    j = cur.join(prev, ["_mo", "entity", "id"], "left")
    j = j.withColumns({
        "ARR_EUR_COMPARE": F.col("rate") * F.col("total_arr_prev_month"),
        "ARR_EUR_PREV": F.col("rate_prev_month") * F.col("total_arr_prev_month"),
        "arr_diff": F.col("total_arr") - F.col("total_arr_prev_month"),
    }).withColumns({
        "RX_result": F.col("ARR_EUR_COMPARE") - F.col("ARR_EUR_PREV"),
        "ARR_DIFF_EUR": F.col("arr_diff") * F.col("rate"),
    })
    money = ["total_mrr", "total_arr", "ARR_EUR", "ARR_discount_EUR", "total_arr_prev_month", "ARR_EUR_COMPARE",
             "ARR_EUR_PREV", "RX_result", "arr_diff", "ARR_DIFF_EUR"]
    return j.withColumns({c: F.col(c) / 100 for c in money}).select(*COMPARISON_COLUMNS)


def kpi_aggregates() -> list[Column]:
    """The seven KPI sums (EUR cents); rows without a rate are skipped, an empty sum is 0."""
    revenue = F.col("status").isin(REVENUE_STATUSES)

    def total(cond: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))

    return [
        total(revenue, "ARR_EUR").alias("arr_excl_discount"),
        total(revenue, "ARR_discount_EUR").alias("arr_incl_discount"),
        total(revenue, "MRR_EUR").alias("mrr_excl_discount"),
        total(revenue, "MRR_discount_EUR").alias("mrr_incl_discount"),
        total(F.col("customer_churn") & (F.col("status") == "cancelled"), "ARR_EUR").alias("churned"),
        total(F.col("customer_new"), "ARR_EUR").alias("new_clients"),
        total(F.col("subscription_new") & ~F.col("customer_new"), "ARR_EUR").alias("cross_sell"),
    ]


def kpis(snapshots: DataFrame, grid: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """KPIs per row of ``grid`` (for example every month of a range); missing groups give zeros."""
    by = list(by)
    agg = snapshots.groupBy(*by).agg(*kpi_aggregates())
    out = grid.select(*by).join(agg, by, "left").fillna(0.0, subset=KPI_COLUMNS)
    return out.select(*by, *KPI_COLUMNS)
