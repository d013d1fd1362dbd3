"""Reports over month snapshots and comparisons.

Each report runs over the snapshots of a month range computed in one plan
(see :mod:`ledgerline.plans.monthly`) and aggregates with map-side combine.
Money is in EUR cents unless noted; sums skip rows without a rate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.functions.time import month_text_ordinal, ordinal_to_month
from ledgerline.operators import rates as R
from ledgerline.operators.snapshot import monthly_state
from ledgerline.plans.monthly import (DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, comparison_frame, customers_until,
                                      priced_until, snapshot_frame)

TOP_CUSTOMERS = 10


def _revenue(snaps: DataFrame) -> DataFrame:
    return snaps.where(F.col("status").isin(REVENUE_STATUSES))


def arr_by_currency_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                          last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """ARR per month, site and billing currency, in that currency's cents and in EUR cents."""
    snaps = _revenue(snapshot_frame(spark, base_dir, first_month, last_month))
    return (snaps.groupBy("month", "entity", "currency_code")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("total_arr").alias("total_arr"),
                 F.sum("ARR_EUR").alias("arr_eur")))


def customer_arr_frame(snaps: DataFrame) -> DataFrame:
    return (_revenue(snaps).groupBy("month", "entity", "customer_id")
            .agg(F.max("company").alias("company"), F.count(F.lit(1)).alias("subscriptions"),
                 F.sum("ARR_EUR").alias("arr_eur"), F.sum("MRR_EUR").alias("mrr_eur"))
            .select("month", "entity", "customer_id", "company", "subscriptions", "arr_eur", "mrr_eur"))


def customer_arr_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                       last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """ARR and MRR in EUR per customer and month (map-side combined, so a dominant reseller stays cheap)."""
    return customer_arr_frame(snapshot_frame(spark, base_dir, first_month, last_month))


def top_customers_by_arr(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                         last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """The ten largest customers by ARR in EUR per month.

    The rank filter lets Spark cut each month to ten rows per task before the
    shuffle (window group limit), so a month's group never grows with data.
    """
    cust = customer_arr_frame(snapshot_frame(spark, base_dir, first_month, last_month))
    w = Window.partitionBy("month").orderBy(F.desc("arr_eur"), F.asc("entity"), F.asc("customer_id"))
    ranked = cust.where(F.col("arr_eur").isNotNull()).withColumn("arr_rank", F.row_number().over(w))
    return (ranked.where(F.col("arr_rank") <= TOP_CUSTOMERS)
            .select("month", F.col("arr_rank").cast("int").alias("arr_rank"), "entity", "customer_id", "company",
                    "arr_eur"))


def churned_customers_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                            last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Customers flagged as churned per month, with the ARR of their cancelled and still-billed subscriptions."""
    snaps = snapshot_frame(spark, base_dir, first_month, last_month).where(F.col("customer_churn"))

    def arr_where(status: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("ARR_EUR"))), F.lit(0.0))

    return (snaps.groupBy("month", "entity", "customer_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"), arr_where("cancelled").alias("cancelled_arr_eur"),
                 arr_where("non_renewing").alias("still_billed_arr_eur")))


def new_customers_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                        last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Customers counted as new per month, with the ARR they brought."""
    snaps = snapshot_frame(spark, base_dir, first_month, last_month).where(F.col("customer_new"))
    return (snaps.groupBy("month", "entity", "customer_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.coalesce(F.sum("ARR_EUR"), F.lit(0.0)).alias("new_arr_eur"),
                 F.min("started_at").alias("first_started_at")))


def cross_sell_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                     last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Subscriptions newly sold in a month to customers who were not new."""
    snaps = snapshot_frame(spark, base_dir, first_month, last_month)
    return (snaps.where(F.col("subscription_new") & ~F.col("customer_new"))
            .select("month", "entity", "id", "customer_id", "status", "started_at", "ARR_EUR"))


def coupon_discount_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                          last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Monthly discount given per coupon in EUR cents over revenue-bearing subscriptions."""
    snaps = _revenue(snapshot_frame(spark, base_dir, first_month, last_month)).where(F.col("coupon_id").isNotNull())
    return (snaps.groupBy("month", "entity", "coupon_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.sum(F.col("MRR_EUR") - F.col("MRR_discount_EUR")).alias("monthly_discount_eur")))


def status_counts_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                        last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Subscriptions and distinct customers per status, month and site."""
    snaps = snapshot_frame(spark, base_dir, first_month, last_month)
    return (snaps.groupBy("month", "entity", "status")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.countDistinct("customer_id").alias("customers")))


def mrr_by_plan_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """MRR and ARR in EUR per plan, month and site over revenue-bearing subscriptions."""
    snaps = _revenue(snapshot_frame(spark, base_dir, first_month, last_month))
    return (snaps.groupBy("month", "entity", "plan_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("MRR_EUR").alias("mrr_eur"),
                 F.sum("MRR_discount_EUR").alias("mrr_discount_eur"), F.sum("ARR_EUR").alias("arr_eur")))


def addon_value_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Monthly recurring value of each add-on in EUR per month and site.

    The add-on lines of each snapshot row's chosen version are joined back by
    version key, so only the lines current at that month's end count.
    """
    from ledgerline.operators.normalize import raw_addons
    from ledgerline.plans.history import localized_subscriptions

    last_ord = month_text_ordinal(last_month)
    snaps = _revenue(snapshot_frame_with_version(spark, base_dir, first_month, last_month))
    lines = (raw_addons(localized_subscriptions(spark, base_dir).where(
        F.col("updated_epoch") < F.lit(_bound(last_ord))))
             .select("entity", F.col("subscription_id").alias("id"), F.col("parent_version").alias("resource_version"),
                     F.col("id").alias("addon_id"), "object", "quantity", "unit_price", "amount")
             .distinct())
    j = snaps.join(lines, ["entity", "id", "resource_version"], "inner")
    bp = F.col("billing_period")
    monthly = (F.when(bp.isNull() | (bp == 0), F.lit(0.0))
               .when(F.col("billing_period_unit") == "month", F.col("amount") / bp)
               .otherwise(F.col("amount") / (bp.cast("double") * 12)))
    value = F.when(F.col("amount").isNotNull() & F.col("rate").isNotNull(), monthly * F.col("rate"))
    return (j.groupBy("month", "entity", "addon_id")
            .agg(F.countDistinct("id").alias("subscriptions"), F.sum("quantity").alias("quantity"),
                 F.sum(value).alias("addon_mrr_eur")))


def _bound(last_ord: int) -> int:
    import datetime as _dt

    o = last_ord + 1
    return int(_dt.datetime(o // 12, o % 12 + 1, 1, tzinfo=_dt.timezone.utc).timestamp()) + 14 * 3600


def snapshot_frame_with_version(spark: SparkSession, base_dir: str, first_month: str, last_month: str) -> DataFrame:
    """Snapshot rows of a range plus each row's chosen resource_version and billing period."""
    from ledgerline.operators import snapshot as SN
    from ledgerline.plans.monthly import customers_until, month_rates

    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    return SN.snapshot(priced_until(spark, base_dir, last_ord), customers_until(spark, base_dir, last_ord),
                       month_rates(spark, base_dir, first_ord, last_ord), first_ord, last_ord,
                       extra=["resource_version", "billing_period", "billing_period_unit"])


def unpriced_subscriptions_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                                 last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Snapshot rows without a usable EUR rate, for data-quality follow-up."""
    snaps = snapshot_frame(spark, base_dir, first_month, last_month)
    return (snaps.where(F.col("rate").isNull())
            .select("month", "entity", "id", "customer_id", "status", "currency_code", "total_arr"))


def approx_active_customers_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                                  last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Estimated distinct paying customers per month and site (HyperLogLog++, 1% relative error)."""
    snaps = _revenue(snapshot_frame(spark, base_dir, first_month, last_month))
    return (snaps.groupBy("month", "entity")
            .agg(F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers_estimate"),
                 F.count(F.lit(1)).alias("subscriptions")))


def approx_arr_quantiles_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                               last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Approximate median, 90th and 99th percentile of subscription ARR in EUR per month and site."""
    snaps = _revenue(snapshot_frame(spark, base_dir, first_month, last_month)).where(F.col("ARR_EUR").isNotNull())
    q = F.percentile_approx("ARR_EUR", [0.5, 0.9, 0.99], 10000)
    return (snaps.groupBy("month", "entity")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "entity", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# ----------------------------------------------------------------- comparison reports

def fx_effect_by_currency_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                                last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Currency effect on ARR per month and currency (major units)."""
    comp = comparison_frame(spark, base_dir, first_month, last_month).where(F.col("RX_result").isNotNull())
    return (comp.groupBy("month", "currency_code")
            .agg(F.count(F.lit(1)).alias("compared"), F.sum("RX_result").alias("rx_result"),
                 F.coalesce(F.sum("ARR_DIFF_EUR"), F.lit(0.0)).alias("arr_diff_eur")))


def arr_bridge_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                     last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Monthly ARR bridge over continuing subscriptions: previous ARR + FX + upsell + downsell = ARR now."""
    comp = comparison_frame(spark, base_dir, first_month, last_month)
    cont = comp.where(F.col("ARR_EUR").isNotNull() & F.col("ARR_EUR_PREV").isNotNull()
                      & F.col("RX_result").isNotNull() & F.col("ARR_DIFF_EUR").isNotNull())
    diff = F.col("ARR_DIFF_EUR")
    agg = cont.groupBy("month").agg(
        F.count(F.lit(1)).alias("continuing"), F.sum("ARR_EUR_PREV").alias("arr_prev"),
        F.sum("RX_result").alias("fx_effect"), F.sum(F.when(diff > 0, diff)).alias("upsell"),
        F.sum(F.when(diff < 0, diff)).alias("downsell"), F.sum("ARR_EUR").alias("arr_now"))
    grid = R.month_grid(spark, month_text_ordinal(first_month), month_text_ordinal(last_month)).select("month")
    cols = ["arr_prev", "fx_effect", "upsell", "downsell", "arr_now"]
    out = grid.join(agg, "month", "left").fillna(0, subset=["continuing"]).fillna(0.0, subset=cols)
    return out.select("month", F.col("continuing").cast("bigint").alias("continuing"), *cols)



MOVEMENT_COLUMNS = ["month", "entity", "arr_prev", "fx_effect", "new_arr", "expansion", "contraction",
                    "churned_arr", "arr_now", "new_subscriptions", "churned_subscriptions"]


def arr_movements(snaps: DataFrame, month_rates: DataFrame, grid: DataFrame) -> DataFrame:
    """Monthly ARR waterfall in EUR cents per (month, entity) from snapshots of consecutive months.

    A subscription counts in a month when it is revenue-bearing.  Previous ARR is valued at last month's rate; the currency effect
    revalues it at this month's rate of its currency; then continuing
    subscriptions split into expansion and contraction, subscriptions only
    present now are new and those only present last month are churned.  ARR that
    comes or goes because a currency has no rate in one of the months is
    ``unpriced_arr``, so ``arr_prev + fx_effect + new_arr + expansion + contraction
    + churned_arr + unpriced_arr = arr_now``.  Both sides are keyed by subscription (a full outer join),
    so no customer concentrates in one task.
    """
    from ledgerline.operators.snapshot import month_of_text

    counted = _revenue(snaps)
    now = counted.select(F.lit(True).alias("_is_now"), month_of_text("month").alias("month_ord"), "entity", "id",
                        F.col("ARR_EUR").alias("_now"))
    prev = counted.select(F.lit(True).alias("_was"), (month_of_text("month") + 1).alias("month_ord"), "entity", "id",
                         F.col("currency_code").alias("_prev_ccy"), F.col("total_arr").alias("_prev_arr"),
                         F.col("ARR_EUR").alias("_prev"))
    rates = month_rates.select("month_ord", F.col("currency_code").alias("_prev_ccy"), F.col("rate").alias("_rate_now"))
    prev = prev.join(rates, ["month_ord", "_prev_ccy"], "left")
    prev = prev.withColumn("_prev_at_now", F.coalesce(F.col("_prev_arr") * F.col("_rate_now"), F.col("_prev")))
    j = now.join(prev, ["month_ord", "entity", "id"], "full_outer")
    both = F.col("_now").isNotNull() & F.col("_prev").isNotNull()
    delta = F.col("_now") - F.col("_prev_at_now")
    agg = j.groupBy("month_ord", "entity").agg(
        F.sum("_prev").alias("arr_prev"),
        F.sum(F.when(both, F.col("_prev_at_now") - F.col("_prev"))).alias("fx_effect"),
        F.sum(F.when(F.col("_was").isNull(), F.col("_now"))).alias("new_arr"),
        F.sum(F.when(both & (delta > 0), delta)).alias("expansion"),
        F.sum(F.when(both & (delta < 0), delta)).alias("contraction"),
        F.sum(F.when(F.col("_is_now").isNull(), -F.col("_prev"))).alias("churned_arr"),
        F.sum(F.when(F.col("_was") & F.col("_is_now") & ~both, F.coalesce("_now", -F.col("_prev")))).alias("unpriced_arr"),
        F.sum("_now").alias("arr_now"),
        F.count(F.when(F.col("_was").isNull(), F.lit(1))).alias("new_subscriptions"),
        F.count(F.when(F.col("_is_now").isNull(), F.lit(1))).alias("churned_subscriptions"))
    sums = ["arr_prev", "fx_effect", "new_arr", "expansion", "contraction", "churned_arr", "unpriced_arr", "arr_now"]
    out = (grid.join(agg, ["month_ord", "entity"], "left")
           .fillna(0.0, subset=sums).fillna(0, subset=["new_subscriptions", "churned_subscriptions"]))
    return out.select("month", "entity", *sums, F.col("new_subscriptions").cast("bigint"),
                      F.col("churned_subscriptions").cast("bigint"))


def mrr_movements_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                        last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Monthly ARR waterfall per site: previous ARR, currency effect, new, expansion, contraction, churn."""
    from ledgerline.functions.time import ordinal_text
    from ledgerline.plans.monthly import month_rates
    from ledgerline.sources import tables

    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    snaps = snapshot_frame(spark, base_dir, ordinal_text(first_ord - 1), last_month)
    months = R.month_grid(spark, first_ord, last_ord).select("month_ord", "month")
    grid = (tables.site_zones(spark, base_dir).select("entity").distinct()
            .withColumn("month_ord", F.explode(F.sequence(F.lit(first_ord), F.lit(last_ord))))
            .join(F.broadcast(months), "month_ord"))
    movements = arr_movements(snaps, month_rates(spark, base_dir, first_ord, last_ord), grid)
    return movements.where(F.col("month") >= first_month)


def net_revenue_retention_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                                last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Net and gross ARR retention per month and site, from the ARR waterfall.

    Net retention keeps last month's subscriptions' ARR at this month
    (currency effect, expansion, contraction and churn included, new ARR
    excluded); gross retention counts only contraction and churn.  Both are
    null when there was no ARR last month.
    """
    moves = mrr_movements_month(spark, base_dir, first_month, last_month)
    prev = F.col("arr_prev")
    kept = prev + F.col("fx_effect") + F.col("expansion") + F.col("contraction") + F.col("churned_arr")
    return moves.select(
        "month", "entity", "arr_prev",
        F.when(prev != 0, kept / prev).alias("net_retention"),
        F.when(prev != 0, (prev + F.col("contraction") + F.col("churned_arr")) / prev).alias("gross_retention"))


def customer_cohort_arr(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                        last_month: str = DEFAULT_LAST_MONTH, history_start: str = DEFAULT_FIRST_MONTH) -> DataFrame:
    """Paying customers and their ARR per month and cohort, the month from ``history_start`` on they were first new.

    Customers whose start lies before the history, or was never seen, have a null cohort.
    """
    snaps = snapshot_frame(spark, base_dir, min(first_month, history_start), last_month)
    paying = F.col("status").isin(REVENUE_STATUSES)
    monthly = snaps.groupBy("month", "entity", "customer_id").agg(
        F.sum(F.when(paying, F.col("ARR_EUR"))).alias("arr"), F.max(paying).alias("paying"),
        F.max(F.col("customer_new") & (F.col("month") >= history_start)).alias("new"))
    # One row per month and customer is left, so a window holds no more rows than the history has months.
    joined = F.min(F.when(F.col("new"), F.col("month"))).over(Window.partitionBy("entity", "customer_id"))
    cohorts = monthly.withColumn("joined", joined).where(F.col("paying") & (F.col("month") >= first_month))
    return cohorts.groupBy("month", F.when(F.col("joined") <= F.col("month"), F.col("joined")).alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("arr"), F.lit(0.0)).alias("arr_eur"))


def arr_cube_month(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                   last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """ARR per month by site, billing country and plan, with every subtotal in one pass.

    A dimension that is summed over is null and has its flag set, which tells a total from an
    unknown country.  Rows are first combined per customer and plan, so that the subtotals, which
    copy each row once for every subset of dimensions, work on far fewer.
    """
    first_ord, last_ord = month_text_ordinal(first_month), month_text_ordinal(last_month)
    customers = customers_until(spark, base_dir, last_ord).select(
        "entity", "id", "updated_at", "updated_epoch", "resource_version", F.col("billing_address.country").alias("country"))
    known = monthly_state(customers, ["entity", "id"], first_ord, last_ord).select(
        ordinal_to_month("month_ord").alias("month"), "entity", F.col("id").alias("customer_id"), "country")
    sold = (_revenue(snapshot_frame(spark, base_dir, first_month, last_month)).groupBy("month", "entity", "customer_id", "plan_id")
            .agg(F.count("*").alias("n"), F.sum("ARR_EUR").alias("arr")))
    rows = sold.join(known, ["month", "entity", "customer_id"], "left").withColumn("customer", F.struct("entity", "customer_id"))
    month, dimensions = F.col("month"), [F.col("entity"), F.col("country"), F.col("plan_id")]
    subsets = [[month, *chosen] for n in range(4) for chosen in combinations(dimensions, n)]
    return rows.groupingSets(subsets, month, *dimensions).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in (
            ("entity", "all_entities"), ("country", "all_countries"), ("plan_id", "all_plans"))],
        F.sum("n").alias("subscriptions"), F.countDistinct("customer").alias("customers"),
        F.coalesce(F.sum("arr"), F.lit(0.0)).alias("arr_eur"))
