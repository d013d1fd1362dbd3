"""Pricing of subscription versions.

One row per distinct version (entity, id, resource_version): the value of its
distinct add-on lines, the chosen coupon (the smallest applied coupon id whose
same-site catalogue entry is active), the discount, the subscription value and
the monthly recurring revenue before and after discount, in cents.

The plan uses a single shuffle: applied coupons are exploded in place, matched
against the broadcast catalogue, and folded back together with the removal of
repeated copies in one aggregation by version key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import pricing as P
from ledgerline.operators.normalize import catalog_entries

VERSION_KEY = ["entity", "id", "resource_version"]

# Version columns carried next to the pricing result (used by the monthly snapshot).
CARRIED = ["customer_id", "plan_id", "status", "currency_code", "updated_epoch", "updated_at", "started_at",
           "current_term_start", "current_term_end", "deleted", "plan_amount", "billing_period",
           "billing_period_unit"]

#: All that pricing reads of a localized version.
PRICED_FROM = [*VERSION_KEY, *CARRIED, "landed_at", "addons", "coupons"]

PRICED_HISTORY_COLUMNS = ["entity", "id", "resource_version", "customer_id", "status", "currency_code",
                          "updated_epoch", "plan_amount", "billing_period", "billing_period_unit", "coupon_id",
                          "discount_type", "apply_on", "discount_percentage", "discount_amount",
                          "total_addon_value", "total_plan_value", "total_discount_value",
                          "total_subscription_value", "total_mrr", "total_mrr_discount"]


def price_versions(localized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price every distinct version of localized subscription rows (copies allowed in the input)."""
    entries = catalog_entries(catalog)
    active = (entries.where(F.col("status") == "active")
                               .select(F.col("entity").alias("_a_entity"), F.col("id").alias("_a_id")))
    rows = localized.select(*VERSION_KEY, *CARRIED, "landed_at",
                            P.distinct_line_amount("addons").alias("total_addon_value"),
                            F.explode_outer(F.col("coupons.coupon_id")).alias("_applied"))
    rows = rows.join(active, (F.col("entity") == F.col("_a_entity")) & (F.col("_applied") == F.col("_a_id")),
                     "left")
    payload = F.struct(*[F.col(c) for c in CARRIED + ["total_addon_value"]])
    versions = (rows.groupBy(*VERSION_KEY)
                .agg(F.max_by(payload, F.col("landed_at")).alias("_v"),
                     F.min(F.when(F.col("_a_id").isNotNull(), F.col("_applied"))).alias("coupon_id"),
                     F.min("landed_at").alias("first_landed_at")))
    versions = versions.select(*VERSION_KEY, "_v.*", "coupon_id", "first_landed_at")

    terms = (entries.select(
        F.col("entity").alias("_t_entity"), F.col("id").alias("_t_id"), "discount_type", "apply_on",
        "discount_percentage", "discount_amount"))
    priced = versions.join(terms, (F.col("entity") == F.col("_t_entity")) & (F.col("coupon_id") == F.col("_t_id")),
                           "left").drop("_t_entity", "_t_id")
    priced = priced.withColumn("total_plan_value", P.plan_value())
    priced = priced.withColumn("total_discount_value", P.discount_value())
    priced = priced.withColumn("total_subscription_value",
                               F.col("total_plan_value") - F.col("total_discount_value"))
    return priced.withColumns({"total_mrr": P.monthly_value("total_plan_value"),
                               "total_mrr_discount": P.monthly_value("total_subscription_value")})
