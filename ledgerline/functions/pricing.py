"""Pricing rules of one subscription version, as column expressions.

Money stays in cents of the subscription's currency.  Note that the
``*_discount`` measures are revenue *after* discount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_STATUSES = ["active", "non_renewing"]
CHURN_STATUSES = ["non_renewing", "cancelled"]
LIVE_STATUSES = ["active", "future"]


def distinct_line_amount(lines: str = "addons") -> Column:
    """Sum of ``amount`` over the distinct lines of an array of add-on structs.

    Identical lines count once and null amounts are ignored; the result is null
    when the list is null, empty or holds no amount.  Evaluated inside the row,
    so it needs no shuffle.
    """
    amounts = F.transform(F.array_distinct(F.col(lines)), lambda line: line["amount"])
    total = F.aggregate(amounts, F.lit(None).cast("bigint"),
                        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x))
    return total.cast("double")


def sum_field(lines: str, field: str) -> Column:
    """Sum of one field over all elements (repeats included), ignoring nulls; null when none."""
    return F.aggregate(F.col(lines), F.lit(None).cast("bigint"),
                       lambda acc, x: F.when(x[field].isNull(), acc)
                       .otherwise(F.coalesce(acc, F.lit(0)) + x[field]))


def plan_value(plan_amount="plan_amount", addon_value="total_addon_value") -> Column:
    """Plan plus add-ons; a null plan zeroes the add-ons too."""
    pa, av = F.col(plan_amount), F.col(addon_value)
    return F.when(pa.isNull(), F.lit(0.0)).otherwise((pa + F.coalesce(av, F.lit(0))).cast("double"))


def discount_value() -> Column:
    """Discount of the chosen coupon, in cents.

    percentage on invoice_amount -> plan value * pct / 100; percentage on
    each_specified_item -> plan amount * pct / 100; fixed_amount -> the amount;
    anything else or missing -> 0.
    """
    pct = F.col("discount_percentage")
    value = (F.when((F.col("discount_type") == "percentage") & (F.col("apply_on") == "invoice_amount"),
                    F.col("total_plan_value") * pct / 100)
             .when((F.col("discount_type") == "percentage") & (F.col("apply_on") == "each_specified_item"),
                   F.coalesce(F.col("plan_amount"), F.lit(0)).cast("double") * pct / 100)
             .when(F.col("discount_type") == "fixed_amount", F.col("discount_amount").cast("double")))
    return F.coalesce(value, F.lit(0.0))


def monthly_value(value: str) -> Column:
    """Monthly share of a value billed every ``billing_period`` units.

    Unit 'month' divides by the period, any other unit by period * 12; a null
    or zero period gives 0.
    """
    bp = F.col("billing_period")
    v = F.col(value)
    return (F.when(bp.isNull() | (bp == 0), F.lit(0.0))
            .when(F.col("billing_period_unit") == "month", v / bp)
            .otherwise(v / (bp.cast("double") * 12)))
