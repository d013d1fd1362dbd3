"""How long customers stay: unbroken periods of paid service, and survival since the first month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.pricing import REVENUE_STATUSES
from ledgerline.functions.time import epoch_seconds, epoch_to_local, month_text_ordinal
from ledgerline.operators.joins import with_zone
from ledgerline.operators.versions import distinct_versions, merge_spans, validity
from ledgerline.plans.history import landed_subscriptions
from ledgerline.plans.monthly import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, snapshot_frame
from ledgerline.sources import tables

#: Parts in which a customer's subscriptions are merged before all of them are.
PARTS = 64


def service_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's unbroken periods of paid service, over all its subscriptions and their versions.

    A version serves while it is in force, live and within its term.  Spans are merged for each
    subscription, then for parts of a customer's subscriptions and last for the customer, so that
    no task holds all versions of a reseller.
    """
    feed = landed_subscriptions(spark, base_dir).select(
        "entity", "id", "customer_id", "status", "deleted", "current_term_start", "current_term_end",
        F.col("updated_at").alias("updated_epoch"), "resource_version", "landed_at")
    span_end = F.when(F.col("next_epoch").isNull(), F.col("term_end")).otherwise(F.least("term_end", "next_epoch"))
    served = (validity(distinct_versions(feed))
              .where(F.col("status").isin(REVENUE_STATUSES) & ~F.coalesce("deleted", F.lit(False)))
              .withColumns({"term_start": epoch_seconds("current_term_start"), "term_end": epoch_seconds("current_term_end")})
              .where("term_start is not null and term_end is not null")
              .select("entity", "customer_id", "id", F.greatest("term_start", "updated_epoch").alias("start"), span_end.alias("end"))
              .where("start < end"))
    customer = ["entity", "customer_id"]
    single = merge_spans(served, [*customer, "id"])
    parts = merge_spans(single.withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS))), [*customer, "part"])
    spells = merge_spans(parts, customer).select(
        *customer, F.row_number().over(Window.partitionBy(*customer).orderBy("start")).alias("spell"),
        F.col("start").alias("spell_start"), F.col("end").alias("spell_end"))
    # A customer has few spells, and each of its subscriptions' spans lies in one of them.
    counted = (single.join(spells, customer).where("start >= spell_start and start < spell_end")
               .groupBy(*customer, "spell", "spell_start", "spell_end").agg(F.countDistinct("id").alias("subscriptions")))
    return with_zone(counted, tables.site_zones(spark, base_dir)).select(
        *customer, "spell", epoch_to_local("spell_start", "tz").alias("spell_start"), epoch_to_local("spell_end", "tz").alias("spell_end"),
        (F.col("spell_end") - F.col("spell_start")).alias("seconds"), "subscriptions")


def survival(times: DataFrame) -> DataFrame:
    """Survival by group and month from one row per customer: ``entity``, ``months`` observed, and whether it ``churned``.

    Customers that have not churned count as at risk for as long as they were observed.
    """
    ended = times.groupBy("entity", "months").agg(F.count("*").alias("left"), F.count_if("churned").alias("churned"))
    every = ended.groupBy("entity").agg(F.max("months").alias("last")).select(
        "entity", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("months"))
    later = Window.partitionBy("entity").orderBy(F.desc("months"))
    until = Window.partitionBy("entity").orderBy("months")
    return (every.join(ended, ["entity", "months"], "left")
            .select("entity", "months", F.sum(F.coalesce("left", F.lit(0))).over(later).alias("at_risk"),
                    F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"))
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(until)))


def customer_survival(spark: SparkSession, base_dir: str, first_month: str = DEFAULT_FIRST_MONTH,
                      last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Share of each site's new customers that remain after every number of months since their first.

    A customer is observed until the first month in which it has churned or, without one, until the
    last month in which it has a subscription.
    """
    month = F.col("ordinal")
    snapshots = snapshot_frame(spark, base_dir, first_month, last_month).select(
        "entity", "customer_id", "customer_new", "customer_churn",
        (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1 - month_text_ordinal(first_month)).alias("ordinal"))
    seen = (snapshots.groupBy("entity", "customer_id").agg(
        F.min(F.when(F.col("customer_new"), month)).alias("first"), F.max(month).alias("last"),
        F.collect_set(F.when(F.col("customer_churn"), month)).alias("churns")).where("first is not null"))
    churn = F.array_min(F.filter("churns", lambda m: m >= F.col("first")))
    return survival(seen.select("entity", (F.coalesce(churn, F.col("last")) - F.col("first")).alias("months"),
                                churn.isNotNull().alias("churned")))
