"""Data-quality views of the landed subscription feed: late versions and repeated downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_date_of
from ledgerline.operators.versions import earliest_later
from ledgerline.sources import tables


def late_versions(feed: DataFrame) -> DataFrame:
    """Versions that first landed after some newer version of the same subscription had landed.

    Copies are folded per version first (map-side); the earliest landing among
    newer versions is then found per 30-day update bucket and across buckets
    (see :func:`ledgerline.operators.versions.earliest_later`).
    """
    versions = (feed.groupBy("entity", "id", "resource_version")
                .agg(F.max("updated_at").alias("updated_epoch"), F.min("landed_at").alias("first_landed_at")))
    marked = earliest_later(versions, "first_landed_at", "newer_landed_at")
    return (marked.where(F.col("newer_landed_at") < F.col("first_landed_at"))
            .select("entity", "id", "resource_version", "updated_epoch", "first_landed_at", "newer_landed_at"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription versions that landed after a newer version of the same subscription."""
    return late_versions(tables.subscription_feed(spark, base_dir))


def landing_repeats(feed: DataFrame) -> DataFrame:
    """Per site and UTC landing day: rows landed, distinct versions, same-day repeats, versions seen before."""
    daily = (feed.withColumn("landing_date", utc_date_of("landed_at"))
             .groupBy("entity", "landing_date", "id", "resource_version")
             .agg(F.count(F.lit(1)).alias("_rows")))
    first_day = Window.partitionBy("entity", "id", "resource_version")
    daily = daily.withColumn("_seen_before", F.min("landing_date").over(first_day) < F.col("landing_date"))
    out = (daily.groupBy("entity", "landing_date")
           .agg(F.sum("_rows").alias("landed_rows"), F.count(F.lit(1)).alias("versions"),
                F.sum(F.col("_seen_before").cast("bigint")).alias("seen_before")))
    return out.select("entity", "landing_date", F.col("landed_rows").cast("bigint").alias("landed_rows"),
                      "versions", (F.col("landed_rows") - F.col("versions")).cast("bigint").alias("same_day_repeats"),
                      F.col("seen_before").cast("bigint").alias("seen_before"))


def repeated_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many landed subscription rows per site and day were repeats of already landed versions."""
    return landing_repeats(tables.subscription_feed(spark, base_dir))
