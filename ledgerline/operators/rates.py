"""Exchange rates: payload unpivot, clean daily series, newest quotes and month-end rates.

Payloads quote units of currency per EUR.  Conversions use the inverse, EUR
per unit.  The rate tables are small dimensions (currencies x days), so they
are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import ordinal_start, ordinal_to_month

BASE_CURRENCY = "EUR"


def unpivot_rates(payloads: DataFrame) -> DataFrame:
    """One row per payload and non-null map entry: (currency_code, date, base, rate, fetched_at)."""
    exploded = payloads.select(F.col("date").try_cast("date").alias("date"), "base", "fetched_at",
                               F.explode("rates").alias("currency_code", "rate"))
    return (exploded.where(F.col("rate").isNotNull())
            .select("currency_code", "date", "base", "rate", "fetched_at"))


def rate_series(raw_rates: DataFrame) -> DataFrame:
    """One quote per (currency, date), from that date's most recently fetched payload; EUR excluded."""
    quotes = (raw_rates.where(F.col("currency_code") != BASE_CURRENCY)
              .groupBy("currency_code", "date")
              .agg(F.max_by("rate", "fetched_at").alias("quote")))
    return quotes.withColumn("eur_per_unit", F.try_divide(F.lit(1.0), F.col("quote")))


def latest_rates(raw_rates: DataFrame) -> DataFrame:
    """Newest quote per currency: latest date, then latest fetch of that date (not inverted)."""
    newest = (raw_rates.groupBy("currency_code")
              .agg(F.max_by(F.struct("rate", "fetched_at", "date"), F.struct("date", "fetched_at")).alias("_q")))
    return newest.select("currency_code", F.col("_q.date").alias("date"), F.col("_q.rate").alias("rate"),
                         F.col("_q.fetched_at").alias("fetched_at"))


def month_grid(spark: SparkSession, first_ord: int, last_ord: int) -> DataFrame:
    """One row per month ordinal of the range with its text, start and next start."""
    return (spark.range(first_ord, last_ord + 1).select(F.col("id").cast("int").alias("month_ord"))
            .withColumns({"month": ordinal_to_month("month_ord"),
                          "month_start": ordinal_start("month_ord"),
                          "month_end": ordinal_start(F.col("month_ord") + 1)}))


def month_end_rates(spark: SparkSession, series: DataFrame, first_ord: int, last_ord: int) -> DataFrame:
    """Rate each month converts with: the inverted quote dated the 1st of the next month, plus EUR = 1."""
    months = F.broadcast(month_grid(spark, first_ord, last_ord)
                         .select("month_ord", "month", F.to_date("month_end").alias("rate_date")))
    feed = (series.join(months, series["date"] == months["rate_date"], "inner")
            .select("month_ord", "month", "currency_code", "rate_date", F.col("eur_per_unit").alias("rate")))
    base = months.select("month_ord", "month", F.lit(BASE_CURRENCY).alias("currency_code"), "rate_date",
                         F.lit(1.0).alias("rate"))
    return feed.unionByName(base)


def manual_month_rates(spark: SparkSession, overrides: DataFrame, first_ord: int, last_ord: int) -> DataFrame:
    """Caller-supplied EUR-per-unit rates for every month of the range; EUR = 1 unless overridden."""
    months = F.broadcast(month_grid(spark, first_ord, last_ord).select("month_ord", "month"))
    given = overrides.select("currency_code", "rate")
    eur = (spark.range(1).select(F.lit(BASE_CURRENCY).alias("currency_code"), F.lit(1.0).alias("rate"))
           .join(given, "currency_code", "left_anti"))
    per_month = given.unionByName(eur).withColumn(
        "month_ord", F.explode(F.sequence(F.lit(first_ord), F.lit(last_ord))))
    return per_month.join(months, "month_ord").select("month_ord", "month", "currency_code", "rate")
