"""Readers for the input tables of a billing data folder.

A data folder holds one Parquet table per input: ``subscription_feed``,
``customer_feed``, ``invoice_pages``, ``coupon_catalog``, ``rate_feed``,
``rate_overrides``, ``sync_cursors`` and ``site_zones``.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ["subscription_feed", "customer_feed", "invoice_pages", "coupon_catalog", "rate_feed",
                "rate_overrides", "sync_cursors", "site_zones"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def subscription_feed(spark, base_dir):
    return read_table(spark, base_dir, "subscription_feed")


def customer_feed(spark, base_dir):
    return read_table(spark, base_dir, "customer_feed")


def invoice_pages(spark, base_dir):
    return read_table(spark, base_dir, "invoice_pages")


def coupon_catalog(spark, base_dir):
    return read_table(spark, base_dir, "coupon_catalog")


def rate_feed(spark, base_dir):
    return read_table(spark, base_dir, "rate_feed")


def rate_overrides(spark, base_dir):
    return read_table(spark, base_dir, "rate_overrides")


def sync_cursors(spark, base_dir):
    return read_table(spark, base_dir, "sync_cursors")


def site_zones(spark, base_dir):
    return read_table(spark, base_dir, "site_zones")
