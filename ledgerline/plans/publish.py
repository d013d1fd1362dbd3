"""Publish written outputs in the catalogue so analysts can query them by name in SQL.

Latest tables are registered unpartitioned; the monthly tables are registered
with their ``month`` partitions discovered from storage.  Months written later
through :func:`ledgerline.sources.sinks.replace_months` register themselves,
and months written by other tools appear after another ``publish`` (which
recovers partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import latest as L
from ledgerline.plans import monthly as M
from ledgerline.sources.warehouse import Warehouse, path_exists

MONTHLY_TABLES = ["monthly_snapshot", "monthly_processed"]


def register(spark: SparkSession, wh: Warehouse, name: str, partitioned: bool) -> None:
    """Create or replace the catalogue entry ``name`` over the table stored at ``wh.path(name)``."""
    table = wh.table(name)
    if partitioned and spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{wh.path(name)}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def publish(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register every latest and monthly table found in the warehouse; one row per table.

    ``row_count`` is counted through SQL and ``partition_count`` is the number
    of month partitions (0 for unpartitioned tables).
    """
    rows = []
    for name in L.LATEST_NAMES.values():
        if path_exists(spark, wh.path(name)):
            register(spark, wh, name, partitioned=False)
            rows.append((name, spark.sql(f"SELECT count(*) FROM {wh.table(name)}").first()[0], 0))
    for name in MONTHLY_TABLES:
        if path_exists(spark, wh.path(name)):
            register(spark, wh, name, partitioned=True)
            count = spark.sql(f"SELECT count(*) FROM {wh.table(name)}").first()[0]
            parts = spark.sql(f"SHOW PARTITIONS {wh.table(name)}").count()
            rows.append((name, count, parts))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, partition_count int")


def publish_tables(spark: SparkSession, base_dir: str, first_month: str = M.DEFAULT_FIRST_MONTH,
                   last_month: str = M.DEFAULT_LAST_MONTH, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the latest tables and the monthly history of a range, then publish them all."""
    wh = warehouse or Warehouse.fresh(spark, "publish")
    L.latest_tables(spark, base_dir, wh)
    M.comparison_backfill(spark, base_dir, first_month, last_month, wh)
    return publish(spark, wh)
