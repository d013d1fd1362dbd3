"""Table sinks: append-only raw history, wholly replaced tables and month partitions.

Paths are plain Hadoop paths (local, HDFS or object store).  Raw history is
Snappy Parquet partitioned by ``entity``; latest tables are replaced wholly;
monthly outputs are partitioned by ``month=yyyy-MM`` and replaced one month at
a time through catalogue tables, so that a month whose new result is empty is
emptied too (dynamic partition overwrite alone would leave it in place).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.warehouse import path_exists


def run_together(writes: Sequence[Callable[[], object]], max_parallel: int = 4) -> list:
    """Run independent Spark writes as concurrent jobs; returns their results in order.

    Each write is its own Spark job; submitting them from separate threads lets
    the scheduler overlap them when a single write does not occupy every core.
    The first failure is raised after all submitted writes have finished.
    """
    if len(writes) <= 1:
        return [w() for w in writes]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]


#: Partition of raw history that holds one run's rows; readers drop it.
BATCH_COLUMN = "batch_id"


def new_batch_id() -> int:
    """A new id for a batch run: negative, since streams count theirs up from 0."""
    return -time.time_ns()


def append_raw(df: DataFrame, path: str, partition_by: Sequence[str] = ("entity",), batch: int | None = None) -> None:
    """Append rows to a raw history table, under a batch of their own if it is partitioned."""
    if partition_by:
        df = df.withColumn(BATCH_COLUMN, F.lit(batch or new_batch_id()).cast("bigint"))
        partition_by = (BATCH_COLUMN, *partition_by)
    writer = df.write.mode("append").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table's content wholly."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
              merge_schema: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table; ``columns`` restores the column order partitioning moved.

    With ``schema`` (the written DataFrame's schema) a table that received no
    rows reads back as empty instead of failing schema inference.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "append",
                   partition_by: Sequence[str] = ("entity",)) -> DataFrame:
    """Write ``df`` (append or overwrite) and return the stored rows in ``df``'s column order."""
    if mode == "append":
        append_raw(df, path, partition_by)
    else:
        overwrite_table(df, path, partition_by)
    return read_back(spark, path, df.columns, schema=df.schema)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_month_table(spark: SparkSession, table: str, path: str, df: DataFrame,
                       partition_col: str = "month") -> None:
    """Register a Parquet table partitioned by ``partition_col`` at ``path``, with the months stored there."""
    if spark.catalog.tableExists(table):
        return
    data_cols = [f for f in df.schema.fields if f.name != partition_col]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}, `{partition_col}` string) "
              f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")


def stored_months(spark: SparkSession, table: str) -> set[str]:
    """Months that have a partition in the table; none if there is no such table."""
    if not spark.catalog.tableExists(table):
        return set()
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()}


def replace_months(spark: SparkSession, df: DataFrame, table: str, path: str, months: Iterable[str],
                   partition_col: str = "month") -> None:
    """Replace the listed month partitions of ``table`` with the rows of ``df``; others stay as they are.

    One dynamic overwrite writes the months that have rows and notes which they
    were.  Listed months that are stored but got none are emptied.
    """
    months = sorted(set(months))
    ensure_month_table(spark, table, path, df, partition_col)
    before = stored_months(spark, table)
    data_cols = [c for c in spark.table(table).columns if c != partition_col]
    types = dict(spark.table(table).dtypes)
    written = Observation()
    rows = df.where(F.col(partition_col).isin(months)).select(*data_cols, partition_col)
    (rows.observe(written, F.collect_set(partition_col).alias("months"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    for month in sorted((set(months) & before) - set(written.get["months"])):
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION (`{partition_col}` = '{month}') "
                  f"SELECT {', '.join(f'CAST(NULL AS {types[c]}) AS `{c}`' for c in data_cols)} WHERE false")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def read_months(spark: SparkSession, table: str, months: Iterable[str], partition_col: str = "month") -> DataFrame:
    """The rows of the listed months, read by partition filter (pruned at planning time)."""
    return spark.table(table).where(F.col(partition_col).isin(sorted(set(months))))
