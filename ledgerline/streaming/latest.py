"""The latest state of every subscription, kept by a stream.

The stream's state holds, per subscription, its newest version and whether any version was
deleted.  Each micro-batch updates the state and writes only the subscriptions it touched to a
change log, in a partition of its own that a replay replaces.  There is no watermark: a version or
a deletion counts however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import normalize as N
from ledgerline.operators.versions import VERSION_ORDER, newest_per_key
from ledgerline.sources import tables
from ledgerline.sources.sinks import BATCH_COLUMN, read_back
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import file_stream, run_available, write_batch_partition

KEY = ["entity", "id"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_states(versions: DataFrame) -> DataFrame:
    """Per subscription its newest version and ``removed``: whether any version was deleted."""
    payload = [c for c in versions.columns if c not in KEY]
    return (versions.groupBy(*KEY)
            .agg(F.max_by(F.struct(*payload), F.struct(*VERSION_ORDER)).alias("newest"),
                 F.max(F.coalesce("deleted", F.lit(False))).alias("removed"))
            .select(*KEY, "newest.*", "removed"))


def follow_latest(spark: SparkSession, source: str, changes: str, checkpoint: str, zones: DataFrame,
                  max_files_per_trigger: int | None = None) -> None:
    """Bring the change log up to date with the landed subscription files that are new (one run).

    The state is kept on the executors' disks and saved under ``checkpoint``.  Its number of
    partitions is that of the session's shuffles in the first run.
    """
    landed = file_stream(spark, source, spark.read.parquet(source).schema, "parquet", max_files_per_trigger)
    states = newest_states(N.raw_subscriptions(N.localize_subscriptions(landed, zones)))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        run_available(states, lambda batch, number: write_batch_partition(batch, changes, number, partition_by=()),
                      checkpoint, output_mode="update")
    finally:
        spark.conf.set(STATE_STORE, before)


def current_states(spark: SparkSession, changes: str) -> DataFrame:
    """The live subscriptions of a change log, each as its last change left it."""
    last = newest_per_key(read_back(spark, changes), KEY, order=[BATCH_COLUMN])
    return last.where("not removed").drop("removed", BATCH_COLUMN)


def latest_state_stream(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest state of every live subscription, from a stream that reads each landed file once.

    Running it again with the same warehouse processes only files that arrived since.
    """
    wh = warehouse or Warehouse.fresh(spark, "latest-stream")
    changes = wh.path("subscription_changes")
    follow_latest(spark, tables.table_path(base_dir, "subscription_feed"), changes, wh.path("_checkpoints/subscription_changes"),
                  tables.site_zones(spark, base_dir), max_files_per_trigger)
    return current_states(spark, changes)
