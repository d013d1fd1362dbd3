"""Latest-state jobs: newest live version per key, rebuilt from full raw history.

A key deleted in any version is purged together with all its versions.  Child
tables keep only the lines of the parent's chosen version, so lines removed
in later versions disappear.  ``latest_tables`` rebuilds every latest table
found in a raw zone and replaces each wholly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import normalize as N
from ledgerline.operators import rates as R
from ledgerline.operators.versions import newest_per_key, purge_deleted, validity
from ledgerline.plans import history as H
from ledgerline.sources import tables
from ledgerline.sources.sinks import overwrite_table, read_back, run_together, write_and_read
from ledgerline.sources.warehouse import Warehouse, list_subfolders

PARENT_KEY = ["entity", "id"]
ORDER = ["updated_epoch", "resource_version", "landed_at"]

# How each raw table is keyed: (parent raw table, column holding the parent id,
# one row per parent?).  A raw table missing here cannot be resolved.
CHILD_TABLES = {
    "addons": ("subscriptions", "subscription_id", False),
    "coupons": ("subscriptions", "subscription_id", False),
    "one_off_fees": ("subscriptions", "subscription_id", False),
    "contract_term": ("subscriptions", "subscription_id", True),
    "billing_address": ("customers", "customer_id", True),
    "contacts": ("customers", "customer_id", False),
    "balances": ("customers", "customer_id", False),
}
PARENT_TABLES = ["subscriptions", "customers"]
RATE_TABLE = "exchange_rates"

# Names of the latest tables as published.
LATEST_NAMES = {
    "subscriptions": "latest_subscriptions", "customers": "latest_customers", "addons": "latest_addons",
    "coupons": "latest_applied_coupons", "one_off_fees": "latest_one_off_fees",
    "contract_term": "latest_contract_terms", "billing_address": "latest_billing_addresses",
    "contacts": "latest_contacts", "balances": "latest_balances", RATE_TABLE: "latest_rates",
}


def latest_parents(raw: DataFrame, history: bool = False) -> DataFrame:
    """Newest live version per (entity, id): purge and pick in one aggregation.

    With ``history=True`` every live version is kept instead (one per update
    instant), with deleted keys still purged.
    """
    if history:
        return live_version_history(raw)
    return newest_per_key(raw, PARENT_KEY, ORDER, deleted="deleted")


def chosen_versions(raw: DataFrame) -> DataFrame:
    """The newest live version of every parent by its key alone, so scans and shuffles carry no other columns."""
    return latest_parents(raw.select([c for c in raw.columns if c in [*PARENT_KEY, *ORDER, "deleted"]]))


def latest_children(raw_child: DataFrame, parents: DataFrame, parent_col: str, one_per_parent: bool) -> DataFrame:
    """Child lines of exactly each parent's chosen version; identical lines once."""
    chosen = parents.select(F.col("entity"), F.col("id").alias(parent_col),
                            F.col("resource_version").alias("parent_version"))
    lines = raw_child.join(chosen, ["entity", parent_col, "parent_version"], "left_semi")
    if one_per_parent:
        return newest_per_key(lines, ["entity", parent_col], order=["parent_version"])
    return lines.distinct()


def live_version_history(raw: DataFrame) -> DataFrame:
    """All versions of live subscriptions, one per (entity, id, updated_epoch): the greatest resource_version."""
    live = purge_deleted(raw, PARENT_KEY)
    one = newest_per_key(live, ["entity", "id", "updated_epoch"], order=["resource_version", "landed_at"])
    return one.drop("landed_at")


# ----------------------------------------------------------------- jobs over the input tables

def _overwrite_and_read(spark, df: DataFrame, path: str) -> DataFrame:
    return write_and_read(spark, df, path, mode="overwrite", partition_by=())


def latest_subscriptions(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Latest state of every live subscription, replacing the stored table wholly."""
    wh = warehouse or Warehouse.fresh(spark, "latest")
    raw = N.raw_subscriptions(H.localized_subscriptions(spark, base_dir))
    return _overwrite_and_read(spark, latest_parents(raw), wh.path("latest_subscriptions"))


def latest_customers(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Latest state of every live customer, replacing the stored table wholly."""
    wh = warehouse or Warehouse.fresh(spark, "latest")
    raw = N.raw_customers(H.localized_customers(spark, base_dir))
    return _overwrite_and_read(spark, latest_parents(raw), wh.path("latest_customers"))


def _latest_child(spark, base_dir, child: str, warehouse) -> DataFrame:
    wh = warehouse or Warehouse.fresh(spark, "latest")
    parent_table, parent_col, single = CHILD_TABLES[child]
    if parent_table == "subscriptions":
        loc = H.localized_subscriptions(spark, base_dir)
        parents = chosen_versions(N.raw_subscriptions(loc))
        raw_child = (N.raw_applied_coupons(loc, tables.coupon_catalog(spark, base_dir)) if child == "coupons"
                     else N.SUBSCRIPTION_CHILDREN[child](loc))
    else:
        loc = H.localized_customers(spark, base_dir)
        parents = chosen_versions(N.raw_customers(loc))
        raw_child = N.CUSTOMER_CHILDREN[child](loc)
    out = latest_children(raw_child, parents, parent_col, single)
    return _overwrite_and_read(spark, out, wh.path(LATEST_NAMES[child]))


def latest_addons(spark, base_dir, warehouse=None):
    """Current add-on lines of every live subscription."""
    return _latest_child(spark, base_dir, "addons", warehouse)


def latest_applied_coupons(spark, base_dir, warehouse=None):
    """Current applied coupons of every live subscription."""
    return _latest_child(spark, base_dir, "coupons", warehouse)


def latest_one_off_fees(spark, base_dir, warehouse=None):
    """Current one-off fee lines of every live subscription."""
    return _latest_child(spark, base_dir, "one_off_fees", warehouse)


def latest_contract_terms(spark, base_dir, warehouse=None):
    """Current contract term of every live subscription whose newest version has one."""
    return _latest_child(spark, base_dir, "contract_term", warehouse)


def latest_billing_addresses(spark, base_dir, warehouse=None):
    """Current billing address of every live customer whose newest version has one."""
    return _latest_child(spark, base_dir, "billing_address", warehouse)


def latest_contacts(spark, base_dir, warehouse=None):
    """Current contacts of every live customer."""
    return _latest_child(spark, base_dir, "contacts", warehouse)


def latest_balances(spark, base_dir, warehouse=None):
    """Current balances of every live customer."""
    return _latest_child(spark, base_dir, "balances", warehouse)


def latest_rates(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Newest quote per currency from the rate payloads, replacing the stored table wholly."""
    wh = warehouse or Warehouse.fresh(spark, "latest")
    out = R.latest_rates(R.unpivot_rates(tables.rate_feed(spark, base_dir)))
    return _overwrite_and_read(spark, out, wh.path("latest_rates"))


def subscription_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated version history of live subscriptions."""
    return live_version_history(N.raw_subscriptions(H.localized_subscriptions(spark, base_dir)))


def subscription_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval [valid_from, valid_to) of every distinct subscription version.

    Intervals of one subscription chain without gaps: each ends where the next
    version (by update time, then resource version) starts; the newest is open.
    """
    from ledgerline.functions.time import epoch_to_local
    from ledgerline.operators.joins import with_zone
    from ledgerline.operators.versions import distinct_versions

    feed = H.landed_subscriptions(spark, base_dir).select(
        "entity", "id", "resource_version", "status", "deleted",
        F.col("updated_at").alias("updated_epoch"), "landed_at")
    versions = validity(distinct_versions(feed))
    zoned = with_zone(versions, tables.site_zones(spark, base_dir))
    return zoned.select(
        "entity", "id", "resource_version", "status", "deleted",
        F.col("updated_epoch").alias("valid_from_epoch"), F.col("next_epoch").alias("valid_to_epoch"),
        epoch_to_local("updated_epoch", "tz").alias("valid_from"),
        epoch_to_local("next_epoch", "tz").alias("valid_to"),
        F.col("next_epoch").isNull().alias("is_current"))


# ----------------------------------------------------------------- rebuild from a raw zone

def rebuild_latest(spark: SparkSession, raw_dir: str, wh: Warehouse) -> DataFrame:
    """Rebuild every latest table from the raw tables found under ``raw_dir``.

    Raises ``ValueError`` for a raw table whose key is unknown.  Each latest
    table is replaced wholly and registered as ``latest_*`` in the warehouse
    database.  Parent tables are written first and their stored copy drives
    the child tables, so full history is resolved once per parent.  Returns
    (table_name, row_count) per written table.
    """
    found = list_subfolders(spark, raw_dir)
    unknown = [t for t in found if t not in PARENT_TABLES and t not in CHILD_TABLES and t != RATE_TABLE]
    if unknown:
        raise ValueError(f"raw tables with unknown key: {unknown}")
    missing = [t for t in found if t in CHILD_TABLES and CHILD_TABLES[t][0] not in found]
    if missing:
        raise ValueError(f"raw tables without their parent table: {missing}")

    def write_latest(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        run_together([lambda df=df, name=name: overwrite_table(df, wh.path(LATEST_NAMES[name]))
                      for name, df in frames.items()])
        out = {}
        for name in frames:
            target = LATEST_NAMES[name]
            spark.sql(f"DROP TABLE IF EXISTS {wh.table(target)}")
            spark.catalog.createTable(wh.table(target), path=wh.path(target), source="parquet")
            out[name] = spark.table(wh.table(target))
        return out

    stored = write_latest({name: latest_parents(H.read_raw(spark, raw_dir, name))
                           for name in PARENT_TABLES if name in found})
    children = {}
    for name in [t for t in CHILD_TABLES if t in found]:
        parent_table, parent_col, single = CHILD_TABLES[name]
        children[name] = latest_children(H.read_raw(spark, raw_dir, name), stored[parent_table], parent_col,
                                         single)
    if RATE_TABLE in found:
        children[RATE_TABLE] = R.latest_rates(read_back(spark, f"{raw_dir}/{RATE_TABLE}"))
    stored.update(write_latest(children))
    counts = [(LATEST_NAMES[name], df.count()) for name, df in stored.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def latest_tables(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild every latest table from the warehouse's raw history; a warehouse without any gets all landed input first."""
    from ledgerline.sources.sinks import append_raw

    wh = warehouse or Warehouse.fresh(spark, "latest-tables")
    raw_dir = wh.raw_dir()
    if list_subfolders(spark, raw_dir):
        return rebuild_latest(spark, raw_dir, wh)
    H.write_subscription_tables(spark, H.localized_subscriptions(spark, base_dir),
                                tables.coupon_catalog(spark, base_dir), raw_dir)
    H.write_customer_tables(spark, H.localized_customers(spark, base_dir), raw_dir)
    append_raw(R.unpivot_rates(tables.rate_feed(spark, base_dir)), f"{raw_dir}/{RATE_TABLE}", partition_by=())
    return rebuild_latest(spark, raw_dir, wh)


LATEST_IN_EUR_COLUMNS = ["entity", "id", "customer_id", "status", "currency_code", "rate", "total_plan_value",
                         "total_mrr", "total_mrr_discount", "total_plan_value_EUR", "MRR_EUR", "MRR_discount_EUR",
                         "ARR_EUR", "ARR_discount_EUR"]


def latest_in_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest live subscriptions priced and converted to EUR at the newest known rates.

    The newest live version is chosen first and only those versions are
    priced, so the cost follows the number of subscriptions, not of versions.
    """
    from ledgerline.operators.pricing import PRICED_FROM, price_versions

    loc = H.localized_subscriptions(spark, base_dir).select(*PRICED_FROM)
    newest = newest_per_key(loc, PARENT_KEY, ORDER, deleted="deleted")
    priced = price_versions(newest, tables.coupon_catalog(spark, base_dir))
    quotes = R.latest_rates(R.unpivot_rates(tables.rate_feed(spark, base_dir)))
    per_unit = (quotes.select(
        "currency_code", F.try_divide(F.lit(1.0), F.col("rate")).alias("_latest_rate")))
    j = priced.join(per_unit, "currency_code", "left")
    rate = F.when(F.col("currency_code") == R.BASE_CURRENCY, F.lit(1.0)).otherwise(F.col("_latest_rate"))
    j = j.withColumn("rate", rate)
    return j.withColumns({
        "total_plan_value_EUR": F.col("total_plan_value") * F.col("rate"),
        "MRR_EUR": F.col("total_mrr") * F.col("rate"),
        "MRR_discount_EUR": F.col("total_mrr_discount") * F.col("rate"),
        "ARR_EUR": (F.col("total_mrr") * 12) * F.col("rate"),
        "ARR_discount_EUR": (F.col("total_mrr_discount") * 12) * F.col("rate"),
    }).select(*LATEST_IN_EUR_COLUMNS)
