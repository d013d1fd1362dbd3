"""Raw-history jobs: normalise landed subscriptions and customers into raw tables.

Each job takes a data folder (``base_dir``) holding the input tables and,
optionally, the folder of the raw zone; without one it writes under a fresh
folder in the session's shared folder.  Jobs append to raw history and return
the written table read back, so the result is exactly what landed in storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas as S
from ledgerline.operators import normalize as N
from ledgerline.operators.evolve import conform
from ledgerline.session import new_run_dir
from ledgerline.sources import tables
from ledgerline.sources.sinks import BATCH_COLUMN, append_raw, new_batch_id, read_back, run_together, write_and_read
from ledgerline.sources.warehouse import list_subfolders


def landed_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed subscription versions: declared fields in their declared types, others as text."""
    return conform(tables.subscription_feed(spark, base_dir), S.subscription_schema())


def landed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(tables.customer_feed(spark, base_dir), S.customer_schema())


def localized_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed subscriptions typed for raw history, nested fields attached."""
    return N.localize_subscriptions(landed_subscriptions(spark, base_dir),
                                    tables.site_zones(spark, base_dir))


def localized_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.localize_customers(landed_customers(spark, base_dir), tables.site_zones(spark, base_dir))


def _empty_raw(spark: SparkSession, name: str) -> DataFrame | None:
    """The raw subscription or customer table of this name without rows, for its columns."""
    def rows(schema) -> DataFrame:
        return spark.createDataFrame([], schema)

    zones = rows("entity string, timezone string")
    if name in ("subscriptions", "coupons", *N.SUBSCRIPTION_CHILDREN):
        return N.subscription_tables(N.localize_subscriptions(rows(S.subscription_schema()), zones), rows(S.COUPON_DDL))[name]
    if name in ("customers", *N.CUSTOMER_CHILDREN):
        return N.customer_tables(N.localize_customers(rows(S.customer_schema()), zones))[name]
    return None


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw table without its batch column; a table that never got a row is empty."""
    path = f"{raw_dir}/{name}"
    if not list_subfolders(spark, path) and (empty := _empty_raw(spark, name)) is not None:
        return empty
    return read_back(spark, path).drop(BATCH_COLUMN)


RAW_SUB_COLUMNS = [c for c, _ in S.RAW_SUBSCRIPTION_COLUMNS]
RAW_CUS_COLUMNS = [c for c, _ in S.RAW_CUSTOMER_COLUMNS]


def _append_and_read(spark, df: DataFrame, path: str) -> DataFrame:
    return write_and_read(spark, df, path)


def _append_all(frames: dict[str, DataFrame], raw_dir: str) -> dict[str, str]:
    paths = {name: f"{raw_dir}/{name}" for name in frames}
    batch = new_batch_id()
    run_together([lambda df=df, path=paths[name]: append_raw(df, path, batch=batch) for name, df in frames.items()])
    return paths


def write_subscription_tables(spark: SparkSession, localized: DataFrame, catalog: DataFrame,
                              raw_dir: str) -> dict[str, str]:
    """Append raw subscriptions and their four child tables (as concurrent jobs); returns table -> path."""
    return _append_all(N.subscription_tables(localized, catalog), raw_dir)


def write_customer_tables(spark: SparkSession, localized: DataFrame, raw_dir: str) -> dict[str, str]:
    """Append raw customers and their three child tables (as concurrent jobs); returns table -> path."""
    return _append_all(N.customer_tables(localized), raw_dir)


def normalize_subscriptions(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Normalise every landed subscription version into the five raw subscription tables.

    Returns raw ``subscriptions`` as written: one row per landed row (copies
    kept), epochs in site-local time, nested fields moved to child tables.
    """
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    localized = localized_subscriptions(spark, base_dir)
    paths = write_subscription_tables(spark, localized, tables.coupon_catalog(spark, base_dir), raw_dir)
    return read_back(spark, paths["subscriptions"], RAW_SUB_COLUMNS,
                     schema=N.raw_subscriptions(localized).schema)


def normalize_customers(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Normalise every landed customer version into the four raw customer tables."""
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    localized = localized_customers(spark, base_dir)
    paths = write_customer_tables(spark, localized, raw_dir)
    return read_back(spark, paths["customers"], RAW_CUS_COLUMNS, schema=N.raw_customers(localized).schema)


def _child(spark, base_dir, name, raw_dir, build) -> DataFrame:
    raw_dir = raw_dir or new_run_dir(spark, "raw")
    return _append_and_read(spark, build(), f"{raw_dir}/{name}")


def raw_addons(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw add-on history: one row per add-on line of every landed version."""
    return _child(spark, base_dir, "addons", raw_dir,
                  lambda: N.raw_addons(localized_subscriptions(spark, base_dir)))


def raw_contract_terms(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw contract-term history: the term of every landed version that has one."""
    return _child(spark, base_dir, "contract_term", raw_dir,
                  lambda: N.raw_contract_terms(localized_subscriptions(spark, base_dir)))


def raw_one_off_fees(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw one-off fee history: event-based and charged fee lines in one table."""
    return _child(spark, base_dir, "one_off_fees", raw_dir,
                  lambda: N.raw_one_off_fees(localized_subscriptions(spark, base_dir)))


def raw_applied_coupons(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw applied-coupon history enriched with the same site's catalogue entry."""
    return _child(spark, base_dir, "coupons", raw_dir,
                  lambda: N.raw_applied_coupons(localized_subscriptions(spark, base_dir),
                                                tables.coupon_catalog(spark, base_dir)))


def raw_billing_addresses(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw billing-address history of every landed customer version that has one."""
    return _child(spark, base_dir, "billing_address", raw_dir,
                  lambda: N.raw_billing_addresses(localized_customers(spark, base_dir)))


def raw_contacts(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw contact history: one row per contact of every landed customer version."""
    return _child(spark, base_dir, "contacts", raw_dir,
                  lambda: N.raw_contacts(localized_customers(spark, base_dir)))


def raw_balances(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Raw balance history: one row per currency balance of every landed customer version."""
    return _child(spark, base_dir, "balances", raw_dir,
                  lambda: N.raw_balances(localized_customers(spark, base_dir)))


def shipping_and_dues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optional per-version shipping address and total dues (not written by default)."""
    return N.shipping_and_dues(landed_subscriptions(spark, base_dir))


def epoch_to_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed subscription epochs as local wall-clock time of each row's site."""
    return N.local_times(landed_subscriptions(spark, base_dir), tables.site_zones(spark, base_dir))
