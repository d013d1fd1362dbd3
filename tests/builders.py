"""Builders of small input folders for tests.

All records built here are made up for the tests: ids, amounts, names and
dates are invented to exercise one rule at a time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerline import schemas as S

COUPON_DDL = ("id string, entity string, name string, invoice_name string, discount_type string, "
              "discount_percentage double, discount_amount bigint, currency_code string, duration_type string, "
              "duration_month bigint, apply_on string, apply_discount_on string, status string, "
              "plan_constraint string, addon_constraint string, plan_ids array<string>, addon_ids array<string>, "
              "valid_till bigint, max_redemptions bigint, redemptions bigint, created_at bigint, updated_at bigint, "
              "archived_at bigint, resource_version bigint, object string")


def epoch(text: str) -> int:
    """'2021-03-10' or '2021-03-10 12:00:00' (UTC) -> epoch seconds."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return int(dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc).timestamp())


def landed(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def _frame(spark: SparkSession, rows: list[dict], ddl: str):
    schema = T.StructType.fromDDL(ddl)
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def subscription(**kw) -> dict:
    """A subscription version with defaults for the fields a test does not care about."""
    row = {"entity": "eu", "plan_id": "plan", "status": "active", "currency_code": "EUR", "object": "subscription",
           "billing_period": 1.0, "billing_period_unit": "month", "deleted": False}
    row.update(kw)
    upd = row["updated_at"]
    row.setdefault("created_at", upd)
    row.setdefault("resource_version", upd * 1000)
    row.setdefault("landed_at", dt.datetime.fromtimestamp(upd + 6 * 3600, dt.timezone.utc))
    return row


def customer(**kw) -> dict:
    row = {"entity": "eu", "object": "customer", "deleted": False}
    row.update(kw)
    upd = row["updated_at"]
    row.setdefault("created_at", upd)
    row.setdefault("resource_version", upd * 1000)
    row.setdefault("landed_at", dt.datetime.fromtimestamp(upd + 6 * 3600, dt.timezone.utc))
    return row


def coupon(**kw) -> dict:
    row = {"entity": "eu", "name": kw.get("id"), "duration_type": "forever", "status": "active",
           "apply_on": "invoice_amount", "object": "coupon", "created_at": epoch("2020-01-01"),
           "updated_at": epoch("2020-01-01"), "resource_version": 1}
    row.update(kw)
    return row


def write_inputs(spark: SparkSession, folder: str, subscriptions: list[dict], customers: list[dict] = (),
                 coupons: list[dict] = (), rates: list[dict] = (), zones: dict | None = None,
                 cursors: list[dict] = (), overrides: list[dict] = (), pages: list[dict] = ()) -> str:
    """Write the input tables of a data folder; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    zones = zones or {"eu": "UTC", "us": "America/New_York", "uk": "Europe/London"}
    tables = {
        "subscription_feed": _frame(spark, list(subscriptions), S.SUBSCRIPTION_DDL),
        "customer_feed": _frame(spark, list(customers), S.CUSTOMER_DDL),
        "coupon_catalog": _frame(spark, list(coupons), COUPON_DDL),
        "rate_feed": _frame(spark, list(rates), S.RATE_PAYLOAD_DDL),
        "site_zones": _frame(spark, [{"entity": e, "timezone": z} for e, z in zones.items()],
                             "entity string, timezone string"),
        "sync_cursors": _frame(spark, list(cursors), "entity string, endpoint string, cursor bigint"),
        "rate_overrides": _frame(spark, list(overrides), "currency_code string, rate double"),
        "invoice_pages": _frame(spark, list(pages), S.INVOICE_PAGE_DDL),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rate_payload(day: str, quotes: dict, fetched: str | None = None) -> dict:
    return {"date": day, "base": "EUR", "rates": quotes, "fetched_at": landed(fetched or f"{day} 06:00:00")}
