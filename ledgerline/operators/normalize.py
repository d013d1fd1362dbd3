"""Normalisation of landed nested records into typed raw history tables.

Each landed subscription or customer version becomes one flat raw row, and
its nested lists and objects become child rows stamped with the parent's
keys: ``(subscription_id | customer_id, entity, updated_at, updated_epoch,
parent_version)``.  Everything is a projection or an ``explode`` inside the
row, so normalisation needs no shuffle except the broadcast coupon lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas as S
from ledgerline.functions.casts import to_flag, to_whole_int
from ledgerline.functions.pricing import sum_field
from ledgerline.functions.time import epoch_seconds, epoch_to_local
from ledgerline.operators.evolve import conform, unknown_columns
from ledgerline.operators.joins import with_zone
from ledgerline.sources.invoices import parse_invoices



def _local(c: str) -> Column:
    return epoch_to_local(c, "tz")


def extract_child(df: DataFrame, field: str, parent_keys: dict[str, str], child_fields: list[str],
                  position: str | None = None) -> DataFrame:
    """One row per element of a nested list (or per non-null nested object) stamped with parent keys.

    ``parent_keys`` maps output names to parent columns; they win over child
    fields of the same name.  A null or empty list gives no row.  ``position`` names a
    column for the element's 0-based place in the list.
    """
    dtype = dict(df.dtypes)[field]
    parents = [F.col(src).alias(dst) for dst, src in parent_keys.items()]
    if dtype.startswith("array"):
        place = position or "_place"
        rows = df.select(*parents, F.posexplode(field).alias(place, "_child")).withColumn(place, F.col(place).cast("int"))
    else:
        rows = df.where(F.col(field).isNotNull()).select(*parents, F.col(field).alias("_child"))
    kept = [f for f in child_fields if f not in parent_keys]
    return rows.select(*parent_keys, *([position] if position else []), *[F.col(f"_child.{f}").alias(f) for f in kept])


# ---------------------------------------------------------------- subscriptions

def localize_subscriptions(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Landed subscription rows typed for raw history, nested fields still attached.

    Epochs become local wall-clock time of the row's site (``tz`` is kept for
    child tables), ``updated_epoch`` keeps the update instant in seconds and
    ``billing_period`` becomes an integer.  Add-on totals are summed per row.
    """
    df = with_zone(conform(feed, S.subscription_schema()), zones)
    df = df.withColumn("updated_epoch", epoch_seconds("updated_at"))
    df = df.withColumns({c: _local(c) for c in S.SUBSCRIPTION_EPOCHS})
    return df.withColumns({
        "billing_period": to_whole_int("billing_period", "int"),
        "addons_quantity": sum_field("addons", "quantity"),
        "addons_amount": sum_field("addons", "amount"),
    })


def raw_subscriptions(localized: DataFrame) -> DataFrame:
    """Flat raw subscriptions: declared columns, then undeclared landed fields as text."""
    extra = [c for c in unknown_columns(localized, S.subscription_schema())
             if c not in {"tz", "updated_epoch", "addons_quantity", "addons_amount"}]
    return localized.select(*[F.col(c).cast(t).alias(c) for c, t in S.RAW_SUBSCRIPTION_COLUMNS], *extra)


def _sub_parent() -> list[Column]:
    return [F.col("id").alias("subscription_id"), F.col("entity"), F.col("updated_at"),
            F.col("updated_epoch"), F.col("resource_version").alias("parent_version")]


SUB_PARENT = ["subscription_id", "entity", "updated_at", "updated_epoch", "parent_version"]


def raw_addons(localized: DataFrame) -> DataFrame:
    """One row per add-on line (repeats kept); null or empty lists give none."""
    return (localized.select(*_sub_parent(), F.explode("addons").alias("_line"))
            .select(*SUB_PARENT, *[F.col(f"_line.{f}").alias(f)
                                   for f in ["id", "object", "quantity", "unit_price", "amount"]]))


def raw_contract_terms(localized: DataFrame) -> DataFrame:
    """The flattened contract term of each version that has one, with that version's own keys."""
    ct = "contract_term"
    return (localized.where(F.col(ct).isNotNull())
            .select(*_sub_parent(),
                    *[F.col(f"{ct}.{f}").alias(f) for f in ["id", "status", "billing_cycle",
                                                            "action_at_term_end", "object"]],
                    *[epoch_to_local(F.col(f"{ct}.{f}"), "tz").alias(f)
                      for f in ["contract_start", "contract_end", "created_at"]]))


def raw_one_off_fees(localized: DataFrame) -> DataFrame:
    """Event-based (``fee_kind='event'``) and already-charged (``'charged'``) fee lines in one table."""
    event = (localized.select(*_sub_parent(), F.explode("event_based_addons").alias("_f"))
             .select(*SUB_PARENT, F.lit("event").alias("fee_kind"), F.col("_f.id").alias("id"),
                     F.col("_f.on_event").alias("on_event"), F.col("_f.quantity").alias("quantity"),
                     F.col("_f.charge_once").alias("charge_once"),
                     F.lit(None).cast("timestamp_ntz").alias("last_charged_at")))
    charged = (localized.select(*_sub_parent(), "tz", F.explode("charged_event_based_addons").alias("_f"))
               .select(*SUB_PARENT, F.lit("charged").alias("fee_kind"), F.col("_f.id").alias("id"),
                       F.lit(None).cast("string").alias("on_event"), F.lit(None).cast("bigint").alias("quantity"),
                       F.lit(None).cast("boolean").alias("charge_once"),
                       epoch_to_local(F.col("_f.last_charged_at"), "tz").alias("last_charged_at")))
    return event.unionByName(charged)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One coupon catalogue row per (entity, id); repeated rows are copies."""
    return catalog.dropDuplicates(["entity", "id"])


def raw_applied_coupons(localized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Applied coupons per version, enriched with the same site's catalogue entry (left join)."""
    cat = (catalog_entries(catalog).select(
        F.col("entity").alias("_c_entity"), F.col("id").alias("_c_id"),
        F.col("name").alias("coupon_name"), "discount_type", "discount_percentage", "discount_amount",
        "apply_on", "status", "duration_type", F.to_json("plan_ids").alias("plan_ids"),
        F.col("created_at").alias("_c_created"), F.col("updated_at").alias("_c_updated"),
        F.col("valid_till").alias("_c_valid_till")))
    applied = localized.select(*_sub_parent(), "tz", F.explode("coupons").alias("_c"))
    joined = applied.join(cat, (F.col("entity") == F.col("_c_entity")) & (F.col("_c.coupon_id") == F.col("_c_id")),
                          "left")
    return joined.select(
        *SUB_PARENT, F.col("_c.coupon_id").alias("id"),
        epoch_to_local(F.col("_c.apply_till"), "tz").alias("apply_till"),
        F.col("_c.applied_count").alias("applied_count"),
        "coupon_name", "discount_type", "discount_percentage", "discount_amount", "apply_on", "status",
        "duration_type", "plan_ids",
        epoch_to_local(F.col("_c_created"), "tz").alias("coupon_created_at"),
        epoch_to_local(F.col("_c_updated"), "tz").alias("coupon_updated_at"),
        epoch_to_local(F.col("_c_valid_till"), "tz").alias("valid_till"))


def shipping_and_dues(feed: DataFrame) -> DataFrame:
    """Per-version shipping address and total dues, which raw subscriptions leave out."""
    df = conform(feed, S.subscription_schema(), keep_unknown=False)
    return (df.where(F.col("shipping_address").isNotNull() | F.col("total_dues").isNotNull())
            .select(F.col("id").alias("subscription_id"), "entity",
                    epoch_seconds("updated_at").alias("updated_epoch"), "total_dues",
                    F.col("shipping_address.company").alias("ship_company"),
                    F.col("shipping_address.line1").alias("ship_line1"),
                    F.col("shipping_address.city").alias("ship_city"),
                    F.col("shipping_address.country").alias("ship_country")))


LOCAL_TIME_REPORT = ["updated_at", "created_at", "current_term_start", "current_term_end", "cancelled_at",
                     "pause_date"]


def local_times(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Landed subscription epochs as each site's local wall-clock time."""
    df = with_zone(feed.select("id", "entity", "resource_version", "landed_at", *LOCAL_TIME_REPORT), zones)
    return df.select("id", "entity", "resource_version", "landed_at",
                     *[_local(c).alias(c) for c in LOCAL_TIME_REPORT])


# ---------------------------------------------------------------- customers

def localize_customers(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Landed customer rows typed for raw history, nested fields still attached."""
    df = with_zone(conform(feed, S.customer_schema()), zones)
    df = df.withColumn("updated_epoch", epoch_seconds("updated_at"))
    df = df.withColumns({c: _local(c) for c in S.CUSTOMER_EPOCHS})
    df = df.withColumns({c: to_whole_int(c) for c in S.CUSTOMER_CREDITS})
    return df.withColumn("business_customer_without_vat_number", to_flag("business_customer_without_vat_number"))


def raw_customers(localized: DataFrame) -> DataFrame:
    extra = [c for c in unknown_columns(localized, S.customer_schema()) if c not in {"tz", "updated_epoch"}]
    return localized.select(*[F.col(c).cast(t).alias(c) for c, t in S.RAW_CUSTOMER_COLUMNS], *extra)


def _cus_parent() -> list[Column]:
    return [F.col("id").alias("customer_id"), F.col("entity"), F.col("updated_at"),
            F.col("updated_epoch"), F.col("resource_version").alias("parent_version")]


CUS_PARENT = ["customer_id", "entity", "updated_at", "updated_epoch", "parent_version"]


def raw_billing_addresses(localized: DataFrame) -> DataFrame:
    return (localized.where(F.col("billing_address").isNotNull())
            .select(*_cus_parent(), *[F.col(f"billing_address.{f}").alias(f) for f in S.BILLING_ADDRESS_FIELDS]))


def raw_contacts(localized: DataFrame) -> DataFrame:
    fields = ["id", "first_name", "last_name", "email", "phone", "object", "enabled"]
    return (localized.select(*_cus_parent(), F.explode("contacts").alias("_c"))
            .select(*CUS_PARENT, *[F.col(f"_c.{f}").alias(f) for f in fields]))


def raw_balances(localized: DataFrame) -> DataFrame:
    fields = ["currency_code", "balance_currency_code", "promotional_credits", "excess_payments",
              "refundable_credits", "unbilled_charges", "object"]
    return (localized.select(*_cus_parent(), F.explode("balances").alias("_b"))
            .select(*CUS_PARENT, *[F.col(f"_b.{f}").alias(f) for f in fields]))


SUBSCRIPTION_CHILDREN = {
    "addons": raw_addons,
    "contract_term": raw_contract_terms,
    "one_off_fees": raw_one_off_fees,
}
CUSTOMER_CHILDREN = {
    "billing_address": raw_billing_addresses,
    "contacts": raw_contacts,
    "balances": raw_balances,
}


def subscription_tables(localized: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """All raw tables derived from one batch of landed subscriptions."""
    out = {"subscriptions": raw_subscriptions(localized)}
    out.update({name: fn(localized) for name, fn in SUBSCRIPTION_CHILDREN.items()})
    out["coupons"] = raw_applied_coupons(localized, catalog)
    return out


def customer_tables(localized: DataFrame) -> dict[str, DataFrame]:
    """All raw tables derived from one batch of landed customers."""
    out = {"customers": raw_customers(localized)}
    out.update({name: fn(localized) for name, fn in CUSTOMER_CHILDREN.items()})
    return out


# ---------------------------------------------------------------- invoices

def localize_invoices(elements: DataFrame, zones: DataFrame) -> DataFrame:
    """Invoice elements typed for raw history, invoice lines still attached; elements without an invoice are left out."""
    parsed = with_zone(parse_invoices(elements).where("invoice is not null"), zones).drop("record")
    flat = parsed.select("*", *[F.col(f"invoice.{f}").alias(f) for f in S.INVOICE_FIELDS])
    return flat.withColumns({
        "lines": F.transform("invoice.line_items", lambda text: F.from_json(text, S.INVOICE_LINE_JSON)),
        "updated_epoch": epoch_seconds("updated_at"),
        **{c: _local(c) for c in ("updated_at", "date", "due_date")},
        **{c: F.col(c).try_cast("bigint") for c in ("total", "amount_paid", "amount_due", "resource_version")},
        **{c: F.col(c).try_cast("boolean") for c in ("deleted", "recurring")},
    })


def raw_invoices(localized: DataFrame) -> DataFrame:
    """Flat raw invoices: one row per list element, with its page and place."""
    return localized.select(
        "page_id", "position", "entity", F.col("id").alias("invoice_id"), "customer_id", "subscription_id", "status", "recurring",
        "currency_code", F.col("date").alias("invoice_date"), "due_date", "updated_at", "updated_epoch", "total", "amount_paid",
        "amount_due", "deleted", "resource_version", "object", F.size("lines").alias("line_item_count"), "fetched_at")


def raw_invoice_lines(localized: DataFrame) -> DataFrame:
    """One row per invoice line, stamped with its invoice's page, place and keys."""
    copied = ["customer_id", "subscription_id", "status", "currency_code"]
    keys = {"page_id": "page_id", "position": "position", "entity": "entity", "invoice_id": "id", **{c: c for c in copied},
            "invoice_date": "date", "updated_at": "updated_at", "updated_epoch": "updated_epoch"}
    lines = extract_child(localized, "lines", keys, ["id", "entity_type", "entity_id", "description", "quantity", "amount"], "line_position")
    first = ["page_id", "position", "line_position"]
    return lines.select(*first, *[c for c in keys if c not in first], F.col("id").alias("line_id"), "entity_type", "entity_id", "description",
                        *[F.col(c).try_cast("bigint").alias(c) for c in ("quantity", "amount")])
