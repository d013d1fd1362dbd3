"""Declared schemas of landed records and the column lists that type them.

Landed files are read with these schemas, never inferred, so a sparse column
cannot change type between files.  Fields missing from a file come back as
typed nulls; fields not declared here are passed through by
:func:`ledgerline.operators.evolve.conform`.
"""

from __future__ import annotations

import functools

from pyspark.sql import types as T

ADDON = "struct<id:string,object:string,quantity:bigint,unit_price:bigint,amount:bigint>"
CONTRACT_TERM = ("struct<id:string,status:string,billing_cycle:string,action_at_term_end:string,object:string,"
                 "contract_start:bigint,contract_end:bigint,created_at:bigint>")
EVENT_FEE = "struct<id:string,on_event:string,quantity:bigint,charge_once:boolean>"
CHARGED_FEE = "struct<id:string,last_charged_at:bigint>"
APPLIED_COUPON = "struct<coupon_id:string,object:string,apply_till:bigint,applied_count:bigint>"
SHIPPING_ADDRESS = "struct<company:string,line1:string,city:string,country:string,object:string>"

SUBSCRIPTION_DDL = ", ".join([
    "id string", "entity string", "customer_id string", "plan_id string",
    "plan_quantity bigint", "plan_unit_price bigint", "plan_amount bigint", "setup_fee bigint", "mrr bigint",
    "billing_period double", "billing_period_unit string", "status string",
    "currency_code string", "base_currency_code string",
    "current_term_start bigint", "current_term_end bigint", "next_billing_at bigint", "created_at bigint",
    "started_at bigint", "activated_at bigint", "updated_at bigint",
    "cancelled_at double", "due_since double", "start_date bigint", "pause_date double", "resume_date double",
    "deleted boolean", "resource_version bigint", "object string", "created_from_ip string",
    "auto_collection string", "cf_account_id string", "cf_account_name string", "po_number string",
    "invoice_notes string", "has_scheduled_changes boolean", "total_dues bigint",
    f"addons array<{ADDON}>", f"contract_term {CONTRACT_TERM}",
    f"event_based_addons array<{EVENT_FEE}>", f"charged_event_based_addons array<{CHARGED_FEE}>",
    f"coupons array<{APPLIED_COUPON}>", "coupon string", f"shipping_address {SHIPPING_ADDRESS}",
    "landed_at timestamp",
])

BILLING_ADDRESS_FIELDS = ["first_name", "last_name", "company", "email", "line1", "line2", "line3", "city",
                          "state_code", "state", "country", "zip", "phone", "validation_status", "object"]
CONTACT = ("struct<id:string,first_name:string,last_name:string,email:string,phone:string,object:string,"
           "enabled:boolean>")
BALANCE = ("struct<currency_code:string,balance_currency_code:string,promotional_credits:bigint,"
           "excess_payments:bigint,refundable_credits:bigint,unbilled_charges:bigint,object:string>")

CUSTOMER_DDL = ", ".join([
    "id string", "entity string", "first_name string", "last_name string", "company string", "email string",
    "phone string", "vat_number string", "vat_number_validated_time double",
    "business_customer_without_vat_number string", "deleted boolean", "auto_collection string",
    "taxability string", "preferred_currency_code string", "consolidated_invoicing string",
    "relationship string", "use_default_hierarchy_settings string", "parent_account_access string",
    "child_account_access string", "cf_holding_id string",
    "promotional_credits double", "refundable_credits double", "excess_payments double", "unbilled_charges double",
    "created_at bigint", "updated_at bigint", "resource_version bigint", "object string",
    "billing_address struct<" + ",".join(f"{f}:string" for f in BILLING_ADDRESS_FIELDS) + ">",
    f"contacts array<{CONTACT}>", f"balances array<{BALANCE}>",
    "landed_at timestamp",
])

COUPON_DDL = ("id string, entity string, name string, discount_type string, discount_percentage double, "
              "discount_amount bigint, apply_on string, status string, duration_type string, plan_ids array<string>, "
              "created_at bigint, updated_at bigint, valid_till bigint")

RATE_PAYLOAD_DDL = "date string, base string, rates map<string,double>, fetched_at timestamp"

INVOICE_PAGE_DDL = ("page_id bigint, entity string, resource string, fetched_at timestamp, "
                    "request_offset string, http_status int, body string")

# One invoice as it appears inside an API page.  Scalars are read as text and
# typed afterwards so that one odd value cannot void a whole page.
INVOICE_FIELDS = ["id", "customer_id", "subscription_id", "recurring", "status", "date", "due_date",
                  "updated_at", "total", "amount_paid", "amount_due", "currency_code", "deleted",
                  "object", "resource_version"]
INVOICE_ELEMENT_JSON = ("struct<invoice:struct<" + ",".join(f"{f}:string" for f in INVOICE_FIELDS)
                        + ",line_items:array<string>>>")
INVOICE_LINE_JSON = "struct<id:string,entity_type:string,entity_id:string,description:string,quantity:string,amount:string>"

# Epoch columns that become local wall-clock time in raw history.
SUBSCRIPTION_EPOCHS = ["current_term_start", "current_term_end", "next_billing_at", "created_at",
                       "started_at", "activated_at", "updated_at", "cancelled_at", "due_since",
                       "start_date", "pause_date", "resume_date"]
CUSTOMER_EPOCHS = ["vat_number_validated_time", "created_at", "updated_at"]
CUSTOMER_CREDITS = ["promotional_credits", "refundable_credits", "excess_payments", "unbilled_charges"]
CUSTOMER_JSON_TEXT = ["consolidated_invoicing", "relationship", "use_default_hierarchy_settings",
                      "parent_account_access", "child_account_access", "cf_holding_id"]

@functools.cache
def struct_type(ddl: str) -> T.StructType:
    """Parse a DDL schema (needs an active session; parsed once per process)."""
    return T.StructType.fromDDL(ddl)


def subscription_schema() -> T.StructType:
    return struct_type(SUBSCRIPTION_DDL)


def customer_schema() -> T.StructType:
    return struct_type(CUSTOMER_DDL)


# Raw (normalised) column order.
RAW_SUBSCRIPTION_COLUMNS = [
    ("id", "string"), ("entity", "string"), ("customer_id", "string"), ("plan_id", "string"),
    ("plan_quantity", "bigint"), ("plan_unit_price", "bigint"), ("plan_amount", "bigint"),
    ("setup_fee", "bigint"), ("mrr", "bigint"), ("billing_period", "int"), ("billing_period_unit", "string"),
    ("status", "string"), ("currency_code", "string"), ("base_currency_code", "string"),
] + [(c, "timestamp_ntz") for c in SUBSCRIPTION_EPOCHS] + [
    ("updated_epoch", "bigint"), ("deleted", "boolean"), ("resource_version", "bigint"), ("object", "string"),
    ("created_from_ip", "string"), ("auto_collection", "string"), ("cf_account_id", "string"),
    ("cf_account_name", "string"), ("po_number", "string"), ("invoice_notes", "string"), ("coupon", "string"),
    ("has_scheduled_changes", "boolean"), ("addons_quantity", "bigint"), ("addons_amount", "bigint"),
    ("landed_at", "timestamp"),
]

RAW_CUSTOMER_COLUMNS = [
    ("id", "string"), ("entity", "string"), ("first_name", "string"), ("last_name", "string"),
    ("company", "string"), ("email", "string"), ("phone", "string"), ("vat_number", "string"),
    ("vat_number_validated_time", "timestamp_ntz"), ("business_customer_without_vat_number", "boolean"),
    ("deleted", "boolean"), ("auto_collection", "string"), ("taxability", "string"),
    ("preferred_currency_code", "string"),
] + [(c, "string") for c in CUSTOMER_JSON_TEXT] + [(c, "bigint") for c in CUSTOMER_CREDITS] + [
    ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"), ("updated_epoch", "bigint"),
    ("resource_version", "bigint"), ("object", "string"), ("landed_at", "timestamp"),
]
