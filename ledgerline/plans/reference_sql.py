"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each constant is a complete query over the input tables registered as views
under their own names (``subscription_feed``, ``customer_feed``,
``invoice_pages``, ``coupon_catalog``, ``rate_feed``, ``rate_overrides``,
``sync_cursors``, ``site_zones``).  They follow each job's definition
directly (per-month joins and row numbers instead of the jobs' one-pass
plans), so agreement between the two is a real check.  Parameters are the
jobs' defaults: month 2021-03, range 2020-01..2022-12, run date 2023-01-01.
Instants are returned as UTC wall-clock values.
"""

from __future__ import annotations

import re

MONTH = "2021-03"
FIRST, LAST = "2020-01", "2022-12"
RUN_DAY_BEFORE_EPOCH = 1672444800  # 2022-12-31 00:00 UTC, the day before the default run date

SUB_EPOCHS = ["current_term_start", "current_term_end", "next_billing_at", "created_at", "started_at",
              "activated_at", "updated_at", "cancelled_at", "due_since", "start_date", "pause_date", "resume_date"]


def _loc(expr: str, tz: str = "z.timezone") -> str:
    """Epoch seconds -> local wall-clock time; null beyond +-9,223,372,036 s."""
    e = f"CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN abs({e}) <= 9223372036 THEN timezone({tz}, to_timestamp(trunc({e}))) END)"


def _utc(expr: str) -> str:
    return f"timezone('UTC', {expr})"


# ----------------------------------------------------------------- raw history

RAW_SUBSCRIPTIONS_SELECT = f"""
SELECT f.id, f.entity, f.customer_id, f.plan_id, f.plan_quantity, f.plan_unit_price, f.plan_amount, f.setup_fee,
       f.mrr, CAST(trunc(f.billing_period) AS INTEGER) AS billing_period, f.billing_period_unit, f.status,
       f.currency_code, f.base_currency_code,
       {", ".join(f"{_loc('f.' + c)} AS {c}" for c in SUB_EPOCHS)},
       f.updated_at AS updated_epoch, f.deleted, f.resource_version, f."object", f.created_from_ip,
       f.auto_collection, f.cf_account_id, f.cf_account_name, f.po_number, f.invoice_notes, f.coupon,
       f.has_scheduled_changes,
       CAST(list_sum(list_transform(f.addons, lambda x: x.quantity)) AS BIGINT) AS addons_quantity,
       CAST(list_sum(list_transform(f.addons, lambda x: x.amount)) AS BIGINT) AS addons_amount,
       {_utc('f.landed_at')} AS landed_at
FROM subscription_feed f LEFT JOIN site_zones z ON z.entity = f.entity"""

NORMALIZE_SUBSCRIPTIONS = RAW_SUBSCRIPTIONS_SELECT

CUSTOMER_CREDITS = ["promotional_credits", "refundable_credits", "excess_payments", "unbilled_charges"]
CUSTOMER_JSON_TEXT = ["consolidated_invoicing", "relationship", "use_default_hierarchy_settings",
                      "parent_account_access", "child_account_access", "cf_holding_id"]

RAW_CUSTOMERS_SELECT = f"""
SELECT c.id, c.entity, c.first_name, c.last_name, c.company, c.email, c.phone, c.vat_number,
       {_loc('c.vat_number_validated_time')} AS vat_number_validated_time,
       CASE WHEN c.business_customer_without_vat_number IN ('True', '1.0') THEN true
            WHEN c.business_customer_without_vat_number IN ('False', '0.0') THEN false END
         AS business_customer_without_vat_number,
       c.deleted, c.auto_collection, c.taxability, c.preferred_currency_code,
       {", ".join(f"c.{x}" for x in CUSTOMER_JSON_TEXT)},
       {", ".join(f"CAST(trunc(c.{x}) AS BIGINT) AS {x}" for x in CUSTOMER_CREDITS)},
       {_loc('c.created_at')} AS created_at, {_loc('c.updated_at')} AS updated_at, c.updated_at AS updated_epoch,
       c.resource_version, c."object", {_utc('c.landed_at')} AS landed_at
FROM customer_feed c LEFT JOIN site_zones z ON z.entity = c.entity"""

NORMALIZE_CUSTOMERS = RAW_CUSTOMERS_SELECT

_SUB_PARENT = (f"u.id AS subscription_id, u.entity, {_loc('u.updated_at')} AS updated_at, "
               "u.updated_at AS updated_epoch, u.resource_version AS parent_version")
_CUS_PARENT = (f"u.id AS customer_id, u.entity, {_loc('u.updated_at')} AS updated_at, "
               "u.updated_at AS updated_epoch, u.resource_version AS parent_version")

RAW_ADDONS = f"""
SELECT {_SUB_PARENT}, u.a.id AS id, u.a."object" AS "object", u.a.quantity AS quantity,
       u.a.unit_price AS unit_price, u.a.amount AS amount
FROM (SELECT *, unnest(addons) AS a FROM subscription_feed) u LEFT JOIN site_zones z ON z.entity = u.entity"""

RAW_CONTRACT_TERMS = f"""
SELECT {_SUB_PARENT}, u.contract_term.id AS id, u.contract_term.status AS status,
       u.contract_term.billing_cycle AS billing_cycle, u.contract_term.action_at_term_end AS action_at_term_end,
       u.contract_term."object" AS "object", {_loc('u.contract_term.contract_start')} AS contract_start,
       {_loc('u.contract_term.contract_end')} AS contract_end, {_loc('u.contract_term.created_at')} AS created_at
FROM subscription_feed u LEFT JOIN site_zones z ON z.entity = u.entity
WHERE u.contract_term IS NOT NULL"""

RAW_ONE_OFF_FEES = f"""
SELECT {_SUB_PARENT}, 'event' AS fee_kind, u.e.id AS id, u.e.on_event AS on_event, u.e.quantity AS quantity,
       u.e.charge_once AS charge_once, CAST(NULL AS TIMESTAMP) AS last_charged_at
FROM (SELECT *, unnest(event_based_addons) AS e FROM subscription_feed) u
     LEFT JOIN site_zones z ON z.entity = u.entity
UNION ALL
SELECT {_SUB_PARENT}, 'charged' AS fee_kind, u.e.id AS id, CAST(NULL AS VARCHAR) AS on_event,
       CAST(NULL AS BIGINT) AS quantity, CAST(NULL AS BOOLEAN) AS charge_once,
       {_loc('u.e.last_charged_at')} AS last_charged_at
FROM (SELECT *, unnest(charged_event_based_addons) AS e FROM subscription_feed) u
     LEFT JOIN site_zones z ON z.entity = u.entity"""

CATALOG = "(SELECT DISTINCT ON (entity, id) * FROM coupon_catalog ORDER BY entity, id)"

RAW_APPLIED_COUPONS = f"""
SELECT {_SUB_PARENT}, u.c.coupon_id AS id, {_loc('u.c.apply_till')} AS apply_till,
       u.c.applied_count AS applied_count, k.name AS coupon_name, k.discount_type, k.discount_percentage,
       k.discount_amount, k.apply_on, k.status, k.duration_type, CAST(to_json(k.plan_ids) AS VARCHAR) AS plan_ids,
       {_loc('k.created_at')} AS coupon_created_at, {_loc('k.updated_at')} AS coupon_updated_at,
       {_loc('k.valid_till')} AS valid_till
FROM (SELECT *, unnest(coupons) AS c FROM subscription_feed) u
     LEFT JOIN site_zones z ON z.entity = u.entity
     LEFT JOIN {CATALOG} k ON k.entity = u.entity AND k.id = u.c.coupon_id"""

ADDRESS_FIELDS = ["first_name", "last_name", "company", "email", "line1", "line2", "line3", "city", "state_code",
                  "state", "country", "zip", "phone", "validation_status", "object"]

RAW_BILLING_ADDRESSES = f"""
SELECT {_CUS_PARENT}, {", ".join(f'u.billing_address."{f}" AS "{f}"' for f in ADDRESS_FIELDS)}
FROM customer_feed u LEFT JOIN site_zones z ON z.entity = u.entity
WHERE u.billing_address IS NOT NULL"""

RAW_CONTACTS = f"""
SELECT {_CUS_PARENT}, {", ".join(f'u.c."{f}" AS "{f}"' for f in
                                  ["id", "first_name", "last_name", "email", "phone", "object", "enabled"])}
FROM (SELECT *, unnest(contacts) AS c FROM customer_feed) u LEFT JOIN site_zones z ON z.entity = u.entity"""

RAW_BALANCES = f"""
SELECT {_CUS_PARENT}, {", ".join(f'u.b."{f}" AS "{f}"' for f in
                                  ["currency_code", "balance_currency_code", "promotional_credits",
                                   "excess_payments", "refundable_credits", "unbilled_charges", "object"])}
FROM (SELECT *, unnest(balances) AS b FROM customer_feed) u LEFT JOIN site_zones z ON z.entity = u.entity"""

SHIPPING_AND_DUES = """
SELECT id AS subscription_id, entity, updated_at AS updated_epoch, total_dues,
       shipping_address.company AS ship_company, shipping_address.line1 AS ship_line1,
       shipping_address.city AS ship_city, shipping_address.country AS ship_country
FROM subscription_feed
WHERE shipping_address IS NOT NULL OR total_dues IS NOT NULL"""

EPOCH_TO_LOCAL = f"""
SELECT f.id, f.entity, f.resource_version, {_utc('f.landed_at')} AS landed_at,
       {", ".join(f"{_loc('f.' + c)} AS {c}" for c in
                  ["updated_at", "created_at", "current_term_start", "current_term_end", "cancelled_at",
                   "pause_date"])}
FROM subscription_feed f LEFT JOIN site_zones z ON z.entity = f.entity"""

# ----------------------------------------------------------------- latest state

RAW_SUB_COLUMNS = ["id", "entity", "customer_id", "plan_id", "plan_quantity", "plan_unit_price", "plan_amount",
                   "setup_fee", "mrr", "billing_period", "billing_period_unit", "status", "currency_code",
                   "base_currency_code"] + SUB_EPOCHS + [
    "updated_epoch", "deleted", "resource_version", "object", "created_from_ip", "auto_collection",
    "cf_account_id", "cf_account_name", "po_number", "invoice_notes", "coupon", "has_scheduled_changes",
    "addons_quantity", "addons_amount"]


def _cols(names: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f'{p}"{n}"' for n in names)


def _latest(raw_select: str) -> str:
    return f"""
WITH raw AS ({raw_select}),
dead AS (SELECT DISTINCT entity, id FROM raw WHERE deleted),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.entity, r.id
                                 ORDER BY r.updated_epoch DESC, r.resource_version DESC, r.landed_at DESC) AS rn
  FROM raw r
  WHERE NOT EXISTS (SELECT 1 FROM dead d WHERE d.entity = r.entity AND d.id = r.id))
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"""


LATEST_SUBSCRIPTIONS = _latest(RAW_SUBSCRIPTIONS_SELECT)
LATEST_CUSTOMERS = _latest(RAW_CUSTOMERS_SELECT)
UPSERT_LATEST_SUBSCRIPTIONS = LATEST_SUBSCRIPTIONS


def _latest_child(child_select: str, parent_select: str, parent_col: str) -> str:
    return f"""
WITH child AS ({child_select}),
parent AS ({_latest(parent_select)})
SELECT DISTINCT c.* FROM child c
JOIN parent p ON p.entity = c.entity AND p.id = c.{parent_col} AND p.resource_version = c.parent_version"""


LATEST_ADDONS = _latest_child(RAW_ADDONS, RAW_SUBSCRIPTIONS_SELECT, "subscription_id")
LATEST_APPLIED_COUPONS = _latest_child(RAW_APPLIED_COUPONS, RAW_SUBSCRIPTIONS_SELECT, "subscription_id")
LATEST_ONE_OFF_FEES = _latest_child(RAW_ONE_OFF_FEES, RAW_SUBSCRIPTIONS_SELECT, "subscription_id")
LATEST_CONTRACT_TERMS = _latest_child(RAW_CONTRACT_TERMS, RAW_SUBSCRIPTIONS_SELECT, "subscription_id")
LATEST_BILLING_ADDRESSES = _latest_child(RAW_BILLING_ADDRESSES, RAW_CUSTOMERS_SELECT, "customer_id")
LATEST_CONTACTS = _latest_child(RAW_CONTACTS, RAW_CUSTOMERS_SELECT, "customer_id")
LATEST_BALANCES = _latest_child(RAW_BALANCES, RAW_CUSTOMERS_SELECT, "customer_id")

SUBSCRIPTION_HISTORY = f"""
WITH raw AS ({RAW_SUBSCRIPTIONS_SELECT}),
dead AS (SELECT DISTINCT entity, id FROM raw WHERE deleted),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.entity, r.id, r.updated_epoch
                                 ORDER BY r.resource_version DESC, r.landed_at DESC) AS rn
  FROM raw r
  WHERE NOT EXISTS (SELECT 1 FROM dead d WHERE d.entity = r.entity AND d.id = r.id))
SELECT {_cols(RAW_SUB_COLUMNS)} FROM ranked WHERE rn = 1"""

SUBSCRIPTION_VALIDITY = f"""
WITH v AS (
  SELECT DISTINCT ON (entity, id, resource_version) entity, id, resource_version, status, deleted,
         updated_at AS updated_epoch
  FROM subscription_feed ORDER BY entity, id, resource_version, landed_at DESC),
w AS (SELECT v.*, lead(updated_epoch) OVER (PARTITION BY entity, id ORDER BY updated_epoch, resource_version) AS nxt
      FROM v)
SELECT w.entity, w.id, w.resource_version, w.status, w.deleted, w.updated_epoch AS valid_from_epoch,
       w.nxt AS valid_to_epoch, {_loc('w.updated_epoch')} AS valid_from, {_loc('w.nxt')} AS valid_to,
       w.nxt IS NULL AS is_current
FROM w LEFT JOIN site_zones z ON z.entity = w.entity"""

# ----------------------------------------------------------------- rates

RAW_RATES = """
SELECT r.e.key AS currency_code, CAST(r.date AS DATE) AS date, r.base, r.e.value AS rate, r.fetched_at
FROM (SELECT *, unnest(map_entries(rates)) AS e FROM rate_feed) r
WHERE r.e.value IS NOT NULL"""

INGEST_RATES = f"""
SELECT currency_code, date, base, rate, {_utc('fetched_at')} AS fetched_at FROM ({RAW_RATES})"""

SERIES = f"""
SELECT currency_code, date, quote, CASE WHEN quote = 0 THEN NULL ELSE 1.0 / quote END AS eur_per_unit
FROM (SELECT currency_code, date, arg_max(rate, fetched_at) AS quote
      FROM ({RAW_RATES}) WHERE currency_code <> 'EUR' GROUP BY currency_code, date)"""

RATE_SERIES = SERIES

LATEST_RATES = f"""
SELECT currency_code, date, rate, {_utc('fetched_at')} AS fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY date DESC, fetched_at DESC) AS rn
  FROM ({RAW_RATES})) WHERE rn = 1"""


def _months(first: str, last: str) -> str:
    return (f"SELECT strftime(m, '%Y-%m') AS month, m AS m_from, m + INTERVAL 1 MONTH AS m_to, "
            f"CAST(m + INTERVAL 1 MONTH AS DATE) AS rate_date "
            f"FROM generate_series(TIMESTAMP '{first}-01', TIMESTAMP '{last}-01', INTERVAL 1 MONTH) t(m)")


def _month_end_rates(first: str, last: str) -> str:
    return f"""
SELECT mo.month, s.currency_code, mo.rate_date, s.eur_per_unit AS rate
FROM ({_months(first, last)}) mo JOIN ({SERIES}) s ON s.date = mo.rate_date
UNION ALL
SELECT month, 'EUR' AS currency_code, rate_date, 1.0 AS rate FROM ({_months(first, last)})"""


MONTH_END_RATES = _month_end_rates(FIRST, LAST)


def _manual_rates(first: str, last: str) -> str:
    return f"""
SELECT mo.month, o.currency_code, o.rate
FROM ({_months(first, last)}) mo,
     (SELECT currency_code, rate FROM rate_overrides
      UNION ALL SELECT 'EUR', 1.0 WHERE NOT EXISTS (SELECT 1 FROM rate_overrides WHERE currency_code = 'EUR')) o"""


# ----------------------------------------------------------------- pricing

PRICED = f"""
WITH versions AS (
  SELECT DISTINCT ON (entity, id, resource_version) * FROM subscription_feed
  ORDER BY entity, id, resource_version, landed_at DESC),
cat AS {CATALOG},
chosen AS (
  SELECT u.entity, u.id, u.resource_version, min(u.cid) AS coupon_id
  FROM (SELECT entity, id, resource_version, unnest(list_transform(coupons, lambda x: x.coupon_id)) AS cid
        FROM versions) u
  JOIN cat k ON k.entity = u.entity AND k.id = u.cid AND k.status = 'active'
  GROUP BY u.entity, u.id, u.resource_version),
base AS (
  SELECT v.entity, v.id, v.resource_version, v.customer_id, v.plan_id, v.status, v.currency_code,
         v.updated_at AS updated_epoch, v.plan_amount, CAST(trunc(v.billing_period) AS INTEGER) AS billing_period,
         v.billing_period_unit, v.deleted, ch.coupon_id, k.discount_type, k.apply_on, k.discount_percentage,
         k.discount_amount,
         CAST(list_sum(list_transform(list_distinct(v.addons), lambda x: x.amount)) AS DOUBLE) AS total_addon_value,
         {_loc('v.updated_at')} AS updated_at, {_loc('v.started_at')} AS started_at,
         {_loc('v.current_term_start')} AS current_term_start, {_loc('v.current_term_end')} AS current_term_end
  FROM versions v
  LEFT JOIN chosen ch ON ch.entity = v.entity AND ch.id = v.id AND ch.resource_version = v.resource_version
  LEFT JOIN cat k ON k.entity = v.entity AND k.id = ch.coupon_id
  LEFT JOIN site_zones z ON z.entity = v.entity),
p1 AS (
  SELECT *, CASE WHEN plan_amount IS NULL THEN 0.0
                 ELSE CAST(plan_amount AS DOUBLE) + coalesce(total_addon_value, 0.0) END AS total_plan_value
  FROM base),
p2 AS (
  SELECT *, coalesce(CASE
      WHEN discount_type = 'percentage' AND apply_on = 'invoice_amount'
        THEN total_plan_value * discount_percentage / 100
      WHEN discount_type = 'percentage' AND apply_on = 'each_specified_item'
        THEN CAST(coalesce(plan_amount, 0) AS DOUBLE) * discount_percentage / 100
      WHEN discount_type = 'fixed_amount' THEN CAST(discount_amount AS DOUBLE) END, 0.0) AS total_discount_value
  FROM p1),
p3 AS (SELECT *, total_plan_value - total_discount_value AS total_subscription_value FROM p2)
SELECT *,
  CASE WHEN billing_period IS NULL OR billing_period = 0 THEN 0.0
       WHEN billing_period_unit = 'month' THEN total_plan_value / billing_period
       ELSE total_plan_value / (CAST(billing_period AS DOUBLE) * 12) END AS total_mrr,
  CASE WHEN billing_period IS NULL OR billing_period = 0 THEN 0.0
       WHEN billing_period_unit = 'month' THEN total_subscription_value / billing_period
       ELSE total_subscription_value / (CAST(billing_period AS DOUBLE) * 12) END AS total_mrr_discount
FROM p3"""

PRICED_HISTORY = f"""
SELECT entity, id, resource_version, customer_id, status, currency_code, updated_epoch, plan_amount, billing_period,
       billing_period_unit, coupon_id, discount_type, apply_on, discount_percentage, discount_amount,
       total_addon_value, total_plan_value, total_discount_value, total_subscription_value, total_mrr,
       total_mrr_discount
FROM ({PRICED})"""

# ----------------------------------------------------------------- snapshots

SNAPSHOT_COLUMNS = [
    "month", "entity", "id", "customer_id", "plan_id", "status", "currency_code", "started_at",
    "current_term_start", "current_term_end", "updated_at", "coupon_id", "total_addon_value",
    "total_plan_value", "total_discount_value", "total_subscription_value", "total_mrr",
    "total_mrr_discount", "total_arr", "total_arr_discount", "company", "customer_deleted", "rate",
    "total_plan_value_EUR", "total_subscription_value_EUR", "MRR_EUR", "MRR_discount_EUR", "ARR_EUR",
    "ARR_discount_EUR", "customer_churn", "customer_new", "subscription_new"]


def _snapshot_rows(first: str, last: str, rates_sql: str | None = None) -> str:
    """All snapshot columns plus resource_version, billing_period and billing_period_unit."""
    rates_sql = rates_sql or _month_end_rates(first, last)
    return f"""
WITH months AS ({_months(first, last)}),
priced AS ({PRICED}),
state AS (
  SELECT * FROM (
    SELECT mo.month, mo.m_from, mo.m_to, p.*,
           row_number() OVER (PARTITION BY mo.month, p.entity, p.id
                              ORDER BY p.updated_epoch DESC, p.resource_version DESC) AS rn
    FROM priced p JOIN months mo ON p.updated_at < mo.m_to) WHERE rn = 1),
kept AS (
  SELECT * FROM state
  WHERE (current_term_start <= m_to AND current_term_end >= m_from) OR status = 'future'),
flags AS (
  SELECT month, entity, customer_id, bool_or(status IN ('non_renewing', 'cancelled')) AS any_churn,
         bool_or(status IN ('active', 'future')) AS any_live, min(started_at) AS first_start
  FROM kept GROUP BY month, entity, customer_id),
cust AS (
  SELECT * FROM (
    SELECT mo.month, c.entity, c.id AS customer_id, c.company, c.deleted AS customer_deleted,
           row_number() OVER (PARTITION BY mo.month, c.entity, c.id
                              ORDER BY c.updated_at DESC, c.resource_version DESC) AS rn
    FROM customer_feed c LEFT JOIN site_zones z ON z.entity = c.entity
    JOIN months mo ON {_loc('c.updated_at')} < mo.m_to) WHERE rn = 1),
rates AS ({rates_sql})
SELECT k.month, k.entity, k.id, k.customer_id, k.plan_id, k.status, k.currency_code, k.started_at,
       k.current_term_start, k.current_term_end, k.updated_at, k.coupon_id, k.total_addon_value,
       k.total_plan_value, k.total_discount_value, k.total_subscription_value, k.total_mrr, k.total_mrr_discount,
       k.total_mrr * 12 AS total_arr, k.total_mrr_discount * 12 AS total_arr_discount,
       cu.company, cu.customer_deleted, r.rate,
       k.total_plan_value * r.rate AS total_plan_value_EUR,
       k.total_subscription_value * r.rate AS total_subscription_value_EUR,
       k.total_mrr * r.rate AS MRR_EUR, k.total_mrr_discount * r.rate AS MRR_discount_EUR,
       (k.total_mrr * 12) * r.rate AS ARR_EUR, (k.total_mrr_discount * 12) * r.rate AS ARR_discount_EUR,
       coalesce(f.any_churn AND NOT f.any_live, false) AS customer_churn,
       coalesce(f.first_start >= k.m_from AND f.first_start < k.m_to, false) AS customer_new,
       coalesce(k.started_at >= k.m_from, false) AS subscription_new,
       k.resource_version, k.billing_period, k.billing_period_unit
FROM kept k
LEFT JOIN flags f ON f.month = k.month AND f.entity = k.entity AND f.customer_id = k.customer_id
LEFT JOIN cust cu ON cu.month = k.month AND cu.entity = k.entity AND cu.customer_id = k.customer_id
LEFT JOIN rates r ON r.month = k.month AND r.currency_code = k.currency_code
WHERE k.deleted = false"""


def _snapshot(first: str, last: str, rates_sql: str | None = None) -> str:
    return f"SELECT {_cols(SNAPSHOT_COLUMNS)} FROM ({_snapshot_rows(first, last, rates_sql)})"


MONTHLY_SNAPSHOT = _snapshot(MONTH, MONTH)
MONTHLY_SNAPSHOT_MANUAL_RATES = _snapshot(MONTH, MONTH, _manual_rates(MONTH, MONTH))
SNAPSHOT_BACKFILL = _snapshot(FIRST, LAST)
BACKFILL_ROWS = _snapshot_rows(FIRST, LAST)

CUSTOMER_ASOF_MONTH_END = f"""
SELECT entity, customer_id, company, customer_deleted, updated_at FROM (
  SELECT c.entity, c.id AS customer_id, c.company, c.deleted AS customer_deleted,
         {_loc('c.updated_at')} AS updated_at,
         row_number() OVER (PARTITION BY c.entity, c.id ORDER BY c.updated_at DESC, c.resource_version DESC) AS rn
  FROM customer_feed c LEFT JOIN site_zones z ON z.entity = c.entity
  WHERE {_loc('c.updated_at')} < TIMESTAMP '{MONTH}-01' + INTERVAL 1 MONTH) WHERE rn = 1"""


def _previous(month: str) -> str:
    y, m = (int(x) for x in month.split("-"))
    o = y * 12 + m - 2
    return f"{o // 12:04d}-{o % 12 + 1:02d}"


COMPARISON_COLUMNS = ["month", "entity", "id", "customer_id", "status", "currency_code", "rate", "total_mrr",
                      "total_arr", "ARR_EUR", "ARR_discount_EUR", "currency_code_prev_month", "rate_prev_month",
                      "total_arr_prev_month", "ARR_EUR_COMPARE", "ARR_EUR_PREV", "RX_result", "arr_diff",
                      "ARR_DIFF_EUR"]


def _comparison(first: str, last: str) -> str:
    return f"""
WITH snap AS ({_snapshot(_previous(first), last)}),
prev AS (
  SELECT strftime(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month, entity, id,
         currency_code AS currency_code_prev_month, rate AS rate_prev_month, total_arr AS total_arr_prev_month
  FROM snap WHERE status IN ('active', 'non_renewing')),
cmp AS (
  SELECT s.month, s.entity, s.id, s.customer_id, s.status, s.currency_code, s.rate, s.total_mrr, s.total_arr,
         s.ARR_EUR, s.ARR_discount_EUR, p.currency_code_prev_month, p.rate_prev_month, p.total_arr_prev_month,
         s.rate * p.total_arr_prev_month AS ARR_EUR_COMPARE, p.rate_prev_month * p.total_arr_prev_month AS ARR_EUR_PREV,
         s.total_arr - p.total_arr_prev_month AS arr_diff
  FROM snap s LEFT JOIN prev p ON p.month = s.month AND p.entity = s.entity AND p.id = s.id
  WHERE s.month >= '{first}')
SELECT month, entity, id, customer_id, status, currency_code, rate, total_mrr / 100 AS total_mrr,
       total_arr / 100 AS total_arr, ARR_EUR / 100 AS ARR_EUR, ARR_discount_EUR / 100 AS ARR_discount_EUR,
       currency_code_prev_month, rate_prev_month, total_arr_prev_month / 100 AS total_arr_prev_month,
       ARR_EUR_COMPARE / 100 AS ARR_EUR_COMPARE, ARR_EUR_PREV / 100 AS ARR_EUR_PREV,
       (ARR_EUR_COMPARE - ARR_EUR_PREV) / 100 AS RX_result, arr_diff / 100 AS arr_diff,
       (arr_diff * rate) / 100 AS ARR_DIFF_EUR
FROM cmp"""


MONTHLY_COMPARISON = _comparison(MONTH, MONTH)
COMPARISON_BACKFILL = _comparison(FIRST, LAST)

_KPI_SUMS = """
  coalesce(sum(CASE WHEN s.status IN ('active', 'non_renewing') THEN s.ARR_EUR END), 0.0) AS arr_excl_discount,
  coalesce(sum(CASE WHEN s.status IN ('active', 'non_renewing') THEN s.ARR_discount_EUR END), 0.0) AS arr_incl_discount,
  coalesce(sum(CASE WHEN s.status IN ('active', 'non_renewing') THEN s.MRR_EUR END), 0.0) AS mrr_excl_discount,
  coalesce(sum(CASE WHEN s.status IN ('active', 'non_renewing') THEN s.MRR_discount_EUR END), 0.0)
    AS mrr_incl_discount,
  coalesce(sum(CASE WHEN s.customer_churn AND s.status = 'cancelled' THEN s.ARR_EUR END), 0.0) AS churned,
  coalesce(sum(CASE WHEN s.customer_new THEN s.ARR_EUR END), 0.0) AS new_clients,
  coalesce(sum(CASE WHEN s.subscription_new AND NOT s.customer_new THEN s.ARR_EUR END), 0.0) AS cross_sell"""


def _kpis(first: str, last: str) -> str:
    return f"""
SELECT mo.month, {_KPI_SUMS}
FROM ({_months(first, last)}) mo LEFT JOIN ({_snapshot(first, last)}) s ON s.month = mo.month
GROUP BY mo.month"""


MONTHLY_KPIS = _kpis(MONTH, MONTH)
KPI_SERIES = _kpis(FIRST, LAST)

KPIS_BY_ENTITY = f"""
SELECT mo.month, e.entity, {_KPI_SUMS}
FROM ({_months(FIRST, LAST)}) mo CROSS JOIN (SELECT DISTINCT entity FROM site_zones) e
LEFT JOIN ({SNAPSHOT_BACKFILL}) s ON s.month = mo.month AND s.entity = e.entity
GROUP BY mo.month, e.entity"""

# ----------------------------------------------------------------- reports

_REVENUE = f"(SELECT * FROM ({BACKFILL_ROWS}) WHERE status IN ('active', 'non_renewing'))"

ARR_BY_CURRENCY_MONTH = f"""
SELECT month, entity, currency_code, count(*) AS subscriptions, sum(total_arr) AS total_arr, sum(ARR_EUR) AS arr_eur
FROM {_REVENUE} GROUP BY month, entity, currency_code"""

CUSTOMER_ARR_MONTH = f"""
SELECT month, entity, customer_id, max(company) AS company, count(*) AS subscriptions, sum(ARR_EUR) AS arr_eur,
       sum(MRR_EUR) AS mrr_eur
FROM {_REVENUE} GROUP BY month, entity, customer_id"""

TOP_CUSTOMERS_BY_ARR = f"""
SELECT month, CAST(arr_rank AS INTEGER) AS arr_rank, entity, customer_id, company, arr_eur FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY arr_eur DESC, entity, customer_id) AS arr_rank
  FROM ({CUSTOMER_ARR_MONTH}) WHERE arr_eur IS NOT NULL) WHERE arr_rank <= 10"""

CHURNED_CUSTOMERS_MONTH = f"""
SELECT month, entity, customer_id, count(*) AS subscriptions,
       coalesce(sum(CASE WHEN status = 'cancelled' THEN ARR_EUR END), 0.0) AS cancelled_arr_eur,
       coalesce(sum(CASE WHEN status = 'non_renewing' THEN ARR_EUR END), 0.0) AS still_billed_arr_eur
FROM ({BACKFILL_ROWS}) WHERE customer_churn GROUP BY month, entity, customer_id"""

NEW_CUSTOMERS_MONTH = f"""
SELECT month, entity, customer_id, count(*) AS subscriptions, coalesce(sum(ARR_EUR), 0.0) AS new_arr_eur,
       min(started_at) AS first_started_at
FROM ({BACKFILL_ROWS}) WHERE customer_new GROUP BY month, entity, customer_id"""

CROSS_SELL_MONTH = f"""
SELECT month, entity, id, customer_id, status, started_at, ARR_EUR
FROM ({BACKFILL_ROWS}) WHERE subscription_new AND NOT customer_new"""

COUPON_DISCOUNT_MONTH = f"""
SELECT month, entity, coupon_id, count(*) AS subscriptions, sum(MRR_EUR - MRR_discount_EUR) AS monthly_discount_eur
FROM {_REVENUE} WHERE coupon_id IS NOT NULL GROUP BY month, entity, coupon_id"""

STATUS_COUNTS_MONTH = f"""
SELECT month, entity, status, count(*) AS subscriptions, count(DISTINCT customer_id) AS customers
FROM ({BACKFILL_ROWS}) GROUP BY month, entity, status"""

MRR_BY_PLAN_MONTH = f"""
SELECT month, entity, plan_id, count(*) AS subscriptions, sum(MRR_EUR) AS mrr_eur,
       sum(MRR_discount_EUR) AS mrr_discount_eur, sum(ARR_EUR) AS arr_eur
FROM {_REVENUE} GROUP BY month, entity, plan_id"""

ADDON_VALUE_MONTH = f"""
WITH s AS {_REVENUE},
lines AS (
  SELECT DISTINCT entity, id, resource_version, a.id AS addon_id, a."object" AS obj, a.quantity AS quantity,
         a.unit_price AS unit_price, a.amount AS amount
  FROM (SELECT entity, id, resource_version, unnest(addons) AS a FROM subscription_feed))
SELECT s.month, s.entity, l.addon_id, count(DISTINCT s.id) AS subscriptions, sum(l.quantity) AS quantity,
       sum(CASE WHEN l.amount IS NOT NULL AND s.rate IS NOT NULL THEN
             (CASE WHEN s.billing_period IS NULL OR s.billing_period = 0 THEN 0.0
                   WHEN s.billing_period_unit = 'month' THEN l.amount / s.billing_period
                   ELSE l.amount / (CAST(s.billing_period AS DOUBLE) * 12) END) * s.rate END) AS addon_mrr_eur
FROM s JOIN lines l ON l.entity = s.entity AND l.id = s.id AND l.resource_version = s.resource_version
GROUP BY s.month, s.entity, l.addon_id"""

UNPRICED_SUBSCRIPTIONS_MONTH = f"""
SELECT month, entity, id, customer_id, status, currency_code, total_arr FROM ({BACKFILL_ROWS}) WHERE rate IS NULL"""

FX_EFFECT_BY_CURRENCY_MONTH = f"""
SELECT month, currency_code, count(*) AS compared, sum(RX_result) AS rx_result,
       coalesce(sum(ARR_DIFF_EUR), 0.0) AS arr_diff_eur
FROM ({COMPARISON_BACKFILL}) WHERE RX_result IS NOT NULL GROUP BY month, currency_code"""

ARR_BRIDGE_MONTH = f"""
WITH c AS (SELECT * FROM ({COMPARISON_BACKFILL})
           WHERE ARR_EUR IS NOT NULL AND ARR_EUR_PREV IS NOT NULL AND RX_result IS NOT NULL
             AND ARR_DIFF_EUR IS NOT NULL)
SELECT mo.month, count(c.id) AS continuing, coalesce(sum(c.ARR_EUR_PREV), 0.0) AS arr_prev,
       coalesce(sum(c.RX_result), 0.0) AS fx_effect,
       coalesce(sum(CASE WHEN c.ARR_DIFF_EUR > 0 THEN c.ARR_DIFF_EUR END), 0.0) AS upsell,
       coalesce(sum(CASE WHEN c.ARR_DIFF_EUR < 0 THEN c.ARR_DIFF_EUR END), 0.0) AS downsell,
       coalesce(sum(c.ARR_EUR), 0.0) AS arr_now
FROM ({_months(FIRST, LAST)}) mo LEFT JOIN c ON c.month = mo.month GROUP BY mo.month"""

MRR_MOVEMENTS_MONTH = f"""
WITH s AS (SELECT * FROM ({_snapshot_rows(_previous(FIRST), LAST)})
           WHERE status IN ('active', 'non_renewing') ),
rates AS ({_month_end_rates(FIRST, LAST)}),
now AS (SELECT month, entity, id, ARR_EUR AS a_now FROM s WHERE month >= '{FIRST}'),
prev AS (
  SELECT strftime(CAST(s.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month, s.entity, s.id,
         s.ARR_EUR AS a_prev, coalesce(s.total_arr * r.rate, s.ARR_EUR) AS a_prev_now
  FROM s LEFT JOIN rates r
    ON r.month = strftime(CAST(s.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m')
   AND r.currency_code = s.currency_code
  WHERE s.month < '{LAST}'),
j AS (SELECT coalesce(n.month, p.month) AS month, coalesce(n.entity, p.entity) AS entity, n.a_now, p.a_prev,
             p.a_prev_now, n.id IS NOT NULL AS is_now, p.id IS NOT NULL AS was
      FROM now n FULL OUTER JOIN prev p ON p.month = n.month AND p.entity = n.entity AND p.id = n.id)
SELECT mo.month, e.entity,
  coalesce(sum(j.a_prev), 0.0) AS arr_prev,
  coalesce(sum(CASE WHEN j.a_now IS NOT NULL AND j.a_prev IS NOT NULL THEN j.a_prev_now - j.a_prev END), 0.0)
    AS fx_effect,
  coalesce(sum(CASE WHEN NOT j.was THEN j.a_now END), 0.0) AS new_arr,
  coalesce(sum(CASE WHEN j.a_now IS NOT NULL AND j.a_prev IS NOT NULL AND j.a_now - j.a_prev_now > 0
                    THEN j.a_now - j.a_prev_now END), 0.0) AS expansion,
  coalesce(sum(CASE WHEN j.a_now IS NOT NULL AND j.a_prev IS NOT NULL AND j.a_now - j.a_prev_now < 0
                    THEN j.a_now - j.a_prev_now END), 0.0) AS contraction,
  coalesce(sum(CASE WHEN NOT j.is_now THEN -j.a_prev END), 0.0) AS churned_arr,
  coalesce(sum(CASE WHEN j.was AND j.is_now AND (j.a_now IS NULL OR j.a_prev IS NULL)
                    THEN coalesce(j.a_now, -j.a_prev) END), 0.0) AS unpriced_arr,
  coalesce(sum(j.a_now), 0.0) AS arr_now,
  count(CASE WHEN NOT j.was THEN 1 END) AS new_subscriptions,
  count(CASE WHEN NOT j.is_now THEN 1 END) AS churned_subscriptions
FROM ({_months(FIRST, LAST)}) mo CROSS JOIN (SELECT DISTINCT entity FROM site_zones) e
LEFT JOIN j ON j.month = mo.month AND j.entity = e.entity
GROUP BY mo.month, e.entity"""

NET_REVENUE_RETENTION_MONTH = f"""
SELECT month, entity, arr_prev,
       CASE WHEN arr_prev <> 0 THEN (arr_prev + fx_effect + expansion + contraction + churned_arr) / arr_prev END
         AS net_retention,
       CASE WHEN arr_prev <> 0 THEN (arr_prev + contraction + churned_arr) / arr_prev END AS gross_retention
FROM ({MRR_MOVEMENTS_MONTH})"""

CUSTOMER_COHORT_ARR = f"""
WITH s AS ({BACKFILL_ROWS}),
joined AS (SELECT entity, customer_id, min(month) AS cohort FROM s WHERE customer_new GROUP BY ALL)
SELECT s.month, CASE WHEN j.cohort <= s.month THEN j.cohort END AS cohort_month,
       count(DISTINCT (s.entity, s.customer_id)) AS customers, coalesce(sum(s.ARR_EUR), 0) AS arr_eur
FROM s LEFT JOIN joined j ON j.entity = s.entity AND j.customer_id = s.customer_id
WHERE s.status IN ('active', 'non_renewing') GROUP BY ALL"""

ARR_RESTATEMENTS = f"""
WITH months AS ({_months(FIRST, LAST)}), priced AS ({PRICED}),
landed AS (SELECT entity, id, resource_version, min({_utc('landed_at')}) AS first_landed FROM subscription_feed GROUP BY ALL),
state AS (
  SELECT * FROM (
    SELECT v.view, mo.*, p.*, row_number() OVER (PARTITION BY v.view, mo.month, p.entity, p.id
                                                 ORDER BY p.updated_epoch DESC, p.resource_version DESC) AS rn
    FROM priced p JOIN landed l USING (entity, id, resource_version) JOIN months mo ON p.updated_at < mo.m_to
    JOIN (VALUES ('current'), ('reported')) v(view)
      ON v.view = 'current' OR l.first_landed < mo.m_to + INTERVAL 1 DAY) WHERE rn = 1),
arr AS (
  SELECT s.view, s.month, s.entity, s.id, s.customer_id, s.status,
         CASE WHEN s.status IN ('active', 'non_renewing') THEN coalesce(s.total_mrr * 12 * r.rate, 0) ELSE 0 END AS eur
  FROM state s LEFT JOIN ({MONTH_END_RATES}) r ON r.month = s.month AND r.currency_code = s.currency_code
  WHERE NOT s.deleted AND ((s.current_term_start <= s.m_to AND s.current_term_end >= s.m_from) OR s.status = 'future'))
SELECT month, entity, id, coalesce(c.customer_id, r.customer_id) AS customer_id, r.status AS reported_status,
       c.status AS current_status, coalesce(r.eur, 0) AS reported_arr_eur, coalesce(c.eur, 0) AS current_arr_eur
FROM (SELECT * FROM arr WHERE view = 'reported') r FULL JOIN (SELECT * FROM arr WHERE view = 'current') c
  USING (month, entity, id)
WHERE coalesce(r.eur, 0) <> coalesce(c.eur, 0)"""

SINCE = "2022-10-01 00:00:00+00"
SNAPSHOTS_BEFORE = re.sub(r"\b(FROM|JOIN) (subscription_feed|customer_feed)\b",
                          rf"\1 (SELECT * FROM \2 WHERE landed_at < TIMESTAMPTZ '{SINCE}')", SNAPSHOT_BACKFILL)

REFRESH_SNAPSHOTS = f"""
WITH b AS (SELECT month, entity, id, t AS whole FROM ({SNAPSHOTS_BEFORE}) t),
a AS (SELECT month, entity, id, t AS whole FROM ({SNAPSHOT_BACKFILL}) t)
SELECT month, count(b.whole) AS rows_before, count(a.whole) AS rows_after,
       count(*) FILTER (WHERE b.whole IS NULL) AS added, count(*) FILTER (WHERE a.whole IS NULL) AS removed,
       count(*) FILTER (WHERE b.whole IS NOT NULL AND a.whole IS NOT NULL AND b.whole IS DISTINCT FROM a.whole) AS changed
FROM b FULL JOIN a USING (month, entity, id) GROUP BY month HAVING added + removed + changed > 0"""

LATEST_IN_EUR = f"""
WITH latest AS ({LATEST_SUBSCRIPTIONS}),
priced AS ({PRICED}),
quotes AS ({LATEST_RATES}),
j AS (
  SELECT p.*, CASE WHEN p.currency_code = 'EUR' THEN 1.0
                   WHEN q.rate = 0 THEN NULL ELSE 1.0 / q.rate END AS rate
  FROM priced p JOIN latest l ON l.entity = p.entity AND l.id = p.id AND l.resource_version = p.resource_version
  LEFT JOIN quotes q ON q.currency_code = p.currency_code)
SELECT entity, id, customer_id, status, currency_code, rate, total_plan_value, total_mrr, total_mrr_discount,
       total_plan_value * rate AS total_plan_value_EUR, total_mrr * rate AS MRR_EUR,
       total_mrr_discount * rate AS MRR_discount_EUR, (total_mrr * 12) * rate AS ARR_EUR,
       (total_mrr_discount * 12) * rate AS ARR_discount_EUR
FROM j"""

# ----------------------------------------------------------------- ingestion

CURSOR_OF = """(SELECT entity, max("cursor") AS "cursor" FROM sync_cursors WHERE endpoint = '{endpoint}'
                GROUP BY entity)"""

CHANGED_SINCE = f"""
SELECT f.id, f.entity, f.updated_at, f.resource_version, f.deleted, {_utc('f.landed_at')} AS landed_at
FROM subscription_feed f LEFT JOIN {CURSOR_OF.format(endpoint='subscriptions')} c ON c.entity = f.entity
WHERE f.updated_at >= coalesce(c."cursor", {RUN_DAY_BEFORE_EPOCH})"""

PAGES = """
SELECT *, CASE WHEN http_status <> 200 THEN 'http_status'
               WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
               WHEN json_type(json_extract(body, '$.list')) IS DISTINCT FROM 'ARRAY' THEN 'no_list' END AS reason
FROM invoice_pages"""

INVOICE_RECORDS = f"""
SELECT entity, page_id, position,
       json_extract_string(e, '$.invoice.id') AS id,
       json_extract_string(e, '$.invoice.customer_id') AS customer_id,
       json_extract_string(e, '$.invoice.subscription_id') AS subscription_id,
       json_extract_string(e, '$.invoice.status') AS status,
       json_extract_string(e, '$.invoice.currency_code') AS currency_code,
       CAST(json_extract_string(e, '$.invoice.total') AS BIGINT) AS total,
       CAST(json_extract_string(e, '$.invoice.amount_paid') AS BIGINT) AS amount_paid,
       CAST(json_extract_string(e, '$.invoice.amount_due') AS BIGINT) AS amount_due,
       CAST(json_extract_string(e, '$.invoice.updated_at') AS BIGINT) AS updated_at,
       CAST(json_extract_string(e, '$.invoice.deleted') AS BOOLEAN) AS deleted,
       CAST(json_extract_string(e, '$.invoice.resource_version') AS BIGINT) AS resource_version,
       CAST(json_array_length(e, '$.invoice.line_items') AS INTEGER) AS line_item_count,
       CAST(json_extract_string(e, '$.invoice.date') AS BIGINT) AS invoice_date,
       CAST(json_extract_string(e, '$.invoice.due_date') AS BIGINT) AS due_date
FROM (SELECT entity, page_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS e
      FROM (SELECT entity, page_id, json_extract(body, '$.list[*]') AS l FROM ({PAGES}) WHERE reason IS NULL))"""

UNWRAP_INVOICE_PAGES = f"""
SELECT entity, page_id, position, id, customer_id, subscription_id, status, updated_at, deleted, total
FROM ({INVOICE_RECORDS})"""

QUARANTINE_BAD_PAGES = f"""
SELECT page_id, entity, {_utc('fetched_at')} AS fetched_at, http_status, reason FROM ({PAGES})
WHERE reason IS NOT NULL"""

LATEST_INVOICES = f"""
WITH r AS ({INVOICE_RECORDS}),
dead AS (SELECT DISTINCT entity, id FROM r WHERE deleted),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.entity, r.id ORDER BY r.updated_at DESC, r.resource_version DESC)
           AS rn
  FROM r WHERE NOT EXISTS (SELECT 1 FROM dead d WHERE d.entity = r.entity AND d.id = r.id))
SELECT entity, id, customer_id, subscription_id, status, currency_code, total, amount_paid, amount_due, updated_at,
       resource_version, line_item_count
FROM ranked WHERE rn = 1"""

INVOICE_TOTALS_MONTH = f"""
WITH r AS ({INVOICE_RECORDS}),
dead AS (SELECT DISTINCT entity, id FROM r WHERE deleted),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.entity, r.id ORDER BY r.updated_at DESC, r.resource_version DESC)
           AS rn
  FROM r WHERE NOT EXISTS (SELECT 1 FROM dead d WHERE d.entity = r.entity AND d.id = r.id))
SELECT strftime({_loc('k.invoice_date')}, '%Y-%m') AS month, k.entity, k.currency_code, k.status,
       count(*) AS invoices, CAST(sum(k.total) AS BIGINT) AS total, CAST(sum(k.amount_paid) AS BIGINT) AS amount_paid,
       CAST(sum(k.amount_due) AS BIGINT) AS amount_due
FROM ranked k LEFT JOIN site_zones z ON z.entity = k.entity
WHERE k.rn = 1
GROUP BY ALL"""

RECEIVABLES_AGING_MONTH = f"""
WITH r AS ({INVOICE_RECORDS}),
state AS (
  SELECT * FROM (
    SELECT mo.month, mo.m_to, r.*, {_loc('r.due_date')} AS due,
           row_number() OVER (PARTITION BY mo.month, r.entity, r.id
                              ORDER BY r.updated_at DESC, r.resource_version DESC) AS rn
    FROM r LEFT JOIN site_zones z ON z.entity = r.entity
    JOIN ({_months(FIRST, LAST)}) mo ON {_loc('r.updated_at')} < mo.m_to) WHERE rn = 1),
owed AS (
  SELECT *, date_diff('day', CAST(due AS DATE), CAST(m_to AS DATE)) AS days FROM state
  WHERE amount_due > 0 AND status IS DISTINCT FROM 'voided' AND deleted IS DISTINCT FROM true),
sums AS (
  SELECT month, entity, currency_code,
         CASE WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
              WHEN days > 0 THEN '1-30' ELSE 'not_due' END AS age,
         count(*) AS invoices, CAST(sum(amount_due) AS BIGINT) AS amount_due FROM owed GROUP BY ALL)
SELECT s.*, s.amount_due * m.rate AS amount_due_eur
FROM sums s LEFT JOIN ({MONTH_END_RATES}) m ON m.month = s.month AND m.currency_code = s.currency_code"""

UNBILLED_SUBSCRIPTIONS = f"""
WITH r AS ({INVOICE_RECORDS}),
issued AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC, resource_version DESC) AS rn,
           bool_or(coalesce(deleted, false)) OVER (PARTITION BY entity, id) AS dead FROM r)
  WHERE rn = 1 AND NOT dead AND status IS DISTINCT FROM 'voided'),
terms AS (
  SELECT DISTINCT ON (entity, id, resource_version) entity, id, resource_version, current_term_start AS t0,
         current_term_end AS t1
  FROM subscription_feed ORDER BY entity, id, resource_version, landed_at DESC),
paying AS (
  SELECT l.*, t.t0, t.t1, p.total_subscription_value AS value
  FROM ({LATEST_SUBSCRIPTIONS}) l JOIN terms t USING (entity, id, resource_version)
  JOIN ({PRICED_HISTORY}) p USING (entity, id, resource_version)
  WHERE l.status IN ('active', 'non_renewing') AND p.total_subscription_value > 0)
SELECT y.entity, y.id, y.customer_id, y.status, y.currency_code, y.current_term_start, y.current_term_end,
       y.value AS total_subscription_value,
       (SELECT max({_loc('i.invoice_date')}) FROM issued i WHERE i.entity = y.entity AND i.subscription_id = y.id)
         AS last_invoice_at
FROM paying y LEFT JOIN site_zones z ON z.entity = y.entity
WHERE NOT EXISTS (SELECT 1 FROM issued i WHERE i.entity = y.entity AND i.subscription_id = y.id
                  AND i.invoice_date >= y.t0 AND i.invoice_date < y.t1)"""

LAND_INVOICES = f"""
SELECT r.entity, r.page_id, r.id, r.customer_id, r.subscription_id, r.status, r.currency_code, r.total,
       r.amount_paid, r.amount_due, r.updated_at, r.deleted, r.line_item_count
FROM ({INVOICE_RECORDS}) r LEFT JOIN {CURSOR_OF.format(endpoint='invoices')} c ON c.entity = r.entity
WHERE r.updated_at >= coalesce(c."cursor", {RUN_DAY_BEFORE_EPOCH})"""

DAILY_INGESTION = f"""
WITH sel AS (
  SELECT f.entity, 'subscriptions' AS endpoint, f.updated_at FROM subscription_feed f
  LEFT JOIN {CURSOR_OF.format(endpoint='subscriptions')} c ON c.entity = f.entity
  WHERE f.updated_at >= coalesce(c."cursor", {RUN_DAY_BEFORE_EPOCH})
  UNION ALL
  SELECT f.entity, 'customers', f.updated_at FROM customer_feed f
  LEFT JOIN {CURSOR_OF.format(endpoint='customers')} c ON c.entity = f.entity
  WHERE f.updated_at >= coalesce(c."cursor", {RUN_DAY_BEFORE_EPOCH})
  UNION ALL
  SELECT r.entity, 'invoices', r.updated_at FROM ({INVOICE_RECORDS}) r
  LEFT JOIN {CURSOR_OF.format(endpoint='invoices')} c ON c.entity = r.entity
  WHERE r.updated_at >= coalesce(c."cursor", {RUN_DAY_BEFORE_EPOCH})),
agg AS (SELECT entity, endpoint, count(*) AS records, max(updated_at) AS mx FROM sel GROUP BY entity, endpoint),
cur AS (SELECT entity, endpoint, max("cursor") AS "cursor" FROM sync_cursors GROUP BY entity, endpoint)
SELECT coalesce(a.entity, c.entity) AS entity, coalesce(a.endpoint, c.endpoint) AS endpoint,
       CAST(coalesce(a.records, 0) AS BIGINT) AS records, coalesce(a.mx, c."cursor") AS new_cursor
FROM agg a FULL OUTER JOIN cur c ON c.entity = a.entity AND c.endpoint = a.endpoint"""

INGEST_INCREMENTAL = """
SELECT 'subscriptions' AS table_name, entity, count(*) AS raw_rows, max(updated_at) AS max_updated_epoch
FROM subscription_feed GROUP BY entity
UNION ALL
SELECT 'customers', entity, count(*), max(updated_at) FROM customer_feed GROUP BY entity"""

INGEST_INVOICE_PAGES_STREAM = f"""
WITH p AS ({PAGES}),
r AS (SELECT entity, count(*) AS records FROM ({INVOICE_RECORDS}) GROUP BY entity)
SELECT p.entity, count(*) AS pages, count(p.reason) AS quarantined, CAST(coalesce(max(r.records), 0) AS BIGINT)
       AS records
FROM p LEFT JOIN r ON r.entity = p.entity GROUP BY p.entity"""

_LATEST_TABLE_SQL = {
    "latest_subscriptions": LATEST_SUBSCRIPTIONS, "latest_customers": LATEST_CUSTOMERS,
    "latest_addons": LATEST_ADDONS, "latest_applied_coupons": LATEST_APPLIED_COUPONS,
    "latest_one_off_fees": LATEST_ONE_OFF_FEES, "latest_contract_terms": LATEST_CONTRACT_TERMS,
    "latest_billing_addresses": LATEST_BILLING_ADDRESSES, "latest_contacts": LATEST_CONTACTS,
    "latest_balances": LATEST_BALANCES, "latest_rates": LATEST_RATES,
}

LATEST_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in _LATEST_TABLE_SQL.items())

PUBLISH_TABLES = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, 0 AS partition_count"
     for name, sql in _LATEST_TABLE_SQL.items()]
    + [f"SELECT 'monthly_snapshot', (SELECT count(*) FROM ({_snapshot(FIRST, LAST)})), 36",
       f"SELECT 'monthly_processed', (SELECT count(*) FROM ({COMPARISON_BACKFILL})), 36"])

LATE_ARRIVALS = f"""
WITH v AS (SELECT entity, id, resource_version, max(updated_at) AS updated_epoch, min(landed_at) AS first_landed_at
           FROM subscription_feed GROUP BY entity, id, resource_version),
w AS (SELECT v.*, min(first_landed_at) OVER (PARTITION BY entity, id
                                             ORDER BY updated_epoch DESC, resource_version DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_landed_at
      FROM v)
SELECT entity, id, resource_version, updated_epoch, {_utc('first_landed_at')} AS first_landed_at,
       {_utc('newer_landed_at')} AS newer_landed_at
FROM w WHERE newer_landed_at < first_landed_at"""

REPEATED_DOWNLOADS = """
WITH d AS (SELECT entity, CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, id, resource_version,
                  count(*) AS n
           FROM subscription_feed GROUP BY ALL),
f AS (SELECT d.*, min(landing_date) OVER (PARTITION BY entity, id, resource_version) AS first_date FROM d)
SELECT entity, landing_date, CAST(sum(n) AS BIGINT) AS landed_rows, count(*) AS versions,
       CAST(sum(n) - count(*) AS BIGINT) AS same_day_repeats,
       count(*) FILTER (WHERE first_date < landing_date) AS seen_before
FROM f GROUP BY entity, landing_date"""

# ----------------------------------------------------------------- invoices, credits and tenure

NORMALIZE_INVOICES = f"""
WITH e AS (
  SELECT entity, page_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS e
  FROM (SELECT entity, page_id, CAST(json_extract(body, '$.list') AS JSON[]) AS l FROM ({PAGES}) WHERE reason IS NULL)),
x AS (
  SELECT entity, page_id, position, e, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS line_position, unnest(l) AS n
  FROM (SELECT *, CAST(json_extract(e, '$.invoice.line_items') AS JSON[]) AS l FROM e))
SELECT x.page_id, x.position, x.line_position, x.entity, e->>'$.invoice.id' AS invoice_id, e->>'$.invoice.customer_id' AS customer_id,
       e->>'$.invoice.subscription_id' AS subscription_id, e->>'$.invoice.status' AS status,
       e->>'$.invoice.currency_code' AS currency_code, {_loc("(e->>'$.invoice.date')")} AS invoice_date,
       {_loc("(e->>'$.invoice.updated_at')")} AS updated_at, CAST(e->>'$.invoice.updated_at' AS BIGINT) AS updated_epoch,
       n->>'$.id' AS line_id, n->>'$.entity_type' AS entity_type, n->>'$.entity_id' AS entity_id,
       n->>'$.description' AS description, CAST(n->>'$.quantity' AS BIGINT) AS quantity, CAST(n->>'$.amount' AS BIGINT) AS amount
FROM x LEFT JOIN site_zones z ON z.entity = x.entity"""

INVOICE_VERSION_ASOF = f"""
WITH r AS ({INVOICE_RECORDS}),
latest AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC, resource_version DESC) AS rn,
                        max(coalesce(deleted, false)) OVER (PARTITION BY entity, id) AS dead FROM r) WHERE rn = 1 AND NOT dead),
found AS (
  SELECT i.*, p.resource_version AS version, p.plan_id, p.billing_period, p.billing_period_unit, p.currency_code AS worth_in,
         p.total_subscription_value AS worth,
         row_number() OVER (PARTITION BY i.entity, i.id ORDER BY p.updated_epoch DESC NULLS LAST, p.resource_version DESC) AS nth
  FROM latest i LEFT JOIN ({PRICED}) p
    ON p.entity = i.entity AND p.id = i.subscription_id AND p.updated_epoch <= i.invoice_date)
SELECT f.entity, f.id AS invoice_id, f.customer_id, f.subscription_id, f.status, f.currency_code,
       {_loc('f.invoice_date')} AS invoice_date, f.total, f.version AS resource_version, f.plan_id, f.billing_period,
       f.billing_period_unit, f.worth AS subscription_value,
       CASE WHEN f.currency_code = f.worth_in THEN f.total - f.worth END AS difference
FROM found f LEFT JOIN site_zones z ON z.entity = f.entity WHERE nth = 1"""

CREDIT_ALLOCATION = f"""
WITH months AS ({_months(FIRST, LAST)}), r AS ({INVOICE_RECORDS}),
owed AS (
  SELECT * FROM (
    SELECT mo.month, r.*, {_loc('r.due_date')} AS due,
           row_number() OVER (PARTITION BY mo.month, r.entity, r.id ORDER BY r.updated_at DESC, r.resource_version DESC) AS rn
    FROM r LEFT JOIN site_zones z ON z.entity = r.entity JOIN months mo ON {_loc('r.updated_at')} < mo.m_to)
  WHERE rn = 1 AND amount_due > 0 AND status IS DISTINCT FROM 'voided' AND deleted IS DISTINCT FROM true),
customers AS (
  SELECT * FROM (
    SELECT mo.month, c.*, row_number() OVER (PARTITION BY mo.month, c.entity, c.id
                                             ORDER BY c.updated_at DESC, c.resource_version DESC) AS rn
    FROM customer_feed c LEFT JOIN site_zones z ON z.entity = c.entity JOIN months mo ON {_loc('c.updated_at')} < mo.m_to)
  WHERE rn = 1),
credits AS (
  SELECT month, entity, id AS customer_id, b.currency_code,
         sum(coalesce(b.promotional_credits, 0) + coalesce(b.refundable_credits, 0) + coalesce(b.excess_payments, 0)) AS credit
  FROM (SELECT month, entity, id, unnest(list_distinct(balances)) AS b FROM customers) GROUP BY ALL),
due AS (
  SELECT o.*, greatest(0, coalesce(c.credit, 0)) AS credit,
         coalesce(sum(o.amount_due) OVER (PARTITION BY o.month, o.entity, o.customer_id, o.currency_code
                                          ORDER BY o.due NULLS LAST, o.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM owed o LEFT JOIN credits c USING (month, entity, customer_id, currency_code)),
paid AS (SELECT *, CAST(greatest(0, least(amount_due, credit - before)) AS BIGINT) AS credit_applied FROM due)
SELECT month, entity, id AS invoice_id, customer_id, currency_code, due AS due_date, amount_due, credit_applied,
       amount_due - credit_applied AS amount_left FROM paid"""

SERVICE_SPELLS = f"""
WITH v AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY entity, id ORDER BY updated_at, resource_version) AS nxt
  FROM (SELECT DISTINCT ON (entity, id, resource_version) * FROM subscription_feed
        ORDER BY entity, id, resource_version, landed_at DESC)),
spans AS (
  SELECT entity, customer_id, id, greatest(updated_at, current_term_start) AS s,
         CASE WHEN nxt IS NULL THEN current_term_end ELSE least(current_term_end, nxt) END AS e
  FROM v WHERE status IN ('active', 'non_renewing') AND deleted IS DISTINCT FROM true
    AND abs(current_term_start) <= 9223372036 AND abs(current_term_end) <= 9223372036),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY entity, customer_id ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
  FROM spans WHERE s < e),
numbered AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY entity, customer_id ORDER BY s, e
                                                         ROWS UNBOUNDED PRECEDING) AS spell FROM marked),
merged AS (SELECT entity, customer_id, spell, min(s) AS s, max(e) AS e, count(DISTINCT id) AS subscriptions FROM numbered GROUP BY ALL)
SELECT m.entity, m.customer_id, CAST(m.spell AS INTEGER) AS spell, {_loc('m.s')} AS spell_start, {_loc('m.e')} AS spell_end,
       m.e - m.s AS seconds, m.subscriptions
FROM merged m LEFT JOIN site_zones z ON z.entity = m.entity"""

ARR_CUBE_MONTH = f"""
WITH s AS ({BACKFILL_ROWS}),
known AS (
  SELECT * FROM (
    SELECT mo.month, c.entity, c.id AS customer_id, c.billing_address.country AS country,
           row_number() OVER (PARTITION BY mo.month, c.entity, c.id ORDER BY c.updated_at DESC, c.resource_version DESC) AS rn
    FROM customer_feed c LEFT JOIN site_zones z ON z.entity = c.entity
    JOIN ({_months(FIRST, LAST)}) mo ON {_loc('c.updated_at')} < mo.m_to) WHERE rn = 1)
SELECT s.month, s.entity, k.country, s.plan_id, grouping(s.entity) = 1 AS all_entities, grouping(k.country) = 1 AS all_countries,
       grouping(s.plan_id) = 1 AS all_plans, count(*) AS subscriptions, count(DISTINCT (s.entity, s.customer_id)) AS customers,
       coalesce(sum(s.ARR_EUR), 0) AS arr_eur
FROM s LEFT JOIN known k ON k.month = s.month AND k.entity = s.entity AND k.customer_id = s.customer_id
WHERE s.status IN ('active', 'non_renewing') GROUP BY s.month, CUBE (s.entity, k.country, s.plan_id)"""

CUSTOMER_SURVIVAL = f"""
WITH s AS (SELECT entity, customer_id, customer_new, customer_churn,
                  CAST(left(month, 4) AS INTEGER) * 12 + CAST(right(month, 2) AS INTEGER) AS m FROM ({BACKFILL_ROWS})),
begun AS (SELECT entity, customer_id, min(m) AS first FROM s WHERE customer_new GROUP BY ALL),
times AS (
  SELECT entity, customer_id, min(m) FILTER (customer_churn AND m >= first) - first AS churned_at, max(m) - first AS seen
  FROM s JOIN begun USING (entity, customer_id) GROUP BY entity, customer_id, first),
ends AS (SELECT entity, coalesce(churned_at, seen) AS months, churned_at IS NOT NULL AS churned FROM times),
steps AS (SELECT entity, unnest(range(0, max(months) + 1)) AS months FROM ends GROUP BY entity),
counts AS (
  SELECT t.entity, t.months, count(*) FILTER (e.months >= t.months) AS at_risk,
         count(*) FILTER (e.months = t.months AND e.churned) AS churned
  FROM steps t JOIN ends e ON e.entity = t.entity GROUP BY ALL)
SELECT entity, CAST(months AS INTEGER) AS months, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY entity ORDER BY months) AS survival FROM counts"""


DEFERRED_REVENUE_MONTH = f"""
WITH i AS (
  SELECT entity, currency_code, coalesce(total, 0) AS total, date_trunc('month', invoice_date) AS begun,
         CASE WHEN billing_period IS NULL OR billing_period < 1 THEN 1 WHEN billing_period_unit = 'month' THEN billing_period
              ELSE billing_period * 12 END AS n
  FROM ({INVOICE_VERSION_ASOF}) WHERE invoice_date IS NOT NULL AND status IS DISTINCT FROM 'voided'),
steps AS (SELECT *, unnest(range(0, CAST(n AS BIGINT))) AS k FROM i),
parts AS (SELECT *, strftime(begun + to_months(CAST(k AS INTEGER)), '%Y-%m') AS month FROM steps)
SELECT month, entity, currency_code,
       CAST(coalesce(sum(total) FILTER (k = 0), 0) AS BIGINT) AS invoiced, sum(total / n) AS recognised,
       sum(total * (n - 1 - k) / n) AS deferred
FROM parts WHERE month BETWEEN '{FIRST}' AND '{LAST}' GROUP BY month, entity, currency_code"""

ACCOUNT_GROUPS = f"""
WITH RECURSIVE c AS (SELECT entity, id, cf_holding_id, relationship FROM ({LATEST_CUSTOMERS})),
named AS (
  SELECT entity, id, unnest([relationship ->> '$.parent_id', relationship ->> '$.root_id']) AS name
  FROM c WHERE json_valid(relationship)),
shared AS (
  SELECT entity, id, ['holding', cf_holding_id] AS thing FROM c WHERE regexp_matches(cf_holding_id, '\\S')
  UNION SELECT entity, id, [entity, name] FROM named WHERE regexp_matches(name, '\\S')
  UNION SELECT entity, id, [entity, id] FROM c),
links AS (SELECT DISTINCT a.entity, a.id, b.entity AS to_entity, b.id AS to_id FROM shared a JOIN shared b USING (thing)),
reached AS (
  SELECT entity, id, entity AS to_entity, id AS to_id FROM c
  UNION SELECT r.entity, r.id, l.to_entity, l.to_id FROM reached r JOIN links l ON l.entity = r.to_entity AND l.id = r.to_id),
arr AS (SELECT entity, customer_id, sum(ARR_EUR) AS arr FROM ({LATEST_IN_EUR}) WHERE status IN ('active', 'non_renewing') GROUP BY ALL),
grouped AS (SELECT entity, id, min((to_entity, to_id)) AS g FROM reached GROUP BY ALL),
members AS (SELECT m.*, coalesce(a.arr, 0) AS arr FROM grouped m LEFT JOIN arr a ON a.entity = m.entity AND a.customer_id = m.id)
SELECT entity, id AS customer_id, g[1] AS group_entity, g[2] AS group_customer_id, count(*) OVER (PARTITION BY g) AS group_customers,
       arr AS arr_eur, sum(arr) OVER (PARTITION BY g) AS group_arr_eur FROM members"""


QUERIES = {
    "deferred_revenue_month": DEFERRED_REVENUE_MONTH,
    "account_groups": ACCOUNT_GROUPS,
    "latest_state_stream": LATEST_SUBSCRIPTIONS,
    "customer_cohort_arr": CUSTOMER_COHORT_ARR,
    "arr_restatements": ARR_RESTATEMENTS,
    "refresh_snapshots": REFRESH_SNAPSHOTS,
    "normalize_invoices": NORMALIZE_INVOICES,
    "invoice_version_asof": INVOICE_VERSION_ASOF,
    "credit_allocation": CREDIT_ALLOCATION,
    "service_spells": SERVICE_SPELLS,
    "customer_survival": CUSTOMER_SURVIVAL,
    "arr_cube_month": ARR_CUBE_MONTH,
    "receivables_aging_month": RECEIVABLES_AGING_MONTH,
    "unbilled_subscriptions": UNBILLED_SUBSCRIPTIONS,
    "normalize_subscriptions": NORMALIZE_SUBSCRIPTIONS,
    "normalize_customers": NORMALIZE_CUSTOMERS,
    "raw_addons": RAW_ADDONS,
    "raw_contract_terms": RAW_CONTRACT_TERMS,
    "raw_one_off_fees": RAW_ONE_OFF_FEES,
    "raw_applied_coupons": RAW_APPLIED_COUPONS,
    "raw_billing_addresses": RAW_BILLING_ADDRESSES,
    "raw_contacts": RAW_CONTACTS,
    "raw_balances": RAW_BALANCES,
    "shipping_and_dues": SHIPPING_AND_DUES,
    "epoch_to_local": EPOCH_TO_LOCAL,
    "latest_subscriptions": LATEST_SUBSCRIPTIONS,
    "latest_customers": LATEST_CUSTOMERS,
    "latest_addons": LATEST_ADDONS,
    "latest_applied_coupons": LATEST_APPLIED_COUPONS,
    "latest_one_off_fees": LATEST_ONE_OFF_FEES,
    "latest_contract_terms": LATEST_CONTRACT_TERMS,
    "latest_billing_addresses": LATEST_BILLING_ADDRESSES,
    "latest_contacts": LATEST_CONTACTS,
    "latest_balances": LATEST_BALANCES,
    "latest_rates": LATEST_RATES,
    "upsert_latest_subscriptions": UPSERT_LATEST_SUBSCRIPTIONS,
    "subscription_history": SUBSCRIPTION_HISTORY,
    "subscription_validity": SUBSCRIPTION_VALIDITY,
    "rate_series": RATE_SERIES,
    "month_end_rates": MONTH_END_RATES,
    "priced_history": PRICED_HISTORY,
    "customer_asof_month_end": CUSTOMER_ASOF_MONTH_END,
    "monthly_snapshot": MONTHLY_SNAPSHOT,
    "monthly_snapshot_manual_rates": MONTHLY_SNAPSHOT_MANUAL_RATES,
    "snapshot_backfill": SNAPSHOT_BACKFILL,
    "monthly_comparison": MONTHLY_COMPARISON,
    "comparison_backfill": COMPARISON_BACKFILL,
    "monthly_kpis": MONTHLY_KPIS,
    "kpi_series": KPI_SERIES,
    "kpis_by_entity": KPIS_BY_ENTITY,
    "arr_by_currency_month": ARR_BY_CURRENCY_MONTH,
    "customer_arr_month": CUSTOMER_ARR_MONTH,
    "top_customers_by_arr": TOP_CUSTOMERS_BY_ARR,
    "churned_customers_month": CHURNED_CUSTOMERS_MONTH,
    "new_customers_month": NEW_CUSTOMERS_MONTH,
    "cross_sell_month": CROSS_SELL_MONTH,
    "coupon_discount_month": COUPON_DISCOUNT_MONTH,
    "status_counts_month": STATUS_COUNTS_MONTH,
    "mrr_by_plan_month": MRR_BY_PLAN_MONTH,
    "addon_value_month": ADDON_VALUE_MONTH,
    "unpriced_subscriptions_month": UNPRICED_SUBSCRIPTIONS_MONTH,
    "fx_effect_by_currency_month": FX_EFFECT_BY_CURRENCY_MONTH,
    "arr_bridge_month": ARR_BRIDGE_MONTH,
    "latest_in_eur": LATEST_IN_EUR,
    "mrr_movements_month": MRR_MOVEMENTS_MONTH,
    "net_revenue_retention_month": NET_REVENUE_RETENTION_MONTH,
    "latest_tables": LATEST_TABLES,
    "publish_tables": PUBLISH_TABLES,
    "late_arrivals": LATE_ARRIVALS,
    "repeated_downloads": REPEATED_DOWNLOADS,
}
