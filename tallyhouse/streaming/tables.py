"""Table definitions for the streaming jobs. Each job writes to its own zone, so jobs can share a lake."""

from __future__ import annotations

from dataclasses import replace

from tallyhouse import catalog
from tallyhouse.catalog import (
    ARRIVAL_FIELDS,
    INGESTION_FIELDS,
    MONEY,
    MONEY_TOTAL,
    ORDER_HEADER,
    TIMESTAMP,
    TableSpec,
)
from tallyhouse.storage.incremental import IncrementalTable
from tallyhouse.storage.tables import Lake

ZONE = "streams"

FILE_LEDGER = TableSpec(
    ZONE,
    "file_ledger",
    {
        "file_no": "bigint",
        "layout": "string",
        "rows_landed": "bigint",
        "rows_rejected": "bigint",
        "amount_total": MONEY_TOTAL,
    },
    key=("file_no",),
)
FIRST_ARRIVALS = TableSpec(
    ZONE, "first_arrivals", {**ARRIVAL_FIELDS, **ORDER_HEADER}, key=("order_id",)
)
CONVERTED_ARRIVALS = replace(
    FIRST_ARRIVALS, columns={**FIRST_ARRIVALS.columns, "amount_usd": "double"}
)
ORDERS = replace(FIRST_ARRIVALS, name="orders")
ORDER_FACT = replace(catalog.ORDER_FACT, key=("order_id",))
# The mart only looks up fact rows by order id, so skip the shuffle needed to partition by month.
MART_FACT = replace(ORDER_FACT, partition_by=())
RISK_ALERTS = TableSpec(
    ZONE,
    "risk_alerts",
    {
        **ARRIVAL_FIELDS,
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "amount": MONEY,
        "profile_id": "bigint",
        "risk_score": "int",
        "kyc_status": "string",
    },
    key=("arrival_no",),
)
DAILY_REVENUE = TableSpec(
    ZONE,
    "daily_revenue",
    {
        "order_date": "date",
        "currency": "string",
        "order_count": "bigint",
        "revenue_raw": MONEY_TOTAL,
        "revenue_usd": "double",
    },
    key=("order_date", "currency"),
)
SEGMENT_TOTALS = TableSpec(
    ZONE,
    "segment_totals",
    {
        "report_date": "date",
        "segment": "string",
        "row_count": "bigint",
        "payment_count": "bigint",
        "total_revenue_raw": MONEY_TOTAL,
        "total_revenue_usd": "double",
        "paid_exposure": MONEY_TOTAL,
        "unpaid_exposure": MONEY_TOTAL,
        "high_risk_unpaid_amounts": MONEY_TOTAL,
    },
    key=("report_date", "segment"),
)
SEEN_ORDERS = TableSpec(
    ZONE,
    "seen_orders",
    {
        **ARRIVAL_FIELDS,
        "order_id": "string",
        "customer_id": "string",
        **INGESTION_FIELDS,
    },
)
SEEN_PAYMENTS = TableSpec(
    ZONE, "seen_payments", {**ARRIVAL_FIELDS, "order_id": "string", **INGESTION_FIELDS}
)
PAYMENT_MATCHES = TableSpec(
    ZONE,
    "payment_matches",
    {
        "payment_arrival_no": "bigint",
        "order_arrival_no": "bigint",
        "order_id": "string",
        "customer_id": "string",
        "wait_hours": "double",
    },
    key=("payment_arrival_no", "order_arrival_no"),
)
PREFERRED_QUOTES = TableSpec(
    ZONE, "preferred_quotes", catalog.RATE_FIELDS, key=("rate_date", "quote_currency")
)
RATE_SPIKES = TableSpec(
    ZONE,
    "fx_spikes",
    {
        "rate_date": "date",
        "quote_currency": "string",
        "fx_rate": "double",
        "source": "string",
        "rolling_median": "double",
    },
    key=("rate_date", "quote_currency"),
)
CURRENT_PROFILES = TableSpec(
    ZONE,
    "current_profiles",
    {
        "customer_id": "string",
        **catalog.PROFILE_ATTRIBUTE_FIELDS,
        "effective_from": TIMESTAMP,
        "change_id": "bigint",
    },
    key=("customer_id",),
)


def stream_table(lake: Lake, job: str, spec: TableSpec) -> IncrementalTable:
    """Return the job's incremental table for `spec`, stored under `<root>/streams/<job>/<name>`."""
    return IncrementalTable(lake, replace(spec, zone=f"{ZONE}/{job}"))
