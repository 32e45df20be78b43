"""Catalog of every table the jobs read or write, with its zone, name, schema and constraints.

Schemas are never inferred. Timestamps have no time zone, and monetary amounts are decimals. USD
values are doubles rounded to whole cents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema, constraints and layout of a table stored under `<root>/<zone>/<name>`."""

    zone: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    # Foreign keys: maps each column to the parent table whose column of the same name it references.
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    # Sort order within each file, used only to improve compression.
    sort_by: tuple[str, ...] = ()
    # The column that numbers source rows in arrival order.
    ordinal: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
TIMESTAMP = "timestamp_ntz"
ITEMS = "array<struct<sku:string,qty:int,unit_price:double>>"

CUSTOMER_FIELDS = {
    "customer_id": "string",
    "name": "string",
    "email": "string",
    "country": "string",
    "signup_date": "string",
}
ORDER_HEADER = {
    "order_id": "string",
    "customer_id": "string",
    "order_date": "date",
    "amount": MONEY,
    "currency": "string",
    "status": "string",
}
ORDER_FIELDS = {**ORDER_HEADER, "items": ITEMS}
RAW_ORDER_FIELDS = {**ORDER_FIELDS, "order_date": "string"}
PAYMENT_FIELDS = {
    "order_id": "string",
    "payment_date": "date",
    "payment_method": "string",
    "paid_amount": MONEY,
}
RAW_PAYMENT_FIELDS = {
    **PAYMENT_FIELDS,
    "payment_date": "string",
    "paid_amount": "string",
}
PROFILE_ATTRIBUTE_FIELDS = {
    "segment": "string",
    "kyc_status": "string",
    "risk_score": "int",
    "country_iso2": "string",
}
PROFILE_VERSION_FIELDS = {
    "customer_id": "string",
    **PROFILE_ATTRIBUTE_FIELDS,
    "effective_from": TIMESTAMP,
    "effective_to": TIMESTAMP,
    "is_current": "boolean",
}
PROFILE_FIELDS = {
    "profile_id": "bigint",
    **PROFILE_VERSION_FIELDS,
    "updated_at": TIMESTAMP,
}
RATE_FIELDS = {
    "rate_date": "date",
    "base_currency": "string",
    "quote_currency": "string",
    "fx_rate": "double",
    "source": "string",
    "ingested_at": TIMESTAMP,
}
ARRIVAL_FIELDS = {"arrival_no": "bigint"}
INGESTION_FIELDS = {"ingested_at": TIMESTAMP}
RECORD_POSITION_FIELDS = {"file_no": "bigint", "record_no": "int"}
ISSUE_FIELDS = {"issue": "string"}
ORIGIN_FIELDS = {"origin": "string"}

# Raw zone: source data as ingested.

RAW_CUSTOMERS = TableSpec(
    "raw", "raw_customers", {**ARRIVAL_FIELDS, **CUSTOMER_FIELDS}, ordinal="arrival_no"
)
RAW_ORDERS = TableSpec(
    "raw",
    "raw_orders",
    {**ARRIVAL_FIELDS, **RAW_ORDER_FIELDS, **INGESTION_FIELDS},
    ordinal="arrival_no",
)
RAW_PAYMENTS = TableSpec(
    "raw",
    "raw_payments",
    {**ARRIVAL_FIELDS, **RAW_PAYMENT_FIELDS, **INGESTION_FIELDS},
    ordinal="arrival_no",
)
RAW_PROFILES = TableSpec(
    "raw", "raw_customer_profile", PROFILE_FIELDS, ordinal="profile_id"
)
RAW_RATES = TableSpec("raw", "raw_fx_rates", RATE_FIELDS)

SOURCE_FILE_FIELDS = {"file_no": "bigint", **INGESTION_FIELDS, "content": "string"}
CUSTOMER_FILES = TableSpec("raw", "customer_files", SOURCE_FILE_FIELDS)
ORDER_FILES = TableSpec("raw", "order_files", SOURCE_FILE_FIELDS)
CUSTOMER_RECORDS = TableSpec(
    "raw", "customer_records", {**RECORD_POSITION_FIELDS, **CUSTOMER_FIELDS}
)
ORDER_RECORDS = TableSpec(
    "raw", "order_records", {**RECORD_POSITION_FIELDS, **RAW_ORDER_FIELDS}
)
UNDECLARED_FIELDS = "array<struct<field_name:string,json_type:string,value_json:string,value_text:string>>"
FULL_ORDER_RECORDS = TableSpec(
    "raw", "order_records", {**ORDER_RECORDS.columns, "undeclared": UNDECLARED_FIELDS}
)
PROFILE_CHANGES = TableSpec(
    "raw",
    "profile_changes",
    {
        "change_id": "bigint",
        "customer_id": "string",
        **PROFILE_ATTRIBUTE_FIELDS,
        "effective_from": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
)
COUNTRY_ALIASES = TableSpec(
    "raw", "country_aliases", {"spelling": "string", "country_iso2": "string"}
)

# Cleaned zone.

CLEANED_CUSTOMERS = TableSpec(
    "cleaned", "clean_customers", {**ARRIVAL_FIELDS, **CUSTOMER_FIELDS}
)
CLEANED_ORDERS = TableSpec(
    "cleaned", "clean_orders", {**ARRIVAL_FIELDS, **ORDER_FIELDS}
)
CLEANED_PAYMENTS = TableSpec(
    "cleaned", "clean_payments", {**ARRIVAL_FIELDS, **RAW_PAYMENT_FIELDS}
)
CLEANED_RATES = TableSpec("cleaned", "clean_fx_rates", RATE_FIELDS)
CLEANED_PROFILES = TableSpec("cleaned", "clean_customer_profiles", PROFILE_FIELDS)

# Quarantine zone: rows rejected or corrected by a data quality rule, tagged with its issue code.

REJECTED_RECORD_FIELDS = {**RECORD_POSITION_FIELDS, "text": "string", **ISSUE_FIELDS}
REJECTED_CUSTOMER_LINES = TableSpec(
    "quarantine", "rejected_customer_lines", REJECTED_RECORD_FIELDS
)
REJECTED_ORDER_RECORDS = TableSpec(
    "quarantine", "rejected_order_records", REJECTED_RECORD_FIELDS
)
INVALID_QUOTES = TableSpec(
    "quarantine", "unusable_fx_quotes", {**RATE_FIELDS, **ISSUE_FIELDS}
)
RATE_SPIKES = TableSpec(
    "quarantine",
    "quarantine_fx_spikes",
    {**RATE_FIELDS, "rolling_median": "double", **ISSUE_FIELDS},
)
COUNTRY_MISMATCHES = TableSpec(
    "quarantine", "quarantine_country_mismatches", {**PROFILE_FIELDS, **ISSUE_FIELDS}
)
PROFILE_OVERLAPS = TableSpec(
    "quarantine",
    "quarantine_profile_overlaps",
    {**PROFILE_FIELDS, "next_effective_from": TIMESTAMP, **ISSUE_FIELDS},
)
ORPHAN_PROFILES = TableSpec(
    "quarantine", "orphan_profiles", {**PROFILE_FIELDS, **ISSUE_FIELDS}
)
DUPLICATE_FACT_ORDERS = TableSpec(
    "quarantine",
    "repeated_fact_orders",
    {"order_id": "string", "row_count": "bigint"},
    key=("order_id",),
)
DUPLICATE_DIMENSION_CUSTOMERS = TableSpec(
    "quarantine",
    "repeated_dimension_customers",
    {"customer_id": "string", "row_count": "bigint"},
    key=("customer_id",),
)
INVALID_ORDER_CHANGES = TableSpec(
    "quarantine", "unusable_order_changes", {**ORDER_RECORDS.columns, **ISSUE_FIELDS}
)
INVALID_CUSTOMER_CHANGES = TableSpec(
    "quarantine",
    "unusable_customer_changes",
    {**CUSTOMER_RECORDS.columns, **ISSUE_FIELDS},
)


def get_rejects_spec(source: TableSpec) -> TableSpec:
    """Return the quarantine table spec for an extract's malformed records."""
    columns = {
        "source_file": "string",
        "row_no": "bigint",
        "text": "string",
        **ISSUE_FIELDS,
    }
    return TableSpec("quarantine", f"rejected_{source.name}", columns)


def get_undeclared_fields_spec(source: TableSpec) -> TableSpec:
    """Return the table spec for extract fields not in the declared schema. `row_no` is the source row's ordinal."""
    columns = {"row_no": "bigint", "field_name": "string", "value": "string"}
    return TableSpec("raw", f"undeclared_{source.name}", columns)


# Normalized zone: primary and foreign keys are validated on every load.

CUSTOMERS = TableSpec(
    "normalized",
    "customers",
    {**ARRIVAL_FIELDS, **CUSTOMER_FIELDS},
    key=("customer_id",),
)
PROFILES = TableSpec(
    "normalized",
    "customer_profile",
    {
        "profile_id": "bigint",
        "source_profile_id": "bigint",
        **PROFILE_VERSION_FIELDS,
        "updated_at": TIMESTAMP,
    },
    key=("profile_id",),
    required=("profile_id", "customer_id"),
    parents={"customer_id": CUSTOMERS},
)
ORDERS = TableSpec(
    "normalized",
    "orders",
    {**ARRIVAL_FIELDS, **ORDER_FIELDS},
    key=("order_id",),
    required=("order_id", "customer_id", "order_date"),
    parents={"customer_id": CUSTOMERS},
)
PAYMENTS = TableSpec(
    "normalized",
    "payments",
    {"payment_id": "bigint", **ARRIVAL_FIELDS, **PAYMENT_FIELDS},
    key=("payment_id",),
    required=("payment_id", "order_id"),
    parents={"order_id": ORDERS},
)
RATES = TableSpec(
    "normalized",
    "fx_rates_daily",
    RATE_FIELDS,
    key=("rate_date", "base_currency", "quote_currency"),
    required=("rate_date", "base_currency", "quote_currency"),
)

# Warehouse zone: the star schema.

ORDER_FACT = TableSpec(
    "warehouse",
    "fact_orders",
    {
        **ORDER_HEADER,
        "segment": "string",
        "kyc_status": "string",
        "risk_score": "int",
        "fx_rate": "double",
        "amount_usd": "double",
        "order_month": "string",
    },
    partition_by=("order_month",),
    sort_by=("order_id",),
)
ORDER_FACT_VIEW = "curated_orders_enriched"
PAYMENT_TOTALS = TableSpec(
    "warehouse",
    "curated_payments_aggregated",
    {
        "order_id": "string",
        "total_paid_amount": MONEY_TOTAL,
        "last_payment_date": "date",
        "payment_count": "bigint",
    },
    key=("order_id",),
)
DAILY_METRICS = TableSpec(
    "warehouse",
    "mart_daily_metrics",
    {
        "report_date": "date",
        "total_revenue_raw": MONEY_TOTAL,
        "total_revenue_usd": "double",
        "paid_exposure": MONEY_TOTAL,
        "unpaid_exposure": MONEY_TOTAL,
        "high_risk_unpaid_amounts": MONEY_TOTAL,
        "top_segment_by_revenue": "string",
    },
    key=("report_date",),
)
CUSTOMER_DIMENSION = TableSpec(
    "warehouse",
    "dim_customers",
    {
        **CUSTOMER_FIELDS,
        "segment": "string",
        "risk_score": "int",
        "kyc_status": "string",
    },
)
ORDER_LINES = TableSpec(
    "warehouse",
    "order_lines",
    {
        "order_id": "string",
        "line_no": "int",
        "order_date": "date",
        "currency": "string",
        "sku": "string",
        "qty": "int",
        "unit_price": "double",
        "line_total": "double",
    },
    key=("order_id", "line_no"),
)

# Merged zone: tables updated incrementally by the merge jobs.

MERGED_ORDERS = TableSpec(
    "merged",
    "orders",
    {**ORDER_FIELDS, **ORIGIN_FIELDS, **RECORD_POSITION_FIELDS},
    key=("order_id",),
)
# Field-level lineage: the source record that supplied each customer attribute.
CUSTOMER_LINEAGE_FIELDS = {
    f"{name}_from": "struct<file_no:bigint,record_no:int>"
    for name in list(CUSTOMER_FIELDS)[1:]
}
MERGED_CUSTOMERS = TableSpec(
    "merged",
    "customers",
    {**CUSTOMER_FIELDS, **ORIGIN_FIELDS, **CUSTOMER_LINEAGE_FIELDS},
    key=("customer_id",),
)
FIRST_ORDER_ARRIVALS = TableSpec(
    "merged",
    "first_order_arrivals",
    {"order_id": "string", **ARRIVAL_FIELDS, "order_date": "date"},
    key=("order_id",),
)
MERGED_PROFILES = TableSpec(
    "merged",
    "customer_profile",
    {**ORIGIN_FIELDS, "origin_id": "bigint", **PROFILE_VERSION_FIELDS},
    key=("origin", "origin_id"),
)
MERGED_PAYMENT_TOTALS = TableSpec(
    "merged",
    "payment_totals",
    {**PAYMENT_TOTALS.columns, **ORIGIN_FIELDS, **INGESTION_FIELDS, **ARRIVAL_FIELDS},
    key=("order_id",),
)

# Delivered zone: all records, valid or not, from deliveries applied to the normalized tables since their last load.


def _make_delivered_spec(
    spec: TableSpec, key: tuple[str, ...] = tuple(RECORD_POSITION_FIELDS)
) -> TableSpec:
    return replace(spec, zone="delivered", key=key)


DELIVERED_CUSTOMERS = _make_delivered_spec(CUSTOMER_RECORDS)
DELIVERED_CUSTOMER_REJECTS = _make_delivered_spec(REJECTED_CUSTOMER_LINES)
DELIVERED_ORDERS = _make_delivered_spec(ORDER_RECORDS)
DELIVERED_ORDER_REJECTS = _make_delivered_spec(REJECTED_ORDER_RECORDS)
DELIVERED_CHANGES = _make_delivered_spec(PROFILE_CHANGES, key=("change_id",))
DELIVERED = (
    DELIVERED_CUSTOMERS,
    DELIVERED_CUSTOMER_REJECTS,
    DELIVERED_ORDERS,
    DELIVERED_ORDER_REJECTS,
    DELIVERED_CHANGES,
)

# Audit zone: the log of daily runs.

JOB_LOGS = TableSpec(
    "audit",
    "job_logs",
    {
        "log_id": "bigint",
        "run_id": "string",
        "task_name": "string",
        "status": "string",
        "execution_date": TIMESTAMP,
        "log_time": TIMESTAMP,
        "rows_written": "bigint",
    },
    key=("log_id",),
)
