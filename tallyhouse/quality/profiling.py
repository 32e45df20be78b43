"""Data profiling for the raw extracts: string column statistics, JSON schema drift and arrival lag."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    trunc,
)

from tallyhouse import catalog
from tallyhouse.functions import variants
from tallyhouse.functions.dates import month_key
from tallyhouse.operators.parsing import add_pushdown_barrier
from tallyhouse.operators.quantiles import cumulative_histogram, histogram_percentile
from tallyhouse.rules import orders, payments
from tallyhouse.session import session_settings
from tallyhouse.sources.deliveries import parse_json_records
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import materialize

FILE_EXTRACTS = (catalog.RAW_CUSTOMERS, catalog.RAW_ORDERS, catalog.RAW_PAYMENTS)
# A row is late if it is ingested more than this many days after its event date.
LATE_DAYS = 7


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for each string column from value frequencies collected in a single scan."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    cells = df.select(*columns).unpivot([], columns, "column_name", "value")
    # Add a zero-count null per column so that an empty table still appears in the report.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    frequencies = (
        cells.groupBy("column_name", "value").count().unionByName(placeholders)
    )

    def count_rows_where(condition: str) -> Column:
        return F.sum(expr(f"if({condition}, count, 0)"))

    most_frequent = F.min(
        expr("if(value IS NOT NULL, struct(-count AS negated_count, value), NULL)")
    )
    return frequencies.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where("value IS NULL").alias("null_count"),
        count_rows_where("startswith(value, ' ') OR endswith(value, ' ')").alias(
            "padded_count"
        ),
        count_rows_where("value = ''").alias("empty_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
    )


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, padding, length, cardinality and the most frequent value of each raw string column."""
    extracts = Extracts(spark, source_dir)
    profiles = (
        profile_string_columns(extracts.read(spec)).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in FILE_EXTRACTS
    )
    return reduce(DataFrame.union, profiles)


def profile_json_fields(
    records: DataFrame, declared_fields: Collection[str]
) -> DataFrame:
    """Count `parse_json_records` records per top-level field and JSON type, with first and last seen times."""
    fields = records.select(
        "ingested_at", explode_outer("fields").alias("field_name", "value")
    )
    typed_fields = fields.filter("field_name IS NOT NULL").withColumn(
        "json_type", variants.json_type(col("value"))
    )
    field_stats = typed_fields.groupBy("field_name", "json_type").agg(
        count("*").alias("record_count"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return field_stats.withColumn("declared", col("field_name").isin(*declared_fields))


def detect_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the order files, and whether each field is declared."""
    files = Extracts(spark, source_dir).read(catalog.ORDER_FILES)
    with session_settings(spark, variants.JSON_SETTINGS):
        return materialize(
            profile_json_fields(parse_json_records(files), catalog.RAW_ORDER_FIELDS),
            "drift",
        )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the lag in days from event date to ingestion per source and month, with exact quantiles.

    The 99th percentile indicates the lookback window an incremental load needs.
    """
    extracts = Extracts(spark, source_dir)

    def compute_lags(source_name: str, df: DataFrame, event_date: Column) -> DataFrame:
        return add_pushdown_barrier(df.withColumn("day", event_date), "day").select(
            lit(source_name).alias("source_name"),
            trunc("day", "month").alias("event_month"),
            datediff(col("ingested_at").cast("date"), "day").alias("lag"),
        )

    lags = compute_lags(
        "orders", extracts.read(catalog.RAW_ORDERS), orders.order_date()
    ).union(
        compute_lags(
            "payments", extracts.read(catalog.RAW_PAYMENTS), payments.payment_date()
        )
    )
    group_keys = ["source_name", "event_month"]
    return (
        cumulative_histogram(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum(expr("if(lag < 0, frequency, 0)")).alias("early_count"),
            F.sum(expr(f"if(lag > {LATE_DAYS}, frequency, 0)")).alias("late_count"),
            histogram_percentile("lag", 50).alias("median_lag"),
            histogram_percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
        .withColumn("event_month", month_key("event_month"))
    )
