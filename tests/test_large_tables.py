"""Test that large-table code paths avoid unnecessary shuffles and writes without changing results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import catalog
from tallyhouse.operators import joins
from tallyhouse.plans import publishing
from tallyhouse.rules import orders, payments, star
from tallyhouse.session import session_settings
from tallyhouse.sources import staging
from tallyhouse.storage import filesystem
from tallyhouse.storage.tables import Lake, conform_to_schema
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    collect_as_map,
    explain_plan,
    collect_rows,
)
from tests.support.shuffles import shuffled_columns, count_shuffled_rows
from tests.support.tables import create_df


def generate_rows(spark, spec, num_rows, **values):
    """Generate synthetic rows for a table from SQL expressions over `id`. Unspecified columns are null."""
    columns = (f"{values.get(name, 'NULL')} AS {name}" for name in spec.columns)
    return conform_to_schema(
        spark.range(num_rows, numPartitions=2).selectExpr(*columns), spec
    )


def test_semi_and_anti_joins_shuffle_only_matching_rows(spark, as_if_large):
    df = spark.range(5000).selectExpr("id", "nullif(string(id), '7') AS key")
    keys_df = spark.range(0, 5000, 100).selectExpr("string(id) AS key")
    matched_df = joins.semi_join(df, keys_df, "key")
    unmatched_df = joins.anti_join(df, keys_df, "key")
    assert sorted(collect_column(matched_df, "id")) == list(range(0, 5000, 100))
    assert sorted(collect_column(unmatched_df, "id")) == [
        row_id for row_id in range(5000) if row_id % 100
    ]
    assert max(count_shuffled_rows(matched_df), count_shuffled_rows(unmatched_df)) < 500


def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    keys = [None, *range(300)] * 2
    df = create_df(spark, zip(keys), key="int")
    keys_df = create_df(spark, zip([None, *range(100)]), key="int")
    assert sorted(collect_column(joins.semi_join(df, keys_df, "key"), "key")) == sorted(
        [*range(100)] * 2
    )
    unmatched_keys = collect_column(joins.anti_join(df, keys_df, "key"), "key")
    assert sorted(unmatched_keys, key=str) == sorted(
        [None, *range(100, 300)] * 2, key=str
    )


def test_shuffles_only_duplicate_and_unknown_customer_orders(spark, as_if_large):
    values = {
        "arrival_no": "id",
        "order_id": "id % 4990",
        "customer_id": "id % 100",
        "order_date": "'2025-01-05'",
    }
    cleaned_df = generate_rows(spark, catalog.CLEANED_ORDERS, 5000, **values)
    loadable_df = orders.select_loadable_orders_with_items(
        cleaned_df, generate_rows(spark, catalog.CUSTOMERS, 99, customer_id="id + 1")
    )
    assert sorted(collect_column(loadable_df, "arrival_no")) == [
        arrival_no for arrival_no in range(4990) if arrival_no % 100
    ]
    assert count_shuffled_rows(loadable_df) < 500


def test_preaggregating_revenue_preserves_mart_results(spark):
    values = {
        "order_id": "id % 90",
        "order_date": "date_from_unix_date(int(id % 3))",
        "amount": "nullif(id, 4)",
    }
    values |= {
        "segment": "nullif(id % 4, 3)",
        "risk_score": "nullif(id, 95)",
        "amount_usd": "nullif(id, 4) / 4",
    }
    fact_df = generate_rows(spark, catalog.ORDER_FACT, 100, **values)
    payment_totals_df = generate_rows(
        spark,
        catalog.PAYMENT_TOTALS,
        50,
        order_id="id * 2",
        total_paid_amount="30",
        payment_count="1",
    )
    preaggregated_df = star.preaggregate_mart_totals(fact_df, payment_totals_df)
    assert_same_rows(
        star.aggregate_daily_totals(preaggregated_df),
        collect_rows(
            star.aggregate_daily_totals(
                star.segment_totals(
                    star.with_payment_totals(fact_df, payment_totals_df)
                )
            )
        ),
    )
    assert not any(
        {"order_id", "amount_usd"} <= columns
        for columns in shuffled_columns(explain_plan(preaggregated_df))
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_stored_table_is_under_half_default_parquet_size(spark, tmp_path):
    df = generate_rows(
        spark,
        catalog.PAYMENTS,
        50_000,
        payment_id="id",
        order_id="concat('O', 1000000 + id)",
    )
    lake = Lake(spark, tmp_path / "lake")
    baseline_path = str(tmp_path / "plain")
    df.write.parquet(baseline_path)
    assert sorted(lake.store(catalog.PAYMENTS, df).collect()) == sorted(df.collect())
    assert filesystem.size(spark, lake.root) < filesystem.size(spark, baseline_path) / 2


def test_large_fact_table_is_partitioned_by_month_without_shuffle(
    spark, tmp_path, as_if_large, written_plans
):
    lake = Lake(spark, tmp_path)
    spec = catalog.ORDER_FACT
    fact_df = generate_rows(
        spark, spec, 90, order_id="id", order_month="concat('2025_0', 1 + id % 3)"
    )
    assert lake.replace(spec, fact_df) == 90
    assert_same_rows(lake.read(spec), collect_rows(fact_df))
    assert shuffled_columns(written_plans[lake.path(spec)]) == []
    assert lake.replace(spec, fact_df.filter("order_id = 'none'")) == 0
    assert lake.read(spec).isEmpty()


def rows_per_file(df):
    return collect_column(
        df.selectExpr("input_file_name() AS file").groupBy("file").count(), "count"
    )


def test_shuffles_full_rows_only_for_orphan_payments(spark, as_if_large):
    payments_df = generate_rows(
        spark,
        catalog.CLEANED_PAYMENTS,
        5000,
        arrival_no="id",
        order_id="nullif(id DIV 2, 0)",
    )
    matched_df = payments.filter_by_stored_orders(
        payments_df, generate_rows(spark, catalog.ORDERS, 2480, order_id="id")
    )
    assert sorted(collect_column(matched_df, "arrival_no")) == list(range(2, 4960))
    assert count_shuffled_rows(matched_df) < 500


def test_review_export_splits_files_by_row_count_for_parallel_reads(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    spec = catalog.CLEANED_ORDERS
    lake.replace(spec, generate_rows(spark, spec, 120_000, arrival_no="id").coalesce(1))
    publishing.export_for_review(lake)
    exported_df = staging.read_csv(
        spark, spec, f"{lake.root}/{publishing.REVIEW_FOLDERS[spec]}"
    )
    assert sorted(rows_per_file(exported_df)) == [20_000, 100_000]


def test_review_export_limits_file_size_for_consecutive_large_rows(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    spec = catalog.CLEANED_ORDERS
    status_expr = "repeat(concat('two', char(10), 'lines,'), if(id < 3000, 5000, 1))"
    lake.replace(
        spec,
        generate_rows(
            spark, spec, 20_000, arrival_no="id", status=status_expr
        ).coalesce(1),
    )
    publishing.export_for_review(lake)
    export_dir = tmp_path / publishing.REVIEW_FOLDERS[spec]
    file_sizes = [file.stat().st_size for file in export_dir.glob("*.csv")]
    assert max(file_sizes) <= 128 * 2**20 < sum(file_sizes)
    assert len(file_sizes) == 3
    checksum_exprs = ("arrival_no", "md5(status) AS status")
    exported_df = staging.read_csv(spark, spec, str(export_dir))
    assert sorted(exported_df.selectExpr(*checksum_exprs).collect()) == sorted(
        lake.read(spec).selectExpr(*checksum_exprs).collect()
    )


@pytest.mark.parametrize("files, partitions", [(2, 8), (30, 30)])
def test_distinct_count_shuffle_partitions_scale_with_review_file_count(
    spark, tmp_path, written_plans, monkeypatch, files, partitions
):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 10)
    values = {
        "arrival_no": "id",
        "order_id": "id",
        "customer_id": "id % 7",
        "order_date": "'2025-01-05'",
    }
    raw_df = generate_rows(spark, catalog.RAW_ORDERS, 10 * files, **values)
    raw_df.coalesce(1).write.parquet(str(tmp_path / "raw_orders.parquet"))
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        report_df = publishing.export_review_files(spark, tmp_path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        (count_plan,) = (
            plan
            for plan in (*written_plans.values(), explain_plan(report_df))
            if "Scan csv" in plan
        )
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", count_plan)) == {
        str(partitions)
    }
    distinct_counts = collect_as_map(
        report_df.filter("dataset = 'clean_orders'"), "column_name", "distinct_count"
    )
    assert (
        distinct_counts["order_id"],
        distinct_counts["customer_id"],
        distinct_counts["items"],
    ) == (10 * files, 7, 0)
