"""Tests for reading extracts in each format. All file contents, including malformed ones, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameReader

from tallyhouse import catalog
from tallyhouse.session import session_settings
from tallyhouse.sources.extracts import Database, Extracts
from tests.support.compare import collect_column, collect_as_map, collect_rows
from tests.support.tables import create_df

ORDERS = [
    {
        "order_id": "O2",
        "amount": 10.5,
        "items": [{"sku": "A", "qty": 2, "unit_price": 5.25}],
        "unknown": 1,
    },
    {"order_id": "O1", "amount": "free", "status": "open"},
]


def read(spark, source_dir, spec, *columns, **options):
    """Collect the given columns of an extract in arrival order."""
    return (
        Extracts(spark, source_dir, **options)
        .read(spec)
        .orderBy(spec.ordinal)
        .select(*columns)
        .collect()
    )


@pytest.mark.parametrize("gap", [" ", "\n"], ids=["one line", "two lines"])
def test_csv_columns_are_matched_by_name_and_rows_numbered_in_file_order(
    spark, tmp_path, gap
):
    content = f'\ufeffcountry,customer_id,name\r\nNA,C2,"Moss, ""A""{gap}second line"\r\n,C1, back\\slash \r\n'
    (tmp_path / "customers.csv").write_bytes(content.encode())
    assert read(
        spark, tmp_path, catalog.RAW_CUSTOMERS, "*", multiline_csv=gap == "\n"
    ) == [
        (1, "C2", f'Moss, "A"{gap}second line', None, "NA", None),
        (2, "C1", " back\\slash ", None, None, None),
    ]


def test_large_csv_preserves_row_order_across_input_splits(spark, tmp_path):
    ids = [f"C{i * 7919 % 1000}" for i in range(1000)]
    (tmp_path / "customers.csv").write_text(
        "\n".join(["customer_id", *ids, '"stray quote'])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert read(
            spark, tmp_path, catalog.RAW_CUSTOMERS, "arrival_no", "customer_id"
        ) == list(enumerate(ids, 1))


def test_unparseable_end_timestamp_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "customer_profile.csv").write_text(
        "profile_id,customer_id,effective_to\n1,C1,last spring\n"
    )
    with pytest.raises(SparkRuntimeException, match="cannot read 'last spring'"):
        read(spark, tmp_path, catalog.RAW_PROFILES, "effective_to")


def test_exported_csv_values_are_cast_to_schema_types(spark, tmp_path):
    (tmp_path / "customer_profile.csv").write_text(
        "customer_id,risk_score,effective_from,is_current\nC1,39.0,2025-03-09 02:30:00,1\nC1,high,2025-01-01,0\n"
    )
    (tmp_path / "raw_orders.csv").write_text(
        "order_id,items\nO1,\"[{'sku': 'A', 'qty': 2, 'unit_price': 1.5}]\"\n"
    )
    assert read(
        spark,
        tmp_path,
        catalog.RAW_PROFILES,
        "risk_score",
        "effective_from",
        "is_current",
    ) == [
        (39, datetime(2025, 3, 9, 2, 30), True),
        (None, datetime(2025, 1, 1), False),
    ]
    assert read(spark, tmp_path, catalog.RAW_ORDERS, "items") == [([("A", 2, 1.5)],)]


@pytest.mark.parametrize(
    "content",
    ["\n " + json.dumps(ORDERS, indent=2), "\n".join(map(json.dumps, ORDERS))],
    ids=["array", "lines"],
)
def test_reads_json_array_and_json_lines(spark, tmp_path, content):
    (tmp_path / "orders.json").write_text(content)
    assert read(
        spark,
        tmp_path,
        catalog.RAW_ORDERS,
        "arrival_no",
        "order_id",
        "amount",
        "status",
        "items",
    ) == [
        (1, "O2", Decimal("10.50"), None, [("A", 2, 5.25)]),
        (2, "O1", None, "open", None),
    ]


def test_json_array_exceeding_variant_size_limit_is_read_in_full(spark, tmp_path):
    # A VARIANT value is limited to 128 MiB.
    count, note = 2100, "x" * (1 << 16)
    with open(tmp_path / "orders.json", "w") as file:
        json.dump(
            [*({"order_id": f"O{i}", "note": note} for i in range(count)), 7],
            file,
            indent=0,
        )
    extract = Extracts(spark, tmp_path).read_whole(catalog.RAW_ORDERS)
    assert collect_as_map(
        extract.rejects.select("row_no", "issue"), "row_no", "issue"
    ) == {count + 1: "NOT_AN_OBJECT"}
    assert collect_as_map(extract.rows, "arrival_no", "order_id") == {
        i + 1: f"O{i}" for i in range(count)
    }
    assert (
        extract.undeclared.filter(
            f"field_name = 'note' AND length(value) = {len(note)}"
        ).count()
        == count
    )


def test_malformed_json_arrays_and_non_object_elements_are_rejected(spark, tmp_path):
    invalid = [
        "[{}] x",
        "[{}] [{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
        "[{}",
        "[{'order_id': 'O1'}]",
        '[{"amount": NaN}]',
    ]
    valid = ["[]", '[null, "{}", [1], {"order_id": "O1", "order_id": "O2"}]']
    (tmp_path / "orders.json").mkdir()
    for i, content in enumerate(invalid + valid):
        (tmp_path / f"orders.json/{i}.json").write_text(content)
    extract = Extracts(spark, tmp_path).read_whole(catalog.RAW_ORDERS)
    issues = dict.fromkeys(invalid, "INVALID_JSON") | dict.fromkeys(
        ["null", '"{}"', "[1]"], "NOT_AN_OBJECT"
    )
    assert collect_as_map(extract.rejects, "text", "issue") == issues
    assert collect_column(extract.rows, "order_id") == ["O2"]


def test_undeclared_table_columns_are_preserved_as_strings(spark, tmp_path):
    create_df(spark, [(4, 0.5)], arrival_no="bigint", Rebate="double").write.parquet(
        f"{tmp_path}/raw_orders"
    )
    assert Extracts(spark, tmp_path).read_whole(
        catalog.RAW_ORDERS
    ).undeclared.collect() == [(4, "rebate", "0.5")]


def test_excel_source_raises_instead_of_being_treated_as_missing(spark, tmp_path):
    (tmp_path / "payments.xlsx").touch()
    with pytest.raises(ValueError, match="payments.csv"):
        Extracts(spark, tmp_path).read(catalog.RAW_PAYMENTS)


def test_first_existing_source_path_takes_precedence(spark, tmp_path):
    (tmp_path / "orders.json").write_text('{"order_id": "second choice"}')
    (tmp_path / "orders.json.json").write_text('{"order_id": "first choice"}')
    assert collect_as_map(
        Extracts(spark, tmp_path).read(catalog.RAW_ORDERS), "arrival_no", "order_id"
    ) == {1: "first choice"}


def test_missing_source_is_empty_but_missing_directory_raises(spark, tmp_path):
    empty_df = Extracts(spark, tmp_path).read(catalog.RAW_ORDERS)
    assert collect_rows(empty_df) == []
    assert dict(empty_df.dtypes) == catalog.RAW_ORDERS.columns
    with pytest.raises(FileNotFoundError):
        Extracts(spark, tmp_path / "mistyped").read(catalog.RAW_ORDERS)


def test_jdbc_read_is_partitioned_by_row_id(spark, monkeypatch):
    captured_options = []

    def fake_load(_):
        if "MIN(" in captured_options[-1]["dbtable"]:
            return create_df(spark, [(3, 90)], low="bigint", high="bigint")
        return create_df(
            spark, [(3, "C1"), (90, "C2")], PROFILE_ID="int", CUSTOMER_ID="string"
        )

    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **options: captured_options.append(options) or reader,
    )
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    database = Database("jdbc:example:shop", "jdbc", {"numPartitions": "4"})
    df = Extracts(spark, "unused", database).read(catalog.RAW_PROFILES)
    assert collect_as_map(df, "profile_id", "customer_id") == {3: "C1", 90: "C2"}
    assert dict(df.dtypes) == catalog.RAW_PROFILES.columns
    partition_options = {
        "partitionColumn": "profile_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": "4",
    }
    assert (
        captured_options[-1].items()
        >= {
            "url": database.location,
            "dbtable": "customer_profile",
            **partition_options,
        }.items()
    )


def test_database_rejects_unknown_kind_and_omits_options_from_repr():
    with pytest.raises(ValueError, match="kind"):
        Database("somewhere", "tape")
    # The password is a dummy test value.
    assert "made-up" not in repr(
        Database("jdbc:example:shop", "jdbc", {"password": "made-up"})
    )
