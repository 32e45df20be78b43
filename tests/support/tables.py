"""Helpers for building Parquet extracts and DataFrames from Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
    catalog.TIMESTAMP: pa.timestamp("us"),
    catalog.MONEY: pa.decimal128(18, 2),
    catalog.ITEMS: pa.list_(
        pa.struct({"sku": pa.string(), "qty": pa.int32(), "unit_price": pa.float64()})
    ),
}


def _arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as name=type keywords. Missing values are null."""
    table = _arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    return spark.createDataFrame(
        table, ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
    )


def write_extracts(
    extracts_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    """Append one Parquet file to each table's directory. Columns missing from a row are null."""
    for spec, rows in tables.items():
        table_dir = extracts_dir / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _arrow_table(spec.columns, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(extracts_dir)


def read_extract(extracts_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{extracts_dir}/{spec.name}.parquet").to_pylist()
