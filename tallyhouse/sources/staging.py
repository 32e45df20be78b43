"""Export tables for other tools in a CSV format that round-trips without data loss."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json

from tallyhouse.catalog import TableSpec
from tallyhouse.storage import filesystem

# An explicit line separator stops the parser from auto-detecting it and normalizing line breaks in values.
_STAGING_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Values may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000
BYTES_PER_FILE = 128 * 2**20


def write_csv(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Overwrite `folder` with CSV files, serializing arrays as JSON and booleans as 1 or 0.

    Spark can only limit file size by row count. If wide rows push a file over `BYTES_PER_FILE`,
    the table is repartitioned evenly and rewritten as files of about half that size.
    """

    def write(output_df: DataFrame) -> None:
        output_df.write.mode("overwrite").options(
            **_STAGING_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
        ).csv(folder)

    spark = df.sparkSession
    serialized_columns = {
        name: to_json(name, {"ignoreNullFields": "false"})
        for name in _array_columns(spec)
    }
    serialized_columns |= {
        name: col(name).cast("int") for name in _boolean_columns(spec)
    }
    serialized_df = df.select(*spec.columns).withColumns(serialized_columns)
    write(serialized_df)
    if filesystem.largest_file_size(spark, folder) > BYTES_PER_FILE:
        write(
            serialized_df.repartition(
                math.ceil(2 * filesystem.size(spark, folder) / BYTES_PER_FILE)
            )
        )


def read_csv(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read the output of `write_csv`. All values round-trip except empty strings, which become null."""
    parsed_columns = {
        name: from_json(name, spec.columns[name]) for name in _array_columns(spec)
    }
    parsed_columns |= {
        name: col(name).cast("boolean") for name in _boolean_columns(spec)
    }
    schema = ", ".join(
        f"{name} {'string' if name in parsed_columns else dtype}"
        for name, dtype in spec.columns.items()
    )
    return (
        spark.read.schema(schema)
        .options(**_STAGING_CSV_OPTIONS, mode="FAILFAST")
        .csv(folder)
        .withColumns(parsed_columns)
    )


def _boolean_columns(spec: TableSpec) -> list[str]:
    return [name for name, dtype in spec.columns.items() if dtype == "boolean"]


def _array_columns(spec: TableSpec) -> list[str]:
    return [name for name, dtype in spec.columns.items() if dtype.startswith("array")]
