"""Readers for each source format. Each returns the declared columns without schema inference or data loss.

Malformed records are rejected with an issue code, and fields not declared in the schema are kept as
strings. Text formats and databases rarely provide row numbers. If the declared ordinal is missing,
rows are numbered by their position in the source, which defines arrival order downstream.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    convert_timezone,
    count,
    format_string,
    from_json,
    get,
    inline,
    isnull,
    lit,
    lower,
    ltrim,
    map_keys,
    map_values,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    trim,
    when,
)

from tallyhouse.catalog import ITEMS, MONEY, TIMESTAMP, TableSpec
from tallyhouse.functions import variants
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import GroupOrder, numbered
from tallyhouse.session import session_settings
from tallyhouse.sources.deliveries import (
    BYTE_ORDER_MARK,
    QUOTED_FIELD_PATTERN,
    parse_csv_fields,
)
from tallyhouse.storage.scratch import materialize

_CSV_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!")[^,\r\n]*+)'
# Match a correctly quoted record, which may span lines, or fall back to a single line.
_CSV_RECORD_PATTERN = (
    rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+(?=[\r\n]|\z)|[^\r\n]++"
)
_BLOCK_KEY = ["source_file", "block"]


@dataclass(frozen=True)
class Extract:
    """The result of reading a source. An optional field is None if the source cannot produce it."""

    rows: DataFrame
    # Malformed records; see `catalog.get_rejects_spec`.
    rejects: DataFrame | None = None
    # One row per record and undeclared field; see `catalog.get_undeclared_fields_spec`.
    undeclared: DataFrame | None = None
    # All records, both accepted and rejected.
    records: DataFrame | None = None


def read_parquet(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read only the declared columns, without inspecting the files to infer a schema."""
    return spark.read.schema(spec.ddl).parquet(location)


def read_whole_parquet(spark: SparkSession, location: str, spec: TableSpec) -> Extract:
    df = read_parquet(spark, location, spec)
    if not df.inputFiles():
        return Extract(df)
    return Extract(
        df,
        undeclared=_undeclared_columns(
            spark.read.option("mergeSchema", True).parquet(location), spec
        ),
    )


def read_csv(
    spark: SparkSession, location: str, spec: TableSpec, multiline: bool = False
) -> Extract:
    """Read CSV files, matching columns by name against each file's header. Empty fields become null.

    By default each line is a record, so files are splittable and an unbalanced quote affects only one
    line. With `multiline`, quoted fields may contain line breaks, and each file is read by a single task.
    """
    if multiline:
        files = _select_text_with_metadata(spark.read.text(location, wholetext=True))
        raw_records = array_remove(
            regexp_extract_all("text", lit(_CSV_RECORD_PATTERN), 0), ""
        )
        lines = files.select(
            *_BLOCK_KEY, "written_at", posexplode(raw_records).alias("row", "text")
        )
    else:
        lines = _select_text_with_metadata(
            spark.read.text(location).filter(~col("value").isin("", BYTE_ORDER_MARK))
        )
    lines = _with_row_position(
        lines.withColumn("values", parse_csv_fields(col("text")))
    )
    column_names = transform(min_by("values", "place"), lambda name: lower(trim(name)))
    headers = lines.groupBy("source_file").agg(
        F.min("place").alias("header_place"), column_names.alias("names")
    )
    records = lookup_join(
        lines,
        materialize(headers, "headers"),
        ["source_file"],
        "inner",
        row_id=["place"],
    )
    issue = (
        when(isnull("names"), "BAD_HEADER")
        .when(isnull("values"), "BAD_QUOTING")
        .when(size("values") != size("names"), "FIELD_COUNT")
    )
    values = transform("values", lambda value: when(value != "", value))
    columns = {"issue": issue, "values": values, "place": col("place") - 1}
    return _build_extract(
        records.filter("place > header_place").withColumns(columns), spec
    )


def read_json(spark: SparkSession, location: str, spec: TableSpec) -> Extract:
    """Read JSON array or JSON Lines files, detecting each file's layout from its first character.

    Only JSON Lines files are splittable, so large extracts should use that layout. An array is loaded
    by a single task and parsed element by element. An invalid array yields one rejected record.
    """
    lines = spark.read.text(location).filter(strip("value") != "")
    first_char = min_by(substring(strip("text"), 1, 1), struct("block", "row")).alias(
        "opening"
    )
    first_chars = (
        _select_text_with_metadata(lines.filter("_metadata.file_block_start = 0"))
        .groupBy("source_file")
        .agg(first_char)
    )
    # Safe to collect: the result is no larger than the file listing that Spark already holds.
    is_array = col("_metadata.file_path").isin(
        [path for path, _ in first_chars.filter("opening = '['").collect()]
    )

    with session_settings(spark, variants.JSON_SETTINGS):
        arrays = _select_text_with_metadata(
            spark.read.text(location, wholetext=True).filter(is_array)
        ).drop("row")
        arrays = arrays.withColumn("elements", variants.parse_json_array(col("text")))
        # Keep the raw text only for invalid files, to avoid copying it for every exploded element.
        arrays = arrays.withColumn("text", when(isnull("elements"), col("text")))
        elements = coalesce("elements", array(lit(None).cast("variant")))
        array_entries = arrays.select(
            "*", posexplode(elements).alias("row", "value")
        ).drop("elements")
        array_entries = array_entries.withColumn(
            "text", coalesce(to_json("value"), "text")
        )
        line_entries = _select_text_with_metadata(lines.filter(~is_array)).withColumn(
            "value", variants.parse_json_strict(col("text"))
        )
        entries = line_entries.unionByName(array_entries)
        records = entries.withColumn(
            "fields", variants.as_object(col("value"))
        ).withColumns(
            {
                "names": map_keys("fields"),
                "values": transform(
                    map_values("fields"), lambda value: value.try_cast("string")
                ),
                "issue": when(isnull("value"), "INVALID_JSON").when(
                    isnull("fields"), "NOT_AN_OBJECT"
                ),
                "text": when(isnull("fields"), col("text")),
            }
        )
        return _build_extract(_with_row_position(records.drop("value", "fields")), spec)


def read_jdbc(
    spark: SparkSession, options: Mapping[str, str], table: str, spec: TableSpec
) -> Extract:
    """Read a full database table over JDBC, partitioning the read by row ID if the table has one."""

    def load(**extra_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{"preferTimestampNTZ": "true", **options, **extra_options})
            .load()
        )

    df = load(dbtable=table)
    if spec.ordinal in _lowercase_column_names(df):
        bounds_query = f"(SELECT MIN({spec.ordinal}) AS low, MAX({spec.ordinal}) AS high FROM {table}) bounds"
        min_id, max_id = load(dbtable=bounds_query).first()
        if min_id is not None:
            num_partitions = options.get(
                "numPartitions", spark.sparkContext.defaultParallelism
            )
            df = load(
                dbtable=table,
                partitionColumn=spec.ordinal,
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=num_partitions,
            )
    elif spec.ordinal:
        # Database tables are unordered, so number rows without an ID by sorting on all columns.
        df = numbered(df, df.columns, spec.ordinal)
    column_exprs = {
        name: col(name) if name in _lowercase_column_names(df) else lit(None)
        for name in spec.columns
    }
    return Extract(
        _select_declared_columns(df, column_exprs, spec),
        undeclared=_undeclared_columns(df, spec),
    )


def _select_text_with_metadata(df: DataFrame) -> DataFrame:
    """Select each line or file as `text`, with its source position and file modification time."""
    return df.select(
        ltrim("value", lit(BYTE_ORDER_MARK)).alias("text"),
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("_metadata.file_modification_time").alias("written_at"),
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a global row number, `place`. Only blocks are sorted, as their rows are consecutive."""
    materialized_df = materialize(df, "placed")
    blocks = materialized_df.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    blocks = materialize(blocks.withColumn("extract", lit(0)), "blocks")
    cumulative_counts = GroupOrder.of(blocks, ["extract"], _BLOCK_KEY).running_sum(
        blocks, last_number="size"
    )
    offsets = cumulative_counts.selectExpr(
        *_BLOCK_KEY, "last_number - last_row AS shift"
    )
    joined_df = lookup_join(
        materialized_df, offsets, _BLOCK_KEY, "inner", row_id=["row"]
    )
    return joined_df.withColumn("place", col("row") + col("shift"))


def _build_extract(records: DataFrame, spec: TableSpec) -> Extract:
    """Build an `Extract` from parsed text records with `names`, `values`, `place` and `issue` columns."""
    column_exprs = {
        name: get("values", array_position("names", name).cast("int") - 1)
        for name in spec.columns
    }
    row_no = col("place")
    if spec.ordinal:
        row_no = column_exprs[spec.ordinal] = coalesce(
            column_exprs[spec.ordinal].try_cast("bigint"), "place"
        )
        if "ingested_at" in column_exprs:
            modified_at_utc = convert_timezone(
                None, lit("UTC"), col("written_at").cast(TIMESTAMP)
            )
            column_exprs["ingested_at"] = coalesce(
                column_exprs["ingested_at"], modified_at_utc.cast("string")
            )
    accepted_df = records.filter("issue IS NULL")
    undeclared_fields = F.filter(
        arrays_zip("names", "values"), lambda field: ~field["names"].isin(*spec.columns)
    )
    return Extract(
        _select_declared_columns(accepted_df, column_exprs, spec),
        records.filter("issue IS NOT NULL").withColumnRenamed("place", "row_no"),
        accepted_df.select(
            row_no.alias("row_no"),
            inline(undeclared_fields).alias("field_name", "value"),
        ),
        records,
    )


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return {name.lower() for name in df.columns}


def _undeclared_columns(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    fields = [
        struct(
            lit(name.lower()).alias("field_name"),
            col(f"`{name}`").cast("string").alias("value"),
        )
        for name in df.columns
        if name.lower() not in spec.columns
    ]
    row_no = (
        col(spec.ordinal) if spec.ordinal in _lowercase_column_names(df) else lit(None)
    )
    return df.select(row_no.alias("row_no"), inline(array(*fields))) if fields else None


def _select_declared_columns(
    df: DataFrame, column_exprs: Mapping[str, Column], spec: TableSpec
) -> DataFrame:
    """Select and cast the declared columns. Numbers and arrays that cannot be cast become null."""
    return df.select(
        *(
            _try_cast(column_exprs[name], dtype).alias(name)
            for name, dtype in spec.columns.items()
        )
    )


def _try_cast(value: Column, dtype: str) -> Column:
    if dtype == ITEMS:
        return from_json(value.cast("string"), ITEMS)
    if dtype == MONEY:
        return replace(value.cast("string"), lit(",")).try_cast(MONEY)
    if dtype == "int":
        # Exports write integers as floats, such as 39.0, when a column contains nulls.
        return value.try_cast("double").try_cast("int")
    if dtype in ("date", TIMESTAMP):
        # Null is meaningful here: a version with an unparseable end date must not become open-ended.
        is_malformed = value.isNotNull() & value.try_cast(dtype).isNull()
        error_message = format_string(
            f"cannot read '%s' as {dtype}", value.cast("string")
        )
        return when(is_malformed, raise_error(error_message)).otherwise(
            value.try_cast(dtype)
        )
    return value.try_cast(dtype)
