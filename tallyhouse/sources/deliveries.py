"""Parse incremental deliveries, given as one row per file with the full file text in `content`.

Every record keeps its `file_no` and `record_no`, so arrival order can be reconstructed. A rejected
record still consumes a record number and keeps its raw `text`, along with an `issue` code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    map_entries,
    map_filter,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tallyhouse.catalog import CUSTOMER_FIELDS, MONEY, RAW_ORDER_FIELDS
from tallyhouse.functions import variants
from tallyhouse.functions.money import parse_plain_number
from tallyhouse.functions.text import WHITE_SPACE, strip
from tallyhouse.operators.parsing import add_pushdown_barrier, repartition_small_input
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"
# Match a quoted or unquoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD_PATTERN = rf'{QUOTED_FIELD_PATTERN}|(?!")[^,]*+'


def is_accepted() -> Column:
    return expr("record_no IS NOT NULL AND issue IS NULL")


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.filter(is_accepted())


def filter_rejected(records: DataFrame) -> DataFrame:
    return records.filter("issue IS NOT NULL")


def customer_records(files: DataFrame) -> DataFrame:
    """Parse the non-empty lines after each CSV file's header into the five customer fields.

    Lines are split manually because Spark's CSV parser pads short lines and tolerates unclosed quotes.
    """
    lines = array_remove(split(ltrim("content", lit(BYTE_ORDER_MARK)), r"\r?\n"), "")
    lines_df = files.select(
        "file_no", posexplode(lines).alias("record_no", "line")
    ).filter("record_no > 0")
    parsed_df = add_pushdown_barrier(
        lines_df.withColumn("fields", parse_csv_fields(col("line"))), "fields"
    )
    issue = when(isnull("fields"), "BAD_QUOTING").when(
        size("fields") != len(CUSTOMER_FIELDS), "FIELD_COUNT"
    )
    return parsed_df.select(
        "file_no",
        "record_no",
        *(
            nullif(get("fields", index), lit("")).alias(name)
            for index, name in enumerate(CUSTOMER_FIELDS)
        ),
        col("line").alias("text"),
        issue.alias("issue"),
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quoted field is unclosed or has trailing text."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    prefixed_line = concat(lit(","), line)
    fields = transform(
        regexp_extract_all(prefixed_line, lit(f",({CSV_FIELD_PATTERN})"), 1), unquote
    )
    has_valid_quoting = prefixed_line.rlike(rf"^(?:,(?:{CSV_FIELD_PATTERN}))++\z")
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, fields)


def parse_json_records(files: DataFrame) -> DataFrame:
    """Parse JSON files into records, each with its `fields` as a map of variants.

    A file that starts with a bracket is parsed as a JSON array, and any other as JSON Lines, skipping
    blank lines. An invalid array yields one rejected record, and an empty file yields one row with a
    null `record_no`. Both the call and the materialization of its result must run under
    `variants.JSON_SETTINGS`.
    """
    content = col("content")
    first_char = substring(ltrim(content, lit(WHITE_SPACE)), 1, 1)
    layout = (
        when(first_char == "[", "ARRAY")
        .when(first_char != "", "LINES")
        .otherwise("EMPTY")
    )

    def build_entry(value: Column, text: Column, whole_file: bool = False) -> Column:
        return struct(
            value.cast("variant").alias("value"),
            text.cast("string").alias("text"),
            lit(whole_file).alias("whole"),
        )

    elements = transform(
        variants.as_list(variants.parse_json_strict(content)),
        lambda value: build_entry(value, lit(None)),
    )
    lines = F.filter(split(content, "\n"), lambda line: strip(line) != "")
    entries = when(
        col("layout") == "LINES",
        transform(
            lines, lambda line: build_entry(variants.parse_json_strict(line), line)
        ),
    )
    entries = entries.when(
        col("layout") == "ARRAY",
        coalesce(elements, array(build_entry(lit(None), content, True))),
    )

    files = repartition_small_input(files, "file_no").withColumn("layout", layout)
    exploded_df = files.select(
        "file_no",
        "ingested_at",
        "layout",
        posexplode_outer(entries).alias("index", "entry"),
    )
    is_rejected = isnotnull("index") & isnull("fields")
    return exploded_df.withColumn(
        "fields", variants.as_object(col("entry.value"))
    ).select(
        "file_no",
        "ingested_at",
        "layout",
        when(~col("entry.whole"), col("index") + 1).alias("record_no"),
        "fields",
        when(is_rejected, coalesce("entry.text", to_json("entry.value"))).alias("text"),
        when(col("entry.whole"), "INVALID_ARRAY")
        .when(is_rejected, "NOT_AN_OBJECT")
        .alias("issue"),
    )


def order_records(files: DataFrame) -> DataFrame:
    """Parse JSON files into typed raw orders, materializing the result so that parsing runs only once.

    Missing or mistyped fields become null. Fields not declared in the schema are listed in `undeclared`.
    """
    fields = col("fields")
    amount = coalesce(
        variants.as_number(fields["amount"], MONEY),
        parse_plain_number(variants.as_string(fields["amount"])),
    )
    items = transform(
        transform(variants.as_list(fields["items"]), variants.as_object),
        _parse_order_item,
    )
    columns = {name: fields[name].try_cast("string") for name in RAW_ORDER_FIELDS} | {
        "amount": amount,
        "items": items,
    }
    undeclared_fields = map_filter(
        fields, lambda name, _: ~name.isin(*RAW_ORDER_FIELDS)
    )
    columns["undeclared"] = transform(map_entries(undeclared_fields), _undeclared_field)
    with session_settings(files.sparkSession, variants.JSON_SETTINGS):
        return materialize(
            parse_json_records(files)
            .withColumns(columns)
            .drop("fields", "ingested_at"),
            "order-records",
        )


def _undeclared_field(entry: Column) -> Column:
    value = entry["value"]
    json_type = coalesce(variants.json_type(value), lit("null"))
    return struct(
        entry["key"].alias("field_name"),
        json_type.alias("json_type"),
        coalesce(to_json(value), lit("null")).alias("value_json"),
        when(json_type.isin("string", "boolean"), value.try_cast("string")).alias(
            "value_text"
        ),
    )


def _parse_order_item(item: Column) -> Column:
    parsed_item = struct(
        variants.as_string(item["sku"]).alias("sku"),
        variants.as_integer(item["qty"]).alias("qty"),
        variants.as_number(item["unit_price"], "double").alias("unit_price"),
    )
    return when(item.isNotNull(), parsed_item)
