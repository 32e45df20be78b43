"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    create_map,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyhouse.operators.dedupe import keep_first

# Word delimiters: exactly the characters matched by `\s` in a Java regular expression.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SAMPLING_HASH_BITS = 40


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a non-null join key that identifies a document even when IDs are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column) -> Column:
    return array_remove(split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+")).cast("long")


def ticket(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom integer in `[0, 2 ** SAMPLING_HASH_BITS)`."""
    return shiftrightunsigned(xxhash64(*keys), 64 - SAMPLING_HASH_BITS)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame to the driver. Raise ValueError rather than truncate if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def sample_per_label(
    df: DataFrame, label_counts: dict, key: Column, sample_size: int
) -> DataFrame:
    """Take a deterministic stratified sample of about `sample_size` rows per `label`.

    Each row's hash is scaled to a `draw` between 0 and its label's row count, and draws below
    `sample_size` are kept, so labels with at most that many rows are kept in full. No task has to
    hold an entire label, and the count stays within a few square roots of `sample_size` regardless
    of table size. Rows with the same key and label are deduplicated.
    """
    count_by_label = create_map(
        *(lit(part) for entry in label_counts.items() for part in entry)
    )
    hashed_df = df.withColumn(
        "draw", ticket(key) / 2**SAMPLING_HASH_BITS * count_by_label[col("label")]
    )
    return keep_first(
        hashed_df.filter(col("draw") < sample_size), ["label", "draw"], [key]
    )
