"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "document row lines words size ticket label fingerprint root score shard slot epoch key a.b".split()


def table(
    spark: SparkSession, rows: list[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a dummy column for each conflicting name not already in the schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    rows = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return rows.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        ),
    )


def generate_text(
    seed: int, num_words: int = 80, alphabet: str = "aeioutnrsldm"
) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id."""
    long_text = "\n".join(generate_text(5000 + line_no) for line_no in range(400))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "ÉCOLE\u00a0Straße 😀 İ\x00 \u2028 日本語"),
        (-5, long_text),
        (-6, generate_text(-106)),
        (-6, generate_text(-106)),
        (-7, generate_text(-107)),
        (-7, generate_text(-108)),
        (-8, "Two words"),
        (None, generate_text(-109)),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order for comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
