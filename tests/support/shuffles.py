"""Helpers for inspecting the columns and row counts that a DataFrame shuffles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tallyhouse.session import session_settings


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle in a formatted plan."""
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
