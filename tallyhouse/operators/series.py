"""Daily time series operators. With at most one row per key and day, the date range bounds each key's size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    sort_array,
    struct,
    when,
)


def fill_missing_dates(
    df: DataFrame, keys: Sequence[str], date_col: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Give each key a row for every day between the earliest and latest date across all keys.

    Added rows are null in the other columns. Each row is exploded into the missing dates after it,
    which avoids a calendar join. `calendar` is an optional DataFrame with the same minimum and
    maximum `date_col` that is cheaper to scan than `df`.
    """
    date_range = (df if calendar is None else calendar).agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    with_bounds = df.withColumn("_span", date_range.scalar()).withColumns(
        {
            "_from": when(
                lag(date_col).over(window).isNull(), col("_span.first")
            ).otherwise(col(date_col)),
            "_until": coalesce(
                date_sub(lead(date_col).over(window), 1), col("_span.last")
            ),
        }
    )
    value_cols = [name for name in df.columns if name != date_col and name not in keys]
    return with_bounds.withColumn(
        "_day", explode(expr("sequence(unix_date(_from), unix_date(_until))"))
    ).selectExpr(
        *keys,
        f"date_from_unix_date(_day) AS {date_col}",
        *(
            f"if(_day = unix_date({date_col}), {name}, NULL) AS {name}"
            for name in value_cols
        ),
    )


def forward_backward_fill(value: Column, keys: Sequence[str], date_col: str) -> Column:
    """Forward-fill nulls, then backward-fill any leading nulls. Values are never filled across keys."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(
        last(value, ignorenulls=True).over(running_frame),
        first(value, ignorenulls=True).over(full_frame),
    )


def trailing_values(value: Column | str, window: WindowSpec, size: int) -> Column:
    """Collect the non-null values of the current row and the `size - 1` preceding rows, sorted ascending."""
    return sort_array(
        collect_list(value).over(window.rowsBetween(1 - size, Window.currentRow))
    )


def twice_median(array_col: str) -> Column:
    """Return twice the median of a sorted array, or null if empty. Skipping the division keeps decimals exact."""
    return expr(
        f"get({array_col}, int((size({array_col}) - 1) DIV 2)) + get({array_col}, int(size({array_col}) DIV 2))"
    )
