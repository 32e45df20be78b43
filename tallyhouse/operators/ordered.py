"""Window functions over groups that may be too large for one task.

A standard window sends a whole group to one task. Here a large group is range-partitioned into
slices by its sort order, each slice becomes its own window partition, and boundary rows or partial
aggregates are passed between slices. Results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.operators.dedupe import top_per_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.sizing import (
    has_only_small_inputs,
    min_split_rows,
    get_split_threshold,
)
from tallyhouse.storage.scratch import materialize, scratch_scope

# Since `get_max_splits` caps the number of slices, this bounds the sample size for any table.
SAMPLES_PER_SLICE = 32

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True, eq=False)
class GroupOrder:
    """The partition keys and sort order of a window, with the split points of its large groups.

    `order_by` holds SQL expressions, ascending with nulls first, that must order the rows of a group
    without ties. Split points only affect partitioning, so a `GroupOrder` can be reused for any DataFrame
    with the same key and sort columns, such as a filtered copy of the one it was sampled from.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    cuts: Column | None = None
    cut_count: int = 0
    cut_key_hashes: Sequence[int] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> GroupOrder:
        """Choose split points from a sample. This rescans `df`, so pass a table or use `materialize_if_needed`."""
        unsplit = cls(keys, order_by)
        if has_only_small_inputs(df):
            return unsplit
        with scratch_scope(df.sparkSession):
            splits_df = unsplit._cut_points(df).agg(
                collect_list("_position").alias("cuts"),
                collect_set(xxhash64(*keys)).alias("hashes"),
            )
            # Serialize the split points as JSON to avoid converting their values to Python and back.
            splits_json, split_count, key_hashes = splits_df.select(
                to_json("cuts", _MICROSECOND_FORMAT_OPTIONS), F.size("cuts"), "hashes"
            ).first()
        if split_count == 0:
            return unsplit
        split_points = sort_array(
            from_json(
                lit(splits_json),
                splits_df.schema["cuts"].dataType.simpleString(),
                _MICROSECOND_FORMAT_OPTIONS,
            )
        )
        return replace(
            unsplit, cuts=split_points, cut_count=split_count, cut_key_hashes=key_hashes
        )

    def look_back(
        self, df: DataFrame, max_offset: int, columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that use the current row and at most `max_offset` preceding rows."""
        return self._with_neighbours(df, max_offset, columns, backwards=True)

    def look_ahead(
        self, df: DataFrame, max_offset: int, columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that use the current row and at most `max_offset` following rows."""
        return self._with_neighbours(df, max_offset, columns, backwards=False)

    def with_previous(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add a column per keyword argument holding the previous row's value (`lag`)."""
        return self.look_back(
            df,
            1,
            lambda window: {
                name: lag(value).over(window) for name, value in values.items()
            },
        )

    def with_next(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add a column per keyword argument holding the next row's value (`lead`)."""
        return self.look_ahead(
            df,
            1,
            lambda window: {
                name: lead(value).over(window) for name, value in values.items()
            },
        )

    def running_sum(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add the running sum of each value within its group, including the current row."""
        return self._running(
            df,
            values,
            F.sum,
            lambda current, prior: coalesce(current + prior, current, prior),
        )

    def running_max(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add the running maximum of each value within its group, including the current row and ignoring nulls."""
        return self._running(df, values, F.max, greatest)

    def _cut_points(self, df: DataFrame) -> DataFrame:
        """Return the keys and `_position` of each split point, using a single scan of `df`.

        The scan materializes a sample dense enough for the smallest slices. Its row count gives an
        estimate of the table size, which determines the slice size and how far to downsample.
        """
        min_slice_rows = min_split_rows(df.sparkSession)
        step = min(SAMPLES_PER_SLICE, min_slice_rows)
        observation = Observation()
        dense_sample = df.sample(fraction=step / min_slice_rows, seed=1).select(
            *self.keys, self._position().alias("_position")
        )
        dense_sample = materialize(
            dense_sample.observe(observation, count("*").alias("rows")), "order-sample"
        )
        slice_rows = get_split_threshold(
            df.sparkSession, observation.get["rows"] * min_slice_rows // step
        )
        sample = dense_sample.sample(fraction=min_slice_rows / slice_rows, seed=2)
        # Every `step`-th sampled row of a group is a split point, so a group smaller than a slice has none.
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy("_position")
        )
        return sample.withColumn("_seen", row_number).filter(f"_seen % {step} = 0")

    def _with_neighbours(
        self, df: DataFrame, max_offset: int, columns: WindowColumns, backwards: bool
    ) -> DataFrame:
        if self.cuts is None:
            return df.withColumns(dict(columns(self._window())))
        # Replicate each slice's boundary rows to every other slice within `max_offset` rows that needs them.
        boundary_order = [
            expr(sort_expr).desc() if backwards else expr(sort_expr)
            for sort_expr in self.order_by
        ]
        split_groups = self._sliced(df.filter(self._is_cut()))
        boundary_rows = top_per_key(
            split_groups, [*self.keys, "_slice"], boundary_order, max_offset, "_rank"
        )
        neighbour_frame = self._window().rowsBetween(
            *((1, max_offset) if backwards else (-max_offset, -1))
        )
        with_target_slices = boundary_rows.withColumn(
            "_borrowers", collect_set("_slice").over(neighbour_frame)
        )
        replicas = with_target_slices.withColumn(
            "_slice", explode(array_remove("_borrowers", col("_slice")))
        )
        originals = self._sliced(df).withColumn("_lent", lit(False))
        combined = originals.unionByName(
            replicas.drop("_rank", "_borrowers").withColumn("_lent", lit(True))
        )
        return (
            combined.withColumns(dict(columns(self._window("_slice"))))
            .filter("NOT _lent")
            .drop("_slice", "_lent")
        )

    def _running(
        self,
        df: DataFrame,
        values: Mapping[str, Column | str],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(value).over(frame) for name, value in values.items()
            }

        if self.cuts is None:
            return df.withColumns(build_running_columns(self._window()))
        # One row per slice of a split group, so at most about twice `get_max_splits` rows are broadcast.
        slice_totals = self._sliced(df.filter(self._is_cut())).groupBy(
            *self.keys, "_slice"
        )
        slice_totals = slice_totals.agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = slice_totals.select(
            *self.keys,
            "_slice",
            *(
                aggregate(name).over(preceding_slices).alias(f"_before_{name}")
                for name in values
            ),
        )
        partial_results = self._sliced(df).withColumns(
            build_running_columns(self._window("_slice"))
        )
        joined = null_safe_join(
            partial_results, broadcast(prefix_totals), [*self.keys, "_slice"], "left"
        )
        combined = joined.withColumns(
            {name: combine(col(name), col(f"_before_{name}")) for name in values}
        )
        return combined.drop("_slice", *(f"_before_{name}" for name in values))

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(expr, self.order_by)
        )

    def _position(self) -> Column:
        """Return a row's global sort key: a struct of its group keys and sort expressions."""
        fields = ", ".join(
            f"{sort_expr} AS term_{index}"
            for index, sort_expr in enumerate([*self.keys, *self.order_by])
        )
        return expr(f"struct({fields})")

    def _is_cut(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.cut_key_hashes))

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: in a split group, the number of split points up to the row, found by binary search."""
        strides = lit(
            [1 << bit for bit in reversed(range(self.cut_count.bit_length()))]
        )
        position = self._position()

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(self.cuts, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        return df.withColumn(
            "_slice",
            when(self._is_cut(), F.aggregate(strides, lit(0), advance)).otherwise(0),
        )


def numbered(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    compact: bool = False,
) -> DataFrame:
    """Add consecutive row numbers from 1, in a strict order, without shuffling to a single partition.

    Rows are range-partitioned, numbered within each partition and materialized. Only each partition's
    row count and first id are collected, to offset its numbers past those of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "numbered", compact)
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), first_number in zip(
        partition_stats, accumulate((size for _, size, _ in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_number - first_id
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_part")]
    return indexed_df.withColumn(output_col, col("_serial") + offset).drop(
        "_part", "_serial"
    )
