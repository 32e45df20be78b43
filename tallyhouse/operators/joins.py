"""Skew-aware equi-joins that distribute hot keys across tasks.

No join here forces a table broadcast. If one side is small enough, Spark broadcasts it and skew
does not matter. Otherwise, hot keys are salted. Adaptive Query Execution (AQE) alone is not enough,
as it cannot split a skewed partition when the other side comes directly from an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.sizing import (
    fits_broadcast,
    has_only_small_inputs,
    get_max_splits,
    min_split_rows,
    get_split_threshold,
)
from tallyhouse.storage.scratch import materialize

# Expected number of sampled rows for the smallest key worth splitting.
_MIN_HOT_KEY_SAMPLES = 50
# Salt buckets can hash to the same partition. Using many small buckets reduces the resulting skew.
_SALTS_PER_PIECE = 4
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 6% at five million keys.
_FILTER_WORDS = 2**19


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Detects and salts skewed values of `keys` in `rows`. `row_id` lists the columns that identify a row.

    Hot keys are estimated once, on first use, and reused by every join on rows derived from this table.
    They only affect partitioning: a missed key or a hash collision never changes the join result.
    """

    rows: DataFrame
    keys: Sequence[str]
    row_id: Sequence[str]

    @cached_property
    def salts_by_hash(self) -> Mapping[int, int]:
        """Map each hot key's hash to its number of salt buckets, estimated from a sample.

        Sampling filters on the hash of the row ID. Spark can push this predicate below a
        deduplication on that ID, so the estimate does not repeat the shuffles that produced `rows`.
        """
        spark = self.rows.sparkSession
        sample_modulus = max(1, min_split_rows(spark) // _MIN_HOT_KEY_SAMPLES)
        sample_df = self.rows.filter(
            xxhash64(*self.row_id) % sample_modulus == 0
        ).select(xxhash64(*self.keys).alias("hash"))
        # The rollup adds a grand total row, which sorts first.
        key_sizes_df = sample_df.rollup("hash").agg(
            (count("*") * sample_modulus).alias("size")
        )
        top_rows = key_sizes_df.orderBy(desc("size"), "hash").take(
            1 + get_max_splits(spark)
        )
        threshold = get_split_threshold(spark, top_rows[0].size if top_rows else 0)
        return {
            row.hash: math.ceil(_SALTS_PER_PIECE * row.size / threshold)
            for row in top_rows[1:]
            if row.size > threshold
        }

    def salted(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        id_cols: Sequence[str],
        salt_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot-key rows of `skewed_df` and replicate matching `other_df` rows for each salt value."""
        key_hash = xxhash64(*self.keys)
        salt_count_map = create_map(
            *map(lit, chain.from_iterable(self.salts_by_hash.items()))
        )
        num_salts = when(
            key_hash.isin(*self.salts_by_hash),
            salt_count_map.cast("map<bigint,int>")[key_hash],
        ).otherwise(1)
        salted_df = skewed_df.withColumn(salt_col, pmod(F.hash(*id_cols), num_salts))
        return salted_df, other_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    row_id: Sequence[str],
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per join key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. `row_id` lists the columns that identify
    a row within a key. `condition` is an additional join predicate. Pass the source table's hot
    keys as `hot`, defined on all or a subset of `keys`, to avoid an extra scan of `df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of a salted lookup row")
    hot = hot or HotKeys(df, keys, row_id)
    if not set(hot.keys) <= set(keys):
        raise ValueError(f"a join on {keys} cannot be salted by {hot.keys}")
    if has_only_small_inputs(df) or fits_broadcast(lookup_df) or not hot.salts_by_hash:
        return _equi_join(df, lookup_df, keys, how, condition)
    df, lookup_df = hot.salted(df, lookup_df, row_id, "_salt")
    return _equi_join(df, lookup_df, [*keys, "_salt"], how, condition).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, listed: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for `key` in `listed`.

    Only a Bloom filter of bounded size is broadcast. False positives increase with the size of `listed`,
    but there are no false negatives. The key must have the same data type on both sides.
    """
    hash_sql = f"xxhash64(`{key}`)"
    word_index_sql = f"pmod({hash_sql}, {_FILTER_WORDS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_df = broadcast(
        listed.groupBy(expr(word_index_sql).alias("_word")).agg(
            expr(f"bit_or({bitmask_sql})").alias("_bits")
        )
    )
    might_contain = expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def semi_join(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return rows of a possibly skewed `df` whose `key` is in `listed`. Keys in `listed` must be unique."""
    listed = listed.select(key)
    candidates_df = (
        split_by_bloom_filter(df, listed, key)[0]
        if _should_use_bloom_filter(df, listed)
        else df
    )
    return lookup_join(
        candidates_df, listed, [key], "left_semi", _get_scalar_columns(df)
    )


def anti_join(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return the complement of `semi_join`: rows whose `key` is null or not in `listed`."""
    listed = listed.select(key)
    if not _should_use_bloom_filter(df, listed):
        return lookup_join(df, listed, [key], "left_anti", _get_scalar_columns(df))
    candidates_df, unmatched_df = split_by_bloom_filter(df, listed, key)
    return unmatched_df.unionByName(
        lookup_join(candidates_df, listed, [key], "left_anti", _get_scalar_columns(df))
    )


def _should_use_bloom_filter(df: DataFrame, keys: DataFrame) -> bool:
    """Check that a join would shuffle `df` and that the key types match, so equal keys have equal hashes."""
    return (
        keys.dtypes[0] in df.dtypes
        and not has_only_small_inputs(df)
        and not fits_broadcast(keys)
    )


def _get_scalar_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if "<" not in dtype]


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"],
    left_row_id: Sequence[str],
    right_row_id: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Join two DataFrames when either may be skewed. Each row pair is evaluated in exactly one task."""
    right_hot_keys = HotKeys(right_df, keys, right_row_id)
    if (
        has_only_small_inputs(right_df)
        or fits_broadcast(right_df)
        or not right_hot_keys.salts_by_hash
    ):
        return lookup_join(left_df, right_df, keys, how, left_row_id, condition)
    salted_right_df, replicated_left_df = right_hot_keys.salted(
        right_df, left_df, right_row_id, "_right_salt"
    )
    matched_df = lookup_join(
        replicated_left_df,
        salted_right_df,
        [*keys, "_right_salt"],
        "inner",
        left_row_id,
        condition,
    ).drop("_right_salt")
    if how == "inner":
        return matched_df
    # Left rows are replicated across tasks, so no single task can determine that a row is unmatched.
    matched_df = materialize(matched_df, "pairs")
    left_key_cols = list(dict.fromkeys([*keys, *left_row_id]))
    unmatched_df = left_df.join(
        matched_df.select(*left_key_cols).distinct(), left_key_cols, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    return _equi_join(left_df, right_df, keys, how, condition, operator="<=>")


def _equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    operator: str = "=",
) -> DataFrame:
    right_key_aliases = {key: f"_right_key_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            f"`{key}` {operator} `{alias}`" for key, alias in right_key_aliases.items()
        )
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())
