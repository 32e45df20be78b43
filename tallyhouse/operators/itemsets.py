"""Exact frequent itemset mining up to a maximum size, one level at a time.

FP-growth has no maximum itemset size, so a long recurring basket makes it enumerate every subset.
Here an itemset is only extended with items that frequently co-occur with its other items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    try_divide,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    support_denominator: int,
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Return each sorted frequent `itemset` of 2 to `max_size` items with its `basket_count` and `support`.

    A basket is an array of distinct items; null and empty baskets are ignored. An itemset is frequent if
    its support is at least 1 / `support_denominator` and it occurs in at least `min_count` baskets.
    """
    non_empty_baskets = materialize(
        baskets.select(col(items_col).alias("rest")), "baskets"
    ).filter("size(rest) > 0")
    total_baskets = non_empty_baskets.count()
    threshold = max(min_count, -(-total_baskets // support_denominator))
    # The collect is bounded: at most `support_denominator` times the mean basket size items can be frequent.
    item_counts = (
        non_empty_baskets.select(explode("rest").alias("item")).groupBy("item").count()
    )
    frequent_items = [
        row.item for row in item_counts.filter(col("count") >= threshold).collect()
    ]

    # Each prefix row holds a frequent `itemset` of a basket and, in `rest`, the items that may extend it.
    pruned = non_empty_baskets.select(
        sort_array(F.filter("rest", lambda item: item.isin(frequent_items))).alias(
            "rest"
        )
    )
    distinct_baskets = pruned.groupBy("rest").agg(count("*").alias("weight"))
    prefixes = materialize(
        _extend_itemsets(distinct_baskets.withColumn("itemset", F.slice("rest", 1, 0))),
        "branches",
    )
    levels = []
    for size in range(2, max_size + 1):
        counts = prefixes.select(
            "itemset", "weight", explode("rest").alias("item")
        ).groupBy("itemset", "item")
        counts = counts.agg(F.sum("weight").alias("basket_count"))
        frequent = materialize(
            counts.filter(col("basket_count") >= threshold), "itemsets"
        )
        levels.append(
            frequent.select(
                array_append("itemset", col("item")).alias("itemset"), "basket_count"
            )
        )
        if size < max_size:
            extensions = frequent.groupBy("itemset").agg(
                collect_list("item").alias("allowed")
            )
            extendable = lookup_join(
                prefixes, extensions, ["itemset"], "inner", row_id=["rest"]
            )
            prefixes = _extend_itemsets(
                extendable.withColumn("rest", array_intersect("rest", "allowed"))
            )
    return reduce(DataFrame.union, levels).withColumn(
        "support", try_divide("basket_count", lit(total_baskets))
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend `itemset` with each item of `rest` except the last, keeping the later items as the new `rest`."""
    exploded = prefixes.select(
        "itemset", "weight", "rest", posexplode_outer("rest").alias("index", "item")
    )
    return exploded.filter("index + 1 < size(rest)").selectExpr(
        "array_append(itemset, item) AS itemset",
        "weight",
        "slice(rest, index + 2, size(rest)) AS rest",
    )
