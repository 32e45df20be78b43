"""Tests comparing generic operators with brute-force results on skewed data, where one key has half the rows."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lead,
    length,
    raise_error,
    spark_partition_id,
)

from tallyhouse import catalog
from tallyhouse.catalog import TIMESTAMP
from tallyhouse.operators import quantiles
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import ConstraintViolation, validate
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.intervals import BUSY_SPANS, SpanLookup, to_day_spans
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import HotKeys, lookup_join, many_to_many_join
from tallyhouse.operators.ordered import GroupOrder, numbered
from tallyhouse.operators.series import fill_missing_dates, forward_backward_fill
from tallyhouse.session import session_settings
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    collect_as_map,
    collect_rows,
)
from tests.support.tables import create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def reference_window():
    return Window.partitionBy("key").orderBy("step", "id")


@pytest.fixture(params=["hot", None], ids=["hot key", "hot null"])
def skewed(spark, request):
    rng = random.Random(2)
    rows = [
        (
            i,
            request.param if i % 2 else f"k{i % 90}",
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, -5, 1, i]),
        )
        for i in range(900)
    ]
    return create_df(spark, rows, id="bigint", key="string", step="int", value="int")


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    with session_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            collect_column(df.withColumn("task", spark_partition_id()), "task")
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_reference_window_and_distribute_hot_key(skewed):
    order = GroupOrder.of(skewed, ["key"], ["step", "id"])
    sum_df = order.running_sum(skewed, so_far="value")
    max_df = order.running_max(skewed, so_far="value")
    assert_same_rows(
        sum_df,
        collect_rows(
            skewed.withColumn("so_far", F.sum("value").over(reference_window()))
        ),
    )
    assert_same_rows(
        max_df,
        collect_rows(
            skewed.withColumn("so_far", F.max("value").over(reference_window()))
        ),
    )
    assert largest_partition_share(sum_df) < 1 / 3


@pytest.mark.parametrize(
    "kept", ["true", "id % 29 = 1"], ids=["full slices", "nearly empty slices"]
)
def test_lookback_and_lead_cross_slice_boundaries(skewed, kept):
    def collect_last_four(window):
        return {"seen": collect_list("id").over(window.rowsBetween(-3, 0))}

    order = GroupOrder.of(skewed, ["key"], ["step", "id"])
    df = skewed.filter(kept)
    assert_same_rows(
        order.look_back(df, 3, collect_last_four),
        collect_rows(df.withColumns(collect_last_four(reference_window()))),
    )
    next_id = lead("id").over(reference_window())
    assert_same_rows(
        order.with_next(df, after="id"), collect_rows(df.withColumn("after", next_id))
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(3).sample(range(10**6), 2000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = numbered(
            create_df(spark, [(value,) for value in values], value="int"),
            ["value"],
            "no",
        )
    assert collect_as_map(result, "no", "value") == dict(
        enumerate(sorted(values), start=1)
    )
    assert numbered(result.limit(0).drop("no"), ["value"], "no").isEmpty()


def test_deduplication_keeps_first_row_per_key_and_treats_null_as_one_key(skewed):
    expected = {
        row["key"]: row
        for row in sorted(collect_rows(skewed), key=lambda row: -row["id"])
    }
    assert_same_rows(keep_first(skewed, ["key"], ["id"]), expected.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("unused", 5)],
        key="string",
        found="int",
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how, ["id"]),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(skewed):
    assert (
        largest_partition_share(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "left", ["id"])
        )
        < 1 / 3
    )


def test_hot_keys_are_reused_across_joins_without_scanning_input(skewed):
    hot_keys = HotKeys(skewed, ["key"], ["id"])
    join_keys = ["key", "kind"]
    df = skewed.withColumn("kind", length("key"))
    lookup_df = df.groupBy(*join_keys).count()
    joined_df = lookup_join(df, lookup_df, join_keys, "left", ["id"], hot=hot_keys)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, join_keys, "left")))
    assert largest_partition_share(joined_df) < 1 / 3
    failing_df = df.withColumn("key", raise_error("read too early").cast("string"))
    assert (
        lookup_join(
            failing_df, lookup_df, join_keys, "left", ["id"], hot=hot_keys
        ).columns
        == joined_df.columns
    )
    with pytest.raises(ValueError, match="cannot be salted"):
        lookup_join(df, lookup_df, ["kind"], "left", ["id"], hot=hot_keys)


def test_lookup_rejects_join_types_that_would_emit_replicated_rows(skewed):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(skewed, skewed, ["key"], "full", ["id"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(skewed, how):
    left_df = skewed.filter("id < 150").select("key", "id")
    right_df = left_df.toDF("key", "other")
    joined_df = many_to_many_join(
        left_df, right_df, ["key"], how, ["id"], ["other"], expr("id < other")
    )
    expected_df = left_df.join(
        right_df.toDF("other_key", "other"), expr("key = other_key AND id < other"), how
    )
    assert_same_rows(joined_df, collect_rows(expected_df.drop("other_key")))


@pytest.mark.parametrize("open_versions", [1, BUSY_SPANS], ids=["by period", "crowded"])
def test_point_in_time_join_matches_versions_effective_at_midnight(
    spark, open_versions
):
    rng = random.Random(4)
    origin = datetime(2025, 1, 1)
    versions = [
        ("busy", -1, None, None),
        ("busy", -2, datetime(1, 1, 1), origin),
        ("busy", -3, datetime.max, None),
    ]
    versions += [
        ("busy", 1000 + i, origin + timedelta(days=210 + i), None)
        for i in range(open_versions)
    ]
    for i in range(4 * BUSY_SPANS):
        start = origin + timedelta(hours=12 * rng.randrange(400))
        versions.append(
            (
                rng.choice(["busy"] * 9 + ["calm"]),
                i,
                start,
                start + timedelta(rng.randint(-2, 40) / 2),
            )
        )
    days = [
        (key, origin + timedelta(days=i))
        for key in ("busy", "calm", "new")
        for i in range(-5, 600)
    ]

    history_df = create_df(
        spark, versions, key="string", version="int", start=TIMESTAMP, end=TIMESTAMP
    )
    days_df = create_df(
        spark, [(key, day.date()) for key, day in days], key="string", day="date"
    )
    joined_df = SpanLookup(to_day_spans(history_df, "start", "end"), "key").join(
        days_df, "day", "left", ["day"]
    )

    def get_effective_versions(key, day):
        return [
            version
            for version_key, version, start, end in versions
            if version_key == key and start and start <= day < (end or day.max)
        ]

    expected = [
        (key, day.date(), version)
        for key, day in days
        for version in get_effective_versions(key, day) or [None]
    ]
    assert Counter(joined_df.collect()) == Counter(expected)


def test_gaps_are_forward_filled_then_backfilled_within_each_key(spark):
    rows = [
        ("a", date(2025, 1, 2), 5),
        ("a", date(2025, 1, 4), 7),
        ("b", date(2025, 1, 1)),
        ("b", date(2025, 1, 5)),
    ]
    daily_df = fill_missing_dates(
        create_df(spark, rows, key="string", day="date", value="int"), ["key"], "day"
    )
    result = daily_df.withColumn(
        "value", forward_backward_fill(col("value"), ["key"], "day")
    ).orderBy("key", "day")
    assert collect_column(result, "value") == [5, 5, 5, 7, 7] + [None] * 5


def test_histogram_median_is_exact(skewed):
    df = skewed.dropna(subset=["key", "value"])
    values_by_key = collect_as_map(
        df.groupBy("key").agg(collect_list("value").alias("all")), "key", "all"
    )
    medians_df = (
        quantiles.cumulative_histogram(df, ["key"], "value")
        .groupBy("key")
        .agg(quantiles.histogram_median("value"))
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(5).sample(range(100, 140), 40)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(200, 300)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    roots = collect_as_map(
        connected_components(create_df(spark, edges, a="int", b="int"), "a", "b"),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(201, 300), 900], 200
    ) | {9: 8}


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(6)
    baskets = [
        rng.sample("abcdefghijkl", rng.choice([0, 1, 2, 3, 4, 6, 12]))
        for _ in range(120)
    ] + [None]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(basket or ()), size)
    )
    total = sum(map(bool, baskets))
    itemsets_df = find_frequent_itemsets(
        create_df(spark, [(basket,) for basket in baskets], basket="array<string>"),
        "basket",
        5,
        2,
        4,
    )
    expected = [
        {"itemset": list(subset), "basket_count": count, "support": count / total}
        for subset, count in counts.items()
        if count * 5 >= total
    ]
    assert 0 < len(expected) < len(counts)
    assert_same_rows(itemsets_df, expected)


def test_validation_reports_all_constraint_violations(spark):
    day = date(2025, 1, 1)
    rows = [("O1", "C1", day), ("O1", "C1", day), ("O2", "C9", day), ("O3", None, day)]
    orders_df = create_df(
        spark, rows, order_id="string", customer_id="string", order_date="date"
    )
    customers_df = create_df(spark, [("C1",), (None,)], customer_id="string")
    validate({catalog.CUSTOMERS: customers_df})
    with pytest.raises(ConstraintViolation) as exc_info:
        validate({catalog.CUSTOMERS: customers_df, catalog.ORDERS: orders_df})
    assert str(exc_info.value).split("; ") == [
        "orders: customer_id is not in customers (1 times)",
        "orders: customer_id is null (1 times)",
        "orders: order_id is not unique (1 times)",
    ]


def test_null_keys_are_all_counted_and_not_reported_as_duplicates(spark):
    rows = [(None, "C1", date(2025, 1, 1))] * 3
    orders_df = create_df(
        spark, rows, order_id="string", customer_id="string", order_date="date"
    )
    with pytest.raises(
        ConstraintViolation, match=r"^orders: order_id is null \(3 times\)$"
    ):
        validate(
            {catalog.ORDERS: orders_df},
            parents={catalog.CUSTOMERS: orders_df.select("customer_id")},
        )
