"""Entity resolution: find the customer ids that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lower

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import open_tables
from tallyhouse.rules import customers
from tallyhouse.storage.scratch import materialize, materialize_if_needed


def _add_group_id(
    df: DataFrame, match_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the smallest id among customers with the same non-null `match_keys`, or null if no other customer matches."""
    groups = df.dropna(subset=list(match_keys)).groupBy(*match_keys)
    groups = groups.agg(
        F.min("customer_id").alias(output_col), count("*").alias("members")
    ).filter("members > 1")
    return lookup_join(
        df,
        materialize_if_needed(groups.drop("members"), "groups"),
        match_keys,
        "left",
        row_id=["customer_id"],
    )


def assign_master_ids(customer_records: DataFrame) -> DataFrame:
    """Return each customer with the smallest id (`master_id`) and size (`group_size`) of their linked group.

    Customers are linked by a matching e-mail, or by a matching name and signup date. Each match group
    is labelled with its smallest id, so a widely shared e-mail is never expanded into pairs. Only the
    few customers in both an e-mail group and a name group connect groups, so only those edges
    are passed to connected components.
    """
    normalized = customers.normalize_customers(customer_records).withColumn(
        "name", lower("name")
    )
    customers_df = materialize(normalized.drop("spelling"), "people")
    grouped = _add_group_id(
        _add_group_id(customers_df, ["email"], "by_email"),
        ["name", "signup_date"],
        "by_name",
    )
    grouped = materialize(
        grouped.select("customer_id", "by_email", "by_name"), "grouped"
    )

    roots = connected_components(
        grouped.filter("by_email != by_name"), "by_email", "by_name"
    )
    customer_nodes = grouped.select(
        "customer_id", coalesce("by_email", "by_name", "customer_id").alias("node")
    )
    resolved = lookup_join(
        customer_nodes, roots, ["node"], "left", row_id=["customer_id"]
    )
    resolved = materialize_if_needed(
        resolved.select("customer_id", coalesce("root", "node").alias("master_id")),
        "masters",
    )
    group_sizes = (
        resolved.groupBy("master_id")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    joined = lookup_join(
        resolved, group_sizes, ["master_id"], "left", row_id=["customer_id"]
    )
    return joined.fillna(1, ["group_size"])


def resolve_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer ids that are transitively linked by e-mail, or by name and signup date."""
    return assign_master_ids(open_tables(spark, source_dir).customers)
