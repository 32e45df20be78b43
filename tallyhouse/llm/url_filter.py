"""Allowing or blocking pages by their URL: by explicit rules, else by a learned tree of path templates.

Each host has a tree with one level per path segment. Variable segments become the wildcard `*`,
and sibling branches whose labels do not differ significantly merge into `~`. A template is
rejected if its smoothed share of unwanted pages is high. The tree is grown from counts per path
shape, with salted joins, so no host has to fit in one task. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    try_divide,
    when,
)

from tallyhouse.llm.corpus import ascii_lower
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD, MERGED = "*", "~"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Hexadecimal ids, UUIDs and numbers are variable wherever they stand.
_IDENTIFIER = "[0-9a-fA-F-]{16,}|[0-9]+"
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


@dataclass(frozen=True)
class TreeSettings:
    # The levels of a tree. The last one takes all the rest of a path as its segment.
    levels: int = 6
    # Where a node has this many branches, those with at most one in so many of its pages are variable.
    min_fanout: int = 12
    # A branch needs this many labels before it can be called similar to its siblings, or different.
    min_labelled: int = 5
    # It is different if its share of unwanted pages is more standard errors than this from theirs.
    max_deviation: float = 2.58
    # So many imagined labels pull a template towards its host's share, and a host towards `prior_share`.
    smoothing: float = 4.0
    prior_share: float = 0.1
    # A template is rejected from this smoothed share of unwanted pages on.
    min_purity: float = 0.7


def url_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    return ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """What follows the host up to `?` or `#`; empty without a `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    unwanted: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """For each row of `page_id` and `url`: `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `rules` maps a host with a path prefix, such as `example.org/ads/`, to `allow` or `block`. A rule
    fits its host and all subdomains, and the longest that fits decides. Other pages take the
    verdict of their template. The tree learns from the boolean `unwanted`, and where that is null
    from the rules' verdicts.

    A null or malformed URL has an empty host and path. A host without labels is allowed. Every row
    counts and is returned, repeats and null ids included.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule says {ALLOW!r} or {BLOCK!r}, not {sorted(unknown)}")
    label = (lit(None) if unwanted is None else unwanted).cast("boolean")
    parsed = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        label.alias("label"),
    )
    rule_blocks = array_contains(
        lit([rule for rule in rules if rules[rule] == BLOCK] or [""]), col("rule")
    )
    shaped = parsed.withColumn("rule", _match_longest_rule(rules)).withColumns(
        {
            "shape": regexp_replace("path", _IDENTIFIER, WILDCARD),
            "label": coalesce("label", rule_blocks),
        }
    )
    judged = lookup_join(
        shaped,
        learn_templates(shaped, settings),
        ["host", "shape"],
        "left",
        row_id=["page_id"],
    )
    is_blocked = coalesce(rule_blocks, col("purity") >= settings.min_purity)
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """The `template` and its `purity` for each `host` and path `shape`, from pages with a nullable `label`."""
    shapes = pages.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("unwanted"),
    )
    # A path is empty or starts with a slash, so its segments count from 1.
    segments = split("shape", "/", settings.levels + 1)
    shapes = materialize(shapes.withColumn("template", lit("")), "path-shapes")
    for level in range(1, shapes.agg(F.max(size(segments))).first()[0] or 0):
        shapes = materialize(
            _extend_templates(
                shapes.withColumn("segment", get(segments, level)), settings
            ),
            "path-shapes",
        )

    def smoothed(towards: Column) -> Column:
        return (col("unwanted") + settings.smoothing * towards) / (
            col("labelled") + settings.smoothing
        )

    templates = _sum_counts(shapes, "host", "template")
    hosts = _sum_counts(shapes, "host").select(
        "host", smoothed(lit(settings.prior_share)).alias("host_share")
    )
    templates = lookup_join(templates, hosts, ["host"], "inner", row_id=["template"])
    purities = templates.select(
        "host", "template", smoothed(col("host_share")).alias("purity")
    )
    rated = lookup_join(
        shapes, purities, ["host", "template"], "inner", row_id=["shape"]
    )
    return materialize(
        rated.select("host", "shape", "template", "purity"), "path-templates"
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            slash + path
        )

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return coalesce(
        *(when(fits(rule), rule) for rule in longest_first), lit(None).cast("string")
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by its next `segment`: as it is, as a wildcard or merged with its siblings."""
    node = ["host", "template"]
    branches = _sum_counts(shapes.filter("segment IS NOT NULL"), *node, "segment")
    has_labels = col("labelled") >= settings.min_labelled
    forks = branches.groupBy(*node).agg(
        count("*").alias("fanout"),
        count_if(has_labels).alias("labelled_branches"),
        F.sum("pages").alias("fork_pages"),
        try_divide(F.sum("unwanted"), F.sum("labelled")).alias("share"),
    )
    standard_error = expr("sqrt(labelled * share * (1 - share))")
    deviates = (
        expr("abs(unwanted - labelled * share)")
        > settings.max_deviation * standard_error
    )
    is_variable = expr(
        f"fanout >= {settings.min_fanout} AND pages * {settings.min_fanout} <= fork_pages"
    )
    step = (
        when(has_labels & deviates, col("segment"))
        .when(is_variable, WILDCARD)
        .when(has_labels & (col("labelled_branches") > 1), MERGED)
        .otherwise(col("segment"))
    )
    steps = lookup_join(branches, forks, node, "inner", row_id=["segment"]).select(
        *node, "segment", step.alias("step")
    )
    stepped = lookup_join(shapes, steps, [*node, "segment"], "left", row_id=["shape"])
    return stepped.withColumn("template", concat_ws("/", "template", "step")).drop(
        "segment", "step"
    )


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
