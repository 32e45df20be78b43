"""Test URL rules and learned path templates. All hosts are fictitious."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.queries import URL_RULES, judge_page_urls
from tallyhouse.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpus import sort_rows, generate_text, table
from tests.support.compare import explain_plan


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.org?next=http://a.com/de/": ("b.org", "", None, "allow"),
        "x://com/de/a/b/c/\nd": ("com", "/de/a/b/c/\nd", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    classified_df = classify_urls(
        table(spark, rows, "page_id long, url string"),
        URL_RULES,
        settings=TreeSettings(levels=1),
    )
    assert sort_rows(classified_df.drop("template", "purity")) == sort_rows(
        (page_id, *expected[url]) for page_id, url in rows
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark, as_if_large):
    def make_section_rows(name, labels):
        return [
            (f"http://a.test/{name}/{generate_text(n, 3).replace(' ', '_')}", label)
            for n, label in enumerate(labels)
        ]

    rows = make_section_rows("tag", [True] * 29 + [False, None]) + make_section_rows(
        "news", [False] * 30 + [None]
    )
    rows += (
        make_section_rows("talk", [True, False] * 10)
        + make_section_rows("wiki", [False, True] * 10)
        + make_section_rows("new", [None] * 20)
    )
    rows += [("http://b.test/item/1", True), ("http://b.test/item/22", None)]
    pages_df = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, spam boolean",
    )
    classified_rows = classify_urls(pages_df, {}, col("spam")).collect()
    assert len(classified_rows) == len(rows)
    assert {
        (row.path.split("/")[1], row.template, row.verdict) for row in classified_rows
    } == {
        ("tag", "/tag/*", "block"),
        ("news", "/news/*", "allow"),
        ("talk", "/~/*", "allow"),
        ("wiki", "/~/*", "allow"),
        ("new", "/new/*", "allow"),
        ("item", "/item/*", "allow"),
    }
    purity = next(row.purity for row in classified_rows if row.template == "/tag/*")
    assert purity == pytest.approx((29 + 4 * (49 + 0.4) / 104) / 34)


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    pages_df = table(spark, [], "page_id long, url string")
    assert classify_urls(pages_df, URL_RULES).count() == 0
    with pytest.raises(ValueError):
        classify_urls(pages_df, {"org/": "deny"})


def test_job_classifies_every_page_without_python_udfs(spark, medium_extracts):
    classified_df = judge_page_urls(spark, medium_extracts)
    assert "Python" not in explain_plan(classified_df)
    rows = classified_df.collect()
    assert len({row.page_id for row in rows}) == len(rows) == 250
    assert {row.verdict for row in rows if row.rule is None} <= {"allow", "block"}
    assert all(row.verdict == URL_RULES[row.rule] for row in rows if row.rule)
