"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from clickdex.plans.catalog import discover_queries

QUERIES = discover_queries()

# Matches the full-record JSON parse. Individual keys are re-parsed only for rare values.
JSON_PARSE_EXPR = "from_json(StructField(impressionId,StringType,true), StructField("


@pytest.fixture
def plan(spark, sample_dir):
    return (
        lambda name: QUERIES[name](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_click_rate_parses_once_and_shuffles_twice(plan):
    plan_text = plan("click_rate")
    assert (
        plan_text.count("ReadSchema: struct<raw_line:string>")
        == plan_text.count("FileScan")
        == 2
    )
    assert plan_text.count(JSON_PARSE_EXPR) == 1
    assert plan_text.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan_text


def test_click_queries_filter_out_impressions_before_parsing(plan):
    plan_text = plan("click_bursts")
    assert plan_text.count(JSON_PARSE_EXPR) == 1
    assert "NOT Contains" in plan_text.partition(JSON_PARSE_EXPR)[2]


@pytest.mark.parametrize(
    "name",
    [
        "click_rate",
        "inverted_index",
        "offset_listing",
        "visitor_sessions",
        "spelling_suggestions",
        "large_file_offsets",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan, name):
    assert not re.search(
        "Python|MapIn|CartesianProduct|NestedLoop|SinglePartition", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["top_ads_per_referrer", "prefix_completions", "spelling_suggestions"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize("name", ["boolean_search", "proximity_search"])
def test_searches_filter_tokens_before_aggregation(plan, name):
    plan_text = plan(name)
    assert "LeftSemi" in plan_text[plan_text.rindex("Aggregate") :]
