"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest

from casaflow import scratch
from casaflow.frames import (
    aggregate,
    null_safe_join,
    repartition_small_input,
    top_n_per_key,
)
from casaflow.operators import answers, commands, crawls, search
from casaflow.plans.catalog import QUERIES
from casaflow.portals import JsonPortal
from casaflow.sources.inputs import read_portal, read_table
from tests.support import assert_matches_sql, get_physical_plan

JOIN_QUERIES = (
    "batch_search_top10",
    "batch_search_counts",
    "budget_search",
    "saved_search_alerts",
    "location_suggestions",
    "batch_valuation",
    "nearest_comparables",
    "value_live_listings",
    "history_prices_in_usd",
)


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_queries_use_equi_joins_and_no_udfs_except_html_parsing(
    spark, odd_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert "Join" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert (
        plan.count("EvalPython") == plan.count("ArrowEvalPython [read_batch(html") <= 1
    )


def test_page_is_parsed_once_and_validated_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        crawls.extract_postings(
            read_portal(spark, odd_dir, JsonPortal).fetches()
        ).filter("price > 0")
    )
    assert "Exchange" not in plan and plan.count("listCondominium") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 10
        )
    )
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_null_safe_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 4).selectExpr(
        "md5(string(id)) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = null_safe_join(
        skewed_df, aggregate(skewed_df, ["key"], copies="count(*)"), ["key"], "left"
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_reply_lines_are_formatted_only_for_top_n_listings(spark, odd_dir):
    commands_df = answers.validate_commands(
        commands.parse_updates(read_table(spark, odd_dir, "bot_messages"))
    )
    plan = get_physical_plan(
        answers.build_search_replies(
            commands_df, read_table(spark, odd_dir, "live_listings")
        )
    )
    assert "WindowGroupLimit" in plan.rpartition("format_number")[2]


@pytest.mark.parametrize(
    "name", ["budget_search", "nearest_comparables", "batch_search_top10"]
)
def test_joins_match_reference_sql_with_broadcast_disabled(
    spark, odd_dir, monkeypatch, settings, name
):
    monkeypatch.setattr(scratch, "SMALL_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_input(spark.range(10**5), "id")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**10), "id")
    )
