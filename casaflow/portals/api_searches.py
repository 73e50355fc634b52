"""Parse the API portal's search responses and plan the follow-up calls."""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, with_columns_no_pushdown
from casaflow.functions.json_text import parse_json

# API limits: results per search call, results per term, and ids per item call.
RESULTS_PER_CALL = 50
MAX_RESULTS = 1000
IDS_PER_CALL = 20

SEARCH_RESPONSE_SCHEMA = (
    "struct<paging: struct<total: double>, results: array<struct<id: string>>>"
)


def parse_search_results(searches: DataFrame) -> DataFrame:
    """Add each search's reported `total` and result `ids`, which are null if the search failed."""
    parsed = with_columns_no_pushdown(
        searches, response=parse_json("body", SEARCH_RESPONSE_SCHEMA)
    )
    return parsed.selectExpr(
        *searches.columns, "response.paging.total", "response.results.id AS ids"
    )


def plan_offsets(searches: DataFrame) -> DataFrame:
    """Generate pagination offsets per crawl and term, flagging those that already have a parseable response.

    A term with an unknown total gets every offset up to `MAX_RESULTS`.
    """
    offset_in_range = f"result_offset BETWEEN 0 AND {MAX_RESULTS}"
    terms = aggregate(
        parse_search_results(searches),
        ["crawl_date", "term"],
        total="min_by(total, search_id) FILTER (WHERE result_offset = 0 AND total IS NOT NULL)",
        saved=f"collect_set(result_offset) FILTER (WHERE ids IS NOT NULL AND {offset_in_range})",
    )
    return (
        terms.filter("total IS NULL OR total >= 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, int(least(total, {MAX_RESULTS})), {RESULTS_PER_CALL})) AS result_offset",
        )
        .selectExpr(
            "crawl_date",
            "term",
            "result_offset",
            "array_contains(saved, result_offset) AS is_saved",
        )
    )


def plan_id_batches(searches: DataFrame) -> DataFrame:
    """Split each response's ids into batches for item calls, preserving order. Requires no shuffle."""
    return (
        with_columns_no_pushdown(
            parse_search_results(searches), ids="array_compact(ids)"
        )
        .filter("size(ids) > 0")
        .selectExpr(
            "*", f"posexplode(sequence(1, size(ids), {IDS_PER_CALL})) AS (index, start)"
        )
        .selectExpr(
            "search_id",
            "index + 1 AS batch_no",
            f"slice(ids, start, {IDS_PER_CALL}) AS batch",
        )
        .selectExpr(
            "search_id",
            "batch_no",
            "array_join(batch, ',') AS item_ids",
            "size(batch) AS id_count",
        )
    )
