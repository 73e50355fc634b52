"""Queries over the portals' saved pages and responses."""

from pyspark.sql import DataFrame, SparkSession

from casaflow.jobs import postings as posting_jobs
from casaflow.jobs.refresh import set_aside_failures
from casaflow.operators import crawls, lifecycle
from casaflow.portals import ApiPortal, CardPortal, JsonPortal, Portal, api_searches
from casaflow.schemas import CRAWL_KEYS, POSTING_COLUMNS
from casaflow.scratch import new_scratch_path
from casaflow.sources.inputs import all_portals, read_portal, read_table
from casaflow.warehouse import Warehouse

_LINEAGE_COLUMNS = ("fetch_id", "pos", "crawl_date", "operation")


def _extract_portal_postings(portal: Portal, *extra_columns: str) -> DataFrame:
    return crawls.extract_postings(portal.fetches()).selectExpr(
        *_LINEAGE_COLUMNS, *extra_columns, *POSTING_COLUMNS
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.read_fetches(all_portals(spark, data_dir))


def _read_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawls.extract_distinct_postings(_read_fetches(spark, data_dir))


def extract_json_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract postings from every valid page with embedded JSON."""
    return _extract_portal_postings(read_portal(spark, data_dir, JsonPortal))


def extract_card_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract postings from every valid page of HTML cards."""
    return _extract_portal_postings(read_portal(spark, data_dir, CardPortal))


def extract_api_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract postings from every valid item response, joined to the crawl of the originating search."""
    return _extract_portal_postings(read_portal(spark, data_dir, ApiPortal), "item_id")


def extract_cards_from_broken_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every card a browser would render readably, even on truncated pages. Invalid cards don't affect others."""
    cards = crawls.extract_valid_postings(
        read_portal(spark, data_dir, CardPortal).fetches()
    )
    return cards.selectExpr(*_LINEAGE_COLUMNS, *POSTING_COLUMNS)


def distinct_crawl_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings of all portals, deduplicated to one row per listing and crawl."""
    table = posting_jobs.store_postings(
        _read_distinct_postings(spark, data_dir), new_scratch_path(spark, "postings")
    )
    return table.read().selectExpr(*CRAWL_KEYS, *POSTING_COLUMNS, "occurrences")


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page or response that yields no postings due to an error, with the failure reason."""
    quarantine = set_aside_failures(
        _read_fetches(spark, data_dir), new_scratch_path(spark, "failed-fetches")
    )
    return quarantine.read().selectExpr("source_table", "fetch_id", "reason")


def salvage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid postings from fetches that were rejected because of an invalid posting."""
    recovered = posting_jobs.recover_valid_postings(
        _read_fetches(spark, data_dir), new_scratch_path(spark, "faulty-postings")
    )
    return recovered.selectExpr("page", *_LINEAGE_COLUMNS, *POSTING_COLUMNS)


def insert_postings_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert postings, quarantining those with negative amounts or overlong strings, and return each one's outcome."""
    output_dir = new_scratch_path(spark, "insert")
    target, quarantine = posting_jobs.insert_with_quarantine(
        _read_distinct_postings(spark, data_dir),
        f"{output_dir}/target",
        f"{output_dir}/quarantine",
    )
    inserted = target.read().selectExpr(*CRAWL_KEYS, "url", "'stored' AS verdict")
    return inserted.unionByName(quarantine.read().selectExpr(*inserted.columns))


def portal_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON portal's raw operation, currency and type values, flagging those that silently map to a default."""
    return read_portal(spark, data_dir, JsonPortal).value_audit()


def feature_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature codes per crawl and report which ones extraction ignores."""
    return crawls.compute_feature_coverage(all_portals(spark, data_dir))


def plan_new_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the seed requests for all three portals, including neighborhoods that were never searched."""
    return (
        Warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"))
        .plan_crawl()
        .read()
    )


def plan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the JSON portal's result page URLs from the result count in each list's heading."""
    return read_portal(spark, data_dir, JsonPortal).planned_pages()


def plan_card_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the card portal's result page URLs from each list's pagination links."""
    return read_portal(spark, data_dir, CardPortal).planned_pages()


def plan_api_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the paginated search calls for each term, flagging those already saved."""
    return api_searches.plan_offsets(read_table(spark, data_dir, "api_searches"))


def plan_api_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ids of each search response into batches for item calls."""
    return api_searches.plan_id_batches(read_table(spark, data_dir, "api_searches"))


def crawl_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned result pages with no successful fetch yet, so that interrupted crawls can resume."""
    return crawls.find_missing_pages(
        [
            read_portal(spark, data_dir, JsonPortal),
            read_portal(spark, data_dir, CardPortal),
        ]
    )


def api_unfetched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item ids that appear in search results but have no matching posting."""
    return read_portal(spark, data_dir, ApiPortal).unfetched_ids()


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of fetches, failures and extracted listings per crawl."""
    return crawls.build_run_report(all_portals(spark, data_dir))


def posting_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking price history as dated versions."""
    table = posting_jobs.merge_price_versions(
        _read_distinct_postings(spark, data_dir), new_scratch_path(spark, "versions")
    )
    return table.read().drop("seen_on")


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's time on market and when it was delisted."""
    return lifecycle.time_on_market(
        crawls.extract_postings(_read_fetches(spark, data_dir))
    )


def archive_postings_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawled listings that are complete enough for valuation and return them as history rows."""
    return posting_jobs.archive(
        _read_distinct_postings(spark, data_dir), new_scratch_path(spark, "archive")
    ).read()
