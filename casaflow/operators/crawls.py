"""Extract postings, failures and reports from the fetch rows of any set of portals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, first_per_key, union_all
from casaflow.functions.sql import is_in
from casaflow.portals.base import (
    FETCH_COLUMNS,
    RESULT_LIST_KEYS,
    Crawl,
    PagePortal,
    Portal,
)
from casaflow.schemas import CRAWL_KEYS, POSTING_COLUMNS

FETCH_ORDER = ("fetch_id", "pos")

_HAS_CRAWL_DATE = "crawl_date IS NOT NULL"


def list_crawls(portals: Sequence[Portal]) -> list[Crawl]:
    """List all crawls, oldest first within each source. There is at most one per source and calendar day."""
    return sorted(
        Crawl(*row)
        for row in union_all(portal.crawls() for portal in portals).collect()
    )


def get_latest_crawls(crawls: Sequence[Crawl]) -> list[Crawl]:
    """Return the latest crawl for each source."""
    return list({crawl.source: crawl for crawl in sorted(crawls)}.values())


def build_crawl_filter(crawls: Sequence[Crawl]) -> str:
    """Build a SQL predicate that matches rows from the given crawls, across portals."""
    return (
        " OR ".join(f"page = {crawl.page} AND {crawl.condition}" for crawl in crawls)
        or "false"
    )


def read_fetches(
    portals: Sequence[Portal], crawls: Sequence[Crawl] | None = None
) -> DataFrame:
    """Read the portals' fetch rows, optionally filtered to the given crawls."""
    if crawls is not None:
        matching_portals = [
            portal
            for portal in portals
            if any(crawl.page == portal.page for crawl in crawls)
        ]
        portals = [portal.only(crawls) for portal in matching_portals or portals[:1]]
    return union_all(portal.fetches().selectExpr(*FETCH_COLUMNS) for portal in portals)


def _explode_postings(fetches: DataFrame) -> DataFrame:
    return fetches.selectExpr(*CRAWL_KEYS, "fetch_id", "inline(postings)")


def extract_postings(fetches: DataFrame) -> DataFrame:
    """Return one row per posting from successful fetches. A single invalid posting fails its entire fetch."""
    return _explode_postings(fetches.filter(f"reason IS NULL AND {_HAS_CRAWL_DATE}"))


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Keep the first posting per crawl and URL, and add its `occurrences` count."""
    projected = postings.selectExpr(*CRAWL_KEYS, *POSTING_COLUMNS, *FETCH_ORDER)
    return first_per_key(
        projected, [*CRAWL_KEYS, "url"], FETCH_ORDER, occurrences="count(*)"
    )


def extract_distinct_postings(fetches: DataFrame) -> DataFrame:
    """Extract postings from successful fetches and apply `deduplicate_postings`."""
    return deduplicate_postings(extract_postings(fetches))


def failures(fetches: DataFrame) -> DataFrame:
    """Return the failed fetches with their `reason` and `raw_text`."""
    return fetches.filter("reason IS NOT NULL").drop("postings")


def extract_valid_postings(fetches: DataFrame) -> DataFrame:
    """Return valid postings, including those whose fetch failed because of another posting."""
    return _explode_postings(fetches.filter(_HAS_CRAWL_DATE)).filter("is_sound")


def extract_distinct_valid_postings(fetches: DataFrame) -> DataFrame:
    """Return the first valid posting per crawl and URL. Fetch IDs are per table, so order by table name first."""
    postings = fetches.filter(_HAS_CRAWL_DATE).selectExpr(
        *CRAWL_KEYS, "source_table", "fetch_id", "inline(postings)"
    )
    valid_postings = postings.filter("is_sound").select(
        *CRAWL_KEYS, *POSTING_COLUMNS, "source_table", *FETCH_ORDER
    )
    return first_per_key(
        valid_postings, [*CRAWL_KEYS, "url"], ["source_table", *FETCH_ORDER]
    )


def extract_invalid_postings(fetches: DataFrame) -> DataFrame:
    """Return the postings that caused their fetch to fail, with any fields that could be parsed."""
    return (
        _explode_postings(fetches.filter("reason = 'bad_posting'"))
        .filter("NOT is_sound")
        .drop("is_sound")
    )


def build_run_report(portals: Sequence[Portal]) -> DataFrame:
    """Count fetches, failed fetches, postings and distinct URLs per crawl.

    Empty crawls are included with zero counts. Each fetch is parsed once.
    """
    crawls = union_all(portal.crawls() for portal in portals)
    fetches = read_fetches(portals).filter(_HAS_CRAWL_DATE)
    urls = fetches.selectExpr(
        *CRAWL_KEYS,
        "fetch_id",
        "reason",
        "posexplode_outer(if(reason IS NULL, postings.url, NULL)) AS (index, url)",
    )
    return aggregate(
        urls.unionByName(crawls, allowMissingColumns=True),
        CRAWL_KEYS,
        fetches="count_if(fetch_id IS NOT NULL AND coalesce(index, 0) = 0)",
        failed="count(reason)",
        postings="count(url)",
        listings="count(DISTINCT url)",
    )


def compute_feature_coverage(portals: Sequence[Portal]) -> DataFrame:
    """Compute the posting count and share per crawl and feature code, and flag the codes that extraction uses."""
    # Also count every posting under a null code to get the crawl total in the same pass.
    codes = extract_postings(read_fetches(portals)).selectExpr(
        *CRAWL_KEYS, "explode(array_union(feature_codes, array(NULL))) AS feature_code"
    )
    counts = aggregate(codes, [*CRAWL_KEYS, "feature_code"], postings="count(*)")
    crawl_total = f"max(postings) OVER (PARTITION BY {', '.join(CRAWL_KEYS)})"
    is_used = " OR ".join(
        f"page = {portal.page} AND {is_in('feature_code', portal.feature_codes.values())}"
        for portal in portals
    )
    coverage = counts.selectExpr(
        "*", f"postings / {crawl_total} AS share", f"{is_used} AS is_used"
    )
    return coverage.filter("feature_code IS NOT NULL")


def find_missing_pages(portals: Sequence[PagePortal]) -> DataFrame:
    """Find planned pages and first pages of known result lists with no successful fetch, and count their `attempts`."""
    page_keys = (*RESULT_LIST_KEYS, "page_no")

    def union_expected_and_fetched(portal: PagePortal) -> DataFrame:
        first_pages = portal.pages.selectExpr(*RESULT_LIST_KEYS, "1 AS page_no")
        expected = (
            portal.planned_pages()
            .drop("page_url")
            .unionByName(first_pages)
            .selectExpr("*", "true AS wanted")
        )
        fetched = portal.fetches().selectExpr(*page_keys, "reason IS NULL AS good")
        return expected.unionByName(fetched, allowMissingColumns=True).selectExpr(
            f"{portal.page} AS page", "*"
        )

    pages = aggregate(
        union_all(map(union_expected_and_fetched, portals)),
        ["page", *page_keys],
        attempts="count(good)",
        missing="count_if(wanted) > 0 AND count_if(good) = 0",
    )
    return pages.filter("missing").drop("missing")
