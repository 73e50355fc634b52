"""Streaming jobs that process crawled pages and API responses."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casaflow.frames import filter_by_values, cached, first_per_key, union_all
from casaflow.functions.sql import literal
from casaflow.jobs.refresh import MAX_LISTED_ADS, LiveTable
from casaflow.operators import crawls, lifecycle
from casaflow.portals import ApiPortal, PagePortal
from casaflow.schemas import CRAWL_KEYS
from casaflow.sources.stored import BatchMarker, StoredTable
from casaflow.streaming.runtime import StreamRunConfig


def start_live_refresh_stream(
    portals: Sequence[PagePortal],
    table: LiveTable,
    quarantine_path: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Sync each source in the live table with its latest crawl. Each portal's `pages` must be a stream.

    Pages from the currently published crawl extend it, any page from a newer crawl replaces it, and pages from older
    crawls are skipped before parsing. The table commits the current crawl's metadata together with its rows.
    """
    page_stream = union_all(
        portal.pages.selectExpr("*", f"{portal.page} AS portal") for portal in portals
    )
    quarantine = StoredTable(page_stream.sparkSession, quarantine_path)

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        batch_portals = [
            replace(
                portal, pages=batch_df.filter(f"portal = {portal.page}").drop("portal")
            )
            for portal in portals
        ]
        latest_crawls = crawls.get_latest_crawls(crawls.list_crawls(batch_portals))
        current_crawls = [
            crawl
            for crawl in latest_crawls
            if crawl.crawl_date == table.shown_crawl(*crawl.source)
        ]
        newer_crawls = [
            crawl
            for crawl in latest_crawls
            if crawl.crawl_date > table.shown_crawl(*crawl.source)
        ]
        if not current_crawls + newer_crawls:
            return
        with cached(
            crawls.read_fetches(batch_portals, current_crawls + newer_crawls)
        ) as fetches:
            quarantine.append(crawls.failures(fetches), batch)
            for update_table, target_crawls in (
                (table.extend_crawls, current_crawls),
                (table.replace_sources, newer_crawls),
            ):
                if target_crawls:
                    update_table(
                        crawls.extract_postings(
                            fetches.filter(crawls.build_crawl_filter(target_crawls))
                        ),
                        target_crawls,
                    )

    return config.each_batch(page_stream, process_batch)


def api_postings(
    portal: ApiPortal, postings_path: str, state_dir: str, config: StreamRunConfig
) -> StreamingQuery:
    """Join API responses to their searches and append the postings with the search's crawl date and term.

    Without a watermark, a stream-stream join would retain every response indefinitely. Each response matches only one
    search, so `state_dir` stores just the unmatched responses (`waiting`) and the searches seen so far (`searches`).
    """
    spark = portal.items.sparkSession
    postings = StoredTable(spark, postings_path)
    searches = StoredTable(spark, f"{state_dir}/searches")
    unmatched = StoredTable(spark, f"{state_dir}/waiting")
    search_columns = ["search_id", "crawl_date", "term"]
    output_columns = [
        "fetch_id",
        "pos",
        "crawl_date",
        "term",
        "url",
        "price",
        "currency",
    ]

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        searches.append(
            batch_df.filter("fetch_id IS NULL").select(search_columns), batch
        )
        # Any new match has one side in this batch. IDs increase over time, so the range filter skips most files.
        min_id, max_id = batch_df.selectExpr("min(search_id)", "max(search_id)").first()
        known_searches = searches.read().filter(
            f"search_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
        )

        responses = replace(
            portal, items=batch_df.filter("fetch_id IS NOT NULL")
        ).responses()
        valid_df = responses.filter("reason IS NULL").select(
            "search_id", "fetch_id", "postings"
        )
        with cached(
            valid_df.unionByName(unmatched.read_or_empty(valid_df)).join(
                known_searches, "search_id", "left"
            )
        ) as joined:
            postings.append(
                joined.filter("term IS NOT NULL")
                .selectExpr("*", "inline(postings)")
                .select(output_columns),
                batch,
            )
            unmatched.replace(
                joined.filter("term IS NULL").select(valid_df.columns), batch
            )

    api_stream = portal.searches.select(search_columns).unionByName(
        portal.items, allowMissingColumns=True
    )
    return config.each_batch(api_stream, process_batch)


def price_drops(
    portal: PagePortal,
    first_postings_path: str,
    drops_path: str,
    config: StreamRunConfig,
) -> StreamingQuery:
    """Incrementally update the price drops table from the portal's page stream.

    A late page can change the drops in its own crawl and any later one, so each batch's first posting per crawl and URL
    is appended to a second table, sorted by URL. A batch looks up only its own ads there and writes only changed drops.
    """
    spark = portal.pages.sparkSession
    first_postings = StoredTable(spark, first_postings_path)
    drops = StoredTable(spark, drops_path, partition_by=CRAWL_KEYS)
    posting_keys = [*CRAWL_KEYS, "url"]

    def update_price_drops(urls: DataFrame, batch: BatchMarker) -> None:
        deduplicated = first_per_key(
            filter_by_values(first_postings.read(), urls, MAX_LISTED_ADS),
            posting_keys,
            crawls.FETCH_ORDER,
        )
        with cached(
            lifecycle.price_drops(lifecycle.select_price_observations(deduplicated))
        ) as detected:
            if not drops.exists():
                drops.append(detected.hint("rebalance", *CRAWL_KEYS), batch)
                return
            stored = filter_by_values(drops.read_with_origins(), urls, MAX_LISTED_ADS)
            outdated = stored.join(detected, detected.columns, "left_anti")
            added = detected.join(stored, detected.columns, "left_anti")
            drops.revise(outdated, posting_keys, added, batch)

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        postings = crawls.extract_postings(replace(portal, pages=batch_df).fetches())
        prices = postings.select(
            *posting_keys, "price", "currency", *crawls.FETCH_ORDER
        )
        with cached(
            first_per_key(prices, posting_keys, crawls.FETCH_ORDER)
        ) as first_prices:
            first_postings.append(first_prices.sortWithinPartitions("url"), batch)
            update_price_drops(first_prices.select("url"), batch)

    return config.each_batch(portal.pages, process_batch)
