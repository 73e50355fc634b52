"""Jobs that load crawled postings into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casaflow.frames import cached
from casaflow.operators import crawls, lifecycle, live
from casaflow.portals import Crawl
from casaflow.schemas import AD_KEYS, CRAWL_KEYS
from casaflow.scratch import materialised
from casaflow.sources.stored import StoredTable

_POSTING_KEY = (*CRAWL_KEYS, "url")


def store_postings(distinct_postings_df: DataFrame, path: str) -> StoredTable:
    """Write postings from all portals to one table. Reloading a crawl overwrites its partition."""
    table = StoredTable(
        distinct_postings_df.sparkSession, path, partition_by=CRAWL_KEYS
    )
    table.replace_partitions(distinct_postings_df.hint("rebalance", *CRAWL_KEYS))
    return table


def get_pending_crawls(
    available_crawls: Sequence[Crawl], postings_table: StoredTable
) -> list[Crawl]:
    """Return the available crawls that are either not loaded yet or the latest loaded crawl for their source."""
    loaded_crawls = list(map(Crawl.from_partition, postings_table.partitions()))
    finalised_crawls = set(loaded_crawls) - set(crawls.get_latest_crawls(loaded_crawls))
    return [crawl for crawl in available_crawls if crawl not in finalised_crawls]


def insert_with_quarantine(
    distinct_postings_df: DataFrame, target_path: str, quarantine_path: str
) -> tuple[StoredTable, StoredTable]:
    """Idempotently insert postings that satisfy the target table's constraints and quarantine the rest."""
    spark = distinct_postings_df.sparkSession
    target = StoredTable(spark, target_path)
    quarantine = StoredTable(spark, quarantine_path)
    with cached(live.with_verdicts(distinct_postings_df)) as validated_df:
        target.append_new(
            validated_df.filter("verdict = 'stored'").drop("verdict"), _POSTING_KEY
        )
        quarantine.append_new(validated_df.filter("verdict != 'stored'"), _POSTING_KEY)
    return target, quarantine


def recover_valid_postings(fetches_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the valid postings from fetches that failed on an invalid posting, and quarantine the invalid ones."""
    failed_df = materialised(
        fetches_df.filter("reason = 'bad_posting'").drop("raw_text"), "spoilt-fetches"
    )
    quarantine = StoredTable(fetches_df.sparkSession, quarantine_path)
    quarantine.append_new(
        crawls.extract_invalid_postings(failed_df), ["page", *crawls.FETCH_ORDER]
    )
    return crawls.extract_valid_postings(failed_df)


def merge_price_versions(
    distinct_postings_df: DataFrame, versions_path: str
) -> StoredTable:
    """Merge one or more crawls into the price versions table, closing any superseded versions."""
    table = StoredTable(distinct_postings_df.sparkSession, versions_path)
    observations_df = lifecycle.select_price_observations(distinct_postings_df)
    table.replace(
        lifecycle.merged_versions(table.read(), observations_df)
        if table.exists()
        else lifecycle.build_price_versions(observations_df)
    )
    return table


def archive(distinct_postings_df: DataFrame, history_path: str) -> StoredTable:
    """Append complete ads to a history table, skipping those already archived."""
    history = StoredTable(distinct_postings_df.sparkSession, history_path)
    history.append_new(lifecycle.to_history_rows(distinct_postings_df), AD_KEYS)
    return history
