"""Streaming jobs that write to or read from the history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casaflow.frames import cached
from casaflow.jobs.history import cleaned_records
from casaflow.operators import exports, market
from casaflow.sources.stored import BatchMarker, StoredTable
from casaflow.streaming.runtime import StreamRunConfig


def start_file_ingest_stream(
    files: DataFrame, history_path: str, rejected_path: str, config: StreamRunConfig
) -> StreamingQuery:
    """Clean incoming CSV files and append them to the history. Progress is tracked by the checkpoint, not a manifest."""
    history = StoredTable(files.sparkSession, history_path)
    rejected = StoredTable(files.sparkSession, rejected_path)

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        with cached(exports.parse(exports.records(batch_df))) as parsed:
            history.append(cleaned_records(parsed).drop("record_no"), batch)
            rejected.append(
                exports.parsed_states(parsed)
                .filter("file_state != 'ready'")
                .toDF("url", "reason"),
                batch,
            )

    return config.each_batch(files, process_batch)


def price_averages(
    history: DataFrame, averages_path: str, config: StreamRunConfig
) -> StreamingQuery:
    """Upsert the mean sale price per property group. The state holds one running sum per group."""
    return config.upsert_into(
        market.compute_average_prices(history), averages_path, market.PRICE_GROUP_KEYS
    )
