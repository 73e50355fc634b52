"""Queries that replay stored tables through a streaming job in several micro-batches and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import estimate_size_bytes
from casaflow.jobs.chat import ChatResponder
from casaflow.jobs.refresh import LiveTable
from casaflow.portals import ApiPortal, CardPortal, JsonPortal
from casaflow.schemas import HISTORY_COLUMNS
from casaflow.scratch import new_scratch_path
from casaflow.sources.inputs import read_table
from casaflow.sources.stored import StoredTable
from casaflow.streaming import chat, history, portals
from casaflow.streaming.runtime import StreamRunConfig, replay, replay_csv_files

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_PARTITION = 2 * 1024 * 1024


class _ReplayWorkspace:
    """Scratch directory for a single replay, holding its input streams, checkpoint and main `output`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.folder = new_scratch_path(spark, "replay")
        self.output = f"{self.folder}/output"
        self._input_bytes = 0

    def stream(
        self, name: str, replay_fn: Callable[[DataFrame, str], DataFrame] = replay
    ) -> DataFrame:
        table = read_table(self.spark, self.data_dir, name)
        self._input_bytes += estimate_size_bytes(table)
        return replay_fn(table, f"{self.folder}/landing/{name}")

    @property
    def run(self) -> StreamRunConfig:
        """Run config with shuffle partitions scaled to the input size, capped at the session setting.

        Every state partition writes files in every micro-batch, so small inputs use fewer partitions.
        """
        target_partitions = 2 + self._input_bytes // _BYTES_PER_PARTITION
        num_partitions = min(
            target_partitions, int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
        return StreamRunConfig(
            f"{self.folder}/checkpoint",
            settings={_SHUFFLE_PARTITIONS_KEY: str(num_partitions)},
        )

    def stored_output(self) -> DataFrame:
        return StoredTable(self.spark, self.output).read()


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export once as it arrives and return the resulting history."""
    workspace = _ReplayWorkspace(spark, data_dir)
    files = workspace.stream("listing_files", replay_csv_files)
    history.start_file_ingest_stream(
        files, workspace.output, f"{workspace.folder}/refused", workspace.run
    ).awaitTermination()
    return workspace.stored_output().selectExpr("source_url AS url", *HISTORY_COLUMNS)


def stream_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mean sale price per property group as history rows arrive."""
    workspace = _ReplayWorkspace(spark, data_dir)
    history.price_averages(
        workspace.stream("property_history"), workspace.output, workspace.run
    ).awaitTermination()
    return workspace.stored_output()


def stream_bot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to a stream of chat updates and return the outbox."""
    workspace = _ReplayWorkspace(spark, data_dir)
    responder = ChatResponder.for_folders(spark, data_dir, workspace.output)
    chat.start_reply_stream(
        workspace.stream("bot_messages"), responder, workspace.run
    ).awaitTermination()
    return responder.outbox.read()


def stream_unique_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed chat messages to remove redeliveries."""
    workspace = _ReplayWorkspace(spark, data_dir)
    chat.unique_updates(
        workspace.stream("bot_messages"), workspace.output, workspace.run
    ).awaitTermination()
    return spark.read.schema(chat.UNIQUE_UPDATES_SCHEMA).parquet(workspace.output)


def stream_hourly_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed chat updates by hour received and action."""
    workspace = _ReplayWorkspace(spark, data_dir)
    chat.hourly_commands(
        workspace.stream("bot_messages"), workspace.output, workspace.run
    ).awaitTermination()
    return workspace.stored_output()


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each chat's messages into sessions and report the searches and valuations per session."""
    workspace = _ReplayWorkspace(spark, data_dir)
    chat.chat_sessions(
        workspace.stream("bot_messages"), workspace.output, workspace.run
    ).awaitTermination()
    return workspace.stored_output().drop("ended_on")


def stream_portal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the live table from streamed JSON and card portal pages and return its listings."""
    workspace = _ReplayWorkspace(spark, data_dir)
    table = LiveTable(spark, workspace.output)
    table.load(read_table(spark, data_dir, "live_listings"))
    sources = [
        JsonPortal(workspace.stream("json_pages")),
        CardPortal(workspace.stream("card_pages")),
    ]
    portals.start_live_refresh_stream(
        sources, table, f"{workspace.folder}/failed-fetches", workspace.run
    ).awaitTermination()
    return table.listings()


def stream_api_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the API portal's search and item streams to produce postings with their crawl and search term."""
    workspace = _ReplayWorkspace(spark, data_dir)
    source = ApiPortal(workspace.stream("api_searches"), workspace.stream("api_items"))
    portals.api_postings(
        source, workspace.output, workspace.folder, workspace.run
    ).awaitTermination()
    return workspace.stored_output()


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect JSON portal listings whose price dropped by at least five percent between consecutive observations."""
    workspace = _ReplayWorkspace(spark, data_dir)
    source = JsonPortal(workspace.stream("json_pages"))
    portals.price_drops(
        source, f"{workspace.folder}/first-postings", workspace.output, workspace.run
    ).awaitTermination()
    return workspace.stored_output().drop("page")
