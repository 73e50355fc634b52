"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casaflow.frames import repartition_small_input
from casaflow.sources.csv_exports import file_url
from casaflow.sources.stored import BatchMarker, StoredTable

_QUERY_START_LOCK = Lock()


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint location, trigger and session settings for a streaming query.

    `every` is the processing-time interval; if unset, the trigger is `availableNow`. `settings` apply to this query only.
    """

    checkpoint: str
    every: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_state_on_disk(self) -> Self:
        """Return a copy that uses the RocksDB state store, for state that may exceed executor memory."""
        provider = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        rocksdb_settings = {
            "spark.sql.streaming.stateStore.providerClass": provider,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        return replace(self, settings={**rocksdb_settings, **self.settings})

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory. Spark's file sink commits each batch exactly once."""
        return self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", path)
        )

    def upsert_into(
        self, aggregation: DataFrame, path: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Sync a stored table with a streaming aggregation by upserting the groups changed in each batch."""
        table = StoredTable(aggregation.sparkSession, path)
        return self.each_batch(
            aggregation, lambda batch_df, batch: table.upsert(batch_df, keys), "update"
        )

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, BatchMarker], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` for each micro-batch. The last batch may be reprocessed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID and the batch IDs are both stable for the lifetime of the checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, BatchMarker(query_id or self.checkpoint, batch_id))

        return self._start(
            df.sparkSession,
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session settings at startup, so they only need to be overridden while it starts.
        with _QUERY_START_LOCK:
            original_settings = {
                key: spark.conf.get(key, None) for key in self.settings
            }
            try:
                _apply_settings(spark, self.settings)
                return (
                    writer.option("checkpointLocation", self.checkpoint)
                    .trigger(**trigger_options)
                    .start()
                )
            finally:
                _apply_settings(spark, original_settings)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_csv_file_stream(
    spark: SparkSession, path: str, url_prefix: str = "", files_per_batch: int = 1000
) -> DataFrame:
    """Stream CSV files recursively from a directory, as one row of `url` and `csv_text` per file."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    texts = reader.text(path, wholetext=True, recursiveFileLookup=True)
    return texts.selectExpr(
        f"{file_url(spark, path, url_prefix)} AS url", "value AS csv_text"
    )


def replay(table: DataFrame, landing_folder: str, batches: int = 3) -> DataFrame:
    """Replay a table as a stream of about `batches` micro-batches, to backfill or test a streaming job."""
    spark = table.sparkSession
    table.write.option("maxRecordsPerFile", ceil(table.count() / batches)).parquet(
        landing_folder
    )
    files = spark.read.schema(table.schema).parquet(landing_folder).inputFiles()
    return read_parquet_stream(
        spark, landing_folder, table.schema.toDDL(), max(1, ceil(len(files) / batches))
    )


def replay_csv_files(
    files: DataFrame, landing_folder: str, batches: int = 3
) -> DataFrame:
    """Write rows of `url` and `csv_text` as CSV files and stream them back in about `batches` micro-batches.

    A URL may not be a valid path, so each file is written to a directory named after the URL's digest. Null text is
    written as an empty file.
    """
    keyed = files.selectExpr("url", "csv_text", "sha2(url, 256) AS digest")
    contents = keyed.selectExpr("digest", "coalesce(csv_text, '')")
    repartition_small_input(contents, "digest").write.partitionBy("digest").text(
        landing_folder, lineSep="\r\n"
    )
    file_stream = read_csv_file_stream(
        files.sparkSession, landing_folder, files_per_batch=files.count() // batches + 1
    )
    file_stream = file_stream.selectExpr(
        "regexp_extract(url, '=([0-9a-f]+)/') AS digest", "csv_text"
    )
    return file_stream.join(keyed.select("digest", "url"), "digest").select(
        "url", "csv_text"
    )
