"""Batch job that processes a log of chat updates and writes replies to an outbox for a sender to deliver."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from casaflow import schemas
from casaflow.operators import answers, commands, rates, valuation
from casaflow.scratch import materialised
from casaflow.sources.inputs import read_path, table_path
from casaflow.sources.stored import StoredTable


@dataclass(frozen=True)
class ChatResponder:
    """Builds chat replies from the input tables, writes them to the outbox and records unanswered updates.

    Each `event_id` is processed once, so it is safe to rerun on a growing log. Each method reads only the
    tables needed for its message type.
    """

    spark: SparkSession
    live_path: str
    history_path: str
    quotes_path: str
    outbox_path: str
    unanswered_path: str

    @classmethod
    def for_folders(cls, spark: SparkSession, data_dir: str, output_dir: str) -> Self:
        """Create a responder that reads from `data_dir` and writes `outbox` and `unanswered` under `output_dir`."""
        input_paths = (
            table_path(data_dir, name)
            for name in ("live_listings", "property_history", "fx_quotes")
        )
        return cls(
            spark, *input_paths, f"{output_dir}/outbox", f"{output_dir}/unanswered"
        )

    @property
    def outbox(self) -> StoredTable:
        return StoredTable(self.spark, self.outbox_path)

    @property
    def unanswered(self) -> StoredTable:
        return StoredTable(self.spark, self.unanswered_path)

    def listings(self) -> DataFrame:
        return read_path(self.spark, self.live_path, schemas.LIVE_LISTINGS_SCHEMA)

    def price_cells(self) -> DataFrame:
        return valuation.price_cells(
            read_path(self.spark, self.history_path, schemas.PROPERTY_HISTORY_SCHEMA)
        )

    def rate(self) -> float | None:
        return rates.get_latest_rate(
            read_path(self.spark, self.quotes_path, schemas.FX_QUOTES_SCHEMA)
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every processed update, with its reply if there is one."""
        answered_df = self.outbox.read().selectExpr("*", "'answered' AS outcome")
        return self.unanswered.read().unionByName(answered_df, allowMissingColumns=True)

    def answer_all(self, log_path: str) -> None:
        """Process all pending updates in the log."""
        pending_df = self._due(log_path)
        self._file(
            pending_df,
            answers.build_all_replies(
                pending_df, self.listings(), self.price_cells(), self.rate()
            ),
        )

    def answer_searches(self, log_path: str) -> None:
        """Process pending search requests only."""
        pending_df = self._due(log_path, "action = 'search'")
        self._file(
            pending_df, answers.build_search_replies(pending_df, self.listings())
        )

    def answer_valuations(self, log_path: str) -> None:
        """Process pending valuation requests only."""
        pending_df = self._due(log_path, "action = 'valuation'")
        self._file(
            pending_df,
            answers.build_valuation_replies(
                pending_df, self.price_cells(), self.rate()
            ),
        )

    def _due(self, log_path: str, condition: str = "true") -> DataFrame:
        """Return unprocessed updates, parsed and materialised so that downstream steps don't reparse them."""
        updates_df = read_path(self.spark, log_path, schemas.BOT_MESSAGES_SCHEMA)
        for processed_table in (self.outbox, self.unanswered):
            if processed_table.exists():
                updates_df = updates_df.join(
                    processed_table.read(), "event_id", "left_anti"
                )
        return materialised(
            answers.validate_commands(commands.parse_updates(updates_df)).filter(
                condition
            ),
            "commands",
        )

    def _file(self, pending_df: DataFrame, replies_df: DataFrame) -> None:
        self.outbox.append(replies_df)
        self.unanswered.append(answers.unanswered(pending_df))
