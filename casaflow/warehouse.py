"""Standard warehouse table layout and entry points for the jobs that maintain it."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casaflow import schemas, storage
from casaflow.functions.vocabulary import OPERATIONS
from casaflow.jobs import postings, refresh
from casaflow.jobs.chat import ChatResponder
from casaflow.jobs.database import publish_with_quarantine
from casaflow.jobs.history import (
    STORED_HISTORY,
    HistoryLoad,
    append_cleaned,
    merge_export,
    quarantine_rejects,
)
from casaflow.learning import (
    covered_surface,
    delisting,
    property_type,
    sale_price,
    segments,
)
from casaflow.learning.common import train_and_save
from casaflow.operators import crawls, valuation
from casaflow.portals import ApiPortal, CardPortal, DamagedCardPortal, JsonPortal
from casaflow.portals.frontier import build_seed_requests
from casaflow.scratch import materialised
from casaflow.sources import inputs
from casaflow.sources.csv_exports import Exports
from casaflow.sources.database import Database
from casaflow.sources.stored import BatchMarker, StoredTable
from casaflow.streaming import chat, history, portals
from casaflow.streaming.runtime import StreamRunConfig, read_parquet_stream

PORTALS = {"json": JsonPortal, "card": CardPortal, "api": ApiPortal}

MODELS = ("sale-price", "covered-surface", "property-type", "segments", "delisting")
STREAMS = (
    "files",
    "price-averages",
    "answers",
    "unique-updates",
    "hourly-commands",
    "chat-sessions",
    "portal-refresh",
    "api-postings",
    "price-drops",
)


@dataclass(frozen=True)
class Warehouse:
    """Stored tables under `root`, populated from the input tables in `data_dir`.

    The history and live tables are initialised from the `property_history` and `live_listings` inputs, if present.
    """

    spark: SparkSession
    data_dir: str
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def history(self) -> StoredTable:
        table = StoredTable(self.spark, self.path("history"))
        if not table.exists() and self._has_input("property_history"):
            table.adopt(self._input_path("property_history"), STORED_HISTORY)
        return table

    def live(self) -> refresh.LiveTable:
        table = refresh.LiveTable(self.spark, self.path("live"))
        if not table.stored.exists() and self._has_input("live_listings"):
            table.load(self._input("live_listings"))
        return table

    def desk(self) -> ChatResponder:
        source_paths = (
            self.live().stored.path,
            self.history().path,
            self._input_path("fx_quotes"),
        )
        return ChatResponder(
            self.spark, *source_paths, self.path("outbox"), self.path("unanswered")
        )

    def load_export(self, export_no: int) -> None:
        """Load the `raw_listings` input as a numbered export. Idempotent for a given `export_no`.

        Ads are appended to `history` or `rejects`, and merged into `current_ads`, which holds each ad's latest version.
        """
        listings = self._input("raw_listings")
        batch = BatchMarker("exports", export_no)
        append_cleaned(listings, self.history().path, batch)
        quarantine_rejects(listings, self.path("rejects"), batch)
        merge_export(listings, self.path("current_ads"), batch)

    def ingest(self, files: Exports) -> None:
        """Register new URLs from the `file_manifest` input, then load all pending files."""
        loader = HistoryLoad(
            self.spark,
            self.path("manifest"),
            files,
            self.history().path,
            self.path("load_report"),
        )
        input_manifest = self._input("file_manifest")
        new_entries = input_manifest.join(
            loader.manifest.read_or_empty(input_manifest), "url", "left_anti"
        )
        if not loader.manifest.exists() or not new_entries.isEmpty():
            loader.manifest.append(new_entries)
        loader.run()

    def refresh(
        self,
        portal_names: Collection[str] = PORTALS,
        operations: Collection[str] | None = None,
        keep_last_good: bool = False,
        include_damaged_pages: bool = False,
    ) -> list[refresh.CrawlReport]:
        """Replace the selected sources in the live table with their latest crawl.

        With `include_damaged_pages`, also read `damaged_card_pages` and skip malformed postings instead of whole pages.
        """
        portal_classes = [PORTALS[name] for name in portal_names]
        if (
            include_damaged_pages
            and CardPortal in portal_classes
            and self._has_input(*DamagedCardPortal.input_tables)
        ):
            portal_classes.append(DamagedCardPortal)
        selected_portals = [
            inputs.read_portal(self.spark, self.data_dir, portal_class)
            for portal_class in portal_classes
        ]
        quarantine_path = self.path("failed_fetches")
        return refresh.refresh(
            selected_portals,
            self.live(),
            quarantine_path,
            operations,
            keep_last_good,
            salvage=include_damaged_pages,
        )

    def plan_crawl(self) -> StoredTable:
        """Overwrite the `planned_requests` table with the seed requests for the next crawl."""
        live = refresh.LiveTable(self.spark, self.path("live"))
        listings = (
            live.listings() if live.stored.exists() else self._input("live_listings")
        )
        planned_requests = StoredTable(self.spark, self.path("planned_requests"))
        planned_requests.replace(
            build_seed_requests(listings, self._input("api_searches"))
        )
        return planned_requests

    def update_and_answer(self, files: Exports) -> None:
        """Run `ingest`, `refresh` and `answer` in order. Each is idempotent, so an interrupted run is safe to retry."""
        self.ingest(files)
        self.refresh()
        self.answer()

    def publish_live(
        self,
        database: Database,
        portal_names: Collection[str] = PORTALS,
        operations: Collection[str] | None = None,
    ) -> None:
        """Publish the selected live table sources to a database, quarantining rejected rows in `unpublished`."""
        portal_ids = [PORTALS[name].page for name in portal_names]
        sources = list(product(portal_ids, operations or OPERATIONS.spellings))
        publish_with_quarantine(
            database, self.live().listings(), sources, self.path("unpublished")
        )

    def archive(self) -> None:
        """Archive the postings, price versions and history rows of all crawls, which a refresh does not retain.

        Each source's latest stored crawl is reprocessed, since it may have been stored before all its pages arrived.
        """
        all_portals = inputs.all_portals(self.spark, self.data_dir)
        pending_crawls = postings.get_pending_crawls(
            crawls.list_crawls(all_portals),
            StoredTable(self.spark, self.path("postings")),
        )
        distinct_postings = materialised(
            crawls.extract_distinct_postings(
                crawls.read_fetches(all_portals, pending_crawls)
            ),
            "postings",
        )
        postings.merge_price_versions(distinct_postings, self.path("price_versions"))
        postings.archive(distinct_postings, self.history().path)
        postings.store_postings(distinct_postings, self.path("postings"))

    def answer(self) -> None:
        """Reply to unprocessed updates in the `bot_messages` input."""
        self.desk().answer_all(self._input_path("bot_messages"))

    def publish_lookup_table(self) -> None:
        """Overwrite the lookup table of precomputed valuations."""
        estimates = valuation.build_lookup_table(
            valuation.price_cells(self.history().read())
        )
        StoredTable(self.spark, self.path("valuation_lookup")).replace(estimates)

    def train(self, name: str) -> str:
        """Train one of `MODELS` on the current tables, save it to a new directory and return the path."""
        model_dir = self.path(f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}")
        match name:
            case "sale-price":
                train_and_save(
                    sale_price.SalePriceModel,
                    sale_price.examples(self.history().read()),
                    model_dir,
                )
            case "covered-surface":
                examples = covered_surface.build_examples(self._input("raw_listings"))
                train_and_save(covered_surface.CoveredSurfaceModel, examples, model_dir)
            case "property-type":
                examples = property_type.examples(self._input("raw_listings"))
                train_and_save(property_type.PropertyTypeModel, examples, model_dir)
            case "segments":
                sale_listings = segments.aggregate_sale_listings(self.history().read())
                segments.SegmentModel.train(sale_listings).save(self.spark, model_dir)
            case "delisting":
                examples = delisting.examples(
                    StoredTable(self.spark, self.path("postings")).read()
                )
                train_and_save(delisting.DelistingModel, examples, model_dir)
            case _:
                raise ValueError(f"Unknown model {name!r}; choose from {MODELS}")
        return model_dir

    def stream(
        self,
        name: str,
        trigger_interval: str | None = None,
        files: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start one of `STREAMS`. Its streaming input tables must be directories that receive new files."""
        config = StreamRunConfig(self.path(f"checkpoints/{name}"), trigger_interval)
        output_path = self.path(name.replace("-", "_"))
        match name:
            case "files":
                file_stream = (
                    self._arriving("listing_files") if files is None else files
                )
                return history.start_file_ingest_stream(
                    file_stream, self.history().path, self.path("refused_files"), config
                )
            case "price-averages":
                return history.price_averages(
                    self._arriving("property_history"), output_path, config
                )
            case "answers":
                return chat.start_reply_stream(
                    self._arriving("bot_messages"), self.desk(), config
                )
            case "unique-updates":
                return chat.unique_updates(
                    self._arriving("bot_messages"), output_path, config
                )
            case "hourly-commands":
                return chat.hourly_commands(
                    self._arriving("bot_messages"), output_path, config
                )
            case "chat-sessions":
                return chat.chat_sessions(
                    self._arriving("bot_messages"), output_path, config
                )
            case "portal-refresh":
                page_portals = [
                    JsonPortal(self._arriving("json_pages")),
                    CardPortal(self._arriving("card_pages")),
                ]
                return portals.start_live_refresh_stream(
                    page_portals, self.live(), self.path("failed_fetches"), config
                )
            case "api-postings":
                api_portal = ApiPortal(
                    self._arriving("api_searches"), self._arriving("api_items")
                )
                return portals.api_postings(
                    api_portal, output_path, self.path("api_calls"), config
                )
            case "price-drops":
                portal = JsonPortal(self._arriving("json_pages"))
                return portals.price_drops(
                    portal, self.path("first_postings"), output_path, config
                )
        raise ValueError(f"Unknown stream {name!r}; choose from {STREAMS}")

    def _input(self, name: str) -> DataFrame:
        return inputs.read_table(self.spark, self.data_dir, name)

    def _input_path(self, name: str) -> str:
        return inputs.table_path(self.data_dir, name)

    def _has_input(self, name: str) -> bool:
        return storage.exists(self.spark, self._input_path(name))

    def _arriving(self, name: str) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._input_path(name), schemas.INPUT_TABLES[name]
        )
