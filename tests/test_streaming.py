"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from casaflow import schemas
from casaflow.streaming import chat
from casaflow.streaming.runtime import StreamRunConfig, read_parquet_stream
from casaflow.warehouse import Warehouse
from tests import builders as make
from tests.support import create_arrow_table, collect_sorted_tuples

STATIC_TABLES = ("live_listings", "property_history", "fx_quotes")

# Stream name -> (source tables, sink table, output columns, reference query for the expected result).
STREAM_CASES = {
    "files": (
        ["listing_files"],
        "history",
        ["source_url AS url", *schemas.HISTORY_COLUMNS],
        "stream_ingest_files",
    ),
    "price-averages": (
        ["property_history"],
        "price_averages",
        ["*"],
        "stream_price_averages",
    ),
    "answers": (["bot_messages"], "outbox", ["*"], "stream_bot_answers"),
    "unique-updates": (
        ["bot_messages"],
        "unique_updates",
        ["*"],
        "stream_unique_updates",
    ),
    "hourly-commands": (
        ["bot_messages"],
        "hourly_commands",
        ["*"],
        "stream_hourly_commands",
    ),
    "chat-sessions": (
        ["bot_messages"],
        "chat_sessions",
        ["* EXCEPT (ended_on)"],
        "stream_chat_sessions",
    ),
    "portal-refresh": (
        ["json_pages", "card_pages"],
        "live",
        schemas.LIVE_COLUMNS,
        "stream_portal_refresh",
    ),
    "api-postings": (
        ["api_searches", "api_items"],
        "api_postings",
        ["*"],
        "stream_api_postings",
    ),
    "price-drops": (
        ["json_pages"],
        "price_drops",
        ["* EXCEPT (page)"],
        "stream_price_drops",
    ),
}
FILE_SINKS = ("unique-updates",)


def write_micro_batch(
    source_dir: str, data_dir: Path, table_names: list[str], batch_index: int
) -> None:
    """Write a random half of each source table to its stream input directory as a single Parquet file."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = Random(1).sample(range(len(table)), len(table))
        (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_index::2]),
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )


def make_ads_page(fetch_id: int, week: int, price: int, listing_ids: range) -> dict:
    ads = [make.make_json_ad(f"/{listing_id}", price) for listing_id in listing_ids]
    return make.make_result_page(
        fetch_id, make.make_json_html(ads), crawl_date=make.date_for_week(week)
    )


_CRAWLED_PAGES = [
    make_ads_page(week, week, 1000 - 100 * week, range(50)) for week in range(3)
]
_CHAT_UPDATES = [
    make.make_update(day, "hola", chat=day % 3, minutes=1440 * day)
    for day in range(1, 30)
]


@pytest.mark.parametrize(
    ("name", "earlier", "late", "rows_written"),
    [
        ("portal-refresh", _CRAWLED_PAGES, make_ads_page(9, 2, 5, range(49, 51)), 1),
        ("price-drops", _CRAWLED_PAGES, make_ads_page(9, 3, 5, range(1)), 2),
        (
            "chat-sessions",
            _CHAT_UPDATES,
            make.make_update(99, "hola", chat=2, minutes=2 * 1440 + 30),
            1,
        ),
    ],
)
def test_single_row_micro_batch_writes_only_changed_rows(
    spark, tmp_path, name, earlier, late, rows_written
):
    warehouse = Warehouse(spark, str(tmp_path), f"{tmp_path}/warehouse")
    source_tables = STREAM_CASES[name][0]
    for table in source_tables:
        (tmp_path / f"{table}.parquet").mkdir()
    row_counts = []
    for batch_index, rows in enumerate((earlier, [late])):
        input_path = tmp_path / f"{source_tables[0]}.parquet" / f"{batch_index}.parquet"
        pq.write_table(
            create_arrow_table(schemas.INPUT_TABLES[source_tables[0]], rows), input_path
        )
        warehouse.stream(name).awaitTermination()
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(warehouse.root).rglob("part-*.parquet")
            )
        )
    assert row_counts[1] - row_counts[0] == rows_written


def test_dedup_state_expires_when_ttl_is_configured(spark, tmp_path):
    (tmp_path / "log").mkdir()
    for event_id, (minutes, update_id) in enumerate(
        [(0, 1), (30, 1), (600, 2), (610, 1)]
    ):
        row = make.make_update(event_id, "hola", minutes=minutes, update_id=update_id)
        pq.write_table(
            create_arrow_table(schemas.BOT_MESSAGES_SCHEMA, [row]),
            tmp_path / "log" / f"{event_id}.parquet",
        )
        updates_df = read_parquet_stream(
            spark, f"{tmp_path}/log", schemas.BOT_MESSAGES_SCHEMA
        )
        run_config = StreamRunConfig(
            f"{tmp_path}/checkpoint", settings={"spark.sql.shuffle.partitions": "1"}
        )
        chat.unique_updates(
            updates_df, f"{tmp_path}/unique", run_config, forget_after="1 hour"
        ).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/unique"), "update_id"
    ) == [(1,), (1,), (2,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
