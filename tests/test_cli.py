"""End-to-end tests of warehouse workflows through the CLI."""

from datetime import datetime
from pathlib import Path

import pytest

from casaflow.cli import main
from casaflow.plans.catalog import QUERIES
from casaflow.sources.stored import StoredTable
from casaflow.warehouse import MODELS
from tests import builders as make
from tests.support import collect_sorted_tuples, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a function that runs a CLI command on a small dataset and returns its stdout."""
    monkeypatch.setattr("casaflow.cli.build_session", lambda name: spark)
    data_dir = write_tables(
        tmp_path / "data",
        raw_listings=[make.make_raw_listing(), make.make_raw_listing(price=None)],
        file_manifest=[{"url": "https://files.example/2020.csv", "loaded": False}],
        json_pages=[
            make.make_result_page(
                1,
                make.make_json_html([make.make_json_ad("/casa", 300_000)]),
                operation="sale",
            )
        ],
        # The chat message is synthetic test data.
        bot_messages=[make.make_update(1, "/tasar ubicacion=Miraluz")],
        fx_quotes=[make.make_fx_quote(datetime(2023, 1, 1), 2)],
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "2020.csv").write_text(
        make.make_csv_file("", [make.make_raw_listing()])["csv_text"]
    )

    def run_command(*args: str) -> str:
        warehouse_args = (
            [] if args[0] == "query" else ["--warehouse", f"{tmp_path}/tables"]
        )
        main([*args, "--data", data_dir, *warehouse_args])
        return capsys.readouterr().out

    return run_command


def test_downstream_jobs_read_upstream_output(spark, tmp_path, run):
    def read_stored_table(name: str):
        return StoredTable(spark, f"{tmp_path}/tables/{name}").read()

    for _ in range(2):
        run(
            "ingest",
            "--csv-folder",
            f"{tmp_path}/csv",
            "--url-prefix",
            "https://files.example/",
        )
        run("archive")
        run("compact", "history")
    assert collect_sorted_tuples(read_stored_table("history"), "price") == [
        (100_000,),
        (300_000,),
    ]

    run("refresh", "--operation", "sale")
    run("repair-types")
    assert "https://portal-a.example/casa" in run(
        "search", "sale", "--property-type", "casa"
    )
    assert "600000" in run("estimate", "Miraluz", "--property-type", "casa")

    run("answer")
    assert "400,000 ARS (200,000 USD)" in read_stored_table("outbox").first().reply
    run("publish-lookup")
    assert collect_sorted_tuples(
        read_stored_table("valuation_lookup").filter("comparables = 2"),
        "estimated_value",
    ) == [(200_000,)]


def test_replies_and_crawl_plan_use_refreshed_tables(spark, tmp_path, run):
    run(
        "update-and-answer",
        "--csv-folder",
        f"{tmp_path}/csv",
        "--url-prefix",
        "https://files.example/",
    )
    run("refresh", "--portal", "card", "--broken-pages")
    run("plan-crawl")
    outbox, planned_requests = (
        StoredTable(spark, f"{tmp_path}/tables/{name}")
        for name in ("outbox", "planned_requests")
    )
    assert "200,000 ARS (100,000 USD)" in outbox.read().first().reply
    assert collect_sorted_tuples(planned_requests.read().groupBy("term").count()) == [
        (None, 4),
        ("Miraluz", 21),
    ]


def test_load_export_is_idempotent_per_export_number(spark, tmp_path, run):
    for export_number in ("1", "1", "2"):
        run("load-export", export_number)
    tables = {
        name: StoredTable(spark, f"{tmp_path}/tables/{name}").read()
        for name in ("history", "rejects")
    }
    assert {name: df.count() for name, df in tables.items()} == {
        "history": 2,
        "rejects": 2,
    }
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/tables/current_ads").read(), "price", "exported"
    ) == [(100_000, 4)]


def test_all_models_train_on_minimal_data(run):
    run("archive")
    for name in MODELS:
        assert list(Path(run("train", name).strip()).glob("*.json"))


def test_stream_ingests_csv_files_from_directory(spark, tmp_path, run):
    run("stream", "files", "--csv-folder", f"{tmp_path}/csv")
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/tables/history").read(), "source_url"
    ) == [("2020.csv",)]


def test_query_prints_results_or_writes_parquet(spark, tmp_path, run):
    assert "https://list.example/a.html" in run("query", "plan_json_pages")
    run("query", "plan_json_pages", "--output", f"{tmp_path}/plan")
    assert spark.read.parquet(f"{tmp_path}/plan").count() == 1


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
