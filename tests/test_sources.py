"""Tests for stored tables, the scratch directory, CSV directories and database settings."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from casaflow import schemas, scratch, storage
from casaflow.sources import stored
from casaflow.sources.stored import BatchMarker, StoredTable
from tests import builders as make
from tests.support import create_dataframe, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def create_key_value_df(spark, *rows):
    return create_dataframe(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    )


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.replace(
        create_key_value_df(spark, ("a", 1), ("b/c=%", 2), ("", 3), ("007", 4))
    )
    table.replace_partitions(
        create_key_value_df(spark, ("a", 5)), partitions=[("b/c=%",)]
    )
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        ("", 3),
        ("007", 4),
        ("a", 5),
    ]

    table.replace(create_key_value_df(spark))
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 4, 1, 4).selectExpr(
                "'b' AS key", "int(6 div (3 - id)) AS value"
            )
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_upsert_and_compaction_preserve_reader_snapshots(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(create_key_value_df(spark, ("a", 1), ("b", 2)))
    snapshot_df = table.read()
    table.upsert(create_key_value_df(spark, ("b", 3), ("c", 4)), ["key"])
    table.compact()
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2)]
    assert len(table.superseded_folders()) == 2


def test_append_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch in (
        BatchMarker("one", 0),
        BatchMarker("one", 0),
        BatchMarker("two", 0),
        BatchMarker("one", 1),
        BatchMarker("one", 0),
    ):
        table.append(create_key_value_df(spark, tuple(batch)), batch)
    assert collect_sorted_tuples(table.read()) == [("one", 0), ("one", 1), ("two", 0)]


def test_appends_are_compacted_and_latest_version_lookup_needs_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_WRITES", 3)
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    for batch_id in range(10):
        table.append(
            create_key_value_df(spark, ("a", batch_id)), BatchMarker("stream", batch_id)
        )
    table.append(create_key_value_df(spark, ("a", 9)), BatchMarker("stream", 9))
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    result_df = StoredTable(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(result_df) == [
        ("a", batch_id) for batch_id in range(10)
    ]
    assert len(result_df.inputFiles()) == 2 and len(exists_calls) <= 8


def test_revise_rewrites_only_directories_with_stale_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.append(create_key_value_df(spark, ("a/", 1), ("a/", 2), ("b", 3)))
    table.append(create_key_value_df(spark, ("a/", 4)))
    unaffected_rows = collect_sorted_tuples(
        table.read_with_origins().filter("value > 2")
    )
    table.revise(
        table.read_with_origins().filter("value = 1"),
        ["value"],
        create_key_value_df(spark, ("b", 0)),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a/", 2),
        ("a/", 4),
        ("b", 0),
        ("b", 3),
    ]
    assert (
        collect_sorted_tuples(table.read_with_origins().filter("value > 2"))
        == unaffected_rows
    )


def test_adopted_external_files_are_read_but_never_modified(spark, tmp_path):
    create_key_value_df(spark, ("a", 1)).write.parquet(f"{tmp_path}/plain")
    table = StoredTable(spark, f"{tmp_path}/table")
    table.adopt(f"{tmp_path}/plain", KEY_VALUE_SCHEMA)
    table.append(create_key_value_df(spark, ("b", 2)).selectExpr("*", "true AS extra"))
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", 2, True)]
    table.replace(create_key_value_df(spark, ("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("c", 3)]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/plain")) == [("a", 1)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.create_text(spark, f"{tmp_path}/note", "ñ")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, f"{tmp_path}/note", "other")
    assert storage.read_text(spark, f"{tmp_path}/note") == "ñ"


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(storage.create_text, spark, f"{tmp_path}/note", str(writer_id))
            for writer_id in range(8)
        ]
    successful_writers = [
        str(writer_id)
        for writer_id, future in enumerate(futures)
        if future.exception() is None
    ]
    assert successful_writers == [storage.read_text(spark, f"{tmp_path}/note")]


def test_only_tables_materialised_by_current_run_can_be_deleted(spark):
    materialised_df = scratch.materialised(
        create_key_value_df(spark, ("a", 1)), "pairs"
    )
    file_path = materialised_df.inputFiles()[0]
    with pytest.raises(KeyError):
        scratch.delete_materialised(spark.read.parquet(file_path))
    assert storage.exists(spark, file_path)
    scratch.delete_materialised(materialised_df)
    assert not storage.exists(spark, file_path)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "edges").startswith(
        "hdfs:///shared/casaflow/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def export_folder(tmp_path) -> tuple[Path, list[dict]]:
    listings = [
        make.make_raw_listing(listing_id=listing_id, title='el "Faro", 2')
        for listing_id in range(300)
    ]
    files = [
        make.make_csv_file("x/big.csv", listings),
        make.make_csv_file(
            "x/año 1/a+b%.csv",
            [make.make_raw_listing(description="1\n2")] + listings[:2],
            schemas.RAW_COLUMNS[::-1],
        ),
        make.make_csv_file("x/windows.csv", listings[:1], line_end="\r\n"),
        make.make_csv_file("x/narrow.csv", listings[:1], ["price"]),
        {
            "url": "x/twice.csv",
            "csv_text": make.make_csv_file(
                "", [make.make_raw_listing(title=" #\x1f\\ ")]
            )["csv_text"]
            * 2,
        },
    ]
    for file in files:
        (tmp_path / file["url"]).parent.mkdir(exist_ok=True)
        (tmp_path / file["url"]).write_bytes(file["csv_text"].encode())
    return tmp_path / "x", files
