"""Readers for input tables, always using their declared schemas."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from casaflow import schemas
from casaflow.portals import ApiPortal, CardPortal, JsonPortal, Portal
from casaflow.sources.stored import StoredTable

AnyPortal = TypeVar("AnyPortal", bound=Portal)


def read_path(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a `StoredTable` or plain Parquet files."""
    table = StoredTable(spark, path)
    if table.exists():
        return table.read().selectExpr(*schemas.parse_column_types(schema))
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of `schemas.INPUT_TABLES` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.INPUT_TABLES` from `data_dir`."""
    return read_path(spark, table_path(data_dir, name), schemas.INPUT_TABLES[name])


def read_portal(
    spark: SparkSession, data_dir: str, portal_cls: type[AnyPortal]
) -> AnyPortal:
    """Load a portal's saved fetches from `data_dir`."""
    return portal_cls(
        *(read_table(spark, data_dir, name) for name in portal_cls.input_tables)
    )


def all_portals(spark: SparkSession, data_dir: str) -> list[Portal]:
    """Load the saved fetches of all three portals from `data_dir`."""
    return [
        read_portal(spark, data_dir, portal_cls)
        for portal_cls in (JsonPortal, CardPortal, ApiPortal)
    ]
