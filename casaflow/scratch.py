"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from casaflow import storage
from casaflow.frames import estimate_size_bytes

# Spark's default auto-broadcast join threshold.
SMALL_BYTES = 10 * 1024 * 1024

_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions can fall back to a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="casaflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/casaflow/{label}-{uuid4().hex}"


def materialised(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so the result is broadcast exactly when it is small enough.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    materialised_df = spark.read.schema(df.schema).parquet(path)
    _materialised_paths[materialised_df] = path
    return materialised_df


def delete_materialised(df: DataFrame) -> None:
    """Delete a `materialised` result from this run that is no longer in use. Raise `KeyError` for other DataFrames."""
    fs, hadoop_path = storage.get_fs_and_path(
        df.sparkSession, _materialised_paths.pop(df)
    )
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step instead of waiting for driver garbage collection.

    Intended for a chain of `materialised` steps, where no step reuses an earlier step's shuffle output.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialise_for_size_stats(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame that is expected to be small, unless Spark already estimates it as small.

    Without size statistics, Spark shuffles the large side of a join before discovering it could broadcast this one.
    """
    return df if estimate_size_bytes(df) <= SMALL_BYTES else materialised(df, label)
