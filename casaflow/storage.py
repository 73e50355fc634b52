"""Small-file I/O and directory listings on any Hadoop file system. Existing files are never overwritten."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every job."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten.

    If two writers race, one fails. This holds on local disks and on file systems with atomic renames.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    suffix = f".{uuid4().hex}.draft"
    if fs.getUri().getScheme() == "file":
        # Use a hard link because a local rename would overwrite an existing target.
        target = Path(fs.pathToFile(hadoop_path).getPath())
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target.with_name(target.name + suffix)
        temp_path.write_text(text, encoding="utf-8")
        try:
            target.hardlink_to(temp_path)
        finally:
            temp_path.unlink()
    else:
        write_bytes(spark, path + suffix, text.encode())
        if fs.exists(hadoop_path) or not fs.rename(
            hadoop_path.suffix(suffix), hadoop_path
        ):
            raise FileExistsError(path)
