"""Corpus table schemas, document normalization, and size-bounded Arrow batching for Python workers."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import aggregate, repartition_small_input
from casaflow.shipping import ship_package

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MEGABYTE = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `TABLE_SCHEMAS` from a data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def split_words(text_expr: str) -> str:
    """Return a SQL expression that splits text into words on ASCII whitespace.

    Splitting on a single character is several times faster than matching `WORD_PATTERN`.
    """
    for whitespace in "\t\n\v\f\r":
        text_expr = f"replace({text_expr}, char({ord(whitespace)}), ' ')"
    return f"array_remove(split({text_expr}, ' '), '')"


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns, for operators that use it as a key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    The duplicate check scans only the id column.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if aggregate(docs, ["doc_id"], n_rows="count(*)").filter("n_rows > 1").isEmpty():
        return docs
    struct_df = docs.selectExpr("struct(*) AS document")
    sort_key = "struct(document.text, to_json(document))"
    return aggregate(
        struct_df, ["document.doc_id"], chosen=f"max_by(document, {sort_key})"
    ).select("chosen.*")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `max_bytes` of `column`, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to each Arrow batch produced by `slice_batches`. The first column of `df` must be an id."""
    ship_package(df.sparkSession)
    df = repartition_small_input(df, df.columns[0])
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, column, max_bytes)), schema
    )
