"""Column extraction from HTML pages."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from casaflow.functions.sql import literal
from casaflow.html_tree import RAW_TEXT_TAGS, Page
from casaflow.shipping import ship_package

# Each worker holds a full batch of pages in memory, and retains the previous batch while the next one arrives.
BATCH_BYTES = 4 * 1024 * 1024
# As Python objects, parsed results take several times the page size, so convert them to Arrow after this many pages.
PAGES_PER_BATCH = 16

# Character classes use greedy quantifiers inside a possessive group. This prevents backtracking just as possessive
# quantifiers would, and Java matches it several times faster.
_QUOTED = r""""[^"]*"|'[^']*'"""
_NAME_END = r"(?=[\s/>])"
_TAG_REST = rf"(?:[^>=]+|=\s*(?:{_QUOTED})?)*+>"
_ATTRIBUTE = rf"\s*[^\s>=]+(?:\s*=\s*(?:{_QUOTED}|[^\s>]*))?"
_COMMENT = r"!--(?:[^-]+|-(?!->))*+"


def _raw_text_pattern(name_group: int) -> str:
    return rf"(?:[^<]+|<(?!/(?i:\{name_group}){_NAME_END}))*+"


def extract_script_text(html: str, element_id: str) -> str:
    """Build SQL for the raw text of the first element with this id, or null. Preceding tags are scanned once."""
    escaped_id = re.escape(element_id)
    id_attribute = (
        rf"""\s*(?i:id)\s*=\s*(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    )
    has_id = f"(?=(?:(?!{id_attribute}){_ATTRIBUTE})*+{id_attribute})"
    tag_name = r"[a-zA-Z][^\s/>]*+"
    raw_element = (
        f"((?i:{'|'.join(RAW_TEXT_TAGS)})){_NAME_END}{_TAG_REST}{_raw_text_pattern(1)}"
    )
    skip_pattern = f"[^<]+|<(?!{tag_name}{has_id})(?:{_COMMENT}|{raw_element}|{tag_name}{_TAG_REST}|(?![a-zA-Z]))"
    pattern = rf"\A(?:{skip_pattern})*+<({tag_name}){has_id}{_TAG_REST}({_raw_text_pattern(2)})"
    return f"get(regexp_extract_all({html}, {literal(pattern)}, 3), 0)"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if not 0 < spark._jconf.arrowMaxBytesPerBatch() <= BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_parsed_html(
    df: DataFrame,
    output_col: str,
    html_col: str,
    extract: Callable[[Page], object],
    return_type: pa.DataType,
) -> DataFrame:
    """Add `output_col` by parsing the page in `html_col` and applying `extract`. Null input yields null.

    As a side effect, this caps Arrow batches at `BATCH_BYTES` for the session, however it was created, unless its
    limit is already lower. Larger pages are not split. Spark uses the limit in effect at execution time, so batches
    of any size are parsed a few pages at a time.
    """

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract(Page(page.as_py())) if page.is_valid else None for page in pages],
            return_type,
        )

    def parse_batch(pages: pa.Array) -> pa.Array:
        offsets = range(0, max(len(pages), 1), PAGES_PER_BATCH)
        return pa.concat_arrays(
            [parse_pages(pages.slice(offset, PAGES_PER_BATCH)) for offset in offsets]
        )

    ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        output_col, arrow_udf(parse_batch, from_arrow_type(return_type))(html_col)
    )
