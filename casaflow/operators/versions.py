"""Deduplicate overlapping exports to the latest version of each listing."""

from pyspark.sql import DataFrame

from casaflow.frames import first_per_key, with_columns
from casaflow.functions.numbers import parse_iso_date
from casaflow.schemas import RAW_COLUMNS

# Date descending, then price and currency ascending, with nulls last. The row hash breaks the
# remaining ties deterministically, regardless of input order.
_LATEST_FIRST_ORDER = (
    "created_on IS NULL",
    "-unix_date(created_on)",
    "price IS NULL",
    "price",
    "currency IS NULL",
    "currency",
    f"xxhash64({', '.join(RAW_COLUMNS)})",
)


def to_versions(listings: DataFrame) -> DataFrame:
    """Convert raw listings to versions with an export count of 1, parsing dates and replacing NaN prices with null."""
    date_expr = parse_iso_date("created_on")
    return with_columns(
        listings,
        created_on=date_expr,
        price="nanvl(price, NULL)",
        first_created_on=date_expr,
        exported="1L",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each listing. The result can be merged incrementally with further versions."""
    return first_per_key(
        versions,
        ["listing_id"],
        _LATEST_FIRST_ORDER,
        first_created_on="min(first_created_on)",
        exported="sum(exported)",
    )
