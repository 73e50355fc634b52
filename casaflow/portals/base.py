"""Base classes for portal parsers.

A portal parses each saved page or response into one *fetch* row with `FETCH_COLUMNS`. Postings stay nested in an
array on that row, so the whole fetch can be validated without a shuffle. `reason` is null for a valid fetch, and
`raw_text` is retained only for failed ones. `casaflow.operators.crawls` consumes these rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import ClassVar, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.frames import (
    with_columns_no_pushdown,
    first_per_key,
    repartition_small_input,
)
from casaflow.functions.markup import with_parsed_html
from casaflow.functions.numbers import digits_to_int
from casaflow.functions.sql import case_when, literal, named_struct
from casaflow.html_tree import Page
from casaflow.schemas import CRAWL_KEYS, POSTING_COLUMNS

FETCH_COLUMNS = (
    "source_table",
    *CRAWL_KEYS,
    "fetch_id",
    "reason",
    "raw_text",
    "postings",
)
RESULT_LIST_KEYS = ("crawl_date", "operation", "base_url")

_PAGES_PER_CHUNK = 10_000


class Crawl(NamedTuple):
    """Identifies a crawl of one source (portal and operation) on one date."""

    page: int
    operation: str
    crawl_date: date

    @classmethod
    def from_partition(cls, values: Sequence[str]) -> Self:
        """Build a crawl from the string partition values of a table partitioned by `schemas.CRAWL_KEYS`."""
        page, operation, crawl_date = values
        return cls(int(page), operation, date.fromisoformat(crawl_date))

    @property
    def source(self) -> tuple[int, str]:
        return self.page, self.operation

    @property
    def condition(self) -> str:
        """SQL predicate that selects this crawl's rows within its portal."""
        return f"operation = {literal(self.operation)} AND crawl_date = {literal(self.crawl_date)}"


class Portal(ABC):
    """Base class for parsing a portal's saved fetches."""

    page: ClassVar[int]
    # The portal's input tables; the last one contains the postings.
    input_tables: ClassVar[Sequence[str]]
    feature_codes: ClassVar[Mapping[str, str]]

    @abstractmethod
    def crawls(self) -> DataFrame:
        """Return the distinct crawls, including those whose fetches all failed, without reading page content."""

    @abstractmethod
    def only(self, crawls: Sequence[Crawl]) -> Self:
        """Return a copy filtered to the given crawls before parsing. Crawls of other portals are ignored."""

    @abstractmethod
    def fetches(self) -> DataFrame:
        """Return one row per saved fetch, with at least `FETCH_COLUMNS`."""

    def _judge(self, raw_df: DataFrame, drafts_expr: str) -> DataFrame:
        """Validate rows with `raw_text` and convert them to fetch rows.

        `drafts_expr` yields the row's array of unvalidated postings, or null if the text can't be parsed. Each has
        `pos`, `item_id`, `is_complete`, a `features` array of `code` and `value`, and the posting columns not
        covered by `feature_codes`. A null posting column or feature indicates a missing value or an overflow.
        """
        direct_columns = [
            column for column in POSTING_COLUMNS if column not in self.feature_codes
        ]
        column_exprs = {column: f"draft.{column}" for column in direct_columns} | {
            column: f"coalesce(try_element_at(filter(draft.features, f -> f.code = {literal(code)}), -1).value, 0)"
            for column, code in self.feature_codes.items()
        }
        validity_checks = [
            "draft.is_complete",
            *(f"draft.{column} IS NOT NULL" for column in direct_columns),
            "forall(draft.features, f -> f.code IS NOT NULL AND f.value IS NOT NULL)",
        ]
        posting = named_struct(
            pos="draft.pos",
            item_id="draft.item_id",
            **{column: column_exprs[column] for column in POSTING_COLUMNS},
            feature_codes="draft.features.code",
            is_sound=f"({' AND '.join(validity_checks)}) IS TRUE",
        )
        reason = case_when(
            {
                "no_body": "raw_text IS NULL",
                "unreadable": "postings IS NULL",
                "bad_posting": "array_contains(postings.is_sound, false)",
            }
        )
        return with_columns_no_pushdown(
            raw_df, postings=f"transform({drafts_expr}, draft -> {posting})"
        ).selectExpr(
            "* EXCEPT (raw_text)",
            f"{literal(self.input_tables[-1])} AS source_table",
            f"{self.page} AS page",
            f"{reason} AS reason",
            f"if({reason} IS NULL, NULL, raw_text) AS raw_text",
        )


@dataclass(frozen=True)
class PagePortal(Portal):
    """Base class for portals that serve ads in paginated results."""

    pages: DataFrame

    page_url_suffix: ClassVar[str] = ""

    @staticmethod
    @abstractmethod
    def _announcement(page: Page) -> str | None:
        """Extract the text containing the result count or page count, if present."""

    @abstractmethod
    def _last_page(self, count_expr: str) -> str:
        """Return an expression for the last page number from the extracted count; null or 0 if it is invalid."""

    def crawls(self) -> DataFrame:
        return self.pages.selectExpr(
            f"{self.page} AS page", "operation", "crawl_date"
        ).distinct()

    def only(self, crawls: Sequence[Crawl]) -> Self:
        predicate = " OR ".join(
            crawl.condition for crawl in crawls if crawl.page == self.page
        )
        return replace(self, pages=self.pages.filter(predicate or "false"))

    def planned_pages(self) -> DataFrame:
        """Build the crawl frontier: all pages of each result list, based on its earliest usable first page."""
        first_pages_df = repartition_small_input(
            self.pages.filter("page_no = 1"), "fetch_id"
        )
        parsed_df = with_parsed_html(
            first_pages_df, "text", "html", self._announcement, pa.string()
        )
        pagination_df = with_columns_no_pushdown(
            parsed_df, text="text", last_page=self._last_page(digits_to_int("text"))
        )
        page_counts_df = pagination_df.filter("text IS NOT NULL").select(
            *RESULT_LIST_KEYS, "fetch_id", "last_page"
        )
        result_lists_df = first_per_key(
            page_counts_df, RESULT_LIST_KEYS, ["fetch_id"]
        ).filter("last_page >= 1")
        # A result list may report millions of pages, so generate page numbers in chunks across many tasks.
        chunks_df = result_lists_df.selectExpr(
            "*", f"explode(sequence(1, last_page, {_PAGES_PER_CHUNK})) AS first_page"
        )
        page_no_expr = f"explode(sequence(first_page, least(first_page + {_PAGES_PER_CHUNK - 1}, last_page))) AS page_no"
        url = f"concat(base_url, if(page_no = 1, '', concat('-pagina-', page_no)), {literal(self.page_url_suffix)})"
        return (
            chunks_df.repartition(
                chunks_df.sparkSession.sparkContext.defaultParallelism,
                *RESULT_LIST_KEYS,
                "first_page",
            )
            .selectExpr(*RESULT_LIST_KEYS, page_no_expr)
            .selectExpr("*", f"{url} AS page_url")
        )

    def _texts(self) -> DataFrame:
        return repartition_small_input(self.pages, "fetch_id").withColumnRenamed(
            "html", "raw_text"
        )
