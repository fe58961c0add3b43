"""Pagination of an ordered table: fetch a single page, or assign page numbers to all rows in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.operators.key_ranges import KeyOrder, find_enclosing_range, sort_columns
from ledgerloom.operators.ordered import number_rows
from ledgerloom.parameters import parse_integer

PAYABLES_PAGE_SIZE = 500
LARGEST_PAYABLES_PAGE = 2000
ITEM_PAGE_SIZE = 100

# A top-k sends up to offset + size rows from every partition to one task, so deeper pages use a key range instead.
DEEPEST_TOP_K = 2 * LARGEST_PAYABLES_PAGE


@dataclass(frozen=True)
class Page:
    """A 1-based page number and a page size."""

    number: int
    size: int

    @classmethod
    def of_payables(cls, number: int | None = None, limit: int | None = None) -> Self:
        """Create a payables feed page. Missing and non-positive values use the defaults, and the size is capped."""
        return cls(
            _positive_or_default(number, 1),
            min(_positive_or_default(limit, PAYABLES_PAGE_SIZE), LARGEST_PAYABLES_PAGE),
        )

    @classmethod
    def of_items(cls, number: int | None = None, limit: int | None = None) -> Self:
        """Create an item master page. The size is not capped."""
        return cls(
            _positive_or_default(number, 1), _positive_or_default(limit, ITEM_PAGE_SIZE)
        )

    @property
    def offset(self) -> int:
        """The number of rows on earlier pages."""
        return (self.number - 1) * self.size


def _positive_or_default(value: int | None, default: int) -> int:
    number = default if value is None else parse_integer(value, "a page or limit")
    return number if number >= 1 else default


def page_count(row_count: Column, size: Column | int) -> Column:
    """Return the number of pages needed for ``row_count`` rows, which is also the page of the row at that position."""
    return call_function("div", row_count + size - 1, lit(size))


def pagination_columns(
    total: Column, number: Column | int, size: Column | int
) -> dict[str, Column]:
    """Build the ``total``, ``total_pages`` and ``last_page`` columns. For an empty result, page 1 is the last page."""
    total_pages = page_count(total, size)
    is_last_page = when(total == 0, lit(number == 1)).otherwise(total_pages <= number)
    return {"total": total, "total_pages": total_pages, "last_page": is_last_page}


def page_metadata_columns(df: DataFrame, page: Page) -> dict[str, Column]:
    """Build the pagination metadata columns to add to each row of one page of ``df``."""
    return pagination_columns(df.agg(count("*")).scalar(), page.number, page.size)


def page_summary(df: DataFrame, page: Page) -> DataFrame:
    """Return a single row with the page number, page size and pagination metadata for one page of ``df``."""
    count_df = df.agg(count("*").alias("total"))
    return count_df.select(
        lit(page.number).alias("page"), lit(page.size).alias("page_size"), "total"
    ).withColumns(pagination_columns(col("total"), page.number, page.size))


def take_page(df: DataFrame, order: KeyOrder, page: Page) -> DataFrame:
    """Return the rows of one page, each with its global ``position``. Only rows near the page are sorted."""
    end = page.offset + page.size
    if end > DEEPEST_TOP_K:
        key_range = find_enclosing_range(df, order, page.offset + 1, end)
        numbered_df = number_rows(
            df.filter(key_range.condition), sort_columns(order)
        ).rows
        position = col("position")
        return numbered_df.withColumn("position", position + key_range.skipped).filter(
            position.between(page.offset + 1, end)
        )
    # A top-k produces a single sorted partition, so the generated IDs are consecutive from 0.
    page_df = df.orderBy(*sort_columns(order)).offset(page.offset).limit(page.size)
    return page_df.withColumn(
        "position", monotonically_increasing_id() + page.offset + 1
    )


def assign_pages(
    df: DataFrame, order: Sequence[ColumnOrName], size: int, copies: bool = False
) -> DataFrame:
    """Add ``position``, ``page`` and the pagination metadata columns to every row."""
    numbered_df, total = number_rows(df, order, copies)
    return numbered_df.withColumn(
        "page", page_count(col("position"), size)
    ).withColumns(pagination_columns(lit(total).cast("bigint"), col("page"), size))
