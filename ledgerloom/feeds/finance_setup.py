"""Exchange rates and fiscal periods."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from ledgerloom.functions.codes import currency_code
from ledgerloom.operators.ordered import number_rows
from ledgerloom.parameters import parse_integer
from ledgerloom.sinks.documents import publish_documents
from ledgerloom.sources.schemas import SETUP_COLUMNS
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# Downstream consumers of the rates support only CAD, USD and EUR.
RATE_CURRENCY_IDS = (1, 3, 4)
RATE_TYPE = "decimal(10,4)"


def exchange_rates(tables: ErpTables) -> DataFrame:
    """Return the current rates and their reciprocals to four decimal places. Reciprocals use the unrounded rate."""
    return tables.setup("exchange_rate").select(
        currency_code("from_currency_id", RATE_CURRENCY_IDS).alias("from_currency"),
        currency_code("to_currency_id", RATE_CURRENCY_IDS).alias("to_currency"),
        col("exchange_rate").try_cast(RATE_TYPE).alias("exchange_rate"),
        try_divide(lit(1), "exchange_rate")
        .try_cast(RATE_TYPE)
        .alias("reverse_exchange_rate"),
        "exchange_date",
    )


def fiscal_periods(tables: ErpTables, year: int | str | None = None) -> DataFrame:
    """Return all companies' periods for a fiscal year (default: the current year), numbered sequentially."""
    year = datetime.now(UTC).year if year is None else parse_integer(year, "year")
    periods = tables.setup("period").filter(col("year_for_period") == year)
    return number_rows(periods, ["company_no", "period", "setup_uid"]).rows.select(
        "position", *SETUP_COLUMNS["period"]
    )


def exchange_rate_feed(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish the current exchange rates."""
    rates = exchange_rates(open_tables(spark, source))
    publish_documents(rates, "exchange_rates", output)
    return rates


def fiscal_period_feed(
    spark: SparkSession,
    source: Source,
    *,
    year: int | str | None = None,
    output: str | None = None
) -> DataFrame:
    """Publish the fiscal periods for a year (default: the current year)."""
    periods = fiscal_periods(open_tables(spark, source), year)
    publish_documents(periods, "fiscal_periods", output)
    return periods
