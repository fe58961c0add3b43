"""Monthly demand forecast per item: an exponentially weighted level times a seasonal factor shared by all items.

Both are weighted sums, so the forecast needs only a few aggregations and never collects an item's history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    greatest,
    lit,
    months_between,
    pmod,
    posexplode,
    sqrt,
    when,
)

from ledgerloom.defaults import FORECAST_START
from ledgerloom.functions.dates import timestamp_literal, month_start
from ledgerloom.functions.numbers import TOTAL_TYPE, total
from ledgerloom.models.store import ModelStore
from ledgerloom.parameters import Moment
from ledgerloom.rules import sales_lines
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# Most items have intermittent demand, so weights decay slowly, with a half-life of about a year.
MONTHLY_DECAY = 0.95
# A single early order is weak evidence, so shorter histories are padded to this length with zero-demand months.
MIN_HISTORY_MONTHS = 12
# Seasonal factors are shrunk toward 1 by a prior equivalent to this many years with no seasonality.
SEASONAL_PRIOR_YEARS = 2


def monthly_demand(tables: ErpTables, start: Column) -> DataFrame:
    """Sum the ``quantity`` ordered per item and month. ``age`` is 0 for the ``start`` month, 1 for the month before."""
    age = months_between(start, month_start("order_date")).cast("int")
    return (
        sales_lines(tables)
        .filter(
            col("inv_mast_uid").isNotNull()
            & col("order_date").isNotNull()
            & (col("qty_ordered") > 0)
        )
        .groupBy("inv_mast_uid", age.alias("age"))
        .agg(F.sum("qty_ordered").alias("quantity"))
    )


def seasonal_factors(history: DataFrame) -> list[float]:
    """Return each month's demand relative to its year's mean, averaged over complete years and indexed by age mod 12.

    A year is complete if the history covers its first month. Months without sales count as 0, but the prior keeps
    their factors positive. Only one total per calendar month is collected to the driver.
    """
    totals_by_age = dict(
        history.groupBy("age").agg(F.sum("quantity").cast("double")).collect()
    )
    ratio_sums, num_years = [float(SEASONAL_PRIOR_YEARS)] * 12, SEASONAL_PRIOR_YEARS
    for oldest_age in range(12, max(totals_by_age, default=0) + 1, 12):
        year_demand = {
            age: totals_by_age[age]
            for age in range(oldest_age - 11, oldest_age + 1)
            if age in totals_by_age
        }
        for age, quantity in year_demand.items():
            ratio_sums[age % 12] += 12 * quantity / sum(year_demand.values())
        num_years += bool(year_demand)
    return [ratio_sum / num_years for ratio_sum in ratio_sums]


def item_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: Moment = FORECAST_START,
    months: int = 3,
    output: str | None = None
) -> DataFrame:
    """Forecast each item's ordered quantity for ``months`` months from ``start``, using only earlier orders."""
    first_month = month_start(timestamp_literal(start))
    age = col("age")
    demand = pin(monthly_demand(open_tables(spark, source), first_month))
    factors = seasonal_factors(demand.filter(age > 0))

    def get_seasonal_factor(month_age: Column) -> Column:
        return lit(factors)[pmod(month_age, lit(12))]

    weighted_demand = (
        F.pow(MONTHLY_DECAY, age - 1) * col("quantity") / get_seasonal_factor(age)
    )
    weight_sum = (
        1 - F.pow(MONTHLY_DECAY, greatest(F.max(age), lit(MIN_HISTORY_MONTHS)))
    ) / (1 - MONTHLY_DECAY)
    items = demand.groupBy("inv_mast_uid").agg(
        (F.sum(when(age > 0, weighted_demand)) / weight_sum).alias("level"),
        total("quantity", where=age == 1).alias("last_month"),
        array(
            *[
                total("quantity", where=age == -step).cast(TOTAL_TYPE)
                for step in range(months)
            ]
        ).alias("actuals"),
    )
    forecasts = pin(
        items.filter(col("level").isNotNull())
        .select("*", posexplode("actuals").alias("ahead", "actual"))
        .select(
            "inv_mast_uid",
            add_months(first_month, "ahead").alias("forecast_month"),
            "actual",
            F.round(col("level") * get_seasonal_factor(-col("ahead")), 4).alias(
                "forecast"
            ),
            "last_month",
        )
    )

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col).cast("double") - col("actual"), 2)))

    metrics = forecasts.agg(
        rmse("forecast").alias("root_mean_squared_error"),
        rmse("last_month").alias("baseline_root_mean_squared_error"),
    )
    ModelStore(spark, "demand-forecast", output).report(metrics.first().asDict())
    return forecasts.drop("last_month")
