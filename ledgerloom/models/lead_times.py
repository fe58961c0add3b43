"""Predict purchase order lead time: the number of days until the first delivery."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expm1, greatest, lit, log1p, median

from ledgerloom.defaults import SCORING_START
from ledgerloom.functions.dates import days_between, timestamp_literal
from ledgerloom.models.store import ModelStore
from ledgerloom.models.vendor_history import VendorModel, one_hot_currencies
from ledgerloom.parameters import Moment
from ledgerloom.rules import ORDER_KEY, with_lead_time
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import Source, open_tables

# Smoothing strength: a vendor's own lead times get 50% weight at this many orders.
SMOOTHING_ORDERS = 1


def _log_days(days_col: str) -> Column:
    """Log-transform long-tailed lead times. A mean in log space approximates the median, which minimizes MAE."""
    return log1p(greatest(days_col, lit(0)))


def _build_features(orders: Column, summed_log_days: Column) -> dict[str, Column]:
    smoothed_count = orders + SMOOTHING_ORDERS
    prior_weight = SMOOTHING_ORDERS / smoothed_count
    order_features = {
        "log_promised_days": _log_days("promised_days"),
        "without_due_date": F.col("promised_days").isNull(),
        **one_hot_currencies(),
    }
    # Interaction terms give the promised date and currency more influence for vendors with little history.
    interactions = {
        f"unfamiliar_{name}": prior_weight * col.cast("double")
        for name, col in order_features.items()
    }
    return {
        "vendor_log_days": summed_log_days / smoothed_count,
        "unfamiliar": prior_weight,
        **order_features,
        **interactions,
    }


LEAD_TIME_MODEL = VendorModel(
    _build_features, lambda: LinearRegression(solver="normal", regParam=1e-4)
)


def delivery_lead_time_model(
    spark: SparkSession,
    source: Source,
    *,
    scoring_start: Moment = SCORING_START,
    output: str | None = None,
) -> DataFrame:
    """Train on orders delivered before ``scoring_start`` and predict lead times for those placed from then on."""
    cutoff = timestamp_literal(scoring_start)
    store = ModelStore(spark, "lead-time-model", output)
    tables = open_tables(spark, source)
    orders = pin(
        with_lead_time(tables["po_hdr"], tables).select(
            *ORDER_KEY,
            "vendor_id",
            "currency_id",
            "order_date",
            "delivery",
            days_between("order_date", "date_due").alias("promised_days"),
            F.col("lead_days").alias("actual_days"),
        )
    )
    training = orders.filter(
        (F.col("order_date") < cutoff) & (F.col("delivery") < cutoff)
    )
    holdout = orders.filter(F.col("order_date") >= cutoff)
    if LEAD_TIME_MODEL.train(
        training.withColumn("label", _log_days("actual_days")), store
    ):
        scored = LEAD_TIME_MODEL.score(holdout, store)
    else:
        scored = holdout.withColumn("weighted_sum", _log_days("promised_days"))
    predicted_days = greatest(expm1("weighted_sum"), lit(0.0))
    predictions = pin(
        scored.select(
            *ORDER_KEY,
            "actual_days",
            F.round(predicted_days, 2).alias("predicted_days"),
        )
    )

    training_median = training.agg(median("actual_days")).scalar()
    metrics = predictions.agg(
        avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(F.col("actual_days") - training_median)).alias(
            "baseline_mean_absolute_error"
        ),
    )
    store.report(metrics.first().asDict())
    return predictions
