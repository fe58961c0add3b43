"""Predict the probability that a voucher will be disputed, using only features available at entry time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, exp, lit, log1p

from ledgerloom.defaults import SCORING_START
from ledgerloom.functions.codes import is_set
from ledgerloom.functions.dates import days_between, timestamp_literal
from ledgerloom.models.store import ModelStore
from ledgerloom.models.vendor_history import VendorModel, one_hot_currencies
from ledgerloom.parameters import Moment
from ledgerloom.rules import RECEIPT_LINE_KEY
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import ErpTables, SchemaError, Source, open_tables

# Smoothing strength: a vendor's own dispute rate gets 50% weight at this many vouchers.
SMOOTHING_VOUCHERS = 15
LATE_ENTRY_DAYS = 30


def build_labeled_vouchers(tables: ErpTables) -> DataFrame:
    """Return each voucher's ``label`` and model inputs. To avoid leakage, no input changes after entry."""
    if tables.has_separate_billing():
        raise SchemaError(
            "The dispute model needs voucher lines that name the receipt line they bill"
        )
    receipts = tables["receipt_line"].select(
        *RECEIPT_LINE_KEY, "qty_received", "unit_cost"
    )
    billing_flags = (
        tables["apinv_line"]
        .join(receipts, RECEIPT_LINE_KEY)
        .groupBy("voucher_no")
        .agg(
            bool_or(col("quantity_invoiced") > col("qty_received")).alias(
                "over_billed"
            ),
            bool_or(col("unit_price") > col("unit_cost")).alias("over_priced"),
        )
    )
    return (
        tables["apinv_hdr"]
        .join(billing_flags, "voucher_no", "left")
        .select(
            "voucher_no",
            "vendor_id",
            "currency_id",
            "date_created",
            "over_billed",
            "over_priced",
            coalesce("home_currency_amt", "invoice_amount").alias("amount"),
            col("po_no").isNull().alias("without_order"),
            col("voucher_ref_inv_no").isNotNull().alias("is_correction"),
            days_between("invoice_date", "date_created").alias("entry_days"),
            is_set("disputed_flag").cast("double").alias("label"),
        )
    )


def _build_features(vouchers: Column, disputes: Column) -> dict[str, Column]:
    smoothed_count = vouchers + SMOOTHING_VOUCHERS
    return {
        "vendor_dispute_rate": disputes / smoothed_count,
        "vendor_familiarity": vouchers / smoothed_count,
        "log_amount": log1p(F.abs("amount")),
        "is_credit": col("amount") < 0,
        "without_amount": col("amount").isNull(),
        "entered_late": col("entry_days") > LATE_ENTRY_DAYS,
        **{
            name: col(name)
            for name in ("over_billed", "over_priced", "without_order", "is_correction")
        },
        **one_hot_currencies(),
    }


DISPUTE_MODEL = VendorModel(
    _build_features, lambda: LogisticRegression(regParam=1e-3, tol=1e-4)
)


def voucher_dispute_model(
    spark: SparkSession,
    source: Source,
    *,
    scoring_start: Moment = SCORING_START,
    output: str | None = None
) -> DataFrame:
    """Train on vouchers entered before ``scoring_start`` and score the dispute risk of those entered from then on."""
    cutoff = timestamp_literal(scoring_start)
    store = ModelStore(spark, "dispute-model", output)
    labeled_vouchers = pin(build_labeled_vouchers(open_tables(spark, source)))
    holdout = labeled_vouchers.filter(col("date_created") >= cutoff)
    disputed = (col("label") == 1).alias("disputed")
    if not DISPUTE_MODEL.train(
        labeled_vouchers.filter(col("date_created") < cutoff), store
    ):
        return holdout.select("voucher_no", disputed, lit(0.5).alias("score"))
    score = 1 / (1 + exp(-col("weighted_sum")))
    scored = pin(
        DISPUTE_MODEL.score(holdout, store).select(
            "voucher_no", "label", score.alias("score")
        )
    )
    store.report(
        {
            "area_under_roc": BinaryClassificationEvaluator(
                rawPredictionCol="score"
            ).evaluate(scored)
        }
    )
    return scored.select("voucher_no", disputed, "score")
