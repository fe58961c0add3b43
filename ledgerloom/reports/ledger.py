"""Post vouchers and their payments to a double-entry journal and compute its trial balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, transform

from ledgerloom.functions.columns import ColumnOrName, null_to_empty_array, record
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import cast_to_total_type, or_zero, total
from ledgerloom.functions.text import trim_to_null
from ledgerloom.operators.joins import union_all
from ledgerloom.operators.skew import salted_join
from ledgerloom.rules import effective_payments, settled_amount, unreversed_vouchers
from ledgerloom.runtime import pin, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sources.tables import ErpTables, Source, open_tables

FREIGHT_ACCOUNT = "FREIGHT"
DISCOUNT_ACCOUNT = "DISCOUNT"
# Receives postings with no account number and any difference between an invoice's total and its details.
SUSPENSE_ACCOUNT = "SUSPENSE"

# Amounts are never converted between currencies, so each company has one book per currency.
BOOK_KEY = ["company_no", "currency_id"]

_VOUCHER_KEY = ["voucher_no", *BOOK_KEY]
_POSTED_AMOUNT_TYPE = "decimal(27,4)"


class UnbalancedJournal(RuntimeError):
    """Raised when debits and credits do not balance. The journal is not published."""


def _build_posting(origin: str, account: ColumnOrName, amount: ColumnOrName) -> Column:
    return record(
        origin=lit(origin),
        account=coalesce(trim_to_null(account), lit(SUSPENSE_ACCOUNT)),
        amount=or_zero(amount).cast(_POSTED_AMOUNT_TYPE),
    )


def _explode_postings(df: DataFrame, date_col: str, postings: Column) -> DataFrame:
    exploded_df = df.select(
        *_VOUCHER_KEY,
        col(date_col).cast("date").alias("posting_date"),
        inline(postings),
    )
    return exploded_df.filter(col("amount") != 0)


def _invoice_postings(tables: ErpTables, vouchers: DataFrame) -> DataFrame:
    header_postings = array(
        _build_posting("invoice", "ap_account_no", -col("invoice_amount")),
        _build_posting("freight", lit(FREIGHT_ACCOUNT), "freight_amount"),
    )
    charge_postings = transform(
        null_to_empty_array("charges"),
        lambda charge: _build_posting(
            "charge", charge["purchase_acct_no"], charge["purchase_amt"]
        ),
    )
    lines = tables["apinv_line"].select(
        "voucher_no", "item_id", "purchase_account", "purchase_amount"
    )
    lines = salted_join(
        lines,
        vouchers.select(*_VOUCHER_KEY, "invoice_date"),
        ["voucher_no"],
        lines.columns,
    )
    tax_accounts = tables.setup("vat_code").join(
        tables.setup("account"), "chart_of_accts_uid"
    )
    tax_accounts = tax_accounts.groupBy("vat_code_uid").agg(
        F.min("account_no").alias("account_no")
    )
    taxes = vouchers.select(*_VOUCHER_KEY, "invoice_date", inline("vat")).join(
        tax_accounts, "vat_code_uid", "left"
    )
    postings_df = pin(
        union_all(
            _explode_postings(df, "invoice_date", postings)
            for df, postings in [
                (vouchers, concat(header_postings, charge_postings)),
                (
                    lines,
                    array(
                        _build_posting("line", "purchase_account", "purchase_amount")
                    ),
                ),
                (taxes, array(_build_posting("tax", "account_no", "tax_amt"))),
            ]
        )
    )
    residuals = postings_df.groupBy(*_VOUCHER_KEY, "posting_date").agg(
        (-F.sum("amount")).alias("rest")
    )
    balancing_posting = _build_posting("difference", lit(SUSPENSE_ACCOUNT), "rest")
    return postings_df.union(
        _explode_postings(residuals, "posting_date", array(balancing_posting))
    )


def _payment_postings(tables: ErpTables, vouchers: DataFrame) -> DataFrame:
    payments = effective_payments(tables).select(
        "voucher_no", "check_no", "check_date", "amount_paid", "terms_amount_taken"
    )
    accounts = vouchers.select(*_VOUCHER_KEY, "ap_account_no", "cash_account_no")
    postings = array(
        _build_posting("payment", "cash_account_no", -col("amount_paid")),
        _build_posting("discount", lit(DISCOUNT_ACCOUNT), -col("terms_amount_taken")),
        _build_posting("settlement", "ap_account_no", settled_amount()),
    )
    return _explode_postings(
        salted_join(payments, accounts, ["voucher_no"], payments.columns),
        "check_date",
        postings,
    )


def build_payables_journal(tables: ErpTables) -> DataFrame:
    """Build the journal postings for all unreversed vouchers that have an invoice date.

    Debits are positive, credits are negative, and zero amounts are dropped. On its invoice date, a voucher credits its
    payables account and debits its line, charge, tax and freight accounts. On its check date, a payment debits
    payables and credits cash and the discount taken. Account numbers are trimmed but not validated against the chart
    of accounts.
    """
    vouchers = unreversed_vouchers(tables["apinv_hdr"]).filter(
        col("invoice_date").isNotNull()
    )
    return _invoice_postings(tables, vouchers).union(
        _payment_postings(tables, vouchers)
    )


def require_balanced(journal: DataFrame) -> None:
    """Raise ``UnbalancedJournal`` unless the postings sum to zero for every voucher and for every book and month."""
    monthly_df = journal.withColumn("posting_month", month_start("posting_date"))
    month_key = [*BOOK_KEY, "posting_month"]
    grouped = monthly_df.groupingSets(
        [["voucher_no"], month_key], "voucher_no", *month_key
    )
    if (
        imbalance := grouped.agg(F.sum("amount").alias("excess"))
        .filter(col("excess") != 0)
        .first()
    ):
        raise UnbalancedJournal(f"Debits and credits differ: {imbalance.asDict()}")


def publish_journal(journal: DataFrame, batch_log: BatchLog) -> DataFrame:
    """Write the journal as the next batch, check that the written data balances, and return the published batch."""
    batch_number = batch_log.next_number()
    with batch_log.publish(batch_number) as batch:
        journal.write.parquet(batch.uri)
        require_balanced(batch_log.spark.read.schema(journal.schema).parquet(batch.uri))
    return batch_log.read(journal.schema, numbers=[batch_number])


def compute_trial_balance(journal: DataFrame) -> DataFrame:
    """Compute debits, credits and the running balance per book and account for each month that has postings."""
    amount = col("amount")
    monthly_df = journal.groupBy(
        *BOOK_KEY, "account", month_start("posting_date").alias("posting_month")
    ).agg(
        total(amount, amount > 0).alias("debit"),
        total(-amount, amount < 0).alias("credit"),
    )
    # After aggregation each account has one row per month, so even the busiest account's window partition is small.
    account_window = Window.partitionBy(*BOOK_KEY, "account").orderBy("posting_month")
    return monthly_df.withColumn(
        "balance", F.sum(col("debit") - col("credit")).over(account_window)
    ).select(
        *BOOK_KEY,
        "account",
        "posting_month",
        *cast_to_total_type("debit", "credit", "balance"),
    )


def payables_ledger_posting(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Post all vouchers and payments to a balanced journal, publish it, and return its monthly trial balance."""
    journal = build_payables_journal(open_tables(spark, source))
    return compute_trial_balance(
        publish_journal(
            journal, BatchLog(spark, output or new_work_folder(spark, "journal"))
        )
    )
