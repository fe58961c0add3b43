"""Suggest ledger accounts for invoice lines without a purchase order, based on description and vendor.

The model is multinomial naive Bayes. Each vendor is a token, so model size grows with the data. It is therefore
stored as two tables and applied with joins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    count,
    desc,
    explode,
    format_string,
    lit,
    log,
    log1p,
    lower,
    size,
)

from ledgerloom.defaults import SCORING_START
from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.functions.numbers import total
from ledgerloom.functions.text import words
from ledgerloom.models.store import ModelStore
from ledgerloom.operators.joins import first_per_key
from ledgerloom.operators.skew import salted_group_facts
from ledgerloom.parameters import Moment
from ledgerloom.runtime import pin
from ledgerloom.sources.tables import ErpTables, Source, open_tables

# Additive smoothing: the pseudocount added to every (token, account) pair.
SMOOTHING = 0.5


def expense_lines(tables: ErpTables) -> DataFrame:
    """Return non-PO voucher lines that have an account, with duplicates counted in ``lines`` and ``tokens`` added."""
    vouchers = (
        tables["apinv_hdr"]
        .filter(col("po_no").isNull())
        .select("voucher_no", "vendor_id", "date_created")
    )
    # The vendor token contains a space, so it cannot collide with a word token.
    tokens = array_append(
        null_to_empty_array(words(lower("description"))),
        format_string("vendor %s", "vendor_id"),
    )
    labeled_lines = tables["apinv_line"].filter(col("purchase_account").isNotNull())
    return (
        salted_group_facts(
            labeled_lines,
            vouchers,
            ["voucher_no"],
            ["description", "purchase_account", "purchase_amount"],
        )
        .groupBy(*vouchers.columns, "description", "purchase_account")
        .agg(count("*").alias("lines"))
        .withColumn("tokens", tokens)
    )


def train_account_model(lines: DataFrame, store: ModelStore) -> None:
    """Fit naive Bayes from per-account token counts and publish it as a new model version."""
    account = col("purchase_account").alias("account")
    occurrences = lines.select(explode("tokens").alias("token"), account, "lines")
    token_weights = occurrences.groupBy("token", "account").agg(
        log1p(F.sum("lines") / SMOOTHING).alias("evidence")
    )
    vocab_size = occurrences.select("token").distinct().count()
    accounts = lines.groupBy(account).agg(
        log(F.sum("lines")).alias("prior"),
        log(F.sum(col("lines") * size("tokens")) / SMOOTHING + vocab_size).alias(
            "token_cost"
        ),
    )
    with store.versions.publish() as version:
        token_weights.write.parquet(f"{version.uri}/tokens")
        accounts.write.parquet(f"{version.uri}/accounts")


def suggest_accounts(lines: DataFrame, store: ModelStore) -> DataFrame:
    """Add ``suggested_account``, predicted from ``tokens`` alone by the latest model version.

    Candidates are the accounts seen with at least one of the line's tokens. Falls back to the most frequent account.
    """
    version = store.versions.latest()
    token_weights, accounts = (
        version.spark.read.parquet(f"{version.uri}/{name}")
        for name in ("tokens", "accounts")
    )
    keyed_lines = lines.withColumn("wording", array_join("tokens", " "))
    occurrences = (
        keyed_lines.select("wording", "tokens")
        .distinct()
        .select("wording", explode("tokens").alias("token"))
    )
    # Count known tokens before the join fans out by account, so the much larger candidate set needs only a sum.
    known_tokens = salted_group_facts(
        occurrences, token_weights.select("token").distinct(), ["token"], ["wording"]
    ).withColumn("known_tokens", count("*").over(Window.partitionBy("wording")))
    candidates = (
        salted_group_facts(known_tokens, token_weights, ["token"], ["wording"])
        .groupBy("wording", "known_tokens", "account")
        .agg(F.sum("evidence").alias("evidence"))
    )
    neg_log_posterior = F.round(
        col("known_tokens") * col("token_cost") - col("prior") - col("evidence"), 9
    )
    scored = salted_group_facts(candidates, accounts, ["account"], ["wording"]).select(
        "wording",
        neg_log_posterior.alias("surprise"),
        col("account").alias("suggested_account"),
    )
    best_accounts = first_per_key(
        scored, ["wording"], ["surprise", "suggested_account"]
    ).drop("surprise")
    fallback_account = accounts.orderBy(desc("prior"), "account").first().account
    predictions = salted_group_facts(
        keyed_lines, best_accounts, ["wording"], lines.columns, "left"
    )
    return predictions.drop("wording").fillna({"suggested_account": fallback_account})


def expense_account_model(
    spark: SparkSession,
    source: Source,
    *,
    scoring_start: Moment = SCORING_START,
    output: str | None = None,
) -> DataFrame:
    """Train on expense lines entered before ``scoring_start`` and suggest accounts for those entered from then on."""
    cutoff = timestamp_literal(scoring_start)
    store = ModelStore(spark, "expense-account-model", output)
    lines = pin(expense_lines(open_tables(spark, source)))
    training = lines.filter(col("date_created") < cutoff)
    holdout = lines.filter(col("date_created") >= cutoff)
    if training.isEmpty():
        predictions = holdout.withColumn("suggested_account", lit(None).cast("string"))
    else:
        train_account_model(training, store)
        predictions = suggest_accounts(holdout, store)
    num_correct = total(
        "lines", where=col("suggested_account") == col("purchase_account")
    )
    store.report(
        predictions.agg((num_correct / F.sum("lines")).alias("accuracy"))
        .first()
        .asDict()
    )
    return predictions.groupBy("voucher_no", "description").agg(
        F.sum("lines").alias("line_count"),
        F.min("suggested_account").alias("suggested_account"),
    )
