"""Data quality checks for rows and changes that the feeds silently drop."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
)

from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.operators.filters import changed_since
from ledgerloom.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    union_all,
)
from ledgerloom.parameters import Moment
from ledgerloom.rules import (
    ORDER_KEY,
    ledger_accounts,
    posted_tax_codes,
    recent_orders,
    sales_lines,
)
from ledgerloom.runtime import run_concurrently, new_work_folder
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sources.tables import ErpTables, Source, open_tables


def purchase_order_missed_changes(
    spark: SparkSession, source: Source, *, since: Moment
) -> DataFrame:
    """Return the purchase orders that an incremental extract misses because only their lines changed."""
    tables = open_tables(spark, source)
    line_changes = (
        changed_since(tables["po_line"], since)
        .groupBy(*ORDER_KEY)
        .agg(
            sort_array(collect_set("line_no")).alias("changed_lines"),
            F.max("date_last_modified").alias("last_line_change"),
        )
    )
    modified_at = col("date_last_modified")
    unchanged_headers = recent_orders(tables).filter(
        modified_at.isNull() | (modified_at < timestamp_literal(since))
    )
    return unchanged_headers.select(
        *ORDER_KEY, modified_at.alias("header_modified")
    ).join(line_changes, ORDER_KEY)


class _ForeignKeyRule(NamedTuple):
    """A foreign key implied by a feed's inner join: the ``names`` columns of ``rows`` must match a ``targets`` row."""

    rows: DataFrame
    names: list[str]
    targets: DataFrame

    def dropped(self) -> DataFrame:
        """Return the orphaned rows. The few unmatched keys are found first to avoid shuffling the wide rows."""
        keys = self.rows.select(*self.names).distinct()
        unmatched_keys = keys.join(
            self.targets.toDF(*self.names), self.names, "left_anti"
        )
        return join_group_aggregates(
            self.rows, broadcast_if_small(unmatched_keys), self.names, "left_semi"
        )


def _build_foreign_key_rules(tables: ErpTables) -> dict[str, _ForeignKeyRule]:
    orders = tables["po_hdr"]
    accounts = ledger_accounts(tables)
    items = tables["inv_mast"].select("inv_mast_uid")
    vouchers = tables["apinv_hdr"].select("voucher_no")
    charges = tables["apinv_hdr"].select("voucher_no", inline("charges"))
    taxes = tables["apinv_hdr"].select("voucher_no", inline("vat"))
    return {
        "po_line_order": _ForeignKeyRule(
            tables["po_line"], ORDER_KEY, orders.select(*ORDER_KEY)
        ),
        "receipt_order": _ForeignKeyRule(
            tables["receipt_line"], ["po_number"], orders.select("po_no")
        ),
        "receipt_item": _ForeignKeyRule(
            tables["receipt_line"], ["inv_mast_uid"], items
        ),
        "line_voucher": _ForeignKeyRule(tables["apinv_line"], ["voucher_no"], vouchers),
        "line_account": _ForeignKeyRule(
            tables["apinv_line"], ["purchase_account", "company_no"], accounts
        ),
        "charge_account": _ForeignKeyRule(
            charges, ["purchase_acct_no", "company_id"], accounts
        ),
        "vat_code": _ForeignKeyRule(
            taxes, ["vat_code_uid"], posted_tax_codes(tables).select("vat_code_uid")
        ),
        "payment_voucher": _ForeignKeyRule(
            tables["payment_detail"], ["voucher_no"], vouchers
        ),
        "supplier_terms": _ForeignKeyRule(
            tables["vendor_master"],
            ["default_terms_id"],
            tables.setup("terms").select("terms_id"),
        ),
        "sales_item": _ForeignKeyRule(sales_lines(tables), ["inv_mast_uid"], items),
    }


def feed_dropped_rows(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Quarantine source rows that the feeds drop because a referenced record is missing, and count them per rule."""
    tables = open_tables(spark, source)
    fk_rules = _build_foreign_key_rules(tables)
    vendors = tables["vendor_master"]
    checked_dfs = {name: rule.rows for name, rule in fk_rules.items()} | {
        "supplier_address": vendors
    }
    dropped_dfs = dict(
        zip(
            fk_rules,
            run_concurrently(spark, _ForeignKeyRule.dropped, fk_rules.values()),
            strict=True,
        )
    )
    dropped_dfs["supplier_address"] = vendors.filter(col("address").isNull())

    quarantined_df = BatchLog(
        spark, output or new_work_folder(spark, "dropped-rows")
    ).append(
        union_all(
            df.select(
                lit(name).alias("rule"),
                document_to_json(struct("*")).alias("source_row"),
            )
            for name, df in dropped_dfs.items()
        )
    )
    row_counts = [
        df.agg(lit(name).alias("rule"), count("*").alias("rows"))
        for name, df in checked_dfs.items()
    ]
    return (
        union_all([*row_counts, quarantined_df.select("rule")])
        .groupBy("rule")
        .agg(
            F.sum("rows").alias("checked"),
            count_if(col("rows").isNull()).alias("dropped"),
        )
    )
