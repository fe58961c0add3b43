"""Business rule tests with hand-calculated expected results and rows on both sides of each boundary."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerloom.catalog import jobs
from tests.sample_data import make_tables, read_json_lines, collect_sorted_tuples
from tests.sample_orders import make_staged_set

JOBS = jobs()
C1 = {"company_no": "C1"}
ACTIVE_ROW_DEFAULTS = {"delete_flag": "N", "date_created": "2024-01-01"}
CUT = datetime(2024, 7, 1)
BEFORE_CUT = datetime(2024, 6, 30, 23, 59, 59, 999_000)


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build one row dict per tuple. Omitted trailing values fall back to ``defaults``, or are null."""
    return [defaults | dict(zip(columns.split(), row, strict=False)) for row in values]


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day_of_month, hour)


@pytest.fixture
def run(spark):
    def run_job(
        job: str, columns: str = "*", options: dict | None = None, **tables
    ) -> list[tuple]:
        return collect_sorted_tuples(
            JOBS[job](spark, make_tables(spark, **tables), **(options or {})).select(
                *columns.split()
            )
        )

    return run_job


def test_three_way_match_assigns_each_status(run):
    cases = [
        (1, 5, 5, 6),
        (2, 5, 6, 6),
        (3, 5, 5, 4),
        (4, 5, 4, 4),
        (5, 5, 5, 5),
        (6, -2, 0, 0),
        (7, None, None, None),
    ]
    lines = rows("line_no qty_ordered", *cases, cases[4], po_no=1, inv_mast_uid=9, **C1)
    receipts = rows(
        "po_line_number qty_received",
        *[case[::2] for case in cases],
        po_number=1,
        inv_mast_uid=9,
        **ACTIVE_ROW_DEFAULTS,
    )
    invoice_lines = rows(
        "po_line_number quantity_invoiced row_status_flag",
        *[(case[0], case[3], 1) for case in cases],
        (5, 9, 700),
        (5, 9, None),
        receipt_number=3,
    )
    receipts = [receipt | {"receipt_number": 3} for receipt in receipts]
    assert run(
        "three_way_match",
        "line_no status",
        po_line=lines,
        receipt_line=receipts,
        apinv_line=invoice_lines,
    ) == [
        (1, "over_invoiced"),
        (2, "over_received"),
        (3, "awaiting_invoice"),
        (4, "awaiting_goods"),
        (5, "matched"),
        (6, "awaiting_goods"),
        (7, "matched"),
    ]


def test_accrual_prorates_cost_by_uninvoiced_quantity(run):
    receipts = rows(
        "po_line_number qty_received extended_cost date_created",
        (1, 4, 100, day(2)),
        (2, 3, 50, day(1)),
        (3, 2, None, day(3)),
        (4, 1, 9, "2019-12-31"),
        receipt_number=1,
        po_number=7,
        delete_flag="N",
    )
    invoice_lines = rows(
        "po_line_number quantity_invoiced",
        (1, 0.5),
        (1, 0.5),
        (2, 3),
        receipt_number=1,
        row_status_flag=1,
    )
    assert run(
        "received_not_invoiced", receipt_line=receipts, apinv_line=invoice_lines
    ) == [(7, None, 2, 5, 75, day(2))]


def test_price_variance_uses_receipt_unit_sizes(run):
    lines = rows(
        "line_no", (1,), (2,), (3,), (4,), po_no=1, inv_mast_uid=9, unit_price=10, **C1
    )
    receipts = rows(
        "po_line_number unit_cost qty_received unit_size pricing_unit_size",
        (1, 12, 3, 10, 4),
        (2, 9, 5, None, 0),
        (3, 10, 1),
        (4, None, 1),
        po_number=1,
        inv_mast_uid=9,
        **ACTIVE_ROW_DEFAULTS,
    )
    actual = run(
        "purchase_price_variance",
        "po_line_number vendor_id variance",
        po_line=lines,
        receipt_line=receipts,
    )
    assert actual == [(1, None, 15), (2, None, -5)]


def test_procure_to_pay_reports_latest_valid_stage(run):
    actual = run(
        "procure_to_pay_cycle",
        "po_no receipt_count voucher_count check_count cycle_days stage",
        po_hdr=rows("po_no", (1,), (2,), (3,), (4,), order_date=day(1, 23), **C1),
        receipt_line=rows(
            "po_number receipt_number po_line_number",
            (3, 1, 1),
            (3, 1, 2),
            **ACTIVE_ROW_DEFAULTS,
        ),
        apinv_hdr=rows(
            "voucher_no po_no reverse_flag", (1, 1), (2, 2), (3, 3, "Y"), **C1
        ),
        payment_detail=rows(
            "voucher_no void",
            (1,),
            (1,),
            (2, "Y"),
            check_date=day(3),
            check_no="5",
            bank_no=1,
            **C1,
        ),
    )
    assert actual == [
        (1, 0, 1, 1, 2, "paid"),
        (2, 0, 1, 0, None, "invoiced"),
        (3, 1, 0, 0, None, "received"),
        (4, 0, 0, 0, None, "ordered"),
    ]


def test_commitments_use_gl_account_of_order_location(run):
    locations = rows("location_id gl_account_no", (5, " 1200 "), (6, "1300"))
    actual = run(
        "open_purchase_commitments",
        "account open_orders open_lines open_value",
        po_hdr=rows(
            "po_no closed_flag", (1,), (2, "Y"), location_id=5, order_date=day(1), **C1
        ),
        po_line=rows(
            "po_no line_no inv_mast_uid qty_received unit_quantity",
            (1, 1, 9, 1, 6),
            (1, 1, 9, 1, 6),
            (1, 2, 9, 4),
            (1, 3, 8),
            (2, 1, 9),
            qty_ordered=4,
            unit_price=2,
            **C1,
        ),
        inv_mast=[{"inv_mast_uid": 9, "locations": locations}],
    )
    assert actual == [(None, 1, 1, 8), ("1200", 1, 1, 36)]


def test_price_change_compares_with_previous_purchase(run):
    actual = run(
        "item_price_changes",
        "po_no unit_price previous_date previous_price",
        po_hdr=rows(
            "po_no order_date currency_id",
            *[(n, day(n), 3 if n == 3 else None) for n in range(1, 7)],
            vendor_id=1,
            **C1,
        ),
        po_line=rows(
            "po_no unit_price",
            (1, 5),
            (2, 5),
            (3, 9),
            (4, 0),
            (5, 6),
            (6, 5),
            inv_mast_uid=1,
            **C1,
        ),
    )
    assert actual == [(5, 6, day(2), 5), (6, 5, day(5), 6)]


def test_supplier_share_totals_include_vendors_outside_top_three(run):
    actual = run(
        "item_top_suppliers",
        "place vendor_id share vendor_count",
        po_hdr=rows(
            "po_no vendor_id", (1, 1), (2, 2), (3, 3), (4, 4), order_date=day(1), **C1
        ),
        po_line=rows(
            "po_no qty_ordered", (1, 1), (2, 4), (3, 4), (4, 1), inv_mast_uid=1, **C1
        ),
    )
    assert actual == [(1, 2, 0.4, 4), (2, 3, 0.4, 4), (3, 1, 0.1, 4)]


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    receipts = rows(
        "currency_id inv_mast_uid extended_cost",
        (1, 1, 80),
        (1, 2, 15),
        (1, 3, 5),
        (1, 4, -7),
        (3, 1, 79.9999),
        (3, 2, 15),
        (3, 3, 5.0001),
        **ACTIVE_ROW_DEFAULTS,
    )
    assert run(
        "item_abc_classes", "currency_id place abc_class", receipt_line=receipts
    ) == [
        (1, 1, "A"),
        (1, 2, "B"),
        (1, 3, "C"),
        (3, 1, "A"),
        (3, 2, "A"),
        (3, 3, "B"),
    ]


def test_delivery_is_on_time_through_end_of_due_date(run):
    actual = run(
        "supplier_delivery_scorecard",
        po_hdr=rows(
            "po_no date_due",
            (1, day(4)),
            (2, day(4)),
            (3, None),
            (4, day(4)),
            (5,),
            vendor_id=1,
            order_date=day(2, 12),
        ),
        receipt_line=rows(
            "po_number date_created",
            (1, day(4, 23)),
            (1, day(9)),
            (2, day(5)),
            (3, day(1)),
            (4, day(14)),
            delete_flag="N",
        ),
    )
    assert actual == [(1, 5, 4, 1, 4.0, 2.5)]


def test_aging_buckets_end_on_days_0_30_60_and_90(run):
    invoice_date_due_today = datetime(2024, 12, 22, 18)
    vouchers = [
        (invoice_date_due_today - timedelta(days), 2**i)
        for i, days in enumerate([0, 1, 30, 31, 60, 61, 90, 91])
    ]
    actual = run(
        "payables_aging",
        options={"report_date": "2025-01-01"},
        apinv_hdr=rows(
            "invoice_date invoice_amount amount_paid",
            *vouchers,
            (None, 300, 44),
            (day(1), 5, 5),
            vendor_id=1,
            **C1,
        ),
        vendor_master=[{"vendor_id": 1, "company_id": "C1", "default_terms_id": "T"}],
        erp_setup=rows("net_days", (10,), (3,), kind="terms", terms_id="T"),
    )
    assert actual == [("C1", 1, None, 9, 1, 2 + 4, 8 + 16, 32 + 64, 128, 256)]


def test_statement_sorts_invoices_before_payments_with_same_timestamp(run):
    actual = run(
        "supplier_statement",
        "position entry_type voucher_no balance",
        apinv_hdr=rows(
            "voucher_no invoice_date invoice_amount",
            (1, day(1), 100),
            (2, day(5), 50),
            vendor_id=1,
        ),
        payment_detail=rows(
            "void",
            (),
            (),
            ("Y",),
            voucher_no=1,
            check_date=day(5),
            amount_paid=30,
            terms_amount_taken=1,
        ),
    )
    assert actual == [
        (1, "invoice", 1, 100),
        (2, "invoice", 2, 150),
        (3, "payment", 1, 119),
        (4, "payment", 1, 88),
    ]


def test_check_register_uses_highest_precedence_status(run):
    payments = rows(
        "check_no voucher_no amount_paid check_amount cleared_bank void transmission_method",
        ("1", 1, 4, 10, "Y"),
        ("1", 1, 4, 9, "N", "Y", 2694),
        ("2", 1, None, 5, "Y"),
        ("2", 2, 5),
        ("3", 1, 2, None, "y"),
        bank_no=1,
        **C1,
    )
    assert run(
        "check_register",
        "check_no method status voucher_count applied unapplied",
        payment_detail=payments,
    ) == [
        ("1", "ACH/EFT", "void", 1, 8, 2),
        ("2", "Cheque", "cleared", 2, 5, 0),
        ("3", "Cheque", "outstanding", 1, 2, None),
    ]


def test_discount_period_includes_last_day(run):
    actual = run(
        "cash_discount_capture",
        "days_to_pay offered earned missed",
        apinv_hdr=rows(
            "voucher_no",
            (1,),
            (2,),
            (3,),
            vendor_id=1,
            invoice_date=day(1),
            invoice_amount=100.25,
            **C1,
        ),
        payment_detail=rows(
            "voucher_no check_date terms_amount_taken",
            (1, day(11, 23), 3),
            (2, day(12), 1),
            (3, day(22)),
        ),
        vendor_master=[{"vendor_id": 1, "company_id": "C1", "default_terms_id": "T"}],
        erp_setup=rows(
            "discount_pct discount_days",
            (0.02, 10),
            (0.01, 20),
            kind="terms",
            terms_id="T",
        ),
    )
    offered = Decimal("2.01")
    assert actual == [
        (10, offered, offered, 0),
        (11, offered, 1, offered - 1),
        (21, offered, 0, offered),
    ]


def test_revaluation_rounds_half_away_from_zero_and_ignores_inverse_rates(run):
    actual = run(
        "open_payables_revaluation",
        "voucher_no booked_value current_value unrealized_loss",
        apinv_hdr=rows(
            "voucher_no currency_id exchange_rate",
            (1, 3, 1.005),
            (2, 4, 0),
            (3, 1, 1),
            invoice_amount=-1,
        ),
        erp_setup=rows(
            "from_currency_id to_currency_id exchange_rate",
            (3, 1, 1.5),
            (1, 4, 2),
            kind="exchange_rate",
        ),
    )
    assert actual == [
        (1, Decimal("-1.01"), Decimal("-1.5"), Decimal("-0.49")),
        (2, None, None, None),
    ]


def test_spend_rollup_distinguishes_null_keys_from_subtotals(run):
    vouchers = rows(
        "period vendor_id home_currency_amt po_no disputed_flag",
        (1, 7, 10, 5, "Y"),
        (None, 7, 1),
        (None, None, None),
        year_for_period=2024,
        date_created=day(1),
        **C1,
    )
    columns = (
        "level period voucher_count vendor_count spend non_po_spend disputed_spend"
    )
    assert run("spend_rollup", columns, apinv_hdr=vouchers) == [
        ("all", None, 3, 1, 11, 1, 10),
        ("company", None, 3, 1, 11, 1, 10),
        ("period", None, 2, 1, 1, 1, 0),
        ("period", 1, 1, 1, 10, 0, 10),
        ("year", None, 3, 1, 11, 1, 10),
    ]


TAX_SETUP = [
    {"kind": "account", "chart_of_accts_uid": 1, "account_no": "A", **C1},
    *rows(
        "vat_code_uid vat_cd chart_of_accts_uid",
        (1, " GST ", 1),
        (2, "LOST", 9),
        kind="vat_code",
    ),
]


def test_tax_is_rounded_per_entry(run):
    vat = rows(
        "vat_code_uid tax_amt disputed_flag",
        (1, 0.01),
        (1, 0.01, "Y"),
        (1, None),
        (2, 50),
    )
    vouchers = [
        {"voucher_no": 1, "date_created": day(1), "exchange_rate": 0.5, "vat": vat}
    ]
    columns = "vat_cd voucher_count home_tax disputed_home_tax"
    actual = run("vat_summary", columns, apinv_hdr=vouchers, erp_setup=TAX_SETUP)
    assert actual == [("GST", 1, Decimal("0.02"), Decimal("0.01"))]


def test_imbalance_is_explained_when_it_equals_hidden_amount(run):
    actual = run(
        "voucher_balance_check",
        "voucher_no shown_amount hidden_amount difference explained",
        apinv_hdr=rows(
            "voucher_no invoice_amount",
            (1, 16),
            (2, 20),
            (3, 21),
            date_created=day(1),
            freight_amount=1,
            vat=rows("vat_code_uid tax_amt", (1, 5), (2, 4)),
        ),
        apinv_line=rows(
            "voucher_no",
            (1,),
            (2,),
            (3,),
            purchase_account="A",
            purchase_amount=10,
            **C1,
        ),
        erp_setup=TAX_SETUP,
    )
    assert actual == [(2, 15, 4, 4, True), (3, 15, 4, 5, False)]


def test_void_and_undated_checks_do_not_count_toward_reconciliation(run):
    actual = run(
        "voucher_payment_reconciliation",
        apinv_hdr=rows(
            "voucher_no amount_paid iva_withheld_amount", (1, 4, 1), (2, 5), (3,)
        ),
        payment_detail=rows(
            "voucher_no check_date void",
            (1, day(1)),
            (2, day(1), "Y"),
            (2,),
            (3, day(1)),
            (4,),
            amount_paid=5,
        ),
    )
    assert actual == [
        (2, 5, 0, 10, "header_higher"),
        (3, 0, 5, 0, "checks_higher"),
        (4, None, 0, 5, "no_voucher"),
    ]


def test_period_check_uses_inclusive_bounds_and_compares_year_first(run):
    actual = run(
        "voucher_period_check",
        "voucher_no expected_period finding",
        apinv_hdr=rows(
            "voucher_no invoice_date year_for_period period",
            (1, day(31), 2024, 2),
            (2, day(31, 1), 2024, 2),
            (3, day(1), 2024),
            (4, day(1), 2025, 1),
            (5, day(1), 2023, 9),
            **C1,
        ),
        erp_setup=rows(
            "setup_uid period adjustment_period_flag",
            (1, 13, "Y"),
            (2, 2),
            (3, 1),
            kind="period",
            year_for_period=2024,
            beginning_date=day(1),
            ending_date=day(31),
            **C1,
        ),
    )
    assert actual == [
        (2, None, "no_period"),
        (3, 2, "unposted"),
        (4, 2, "late"),
        (5, 2, "early"),
    ]


def test_duplicate_invoices_ignore_punctuation_but_not_leading_zeros(run):
    vouchers = rows(
        "voucher_no invoice_no paid_in_full",
        (1, "ab-7", "Y"),
        (2, " AB 7", "Y"),
        (3, "AéB7"),
        (4, "AB07"),
        (5, "-"),
        (6, "/"),
        vendor_id=1,
        invoice_amount=5,
        **C1,
    )
    columns = "voucher_no original_voucher_no invoice_key copies paid_twice"
    actual = run("duplicate_invoices", columns, apinv_hdr=vouchers)
    assert actual == [(2, 1, "AB7", 3, True), (3, 1, "AB7", 3, False)]


def test_quartile_ranks_round_up_and_outlier_threshold_is_exclusive(run):
    # With 10 amounts, Q1 and Q3 are ranks 3 and 8: threshold = 8 + 3 * (8 - 3) = 23. With 12, ranks 3 and 9 give 27.
    amounts = {
        1: [*range(1, 10), 23],
        2: [*range(1, 10), 24],
        3: [*range(1, 9), 999],
        4: [*range(1, 11), 27, 28],
    }
    vouchers = rows(
        "vendor_id invoice_amount",
        *[(vendor, amount) for vendor in amounts for amount in amounts[vendor]],
    )
    vouchers = [
        voucher | {"voucher_no": voucher_no}
        for voucher_no, voucher in enumerate(vouchers)
    ]
    actual = run(
        "invoice_amount_outliers",
        "vendor_id invoice_amount group_size q1 q3",
        apinv_hdr=vouchers,
    )
    assert actual == [(2, 24, 10, 3, 8), (4, 28, 12, 3, 9)]


def test_supply_and_demand_count_only_positive_open_quantities(run):
    actual = run(
        "item_supply_and_demand",
        oe_order_line=rows(
            "line_no qty_ordered qty_invoiced qty_canceled",
            (1, 10, 2, 1),
            (2, 1, 5),
            (None, 50),
            inv_mast_uid=1,
            location_id=5,
        ),
        po_hdr=rows("po_no location_id", (1, 5), (2, 6), **C1),
        po_line=rows(
            "po_no line_no qty_ordered qty_received",
            (1, 1, 5, 1),
            (1, 1, 5, 1),
            (1, 2, 1, 9),
            (2, 1, 2),
            inv_mast_uid=1,
            **C1,
        ),
    )
    assert actual == [(1, 5, 7, 4, 3), (1, 6, 0, 2, 0)]


def test_filled_quantity_is_clamped_between_zero_and_ordered_quantity(run):
    lines = rows(
        "order_no line_no qty_invoiced",
        (1, 1, 9),
        (2, 1, 4),
        (2, 2, -3),
        (3, 1, 2),
        qty_ordered=4,
        customer_id=1,
        order_date=day(31, 23),
    )
    assert run("customer_fill_rate", oe_order_line=lines) == [
        (1, date(2024, 1, 1), 3, 1, 4, 2, 10 / 16)
    ]


def test_last_cost_includes_same_timestamp_and_breaks_ties_by_highest_receipt_and_line(
    run,
):
    actual = run(
        "sales_line_last_cost",
        "order_no unit_cost",
        oe_order_line=rows(
            "order_no order_date",
            (1, day(1)),
            (2, day(4)),
            (3, day(5)),
            (4,),
            line_no=1,
            inv_mast_uid=1,
        ),
        receipt_line=rows(
            "date_created receipt_number po_line_number unit_cost",
            (day(2), 9, 1, 40),
            (day(5), 1, 9, 30),
            (day(5), 2, 1, 20),
            (day(5), 2, 2, 10),
            (day(5), 3, 1),
            (day(6), 4, 1, 5),
            inv_mast_uid=1,
            delete_flag="N",
        ),
    )
    assert actual == [(1, None), (2, 40), (3, 10), (4, None)]


def test_staged_value_audit_validates_calendar_dates_and_numbers(run):
    lines = rows(
        "required_date unit_price",
        ("20240229", "1.5e2"),
        (" 02292000", ".5"),
        ("1900-02-29", "1,5"),
        ("00000000", " "),
        ("2/3/24", "NaN"),
    )
    actual = run(
        "staged_value_audit",
        "field verdict value_count",
        staged_orders=[make_staged_set("1", order_lines=lines)],
    )
    assert [row for row in actual if row[0] in ("required_date", "unit_price")] == [
        ("required_date", "empty", 1),
        ("required_date", "impossible", 1),
        ("required_date", "ok", 2),
        ("required_date", "unreadable", 1),
        ("unit_price", "empty", 1),
        ("unit_price", "ok", 2),
        ("unit_price", "unreadable", 2),
    ]


def test_order_tracking_assigns_each_outcome(run):
    job_names = [" ", "A", "b", "C"]
    actual = run(
        "exported_order_tracking",
        staged_orders=[
            make_staged_set(str(i), job_name=name, customer_id=7, exported=" Y")
            for i, name in enumerate(job_names)
        ],
        oe_order_line=rows(
            "order_no line_no job_name",
            (1, 1, " A"),
            (1, 2, "b"),
            (2, 1, "B"),
            (3, None, "C"),
            (4, 1, "C"),
            customer_id=7,
        ),
    )
    assert actual == [
        ("0", "no_reference", 0, None, 1, None),
        ("1", "found", 1, 1, 1, 2),
        ("2", "missing", 0, None, 1, None),
        ("3", "ambiguous", 2, 3, 1, 0),
    ]


def test_item_is_retired_only_if_all_records_are_inactive_or_deleted(run):
    lines = rows("line_no item_id", (2, "a"), (None, " "), (3, "OLD"), (4, " A "))
    staged_sets = [
        make_staged_set("1"),
        make_staged_set("2", order_lines=lines),
        make_staged_set("3", lines=0),
    ]
    staged_sets.append(make_staged_set("4", company_id="C2"))
    actual = run(
        "staged_order_precheck",
        staged_orders=[
            staged_set | {"sales_location_id": 5} for staged_set in staged_sets
        ],
        inv_mast=rows(
            "item_id inactive delete_flag",
            ("A", "Y"),
            ("A",),
            ("OLD", "Y"),
            ("OLD", "N", "Y"),
            ("",),
        ),
        erp_setup=[{"kind": "location", "location_id": 5, **C1}],
    )
    assert actual == [
        ("1", 1, [], [], True, True),
        ("2", 4, [None, 2], [3], True, False),
        ("3", 0, [], [], True, False),
        ("4", 1, [], [], False, False),
    ]


def test_line_change_is_missed_only_if_header_is_unchanged_since_cutoff(run):
    actual = run(
        "purchase_order_missed_changes",
        "po_no changed_lines",
        {"since": CUT},
        po_hdr=rows(
            "po_no date_last_modified",
            (1, BEFORE_CUT),
            (2, CUT),
            (3,),
            order_date=day(1),
            **C1,
        ),
        po_line=rows(
            "po_no line_no date_last_modified",
            (1, 1, BEFORE_CUT),
            (1, 2),
            (1, 2),
            (2, 1),
            (3, 1),
            date_last_modified=CUT,
            **C1,
        ),
    )
    assert actual == [(1, [2]), (3, [1])]


def test_receipt_pagination_matches_page_summary(run):
    tables = {
        "po_hdr": rows("company_no", ("C2",), ("C1",), po_no=1),
        "receipt_line": rows(
            "po_line_number",
            (2,),
            (1,),
            receipt_number=1,
            po_number=1,
            inv_mast_uid=1,
            **ACTIVE_ROW_DEFAULTS,
        ),
        "inv_mast": [{"inv_mast_uid": 1}],
    }
    options = {"requests": [(1, 3), (2, 3)]}
    summary = run(
        "feed_page_summary", "feed page total total_pages last_page", options, **tables
    )
    assert [row for row in summary if row[0] in ("receipts", "vouchers")] == [
        ("receipts", 1, 4, 2, False),
        ("receipts", 2, 4, 2, True),
        ("vouchers", 1, 0, 0, True),
        ("vouchers", 2, 0, 0, False),
    ]
    assert run(
        "receipt_row_pages",
        "page po_line_number company_no total last_page",
        {"limit": 3},
        **tables,
    ) == [
        (1, 1, "C1", 4, False),
        (1, 1, "C2", 4, False),
        (1, 2, "C1", 4, False),
        (2, 2, "C2", 4, True),
    ]


def test_requested_page_is_written_with_envelope_even_if_empty(run, tmp_path):
    options = {
        "feeds": "vouchers",
        "requests": [(2, 2), (3, 2)],
        "vendor": 1,
        "output": str(tmp_path),
    }
    vouchers = rows(
        "voucher_no vendor_id", (10, 1), (9, 1), (8, 2), (7, 1), date_created=day(1)
    )
    actual = run(
        "payables_feed_page", "page document_ids total", options, apinv_hdr=vouchers
    )
    assert actual == [(2, ["10"], 3), (3, [], 3)]
    last_page, empty_page = (
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("batch-00000001/vouchers-*"))
    )
    assert [
        (doc["header"]["voucherNumber"], doc["header"]["poNumber"])
        for doc in last_page["data"]
    ] == [("10", None)]
    assert empty_page == {
        "data": [],
        "page": 3,
        "pageSize": 2,
        "total": 3,
        "totalPages": 2,
        "lastPage": True,
    }


def test_payments_on_day_filters_by_calendar_day(run):
    actual = run(
        "payments_on_day",
        "voucher_no payments.check_no",
        {"day": "2024-01-02"},
        apinv_hdr=rows("voucher_no", (1,), (2,)),
        payment_detail=rows(
            "voucher_no check_no check_date",
            (1, "1", day(2, 23)),
            (1, "9", day(2)),
            (1, "10", day(2)),
            (1, "2", day(3)),
            (2, "3", day(1, 23)),
        ),
    )
    assert actual == [(1, ["10", "9", "1"])]


TIERS = rows(
    "discount_days discount_pct net_days date_last_modified",
    (None, 0.01, 20, CUT),
    (5, 0.03, 10, CUT),
    (9, 0.02, 60),
    kind="terms",
    terms_id="T",
    date_last_modified=BEFORE_CUT,
)


def test_unchanged_supplier_includes_only_changed_tiers(run):
    vendors = rows(
        "vendor_id date_last_modified company_id",
        (1, CUT),
        (2, None),
        (3, CUT, "C2"),
        company_id="C1",
        default_terms_id="T",
        address={},
    )
    columns = "vendor_id discount_days vendor_changed terms_changed"
    options = {"company": "C1", "since": CUT}
    assert run(
        "suppliers_changed_since",
        columns,
        options,
        vendor_master=vendors,
        erp_setup=TIERS,
    ) == [
        (1, None, True, True),
        (1, 5, True, True),
        (1, 9, True, False),
        (2, None, False, True),
        (2, 5, False, True),
    ]


def test_changed_terms_exclude_unchanged_tiers(run):
    actual = run(
        "payment_terms_changed_since",
        options={"company": "C2", "since": CUT},
        erp_setup=TIERS,
    )
    assert actual == [("T", "C2;T", "T", 20, CUT, [3, 1])]


def test_search_applies_only_provided_filters(run):
    orders = rows("po_no company_no", (1, "C2"), (2, "C2"), order_date="2024-12-01")
    assert run(
        "purchase_order_search", "po_no company_no", {"po_no": 1}, po_hdr=orders
    ) == [(1, "C2")]


def test_first_incremental_run_publishes_all_documents(run):
    vouchers = rows(
        "voucher_no date_last_modified",
        (1, "2020-02-01"),
        (2,),
        date_created="2020-02-01",
    )
    assert run(
        "incremental_feed_run", "document_id", {"feeds": "vouchers"}, apinv_hdr=vouchers
    ) == [("1",), ("2",)]


def test_frequent_items_has_no_false_negatives_at_low_support(run):
    lines = [{"inv_mast_uid": item} for item in range(20_000)]
    assert run(
        "frequent_purchase_items", options={"share": 0.00005}, po_line=lines
    ) == [(item, 1, 20_000) for item in range(20_000)]


def test_delta_reports_deletions_and_new_invoice_matches_and_is_empty_on_rerun(
    run, tmp_path
):
    def run_delta(receipts, invoiced_receipts=()):
        lines = rows(
            "receipt_number date_last_modified",
            *receipts,
            po_line_number=4,
            po_number=1,
            inv_mast_uid=1,
            qty_received=1,
            date_last_modified=BEFORE_CUT,
            **ACTIVE_ROW_DEFAULTS,
        )
        invoice_lines = rows(
            "receipt_number",
            *invoiced_receipts,
            po_line_number=4,
            quantity_invoiced=1,
            row_status_flag=1,
        )
        tables = {"receipt_line": lines, "apinv_line": invoice_lines}
        tables |= {"po_hdr": [{"po_no": 1}], "inv_mast": [{"inv_mast_uid": 1}]}
        return run(
            "receipt_feed_delta",
            options={"output": str(tmp_path), "since": CUT},
            **tables,
        )

    assert len(run_delta([(1,), (2,), (3,)])) == 3
    updated_inputs = [(1,), (3,), (4, CUT)], [(3,)]
    assert run_delta(*updated_inputs) == [
        (2, "removed", [4], True),
        (3, "changed", [4], True),
        (4, "added", [4], False),
    ]
    documents, removals = (
        read_json_lines(tmp_path / "batch-00000002" / subdir)
        for subdir in ("documents", "removals")
    )
    assert {
        doc["receipt_number"]: doc["lines"][0]["vouch_complete"] for doc in documents
    } == {3: "Y", 4: None}
    assert removals == [{"receipt_number": 2}]
    assert (
        run_delta(*updated_inputs) == [] and not (tmp_path / "batch-00000003").exists()
    )
