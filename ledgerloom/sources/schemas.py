"""Spark DDL schemas for the ERP extracts. Flags are strings; timestamps are UTC, stored as ``timestamp_ntz``."""

from ledgerloom.orders.layouts import STAGED_SET_SCHEMA

PO_HDR = """
    po_no bigint, company_no string, vendor_id bigint, location_id bigint, requested_by bigint,
    order_date timestamp_ntz, date_due timestamp_ntz, delete_flag string, closed_flag string, terms string,
    po_desc string, date_created timestamp_ntz, date_last_modified timestamp_ntz, currency_id int,
    external_po_no string,
    notes array<struct<note_id bigint, topic string, note string, date_created timestamp_ntz>>
"""

PO_LINE = """
    po_no bigint, company_no string, line_no int, item_id string, item_desc string, inv_mast_uid bigint,
    qty_ordered decimal(19,4), qty_received decimal(19,4), qty_to_vouch decimal(19,4), unit_price decimal(19,4),
    unit_of_measure string, unit_size decimal(19,4), unit_quantity decimal(19,4), pricing_unit string,
    pricing_unit_size decimal(19,4), mfg_part_no string, delete_flag string, complete string,
    vouch_completed string, cancel_flag string, closed_flag string, date_last_modified timestamp_ntz
"""

RECEIPT_LINE = """
    receipt_number bigint, po_line_number int, po_number bigint, currency_id int, approved string,
    delete_flag string, date_created timestamp_ntz, date_last_modified timestamp_ntz, inv_mast_uid bigint,
    qty_received decimal(19,4), unit_size decimal(19,4), unit_of_measure string, unit_cost decimal(19,4),
    extended_cost decimal(19,4), pricing_unit string, pricing_unit_size decimal(19,4), vouch_complete string
"""

APINV_HDR = """
    voucher_no bigint, vendor_id bigint, company_no string, branch_id string, po_no bigint, invoice_no string,
    invoice_date timestamp_ntz, home_currency_amt decimal(19,4), invoice_amount decimal(19,4), currency_id int,
    exchange_rate decimal(19,9), period int, year_for_period int, disputed_flag string,
    freight_amount decimal(19,4), terms_amount_taken decimal(19,4), amount_paid decimal(19,4),
    iva_withheld_amount decimal(19,4), iva_terms_amount_taken decimal(19,4), paid_in_full string, approved string,
    reverse_flag string, date_created timestamp_ntz, date_last_modified timestamp_ntz, voucher_ref_inv_no string,
    ap_account_no string, cash_account_no string,
    charges array<struct<company_id string, purchase_acct_no string, purchase_desc string,
                         purchase_amt decimal(19,4), disputed_flag string>>,
    vat array<struct<vat_code_uid bigint, tax_amt decimal(19,4), disputed_flag string>>
"""

APINV_LINE = """
    voucher_no bigint, company_no string, purchase_account string, item_id string, description string,
    quantity decimal(19,4), unit_price decimal(19,4), purchase_amount decimal(19,4), disputed_flag string,
    disputed_amt decimal(19,4), freight_amount decimal(19,4), freight_amount_display decimal(19,4),
    receipt_number bigint, po_line_number int, quantity_invoiced decimal(19,4), reconciled_flag string,
    row_status_flag int
"""

PAYMENT_DETAIL = """
    voucher_no bigint, amount_paid decimal(19,4), terms_amount_taken decimal(19,4), check_no string, bank_no bigint,
    company_no string, check_date timestamp_ntz, transmission_method int, void string, check_amount decimal(19,4),
    cleared_bank string, date_last_modified timestamp_ntz
"""

VENDOR_MASTER = """
    vendor_id bigint, company_id string, vendor_name string, ap_account_no string, default_purch_acct_no string,
    default_terms_id string, currency_id int, date_last_modified timestamp_ntz,
    address struct<mail_address1 string, mail_address2 string, mail_city string, mail_state string,
                   mail_postal_code string, mail_country string, central_phone_number string,
                   central_fax_number string, email_address string, delete_flag string>
"""

INV_MAST = """
    inv_mast_uid bigint, item_id string, item_desc string, delete_flag string, weight decimal(19,4),
    net_weight decimal(19,4), inactive string, default_sales_discount_group string, extended_desc string,
    keywords string, base_unit string, commodity_code string, length decimal(19,4), width decimal(19,4),
    height decimal(19,4), locations array<struct<location_id bigint, gl_account_no string>>
"""

OE_ORDER_LINE = """
    order_no bigint, line_no int, customer_id bigint, order_date timestamp_ntz, ship2_name string, ship2_add1 string,
    po_no string, job_price_hdr_uid bigint, delete_flag string, completed string, company_id string,
    date_created timestamp_ntz, po_no_append string, location_id bigint, carrier_id bigint, address_id bigint,
    taker string, job_name string, approved string, cancel_flag string, promise_date timestamp_ntz, ups_code string,
    expedite_date timestamp_ntz, validation_status string, inv_mast_uid bigint, qty_ordered decimal(19,4),
    line_delete_flag string, customer_part_number string, complete string, disposition string,
    qty_allocated decimal(19,4), qty_on_pick_tickets decimal(19,4), qty_invoiced decimal(19,4),
    required_date timestamp_ntz, unit_size decimal(19,4), unit_quantity decimal(19,4), line_cancel_flag string,
    qty_canceled decimal(19,4)
"""

ERP_SETUP = """
    setup_uid bigint, kind string, company_no string, terms_id string, terms_desc string, discount_pct decimal(19,4),
    discount_days int, net_days int, day_of_month int, terms_day_of_month int, months int, terms_months int,
    contact_id bigint, first_name string, last_name string, chart_of_accts_uid bigint, account_no string,
    vat_code_uid bigint, vat_cd string, description string, location_id bigint, default_branch_id string,
    from_currency_id int, to_currency_id int, exchange_rate decimal(19,9), exchange_date timestamp_ntz,
    year_for_period int, period int, period_closed string, beginning_date timestamp_ntz, ending_date timestamp_ntz,
    adjustment_period_flag string, date_last_modified timestamp_ntz
"""

# Supplier invoice details for each receipt line. Extracts include these columns in apinv_line. The database stores them
# in a table with no join key to voucher lines, so database pulls expose them as a separate table.
VENDOR_INVOICE_LINE = """
    receipt_number bigint, po_line_number int, quantity_invoiced decimal(19,4), reconciled_flag string,
    row_status_flag int
"""

ORDERS_RECEIVED = (
    "id bigint, payload string, processed boolean, created_at timestamp_ntz"
)

# Tables extracted from the ERP.
EXTRACT_SCHEMAS = {
    "po_hdr": PO_HDR,
    "po_line": PO_LINE,
    "receipt_line": RECEIPT_LINE,
    "apinv_hdr": APINV_HDR,
    "apinv_line": APINV_LINE,
    "payment_detail": PAYMENT_DETAIL,
    "vendor_master": VENDOR_MASTER,
    "inv_mast": INV_MAST,
    "oe_order_line": OE_ORDER_LINE,
    "erp_setup": ERP_SETUP,
}

SCHEMAS = EXTRACT_SCHEMAS | {
    "vendor_invoice_line": VENDOR_INVOICE_LINE,
    "staged_orders": STAGED_SET_SCHEMA,
    "orders_received": ORDERS_RECEIVED,
}

# erp_setup is a union of seven small tables. This maps each ``kind`` to the columns it populates.
SETUP_COLUMNS = {
    "terms": (
        "terms_id",
        "terms_desc",
        "discount_pct",
        "discount_days",
        "net_days",
        "day_of_month",
        "terms_day_of_month",
        "months",
        "terms_months",
        "date_last_modified",
    ),
    "contact": ("contact_id", "first_name", "last_name"),
    "account": ("chart_of_accts_uid", "account_no", "company_no"),
    "vat_code": ("vat_code_uid", "vat_cd", "description", "chart_of_accts_uid"),
    "location": ("location_id", "company_no", "default_branch_id"),
    "exchange_rate": (
        "from_currency_id",
        "to_currency_id",
        "exchange_rate",
        "exchange_date",
    ),
    "period": (
        "company_no",
        "period",
        "year_for_period",
        "period_closed",
        "date_last_modified",
        "beginning_date",
        "ending_date",
        "adjustment_period_flag",
    ),
}
