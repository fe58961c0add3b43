"""Field definitions for staged orders, shared by validation, the staging schema and the export files."""

from dataclasses import dataclass
from enum import Enum, auto

STAGED_NUMBER_TYPE = "decimal(18,2)"


class FieldKind(Enum):
    """The logical type of a field. Dates and prices are staged as raw text and formatted on export."""

    TEXT = auto()
    NUMBER = auto()
    DATE = auto()
    PRICE = auto()


@dataclass(frozen=True)
class Field:
    """The definition of a staging column.

    Attributes:
        width: Maximum number of characters that intake accepts.
        required: Whether an empty value causes the request to be rejected.
        ignored: Whether intake ignores the value in the request.
        default: Value staged in place of an empty one.
        sent_as: JSON key, if it differs from the name in camel case.
        pad_to: Length to which the export zero-pads a non-empty value.
        cut_to: Length to which the export truncates the value.
    """

    name: str
    kind: FieldKind
    width: int | None = None
    required: bool = False
    ignored: bool = False
    default: str | None = None
    sent_as: str | None = None
    pad_to: int | None = None
    cut_to: int | None = None

    @property
    def json_key(self) -> str:
        """The key of this field in the request payload."""
        first, *rest = self.name.split("_")
        return self.sent_as or first + "".join(word.capitalize() for word in rest)

    @property
    def data_type(self) -> str:
        """The Spark type of the staging column."""
        return STAGED_NUMBER_TYPE if self.kind is FieldKind.NUMBER else "string"


type Layout = tuple[Field, ...]


def _text_field(name: str, width: int, **options) -> Field:
    return Field(name, FieldKind.TEXT, width, **options)


def _number_field(name: str, **options) -> Field:
    return Field(name, FieldKind.NUMBER, **options)


def _date_field(name: str, **options) -> Field:
    return Field(name, FieldKind.DATE, 8, **options)


def _price_field(name: str) -> Field:
    return Field(name, FieldKind.PRICE, 255)


# The 50 fields of the ERP's order header import format, in file order.
HEADER_LAYOUT: Layout = (
    _text_field("import_set_no", 8, ignored=True, pad_to=4),
    _number_field("customer_id", required=True),
    _text_field("customer_name", 50),
    _text_field("company_id", 8, required=True),
    _number_field("sales_location_id", required=True),
    _text_field("customer_po_number", 50),
    _text_field("contact_id", 16),
    _text_field("contact_name", 50),
    _text_field("taker", 30, default="API"),
    _text_field("job_name", 40),
    _date_field("order_date"),
    _date_field("requested_date", sent_as="requiredDate"),
    _text_field("quote", 1),
    _text_field("approved", 1, default="N"),
    _number_field("ship_to_id", required=True),
    _text_field("ship_to_name", 50),
    _text_field("ship_to_address_1", 50),
    _text_field("ship_to_address_2", 50),
    _text_field("ship_to_city", 50),
    _text_field("ship_to_state", 50),
    _text_field("ship_to_zip_code", 10),
    _text_field("ship_to_country", 50),
    _number_field("source_location_id"),
    _number_field("carrier_id"),
    _text_field("carrier_name", 50),
    _text_field("route", 255),
    _text_field("packing_basis", 16),
    _text_field("delivery_instructions", 255),
    _text_field("terms", 2),
    _text_field("terms_desc", 20),
    _text_field("will_call", 1),
    _text_field("class_1", 8),
    _text_field("class_2", 8),
    _text_field("class_3", 8),
    _text_field("class_4", 8),
    _text_field("class_5", 8),
    _text_field("rma_flag", 1),
    _text_field("freight_code", 30),
    _text_field("third_party_billing_flag_desc", 40),
    _text_field("capture_usage_default", 1),
    _text_field("allocate", 1),
    _text_field("contract_number", 255),
    _text_field("invoice_batch_number", 255),
    _text_field("ship_to_email_address", 255),
    _text_field("set_invoice_exchange_rate_source_desc", 40),
    _text_field("ship_to_phone", 20),
    _text_field("currency_id", 255),
    _text_field("apply_builder_allowance_flag", 1),
    _date_field("quote_expiration_date"),
    _date_field("promise_date"),
)

# The 32 fields of the ERP's order line import format, in file order.
LINE: Layout = (
    _text_field("import_set_number", 8, ignored=True, sent_as="importSetNo", pad_to=4),
    _number_field("line_no", ignored=True),
    _text_field("item_id", 40, required=True),
    _number_field("unit_quantity", required=True),
    _text_field("unit_of_measure", 8, required=True),
    _price_field("unit_price"),
    _text_field("extended_description", 255),
    _number_field("source_location_id"),
    _number_field("ship_location_id"),
    _text_field("product_group_id", 8),
    _number_field("supplier_id"),
    _text_field("supplier_name", 50),
    _date_field("required_date"),
    _date_field("expedite_date"),
    _text_field("will_call", 1),
    _text_field("tax_item", 1),
    _text_field("ok_to_interchange", 1),
    _text_field("pricing_unit", 8),
    _price_field("commission_cost"),
    _price_field("other_cost"),
    _price_field("po_cost"),
    _text_field("disposition", 1),
    _text_field("scheduled", 1),
    _text_field("manual_price_override", 1),
    _text_field("commission_cost_edited", 1),
    _text_field("other_cost_edited", 1),
    _text_field("capture_usage", 1),
    _text_field("tag_and_hold_class_id", 8),
    _text_field("contract_bin_id", 8, ignored=True),
    _text_field("contract_no", 8),
    _number_field("allocation_qty"),
    _date_field("promise_date"),
)


def _to_ddl(layout: Layout) -> str:
    return ", ".join(f"{field.name} {field.data_type}" for field in layout)


# Lines are nested in the import set's row, so readers never see a header without its lines.
STAGED_SET_SCHEMA = f"{_to_ddl(HEADER_LAYOUT)}, exported string, order_lines array<struct<{_to_ddl(LINE)}>>"
