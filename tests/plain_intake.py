"""Pure-Python, row-by-row reference implementation of the intake rules, used to verify the Spark jobs."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from ledgerloom.functions.text import WHITE_SPACE
from ledgerloom.orders.layouts import HEADER_LAYOUT, LINE, Field, FieldKind, Layout
from tests.sample_data import read_table


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def is_empty(value) -> bool:
    return value is None or value == ""


def parse_orders(payload: str) -> list:
    try:
        body = json.loads(
            payload,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return []
    if not isinstance(body, dict):
        return []
    if isinstance(body.get("orders"), list) and body["orders"]:
        return body["orders"]
    return (
        [body]
        if not is_empty(body.get("header")) and isinstance(body.get("lines"), list)
        else []
    )


def _to_text(value: str | Decimal) -> str:
    return value if isinstance(value, str) else f"{value.normalize() + 0:f}"


def _parse_number(value: str | Decimal) -> Decimal | None:
    text = str(value).strip(WHITE_SPACE)
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        else None
    )


def _fits_field(value, field: Field) -> bool:
    if field.ignored or is_empty(value):
        return True
    if not isinstance(value, str | Decimal):
        return False
    if field.kind is FieldKind.NUMBER:
        number = _parse_number(value)
        return (
            not field.required
            if number is None
            else number.copy_abs() < Decimal("9999999999999999.995")
        )
    is_iso_date = field.kind is FieldKind.DATE and re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", _to_text(value)
    )
    return bool(is_iso_date) or len(_to_text(value)) <= field.width


def _missing_required_fields(record: dict, layout: Layout) -> str:
    return ", ".join(
        field.json_key
        for field in layout
        if field.required and is_empty(record.get(field.json_key))
    )


def _iter_errors(orders: list):
    if not orders:
        yield 1, None, None, None
    for order_pos, order in enumerate(orders, 1):
        if not isinstance(order, dict):
            yield 2, order_pos, None, None
        if not isinstance(order.get("header"), dict):
            yield 3, order_pos, None, None
        if missing := _missing_required_fields(order["header"], HEADER_LAYOUT):
            yield 4, order_pos, None, missing
        if not isinstance(order.get("lines"), list) or not order["lines"]:
            yield 5, order_pos, None, None
        lines = list(
            enumerate(
                (line if isinstance(line, dict) else {} for line in order["lines"]), 1
            )
        )
        unpriced_lines = ", ".join(
            str(line_no) for line_no, line in lines if is_empty(line.get("unitPrice"))
        )
        if unpriced_lines and is_empty(order["header"].get("contractNumber")):
            yield 6, order_pos, None, unpriced_lines
        yield from (
            (7, order_pos, line_no, _missing_required_fields(line, LINE))
            for line_no, line in lines
            if _missing_required_fields(line, LINE)
        )
    for order_pos, order in enumerate(orders, 1):
        records = [
            (order["header"], HEADER_LAYOUT),
            *[(line, LINE) for line in order["lines"]],
        ]
        if not all(
            _fits_field(record.get(field.json_key), field)
            for record, layout in records
            for field in layout
        ):
            yield 8, order_pos, None, None


def first_error(payload: str) -> tuple | None:
    """Return the first error as (code, order position, line number, missing values), or None if the payload is valid."""
    return next(_iter_errors(parse_orders(payload)), None)


def _to_staged_record(record: dict, layout: Layout) -> dict:
    def convert(value, field: Field):
        if field.ignored or is_empty(value):
            return field.default
        if field.kind is not FieldKind.NUMBER:
            return _to_text(value)
        return (
            None
            if _parse_number(value) is None
            else _parse_number(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    return {field.name: convert(record.get(field.json_key), field) for field in layout}


def build_staged_sets(requests: list[dict], last_set_number: int) -> list[dict]:
    """Return the import sets that intake should stage, ordered by set number."""
    staged_sets = []
    for request in sorted(requests, key=lambda row: row["id"]):
        if request["processed"] or first_error(request["payload"]):
            continue
        for order_pos, order in enumerate(parse_orders(request["payload"]), 1):
            set_number = str(last_set_number + len(staged_sets) + 1)
            lines = [
                _to_staged_record(line, LINE)
                | {"import_set_number": set_number, "line_no": line_no}
                for line_no, line in enumerate(order["lines"], 1)
            ]
            lineage = {
                "payload_id": request["id"],
                "order_pos": order_pos,
                "file_name": None,
                "staged_by": None,
            }
            staged_sets.append(
                _to_staged_record(order["header"], HEADER_LAYOUT)
                | {"import_set_no": set_number, "exported": None, "order_lines": lines}
                | lineage
            )
    return staged_sets


def expected_staged_sets(folder: str) -> list[dict]:
    """Return the import sets that intake should stage for a folder of sample tables."""
    set_numbers = [row["import_set_no"] for row in read_table(folder, "staged_orders")]
    last_set_number = max(
        (int(number) for number in set_numbers if re.fullmatch("[0-9]+", number)),
        default=0,
    )
    return build_staged_sets(read_table(folder, "orders_received"), last_set_number)


def expected_acknowledgements(folder: str) -> list[tuple]:
    """Return the acknowledgements that intake should produce for a folder of sample tables."""
    return [
        (
            row["payload_id"],
            row["order_pos"],
            row["import_set_no"],
            len(row["order_lines"]),
            row["job_name"],
        )
        for row in expected_staged_sets(folder)
    ]
