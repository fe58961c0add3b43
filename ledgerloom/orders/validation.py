"""Order request validation. All checks are row-level, so they need no shuffle and work on streaming DataFrames."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    printf,
    size,
    transform,
    when,
)

from ledgerloom.functions.columns import decode, record
from ledgerloom.functions.numbers import is_numeric, parse_decimal
from ledgerloom.functions.text import trim
from ledgerloom.orders.layouts import (
    HEADER_LAYOUT,
    LINE,
    STAGED_NUMBER_TYPE,
    FieldKind,
    Layout,
)
from ledgerloom.orders.payloads import parse_orders


class ErrorCode(IntEnum):
    """Reasons for rejecting a request, in the order they are checked."""

    NO_ORDER = 1
    NOT_AN_OBJECT = 2
    NO_HEADER = 3
    INCOMPLETE_HEADER = 4
    NO_LINES = 5
    UNPRICED_LINES = 6
    INCOMPLETE_LINE = 7
    VALUE_DOES_NOT_FIT = 8


# Message templates for the sender. The format arguments are the order position, line position and error detail.
ERROR_MESSAGES = {
    ErrorCode.NO_ORDER: "Request body must contain at least one order with header and lines",
    ErrorCode.NOT_AN_OBJECT: "Order %1$s must be an object",
    ErrorCode.NO_HEADER: "Order %1$s is missing a header object",
    ErrorCode.INCOMPLETE_HEADER: "Order %1$s header missing required field(s): %3$s",
    ErrorCode.NO_LINES: "Order %1$s must contain at least one line item",
    ErrorCode.UNPRICED_LINES: (
        "Order %1$s must include a contractNumber or unitPrice on all lines. Missing unitPrice on line(s): %3$s"
    ),
    ErrorCode.INCOMPLETE_LINE: "Order %1$s line %2$s missing required field(s): %3$s",
    ErrorCode.VALUE_DOES_NOT_FIT: "Order %1$s has a value that does not fit its column: %3$s",
}

ERROR_SCHEMA = (
    "error_no int, order_pos int, line_pos int, missing string, message string"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding its parsed ``orders`` if it is valid or its first ``error`` if not.

    One invalid order rejects the whole request. Exactly one of the two new columns is null.
    """
    first_finding = coalesce(
        when(col("orders").isNull(), _finding(ErrorCode.NO_ORDER)),
        _first(transform("orders", _check_structure)),
        _first(transform("orders", _check_values)),
    )
    validated = parse_orders(requests).withColumn("_finding", first_finding)
    finding = col("_finding")
    result = record(
        orders=when(finding.isNull(), col("orders")),
        error=when(finding.isNotNull(), _build_error(finding)),
    )
    # The generator blocks predicate pushdown. Without it, every filter on the result would parse the JSON again.
    return validated.select(*requests.columns, inline(array(result)))


def _finding(
    error_code: ErrorCode,
    order_index: Column | None = None,
    line_pos: Column | None = None,
    detail: Column | None = None,
) -> Column:
    return record(
        error_no=lit(error_code.value),
        order_pos=lit(order_index).cast("int") + 1,
        line_pos=lit(line_pos).cast("int"),
        detail=lit(detail).cast("string"),
    )


def _build_error(finding: Column) -> Column:
    error_no, order_pos, line_pos, detail = (
        finding[name] for name in ("error_no", "order_pos", "line_pos", "detail")
    )
    template = decode(
        error_no, {code.value: message for code, message in ERROR_MESSAGES.items()}
    )
    return record(
        error_no=error_no,
        order_pos=order_pos,
        line_pos=line_pos,
        missing=when(error_no != ErrorCode.VALUE_DOES_NOT_FIT.value, detail),
        message=printf(template, order_pos, line_pos, detail),
    )


def _first(candidates: Column) -> Column:
    return get(F.filter(candidates, lambda candidate: candidate.isNotNull()), 0)


def _is_key_missing(values: Column, key: str) -> Column:
    return values.isNull() | ~map_contains_key(values, key)


def _missing_keys(values: Column, layout: Layout) -> Column:
    required_keys = [field.json_key for field in layout if field.required]
    return concat_ws(
        ", ", *[when(_is_key_missing(values, key), key) for key in required_keys]
    )


def _check_structure(order: Column, index: Column) -> Column:
    header, lines = order["header"], order["lines"]

    def check_line(line: Column, line_index: Column) -> Column:
        missing_line_keys = _missing_keys(line, LINE)
        return when(
            missing_line_keys != "",
            _finding(
                ErrorCode.INCOMPLETE_LINE, index, line_index + 1, missing_line_keys
            ),
        )

    missing_header_keys = _missing_keys(header, HEADER_LAYOUT)
    unpriced_lines = array_join(
        transform(
            lines,
            lambda line, i: when(
                _is_key_missing(line, "unitPrice"), (i + 1).cast("string")
            ),
        ),
        ", ",
    )
    return (
        when(order.isNull(), _finding(ErrorCode.NOT_AN_OBJECT, index))
        .when(header.isNull(), _finding(ErrorCode.NO_HEADER, index))
        .when(
            missing_header_keys != "",
            _finding(ErrorCode.INCOMPLETE_HEADER, index, detail=missing_header_keys),
        )
        .when(lines.isNull() | (size(lines) == 0), _finding(ErrorCode.NO_LINES, index))
        .when(
            _is_key_missing(header, "contractNumber") & (unpriced_lines != ""),
            _finding(ErrorCode.UNPRICED_LINES, index, detail=unpriced_lines),
        )
        .otherwise(_first(transform(lines, check_line)))
    )


def _invalid_value_keys(values: Column, layout: Layout) -> Column:
    """Return the keys whose values cannot be staged. Only keys present in the payload are checked."""
    fields = [field for field in layout if not field.ignored]
    widths = {
        field.json_key: field.width for field in fields if field.width is not None
    }
    numeric_keys = [
        field.json_key for field in fields if field.kind is FieldKind.NUMBER
    ]
    date_keys = [field.json_key for field in fields if field.kind is FieldKind.DATE]
    required_keys = [field.json_key for field in fields if field.required]

    def is_invalid(key: Column, value: Column) -> Column:
        trimmed, width = trim(value), decode(key, widths)
        overflows = parse_decimal(trimmed, STAGED_NUMBER_TYPE).isNull()
        is_invalid_number = when(is_numeric(trimmed), overflows).otherwise(
            key.isin(required_keys)
        )
        is_iso_date = key.isin(date_keys) & value.rlike(
            r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
        )
        is_too_long = (length(value) > width) & ~is_iso_date
        return (
            when(key.isin(numeric_keys), value.isNull() | is_invalid_number)
            .when(value.isNull(), width.isNotNull())
            .otherwise(is_too_long.eqNullSafe(True))
        )

    return map_keys(map_filter(values, is_invalid))


def _check_values(order: Column, index: Column) -> Column:
    invalid_line_keys = flatten(
        transform(order["lines"], lambda line: _invalid_value_keys(line, LINE))
    )
    invalid_keys = concat(
        _invalid_value_keys(order["header"], HEADER_LAYOUT), invalid_line_keys
    )
    return get(
        transform(
            invalid_keys,
            lambda key: _finding(ErrorCode.VALUE_DOES_NOT_FIT, index, detail=key),
        ),
        0,
    )
