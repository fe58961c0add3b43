"""Order parsing for JSON request payloads. Malformed JSON yields null instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    lit,
    map_filter,
    schema_of_variant,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import record
from ledgerloom.functions.numbers import format_double

# Keep the last value of a duplicate JSON key. Spark only exposes this as a session config, so these settings must be
# active whenever a job evaluates expressions built by this module.
PARSING_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Any part of an order whose JSON type does not match this schema is read as null.
_ORDER_SCHEMA = "struct<header map<string, variant>, lines array<map<string, variant>>>"


def parse_raw_orders(requests: DataFrame) -> DataFrame:
    """Add ``orders``, parsed from the ``payload``'s non-empty ``orders`` array or else its top-level header and lines.

    Headers and lines are maps from key to variant. ``orders`` is null if the payload contains no order.
    """
    # Spark ignores text after the first JSON value. Wrap the payload in an array with a sentinel to reject such text.
    sentinel = xxhash64("payload")
    wrapped = concat(lit("["), "payload", lit(","), sentinel, lit("]"))
    parsed = requests.withColumn("_json", try_parse_json(wrapped)).withColumns(
        {
            "_whole": try_variant_get("_json", "$[1]", "bigint") == sentinel,
            "_batch": try_variant_get(
                "_json", "$[0].orders", f"array<{_ORDER_SCHEMA}>"
            ),
            "_single": try_variant_get("_json", "$[0]", _ORDER_SCHEMA),
        }
    )
    has_header = col("_single.header").isNotNull() | (
        try_variant_get("_json", "$[0].header", "string") != ""
    )
    orders = when(array_size("_batch") > 0, col("_batch")).when(
        has_header & col("_single.lines").isNotNull(), array("_single")
    )
    return parsed.select(*requests.columns, when(col("_whole"), orders).alias("orders"))


def variant_to_text(value: Column) -> Column:
    """Convert a variant to text.

    Strings are unchanged, numbers use their shortest plain form, and JSON null becomes ``''``. Other types yield null.
    """
    variant_type = schema_of_variant(value)
    return (
        when(
            variant_type.isin("STRING", "BIGINT") | variant_type.startswith("DECIMAL"),
            value.try_cast("string"),
        )
        .when(variant_type == "DOUBLE", format_double(value.try_cast("double")))
        .when(variant_type == "VOID", "")
    )


def filled_values(sent: Column) -> Column:
    """Apply ``variant_to_text`` to a header or line map, dropping keys whose value is JSON null or ``""``."""
    text_values = transform_values(sent, lambda _, value: variant_to_text(value))
    return map_filter(text_values, lambda _, text: ~text.eqNullSafe(""))


def parse_orders(requests: DataFrame) -> DataFrame:
    """Parse orders with ``parse_raw_orders`` and apply ``filled_values`` to each header and line."""
    return parse_raw_orders(requests).withColumn(
        "orders",
        transform(
            "orders",
            lambda order: when(
                order.isNotNull(),
                record(
                    header=filled_values(order["header"]),
                    lines=transform(order["lines"], filled_values),
                ),
            ),
        ),
    )
