"""Constants and column expressions for the ERP's flags and integer codes."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from ledgerloom.functions.columns import ColumnOrName, column, decode
from ledgerloom.functions.text import id_to_string

# Maps ERP currency IDs to ISO 4217 codes.
CURRENCY_CODES = {1: "CAD", 3: "USD", 4: "EUR", 6: "CNY"}
HOME_CURRENCY_ID = 1

# Transmission method code for electronic payments.
ELECTRONIC_TRANSMISSION = 2694

# Row status code for deleted invoice lines.
DELETED_ROW_STATUS = 700


def is_set(flag: ColumnOrName) -> Column:
    """Return whether a flag is exactly ``Y``. The result is never null."""
    return column(flag).eqNullSafe("Y")


def none_set(*flags: ColumnOrName) -> Column:
    """Return whether none of the flags is ``Y``. The result is never null."""
    return reduce(and_, [~is_set(flag) for flag in flags])


def currency_code(
    currency_id: ColumnOrName, known_ids: Iterable[int] = tuple(CURRENCY_CODES)
) -> Column:
    """Map a currency ID to its ISO code, or null if the ID is not in ``known_ids``."""
    return decode(
        currency_id, {known_id: CURRENCY_CODES[known_id] for known_id in known_ids}
    )


def currency_code_or_id(currency_id: ColumnOrName) -> Column:
    """Map a currency ID to its ISO code, falling back to the ID as a string. ID 0 maps to null."""
    return coalesce(currency_code(currency_id), id_to_string(currency_id))


def is_electronic(transmission_method: ColumnOrName) -> Column:
    """Return whether a payment was sent electronically. The result is never null."""
    return column(transmission_method).eqNullSafe(ELECTRONIC_TRANSMISSION)


def payment_method(electronic: Column) -> Column:
    """Return the payment method label used in the feeds."""
    return when(electronic, "ACH/EFT").otherwise("Cheque")
