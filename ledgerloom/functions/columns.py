"""Helper functions for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    create_map,
    lit,
    struct,
    transform,
    try_element_at,
)

type ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names, in the given order."""
    return struct(*[column(value).alias(name) for name, value in fields.items()])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it several times."""
    return transform(array(value), lambda x: func(x))[0]


def null_to_empty_array(array_col: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array_col, array())


def array_size_or_zero(array_col: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0))


def select_struct_fields(array_col: ColumnOrName, *names: str) -> Column:
    """Select the named fields from each struct in an array."""
    return transform(
        array_col, lambda element: record(**{name: element[name] for name in names})
    )


def decode(code: ColumnOrName, mapping: dict) -> Column:
    """Look up a code in a literal map, returning null if the key is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]),
        column(code),
    )
