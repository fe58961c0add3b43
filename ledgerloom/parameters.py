"""Job parameter validation. Invalid values are rejected before any data is read or written."""

import inspect
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import UTC, date, datetime, time

type Moment = str | date | datetime


class ParameterError(ValueError):
    """Raised when a job parameter is invalid."""


def parse_timestamp(value: Moment) -> datetime:
    """Parse an ISO 8601 date or timestamp into a naive UTC datetime. A date without a time defaults to midnight."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value.strip())
        except ValueError:
            raise ParameterError(
                f"Expected an ISO 8601 date or time, got {value!r}"
            ) from None
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, date):
        return datetime.combine(value, time.min)
    raise ParameterError(f"Expected a date or time, got {value!r}")


def parse_integer(value: int | str, name: str) -> int:
    """Parse an integer from an ``int`` or an optionally signed string of ASCII digits."""
    if not re.fullmatch(r"[+-]?[0-9]+", str(value).strip()):
        raise ParameterError(f"{name} must be an integer, got {value!r}")
    return int(value)


def select_names(
    names: Iterable[str] | None, valid_names: Collection[str], label: str
) -> list[str]:
    """Validate and deduplicate the requested names. ``None`` selects all valid names."""
    selected = (
        [names]
        if isinstance(names, str)
        else list(dict.fromkeys(valid_names if names is None else names))
    )
    if not selected or any(name not in valid_names for name in selected):
        raise ParameterError(
            f"Expected at least one {label} out of {', '.join(valid_names)}, got {selected}"
        )
    return selected


def require_known_options(function: Callable, options: Mapping[str, object]) -> None:
    """Raise ``ParameterError`` if ``options`` contains an argument that ``function`` does not accept."""
    try:
        inspect.signature(function).bind_partial(**options)
    except TypeError as error:
        raise ParameterError(f"{function.__name__} {error}") from None


def require_mandatory_options(
    function: Callable, options: Mapping[str, object]
) -> None:
    """Raise ``ParameterError`` if ``options`` omits a required keyword-only parameter of ``function``."""
    for name, parameter in inspect.signature(function).parameters.items():
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.default is parameter.empty
            and name not in options
        ):
            raise ParameterError(f"{function.__name__} needs a value for {name}")


def require_text(value: str, name: str) -> str:
    """Return ``value`` if it is a non-blank string, otherwise raise ``ParameterError``."""
    if not isinstance(value, str) or not value.strip():
        raise ParameterError(f"{name} must not be blank, got {value!r}")
    return value
