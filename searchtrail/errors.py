"""Exceptions that jobs raise before writing any output."""

from collections.abc import Sequence


class SearchTrailError(Exception):
    """Base class for all searchtrail exceptions."""


class InvalidArgumentError(SearchTrailError, ValueError):
    """A path, event name, target list or other argument is invalid."""


class SchemaError(SearchTrailError, ValueError):
    """An input table is missing a column or has a column of the wrong type."""


class DataQualityError(SearchTrailError):
    """The logs failed a required data quality check."""


class ConcurrentWriteError(SearchTrailError):
    """Another writer committed to the same store first."""


def require_one_of(value: object, allowed: Sequence[str], label: str) -> None:
    """Raise ``InvalidArgumentError`` if ``value`` is not in ``allowed``."""
    if value not in allowed:
        raise InvalidArgumentError(
            f"unknown {label} {value!r}; expected one of {', '.join(allowed)}"
        )
