"""Helpers for history strings: delimited lists of a player's recent values, newest first."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName
from pitchframe.functions.missing import NOT_AVAILABLE, nullify_nan

SEPARATOR = ", "
_BIGINT_LIMIT = 2.0**63


def whole_euros(amount: Column) -> Column:
    """Round an amount down and format it without scientific notation such as ``1.8E8``."""
    fits_bigint = F.abs(amount) < _BIGINT_LIMIT
    return F.when(fits_bigint, F.floor(amount).cast("string")).when(
        ~fits_bigint, F.format_string("%.0f", amount)
    )


def as_text(value: Column) -> Column:
    """Cast a value to string using Spark's default formatting."""
    return value.cast("string")


def format_history(
    values: ColumnOrName, formatter: Callable[[Column], Column] = as_text
) -> Column:
    """Join an array into a history string, writing nulls as ``N/A``."""
    return F.array_join(F.transform(values, formatter), SEPARATOR, NOT_AVAILABLE)


def largest_in_history(history: ColumnOrName) -> Column:
    """Return the maximum value in a history string, or null if any entry is non-numeric."""
    entries = F.split(history, SEPARATOR)
    numbers = F.transform(entries, lambda entry: nullify_nan(entry.try_cast("double")))
    return F.when(F.forall(numbers, F.isnotnull), F.array_max(numbers))
