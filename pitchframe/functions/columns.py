"""Helpers for column references and pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` from a column or its name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an external column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches the entire string, including any trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
