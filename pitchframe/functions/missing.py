"""Normalize missing values in source exports (NaN, empty strings and ``N/A``) to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"


def nullify_missing_text(text: ColumnOrName) -> Column:
    """Replace empty strings and ``N/A`` with null."""
    text = as_column(text)
    return F.when(~text.isin("", NOT_AVAILABLE), text)


def nullify_nan(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))
