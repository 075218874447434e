"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.columns import ColumnOrName, as_column


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Null maps to the lower bound."""
    return F.least(F.greatest(as_column(value), F.lit(lower)), F.lit(upper))


def round_for_comparison(value: ColumnOrName, decimals: int) -> Column:
    """Round a value so that floating-point error does not affect equality comparisons."""
    return F.rint(as_column(value) * 10.0**decimals) / 10.0**decimals


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 for null inputs or a zero denominator."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def deterministic_uniform(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across retries, file layouts and cluster sizes.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53
