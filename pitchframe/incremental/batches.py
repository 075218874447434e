"""Split a backlog into batches for incremental loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.dates import timestamp_literal

_QUANTILE_ACCURACY = 100


def batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Assign each row a zero-based batch number, using quantiles for roughly equal batch sizes.

    ``arrival_col`` must be a non-null integer or timestamp column.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    fractions = [batch_id / num_batches for batch_id in range(num_batches)]
    quantiles = (
        df.agg(F.percentile_approx(arrival_col, fractions, _QUANTILE_ACCURACY)).first()[
            0
        ]
        or []
    )
    bounds = [
        F.lit(start) if isinstance(start, int) else timestamp_literal(start)
        for start in quantiles[1:]
    ]
    return sum(
        ((F.col(arrival_col) >= bound).cast("int") for bound in bounds), start=F.lit(0)
    )


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per :func:`batch_number`, in batch order."""
    batch_col = batch_number(df, arrival_col, num_batches)
    return [df.filter(batch_col == batch_id) for batch_id in range(num_batches)]
