"""Exact descriptive statistics computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import quoted
from pitchframe.operators.relational import skew_safe_join
from pitchframe.operators.timeline import Timeline

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count the occurrences of each combination of non-null values."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias(count_col))
    )


def _cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their counts and cumulative count (``reached``)."""
    grouped = df.dropna(subset=list(group_cols)).groupBy(
        *group_cols, F.col(value_col).alias("value")
    )
    counts = grouped.agg(F.count("*").alias("rows"), F.count(value_col).alias("values"))
    timeline = Timeline.materialized(counts, group_cols, ["value"])
    return timeline.running_totals({"reached": F.col("values")})


def _summarize(
    cumulative_counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    group_sizes = cumulative_counts.groupBy(*group_cols).agg(
        F.sum("values").alias("value_count")
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (F.col("value_count") - 1)
        lower, upper = (
            F.min(F.when(F.col("reached") > index, F.col("value"))).cast("double")
            for index in (F.floor(rank), F.ceil(rank))
        )
        return lower + (rank - F.floor(rank)) * (upper - lower)

    total = F.sum(F.col("value").cast("double") * F.col("values"))
    return (
        skew_safe_join(cumulative_counts, group_sizes, group_cols)
        .groupBy(*group_cols, "value_count")
        .agg(
            F.sum("rows").alias("row_count"),
            F.try_divide(total, "value_count").alias("mean"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def summarize_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and quantiles for each non-null group.

    Spark's ``median`` holds all of a group's distinct values in one aggregation buffer. To avoid
    that, values are counted first and quantiles are interpolated using the cumulative counts.
    """
    return _summarize(
        _cumulative_counts(df, group_cols, value_col), group_cols, quantiles
    )


def compute_box_plot_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group, ignoring null keys and values."""
    cumulative_counts = _cumulative_counts(
        df.filter(F.col(value_col).isNotNull()), group_cols, value_col
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        skew_safe_join(
            cumulative_counts,
            _summarize(cumulative_counts, group_cols, QUARTILES),
            group_cols,
        )
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("values"))).alias(
                "outlier_count"
            ),
        )
    )


def compute_histogram(
    df: DataFrame, value_col: str, num_bins: int, count_col: str
) -> DataFrame:
    """Count integer values in equal-width bins from the minimum to the maximum, keeping empty bins.

    The last bin includes its upper edge. Bins are assigned with exact arithmetic to avoid rounding
    errors at the edges.
    """
    values = df.select(F.col(value_col).cast("decimal(20,0)").alias("value")).dropna()
    min_value, max_value = values.agg(F.min("value"), F.max("value")).first()
    if min_value == max_value:
        start = float(min_value or 0) - 0.5
        total_width = 1.0
        bin_index = F.lit(num_bins // 2)
    else:
        start = float(min_value)
        total_width = float(max_value - min_value)
        bin_index = F.call_function(
            "div", (F.col("value") - min_value) * num_bins, F.lit(max_value - min_value)
        )
    bin_counts = values.groupBy(
        F.least(bin_index + 1, F.lit(num_bins)).cast("int").alias("bin_no")
    ).count()
    count_map = bin_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("counts")
    )
    bin_no = F.col("bin_no")
    return (
        count_map.filter(F.size("counts") > 0)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins))))
        .select(
            bin_no,
            (start + (bin_no - 1) * total_width / num_bins).alias("lower_edge"),
            (start + bin_no * total_width / num_bins).alias("upper_edge"),
            F.zeroifnull(F.try_element_at("counts", bin_no)).alias(count_col),
        )
    )


def compute_correlation_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of variables where both are non-null.

    The correlation is null if either variable is constant over those rows.
    """

    def build_pair_stats(x_col: str, y_col: str) -> Column:
        both_not_null = f"{quoted(x_col)} IS NOT NULL AND {quoted(y_col)} IS NOT NULL"
        x, y = (
            f"if({both_not_null}, double({quoted(name)}), NULL)"
            for name in (x_col, y_col)
        )
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        correlation = f"if({has_variance}, {pearson}, NULL)"
        return F.expr(f"struct(count({x}) AS pair_count, {correlation} AS correlation)")

    # Sort each pair so (x, y) and (y, x) use the same aggregates, which Spark computes once.
    pairs = list(product(variables, repeat=2))
    cells = df.agg(
        F.array(*(build_pair_stats(*sorted(pair)) for pair in pairs)).alias("cells")
    )
    names = F.lit(list(variables))
    cell_index = F.col("pos")
    num_variables = len(variables)
    return cells.select(F.posexplode("cells")).select(
        names[(cell_index / num_variables).cast("int")].alias("variable_x"),
        names[cell_index % num_variables].alias("variable_y"),
        "col.*",
    )
