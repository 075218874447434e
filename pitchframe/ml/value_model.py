"""A regression model that predicts a player's market value."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.missing import NOT_AVAILABLE, nullify_nan
from pitchframe.ml.preparation import fit_standardizer
from pitchframe.operators.market import MARKET_VALUE_COLUMN

_NUMERIC_FEATURES = [
    "age",
    "age_squared",
    "height",
    "log_fee",
    "only_free_moves",
    "has_fee",
]
_SOFT_CLIPPED_FEATURES = ["age", "height", "log_fee"]
_CATEGORICAL_FEATURES = ["sub_position", "country_of_citizenship"]
# Categories are hashed into a fixed number of columns, regardless of cardinality.
_CATEGORY_COLUMNS = 1024
_RIDGE_PENALTY = 0.05


def _soft_clip_sql(name: str, center: float, scale: float) -> str:
    """Return SQL for a feature's deviation from ``center``, saturating smoothly beyond ``scale``."""
    return f"atan(({name} - {center!r}D) / {scale!r}D)"


def fit_soft_clipping(train_df: DataFrame) -> SQLTransformer:
    """Fit a monotonic transform that limits the influence of outliers without dropping them.

    Each feature is centered on its median and stays nearly linear within the interquartile range.
    """
    quartile_exprs = (
        F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in _SOFT_CLIPPED_FEATURES
    )
    clipped_exprs = {}
    for name, quartiles in zip(
        _SOFT_CLIPPED_FEATURES, train_df.agg(*quartile_exprs).first(), strict=True
    ):
        q1, median, q3 = (
            quartiles if quartiles and all(map(math.isfinite, quartiles)) else (0, 0, 0)
        )
        clipped_exprs[name] = _soft_clip_sql(
            name, float(median), 3.0 * (q3 - q1) or 1.0
        )
    clipped_exprs["age_squared"] = f"pow({clipped_exprs['age']}, 2)"
    columns = ", ".join(f"{expr} AS {name}" for name, expr in clipped_exprs.items())
    statement = f"SELECT * EXCEPT ({', '.join(_SOFT_CLIPPED_FEATURES)}), {columns} FROM __THIS__"
    return SQLTransformer(statement=statement)


def build_value_features(players: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build the features and ``log_value`` label for players with a positive market value."""
    max_fee = F.max(nullify_nan("transfer_fee")).alias("fee")
    valued_players_df = players.filter(F.col(MARKET_VALUE_COLUMN) > 0)
    fee = F.col("fee")
    return valued_players_df.join(
        transfers.groupBy("player_id").agg(max_fee), "player_id", "left"
    ).select(
        "player_id",
        MARKET_VALUE_COLUMN,
        F.log(MARKET_VALUE_COLUMN).alias("log_value"),
        "age",
        F.col("height_in_cm").alias("height"),
        F.when(fee != 0, F.asinh(fee)).alias("log_fee"),
        fee.eqNullSafe(0).cast("int").alias("only_free_moves"),
        fee.isNotNull().cast("int").alias("has_fee"),
        *(
            F.coalesce(name, F.lit(NOT_AVAILABLE)).alias(name)
            for name in _CATEGORICAL_FEATURES
        ),
    )


def fit_value_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log market value. The model adds ``predicted_value`` in euros.

    The regression is solved in a single pass. Predictions are clipped to the range of the training
    labels, and are null if there are no labels.
    """
    min_label, max_label = train_df.agg(F.min("log_value"), F.max("log_value")).first()
    if min_label is None:
        return PipelineModel([_build_prediction_stage("CAST(NULL AS DOUBLE)")])
    clipping_stage = fit_soft_clipping(train_df)
    feature_stages = [
        clipping_stage,
        fit_standardizer(clipping_stage.transform(train_df), _NUMERIC_FEATURES),
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES,
            outputCol="hashed",
            numFeatures=_CATEGORY_COLUMNS,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
    ]
    regression = LinearRegression(
        labelCol="log_value", regParam=_RIDGE_PENALTY, solver="normal"
    )
    regression_model = regression.fit(PipelineModel(feature_stages).transform(train_df))
    prediction_stage = _build_prediction_stage(
        f"exp(least(greatest(prediction, {min_label!r}D), {max_label!r}D))"
    )
    return PipelineModel([*feature_stages, regression_model, prediction_stage])


def _build_prediction_stage(value_sql: str) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, {value_sql} AS predicted_value FROM __THIS__"
    )
