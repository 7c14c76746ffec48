"""Ridge regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
    reg_param: float = 0.003,
) -> Column:
    """Regress ``label`` on ``features`` and return the prediction expression. Null features are treated as zero.

    Rows with a null label are ignored, and the prediction is zero if no rows remain. Coefficients are rounded to
    eight decimal places so that results do not depend on task completion order.
    """
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    train_df = df.where(label.isNotNull()).select(
        array_to_vector(F.array(*inputs)).alias("features"),
        label.alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    if train_df.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(
        solver="normal", regParam=reg_param, weightCol="weight"
    ).fit(train_df)
    terms = (
        value * round(float(coefficient), 8)
        for value, coefficient in zip(inputs, model.coefficients.toArray())
    )
    return sum(terms, F.lit(round(model.intercept, 8)))


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating nulls and negative values as zero."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def from_log_scale(log_value: Column) -> Column:
    """Invert :func:`log_scale`, clipping the result to the range of a bigint counter."""
    return F.least(F.expm1(F.greatest(log_value, F.lit(0.0))), F.lit(2.0**63))
