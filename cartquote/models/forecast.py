"""Forecasts of the discounts and deposits that will be quoted each day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import to_money, total_cents
from cartquote.models import DEFAULT_CUTOFF
from cartquote.plans.joins import join_with_zero_defaults
from cartquote.plans.pricing import Pricing
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Source, read_inputs

_DAYS_PER_YEAR = 365.25

# Enough yearly Fourier harmonics to capture a booking peak of about a month.
_HARMONICS = 10

# Huber threshold: days with a residual above this (about 10%) are progressively down-weighted.
_FULL_WEIGHT_ERROR = 0.1
_REWEIGHTINGS = 2

# Half-life of the sample weights, so that an old outlier date does not skew the trend.
_HALF_LIFE_DAYS = 2 * _DAYS_PER_YEAR

# A day without carts is zero-filled. It gets full weight once the decayed count of earlier active
# days reaches this value. An off-season therefore counts, but empty years after an outlier do not.
_ESTABLISHED_DAYS = 7

# L2 regularization strength in days of data, so its effect shrinks as the history grows.
_PRIOR_DAYS = 0.05


def forecast_daily_savings(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return actual and predicted daily discounts and deposits from ``cutoff`` to ``last_day``.

    Training uses only earlier days. Each series is a product of weekday, seasonality and trend,
    fitted with robust regression so that opening days and group bookings do not distort the
    seasonality.
    """
    daily_totals = materialize(
        Pricing(read_inputs(spark, source))
        .lines.groupBy(*named_columns(day="cart_day"))
        .agg(
            *named_columns(
                discount=total_cents("discount_amount"),
                deposit=total_cents("deposit_due"),
            )
        )
    )
    return forecast_daily_series(
        daily_totals, ["discount", "deposit"], cutoff, last_day
    ).selectExpr(
        "day AS forecast_day",
        f"{to_money('discount')} AS actual_discount",
        f"{to_money('deposit')} AS actual_deposit",
        "predicted_discount / 100 AS predicted_discount",
        "predicted_deposit / 100 AS predicted_deposit",
    )


def forecast_daily_series(
    daily_totals: DataFrame, target_cols: list[str], cutoff: date, last_day: date
) -> DataFrame:
    """Return each forecast ``day`` with every target column and its ``predicted_`` counterpart.

    ``daily_totals`` has at most one row per day; missing days are filled with 0. The same features
    are used for any history length, and regularization shrinks the coefficients that a short
    history cannot estimate.
    """
    cutoff_expr = f"DATE '{cutoff}'"
    first_day_expr = f"least(min(day), {cutoff_expr} - 1)"
    date_range = daily_totals.selectExpr(
        f"sequence({first_day_expr}, DATE '{last_day}', INTERVAL 1 DAY) AS days"
    )
    calendar = date_range.selectExpr("explode(days) AS day")
    days = join_with_zero_defaults(
        calendar, with_columns(daily_totals, is_busy="1"), "day"
    )
    day_offset_expr = f"datediff(day, {cutoff_expr})"
    days = with_columns(
        days, age=day_offset_expr, fade=f"pow(2, {day_offset_expr} / {_HALF_LIFE_DAYS})"
    )
    # With one row per calendar day, the data is small enough for an unpartitioned window.
    active_days_expr = "try_divide(sum(is_busy * fade) OVER (ORDER BY day), fade)"
    empty_day_weight_expr = (
        f"pow(least({active_days_expr} / {_ESTABLISHED_DAYS}, 1), 2)"
    )
    days = with_columns(
        days, recency=f"fade * IF(is_busy = 1 OR age = -1, 1, {empty_day_weight_expr})"
    )
    feature_exprs = _calendar_features()
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    encoded = assembler.transform(with_columns(days, **feature_exprs))
    days = materialize(
        encoded.select("day", *target_cols, "recency", "features").sort("day")
    )
    history = days.where(f"day < {cutoff_expr}")
    future = days.where(f"day >= {cutoff_expr}")
    for target_col in target_cols:
        future = _with_prediction(history.fillna(0), future, target_col)
    return future.drop("recency", "features")


def _calendar_features() -> dict[str, str]:
    """Return SQL expressions for the weekday, Fourier and trend features.

    Features with a smaller scale are regularized more, especially high harmonics and the trend.
    """
    feature_exprs = {f"weekday_{n}": f"DOUBLE(weekday(day) = {n})" for n in range(7)}
    for n in range(1, _HARMONICS + 1):
        angle = f"2 * pi() * {n} * age / {_DAYS_PER_YEAR}"
        feature_exprs |= {
            f"sin_{n}": f"sin({angle}) / {2 * n}",
            f"cos_{n}": f"cos({angle}) / {2 * n}",
        }
    return feature_exprs | {"trend": f"DOUBLE(age) / {8 * _DAYS_PER_YEAR}"}


def _with_prediction(
    history: DataFrame, future: DataFrame, target_col: str
) -> DataFrame:
    # For values well above the scale, asinh acts as a logarithm, making the model multiplicative.
    # Unlike a logarithm, it also handles zeros (days without carts) and negative discount totals.
    weighted_mean_expr = f"sum(abs({target_col}) * recency) / sum(recency)"
    scale, total_weight = history.selectExpr(
        f"greatest({weighted_mean_expr} / 10, 1)", "sum(recency)"
    ).first()
    train_examples = with_columns(
        history, label=f"asinh({target_col} / {scale}D)", weight="recency"
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_DAYS / total_weight,
        solver="normal",
        standardization=False,
    )
    model = regression.fit(train_examples)
    weight_expr = (
        f"recency / greatest(abs(label - prediction) / {_FULL_WEIGHT_ERROR}, 1)"
    )
    for _ in range(_REWEIGHTINGS):
        model = regression.fit(
            with_columns(model.transform(train_examples), weight=weight_expr).drop(
                "prediction"
            )
        )
    prediction_exprs = {f"predicted_{target_col}": f"sinh(prediction) * {scale}D"}
    return with_columns(model.transform(future), **prediction_exprs).drop("prediction")
