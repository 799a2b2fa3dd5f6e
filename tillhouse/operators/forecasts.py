"""Four-week forecasts of item demand and hourly traffic, reported alongside the actuals.

Both use the same top-down model over weekly series. The shop-wide level is the median of the latest
weekly totals, and each series is allocated its exponentially smoothed share of that level. Seasonality
therefore comes from the low-noise total, and an outlier week carries no more weight than any other.
The level window and smoothing half-life are tuned by backtesting four-week forecasts, using only data
before the cut-off. The backtests also tune the shrinkage towards each series' moving-average baseline,
which the model must match or beat in every fold.

Weeks are offsets from the cut-off: 0 is the first forecast week and -1 is the last training week.
"""

import statistics
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    start_of_day,
    add_seconds,
)
from tillhouse.functions.numbers import zero_if_null, sum_quantity, safe_divide
from tillhouse.sources.scratch import materialize

HORIZON_WEEKS = 4
HOURS_PER_WEEK = 168

_BACKTEST_ORIGINS = (-4, -8, -12)
_HALF_LIVES = (8, 4, 16, 2, 32)
_LEVEL_WEEKS = (5, 3, 9)
_SHRINKAGES = (0.0, 0.5, 1.0)

# Relative tolerance for comparing errors, so that floating-point summation order does not affect ties.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ShareModel:
    """Top-down model that forecasts each series as a smoothed share of the shop's weekly ``totals``.

    ``level_weeks`` is the lookback window for the level, and ``half_life`` is the half-life in weeks
    for smoothing the shares. ``shrinkage`` is the weight given to a series' own mean over the last
    ``flat_weeks`` weeks.
    """

    totals: Mapping[int, float]
    level_weeks: int
    half_life: int
    flat_weeks: int
    shrinkage: float = 0.0

    def weights(self, origin: int = 0) -> dict[int, float]:
        """Return the forecast weight per unit sold for each week before ``origin``, with no lookback limit."""
        decay = {
            week: 0.5 ** ((origin - week) / self.half_life)
            for week in self.totals
            if week < origin
        }
        scale = (
            (1 - self.shrinkage)
            * _level(self.totals, self.level_weeks, origin)
            / (sum(decay.values()) or 1)
        )
        weights = {week: scale * decay[week] / self.totals[week] for week in decay}
        for week in range(origin - self.flat_weeks, origin):
            weights[week] = weights.get(week, 0.0) + self.shrinkage / self.flat_weeks
        return weights

    def forecast(self, origin: int = 0) -> Column:
        """Return an aggregate expression for a series' weekly forecast from ``origin`` onwards."""
        weights = self.weights(origin)
        first_week = min(weights)
        weight_array = F.from_json(
            F.lit(str([weights.get(week, 0.0) for week in range(first_week, origin)])),
            "array<double>",
        )
        return zero_if_null(
            F.sum(F.col("value") * F.get(weight_array, F.col("week") - first_week))
        )


def fit(weekly_df: DataFrame, flat_weeks: int, error_power: int) -> ShareModel:
    """Fit the model to all (``series``, ``week``, ``value``) rows before week 0.

    ``error_power`` is 1 to minimise absolute error or 2 to minimise squared error. If there is too
    little history to backtest, each hyperparameter defaults to its first candidate value.
    """
    history_df = weekly_df.filter(F.col("week") < 0)
    totals_df = history_df.groupBy("week").agg(
        F.sum("value").cast("double").alias("total")
    )
    totals = dict(sorted(totals_df.filter("total > 0").collect()))
    backtest_weeks = [
        (origin, origin + step)
        for origin in _BACKTEST_ORIGINS
        for step in range(HORIZON_WEEKS)
    ]

    def compute_level_error(window_weeks: int) -> float:
        return sum(
            abs(_level(totals, window_weeks, origin) - totals.get(week, 0))
            for origin, week in backtest_weeks
        )

    level_weeks = min(_LEVEL_WEEKS, key=compute_level_error)
    models = [
        ShareModel(totals, level_weeks, half_life, flat_weeks)
        for half_life in _HALF_LIVES
    ]
    errors = _backtest_errors(history_df, models, error_power)
    baseline_errors = errors[0, 1.0]
    tolerance = _ROUNDING_TOLERANCE * (sum(baseline_errors) + 1)
    eligible_errors = {
        params: sum(fold_errors)
        for params, fold_errors in errors.items()
        if all(a <= b + tolerance for a, b in zip(fold_errors, baseline_errors))
    }
    model_index, shrinkage = next(
        params
        for params, error in eligible_errors.items()
        if error <= min(eligible_errors.values()) + tolerance
    )
    return replace(models[model_index], shrinkage=shrinkage)


def _backtest_errors(
    history_df: DataFrame, models: list[ShareModel], error_power: int
) -> dict[tuple, list[float]]:
    """Return the error for each backtest fold, keyed by (model index, shrinkage)."""
    baseline_model = replace(models[0], totals={}, shrinkage=1.0)
    fold_structs = [
        F.struct(
            F.lit(fold).alias("trial"),
            F.array(*(model.forecast(origin) for model in models)).alias("forecasts"),
            baseline_model.forecast(origin).alias("flat"),
            _actuals(origin).cast("array<double>").alias("actuals"),
        )
        for fold, origin in enumerate(_BACKTEST_ORIGINS)
    ]
    residual = F.expr("actual - (1 - shrinkage) * forecast - shrinkage * flat")
    errors_df = (
        history_df.groupBy("series")
        .agg(F.array(*fold_structs).alias("replays"))
        .select(F.inline("replays"))
        .select(
            "trial",
            "flat",
            "actuals",
            F.posexplode("forecasts").alias("model", "forecast"),
        )
        .withColumn("shrinkage", F.explode(F.lit(list(_SHRINKAGES))))
        .withColumn("actual", F.explode("actuals"))
        .groupBy("model", "shrinkage", "trial")
        .agg(F.sum(F.pow(F.abs(residual), error_power)))
    )
    errors = {
        params: [0.0] * len(_BACKTEST_ORIGINS)
        for params in product(range(len(models)), _SHRINKAGES)
    }
    for model_index, shrinkage, fold, error in errors_df.collect():
        errors[model_index, shrinkage][fold] = error
    return errors


def forecast_item_demand(sales_lines_df: DataFrame, cut_off: date) -> DataFrame:
    """Forecast weekly demand from the cut-off for every item with prior demand, with an 8-week mean baseline."""
    weekly_df = (
        sales_lines_df.filter((F.col("is_return") == 0) & (F.col("quantity") > 0))
        .groupBy(
            F.col("item_id").alias("series"), _week_offset("receipt_date", cut_off)
        )
        .agg(sum_quantity("quantity").alias("value"))
    )
    return _forecast_holdout_weeks(weekly_df, baseline_weeks=8, error_power=1).select(
        F.col("series").alias("item_id"),
        F.date_add(F.lit(cut_off), F.col("week") * 7).alias("week_start"),
        F.col("actual").alias("actual_qty"),
        F.col("baseline").alias("baseline_qty"),
        F.col("forecast").alias("forecast_qty"),
    )


def forecast_hourly_traffic(tickets_df: DataFrame, cut_off: date) -> DataFrame:
    """Forecast ticket counts for every hour from the cut-off, with a 4-week hour-of-week mean baseline."""
    day = to_calendar_date("receipt_datetime")
    hour_of_week = F.pmod(F.datediff(day, F.lit(cut_off)), F.lit(7)) * 24 + F.hour(
        "receipt_datetime"
    )
    counts_df = tickets_df.groupBy(
        hour_of_week.alias("series"), _week_offset(day, cut_off)
    ).agg(F.count("*").alias("value"))
    # Add a zero row for each hour of the week so that hours with no sales history are also forecast.
    all_hours_df = tickets_df.sparkSession.range(
        HOURS_PER_WEEK, numPartitions=1
    ).select("id", F.lit(-1), F.lit(0))
    hours_ahead = F.col("week") * HOURS_PER_WEEK + F.col("series")
    return _forecast_holdout_weeks(
        counts_df.union(all_hours_df), baseline_weeks=4, error_power=2
    ).select(
        add_seconds(start_of_day(F.lit(cut_off)), hours_ahead * SECONDS_PER_HOUR).alias(
            "hour_start"
        ),
        F.col("actual").alias("actual_tickets"),
        F.col("baseline").alias("baseline_tickets"),
        F.col("forecast").alias("forecast_tickets"),
    )


def _forecast_holdout_weeks(
    weekly_df: DataFrame, baseline_weeks: int, error_power: int
) -> DataFrame:
    weekly_df = materialize(
        weekly_df.filter(F.col("week") < HORIZON_WEEKS), "weekly-series"
    )
    return (
        weekly_df.groupBy("series")
        .agg(
            F.min("week").alias("first_week"),
            safe_divide(
                _sum_of_weeks(-baseline_weeks, -1), F.lit(baseline_weeks)
            ).alias("baseline"),
            fit(weekly_df, baseline_weeks, error_power).forecast().alias("forecast"),
            _actuals(0).alias("actuals"),
        )
        .filter(F.col("first_week") < 0)
        .select(
            "series",
            "baseline",
            "forecast",
            F.posexplode("actuals").alias("week", "actual"),
        )
    )


def _week_offset(day: Column | str, cut_off: date) -> Column:
    return F.floor(F.datediff(day, F.lit(cut_off)) / 7).cast("int").alias("week")


def _sum_of_weeks(first_week: int, last_week: int) -> Column:
    return zero_if_null(
        F.sum(F.when(F.col("week").between(first_week, last_week), F.col("value")))
    )


def _actuals(origin: int) -> Column:
    return F.array(
        *(_sum_of_weeks(week, week) for week in range(origin, origin + HORIZON_WEEKS))
    )


def _level(totals: Mapping[int, float], window_weeks: int, origin: int) -> float:
    recent_totals = [totals[week] for week in sorted(totals) if week < origin][
        -window_weeks:
    ]
    return statistics.median(recent_totals) if recent_totals else 0.0
