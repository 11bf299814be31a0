"""Forecast hourly submission volume from daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from leadflow.functions.clock import DAY, HOUR, to_microseconds, time_bucket_index

_HOURS_PER_WEEK = 168
_GLOBAL_WINDOW = "OVER ()"
_WEEKDAY_WINDOW = "OVER (PARTITION BY pmod(floor(hour / 24), 7))"
_HOUR_OF_DAY_WINDOW = "OVER (PARTITION BY pmod(hour, 24))"
_HOUR_OF_WEEK_WINDOW = f"OVER (PARTITION BY pmod(hour, {_HOURS_PER_WEEK}))"

# Growth is shrunk by half at this many standard errors from zero.
# The trend multiplier is clamped to [1 / _MAX_TREND, _MAX_TREND].
_GROWTH_SIGNIFICANCE_THRESHOLD = 4
_MAX_TREND = 4


def forecast_hours(
    submissions: DataFrame,
    start: datetime,
    hours: int = _HOURS_PER_WEEK,
    half_life: timedelta = 28 * DAY,
) -> DataFrame:
    """Return ``hour_start``, ``actual`` and ``forecast`` for ``hours`` hours from the hour containing ``start``.

    The forecast is the product of a trend, a day-of-week factor and an hour-of-day level, fitted on
    the hours before ``start`` with weights that halve every ``half_life``. Each hour of the week is
    then adjusted by its past residuals, scaled by how strongly residuals have tended to recur.
    """
    start_hour = int(start.timestamp() // HOUR.total_seconds())
    weight_sql = f"IF(hour < {start_hour}, pow(0.5, ({start_hour} - hour) / {half_life / HOUR}), 0)"

    # The windows process one row per calendar hour, regardless of traffic volume.
    counts = _hourly_counts(submissions, start_hour, start_hour + hours - 1).withColumn(
        "weight", F.expr(weight_sql)
    )
    for name, expr in (
        _trend_exprs(start_hour) | _seasonality_exprs() | _residual_correction_exprs()
    ).items():
        counts = counts.withColumn(name, F.expr(expr))
    return counts.filter(f"hour >= {start_hour}").selectExpr(
        f"timestamp_micros(hour * {to_microseconds(HOUR)}) AS hour_start",
        "actual",
        "round(greatest(base + correction, 0), 6) AS forecast",
    )


def _trend_exprs(start_hour: int) -> dict[str, str]:
    """Build the trend expressions, comparing the same hour across weeks so seasonality cannot bias growth."""
    return {
        "lateness": f"hour - {_weighted_ratio_sql('hour', '1', _HOUR_OF_WEEK_WINDOW)}",
        "usual": _weighted_ratio_sql("actual", "1", _HOUR_OF_WEEK_WINDOW),
        "gain": "lateness * (actual - usual)",
        "evidence": f"try_divide(pow(sum(weight * gain) {_GLOBAL_WINDOW}, 2), sum(pow(weight * gain, 2)) {_GLOBAL_WINDOW})",
        "growth": f"{_weighted_ratio_sql('gain', 'lateness * lateness * usual')} * evidence / (evidence + {_GROWTH_SIGNIFICANCE_THRESHOLD**2})",
        "trend": f"greatest(least(exp(coalesce(growth, 0) * (hour - {start_hour})), {_MAX_TREND}), 1 / {_MAX_TREND})",
    }


def _seasonality_exprs() -> dict[str, str]:
    return {
        "level": _weighted_ratio_sql("actual", "trend"),
        "day_factor": f"coalesce(try_divide({_weighted_ratio_sql('actual', 'trend', _WEEKDAY_WINDOW)}, level), 1)",
        "base": f"coalesce({_weighted_ratio_sql('actual', 'trend', _HOUR_OF_DAY_WINDOW)}, level, 0) * day_factor * trend",
    }


def _residual_correction_exprs() -> dict[str, str]:
    """Build leave-one-out residual corrections, so an hour's own error does not leak into its estimate."""
    leave_one_out = f"sum(weight * error) {_HOUR_OF_WEEK_WINDOW} - weight * error, sum(weight) {_HOUR_OF_WEEK_WINDOW} - weight"
    residual_slope = _weighted_ratio_sql(
        "error * usual_error", "usual_error * usual_error"
    )
    return {
        "error": "actual - base",
        "usual_error": f"coalesce(try_divide({leave_one_out}), 0)",
        "correction": f"least(greatest({residual_slope}, 0), 1) * usual_error",
    }


def _weighted_ratio_sql(
    numerator: str, denominator: str, window: str = _GLOBAL_WINDOW
) -> str:
    return f"try_divide(sum(weight * {numerator}) {window}, sum(weight * {denominator}) {window})"


def _hourly_counts(submissions: DataFrame, start_hour: int, end_hour: int) -> DataFrame:
    """Count submissions per hour through ``end_hour``, filling gaps with zero.

    The series begins at the first submission or ``start_hour``, whichever is earlier.
    """
    arrivals = submissions.select(
        "seq", time_bucket_index("received_at", HOUR).alias("hour")
    ).filter(f"hour <= {end_hour}")
    calendar = arrivals.selectExpr(
        f"sequence(least(min(hour), {start_hour}L), {end_hour}L) AS hours"
    ).selectExpr("explode(hours) AS hour")
    gap_filled = arrivals.distinct().unionByName(calendar, allowMissingColumns=True)
    return gap_filled.groupBy("hour").agg(count("seq").alias("actual"))
