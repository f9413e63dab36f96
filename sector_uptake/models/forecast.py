"""Short-term forecasts of monthly new adopters, implemented as window functions over the monthly counts.

Three candidate forecasts are combined: an industry's own damped trend (for large industries with a distinct trend),
its recent share of the agent's trend (for small, noisy ones), and a naive forecast that repeats the last month (for
those without a trend). Each is weighted by its past accuracy for that industry (Bates and Granger, 1969).

The same expressions produce rolling-origin forecasts from every past month, using only the data available at the
time. Their errors provide the backtest metrics and set the width of the prediction intervals.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_day, utc_midnight
from sector_uptake.operators.groups import group_total
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.trends import build_calendar_grid

TREND_MONTHS = 2
SHARE_MONTHS = 6
MONTHS_BEFORE_BACKTEST = 4
DAMPING = 0.7
# Short series give noisy variance estimates, so shrink towards the agent's pooled one, weighted as this many months.
POOLED_MONTHS = 3
_ERROR_EPSILON = 1e-9


def filter_complete_months(
    first_use: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Keep first uses in months that were complete by the end of ``as_of`` (default: the latest first-use date)."""
    last_day = as_of or first_use.agg(utc_day(F.max("first_use_date"))).first()[0]
    if last_day is None:
        return first_use
    return first_use.filter(
        F.col("first_use_date")
        < utc_midnight((last_day + timedelta(days=1)).replace(day=1))
    )


def forecast(
    counts: DataFrame, agents: DataFrame, months_ahead: int, coverage: float
) -> DataFrame:
    """Return ``forecast``, ``low``, ``high`` and that horizon's backtest metrics per agent, code and future month.

    ``backtest_mae`` is the mean absolute error over ``backtest_months`` past forecasts, and ``naive_mae`` is the
    same metric for repeating the last month. Without past forecasts, both metrics and the interval are null.
    """
    launches = broadcast_if_small(agents.select("agent", "launched_on"))
    counts_since_launch = counts.join(launches, "agent").filter(
        "(month_start < trunc(launched_on, 'month')) is not true"
    )
    log_error = F.log1p("actual") - F.col("expected")
    forecasts = (
        _rolling_origin_forecasts(
            build_calendar_grid(counts_since_launch), months_ahead
        )
        .groupBy("agent", "code", "horizon")
        .agg(
            F.max("month_start").alias("origin"),
            F.max_by("expected", "month_start").alias("expected"),
            F.count("actual").alias("backtest_months"),
            F.coalesce(F.sum(log_error * log_error), F.lit(0)).alias("squared_misses"),
            F.avg(F.abs(F.col("actual") - _log_to_count(F.col("expected")))).alias(
                "backtest_mae"
            ),
            F.avg(F.abs(F.col("actual") - F.col("new_repos"))).alias("naive_mae"),
        )
    )
    pooling_window = Window.partitionBy("agent", "horizon")
    pooled_variance = F.try_divide(
        F.sum("squared_misses").over(pooling_window),
        F.sum("backtest_months").over(pooling_window),
    )
    variance = (F.col("squared_misses") + POOLED_MONTHS * pooled_variance) / (
        F.col("backtest_months") + POOLED_MONTHS
    )
    half_width = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(variance)
    return forecasts.select(
        "agent",
        "code",
        format_month(F.add_months("origin", F.col("horizon"))).alias("month"),
        "horizon",
        _log_to_count(F.col("expected")).alias("forecast"),
        _log_to_count(F.col("expected") - half_width).alias("low"),
        _log_to_count(F.col("expected") + half_width).alias("high"),
        "backtest_months",
        "backtest_mae",
        "naive_mae",
    )


def _rolling_origin_forecasts(grid: DataFrame, months_ahead: int) -> DataFrame:
    """Return the ``expected`` log count per origin and horizon, with the ``actual`` count after the warm-up period."""
    series_window = Window.partitionBy("agent", "code").orderBy("month_start")
    trailing_window = series_window.rowsBetween(1 - SHARE_MONTHS, Window.currentRow)

    def compute_slope(count_col: str) -> Column:
        lagged = F.lag(count_col, TREND_MONTHS).over(series_window)
        return F.coalesce(
            (F.log1p(count_col) - F.log1p(lagged)) / TREND_MONTHS, F.lit(0)
        )

    def compute_weight(one_step_forecast: Column) -> Column:
        sum_squared_errors = F.sum(
            (F.log1p("new_repos") - F.lag(one_step_forecast).over(series_window)) ** 2
        ).over(series_window)
        return (F.coalesce(sum_squared_errors, F.lit(0)) + _ERROR_EPSILON) ** -2

    def forecast_at_horizon(horizon: int) -> Column:
        weights = [
            F.col("weights")[i] for i in range(len(_candidate_forecasts(horizon)))
        ]
        actual = F.when(
            F.col("step") >= MONTHS_BEFORE_BACKTEST,
            F.lead("new_repos", horizon).over(series_window),
        )
        expected = sum(
            weight * candidate
            for weight, candidate in zip(weights, _candidate_forecasts(horizon))
        ) / sum(weights)
        return F.struct(
            F.lit(horizon).alias("horizon"),
            expected.alias("expected"),
            actual.alias("actual"),
        )

    trend_cols = {
        "step": F.row_number().over(series_window),
        "own_slope": compute_slope("new_repos"),
        "agent_slope": compute_slope("agent_repos"),
        "share": F.sum("new_repos").over(trailing_window)
        / F.greatest(F.sum("agent_repos").over(trailing_window), F.lit(1)),
    }
    return (
        grid.withColumn("agent_repos", group_total("new_repos", "agent", "month_start"))
        .withColumns(trend_cols)
        .withColumn("weights", F.array(*map(compute_weight, _candidate_forecasts(1))))
        .withColumn(
            "horizons", F.array(*map(forecast_at_horizon, range(1, months_ahead + 1)))
        )
        .select("agent", "code", "month_start", "new_repos", F.inline("horizons"))
    )


def _candidate_forecasts(horizon: int) -> tuple[Column, ...]:
    """Return the industry-trend, agent-trend and naive forecasts as log counts."""
    damped_horizon = sum(DAMPING**month for month in range(1, horizon + 1))
    industry_log_count = F.log1p("new_repos") + F.col("own_slope") * damped_horizon
    agent_total = _log_to_count(
        F.log1p("agent_repos") + F.col("agent_slope") * damped_horizon
    )
    return (
        F.greatest(industry_log_count, F.lit(0)),
        F.log1p(F.col("share") * agent_total),
        F.log1p("new_repos"),
    )


def _log_to_count(log_count: Column) -> Column:
    return F.when(log_count < 0, 0).otherwise(F.expm1(log_count))
