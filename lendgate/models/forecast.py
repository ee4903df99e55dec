"""Forecast monthly sales per seller, since the as-of month is incomplete."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.dates import calendar_months_between
from lendgate.functions.expressions import literal, aliased_columns
from lendgate.models.fitting import feature_values, fit_regression
from lendgate.operators.sales import monthly_totals
from lendgate.periods import trailing_periods
from lendgate.policy import AS_OF
from lendgate.session import run_concurrently
from lendgate.sources.folders import materialize
from lendgate.sources.tables import Data, Tables

REWEIGHTING_STEPS = 2


def _trailing_average(months: int) -> str:
    """Return an expression for trailing average sales, excluding months before the seller's first sale."""
    return f"({' + '.join(f'ago_{lag}' for lag in range(1, months + 1))}) / least(age, {months})"


FEATURES = {
    "last_month": "ago_1",
    "quarter_average": _trailing_average(3),
    "half_year_average": _trailing_average(6),
    "average_if_still_selling": f"if(ago_1 != 0, {_trailing_average(6)}, 0)",
}
MAX_LAG_MONTHS = 6

# Sales volume used to normalise each seller's errors. The offset guards against near-zero volumes.
SCALE = "(abs(half_year_average) + 1000)"


def gtv_forecast(spark: SparkSession, data: Data, as_of: date = AS_OF) -> DataFrame:
    """Forecast each seller's GTV for the as-of month and, as a backtest, for the previous month.

    A separate model is trained for each target month on all earlier months, which avoids data leakage.
    """
    target_months = [period.start for period in trailing_periods(as_of, 2)]
    panel = materialize(
        build_seller_panel(Tables.of(spark, data)["agent_sales"], max(target_months))
    )
    forecast_exprs = run_concurrently(
        spark, *(partial(_fit_forecast, panel, month) for month in target_months)
    )
    when_clauses = " ".join(
        f"WHEN {literal(month)} THEN {expr}"
        for month, expr in zip(target_months, forecast_exprs)
    )
    return panel.filter(f"target_month >= {literal(min(target_months))}").select(
        *("target_month", "user_key", "previous_gtv", "actual_gtv"),
        *aliased_columns(
            forecast_gtv=f"greatest(CASE target_month {when_clauses} END, 0D)"
        ),
    )


def build_seller_panel(sales: DataFrame, last_month: date) -> DataFrame:
    """Build features and actuals per seller and ``target_month``, from their second month to ``last_month``."""
    gtv_by_month = "map_from_entries(collect_list((sales_month, gtv)))"
    month_offsets = f"explode(sequence(1, {calendar_months_between('first_month', literal(last_month))})) AS age"
    lag_exprs = {
        f"ago_{lag}": f"coalesce(totals[add_months(first_month, age - {lag})], 0)"
        for lag in range(MAX_LAG_MONTHS + 1)
    }
    return (
        monthly_totals(sales)
        .groupBy("user_key")
        .agg(*aliased_columns(first_month="min(sales_month)", totals=gtv_by_month))
        .filter(f"first_month < {literal(last_month)}")
        .selectExpr("*", month_offsets)
        .select(
            "user_key",
            "age",
            *aliased_columns(target_month="add_months(first_month, age)", **lag_exprs),
        )
        .select(
            *("target_month", "user_key"),
            *aliased_columns(previous_gtv="ago_1", actual_gtv="ago_0"),
            *feature_values(FEATURES),
        )
    )


def _fit_forecast(panel: DataFrame, month: date) -> str:
    """Fit a model on the months before ``month`` and return its forecast as a SQL expression.

    Sales are heavy-tailed, so the fit approximates least absolute deviations using iteratively
    reweighted least squares (IRLS), weighting each row by the inverse of its previous absolute residual.
    """
    train_df = panel.filter(f"target_month < {literal(month)}")
    fit = partial(
        fit_regression, train_df, list(FEATURES), "actual_gtv", intercept=False
    )
    forecast_expr = fit(weight=f"1 / {SCALE}")
    if forecast_expr is None:
        return "half_year_average"
    for _ in range(REWEIGHTING_STEPS):
        forecast_expr = fit(
            weight=f"1 / greatest(abs(actual_gtv - {forecast_expr}), {SCALE} / 20)"
        )
    return forecast_expr
