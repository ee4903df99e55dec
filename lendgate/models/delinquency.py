"""Predict each borrower's probability of exceeding 30 days past due (DPD) within three months."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import BAD_DPD, is_live
from lendgate.functions.amounts import safe_divide
from lendgate.functions.expressions import literal, aliased_columns
from lendgate.models.fitting import (
    feature_values,
    fit_classifier,
    log_scale,
    with_probabilities,
)
from lendgate.operators.joins import union_by_name
from lendgate.operators.loans import filter_snapshot_dates
from lendgate.policy import AS_OF
from lendgate.session import run_concurrently
from lendgate.sources.folders import Folder, resolve_output_folder, scratch_table
from lendgate.sources.tables import Data, Tables

# Prediction horizon for the label and lookback period for the features.
HORIZON = timedelta(days=92)
LOOKBACK = timedelta(days=62)

LOOKBACK_WINDOW = f"OVER (PARTITION BY urn ORDER BY unix_date(snapshot_date) RANGE {LOOKBACK.days} PRECEDING)"
HORIZON_WINDOW = f"""OVER (PARTITION BY urn ORDER BY unix_date(snapshot_date)
                 RANGE BETWEEN 1 FOLLOWING AND {HORIZON.days} FOLLOWING)"""

FEATURES = {
    "is_overdue": "dpd > 0",
    "days_overdue": log_scale("dpd"),
    "pays_ahead": "dpd < 0",
    "was_overdue": f"max(dpd) {LOOKBACK_WINDOW} > 0",
    "recent_peak": log_scale(f"max(dpd) {LOOKBACK_WINDOW}"),
    "ever_overdue": "worst > 0",
    "ever_bad": f"worst > {BAD_DPD}",
    "worst_days": log_scale("worst"),
    "live_loans": log_scale("live"),
    "fewest_paid": log_scale("paid"),
    "unpaid_share": "least(greatest(unpaid, 0), 1)",
}


def delinquency_risk_score(
    spark: SparkSession,
    data: Data,
    as_of: date = AS_OF,
    test_date: date = date(2023, 6, 30),
    out_dir: str | None = None,
) -> DataFrame:
    """Score borrowers with a live loan and DPD up to ``BAD_DPD``, on the as-of and backtest dates.

    A separate model is trained for each date on all labels that had matured by then, so the backtest
    rows and their ``went_bad`` labels indicate how the current scores will perform. Saves the models
    to ``risk_models/<date>``, reloads them for scoring and writes ``risk_scores``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    score_dates = sorted({test_date, as_of})
    with scratch_table(build_borrower_panel(Tables.of(spark, data))) as panel:
        scored_dfs = run_concurrently(
            spark,
            *(
                partial(
                    _score_borrowers, panel, day, output_folder / f"risk_models/{day}"
                )
                for day in score_dates
            ),
        )
        scores_df = union_by_name(scored_dfs).selectExpr(
            "snapshot_date AS score_date",
            "urn",
            f"if(snapshot_date = {literal(test_date)}, went_bad, NULL) AS went_bad",
            "chances[1] AS risk_score",
        )
        return (output_folder / "risk_scores").save(scores_df)


def build_borrower_panel(tables: Tables) -> DataFrame:
    """Build features and the ``went_bad`` label per snapshot date for borrowers in good standing."""
    disbursements_df = tables["loan_history"].select(
        "loan_id", "disbursed_date", "sanctioned_amount"
    )
    accounts_df = (
        tables["loan_snapshots"]
        .filter("urn IS NOT NULL")
        .join(disbursements_df, "loan_id", "left")
    )
    unpaid_ratio = safe_divide("outstanding", "sanctioned_amount")
    customers_df = accounts_df.groupBy("urn", "snapshot_date").agg(
        *aliased_columns(
            dpd="max(overdue_days)",
            worst="max(max_overdue_days)",
            live=f"count_if({is_live()})",
            paid="min(emi_paid)",
            unpaid=f"max({unpaid_ratio}) FILTER (WHERE disbursed_date <= snapshot_date)",
        )
    )
    return (
        customers_df.select(
            "urn",
            "snapshot_date",
            *feature_values(FEATURES),
            *aliased_columns(
                went_bad=f"coalesce(max(dpd) {HORIZON_WINDOW} > {BAD_DPD}, false)",
                in_good_standing=f"live > 0 AND coalesce(dpd, 0) <= {BAD_DPD}",
            ),
        )
        .filter("in_good_standing")
        .drop("in_good_standing")
    )


def _score_borrowers(panel: DataFrame, day: date, model_folder: Folder) -> DataFrame:
    train_df = panel.filter(f"snapshot_date <= {literal(day - HORIZON)}")
    model = fit_classifier(train_df, list(FEATURES), "went_bad")
    model.write().overwrite().save(model_folder.path)
    return with_probabilities(
        filter_snapshot_dates(panel, [day]), PipelineModel.load(model_folder.path)
    )
