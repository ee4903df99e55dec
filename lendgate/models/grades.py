"""Predict the credit team's risk grades from repayment history so that every loan can be graded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import BAD_DPD
from lendgate.functions.expressions import aliased_columns, map_lookup
from lendgate.models.fitting import (
    feature_values,
    fit_classifier,
    log_scale,
    with_probabilities,
)
from lendgate.operators.joins import union_by_name
from lendgate.policy import PricingPolicy
from lendgate.session import run_concurrently
from lendgate.sources.folders import materialize
from lendgate.sources.tables import Data, Tables

FEATURES = {
    "has_record": "worst IS NOT NULL",
    "ever_overdue": "worst > 0",
    "ever_ten_days": "worst > 10",
    "ever_bad": f"worst > {BAD_DPD}",
    "worst_days": log_scale("worst"),
    "peak_days": log_scale("peak"),
    "overdue_share": "late_share",
    "instalments_paid": log_scale("paid"),
    "loan_size": log_scale("sanctioned_amount"),
}


def risk_grade_model(
    spark: SparkSession,
    data: Data,
    prices: PricingPolicy = PricingPolicy(),
    folds: int = 3,
) -> DataFrame:
    """Predict a risk grade for every top-up loan, so ungraded loans need not be priced at a zero rate.

    Predictions are out-of-fold: each fold is scored by a model trained on the remaining folds. No
    loan's grade leaks into its own prediction, so agreement with ``given_grade`` is held-out accuracy.
    """
    if folds < 2:
        raise ValueError("held-out predictions need at least two folds")
    grades = [terms.grade for terms in prices.grades]
    grade_index = map_lookup(
        "risk_grade", {grade: index for index, grade in enumerate(grades)}
    )
    loans = materialize(
        _with_repayment_record(Tables.of(spark, data)).select(
            "loan_id",
            *aliased_columns(
                grade_no=grade_index, fold=f"pmod(xxhash64(loan_id), {folds})"
            ),
            *feature_values(FEATURES),
        )
    )
    prediction_dfs = run_concurrently(
        spark,
        *(partial(_predict_fold, loans, fold, len(grades)) for fold in range(folds)),
    )
    index_to_grade = dict(enumerate(grades))
    return union_by_name(prediction_dfs).select(
        "loan_id",
        *aliased_columns(
            given_grade=map_lookup("grade_no", index_to_grade),
            predicted_grade=map_lookup(
                "array_position(chances, array_max(chances)) - 1", index_to_grade
            ),
            confidence="array_max(chances)",
        ),
    )


def _with_repayment_record(tables: Tables) -> DataFrame:
    aggregations = aliased_columns(
        worst="max(max_overdue_days)",
        peak="max(overdue_days)",
        late_share="avg(int(overdue_days > 0))",
        paid="max(emi_paid)",
    )
    repayment_df = tables["loan_snapshots"].groupBy("loan_id").agg(*aggregations)
    return tables["topup_loans"].join(repayment_df, "loan_id", "left")


def _predict_fold(loans: DataFrame, fold: int, classes: int) -> DataFrame:
    train_df = loans.filter(f"fold != {fold} AND grade_no IS NOT NULL")
    model = fit_classifier(train_df, list(FEATURES), "grade_no", classes)
    return with_probabilities(loans.filter(f"fold = {fold}"), model)
