"""Model tests covering holdout accuracy, temporal and target leakage, and edge-case inputs."""

import os
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from lendgate import Tables
from lendgate.functions.expressions import columns
from lendgate.models.delinquency import delinquency_risk_score
from lendgate.models.fitting import fit_classifier, fit_regression, with_probabilities
from lendgate.models.forecast import gtv_forecast
from lendgate.models.grades import risk_grade_model
from lendgate.models.limits import LimitPolicy, credit_limit_model
from lendgate.models.rejects import reject_inference
from lendgate.models.segments import agent_segments
from lendgate.plans.eligibility_history_sql import POLICY_BACKTEST
from lendgate.plans.shared_sql import ELIGIBLE, MONTHLY_SALES, PASSING_NUMBERS
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.made_up import agent, bureau_line, sale, make_tables

TEST_DATE = date(2023, 6, 30)
TEST_MONTH = date(2023, 9, 1)

SCORED_BORROWERS_SQL = """
SELECT snapshot_date AS score_date, urn,
       if(score_date = '2023-06-30', EXISTS (
           FROM loan_snapshots l WHERE l.urn = s.urn AND l.overdue_days > 30
           AND l.snapshot_date BETWEEN '2023-07-01' AND '2023-09-30'), NULL) AS went_bad
FROM loan_snapshots s WHERE urn IS NOT NULL AND snapshot_date IN ('2023-06-30', '2023-10-24')
GROUP BY snapshot_date, urn
HAVING count(*) FILTER (overdue_days > 30) = 0 AND bool_or(account_status NOT ILIKE '%close%')
"""

FORECAST_SELLERS_SQL = f"""
SELECT target_month, user_key,
       sum(if(sales_month = target_month - INTERVAL 1 MONTH, gtv, 0)) AS previous_gtv,
       sum(if(sales_month = target_month, gtv, 0)) AS actual_gtv
FROM (SELECT *, unnest([DATE '2023-09-01', DATE '2023-10-01']) AS target_month FROM {MONTHLY_SALES})
GROUP BY target_month, user_key HAVING min(sales_month) < target_month
"""

CLEARED_OR_APPROVED_SQL = f"""
SELECT user_key, urn, branch_code,
       user_key IN (SELECT user_key FROM {ELIGIBLE} WHERE user_mob IN {PASSING_NUMBERS}) AS cleared, given_max
FROM agents LEFT JOIN (
    SELECT urn, arg_max(max_amount_approved, row_no) AS given_max FROM approvals
    WHERE regexp_full_match(urn, '[0-9]+') AND min_amount_approved BETWEEN 0.01 AND max_amount_approved
    GROUP BY urn) USING (urn)
WHERE cleared OR given_max IS NOT NULL
"""

SEGMENTED_SELLERS_SQL = """
SELECT user_key, count(*) AS sale_rows, sum(amount) AS gtv,
       (DATE '2023-10-24' - max(sold_at)::DATE)::INT AS idle_days
FROM agent_sales WHERE user_key IS NOT NULL AND amount > 0 AND sold_at::DATE <= '2023-10-24' GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large_data() -> str:
    """Return the path to a 15,000-agent dataset with enough loan defaults to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def override_table_columns(
    spark, data_dir: str, table: str, **overrides: str
) -> Tables:
    return Tables(
        spark,
        data_dir,
        **{table: Tables(spark, data_dir)[table].withColumns(columns(**overrides))},
    )


def test_regression_recovers_linear_function_with_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "double(id) AS a", "a AS twin", "double(id % 7) AS b", "3 + 2 * a - b AS y"
    )
    prediction_expr = fit_regression(df, ["a", "twin", "b"], "y", weight="1 + b")
    assert df.selectExpr(f"max(abs({prediction_expr} - y))").first()[0] < 1e-8
    assert fit_regression(df.limit(0), ["a"], "y") is None


@pytest.mark.parametrize("classes", [2, 3])
def test_class_probabilities_match_fitted_model(spark, classes):
    df = spark.range(90).selectExpr(
        "id / 9 AS x", f"(id + id % 20) * {classes} DIV 110 AS y"
    )
    model = fit_classifier(df, ["x"], "y", classes)
    classifier = model.stages[-1]
    for row in with_probabilities(
        model.stages[0].transform(df.limit(5)), model
    ).collect():
        assert row.chances == pytest.approx(
            list(classifier.predictProbability(row.features))
        )


def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, large_data, tmp_path
):
    scores_df = delinquency_risk_score(spark, large_data, out_dir=str(tmp_path))
    test_pdf = scores_df.where(scores_df.score_date == TEST_DATE).toPandas()
    bad_count = test_pdf.went_bad.sum()
    good_count = (~test_pdf.went_bad).sum()
    assert min(bad_count, good_count) >= 50
    assert (
        test_pdf.risk_score.rank()[test_pdf.went_bad].mean() - (bad_count + 1) / 2
    ) / good_count >= 0.70
    assert 0.5 <= test_pdf.risk_score.mean() / test_pdf.went_bad.mean() <= 2
    assert (tmp_path / f"risk_models/{TEST_DATE}").is_dir()


def test_risk_scores_cover_expected_borrowers_without_temporal_leakage(
    spark, awkward_data
):
    scores_df = delinquency_risk_score(spark, awkward_data)
    assert_matches_sql(scores_df.drop("risk_score"), SCORED_BORROWERS_SQL, awkward_data)
    assert all(0 <= row.risk_score <= 1 for row in scores_df.collect())

    dpd_expr = f"if(snapshot_date > '{TEST_DATE}', 99, overdue_days)"
    perturbed_df = delinquency_risk_score(
        spark,
        override_table_columns(
            spark, awkward_data, "loan_snapshots", overdue_days=dpd_expr
        ),
    )
    before, after = (
        dict(df.where(df.score_date == TEST_DATE).select("urn", "risk_score").collect())
        for df in (scores_df, perturbed_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_grade_model_beats_majority_class_baseline_on_holdout(spark, sample_data):
    grades_pdf = risk_grade_model(spark, sample_data).toPandas().dropna()
    baseline_accuracy = grades_pdf.given_grade.value_counts(normalize=True).max()
    assert len(grades_pdf) >= 300
    assert (
        grades_pdf.given_grade == grades_pdf.predicted_grade
    ).mean() >= baseline_accuracy + 0.15


def test_grade_predictions_have_no_target_leakage(spark, awkward_data):
    def predict_with_grade(grade: str) -> dict:
        grade_expr = f"if(loan_id = 50, '{grade}', risk_grade)"
        tables = override_table_columns(
            spark, awkward_data, "topup_loans", risk_grade=grade_expr
        )
        return {
            row.loan_id: row.confidence
            for row in risk_grade_model(spark, tables).collect()
        }

    with_low_grade = predict_with_grade("Low Risk")
    with_high_grade = predict_with_grade("High Risk")
    assert with_low_grade[50] == pytest.approx(with_high_grade[50], abs=1e-9)
    assert with_low_grade != pytest.approx(with_high_grade, abs=1e-6)
    assert len(with_low_grade) == 259 and all(
        1 / 3 <= confidence <= 1 for confidence in with_low_grade.values()
    )


def test_forecast_beats_previous_month_baseline_on_holdout(spark, sample_data):
    forecasts_df = gtv_forecast(spark, sample_data)
    mae_exprs = (
        "avg(abs(actual_gtv - forecast_gtv))",
        "double(avg(abs(actual_gtv - previous_gtv)))",
    )
    holdout_df = forecasts_df.where(forecasts_df.target_month == TEST_MONTH)
    seller_count, mae, baseline_mae = holdout_df.selectExpr(
        "count(*)", *mae_exprs
    ).first()
    assert seller_count >= 1000
    assert mae <= 0.9 * baseline_mae


def test_forecast_covers_expected_sellers_without_target_leakage(spark, awkward_data):
    forecasts_df = gtv_forecast(spark, awkward_data)
    assert_matches_sql(
        forecasts_df.drop("forecast_gtv"), FORECAST_SELLERS_SQL, awkward_data
    )
    assert all(0 <= row.forecast_gtv < float("inf") for row in forecasts_df.collect())

    amount_expr = "if(month_label IN ('Sep-23', 'Oct-23'), 999999, amount)"
    perturbed_df = gtv_forecast(
        spark,
        override_table_columns(spark, awkward_data, "agent_sales", amount=amount_expr),
    )
    before_df, after_df = (
        df.where(df.target_month == TEST_MONTH).drop("actual_gtv")
        for df in (forecasts_df, perturbed_df)
    )
    assert_same_rows(after_df.collect(), before_df.collect())


@pytest.mark.parametrize("data_set", ["sample_data", "awkward_data"])
def test_five_segments_explain_most_of_the_variance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    segments_df = agent_segments(spark, data_dir)
    assert_matches_sql(segments_df.drop("segment"), SEGMENTED_SELLERS_SQL, data_dir)

    sellers_pdf = segments_df.toPandas()
    features = np.log1p(sellers_pdf[["sale_rows", "gtv", "idle_days"]].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(sellers_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(sellers_pdf.segment) == set(range(5))
    assert within_cluster_sse <= 0.40 * (features**2).sum().sum()
    assert features.groupby(sellers_pdf.segment).gtv.mean().is_monotonic_increasing


def test_limit_model_recovers_ground_truth_for_agents_without_approval(
    spark, sample_data
):
    limit_expr = "300 * sqrt(window_gtv / 3)"
    ground_truth_rows = run_sql(
        f"SELECT user_key, urn, {limit_expr} FROM {ELIGIBLE}", sample_data
    ).fetchall()
    ground_truth_df = spark.createDataFrame(
        ground_truth_rows, "row_no long, urn string, max_amount_approved double"
    )
    approvals_df = ground_truth_df.where("row_no % 2 = 0").selectExpr(
        "*", "'' AS branch_code", "1 AS min_amount_approved"
    )

    expected_limits = {user_key: limit for user_key, _, limit in ground_truth_rows}
    limits_df = credit_limit_model(
        spark, Tables(spark, sample_data, approvals=approvals_df)
    )
    holdout_rows = limits_df.where("given_max IS NULL").collect()
    assert len(holdout_rows) >= 50
    assert (
        np.mean(
            [
                abs(row.predicted_max / expected_limits[row.user_key] - 1)
                for row in holdout_rows
            ]
        )
        < 0.05
    )


def test_limits_are_assigned_to_cleared_agents_without_target_leakage(
    spark, awkward_data
):
    limits_df = credit_limit_model(spark, awkward_data)
    assert_matches_sql(
        limits_df.select(limits_df.columns[:5]), CLEARED_OR_APPROVED_SQL, awkward_data
    )
    for row in (rows := limits_df.collect()):
        expected_amounts = (
            round(row.predicted_max),
            min(round(row.predicted_max), 15_000),
        )
        assert row.predicted_max >= 1 and row[-2:] == (
            expected_amounts if row.cleared else (None, None)
        )

    rejected_agent = next(row for row in rows if row.given_max and not row.cleared)
    amount_expr = f"if(urn = '{rejected_agent.urn}', 3 * max_amount_approved, max_amount_approved)"
    perturbed_df = credit_limit_model(
        spark,
        override_table_columns(
            spark, awkward_data, "approvals", max_amount_approved=amount_expr
        ),
    )
    before, after = (
        dict(df.select("user_key", "predicted_max").collect())
        for df in (limits_df, perturbed_df)
    )
    assert after[rejected_agent.user_key] == pytest.approx(
        before[rejected_agent.user_key]
    )
    assert after != pytest.approx(before)


def test_unaffordable_limit_is_routed_to_review(spark, tmp_path):
    tables = make_tables(
        spark,
        agents=[agent(4000), agent(4001)],
        agent_sales=[sale(4000), sale(4001)],
        bureau_extract=[
            bureau_line(f"000000400{n}", installment=f"1000{n}") for n in (0, 1)
        ],
    )
    credit_limit_model(
        spark,
        tables,
        limits=LimitPolicy(max_burden=Decimal("0.5")),
        out_dir=str(tmp_path),
    )
    for output_name, urn in (("approval_sheet", "4000"), ("limits_for_review", "4001")):
        assert [
            row.urn for row in spark.read.parquet(f"{tmp_path}/{output_name}").collect()
        ] == [urn]


def test_oldest_snapshots_affect_current_risk_scores(spark, sample_data):
    dpd_expr = "if(snapshot_date = '2022-12-31' AND loan_id % 2 = 0, 99, overdue_days)"
    before, after = (
        delinquency_risk_score(spark, data)
        .where("went_bad IS NULL")
        .selectExpr("avg(risk_score)")
        .first()[0]
        for data in (
            sample_data,
            override_table_columns(
                spark, sample_data, "loan_snapshots", overdue_days=dpd_expr
            ),
        )
    )
    assert after > 1.2 * before


def test_oldest_sales_affect_forecast(spark, sample_data):
    amount_expr = "if(month_label = 'Sep-22', 50 * least(amount, 99999), amount)"
    before, after = (
        gtv_forecast(spark, data).selectExpr("avg(forecast_gtv)").first()[0]
        for data in (
            sample_data,
            override_table_columns(
                spark, sample_data, "agent_sales", amount=amount_expr
            ),
        )
    )
    assert after != pytest.approx(before, rel=0.01)


def test_inferred_bad_rates_are_consistent_with_observed_outcomes(spark, large_data):
    segments = {
        row.segment: row for row in reject_inference(spark, large_data).collect()
    }
    (cohort_totals,) = run_sql(
        f"SELECT sum(agents), sum(observed) FROM ({POLICY_BACKTEST})", large_data
    ).fetchall()
    assert (
        tuple(
            sum(row[name] for row in segments.values())
            for name in ("agents", "observed")
        )
        == cohort_totals
    )
    for row in segments.values():
        assert 0 < row.inferred_bad_rate < row.bad_rate_bound <= 1
        if row.observed >= 500:
            assert 0.5 <= row.inferred_bad_rate / row.observed_bad_rate <= 2
    assert segments["several_rules"].relative_risk > 3
    assert segments["gtv"].relaxable and not segments["zero_dpd"].relaxable


def test_reject_inference_recovers_bad_rate_under_selection_bias(spark, large_data):
    def infer_several_rules_segment(data):
        return reject_inference(spark, data).where("segment = 'several_rules'").first()

    snapshots_df = Tables(spark, large_data)["loan_snapshots"]
    overdue_df = snapshots_df.where(
        f"snapshot_date = '{TEST_DATE}' AND overdue_days > 0"
    )
    censored_urns_df = (
        overdue_df.where("pmod(hash(urn), 5) > 0")
        .selectExpr("urn", "true AS unseen")
        .distinct()
    )
    observed_df = snapshots_df.join(censored_urns_df, "urn", "left").where(
        f"unseen IS NULL OR snapshot_date <= '{TEST_DATE}'"
    )

    full = infer_several_rules_segment(large_data)
    censored = infer_several_rules_segment(
        Tables(spark, large_data, loan_snapshots=observed_df)
    )
    assert censored.observed_bad_rate < 0.5 * full.observed_bad_rate
    assert censored.inferred_bad_rate == pytest.approx(full.inferred_bad_rate, rel=0.1)


@pytest.mark.parametrize(
    "model",
    [
        delinquency_risk_score,
        risk_grade_model,
        gtv_forecast,
        agent_segments,
        credit_limit_model,
        reject_inference,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, model):
    assert model(spark, empty_data).collect() == []
