"""Check job results against hand-calculated values on a small synthetic dataset.

Ten loans from 2024 are closed, and two of them defaulted. Model 1, the champion, scored them as follows:

    loan       1    2    3    4    5    6    7    8    9    10
    score     0.9  0.6  0.6  0.3  0.2  0.1  0.1  0.1  0.1  0.0
    default   yes  no   yes  no   no   no   no   no   no   no

Model 2 scored each of them 0.1. Loan 11 is still open. The 2024 credit scores run from 500 to 600 in steps of 10,
so they coincide with the decile edges. The January 2025 credit scores are 500, 505, 600 and 700.
"""

from datetime import date, datetime
from math import exp, log, sqrt

import pytest

from lendscope.plans import drift, encoding, evaluation, lending, profiling, scoring
from lendscope.streaming import applications, requests, scores
from tests.support import (
    NAN,
    add_rows,
    make_application,
    make_model_score,
    make_outcome,
    collect_sorted_rows,
    run_selected_jobs,
    version,
)

SCORES = (0.9, 0.6, 0.6, 0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.0)
JANUARY = date(2025, 1, 1)
MARCH = date(2024, 3, 31)
JUNE = date(2024, 6, 30)


def expit(margin: float) -> float:
    return 1 / (1 + exp(-margin))


def psi_term(expected: float, actual: float) -> float:
    return (expected - actual) * log(expected / actual)


SCORE_PSI = (
    psi_term(1 / 11, 2 / 4) + 8 * psi_term(1 / 11, 0.0001) + psi_term(2 / 11, 1 / 4)
)
SCORE_KS = 2 / 4 - 1 / 11
# In 2024, male applicants account for 1 of the 7 approved and 3 of the 4 refused applications.
MALE_WOE = log((1.5 / 7) / (3.5 / 4))
FEMALE_WOE = log((6.5 / 7) / (1.5 / 4))

# Maps each job to (result filter, columns to compare, expected rows).
EXPECTED = {
    evaluation.decile_table: (
        "model_id == 1 and decile <= 3",
        "decile positives lift captured cum_captured cum_gain",
        [(1, 1, 5, 0.5, 0.5, 5), (2, 0, 0, 0, 0.5, 2.5), (3, 1, 5, 0.5, 1, 10 / 3)],
    ),
    evaluation.lift_gain_curve: (
        "model_id == 1 and percent in (10, 11, 100)",
        "percent n_selected positives gain random_gain lift",
        [(10, 1, 1, 0.5, 0.1, 5), (11, 2, 1, 0.5, 0.2, 2.5), (100, 10, 2, 1, 1, 1)],
    ),
    evaluation.lift_grades: (
        "model_id == 1 and percent > 5",
        "lift grade",
        [(2.5, "good"), (5, "very good")],
    ),
    evaluation.population_for_capture: (
        "model_id == 1 and target_pct <= 60",
        "target_pct n_selected population_share cutoff_score",
        [(50, 1, 0.1, 0.9), (60, 3, 0.3, 0.6)],
    ),
    evaluation.branch_risk_quartiles: (
        "model_id == 1 and branch_id == 1",
        "quartile n positives lift",
        [(1, 2, 1, 1.25), (2, 1, 1, 2.5), (3, 1, 0, 0), (4, 1, 0, 0)],
    ),
    evaluation.compare_models: (
        "n == 10",
        "auc_a auc_b brier_a brier_b top_capture_a top_capture_b better_model",
        [(15.5 / 16, 0.5, 0.07, 0.17, 0.5, 0.5, 1)],
    ),
    evaluation.threshold_sweep: (
        "model_id == 1 and threshold_pct in (60, 61)",
        "threshold_pct tp fp fn tn f1 mcc",
        [
            (60, 2, 1, 0, 7, 0.8, 14 / sqrt(3 * 2 * 8 * 7)),
            (61, 1, 0, 1, 8, 2 / 3, 2 / 3),
        ],
    ),
    evaluation.probability_metrics: (
        "model_id == 1",
        "log_loss brier brier_grade ece",
        [(-log(0.9**5 * 0.4 * 0.6 * 0.7 * 0.8) / 10, 0.07, "excellent", 0.12)],
    ),
    evaluation.reliability_curve: (
        "model_id == 1",
        "bin n observed_rate",
        [(1, 1, 0), (2, 4, 0), (3, 1, 0), (4, 1, 0), (7, 2, 0.5), (10, 1, 1)],
    ),
    evaluation.roc_curve: (
        "threshold > 0.2",
        "threshold tpr fpr",
        [(0.3, 1, 2 / 8), (0.6, 1, 1 / 8), (0.9, 0.5, 0)],
    ),
    evaluation.precision_recall_curve: (
        "threshold == 0.6",
        "n_flagged precision recall f1",
        [(3, 2 / 3, 1, 0.8)],
    ),
    evaluation.average_precision: (
        "n == 10",
        "model_id average_precision",
        [(1, 1 / 2 + 1 / 3), (2, 0.2)],
    ),
    evaluation.ks_separation: (
        "ks >= 0",
        "ks threshold grade",
        [(0, 0.1, "weak"), (7 / 8, 0.6, "exceptional")],
    ),
    drift.ks_drift_approx: (
        f"feature == 'credit_score' and abs(ks - {SCORE_KS}) <= 0.0014",
        "n_expected n_actual ks_alert",
        [(11, 4, True)],
    ),
    # The 2024 credit scores have a mean of 550 and a variance of 1,000.
    applications.stream_features: (
        "application_id in (6, 15)",
        "norm_credit_score credit_score_band risky_default_score dti estimated_monthly_payment is_female",
        [(0, "Poor", 100, 0.25, 120, 1), (150 / sqrt(1000), "Good", -50, 0.25, 120, 0)],
    ),
    applications.stream_drift: (
        "feature == 'credit_score'",
        "week_start psi",
        [(date(2024, 12, 30), SCORE_PSI)],
    ),
    evaluation.ranking_metrics_approx: (
        "model_id == 1",
        "auc ks",
        [(15.5 / 16, 7 / 8)],
    ),
    evaluation.best_thresholds: (
        "model_id == 1 and threshold == 0.6",
        "criterion best_value",
        [("f1", 0.8), ("ks", 7 / 8), ("mcc", 14 / sqrt(336)), ("youden", 7 / 8)],
    ),
    evaluation.segment_performance: (
        "model_id == 1 and segment == 'Poor'",
        "n positives auc ks",
        [(8, 2, 11.5 / 12, 5 / 6)],
    ),
    evaluation.cohort_stability: (
        "model_id == 1 and n == 8",
        "default_rate auc previous_auc",
        [(1 / 8, 1, 1)],
    ),
    lending.credit_decisions: (
        "application_id in (1, 5, 6, 11)",
        "application_id decision",
        [(1, "refuse"), (5, "refuse"), (6, "approve"), (11, "unscored")],
    ),
    lending.decision_swap_sets: (
        "challenger_decision == 'approve'",
        "champion_decision n share default_rate",
        [("approve", 5, 0.5, 0), ("refuse", 5, 0.5, 0.4)],
    ),
    lending.decision_bias_audit: (
        "model_id == 1 and attribute == 'gender'",
        "group_name n approval_rate relative_rate n_good good_refused_rate",
        [
            ("female", 6, 5 / 6, 11 / 6, 6, 1 / 6),
            ("male", 4, 0, 0, 2, 1),
            ("other", 1, 0, 0, 0, NAN),
        ],
    ),
    lending.expected_loss: (
        "application_id > 0",
        "as_of_date application_id pd expected_loss",
        [
            (MARCH, 1, 0.05, 200),
            (JUNE, 1, 0.9, 0),
            (JUNE, 2, 0.6, 300),
            (JUNE, 3, 0.6, 300),
            (JUNE, 4, 0.3, NAN),
        ],
    ),
    lending.expected_loss_rollup: (
        "credit_score_band == 'ALL'",
        "as_of_date n n_valued total_ead expected_loss loss_rate",
        [(MARCH, 1, 1, 10_000, 200, 0.02), (JUNE, 4, 3, 2000, 600, 0.3)],
    ),
    lending.collection_priorities: (
        "branch_id == 1",
        "priority application_id",
        [(1, 2), (2, 3)],
    ),
    profiling.profile_by_branch: (
        "branch_id == 2 and column_name == 'person_gender'",
        "n_rows n_missing missing_share cardinality",
        [(10, 1, 0.1, 2)],
    ),
    profiling.approval_rate_cube: (
        "age_group == 'ALL' and credit_hist_category == 'ALL'",
        "credit_score_band n n_approved n_refused approval_rate",
        [
            ("ALL", 15, 7, 4, 7 / 11),
            ("Fair", 4, 3, 0, 1),
            ("Good", 1, 0, 0, NAN),
            ("Poor", 10, 4, 4, 0.5),
        ],
    ),
    profiling.unmapped_categories: (
        "n > 0",
        "raw_value n n_branches first_seen",
        [(" female", 3, 1, JANUARY)],
    ),
    drift.drift_baseline: (
        "bin >= 9",
        "feature lower_edge upper_edge n share",
        [("credit_score", 580, 590, 1, 1 / 11), ("credit_score", 590, 600, 2, 2 / 11)],
    ),
    drift.psi_bin_detail: (
        "n_actual > 0",
        "bin n_expected n_actual contribution",
        [
            (1, 1, 2, psi_term(1 / 11, 2 / 4)),
            (10, 2, 1, psi_term(2 / 11, 1 / 4)),
            (11, 0, 1, 0),
        ],
    ),
    drift.monthly_drift: (
        "feature == 'credit_score'",
        "n_actual psi ks ks_previous",
        [(4, SCORE_PSI, SCORE_KS, 0.5)],
    ),
    drift.branch_drift: (
        "feature == 'credit_score'",
        "branch_id n_expected n_actual ks",
        [(2, 6, 4, 0.5)],
    ),
    drift.feature_drift_alerts: (
        "feature in ('dti', 'risky_default_score')",
        "ks psi_alert ks_alert ks_band",
        [(0, False, False, "none"), (SCORE_KS, True, True, "strong")],
    ),
    drift.categorical_drift: (
        "feature == 'person_gender'",
        "n_categories n_new n_gone psi",
        [
            (
                4,
                2,
                2,
                sum(
                    psi_term(share, 0.0001) for share in (4 / 11, 7 / 11, 3 / 4, 1 / 4)
                ),
            )
        ],
    ),
    drift.missing_value_drift: (
        "n_missing > 0",
        "feature missing_share expected_share z",
        [("person_gender", 0.25, 0, 0.25 / sqrt(1 / 15 * 14 / 15 * (1 / 4 + 1 / 11)))],
    ),
    drift.score_drift: (
        "model_id > 0",
        "month_start n_expected n_actual ks",
        [(JANUARY, 11, 1, 8 / 11)],
    ),
    encoding.quantile_binning: (
        "application_id in (1, 2, 13, 15)",
        "application_id credit_score_bin person_age_bin",
        [(1, 1, 2), (2, 2, 2), (13, 1, 2), (15, 10, 2)],
    ),
    encoding.woe_binning: (
        "feature == 'person_gender'",
        "bin approved refused woe",
        [("=female", 6, 1, FEMALE_WOE), ("=male", 1, 3, MALE_WOE)],
    ),
    encoding.information_value: (
        "feature == 'person_gender'",
        "n_bins information_value",
        [(2, (1 / 7 - 3 / 4) * MALE_WOE + (6 / 7 - 1 / 4) * FEMALE_WOE)],
    ),
    encoding.woe_encoding: (
        "application_id in (1, 5, 12, 15)",
        "application_id person_gender_woe",
        [(1, MALE_WOE), (5, FEMALE_WOE), (12, 0), (15, 0)],
    ),
    encoding.category_encoding: (
        "application_id in (1, 5, 12, 15)",
        "application_id person_gender_index vector_size",
        [(1, 1, 12), (5, 0, 12), (12, 2, 12), (15, 2, 12)],
    ),
    scoring.boosting_learning_curve: (
        "n == 10",
        "tree_no log_loss auc",
        [
            (1, -log(expit(1) ** 9 * expit(-1)) / 10, 15 / 16),
            (2, -log(expit(2) ** 7 / 8) / 10, 15 / 16),
        ],
    ),
    scoring.partial_dependence: (
        "grid_value in (0.5, 500, 600)",
        "grid_value n mean_probability",
        [
            (0.5, 15, (5 * 0.5 + 10 * expit(-2)) / 15),
            (500, 15, 0.5),
            (600, 15, expit(-2)),
        ],
    ),
    scoring.ice_curves: (
        "application_id == 15 and 500 <= grid_value <= 600",
        "probability",
        [(expit(-2),), (0.5,)],
    ),
    scores.stream_latest_scores: (
        "decision_changed",
        "model_id application_id score decision first_score",
        [(1, 1, 0.9, "refuse", 0.05)],
    ),
    requests.score_requests: (
        "request_id > 0",
        "request_id status",
        [(1, "missing_fields"), (2, "malformed")],
    ),
    requests.stream_request_quality: (
        "n_deliveries > 0",
        "n_deliveries n_requests n_late n_malformed n_missing_fields n_complete",
        [(3, 2, 1, 1, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    baseline_applications = [
        make_application(
            app_id,
            (
                "2024-02-01"
                if app_id <= 2
                else "2024-03-01" if app_id <= 10 else "2024-12-31 23:59:59"
            ),
            branch_id=1 if app_id <= 5 else 2,
            credit_score=490 + 10 * app_id,
            person_gender="male" if app_id <= 4 else "female",
            loan_intent="VENTURE" if app_id == 10 else "MEDICAL",
            loan_status=int(app_id not in (2, 3, 4, 5)),
        )
        for app_id in range(1, 12)
    ]
    production_applications = [
        make_application(
            app_id,
            "2025-01-01",
            2,
            credit_score=score,
            person_gender=gender,
            loan_status=None,
        )
        for app_id, score, gender in (
            (12, 500, " female"),
            (13, 505, " female"),
            (14, 600, " female"),
            (15, 700, None),
        )
    ]
    score_rows = [
        make_model_score(app_id, 1, app_id, score)
        for app_id, score in enumerate(SCORES, start=1)
    ]
    score_rows += [
        make_model_score(10 + app_id, 2, app_id, 0.1) for app_id in range(1, 11)
    ]
    score_rows += [
        make_model_score(21, 1, 1, 0.05, "2024-03-31 23:59:59"),
        make_model_score(22, 1, 1, NAN),
    ]
    score_rows.append(make_model_score(23, 1, 12, 0.6, "2025-01-01"))
    exposures = [
        (1, MARCH, 10_000.0, 0.4),
        (1, JUNE, -5.0, 0.4),
        (4, JUNE, 1000.0, 45.0),
    ]
    request_ts, on_time_ts, late_ts = (
        datetime(2025, 1, 1, *time) for time in ((12,), (13,), (13, 0, 1))
    )
    data_dir = add_rows(
        tmp_path_factory.mktemp("by_hand"),
        loan_applications=baseline_applications + production_applications,
        model_scores=score_rows,
        loan_outcomes=[
            make_outcome(app_id, int(app_id in (1, 3))) for app_id in range(1, 11)
        ],
        loan_exposures=exposures
        + [(app_id, JUNE, 1000.0, 0.5) for app_id in (2, 3, 3)],
        model_versions=[version(1, "champion"), version(2, "challenger"), version(3)],
        model_terms=[],
        model_nodes=[
            (3, 1, 1, "credit_score", 530.0, True, 0.0, 2),
            (3, 1, 2, None, None, True, 1.0, 1),
            (3, 1, 3, None, None, True, -1.0, 1),
            (3, 2, 1, None, None, True, -1.0, 2),
        ],
        scoring_requests=[
            (1, 1, request_ts, on_time_ts, "{}"),
            (1, 1, request_ts, on_time_ts, "{}"),
            (2, 1, request_ts, late_ts, "[]"),
        ],
    )
    return run_selected_jobs(request, spark, data_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result(job, results):
    condition, columns, expected = EXPECTED[job]
    actual = results[job].result().to_pandas().query(condition)[columns.split()]
    assert sorted(actual.itertuples(index=False, name=None)) == [
        pytest.approx(row, nan_ok=True) for row in expected
    ]


def test_threshold_backtest_applies_tuned_threshold_to_production_scores(
    spark, tmp_path
):
    # Every criterion selects 0.6. In production, this flags both loans scored exactly 0.6 and misses one default.
    tuning_cases = [(0.8, 1), (0.6, 1), (0.4, 0)]
    production_cases = [(0.6, 1), (0.6, 0), (0.59, 1), (0.2, 0), (0.1, 0)]
    cases = [(*case, "2024-12-31 23:59:59") for case in tuning_cases] + [
        (*case, "2025-01-01") for case in production_cases
    ]
    data_dir = add_rows(
        tmp_path,
        model_scores=[
            make_model_score(app_id, 1, app_id, score, scored_ts)
            for app_id, (score, _, scored_ts) in enumerate(cases)
        ],
        loan_outcomes=[
            make_outcome(app_id, defaulted)
            for app_id, (_, defaulted, _) in enumerate(cases)
        ],
    )
    production_metrics = {
        "f1": 1 / 2,
        "ks": 1 / 2 - 1 / 3,
        "mcc": 1 / 6,
        "youden": 1 / 2 - 1 / 3,
    }
    columns = "criterion threshold tuned_value later_value tp fp fn tn".split()
    expected = [
        pytest.approx((criterion, 0.6, 1, value, 1, 1, 1, 2))
        for criterion, value in production_metrics.items()
    ]
    assert (
        collect_sorted_rows(evaluation.threshold_backtest(spark, data_dir), *columns)
        == expected
    )
