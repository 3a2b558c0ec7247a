"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from lendscope.plans import (
    datasets,
    datasets_sql,
    drift,
    drift_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    lending,
    lending_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from lendscope.streaming import (
    applications,
    applications_sql,
    files,
    files_sql,
    requests,
    requests_sql,
    scores,
    scores_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_tables_equal,
    get_dataset_dir,
    large_data_paths,
    run_selected_jobs,
    run_sql,
)

REFERENCE_SQL_BY_JOB = {
    datasets.load_loan_files: datasets_sql.LOADED_LOANS,
    datasets.validate_loan_files: datasets_sql.FILE_STATUSES,
    datasets.save_dataset_csv: datasets_sql.SAVED_APPLICATIONS,
    features.build_features: features_sql.APPLICATION_FEATURES,
    features.build_features_from_files: features_sql.FILE_FEATURES,
    features.inference_features: features_sql.PRODUCTION_FEATURES,
    features.feature_store_upsert: features_sql.AMENDED_FEATURES,
    profiling.profile_dataset: profiling_sql.COLUMN_PROFILES,
    profiling.profile_by_branch: profiling_sql.BRANCH_PROFILES,
    profiling.target_distribution: profiling_sql.TARGET_CLASSES,
    profiling.approval_rate_cube: profiling_sql.APPROVAL_CUBE,
    profiling.unmapped_categories: profiling_sql.UNMAPPED_VALUES,
    drift.drift_report: drift_sql.LOAN_DRIFT,
    drift.drift_report_shared_bins: drift_sql.SHARED_BIN_DRIFT,
    drift.drift_report_any_table: drift_sql.ORDER_LINE_DRIFT,
    drift.drift_baseline: drift_sql.BASELINE_BINS,
    drift.psi_bin_detail: drift_sql.PSI_BY_BIN,
    drift.feature_drift_alerts: drift_sql.FEATURE_ALERTS,
    drift.categorical_drift: drift_sql.CATEGORY_DRIFT,
    drift.monthly_drift: drift_sql.MONTHLY_DRIFT,
    drift.missing_value_drift: drift_sql.MONTHLY_MISSING_SHARES,
    drift.branch_drift: drift_sql.BRANCH_DRIFT,
    drift.score_drift: drift_sql.SCORE_DRIFT,
    evaluation.evaluate_models: evaluation_sql.MODEL_METRICS,
    evaluation.compare_models: evaluation_sql.PAIRWISE_MODEL_COMPARISON,
    evaluation.switch_champion: evaluation_sql.NEW_STAGES,
    evaluation.classification_metrics: evaluation_sql.PREDICTION_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_GRID,
    evaluation.probability_metrics: evaluation_sql.PROBABILITY_METRICS,
    evaluation.reliability_curve: evaluation_sql.RELIABILITY_BINS,
    evaluation.calibration_backtest: evaluation_sql.GRADE_TESTS,
    evaluation.auc_confidence: evaluation_sql.AUC_INTERVALS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_POINTS,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISION,
    evaluation.ks_separation: evaluation_sql.KS_STATISTIC,
    evaluation.best_thresholds: evaluation_sql.OPTIMAL_THRESHOLDS,
    evaluation.threshold_backtest: evaluation_sql.THRESHOLD_BACKTEST,
    evaluation.cost_optimal_threshold: evaluation_sql.MIN_COST_THRESHOLDS,
    evaluation.decile_table: evaluation_sql.DECILES,
    evaluation.lift_gain_curve: evaluation_sql.GAIN_BY_PERCENT,
    evaluation.population_for_capture: evaluation_sql.CASES_TO_CAPTURE,
    evaluation.branch_risk_quartiles: evaluation_sql.BRANCH_QUARTILES,
    evaluation.segment_performance: evaluation_sql.SEGMENT_METRICS,
    evaluation.cohort_stability: evaluation_sql.COHORT_METRICS,
    lending.credit_decisions: lending_sql.CHAMPION_DECISIONS,
    lending.decision_swap_sets: lending_sql.SWAP_SETS,
    lending.decision_bias_audit: lending_sql.BIAS_AUDIT,
    lending.expected_loss: lending_sql.EXPECTED_LOSSES,
    lending.expected_loss_rollup: lending_sql.LOSS_ROLLUP,
    lending.collection_priorities: lending_sql.LARGEST_LOSSES_BY_BRANCH,
    encoding.quantile_binning: encoding_sql.BIN_NUMBERS,
    encoding.woe_binning: encoding_sql.BIN_WOE,
    encoding.information_value: encoding_sql.INFORMATION_VALUES,
    encoding.woe_encoding: encoding_sql.APPLICATION_WOE,
    encoding.category_encoding: encoding_sql.CATEGORY_INDEXES,
    scoring.score_applications: scoring_sql.APPLICATION_SCORES,
    scoring.boosting_learning_curve: scoring_sql.METRICS_BY_TREE,
    scoring.partial_dependence: scoring_sql.MEAN_PROBABILITY_ON_GRIDS,
    scoring.ice_curves: scoring_sql.PROBABILITY_BY_CREDIT_SCORE,
    applications.stream_features: applications_sql.FROZEN_FEATURES,
    applications.stream_drift: applications_sql.WEEKLY_DRIFT,
    requests.score_requests: requests_sql.ANSWERS,
    requests.stream_request_quality: requests_sql.DAILY_REQUEST_QUALITY,
    scores.stream_latest_scores: scores_sql.CURRENT_SCORES,
    scores.stream_model_monitor: scores_sql.MONTHLY_PERFORMANCE,
    files.stream_file_ingest: files_sql.DAILY_INGEST,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def on_shared_tables(request, spark):
    return run_selected_jobs(request, spark, get_dataset_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_tables):
    with large_data_paths():
        return run_selected_jobs(request, spark, awkward_tables)


@parametrize_jobs
def test_matches_sql_on_shared_tables(job, on_shared_tables):
    assert_tables_equal(
        on_shared_tables[job].result(),
        run_sql(REFERENCE_SQL_BY_JOB[job], get_dataset_dir("sf0.01")),
    )


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_large_data_paths(
    job, awkward_tables, on_awkward_tables
):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], awkward_tables)
    assert expected.num_rows
    assert_tables_equal(on_awkward_tables[job].result(), expected)
