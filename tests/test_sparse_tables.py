"""Jobs run on empty or mostly null tables either match the reference SQL or raise a clear error."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lendscope.cli import get_all_jobs
from lendscope.schema import LOAN_COLUMNS, TABLE_TYPES, EmptyDatasetError
from tests.support import (
    add_file,
    add_rows,
    make_application,
    assert_tables_equal,
    get_dataset_dir,
    make_model_score,
    make_outcome,
    run_selected_jobs,
    run_sql,
    version,
)
from tests.test_against_sql import REFERENCE_SQL_BY_JOB

JOBS_REQUIRING_ROWS = {"load_loan_files", "profile_dataset", "target_distribution"}
JOBS_REQUIRING_LABELS = {"split_dataset", "split_drift_check", "train_model"}
JOBS_REQUIRING_TRAINING_ROWS = {
    "train_woe_scorecard",
    "train_default_model",
    "train_stored_model",
    "challenge_champion",
    "compare_backends",
}
JOBS_REQUIRING_TRAINED_MODEL = {
    "apply_trained_model",
    "explain_trained_model",
    "vary_trained_model",
}

parametrize_jobs = pytest.mark.parametrize(
    "job", get_all_jobs().values(), ids=get_all_jobs()
)


def add_order_lines(data_dir, num_rows: int):
    add_file(
        data_dir,
        "lineitem",
        pq.read_table(f"{get_dataset_dir('sf0.001')}/lineitem.parquet").slice(
            0, num_rows
        ),
    )
    return data_dir


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return add_rows(
        add_order_lines(tmp_path_factory.mktemp("empty"), 0),
        **dict.fromkeys(TABLE_TYPES, []),
    )


@pytest.fixture(scope="module")
def blank_tables(tmp_path_factory):
    """Write minimal production tables with nulls in nullable columns, no champion, and a single-leaf model."""
    timestamp = datetime(2025, 5, 5)
    return add_rows(
        add_order_lines(tmp_path_factory.mktemp("blank"), 1),
        loan_applications=[
            make_application(1, "2025-05-05", **dict.fromkeys(LOAN_COLUMNS))
        ],
        application_amendments=[
            {
                "amendment_id": 1,
                "application_id": 2,
                "amended_ts": timestamp,
                "withdrawn": False,
            }
        ],
        loan_files=[(1, 1, "loans.csv", timestamp, ",")],
        loan_file_lines=[(1, 1, ""), (1, 2, " ")],
        scoring_requests=[(1, 1, timestamp, timestamp, None)],
        model_scores=[
            make_model_score(1, 1, 1, None),
            make_model_score(2, 2, 1, 1.0, "2025-05-05"),
        ],
        loan_outcomes=[make_outcome(1, 1)],
        loan_exposures=[(1, date(2025, 6, 30), None, None)],
        model_versions=[version(1), version(2, "challenger")],
        model_terms=[],
        model_nodes=[(1, 1, 1, None, None, True, 0.5, 1)],
        pricing_terms=[{"terms_id": 1}],
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_tables):
    return run_selected_jobs(request, spark, empty_tables)


@pytest.fixture(scope="module")
def on_blank_tables(request, spark, blank_tables):
    return run_selected_jobs(request, spark, blank_tables)


def check_job_outcome(
    job,
    future,
    data_dir: str,
    jobs_missing_rows: set[str],
    jobs_missing_model: set[str],
) -> None:
    if job.__name__ in jobs_missing_model:
        with pytest.raises(LookupError, match="no model"):
            future.result()
    elif job.__name__ in jobs_missing_rows:
        with pytest.raises(EmptyDatasetError):
            future.result()
    elif job in REFERENCE_SQL_BY_JOB:
        assert_tables_equal(
            future.result(), run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
        )
    else:
        future.result()


@parametrize_jobs
def test_on_empty_tables(job, empty_tables, on_empty_tables):
    # Each request is processed only once, so score_requests must fail when no model is available.
    jobs_missing_model = JOBS_REQUIRING_TRAINED_MODEL | {"score_requests"}
    check_job_outcome(
        job,
        on_empty_tables[job],
        empty_tables,
        JOBS_REQUIRING_ROWS | JOBS_REQUIRING_LABELS | JOBS_REQUIRING_TRAINING_ROWS,
        jobs_missing_model,
    )


@parametrize_jobs
def test_on_blank_tables(job, blank_tables, on_blank_tables):
    check_job_outcome(
        job,
        on_blank_tables[job],
        blank_tables,
        JOBS_REQUIRING_LABELS | JOBS_REQUIRING_TRAINING_ROWS,
        JOBS_REQUIRING_TRAINED_MODEL,
    )
