"""Helpers to build small tables and to compare results."""

import io
import json
import math
import os
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope import storage
from lendscope.operators import joins, ordering, split
from lendscope.schema import TABLE_TYPES, to_ddl

NAN, INF = math.nan, math.inf
MAX_CONCURRENT_JOBS = 5

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default values for a synthetic loan application.
DEFAULT_LOAN = {
    "person_age": 30.0,
    "person_gender": "female",
    "person_education": "Master",
    "person_income": 48000.0,
    "person_emp_exp": 6,
    "person_home_ownership": "RENT",
    "loan_amnt": 12000.0,
    "loan_intent": "MEDICAL",
    "loan_int_rate": 12.0,
    "loan_percent_income": 0.25,
    "cb_person_cred_hist_length": 9.0,
    "credit_score": 600,
    "previous_loan_defaults_on_file": "Yes",
    "loan_status": 1,
}


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named shared dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_application(
    application_id: int, timestamp: str = "2024-06-01", branch_id: int = 1, **overrides
) -> dict:
    application_ts = datetime.fromisoformat(timestamp)
    return {
        "application_id": application_id,
        "branch_id": branch_id,
        "application_ts": application_ts,
        **DEFAULT_LOAN,
        **overrides,
    }


def make_model_score(
    score_id: int,
    model_id: int,
    application_id: int,
    score,
    timestamp: str = "2024-06-01",
) -> dict:
    values = (
        score_id,
        model_id,
        application_id,
        datetime.fromisoformat(timestamp),
        score,
    )
    return dict(zip(TABLE_TYPES["model_scores"], values, strict=True))


def make_outcome(application_id: int, defaulted, timestamp: str = "2025-03-01") -> dict:
    return {
        "application_id": application_id,
        "reported_ts": datetime.fromisoformat(timestamp),
        "defaulted": defaulted,
    }


def version(
    model_id: int, stage: str = "candidate", intercept: float | None = None
) -> dict:
    values = (
        model_id,
        f"model_{model_id}",
        "logistic",
        stage,
        datetime(2024, 1, 1),
        intercept,
    )
    return dict(zip(TABLE_TYPES["model_versions"], values, strict=True))


def add_rows(data_dir, **tables) -> str:
    """Append rows, given as dicts or tuples, to each named table under ``data_dir`` as one Parquet file."""
    for table_name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_TYPES[table_name].items()
            }
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        add_file(data_dir, table_name, pa.Table.from_pylist(records, schema))
    return str(data_dir)


def add_file(data_dir, table_name: str, table: pa.Table) -> None:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def create_table_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` using the declared schema of the named table."""
    column_types = TABLE_TYPES[table_name]
    return storage.create_local_df(
        spark,
        [[row.get(name) for name in column_types] for row in rows],
        to_ddl(column_types),
    )


@contextmanager
def spark_settings(spark, settings: dict[str, str]):
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths():
    """Force the large-data code paths: range-partitioned ordering, no broadcast joins, multi-pass split cutoff search."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_RANGE_BYTES", 25)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(split, "BITS_PER_PASS", 3)
        patch.setattr(split, "LAST_CELL_ROWS", 8)
        yield


def run_selected_jobs(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Run the ``job`` of each selected test that uses the calling fixture, and return a completed future per job.

    Small jobs mostly wait for Spark's planner and scheduler, so several run concurrently.
    """
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def report(settings, job: str) -> dict:
    return json.loads(
        (Path(settings.output_dir) / "reports" / f"{job}.json").read_text()
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_tables_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            pa.types.is_list(actual_col.type) or actual_col.type == expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance / 1000,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def pairwise_auc(scores, labels) -> float:
    """Compute AUC as the fraction of all positive-negative pairs where the positive scores higher; ties count half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, float)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0]
    return float((positive > negative).mean() + (positive == negative).mean() / 2)
