"""Streams end in the same result whatever the order and batching of their input, and across a crash."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendscope import storage
from lendscope.schema import INPUTS
from lendscope.sources import batch_table
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.requests import parse_requests
from lendscope.streaming import applications, files, requests, scores
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    DEFAULT_LOAN,
    add_file,
    add_rows,
    assert_tables_equal,
    make_model_score,
    make_outcome,
    collect_sorted_rows,
    run_sql,
)
from tests.test_against_sql import REFERENCE_SQL_BY_JOB

STREAMED_TABLES = {
    applications.stream_features: ["loan_applications"],
    applications.stream_drift: ["loan_applications"],
    requests.score_requests: ["scoring_requests"],
    requests.stream_request_quality: ["scoring_requests"],
    scores.stream_latest_scores: ["model_scores"],
    scores.stream_model_monitor: ["model_scores", "loan_outcomes"],
    files.stream_file_ingest: ["loan_files"],
}


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("whole"))


def copy_input_batches(
    whole: str, folder: Path, streamed: list[str], parts: list[int]
) -> None:
    """Copy random thirds of the streamed tables; the other tables and the training period come with the first."""
    for path in Path(whole).glob("*.parquet"):
        table = pq.read_table(path)
        part_of_row = np.random.default_rng(2).integers(
            3 if path.stem in streamed else 1, size=len(table)
        )
        if path.stem == "loan_applications":
            part_of_row[
                pc.less(table["application_ts"], datetime(2025, 1, 1)).to_numpy()
            ] = 0
        for part in set(parts) & set(part_of_row):
            add_file(folder, path.stem, table.filter(part_of_row == part))


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_resuming_after_a_crash_loses_and_doubles_nothing(
    spark, whole, tmp_path, settings, monkeypatch, job
):
    folder = tmp_path / "input"
    settings = replace(settings, files_per_batch=1)
    write = BatchTable.write
    monkeypatch.setattr(batch_table, "RUN_LENGTH", 2)

    def crash_before_the_commit(table, batch, rows):
        write(table, batch, rows)
        raise InterruptedError

    copy_input_batches(whole, folder, STREAMED_TABLES[job], [0])
    job(spark, str(folder), settings)
    copy_input_batches(whole, folder, STREAMED_TABLES[job], [1, 2])
    if job is not applications.stream_features:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "write", crash_before_the_commit)
            job(spark, str(folder), settings)
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], whole)
    assert_tables_equal(job(spark, str(folder), settings), expected)

    # Without its commit record, the last batch counts as unfinished and runs again.
    for record in Path(settings.output_dir).glob("checkpoints/*/commits/*2*"):
        record.unlink()
    assert_tables_equal(job(spark, str(folder), settings), expected)


def test_a_file_announced_again_is_not_loaded_again(spark, whole, tmp_path, settings):
    copy_input_batches(whole, tmp_path, [], [0])
    first = files.stream_file_ingest(spark, str(tmp_path), settings).toArrow()
    add_file(tmp_path, "loan_files", pq.read_table(f"{whole}/loan_files.parquet"))
    assert_tables_equal(files.stream_file_ingest(spark, str(tmp_path), settings), first)
    totals = first.to_pandas().sum(numeric_only=True)
    assert (
        spark.read.parquet(f"{settings.output_dir}/streams/ingested_loans").count()
        == totals.n_loaded
    )
    refused = spark.read.parquet(f"{settings.output_dir}/quarantine/ingested_files")
    assert refused.count() == totals.n_files - totals.n_accepted


def test_a_file_announced_before_its_text_is_loaded_when_announced_again(
    spark, tmp_path, settings
):
    folder = add_rows(
        tmp_path,
        loan_files=[(1, 1, "loans.csv", datetime(2025, 1, 1), ",")],
        loan_file_lines=[],
    )
    files.stream_file_ingest(spark, folder, settings)
    lines = [
        (1, 1, ",".join(DEFAULT_LOAN)),
        (1, 2, ",".join(map(str, DEFAULT_LOAN.values()))),
    ]
    add_rows(
        tmp_path,
        loan_files=[(1, 1, "loans.csv", datetime(2025, 1, 2), ",")],
        loan_file_lines=lines,
    )
    assert collect_sorted_rows(files.stream_file_ingest(spark, folder, settings)) == [
        (date(2025, 1, 1), 1, 1, 1, 0, 0, 1)
    ]


def test_an_outcome_delivered_again_counts_once(spark, tmp_path, settings):
    for score_id, score in enumerate((0.1, 0.25)):
        folder = add_rows(
            tmp_path,
            model_scores=[make_model_score(score_id, 1, 1, score)],
            loan_outcomes=[make_outcome(1, 1)],
        )
        found = scores.stream_model_monitor(spark, folder, settings)
    assert collect_sorted_rows(found) == [
        (1, date(2025, 3, 1), 1, 1, 0, 0, 0, 0.25, 0.5625)
    ]


def test_refused_requests_are_quarantined_with_the_reason(spark, whole, settings):
    answers = requests.score_requests(spark, whole, settings)
    quarantine = spark.read.parquet(f"{settings.output_dir}/quarantine/requests")
    refused = answers.where("status != 'scored'")
    assert collect_sorted_rows(
        quarantine, "request_id", "reason"
    ) == collect_sorted_rows(refused, "request_id", "status")
    assert quarantine.where("payload = '{}'").first().missing_fields == ",".join(INPUTS)


def test_only_strict_json_objects_are_well_formed(spark):
    # The payloads are corrupted on purpose.
    text = json.dumps(DEFAULT_LOAN)
    malformed = [
        text + "]",
        text + ',{"seal":1}]',
        text + "," + text,
        text.replace('"', "'"),
        text[:-1] + ",}",
    ]
    malformed += [
        text.replace("30.0", "NaN"),
        text.replace("600", "0600"),
        text.replace("RENT", "a\tb"),
        '"a"',
    ]
    complete = [
        f"\n{text} ",
        text[:-1] + ', "person_age": 1, "seal": [{"a": 1, "a": 2}]}',
    ]
    complete += [
        text.replace("person_age", "person_\\u0061ge"),
        text[:-1] + f', "note": "{"x" * 200_000}"}}',
    ]
    complete += [
        text.replace("30.0", '{"a": 1, "a": 2}'),
        text[:-1] + f', "note": {"7" * 1200}}}',
    ]
    payloads = storage.create_local_df(
        spark, enumerate(malformed + complete), "id int, payload string"
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(parse_requests(payloads), "id", "status")
    ]
    assert statuses == ["malformed"] * len(malformed) + ["complete"] * len(complete)
