"""Test the data preparation jobs on CSV and JSON files without an ID column."""

import json

import pandas as pd
import pytest

from lendscope.plans.datasets import split_dataset
from lendscope.plans.features import build_features, build_features_from_files
from lendscope.plans.profiling import profile_dataset, target_distribution
from lendscope.schema import MissingColumnsError
from lendscope.sources.loan_files import read_loans
from tests.support import (
    DEFAULT_LOAN,
    assert_tables_equal,
    collect_sorted_rows,
    spark_settings,
)

# Every row has duplicates, and rows are ordered by descending credit score.
LOANS = [
    {**DEFAULT_LOAN, "credit_score": 800 - i // 10, "loan_status": int(i % 4 > 0)}
    for i in range(200)
]


@pytest.fixture
def csv(tmp_path):
    path = tmp_path / "loans.csv"
    pd.DataFrame(LOANS).to_csv(path, sep=";", index=False)
    return {"input_path": str(path), "read_options": {"sep": ";"}}


def test_rows_are_numbered_in_file_order_across_splits(spark, csv):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loans_df = read_loans(spark, csv["input_path"], sep=";")
    expected = [
        (row_no, loan["credit_score"], loan["loan_status"])
        for row_no, loan in enumerate(LOANS, start=1)
    ]
    assert (
        collect_sorted_rows(loans_df, "application_id", "credit_score", "loan_status")
        == expected
    )


def test_json_input_matches_csv_input(spark, tmp_path, csv):
    (tmp_path / "list.json").write_text(json.dumps(LOANS, indent=1))
    (tmp_path / "lines.jsonl").write_text("\n".join(map(json.dumps, LOANS)))
    for name in ("list.json", "lines.jsonl"):
        assert_tables_equal(
            read_loans(spark, str(tmp_path / name)),
            read_loans(spark, csv["input_path"], sep=";"),
        )


def test_preserves_existing_ids_and_reports_missing_columns(spark, tmp_path):
    path = tmp_path / "loan.json"
    path.write_text('{"application_id": 70, "credit_score": "640"}')
    assert collect_sorted_rows(read_loans(spark, str(path))) == [(70, 640)]
    with pytest.raises(MissingColumnsError, match="person_age, person_gender"):
        build_features(spark, ".", input_path=str(path))


def test_malformed_json_raises(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "loans.jsonl").write_text(
        f"{json.dumps(DEFAULT_LOAN)}\n{json.dumps(DEFAULT_LOAN)[:40]}"
    )
    with pytest.raises(ValueError, match="well-formed"):
        read_loans(spark, str(tmp_path / "loans.jsonl"))


def test_stratified_split_is_exact_with_duplicate_rows(spark, csv):
    split_counts_df = (
        split_dataset(spark, ".", save=False, **csv)
        .groupBy("loan_status", "split")
        .count()
    )
    assert collect_sorted_rows(split_counts_df) == [
        (0, "test", 10),
        (0, "train", 40),
        (1, "test", 30),
        (1, "train", 120),
    ]


def test_profile_selects_examples_in_file_order(spark, csv):
    score_profile = (
        profile_dataset(spark, ".", examples=2, **csv)
        .where("column_name = 'credit_score'")
        .first()
    )
    assert (score_profile.cardinality, score_profile.number_examples) == (
        20,
        [799, 800],
    )
    assert collect_sorted_rows(target_distribution(spark, ".", **csv)) == [
        ("0", 50, 25),
        ("1", 150, 75),
    ]


def test_plain_and_delivery_csv_readers_produce_same_features(spark, csv):
    delivery_features_df = build_features_from_files(
        spark, ".", csv_path=csv["input_path"], sep=";"
    )
    expected_df = delivery_features_df.selectExpr(
        "line_no - 1L AS application_id", "* EXCEPT (file_id, line_no)"
    )
    assert_tables_equal(build_features(spark, ".", **csv), expected_df)


def test_json_input_keeps_undeclared_columns(spark, tmp_path):
    (tmp_path / "loan.json").write_text(
        '{"application_id": 1, "agent": 7, "tags": ["a"]}'
    )
    assert read_loans(spark, str(tmp_path / "loan.json")).first().asDict() == {
        "application_id": 1,
        "agent": "7",
        "tags": '["a"]',
    }
