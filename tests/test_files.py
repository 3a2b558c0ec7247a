"""Test CSV reading and writing. The malformed lines are synthetic test data."""

import gzip
from datetime import datetime

import pytest

from lendscope import storage
from lendscope.plans.datasets import (
    load_loan_files,
    save_dataset_csv,
    validate_loan_files,
)
from lendscope.plans.features import build_features_from_files
from lendscope.schema import INPUTS, EmptyDatasetError
from lendscope.sources.csv_files import read_csv, read_saved_csv, save_csv
from lendscope.sources.deliveries import delivery_from_files
from tests.support import (
    INF,
    DEFAULT_LOAN,
    NAN,
    add_rows,
    make_application,
    report,
    collect_sorted_rows,
)

HEADER = ",".join(DEFAULT_LOAN)
RECORD = ",".join(map(str, DEFAULT_LOAN.values()))


def write_loan_files(data_dir, *files: list[str], sep: str = ",") -> str:
    return add_rows(
        data_dir,
        loan_files=[
            (file_id, 1, "loans.csv", datetime(2025, 1, 1), sep)
            for file_id in range(len(files))
        ],
        loan_file_lines=[
            (file_id, line_no, line)
            for file_id, lines in enumerate(files)
            for line_no, line in enumerate(lines, 1)
        ],
    )


@pytest.mark.parametrize("sep", [",", ";", "\t", "|"])
def test_parses_quotes_null_markers_and_short_lines(spark, tmp_path, sep):
    lines = [
        '﻿"loan_intent",extra,person_age,loan_intent',
        '"a,""b""",x,30,other',
        '"NA",,',
        " NA ",
        '""',
        "",
    ]
    loans_df = load_loan_files(
        spark,
        write_loan_files(tmp_path, [line.replace(",", sep) for line in lines], sep=sep),
    )
    assert collect_sorted_rows(
        loans_df, "line_no", "loan_intent", "person_age", "loan_amnt"
    ) == [
        (2, f'a{sep}"b"', 30, None),
        (3, None, None, None),
        (4, " NA ", None, None),
        (5, None, None, None),
    ]


def test_numeric_parsing(spark, tmp_path):
    expected = {
        "7.0": (7, 7),
        " +7 ": (7, 7),
        "7.5": (7.5, None),
        "-.5e1": (-5, -5),
        '"12"': (12, 12),
        "2147483647.0": (2147483647, 2147483647),
        "2147483648": (2147483648, None),
        "1e999": (INF, None),
        "700.00000000000000001": (700, None),
        "1e-400": (0, None),
        " 7000.000e-1 ": (700, 700),
        "0.0e99999999999": (0, 0),
        **dict.fromkeys(
            ['"1,200"', "9.5%", "#DIV/0!", "inf", "1d", "0x10", "٣", "1 2", "\t1"],
            (None, None),
        ),
    }
    lines = ["person_age,credit_score", *(f"{text},{text}" for text in expected)]
    loans_df = load_loan_files(spark, write_loan_files(tmp_path, lines))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            loans_df, "line_no", "person_age", "credit_score"
        )
    ] == list(expected.values())


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    text = 'say "a, b" ' * 30_000
    quoted = '"' + text.replace('"', '""') + '"'
    assert (
        load_loan_files(spark, write_loan_files(tmp_path, ["loan_intent", quoted]))
        .first()
        .loan_intent
        == text
    )


def test_rejected_lines_are_quarantined_and_reported(spark, tmp_path, settings):
    data_dir = write_loan_files(
        tmp_path, ["person_age,loan_intent", '30,"open', "30,a,b", "31,a", "32,a"]
    )
    loans_df = load_loan_files(
        spark, data_dir, settings, limit=1, types={"person_age": "string"}
    )
    assert collect_sorted_rows(loans_df, "person_age") == [("31",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{settings.output_dir}/quarantine/loan_lines")
    ) == [
        (0, 2, "unclosed_quote", '30,"open'),
        (0, 3, "too_many_fields", "30,a,b"),
    ]
    assert report(settings, "load_loan_files") == {
        "rows": 1,
        "columns": 16,
        "rejected_lines": 2,
    }


def test_file_validation_statuses_and_quarantine(spark, tmp_path, settings):
    invalid_header = HEADER.replace("person_age", "Person_Age").replace(
        "credit_score", " credit_score"
    )
    data_dir = write_loan_files(
        tmp_path,
        [],
        [HEADER, ""],
        [invalid_header, RECORD],
        [",".join(INPUTS), RECORD, RECORD[:-2]],
    )
    assert collect_sorted_rows(validate_loan_files(spark, data_dir)) == [
        (0, "missing", None, 0, 0),
        (1, "empty", "", 0, 0),
        (2, "missing_columns", "person_age,credit_score", 1, 0),
        (3, "ok", "", 2, 1),
    ]
    build_features_from_files(spark, data_dir, settings)
    rerun_df = build_features_from_files(spark, data_dir, settings)
    assert collect_sorted_rows(
        rerun_df, "file_id", "line_no", "loan_status", "dti"
    ) == [(3, 3, None, 0.25)]
    quarantined_df = spark.read.parquet(f"{settings.output_dir}/quarantine/loan_files")
    assert collect_sorted_rows(quarantined_df) == [(2, "person_age,credit_score")]


def test_missing_or_empty_input_raises(spark, tmp_path):
    (tmp_path / "header.csv").write_text(HEADER + "\n")
    with pytest.raises(FileNotFoundError):
        load_loan_files(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(EmptyDatasetError):
        load_loan_files(spark, write_loan_files(tmp_path, [HEADER], []))
    with pytest.raises(EmptyDatasetError):
        read_csv(spark, str(tmp_path / "header.csv"))


@pytest.mark.parametrize("reader", ["plain", "delivery"])
def test_read_options_apply_to_files_on_disk(spark, tmp_path, reader):
    path = tmp_path / "loans.csv"
    path.write_bytes(
        "credit_score;person_education;term\r\n7.0;Maîtrise;36\r\nx;N/A;\r\n1;a;1\r\n".encode(
            "latin-1"
        )
    )
    options = {
        "sep": ";",
        "encoding": "ISO-8859-1",
        "types": {"term": "int"},
        "limit": 2,
    }
    if reader == "plain":
        loans_df = read_csv(spark, str(path), **options)
    else:
        loans_df = load_loan_files(spark, str(tmp_path), csv_path=str(path), **options)
    assert collect_sorted_rows(
        loans_df, "credit_score", "person_education", "term"
    ) == [(None, None, None), (7, "Maîtrise", 36)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, any_size):
    text = "\n".join(
        [
            "credit_score",
            *("" if line_no % 7 == 0 else str(line_no) for line_no in range(2, 3000)),
        ]
    )
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        loans_df = delivery_from_files(spark, str(tmp_path)).loans()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(loans_df, "line_no", "credit_score") == [
        (n, n) for n in range(2, 3000) if n % 7 for _ in "ab"
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "NA",
        "null",
        " a ",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#x",
        "\x00",
        "a\x00",
    ]
    texts += ["﻿", " \u0085", "\U0001f4b6", "\t", "é" * 100_000]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, INF, -INF, 2e23]
    rows = [(n, text, numbers[n % len(numbers)]) for n, text in enumerate(texts)]
    missing_value_rows = [(100, "", NAN), (101, None, None)]
    df = storage.create_local_df(
        spark, rows + missing_value_rows, "id int, text string, number double"
    )
    save_csv(df, str(tmp_path / "out"))
    actual = collect_sorted_rows(
        read_saved_csv(spark, str(tmp_path / "out"), df.schema)
    )
    assert list(map(repr, actual)) == list(
        map(repr, [*rows, (100, None, None), (101, None, None)])
    )


def test_saving_again_with_different_encoding_overwrites_output(
    spark, tmp_path, settings
):
    data_dir = add_rows(
        tmp_path, loan_applications=[make_application(1, person_education="Maîtrise")]
    )
    save_dataset_csv(spark, data_dir, settings, name="train")
    saved_df = save_dataset_csv(
        spark, data_dir, settings, name="train", encoding="ISO-8859-1"
    )
    assert collect_sorted_rows(saved_df, "application_id", "person_education") == [
        (1, "Maîtrise")
    ]
    (csv_file,) = (tmp_path / "output/processed/train").glob("*.csv")
    assert (
        csv_file.read_bytes().startswith(b"application_id,person_age")
        and b"Ma\xeetrise" in csv_file.read_bytes()
    )
