"""Test profiling of tables with arbitrary schemas, and approximate profiling."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from lendscope import storage
from lendscope.functions.numeric import percent_half_even
from lendscope.operators import profile
from lendscope.plans import profiling, profiling_sql
from lendscope.schema import NUMERIC_INPUTS, EmptyDatasetError, MissingColumnsError
from tests.support import INF, NAN, get_dataset_dir, collect_sorted_rows, run_sql


@pytest.fixture
def mixed(spark):
    rows = [
        (
            2**60 + 1,
            0.0,
            "b",
            True,
            date(2024, 2, 1),
            datetime(2024, 3, 10, 2, 30, 0, 5),
            None,
        ),
        (2**60 + 2, -0.0, "", False, date(2024, 1, 1), None, None),
        (2**60 + 3, NAN, "B", None, None, None, None),
        (2**60 + 4, -INF, None, True, None, None, None),
    ]
    schema = "id bigint, `a.b c` double, `it's` string, flag boolean, day date, moment timestamp_ntz, nothing int"
    return storage.create_local_df(spark, rows, schema)


def test_summarizes_mixed_column_types(mixed):
    assert [
        tuple(row)
        for row in profile.summarize(mixed, "id", examples=2)
        .orderBy("position")
        .collect()
    ] == [
        ("nothing", "int", "numeric", 4, 100, 0, [], [], 1),
        (
            "moment",
            "timestamp_ntz",
            "temporal",
            3,
            75,
            1,
            [],
            ["2024-03-10 02:30:00"],
            2,
        ),
        ("day", "date", "temporal", 2, 50, 2, [], ["2024-01-01", "2024-02-01"], 3),
        ("a.b c", "double", "numeric", 1, 25, 2, [-INF, 0], [], 4),
        ("it's", "string", "categorical", 1, 25, 3, [], ["b", ""], 5),
        ("flag", "boolean", "categorical", 1, 25, 2, [], ["false", "true"], 6),
        ("id", "bigint", "numeric", 0, 0, 4, [2.0**60, 2.0**60], [], 7),
    ]


def test_column_kinds(mixed):
    assert profile.column_kinds(mixed) == {
        "numeric": ["id", "a.b c", "nothing"],
        "categorical": ["it's", "flag"],
        "temporal": ["day", "moment"],
    }


def test_sketches_are_exact_at_low_cardinality(mixed):
    columns = ("column_name", "n_missing", "cardinality")
    assert collect_sorted_rows(
        profile.summarize_approximately(mixed), *columns
    ) == collect_sorted_rows(profile.summarize(mixed), *columns)


def test_empty_input_or_missing_target_column_raises(mixed):
    with pytest.raises(EmptyDatasetError):
        profile.summarize(mixed.limit(0))
    with pytest.raises(EmptyDatasetError):
        profile.class_distribution(mixed.limit(0), "flag")
    with pytest.raises(MissingColumnsError):
        profile.class_distribution(mixed, "loan_status")


def test_percentages_round_half_to_even(spark):
    ratios_df = storage.create_local_df(
        spark, [(1, 800), (3, 800), (201, 20000), (2, 3)], "part bigint, whole bigint"
    )
    assert [
        row[0] for row in ratios_df.select(percent_half_even("part", "whole")).collect()
    ] == [0.12, 0.38, 1, 66.67]


def test_approximate_cardinalities_are_within_tolerance(spark):
    data_dir = get_dataset_dir("sf0.1")
    exact = {
        row["column_name"]: row
        for row in run_sql(profiling_sql.COLUMN_PROFILES, data_dir).to_pylist()
    }
    estimates = profiling.profile_cardinality_approx(spark, data_dir).collect()
    assert {row.column_name for row in estimates} == set(exact)
    for row in estimates:
        assert row.n_missing == exact[row.column_name]["n_missing"]
        assert row.cardinality == pytest.approx(
            exact[row.column_name]["cardinality"], rel=0.05, abs=2
        )


def test_approximate_percentiles_are_within_rank_tolerance(spark):
    data_dir = get_dataset_dir("sf0.1")
    loans = pd.read_parquet(f"{data_dir}/loan_applications.parquet")
    estimates = (
        profiling.quantile_edges_approx(spark, data_dir)
        .toPandas()
        .sort_values("percent")
    )
    for feature in NUMERIC_INPUTS:
        values = np.sort(loans[feature][np.isfinite(loans[feature])])
        actual = estimates[estimates.feature == feature]
        rank = actual.percent * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert list(actual.percent) == list(range(1, 100)) and set(actual.n) == {
            len(values)
        }
        assert actual.edge.isin(values).all() and actual.edge.is_monotonic_increasing
        assert (np.searchsorted(values, actual.edge, "left") <= rank + tolerance).all()
        assert (np.searchsorted(values, actual.edge, "right") >= rank - tolerance).all()
