"""Test drift metrics against a NumPy reference implementation on edge-case samples."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from lendscope.operators import drift, trends
from lendscope.operators.distributions import exact_quantiles
from lendscope.operators.sketches import approximate_ks
from lendscope.plans.datasets import split_dataset
from lendscope.plans.drift import split_drift_check
from lendscope.schema import NUMERIC_INPUTS, MissingColumnsError
from tests.support import assert_tables_equal, get_dataset_dir, collect_sorted_rows

RNG = np.random.default_rng(3)
SAMPLES = {
    "shifted": (RNG.normal(size=2001), RNG.normal(0.4, 2, size=1500)),
    "far apart": (RNG.normal(size=301), RNG.normal(1e6, size=200)),
    "tied": (RNG.poisson(1, size=1001), RNG.poisson(2, size=999)),
    "binary": (np.arange(101) % 2, np.ones(50)),
    "constant": (np.full(11, 5), np.full(7, 5)),
    "on the edges": (np.arange(101) / 100, np.arange(11) / 10),
    "outliers": (
        np.append(RNG.random(30_000), 1e300),
        np.append(RNG.random(20_000) ** 2, [np.nan, -np.inf]),
    ),
    "single": (np.array([1]), np.array([2])),
}


def compute_expected_drift(expected, actual, bins: int = 10) -> dict:
    samples = [
        np.sort(sample[np.isfinite(sample)])
        for sample in (np.asarray(expected), np.asarray(actual))
    ]
    ranks = np.arange(len(samples[0]))
    edges = np.unique(
        np.interp(np.arange(bins + 1) * ranks[-1] / bins, ranks, samples[0])
    )

    def compute_bin_proportions(bin_spec, empty_bin_value: float):
        return (
            np.array(
                [
                    n / len(sample) or empty_bin_value
                    for n in np.histogram(sample, bin_spec)[0]
                ]
            )
            for sample in samples
        )

    psi = (
        sum(
            (p - q) * np.log(p / q)
            for p, q in zip(*compute_bin_proportions(edges, 1e-4))
        )
        if len(edges) > 2
        else 0
    )
    ecdfs = [
        np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
        for sample in samples
    ]
    sqrt_proportions = [
        np.sqrt(proportions / 2) for proportions in compute_bin_proportions(bins, 1e-8)
    ]
    return {
        "psi": psi,
        "ks": np.abs(ecdfs[0] - ecdfs[1]).max(),
        "hellinger": np.linalg.norm(sqrt_proportions[0] - sqrt_proportions[1]),
    }


def create_sample_df(spark, index: int):
    columns = {
        name: pd.Series(pair[index], dtype=float) for name, pair in SAMPLES.items()
    }
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.mark.parametrize("bins", [1, 10, 64])
def test_drift_metrics_match_numpy(spark, bins, any_size):
    report = {
        row.feature: row
        for row in drift.drift_report(
            create_sample_df(spark, 0), create_sample_df(spark, 1), bins=bins
        ).collect()
    }
    for name, pair in SAMPLES.items():
        expected = compute_expected_drift(*pair, bins)
        assert {metric: report[name][metric] for metric in expected} == pytest.approx(
            expected, abs=1e-12
        ), name


def test_exact_quantiles_match_numpy_for_small_groups(spark, any_size):
    groups = {size: RNG.integers(0, 30, size).astype(float) for size in range(1, 40)}
    rows = pd.DataFrame(
        [(size, value) for size, values in groups.items() for value in values],
        columns=["size", "x"],
    )
    actual = exact_quantiles(
        spark.createDataFrame(rows), ["x"], 7, by=["size"]
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert row.quantiles == pytest.approx(
            np.quantile(groups[row["size"]], np.arange(8) / 7)
        )


def test_hellinger_detects_location_shift_only_with_shared_bins(spark):
    expected_df = spark.range(1001).selectExpr("id AS x")
    actual_df = expected_df.selectExpr("x + 1000000 AS x")
    separate_bins_row, shared_bins_row = (
        drift.drift_report(expected_df, actual_df, shared_bins=flag).first()
        for flag in (False, True)
    )
    assert (
        separate_bins_row.hellinger == 0
        and shared_bins_row.hellinger > 0.999
        and shared_bins_row.n_outside == 1001
    )


def test_features_default_to_numeric_columns_and_are_required_in_both_datasets(spark):
    expected_df = spark.range(20).selectExpr(
        "id AS x", "id AS gone", "id > 3 AS flag", "'a' AS text"
    )
    actual_df = spark.range(2, 22).selectExpr("double(id) AS x", "int(NULL) AS gone")
    alerts_df = drift.with_alerts(drift.drift_report(expected_df, actual_df), 0.25, 0.1)
    assert collect_sorted_rows(alerts_df, "feature", "ks", "ks_alert") == [
        ("x", 0.1, False)
    ]
    for input_dfs, sizes in (
        ((expected_df, actual_df), (20, 0)),
        ((actual_df, expected_df), (0, 20)),
    ):
        one_sided_df = drift.drift_report(*input_dfs, ["gone"], keep_one_sided=True)
        assert collect_sorted_rows(
            one_sided_df, "n_expected", "n_actual", "psi", "ks", "hellinger"
        ) == [(*sizes, None, None, None)]
    with pytest.raises(
        MissingColumnsError, match="actual dataset lacks the columns: gone"
    ):
        drift.drift_report(expected_df, actual_df.drop("gone"))


def test_multi_pass_monthly_drift_matches_single_pass(spark, monkeypatch):
    history_df = spark.range(900).selectExpr(
        "timestampadd(HOUR, id * 6, TIMESTAMP_NTZ '2024-11-01') AS moment",
        "id * 37 % 101 + id / 50 AS x",
    )
    single_pass_df = trends.drift_by_month(
        history_df, ["x"], "moment", date(2025, 1, 1)
    )
    monkeypatch.setattr(trends, "MONTHS_PER_PASS", 4)
    assert single_pass_df.count() == 6
    assert_tables_equal(
        trends.drift_by_month(history_df, ["x"], "moment", date(2025, 1, 1)),
        single_pass_df,
    )


def test_approximate_ks_is_within_tolerance(spark):
    estimates = dict(
        collect_sorted_rows(
            approximate_ks(
                create_sample_df(spark, 0), create_sample_df(spark, 1), list(SAMPLES)
            ),
            "feature",
            "ks",
        )
    )
    assert estimates == pytest.approx(
        {name: compute_expected_drift(*pair)["ks"] for name, pair in SAMPLES.items()},
        abs=0.0014,
    )


def test_split_drift_check_compares_train_and_test_sets(spark):
    data_dir = get_dataset_dir("sf0.01")
    split_assignments = split_dataset(spark, data_dir, save=False).toPandas()
    loans = pd.read_parquet(f"{data_dir}/loan_applications.parquet").merge(
        split_assignments, on="application_id"
    )
    report = split_drift_check(spark, data_dir).collect()
    assert sorted(row.feature for row in report) == sorted(NUMERIC_INPUTS)
    for row in report:
        expected = compute_expected_drift(
            *(loans[row.feature][loans.split == name] for name in ("train", "test"))
        )
        assert {metric: row[metric] for metric in expected} == pytest.approx(expected)
        assert row.n_values == np.isfinite(loans[row.feature]).sum()
        assert row.ks <= 2.5 * np.sqrt(1 / row.n_expected + 1 / row.n_actual)
