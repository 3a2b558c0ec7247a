"""Test calibration methods against slow reference implementations, and test the jobs that use them."""

import numpy as np
import pandas as pd
import pytest

from lendscope import storage
from lendscope.operators import calibration
from lendscope.operators.ranking import count_scores
from lendscope.plans import calibration as jobs
from lendscope.plans import lending, lending_sql
from lendscope.plans.inputs_sql import LATEST_SCORES
from tests.support import (
    add_rows,
    make_application,
    get_dataset_dir,
    make_model_score,
    make_outcome,
    collect_sorted_rows,
    run_sql,
    version,
)

RNG = np.random.default_rng(11)


def logit(scores):
    clipped = np.clip(np.asarray(scores, float), 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


def expit(margins):
    return np.exp(-np.logaddexp(0, -margins))


def root(decreasing_fn, low: float, high: float) -> float:
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
    return low


def residuals(margins, labels):
    return np.where(np.asarray(labels) == 1, expit(-margins), -expit(margins))


def platt_by_bisection(scores, labels) -> tuple[float, float]:
    logits = logit(scores)

    def fit_intercept(a: float) -> float:
        return root(lambda b: residuals(a * logits + b, labels).sum(), -1e5, 1e5)

    a = root(
        lambda a: residuals(a * logits + fit_intercept(a), labels)
        @ (logits - logits.mean()),
        -5e3,
        5e3,
    )
    return a, fit_intercept(a)


def temperature_by_bisection(scores, labels) -> float:
    logits = logit(scores)
    return (
        1 / root(lambda slope: residuals(slope * logits, labels) @ logits, 0.05, 20)
        if logits.any()
        else 1
    )


def isotonic_by_min_max(scores, labels, query_scores):
    """Fit isotonic regression with the max-min formula and interpolate at `query_scores`.

    Each fitted value is the maximum, over start indices, of the minimum mean label of an interval containing the score.
    """
    label_stats = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "count"])
    )
    fitted = np.zeros(len(label_stats))
    for start in range(len(label_stats)):
        means = np.cumsum(label_stats["sum"].to_numpy()[start:]) / np.cumsum(
            label_stats["count"].to_numpy()[start:]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(query_scores, label_stats.index, fitted)


def make_labeled_sample(margins, scores) -> tuple:
    return scores, (RNG.random(len(margins)) < expit(margins)).astype(int)


MARGINS = RNG.normal(-1, 1.5, 800)
SAMPLES = [
    make_labeled_sample(MARGINS, expit(4 * MARGINS)),
    make_labeled_sample(MARGINS, expit(MARGINS).round(1)),
    make_labeled_sample(MARGINS, expit(-MARGINS)),
    make_labeled_sample(MARGINS, expit(-9 + MARGINS / 1000)),
    ([0.0, 0.1, 0.499, 0.501, 0.9, 1.0], [0, 0, 1, 0, 1, 1]),
    ([0.01] * 500 + [0.9, 0.95, 0.99, 1.0], [0] * 500 + [1, 0, 1, 1]),
]
DEGENERATE_PLATT_SAMPLES = [
    ([0.1, 0.3, 0.3, 0.9], [0, 0, 1, 1]),
    ([0.0, 0.2], [0, 0]),
    ([0.5, 0.5], [0, 1]),
    ([0.7], [0]),
]


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        (model_id, float(score), int(label))
        for model_id, sample in enumerate(SAMPLES + DEGENERATE_PLATT_SAMPLES)
        for score, label in zip(*sample, strict=True)
    ]
    return count_scores(
        storage.create_local_df(
            spark, rows, "model_id bigint, score double, label int"
        ),
        ["model_id"],
    )


def test_platt_finds_maximum_likelihood_fit_when_it_exists(counts):
    fits = calibration.fit_platt(counts)
    assert sorted(fits) == list(range(len(SAMPLES)))
    for model_id, sample in enumerate(SAMPLES):
        assert (fits[model_id].a, fits[model_id].b) == pytest.approx(
            platt_by_bisection(*sample), rel=1e-8, abs=1e-9
        )


def test_temperature_matches_reference_including_at_bounds(counts):
    expected = {
        model_id: temperature_by_bisection(*sample)
        for model_id, sample in enumerate(SAMPLES + DEGENERATE_PLATT_SAMPLES)
    }
    assert calibration.fit_temperature(counts) == pytest.approx(expected, rel=1e-9)
    assert {0.05, 1, 20} <= {round(temperature, 9) for temperature in expected.values()}


def test_isotonic_matches_reference_across_partitions(spark, counts, any_size):
    grid = sorted({*np.linspace(0, 1, 41).tolist(), *SAMPLES[3][0][:20].tolist(), 0.3})
    rows = [(model_id, score) for model_id in range(20) for score in grid]
    scores_df = storage.create_local_df(spark, rows, "model_id bigint, score double")
    curves = calibration.fit_isotonic(storage.materialize(counts.repartition(5)))
    actual = (
        calibration.apply_isotonic(scores_df, curves)
        .toPandas()
        .sort_values(["model_id", "score"])
    )
    expected = np.concatenate(
        [
            isotonic_by_min_max(*sample, grid)
            for sample in SAMPLES + DEGENERATE_PLATT_SAMPLES
        ]
    )
    np.testing.assert_allclose(actual.calibrated, expected, atol=1e-12)


@pytest.fixture(scope="module")
def later():
    """Return the shared dataset's production scores with reference values for each calibration method."""
    sql = f"WITH {LATEST_SCORES} SELECT * FROM latest LEFT JOIN loan_outcomes USING (application_id)"
    model_frames = []
    for _, scores in (
        run_sql(sql, get_dataset_dir("sf0.01")).to_pandas().groupby("model_id")
    ):
        is_pre_production = scores.scored_ts < "2025-01-01"
        train = scores[is_pre_production & scores.defaulted.isin([0, 1])]
        production = scores[~is_pre_production].assign(raw=scores.score)
        if len(train):
            a, b = platt_by_bisection(train.score, train.defaulted)
            production = production.assign(
                a=a,
                b=b,
                platt=expit(a * logit(production.score) + b),
                isotonic=isotonic_by_min_max(
                    train.score, train.defaulted, production.score
                ),
                temperature=expit(
                    logit(production.score)
                    / temperature_by_bisection(train.score, train.defaulted)
                ),
            )
        model_frames.append(production)
    return (
        pd.concat(model_frames).set_index(["model_id", "application_id"]).sort_index()
    )


def assert_close(result_df, expected: pd.DataFrame) -> None:
    actual = (
        result_df.toPandas()
        .set_index(expected.index.names)
        .sort_index()[expected.columns]
    )
    pd.testing.assert_frame_equal(
        actual, expected.sort_index(), check_dtype=False, rtol=1e-8, atol=1e-12
    )


@pytest.mark.parametrize("method", ["platt", "isotonic", "temperature"])
def test_jobs_calibrate_production_scores_and_save_fits(spark, later, settings, method):
    expected = later[method].dropna().to_frame("calibrated")
    assert_close(
        getattr(jobs, f"calibrate_{method}")(
            spark, get_dataset_dir("sf0.01"), settings
        ),
        expected,
    )
    saved_fits = pd.read_parquet(f"{settings.output_dir}/fitted/{method}")
    assert set(saved_fits.model_id) == set(expected.index.get_level_values("model_id"))


def test_compare_calibrations_matches_reference_metrics(spark, later):
    methods = ["raw", "platt", "isotonic", "temperature"]
    cases = later[later.defaulted.isin([0, 1])].reset_index()
    cases = cases.melt(["model_id", "defaulted"], methods, "method", "p").dropna()
    cases["error"] = (cases.p - cases.defaulted) ** 2
    cases["loss"] = -np.log(
        np.maximum(np.where(cases.defaulted == 1, cases.p, 1 - cases.p), 1e-15)
    )
    expected = cases.groupby(["model_id", "method"]).agg(
        n=("p", "size"),
        default_rate=("defaulted", "mean"),
        mean_probability=("p", "mean"),
        brier=("error", "mean"),
        log_loss=("loss", "mean"),
    )
    assert_close(jobs.compare_calibrations(spark, get_dataset_dir("sf0.01")), expected)


def test_ensemble_averages_platt_probabilities(spark, later):
    per_application = later.platt.dropna().groupby("application_id")
    expected = per_application.agg(
        n_models="size", probability="mean", lowest="min", highest="max"
    )
    assert_close(jobs.calibrated_ensemble(spark, get_dataset_dir("sf0.01")), expected)


@pytest.fixture(scope="module")
def champion_curve(later):
    versions = pd.read_parquet(f"{get_dataset_dir('sf0.01')}/model_versions.parquet")
    fit = later.loc[versions.model_id[versions.stage == "champion"].max()].iloc[0]
    return lambda scores: expit(fit.a * logit(scores) + fit.b)


def test_calibrated_expected_loss(spark, champion_curve):
    sql = f"""SELECT DISTINCT * FROM ({lending_sql.EXPECTED_LOSSES}) NATURAL JOIN loan_exposures
              WHERE expected_loss IS NOT NULL AND year(as_of_date) >= 2025"""
    exposures = run_sql(sql, get_dataset_dir("sf0.01")).to_pandas()
    exposures["loss"] = (
        champion_curve(exposures.pd) * exposures.lgd * exposures.ead.clip(lower=0)
    )
    expected = exposures.groupby("as_of_date").agg(
        n_valued=("loss", "size"),
        raw_loss=("expected_loss", "sum"),
        calibrated_loss=("loss", "sum"),
    )
    assert_close(
        lending.calibrated_expected_loss(spark, get_dataset_dir("sf0.01")), expected
    )


def test_approved_loans_are_priced_to_earn_required_return(spark, champion_curve):
    data_dir = get_dataset_dir("sf0.01")
    prices = lending.risk_based_pricing(
        spark, data_dir, policy={"loss_given_default": 0.6}
    ).toPandas()
    decisions = run_sql(lending_sql.CHAMPION_DECISIONS, data_dir).to_pandas()
    assert sorted(prices.application_id) == sorted(
        decisions.application_id[decisions.decision == "approve"]
    )
    np.testing.assert_allclose(
        prices.calibrated_pd, champion_curve(prices.pd), rtol=1e-8
    )
    implied_return = (
        1 - prices.calibrated_pd
    ) * prices.offered_rate / 100 - prices.calibrated_pd * 0.6
    np.testing.assert_allclose(implied_return, 0.065)


def test_uncalibrated_champion_has_null_calibrated_loss_and_prices_on_raw_pd(
    spark, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        loan_applications=[make_application(1)],
        model_versions=[version(1, "champion")],
        model_scores=[make_model_score(1, 1, 1, 0.125)],
        loan_outcomes=[make_outcome(1, 0)],
        loan_exposures=[(1, pd.Timestamp("2025-03-31").date(), 800.0, 0.5)],
    )
    assert collect_sorted_rows(
        lending.calibrated_expected_loss(spark, data_dir), "raw_loss", "calibrated_loss"
    ) == [(50, None)]
    assert collect_sorted_rows(
        lending.risk_based_pricing(spark, data_dir), "calibrated_pd", "is_calibrated"
    ) == [(0.125, False)]


def test_pricing_uses_latest_valid_terms_for_purpose_or_falls_back_to_other(
    spark, tmp_path
):
    data_dir = add_rows(
        tmp_path,
        loan_applications=[
            make_application(1),
            make_application(2, loan_intent="medical"),
            make_application(3, loan_intent=None),
        ],
        model_versions=[version(1, "champion")],
        model_scores=[
            make_model_score(app_id, 1, app_id, 0.125) for app_id in (1, 2, 3)
        ],
        loan_outcomes=[],
        pricing_terms=[
            (1, "MEDICAL", 0.5, 0.0, 0.0, 0.5),
            (2, "MEDICAL", 0.01, 0.005, 0.005, 0.4),
            (3, "MEDICAL", 3.0, 0.0, 0.0, 0.5),
            (4, "OTHER", 0.02, 0.01, 0.01, 0.8),
            (5, "OTHER", None, 0.0, 0.0, 0.5),
            (6, None, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    actual = collect_sorted_rows(
        lending.pricing_by_purpose(spark, data_dir),
        "terms_id",
        "offered_rate",
        "expected_loss",
    )
    assert actual == [
        pytest.approx(row) for row in ((2, 8, 600), (4, 16, 1200), (4, 16, 1200))
    ]
