"""Explanations of trained, registered models are consistent with their predictions."""

from dataclasses import replace

import numpy as np
import pytest

from lendscope.plans import training
from lendscope.settings import Backend, Settings
from tests.support import add_rows, make_application, assert_tables_equal

BACKENDS = {"trees": Backend("boosted_trees", 4, 0.3, 3), "linear": Backend("logistic")}


def loans(**overrides) -> list[dict]:
    """Return synthetic applications that are approved when the credit score is at least 600."""
    return [
        make_application(i, credit_score=400 + i, loan_status=int(i >= 200))
        | {
            "loan_intent": ("MEDICAL", "VENTURE", None)[i % 3],
            "person_age": (30.0, None)[i % 7 == 0],
        }
        | overrides
        for i in range(400)
    ]


@pytest.fixture(scope="module", params=BACKENDS)
def trained(request, spark, tmp_path_factory):
    data_dir = add_rows(tmp_path_factory.mktemp("loans"), loan_applications=loans())
    settings = replace(
        Settings(),
        output_dir=f"{data_dir}/output",
        backends=BACKENDS,
        training_backend=request.param,
    )
    return (
        data_dir,
        settings,
        training.train_model(spark, data_dir, settings)
        .toPandas()
        .set_index("application_id"),
    )


def test_contributions_sum_to_log_odds_and_identify_top_feature(spark, trained):
    data_dir, settings, scored_pdf = trained
    explanations_pdf = training.explain_trained_model(
        spark, data_dir, settings
    ).toPandas()
    totals_pdf = (
        explanations_pdf.groupby("application_id")
        .agg({"contribution": "sum", "base_value": "max"})
        .loc[scored_pdf.index]
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-totals_pdf.sum(axis=1))), scored_pdf.probability, atol=1e-9
    )
    assert totals_pdf.contribution[scored_pdf.split == "train"].mean() == pytest.approx(
        0, abs=1e-6
    )
    importances = (
        explanations_pdf.contribution.abs().groupby(explanations_pdf.feature).mean()
    )
    assert "score" in importances.idxmax() and importances[
        "loan_amnt"
    ] == pytest.approx(0, abs=1e-9)


def test_ice_curve_matches_prediction_for_modified_application(
    spark, trained, tmp_path
):
    data_dir, settings, _ = trained
    modified_dir = add_rows(tmp_path, loan_applications=loans(credit_score=750))
    expected_df = training.apply_trained_model(spark, modified_dir, settings)
    curves_df = training.vary_trained_model(
        spark, data_dir, settings, grid=[450, 750, 750]
    )
    assert_tables_equal(
        curves_df.where("grid_value = 750").drop("grid_value"), expected_df
    )
    low, high = sorted(
        training.vary_trained_model(
            spark, data_dir, settings, grid=[450, 750], average=True
        ).collect()
    )
    assert (low.n, high.n) == (
        400,
        400,
    ) and low.mean_probability < 0.5 < high.mean_probability


@pytest.mark.parametrize("feature", ["loan_intent", "person_age"])
def test_ice_curve_requires_numeric_feature_and_grid(spark, tmp_path, feature):
    with pytest.raises(ValueError):
        training.vary_trained_model(spark, str(tmp_path), feature=feature)
