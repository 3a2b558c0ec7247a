"""Test metric edge cases, approximate metrics, and registry updates from evaluation and champion selection."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from lendscope import storage
from lendscope.functions import confusion
from lendscope.operators import accuracy, ranking
from lendscope.operators.sketches import approximate_ranking
from lendscope.plans.evaluation import evaluate_models, switch_champion
from lendscope.sources.workspace import Workspace
from tests.support import (
    NAN,
    add_rows,
    make_model_score,
    make_outcome,
    pairwise_auc,
    report,
    collect_sorted_rows,
    version,
)

CONFUSION_MATRIX_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"
GOOD = [0.1, 0.2, 0.8, 0.9]
FAIR = [0.1, 0.8, 0.2, 0.9]
POOR = [0.9, 0.8, 0.2, 0.1]


def write_model_comparison_tables(
    data_dir, stages: dict[int, str], scores: dict[int, list], labels=(0, 0, 1, 1)
) -> str:
    return add_rows(
        data_dir,
        model_versions=[version(model_id, stage) for model_id, stage in stages.items()],
        model_scores=[
            make_model_score(100 * model_id + app_id, model_id, app_id, score)
            for model_id, values in scores.items()
            for app_id, score in enumerate(values)
        ],
        loan_outcomes=[
            make_outcome(app_id, label) for app_id, label in enumerate(labels)
        ],
    )


def test_metrics_are_unchanged_when_counts_scale_to_trillions(spark):
    metric_columns = confusion.metrics(
        "accuracy", "balanced_accuracy", "f1", "youden", "mcc", "kappa"
    )
    matrices = [[scale * cell for cell in (20, 10, 5, 15)] for scale in (1, 10**12)]
    for row in (
        storage.create_local_df(spark, matrices, CONFUSION_MATRIX_SCHEMA)
        .select(*metric_columns.values())
        .collect()
    ):
        assert list(row) == pytest.approx(
            [0.7, 0.7, 8 / 11, 0.4, 1 / math.sqrt(6), 0.4], rel=1e-14
        )


@pytest.mark.parametrize("scale", [1, 1_000_003, 30_000_001])
def test_mcc_sort_key_preserves_exact_order_and_ties(spark, scale):
    matrices = [
        (tp, fp, 12 - tp, 24 - fp)
        for tp in range(13)
        for fp in range(25)
        if 0 < tp + fp < 36
    ]
    confusion_df = storage.create_local_df(
        spark,
        [[scale * cell for cell in matrix] for matrix in matrices],
        CONFUSION_MATRIX_SCHEMA,
    )
    actual_keys = pd.Series(
        [row[0] for row in confusion_df.select(confusion.mcc_sort_key()).collect()]
    )
    exact_keys = [
        Fraction((det := tp * tn - fp * fn) * abs(det), (tp + fp) * (fn + tn))
        for tp, fp, fn, tn in matrices
    ]
    assert list(actual_keys.rank()) == list(pd.Series(exact_keys).rank())


def test_mcc_sort_key_does_not_overflow(spark):
    matrices = [
        [10**12 * cell for cell in matrix]
        for matrix in ((1, 3, 3, 1), (2, 2, 2, 2), (3, 1, 1, 3))
    ]
    sort_keys_df = storage.create_local_df(
        spark, matrices, CONFUSION_MATRIX_SCHEMA
    ).select(confusion.mcc_sort_key())
    low, zero, high = (row[0] for row in sort_keys_df.collect())
    assert low < zero == 0 < high


def test_min_cost_thresholds_use_custom_costs_and_approve_all_on_tie(spark):
    scores_df = storage.create_local_df(
        spark, [(0.9, 0), (0.5, 1), (0.1, 0)], "score double, label int"
    )
    assert collect_sorted_rows(
        ranking.min_cost_thresholds(scores_df, [], [1, 2.5, 4], good_refusal_cost=2.5)
    ) == [
        (1, None, 1, 0, 1),
        (2.5, None, 1, 0, 2.5),
        (4, 0.5, 0, 1, 2.5),
    ]


def test_approximate_ranking_is_within_tolerance_for_tied_and_clustered_scores(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(30_000) < 0.05).astype("int32")
    base_scores = 1 / (1 + np.exp(-rng.normal(labels - 2.0)))
    distributions = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "crowded": base_scores**9 * 1e-9,
        "reversed": 1 - base_scores,
    }
    rows = pd.concat(
        pd.DataFrame({"shape": name, "score": s, "label": labels})
        for name, s in distributions.items()
    )
    scores_df = storage.materialize(spark.createDataFrame(rows))
    exact = {
        row.shape: row
        for row in ranking.ranking_metrics(scores_df, ["shape"]).collect()
    }
    estimates = {
        row.shape: row for row in approximate_ranking(scores_df, ["shape"]).collect()
    }
    for name, scores in distributions.items():
        assert exact[name].auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)
        assert (estimates[name].n, estimates[name].positives) == (
            len(labels),
            labels.sum(),
        )
        assert (estimates[name].auc, estimates[name].ks) == pytest.approx(
            (exact[name].auc, exact[name].ks), abs=0.0014
        )


def test_evaluate_models_upserts_evaluations_by_model(spark, tmp_path, settings):
    evaluate_models(
        spark,
        write_model_comparison_tables(tmp_path / "first", {}, {1: GOOD, 2: GOOD}),
        settings,
    )
    data_dir = write_model_comparison_tables(
        tmp_path / "second", {}, {2: [*FAIR, 0.5, NAN, None, 1.2]}
    )
    flipped_metrics_df = evaluate_models(
        spark, data_dir, settings, threshold=0.2, positive=0
    )
    assert collect_sorted_rows(flipped_metrics_df, "tp", "fp", "fn", "tn", "auc") == [
        (1, 2, 1, 0, 0.25)
    ]
    evaluations_df = (
        Workspace(spark, settings.output_dir).working_registry().evaluations()
    )
    assert collect_sorted_rows(evaluations_df, "model_id", "auc") == [(1, 1), (2, 0.25)]
    assert report(settings, "evaluate_models") == {
        "invalid_scores": 3,
        "scores_without_outcome": 1,
    }


def test_switch_champion_is_idempotent(spark, tmp_path, settings):
    stages = {
        1: "champion",
        2: "challenger",
        3: "challenger",
        4: "challenger",
        5: "archived",
    }
    data_dir = write_model_comparison_tables(
        tmp_path, stages, {1: FAIR, 2: GOOD, 3: GOOD, 5: GOOD}
    )
    for _ in range(2):
        assert collect_sorted_rows(switch_champion(spark, data_dir, settings)) == [
            (1, "champion", "archived", 0.75),
            (2, "challenger", "champion", 1),
            (3, "challenger", "challenger", 1),
            (4, "challenger", "challenger", None),
            (5, "archived", "archived", None),
        ]
    assert collect_sorted_rows(
        Workspace(spark, settings.output_dir).working_registry().switches()
    ) == [(1, 0.75, 2, 1)]


@pytest.mark.parametrize(
    ("stages", "scores", "labels", "expected"),
    [
        (
            ("challenger", "champion"),
            {1: FAIR, 2: FAIR},
            (0, 0, 1, 1),
            [("challenger", 0.75), ("champion", 0.75)],
        ),
        (
            ("challenger", "champion"),
            {1: GOOD, 2: POOR},
            (0, 0, 0, -1),
            [("challenger", None), ("champion", None)],
        ),
        (
            ("challenger", "champion"),
            {1: GOOD},
            (0, 0, 1, 1),
            [("challenger", None), ("champion", None)],
        ),
        (
            ("challenger", "challenger"),
            {1: POOR, 2: FAIR},
            (0, 0, 1, 1),
            [("challenger", 0), ("champion", 0.75)],
        ),
    ],
    ids=["tie", "one class", "champion without cases", "no champion"],
)
def test_switch_champion_edge_cases(spark, tmp_path, stages, scores, labels, expected):
    result_df = switch_champion(
        spark,
        write_model_comparison_tables(
            tmp_path, dict(enumerate(stages, 1)), scores, labels
        ),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "model_id", "new_stage", "auc")
    ] == expected


def test_auc_interval_matches_pairwise_delong_reference(spark, any_size):
    rng = np.random.default_rng(3)
    labels = rng.random(300) < 0.2
    scores = np.round(rng.random(300) * 0.7 + labels * 0.2, 2)
    scores_df = storage.create_local_df(
        spark, zip(scores.tolist(), map(int, labels)), "score double, label int"
    )
    concordance = (scores[labels][:, None] > scores[~labels]) + (
        scores[labels][:, None] == scores[~labels]
    ) / 2
    std_error = np.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )
    actual = ranking.auc_interval(scores_df, confidence=0.9).first()
    expected = (
        concordance.mean(),
        std_error,
        concordance.mean() - 1.644854 * std_error,
        concordance.mean() + 1.644854 * std_error,
    )
    assert (
        actual.auc,
        actual.standard_error,
        actual.low,
        actual.high,
    ) == pytest.approx(expected)


def test_backtest_grades_flags_understated_and_overstated_risk(spark):
    # Each score has 1,000 rows. With a score of 0, even a single default means the risk is understated.
    default_counts = {0.0: 1, 0.1: 105, 0.3: 400, 0.6: 500}
    rows = [
        (score, int(i < count))
        for score, count in default_counts.items()
        for i in range(1000)
    ]
    backtest_df = accuracy.backtest_grades(
        storage.create_local_df(spark, rows, "score double, label int"),
        [],
        [0.1, 0.3, 0.6],
    )
    expected_verdicts = [
        "risk_understated",
        "consistent",
        "risk_understated",
        "risk_overstated",
    ]
    assert collect_sorted_rows(backtest_df, "grade", "verdict") == list(
        enumerate(expected_verdicts, start=1)
    )
