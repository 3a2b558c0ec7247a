"""Test stored model explanations against brute-force reference values computed over all feature subsets."""

from functools import cache
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest

from lendscope import storage
from lendscope.functions import margins
from lendscope.models import Fork, Leaf, StoredModel, Term
from lendscope.operators import scoring as scoring_operators
from lendscope.operators import shapley
from lendscope.operators.surrogates import explain_locally
from lendscope.plans import scoring
from lendscope.plans.features_sql import APPLICATION_FEATURES
from lendscope.sources import stored_models
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    add_rows,
    make_application,
    assert_tables_equal,
    get_dataset_dir,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    version,
)


class ShapleyValueFunction:
    """Compute a stored model's margin for every application, given a subset of known features."""

    def __init__(
        self,
        loans: pd.DataFrame,
        intercept: float,
        terms: pd.DataFrame,
        nodes: pd.DataFrame,
    ):
        self.loans = loans
        self.intercept = np.nan_to_num(intercept)
        self.terms = list(terms.itertuples())
        self.values = {
            name: loans[name].to_numpy(float) for name in loans.select_dtypes("number")
        }
        self.nodes = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}
        split_nodes = nodes.dropna(subset=["feature", "threshold"])
        self.splits = {
            (node.tree_no, node.node_no): node for node in split_nodes.itertuples()
        }
        self.features = sorted(
            {component.feature for component in [*self.terms, *self.splits.values()]}
        )
        self.worth = cache(
            lambda known_features: self.margin(self.values, known_features)
        )

    def margin(self, values: dict, known_features) -> np.ndarray:
        def evaluate_node(tree_no: int, node_no: int):
            node = self.nodes[tree_no, node_no]
            if (tree_no, node_no) not in self.splits:
                return node.node_value
            left = evaluate_node(tree_no, 2 * node_no)
            right = evaluate_node(tree_no, 2 * node_no + 1)
            if node.feature in known_features:
                value = values[node.feature]
                return np.where(
                    np.where(
                        np.isnan(value), node.missing_left, value < node.threshold
                    ),
                    left,
                    right,
                )
            covers = (
                self.nodes[tree_no, 2 * node_no].cover,
                self.nodes[tree_no, 2 * node_no + 1].cover,
            )
            return (covers[0] * left + covers[1] * right) / sum(covers)

        linear_margins = [
            np.nan_to_num(t.weight * (values[t.feature] - t.center))
            for t in self.terms
            if t.feature in known_features
        ]
        tree_margins = [evaluate_node(*key) for key in self.nodes if key[1] == 1]
        return (
            np.full(len(self.loans), self.intercept)
            + sum(linear_margins)
            + sum(tree_margins)
        )

    def others(self, *features: str):
        remaining = [name for name in self.features if name not in features]
        return (
            frozenset(subset)
            for size in range(len(remaining) + 1)
            for subset in combinations(remaining, size)
        )

    def shapley(self, feature: str) -> np.ndarray:
        m, v = len(self.features), self.worth
        return sum(
            factorial(len(s))
            * factorial(m - len(s) - 1)
            / factorial(m)
            * (v(s | {feature}) - v(s))
            for s in self.others(feature)
        )

    def interaction(self, a: str, b: str) -> np.ndarray:
        m, v = len(self.features), self.worth
        return sum(
            (v(s | {a, b}) - v(s | {a}) - v(s | {b}) + v(s))
            * (factorial(len(s)) * factorial(m - len(s) - 2) / (2 * factorial(m - 1)))
            for s in self.others(a, b)
        )

    def pairs_on_a_path(self) -> set[tuple[str, str]]:
        return {
            tuple(
                sorted(
                    (node.feature, self.splits[tree_no, node_no >> levels_up].feature)
                )
            )
            for (tree_no, node_no), node in self.splits.items()
            for levels_up in range(1, int(node_no).bit_length())
            if node.feature != self.splits[tree_no, node_no >> levels_up].feature
        }


@pytest.fixture(scope="module", params=["shared", "awkward"])
def folder(request, tmp_path_factory):
    return (
        get_dataset_dir("sf0.001")
        if request.param == "shared"
        else write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def games(folder) -> dict[int, ShapleyValueFunction]:
    loans_query = f"""FROM ({APPLICATION_FEATURES})
        JOIN (SELECT application_id, application_ts FROM loan_applications) USING (application_id)
        LEFT JOIN loan_outcomes USING (application_id)"""
    loans = run_sql(loans_query, folder).to_pandas()
    table_names = ("model_versions", "model_terms", "model_nodes")
    versions, terms, nodes = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in table_names
    )
    return {
        model_id: ShapleyValueFunction(
            loans,
            intercept,
            terms[terms.model_id == model_id],
            nodes[nodes.model_id == model_id],
        )
        for model_id, intercept in zip(
            versions.model_id, versions.intercept, strict=True
        )
        if model_id in {*terms.model_id, *nodes.model_id}
    }


@pytest.fixture(scope="module")
def contributions(games) -> pd.DataFrame:
    return pd.concat(
        (
            value_fn.loans[["application_id", "application_ts"]].assign(
                model_id=model_id,
                feature=feature,
                feature_value=value_fn.values[feature],
                contribution=value_fn.shapley(feature),
                base_value=value_fn.worth(frozenset()),
                probability=1
                / (1 + np.exp(-value_fn.worth(frozenset(value_fn.features)))),
            )
            for model_id, value_fn in games.items()
            for feature in value_fn.features
        ),
        ignore_index=True,
    )


def assert_close(result_df, expected: pd.DataFrame, keys: list[str]) -> None:
    actual, expected = (
        pdf.set_index(keys).sort_index()
        for pdf in (result_df.toPandas(), expected[result_df.columns])
    )
    pd.testing.assert_frame_equal(
        actual,
        expected,
        check_dtype=False,
        check_index_type=False,
        rtol=1e-9,
        atol=1e-11,
    )


def test_shap_values(spark, folder, contributions):
    assert_close(
        scoring.shap_values(spark, folder),
        contributions,
        ["model_id", "application_id", "feature"],
    )


def test_shap_summary(spark, folder, contributions):
    groups = contributions.groupby(["model_id", "feature"])
    expected = groups.contribution.agg(
        n="size",
        importance=lambda c: c.abs().mean(),
        min_contribution="min",
        max_contribution="max",
    )
    expected["direction"] = groups.contribution.corr(contributions.feature_value)
    expected["position"] = expected.groupby("model_id").importance.rank(
        method="first", ascending=False
    )
    assert_close(
        scoring.shap_summary(spark, folder),
        expected.reset_index(),
        ["model_id", "feature"],
    )


def test_shap_dependence(spark, folder, contributions, any_size):
    values = contributions.groupby(["model_id", "feature"]).feature_value
    bins = (
        (1 + 20 * (values.rank(method="min") - 1) // values.transform("count"))
        .fillna(0)
        .astype(int)
    )
    keys = ["model_id", "feature", "bin"]
    aggregations = {f"{stat}_value": ("feature_value", stat) for stat in ("min", "max")}
    aggregations |= {
        f"{stat}_contribution": ("contribution", stat)
        for stat in ("mean", "min", "max")
    }
    expected = (
        contributions.assign(bin=bins)
        .groupby(keys)
        .agg(n=("contribution", "size"), **aggregations)
    )
    assert_close(scoring.shap_dependence(spark, folder), expected.reset_index(), keys)


def test_shap_interactions(spark, folder, games):
    expected_rows = [
        (model_id, *pair, len(magnitudes), magnitudes.mean(), magnitudes.max())
        for model_id, value_fn in games.items()
        for pair in value_fn.pairs_on_a_path()
        for magnitudes in [np.abs(value_fn.interaction(*pair))]
    ]
    result_df = scoring.shap_interactions(spark, folder)
    assert_close(
        result_df,
        pd.DataFrame(expected_rows, columns=result_df.columns),
        ["model_id", "feature_a", "feature_b"],
    )


def test_shap_drift(spark, folder, contributions):
    period = np.where(
        contributions.application_ts < "2025-01-01", "expected_mean", "actual_mean"
    )
    expected = (
        contributions.groupby(["model_id", "feature", period])
        .contribution.mean()
        .unstack()
    )
    expected["shift"] = expected.actual_mean - expected.expected_mean
    expected["position"] = (
        expected["shift"]
        .abs()
        .groupby("model_id")
        .rank(method="first", ascending=False)
    )
    assert_close(
        scoring.shap_drift(spark, folder),
        expected.reset_index(),
        ["model_id", "feature"],
    )


def test_refusal_reasons(spark, folder, contributions):
    reasons = contributions.query(
        "model_id == model_id.max() and probability >= 0.2 and contribution > 1e-9"
    )
    reasons = reasons.sort_values(["contribution", "feature"], ascending=[False, True])
    reasons["reason_no"] = reasons.groupby("application_id").cumcount() + 1
    assert len(reasons)
    keys = ["application_id", "reason_no"]
    assert_close(
        scoring.refusal_reasons(spark, folder), reasons.query("reason_no <= 3"), keys
    )


def test_permutation_importance(spark, folder, games, monkeypatch):
    monkeypatch.setattr(scoring_operators, "PERMUTATION_GROUP_ROWS", 50)
    rng = np.random.default_rng(1)
    actual = collect_sorted_rows(scoring.permutation_importance(spark, folder))
    assert actual == collect_sorted_rows(scoring.permutation_importance(spark, folder))
    assert [row[:2] for row in actual] == [
        (model_id, name)
        for model_id in sorted(games)
        for name in games[model_id].features
    ]
    for model_id, feature, base_auc, shuffled_auc, importance in actual:
        value_fn = games[model_id]
        labels = value_fn.values["defaulted"]
        is_labeled = np.isin(labels, [0, 1])
        reference_aucs = []
        for _ in range(15):
            shuffled = value_fn.values[feature].copy()
            shuffled[is_labeled] = rng.permutation(shuffled[is_labeled])
            reference_aucs.append(
                pairwise_auc(
                    value_fn.margin(
                        {**value_fn.values, feature: shuffled}, value_fn.features
                    ),
                    labels,
                )
            )
        assert base_auc == pytest.approx(
            pairwise_auc(value_fn.margin(value_fn.values, value_fn.features), labels)
        )
        assert shuffled_auc == pytest.approx(
            np.mean(reference_aucs), abs=5 * np.std(reference_aucs) + 1e-3
        )
        assert importance == base_auc - shuffled_auc


def test_local_surrogates_cover_every_application(spark, folder, contributions):
    latest_model_contributions = contributions.query("model_id == model_id.max()")
    explanations_df = scoring.lime_explanations(spark, folder)
    keys = ["application_id", "feature"]
    assert_close(
        explanations_df.select(*keys, "feature_value", "probability"),
        latest_model_contributions,
        keys,
    )
    assert explanations_df.where(
        "fidelity BETWEEN 0 AND 1 AND abs(weight) < 1000"
    ).count() == len(latest_model_contributions)


def test_local_surrogate_recovers_linear_model_and_detects_nearby_split(spark):
    df = spark.range(1000).selectExpr(
        "id", "double(id) AS credit_score", "nullif(id % 10, 5) / 10 AS dti"
    )
    stump = Fork("credit_score", 900.0, True, Leaf(0.0, 1), Leaf(-1.0, 1), 2)
    model = StoredModel(1, -2.0, (Term("dti", 0.0, 3.0),), {1: stump})
    explanations = {
        (row.id, row.feature): row for row in explain_locally(df, model, "id").collect()
    }

    far_from_split = explanations[2, "dti"]
    assert (
        far_from_split.slope,
        far_from_split.intercept,
        far_from_split.fidelity,
    ) == pytest.approx((3, -2 + 3 * 0.2, 1))
    assert explanations[2, "credit_score"].weight == pytest.approx(0, abs=1e-12)
    assert (explanations[5, "dti"].feature_value, explanations[5, "dti"].weight) == (
        None,
        0,
    )
    near_split = explanations[899, "credit_score"]
    assert near_split.weight < -0.5 and near_split.fidelity < 0.95


def test_local_surrogates_are_independent_of_partitioning(spark, monkeypatch):
    repartitioned_result = scoring.lime_explanations(
        spark, get_dataset_dir("sf0.001")
    ).toArrow()
    monkeypatch.setattr(storage, "SPREAD_BYTES_PER_CORE", 0)
    assert_tables_equal(
        scoring.lime_explanations(spark, get_dataset_dir("sf0.001")),
        repartitioned_result,
    )


def test_array_based_scoring_matches_compiled_trees_exactly(spark, folder, monkeypatch):
    compiled_scores = scoring.score_applications(spark, folder).toArrow()
    monkeypatch.setattr(margins, "MAX_COMPILED_NODES", 0)
    assert_tables_equal(
        scoring.score_applications(spark, folder), compiled_scores, tolerance=0
    )


def test_scores_and_explains_large_tree_ensembles(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    feature_ranges = {"credit_score": (300, 900), "person_age": (18, 70)}
    nodes = [
        (
            model_id,
            tree_no,
            n,
            name if n < 64 else None,
            rng.uniform(*feature_ranges[name]),
            tree_no > 99,
            rng.normal(0, 0.05),
            3,
        )
        for model_id in (1, 2)
        for tree_no in range(300)
        for n, name in enumerate(
            rng.choice(list(feature_ranges), 127).tolist(), start=1
        )
    ]
    loans = [
        make_application(
            n, credit_score=300 + 30 * n, person_age=70.0 - 2 * n if n % 5 else None
        )
        for n in range(20)
    ]
    terms = [(3, "dti", 0.0, 1.0)]
    versions = [version(1, "archived"), version(2, "archived"), version(3)]
    folder = add_rows(
        tmp_path,
        loan_applications=loans,
        model_versions=versions,
        model_terms=terms,
        model_nodes=nodes,
    )
    value_fn = ShapleyValueFunction(
        pd.DataFrame(loans),
        0.0,
        pd.DataFrame(),
        pd.read_parquet(f"{folder}/model_nodes.parquet")[38_100:],
    )

    scores = (
        scoring.score_applications(spark, folder)
        .where("model_id = 2")
        .toPandas()
        .sort_values("application_id")
    )
    np.testing.assert_allclose(
        scores.probability, 1 / (1 + np.exp(-value_fn.worth(frozenset(feature_ranges))))
    )
    monkeypatch.setattr(shapley, "MAX_TABLE_BYTES", 1 << 20)
    explanations = (
        scoring.shap_values(spark, folder)
        .where("model_id = 2 AND feature = 'person_age'")
        .toPandas()
    )
    np.testing.assert_allclose(
        explanations.sort_values("application_id").contribution,
        value_fn.shapley("person_age"),
    )
    monkeypatch.setattr(stored_models, "MAX_MODEL_ROWS", 1)
    assert scoring.ice_curves(spark, folder).count() == 20 * 7
