"""Test feature engineering edge cases, saved score statistics, and the feature store."""

import logging
import math
from datetime import datetime
from itertools import permutations

import pyarrow as pa
import pytest

from lendscope.operators import features
from lendscope.operators.feature_store import FeatureStore
from lendscope.operators.features import FEATURES, ScoreStatistics, add_features
from lendscope.plans.features import build_features, inference_features
from lendscope.schema import MissingColumnsError
from lendscope.streaming.applications import stream_features
from tests.support import (
    INF,
    DEFAULT_LOAN,
    NAN,
    add_file,
    add_rows,
    make_application,
    create_table_df,
    collect_sorted_rows,
)


def enrich(spark, column: str, values: list) -> list:
    loans = [
        make_application(application_id, **{column: value})
        for application_id, value in enumerate(values)
    ]
    return (
        add_features(create_table_df(spark, "loan_applications", loans))
        .orderBy("application_id")
        .collect()
    )


def make_amendment(amendment_id: int, application_id: int, day: int, **changes) -> dict:
    loan_fields = {**DEFAULT_LOAN, **changes} if changes else {}
    keys = {"amendment_id": amendment_id, "application_id": application_id}
    return {
        **keys,
        "amended_ts": datetime(2025, 1, day),
        "withdrawn": not changes,
        **loan_fields,
    }


def test_features_match_hand_computed_values(spark):
    loan_df = create_table_df(spark, "loan_applications", [make_application(1)])
    row = (
        add_features(loan_df, ScoreStatistics(650, 25))
        .select(*FEATURES)
        .first()
        .asDict()
    )
    assert row == pytest.approx(
        {
            "dti": 0.25,
            "log_income": math.log(48001),
            "estimated_monthly_payment": 120,
            "payment_to_income": 0.03,
            "credit_score_band": "Fair",
            "norm_credit_score": -2,
            "age_group": "26-35",
            "exp_to_age": 0.2,
            "amnt_int_ratio": 1000,
            "loan_risk_score": 3,
            "loan_intent_risk": 3,
            "credit_hist_to_age": 0.3,
            "credit_hist_category": "8-15",
            "has_default_before": 1,
            "risky_default_score": 50,
            "home_risk": 0,
            "edu_level": 3,
            "is_female": 1,
            "income_interest_interaction": 576000,
            "age_credit_interaction": 270,
            "amnt_percent_interaction": 3000,
        }
    )


@pytest.mark.parametrize(
    ("column", "feature", "expected"),
    [
        (
            "credit_score",
            "credit_score_band",
            {299: None, 300: "Poor", 579: "Poor", 580: "Fair", 901: None},
        ),
        ("credit_score", "risky_default_score", {None: None, -(2**31): 650 + 2**31}),
        (
            "person_age",
            "age_group",
            {17.0: None, 18.0: "18-25", 25.5: "26-35", 110.0: "65+", NAN: None},
        ),
        ("person_age", "exp_to_age", {0.0: None, -3.0: 0, INF: 0, None: None}),
        (
            "cb_person_cred_hist_length",
            "credit_hist_category",
            {0.0: "0-3", 3.5: "4-7", 41.0: None},
        ),
        ("person_income", "dti", {0.0: None, -100.0: 0, None: None, NAN: None, INF: 0}),
        (
            "person_income",
            "log_income",
            {0.0: 0, -100.0: 0, None: None, NAN: None, INF: None, -INF: 0},
        ),
        ("person_income", "person_income", {INF: None, NAN: None, -1.0: -1}),
        ("loan_amnt", "dti", {-INF: None, INF: None}),
        ("loan_intent", "loan_intent_risk", {"medical": 1, "VENTURE": 2, None: 1}),
        (
            "person_home_ownership",
            "home_risk",
            {"own": 2, "Mortgage": 1, " OWN": 0, None: 0},
        ),
        ("person_education", "edu_level", {"master": 0, "Doctorate": 4, None: 0}),
        (
            "previous_loan_defaults_on_file",
            "has_default_before",
            {"yEs": 1, "Yes ": 0, None: 0},
        ),
    ],
)
def test_edge_values(spark, column, feature, expected):
    assert [row[feature] for row in enrich(spark, column, list(expected))] == list(
        expected.values()
    )


def test_normalizes_constant_and_null_credit_scores(spark):
    assert [
        row.norm_credit_score for row in enrich(spark, "credit_score", [700, 700, None])
    ] == [0, 0, None]
    assert [row.norm_credit_score for row in enrich(spark, "credit_score", [None])] == [
        None
    ]


def test_feature_groups_run_independently(spark):
    loans_df = create_table_df(
        spark,
        "loan_applications",
        [make_application(1), make_application(2, credit_score=710)],
    )
    transforms = [
        getattr(features, name)
        for name in dir(features)
        if name.startswith("add_") and name != "add_features"
    ]
    all_features_df = add_features(loans_df)
    added_columns = []
    for transform in transforms:
        group_df = features.clean_features(transform(loans_df))
        assert collect_sorted_rows(group_df) == collect_sorted_rows(
            all_features_df, *group_df.columns
        )
        added_columns += group_df.columns[len(loans_df.columns) :]
    assert len(transforms) == 8 and sorted(added_columns) == sorted(FEATURES)


@pytest.mark.parametrize("job", [build_features, inference_features, stream_features])
def test_error_lists_all_missing_columns(spark, tmp_path, job):
    table = pa.Table.from_pylist([make_application(1)]).drop_columns(
        ["person_age", "credit_score"]
    )
    add_file(tmp_path, "loan_applications", table)
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, str(tmp_path))
    assert exc_info.value.columns == ["person_age", "credit_score"]


def test_empty_input_returns_empty_features_and_logs_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        result_df = build_features(spark, add_rows(tmp_path, loan_applications=[]))
    assert result_df.isEmpty() and set(FEATURES) < set(result_df.columns)
    assert "empty" in caplog.text


def test_saved_statistics_work_without_training_data(spark, tmp_path, settings):
    loans = [
        make_application(1),
        make_application(2, credit_score=700),
        make_application(3, "2025-02-01", credit_score=750),
    ]
    batch_df = inference_features(
        spark, add_rows(tmp_path, loan_applications=loans), settings
    )
    saved_stats = ScoreStatistics.load(
        spark, f"{settings.output_dir}/fitted/score_statistics.json"
    )
    standalone_df = add_features(
        create_table_df(spark, "loan_applications", loans[2:]), saved_stats
    )
    assert (
        collect_sorted_rows(batch_df, "norm_credit_score")
        == collect_sorted_rows(standalone_df, "norm_credit_score")
        == [(2.0,)]
    )


BATCHES = [
    [
        make_amendment(1, 1, 5, credit_score=700),
        make_amendment(2, 2, 9),
        make_amendment(3, 4, 2, credit_score=500),
    ],
    [
        make_amendment(4, 1, 5, credit_score=None),
        make_amendment(5, 2, 3, credit_score=800),
        make_amendment(6, 4, 1),
    ],
]


@pytest.mark.parametrize(
    "batches", list(permutations(BATCHES)), ids=["in order", "reversed"]
)
def test_feature_store_merge_is_order_independent_and_idempotent(
    spark, tmp_path, batches
):
    loans_df = create_table_df(
        spark,
        "loan_applications",
        [make_application(application_id) for application_id in (1, 2, 3)],
    )
    store = FeatureStore.create(loans_df, str(tmp_path))
    first_batch_df, second_batch_df = (
        create_table_df(spark, "application_amendments", batch) for batch in batches
    )
    assert store.merge(first_batch_df) == 3
    store.compact()

    reopened_store = FeatureStore.create(loans_df.limit(0), str(tmp_path))
    reopened_store.merge(second_batch_df)
    assert reopened_store.merge(first_batch_df.union(second_batch_df)) == 0
    actual = collect_sorted_rows(
        reopened_store.read(),
        "application_id",
        "amendment_id",
        "credit_score",
        "norm_credit_score",
    )
    assert actual == [(1, 4, None, None), (3, None, 600, 0), (4, 3, 500, -100)]
