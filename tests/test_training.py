"""Tests for model training: holdout accuracy, data leakage, save/load round trips, and registry metadata."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lendscope import storage
from lendscope.models import Leaf, StoredModel
from lendscope.operators import training as training_operators
from lendscope.operators.learners import BoostedTrees
from lendscope.operators.preparation import (
    AllFeaturesPreprocessor,
    PassthroughPreprocessor,
)
from lendscope.operators.scoring import model_inputs, score
from lendscope.operators.training import Classifier, TrainingSet
from lendscope.plans import inputs, retraining, training
from lendscope.plans.datasets import split_dataset
from lendscope.plans.encoding_sql import APPLICATION_WOE
from lendscope.plans.features_sql import build_features_query
from lendscope.plans.scoring import score_applications
from lendscope.schema import INPUTS, NUMERIC_INPUTS
from lendscope.settings import DEFAULT_BACKENDS, Backend
from lendscope.sources.batch_table import BatchTable
from lendscope.sources.workspace import Workspace
from tests.support import (
    INF,
    NAN,
    add_file,
    add_rows,
    make_application,
    assert_tables_equal,
    get_dataset_dir,
    create_table_df,
    pairwise_auc,
    report,
    collect_sorted_rows,
    run_sql,
)
from tests.test_drift import compute_expected_drift


def get_registered_model(spark, settings):
    """Return the only registered model, its training record, and its stage."""
    registry = Workspace(spark, settings.output_dir).registry()
    ((model_id, stage),) = collect_sorted_rows(registry.versions(), "model_id", "stage")
    return (
        Classifier.load(spark, registry.model_path(model_id)),
        registry.training_record(model_id),
        stage,
    )


def test_boosted_trees_predict_approval_and_reload_exactly(spark, settings):
    data_dir = get_dataset_dir("sf0.01")
    result_df = training.train_model(spark, data_dir, settings)
    assert_tables_equal(
        result_df.select("application_id", "loan_status", "split"),
        split_dataset(spark, data_dir, save=False),
    )
    scored_pdf = result_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    base_rate = scored_pdf.loan_status[scored_pdf.split == "train"].mean()
    auc = pairwise_auc(test_pdf.probability, test_pdf.loan_status)
    assert auc >= 0.83
    log_loss, baseline_log_loss = (
        -np.log(abs(1 - test_pdf.loan_status - p)).mean()
        for p in (test_pdf.probability, base_rate)
    )
    assert log_loss < baseline_log_loss
    assert (scored_pdf.predicted == (scored_pdf.probability >= 0.5)).all()

    model, record, _ = get_registered_model(spark, settings)
    rescored_df = model.predict(
        spark.read.parquet(f"{data_dir}/loan_applications.parquet"), ["application_id"]
    )
    assert result_df.join(
        rescored_df, ["application_id", "probability"], "left_anti"
    ).isEmpty()
    assert record["metrics"]["auc"] == pytest.approx(auc)
    assert model.model.ensemble.getNumTrees == record["parameters"]["trees"] == 300
    assert sum(record["importances"].values()) == pytest.approx(1)

    edge_case_rows = [
        make_application(1, **dict.fromkeys(INPUTS)),
        make_application(2, person_age=NAN, loan_amnt=INF, loan_intent="new"),
    ]
    predictions_df = model.predict(
        create_table_df(spark, "loan_applications", edge_case_rows), []
    )
    assert predictions_df.where("probability BETWEEN 0 AND 1").count() == 2


def test_best_backend_is_registered_as_challenger(spark, settings):
    scored_pdf = training.compare_backends(
        spark, get_dataset_dir("sf0.01"), settings
    ).toPandas()
    auc_by_backend = {
        name: pairwise_auc(group.probability, group.loan_status)
        for name, group in scored_pdf.groupby("backend")
    }
    assert (
        set(auc_by_backend) == set(DEFAULT_BACKENDS)
        and min(auc_by_backend.values()) >= 0.82
    )
    np.testing.assert_allclose(scored_pdf.auc, scored_pdf.backend.map(auc_by_backend))
    _, record, stage = get_registered_model(spark, settings)
    assert (
        scored_pdf.is_best
        == (scored_pdf.backend == max(auc_by_backend, key=auc_by_backend.get))
    ).all()
    assert (stage, record["best"], set(record["backends"])) == (
        "challenger",
        max(auc_by_backend, key=auc_by_backend.get),
        set(auc_by_backend),
    )


def test_small_trees_grow_to_exactly_max_leaves(spark):
    def count_leaves(node) -> int:
        return (
            1
            if isinstance(node, Leaf)
            else count_leaves(node.left) + count_leaves(node.right)
        )

    noisy_df = spark.range(3000).selectExpr(
        "int(bit_count(id % 32) > abs(hash(id)) % 7 - 1) AS label",
        "1D AS weight",
        "transform(sequence(0, 4), bit -> double(getbit(id, bit))) AS features",
    )
    model = BoostedTrees.fit(
        noisy_df, 5, replace(DEFAULT_BACKENDS["boosted_small"], trees=2), seed=1
    )
    assert [
        count_leaves(root) for root in model.plain_trees(spark, "abcde").values()
    ] == [31, 31]


def test_model_is_independent_of_file_layout_and_parallelism(spark, monkeypatch):
    monkeypatch.setattr(training_operators, "MIN_ROWS_PER_PART", 200)
    loans_df = inputs.labelled(
        inputs.load_applications(spark, get_dataset_dir("sf0.001"))
    )
    backend = replace(DEFAULT_BACKENDS["boosted_sampled"], trees=2, max_depth=4)
    results = []
    for parallelism, input_df in (
        (1, loans_df),
        (64, storage.materialize(loans_df.repartition(3))),
    ):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        training_set = TrainingSet.build(
            input_df,
            "loan_status",
            AllFeaturesPreprocessor.fit(input_df).suited_to(backend),
            max_rows=600,
        )
        assert training_set.rows.count() == pytest.approx(600, abs=50)
        results.append(
            Classifier.fit(training_set, backend)
            .predict(loans_df, ["application_id"])
            .toArrow()
        )
    assert_tables_equal(*results)
    assert results[0].num_rows == loans_df.count()


def test_preprocessing_preserves_outliers_and_rare_categories(spark):
    train_rows = [
        make_application(
            i, credit_score=600 + i % 100, loan_intent="MEDICAL" if i else "BOAT"
        )
        for i in range(400)
    ]
    base_preprocessor = AllFeaturesPreprocessor.fit(
        create_table_df(spark, "loan_applications", train_rows)
    )
    edge_cases = ((300, "BOAT"), (450, "unseen"), (500, None))
    edge_case_rows = [
        make_application(score, credit_score=score, loan_intent=intent)
        for score, intent in edge_cases
    ]
    for preprocessor in (
        base_preprocessor,
        base_preprocessor.suited_to(Backend("boosted_trees")),
    ):
        rows = collect_sorted_rows(
            preprocessor.transform(
                create_table_df(spark, "loan_applications", edge_case_rows),
                ["application_id"],
            )
        )
        features_pdf = pd.DataFrame(
            [row[1] for row in rows],
            columns=[predictor.source for predictor in preprocessor.predictors],
        )
        assert (
            features_pdf.credit_score.iloc[:, 0].diff().dropna() > 0
        ).all() and not features_pdf.loan_intent.duplicated().any()
    assert features_pdf.credit_score.iloc[:, 0].tolist() == [300, 450, 500]


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path, settings):
    fast_settings = replace(
        settings,
        backends={
            "boosted_sampled": replace(DEFAULT_BACKENDS["boosted_sampled"], trees=4)
        },
    )
    train_predictions = (
        training.train_model(spark, get_dataset_dir("sf0.001"), fast_settings)
        .where("split = 'train'")
        .toArrow()
    )
    loans = pq.read_table(f"{get_dataset_dir('sf0.001')}/loan_applications.parquet")
    is_train = pc.is_in(
        loans["application_id"], train_predictions["application_id"].combine_chunks()
    )
    for col_name in INPUTS:
        masked_col = pc.if_else(is_train, loans[col_name], loans[col_name][0])
        loans = loans.set_column(
            loans.column_names.index(col_name), col_name, masked_col
        )
    add_file(tmp_path, "loan_applications", loans)
    assert_tables_equal(
        training.train_model(spark, str(tmp_path), fast_settings).where(
            "split = 'train'"
        ),
        train_predictions,
    )


def test_logistic_model_converges_to_optimum(spark, settings):
    data_dir = get_dataset_dir("sf0.01")
    loans_pdf = run_sql(
        build_features_query("loan_applications", "application_id, application_ts"),
        data_dir,
    ).to_pandas()
    is_production = (loans_pdf.application_ts >= "2025-01-01").to_numpy()
    is_train = ~is_production & loans_pdf.loan_status.isin([0, 1]).to_numpy()
    features_pdf = loans_pdf[list(training.LOGISTIC_PREDICTORS)]
    design_matrix = (
        (
            (features_pdf - features_pdf[is_train].mean())
            / features_pdf[is_train].std(ddof=0)
        )
        .fillna(0)
        .assign(one=1)
        .to_numpy()
    )
    x = design_matrix[is_train]
    y = loans_pdf.loan_status.to_numpy()[is_train]
    weights = np.zeros(11)
    ridge = np.diag([0.01] * 10 + [0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)

    expected_pdf = loans_pdf[["application_id"]].assign(
        probability=1 / (1 + np.exp(-design_matrix @ weights))
    )[is_production]
    result_df = training.train_logistic_model(spark, data_dir, settings)
    assert_tables_equal(
        result_df,
        pa.Table.from_pandas(expected_pdf, preserve_index=False),
        tolerance=1e-7,
    )
    assert report(settings, "train_logistic_model")["converged"]


def test_logistic_model_requires_both_classes_but_allows_constant_features(
    spark, tmp_path
):
    loans = [
        make_application(1),
        make_application(2),
        make_application(3),
        make_application(4, "2025-03-01", loan_status=0),
    ]
    assert training.train_logistic_model(
        spark, add_rows(tmp_path, loan_applications=loans)
    ).isEmpty()
    data_dir = add_rows(
        tmp_path, loan_applications=[make_application(5, loan_status=0)]
    )
    assert collect_sorted_rows(training.train_logistic_model(spark, data_dir)) == [
        (4, pytest.approx(0.75))
    ]


def test_logistic_fit_is_robust_to_extreme_values(spark, tmp_path):
    loans_pdf = pd.read_parquet(
        f"{get_dataset_dir('sf0.001')}/loan_applications.parquet"
    )
    for offset, col_name in enumerate(
        ("person_age", "person_income", "loan_amnt", "loan_int_rate")
    ):
        loans_pdf.loc[offset::50, col_name] = 1.7e308
    add_file(tmp_path, "loan_applications", pa.Table.from_pandas(loans_pdf))
    assert (
        training.train_logistic_model(spark, str(tmp_path))
        .toPandas()
        .probability.between(0, 1)
        .all()
    )

    labelled_df = inputs.labelled(inputs.load_applications(spark, str(tmp_path)))
    model = Classifier.fit(
        TrainingSet.build(
            labelled_df, "loan_status", AllFeaturesPreprocessor.fit(labelled_df)
        ),
        Backend("logistic"),
    )
    scored_pdf = model.predict(labelled_df, ["loan_status"]).toPandas()
    assert max(model.preparation.scales["loan_int_rate"]) < 1000
    assert pairwise_auc(scored_pdf.probability, scored_pdf.loan_status) >= 0.83


def test_scorecard_log_odds_are_linear_in_woe(spark, settings):
    data_dir = get_dataset_dir("sf0.01")
    result_df = training.train_woe_scorecard(spark, data_dir, settings)
    scored_pdf = result_df.toPandas().merge(
        run_sql(APPLICATION_WOE, data_dir).to_pandas()
    )
    design_matrix = scored_pdf.filter(like="_woe").assign(one=1)
    log_odds = np.log(scored_pdf.probability / (1 - scored_pdf.probability))
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-9
    )
    model, record, _ = get_registered_model(spark, settings)
    assert (
        0.83
        <= pairwise_auc(scored_pdf.probability, scored_pdf.loan_status)
        == pytest.approx(record["metrics"]["auc"])
    )
    production_df = spark.read.parquet(f"{data_dir}/loan_applications.parquet").where(
        "year(application_ts) >= 2025"
    )
    assert_tables_equal(
        model.predict(production_df, ["application_id", "loan_status"]), result_df
    )


def test_default_risk_model_meets_auc_and_balanced_accuracy_thresholds(spark, settings):
    scored_pdf = training.train_default_model(
        spark, get_dataset_dir("sf0.01"), settings
    ).toPandas()
    balanced_accuracy = (
        (scored_pdf.predicted == scored_pdf.defaulted)
        .groupby(scored_pdf.defaulted)
        .mean()
        .mean()
    )
    assert (
        scored_pdf.risk.between(0, 1).all()
        and pairwise_auc(scored_pdf.risk, scored_pdf.defaulted) >= 0.63
    )
    assert (
        0.57
        <= balanced_accuracy
        == pytest.approx(
            get_registered_model(spark, settings)[1]["metrics"]["balanced_accuracy"]
        )
    )


def test_exported_trees_match_ensemble_probabilities(spark):
    loans_df = spark.read.parquet(
        f"{get_dataset_dir('sf0.001')}/loan_applications.parquet"
    ).where("loan_status IN (0, 1)")
    features = training.STORED_MODEL_FEATURES
    key_cols = ["application_id"]
    backend = Backend(
        "boosted_trees", trees=5, max_depth=5, min_leaf_rows=2, split_bins=128
    )
    classifier = Classifier.fit(
        TrainingSet.build(loans_df, "loan_status", PassthroughPreprocessor(features)),
        backend,
    )
    models = [StoredModel(1, 0.0, (), classifier.model.plain_trees(spark, features))]
    # Adding 0.5 puts ages exactly on the split thresholds, which lie midway between training values.
    boundary_df = loans_df.withColumn("person_age", loans_df.person_age + 0.5)
    scored_df = score(model_inputs(boundary_df, models, key_cols), models, key_cols)
    assert_tables_equal(
        scored_df.select(*key_cols, "probability"),
        classifier.predict(boundary_df, key_cols),
    )


def test_scoring_job_uses_trained_stored_models(spark, settings):
    data_dir = get_dataset_dir("sf0.01")
    columns = ["model_id", "application_id", "probability"]
    first_df = training.train_stored_model(spark, data_dir, settings)
    second_df = training.train_stored_model(spark, data_dir, settings, trees=1)
    scored_pdf = first_df.toPandas()
    assert pairwise_auc(scored_pdf.probability, scored_pdf.defaulted) >= 0.63
    max_existing_id = pd.read_parquet(
        f"{data_dir}/model_versions.parquet"
    ).model_id.max()
    assert [df.first().model_id for df in (first_df, second_df)] == [
        max_existing_id + 1,
        max_existing_id + 2,
    ]

    predictions_df = score_applications(
        spark,
        data_dir,
        replace(settings, models_dir=f"{settings.output_dir}/stored_models"),
    )
    production_df = predictions_df.join(first_df, "application_id", "left_semi")
    assert_tables_equal(
        production_df.select(columns), first_df.union(second_df).select(columns)
    )


def test_registered_model_is_applied_without_retraining(spark, settings):
    data_dir = get_dataset_dir("sf0.001")
    expected_df = training.train_logistic_model(spark, data_dir, settings)
    predictions_df = training.apply_trained_model(
        spark, data_dir, settings, name="approval_logistic"
    )
    assert_tables_equal(
        predictions_df.join(expected_df, "application_id", "left_semi"), expected_df
    )


def test_retraining_triggers_on_drift_and_resumes_after_interruption(
    spark, settings, monkeypatch
):
    data_dir = get_dataset_dir("sf0.01")
    original_write = BatchTable.write

    def fail_on_second_quarter(table, batch, rows):
        if batch == date(2025, 4, 1).toordinal():
            raise InterruptedError
        return original_write(table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_second_quarter)
        retraining.retrain_on_drift(spark, data_dir, settings)
    quarterly_results = (
        retraining.retrain_on_drift(spark, data_dir, settings)
        .orderBy("quarter_start")
        .collect()
    )

    loans_pdf = pd.read_parquet(f"{data_dir}/loan_applications.parquet")
    loan_quarters = loans_pdf.application_ts.dt.to_period("Q")
    window_start = pd.Period("2024Q1")
    assert [pd.Period(row.quarter_start, "Q") for row in quarterly_results] == sorted(
        set(loan_quarters[loan_quarters > window_start + 3])
    )
    for row in quarterly_results:
        quarter = pd.Period(row.quarter_start, "Q")
        reference_pdf, current_pdf = (
            loans_pdf[loan_quarters.between(window_start, window_start + 3)],
            loans_pdf[loan_quarters == quarter],
        )
        max_psi = max(
            compute_expected_drift(reference_pdf[col_name], current_pdf[col_name])[
                "psi"
            ]
            for col_name in NUMERIC_INPUTS
        )
        assert (pd.Period(row.window_start, "Q"), row.max_psi) == (
            window_start,
            pytest.approx(max_psi),
        )
        assert (row.retrained, row.n_labelled) == (
            max_psi > 0.25,
            current_pdf.loan_status.isin([0, 1]).sum(),
        )
        assert row.auc >= 0.8
        window_start = quarter - 3 if row.retrained else window_start
    versions_df = Workspace(spark, settings.output_dir).registry().versions()
    assert versions_df.count() == 1 + sum(row.retrained for row in quarterly_results)
