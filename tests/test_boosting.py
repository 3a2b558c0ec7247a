"""Test large ensembles: one Spark job per tree, leaves fitted to all residuals, and partition-independent trees."""

import uuid
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from lendscope import storage
from lendscope.models import Leaf
from lendscope.operators import boosting
from lendscope.operators.learners import BoostedTrees
from lendscope.plans.training import compare_backends
from lendscope.settings import Backend
from tests.support import add_rows, make_application, pairwise_auc


@contextmanager
def jobs_at_most(spark, limit: int):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= limit


def find_leaf(node, features) -> Leaf:
    while not isinstance(node, Leaf):
        node = node.left if features[node.feature] < node.threshold else node.right
    return node


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "int(id % 41 + id % 7 * (id % 5) > 25 + abs(hash(id)) % 10) AS label",
        "1D + id % 2 AS weight",
        "array(double(id % 41), double(id % 7), double(id % 5), 1D) AS features",
    )
    return storage.checkpoint(spark.range(2000, numPartitions=2).selectExpr(*columns))


def test_each_tree_takes_one_job_and_fits_residuals(spark, rows):
    backend = Backend("boosted_trees", trees=24, max_depth=5)
    with jobs_at_most(spark, 60):
        model = BoostedTrees.fit(rows, 4, backend, seed=1)
    scored = (
        model.with_probability(rows.withColumn("given", rows.features))
        .drop("features")
        .toPandas()
    )
    margin = np.zeros(len(scored))
    for tree_number, root in model.plain_trees(spark, range(4)).items():
        leaves = [find_leaf(root, features) for features in scored.given]
        residuals = pd.DataFrame(
            {"residual": scored.weight * (scored.label - 1 / (1 + np.exp(-margin)))}
        )
        leaf_sums = (
            residuals.assign(weight=scored.weight)
            .groupby(np.array([*map(id, leaves)]))
            .transform("sum")
        )
        leaf_values = [leaf.value for leaf in leaves]
        step_size = 4 if tree_number == 1 else 8 * backend.learning_rate
        np.testing.assert_allclose(
            leaf_values, step_size * leaf_sums.residual / leaf_sums.weight, atol=1e-5
        )
        assert (
            root.cover == len(scored)
            and min(leaf.cover for leaf in leaves) >= backend.min_leaf_rows
        )
        margin += leaf_values
    np.testing.assert_allclose(scored.probability, 1 / (1 + np.exp(-margin)))
    assert (
        tree_number == backend.trees
        and pairwise_auc(scored.probability, scored.label) >= 0.97
    )


def test_subsampled_trees_are_independent_of_task_and_block_size(rows, monkeypatch):
    backend = Backend(
        "boosted_trees", trees=7, max_depth=2, row_share=0.8, feature_share=0.5
    )
    results = []
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    for block_rows, trees_per_update in ((2000, 10), (300, 1)):
        monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", block_rows)
        monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
        monkeypatch.setattr(boosting, "TREES_PER_UPDATE", trees_per_update)
        trees, _ = boosting.grow_trees(rows, 4, backend, seed=1)
        assert all(tree.rows[0] == pytest.approx(1600, abs=80) for tree in trees)
        results.append([(tree.forks, tree.values.tolist()) for tree in trees])
    assert results[0] == results[1]


def test_compare_backends_checkpoints_only_tree_training_data(
    spark, tmp_path, settings, monkeypatch
):
    # Synthetic applications; those with a credit score of 600 or more are approved.
    loans = [
        make_application(
            n, f"{2024 + n % 2}-06-01", credit_score=400 + n, loan_status=int(n >= 200)
        )
        for n in range(400)
    ]
    backends = {
        "linear": Backend("logistic"),
        "trees": Backend("boosted_trees", trees=17),
    }
    checkpointed = []
    original_checkpoint = storage.checkpoint
    monkeypatch.setattr(
        storage,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    data_dir = add_rows(tmp_path, loan_applications=loans)
    scored = compare_backends(
        spark, data_dir, replace(settings, backends=backends)
    ).toPandas()
    assert (
        scored.backend.value_counts().to_dict() == dict.fromkeys(backends, 200)
        and scored.auc.min() >= 0.98
    )
    assert len(checkpointed) == 1
