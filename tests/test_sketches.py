"""Test that sketches stay within error bounds when merged across partitions of varying size and distribution."""

import numpy as np
import pytest

from lendscope.operators import profile, sketches
from tests.support import pairwise_auc, get_physical_plan, collect_sorted_rows

N_ROWS = 6_000


@pytest.fixture(params=[1, 3, sketches.TASKS_PER_MERGE])
def uneven(request, spark, monkeypatch):
    """Return ascending scores in eight partitions, where the first is empty and the last four have few rows."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", request.param)
    df = spark.range(0, N_ROWS, numPartitions=8).where(
        "id >= 750 AND (id < 3000 OR id % 50 = 0)"
    )
    return df.selectExpr(
        "double(id DIV 3) AS score",
        "int(id * 7919 % 6007 < id) AS label",
        "string(NULL) AS note",
    )


def test_approximate_percentiles(uneven):
    scores = uneven.toPandas().score
    edges = collect_sorted_rows(sketches.approximate_percentiles(uneven, ["score"]))
    assert [row[:3] for row in edges] == [
        ("score", percent, len(scores)) for percent in range(1, 100)
    ]
    for _, percent, _, edge in edges:
        assert (
            (scores < edge).mean() - 0.001
            <= percent / 100
            <= (scores <= edge).mean() + 0.001
        )


def test_approximate_auc_and_ks(uneven):
    samples = uneven.toPandas()
    metrics = sketches.approximate_ranking(uneven, []).first()
    scores_by_label = [
        samples.score[samples.label == label].sort_values() for label in (0, 1)
    ]
    negative_cdf, positive_cdf = (
        scores.searchsorted(samples.score, "right") / len(scores)
        for scores in scores_by_label
    )
    assert (metrics.n, metrics.positives) == (len(samples), samples.label.sum())
    assert metrics.auc == pytest.approx(
        pairwise_auc(samples.score, samples.label), abs=0.0014
    )
    assert metrics.ks == pytest.approx(
        np.abs(negative_cdf - positive_cdf).max(), abs=0.0014
    )


def test_approximate_cardinalities(uneven):
    samples = uneven.toPandas()
    n = len(samples)
    expected_cardinality = pytest.approx(samples.score.nunique(), rel=0.02)
    summary_df = profile.summarize_approximately(uneven)
    assert collect_sorted_rows(summary_df) == [
        ("label", n, 0, 2),
        ("note", n, n, 0),
        ("score", n, 0, expected_cardinality),
    ]
    assert "Coalesce" not in get_physical_plan(summary_df)
