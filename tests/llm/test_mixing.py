"""Tests for data mixing: hand-computed targets, sampling rates against bisection, and copy-count rounding error."""

import numpy as np
import pytest
from pyspark.sql.functions import isnull

from lendscope import storage
from lendscope.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

SAMPLING_RATES = {None: 0.05, "a": 0.6, "b": 1.0, "c": 1.95, "d": 2.0, "e": 0.0}


@pytest.fixture(scope="module")
def sized(spark):
    sizes = np.random.default_rng(0).lognormal(5, 1.5, 1800).astype(int).tolist()
    rows = [
        (n, list(SAMPLING_RATES)[n % len(SAMPLING_RATES)], size)
        for n, size in enumerate(sizes)
    ]
    return storage.materialize(
        storage.create_local_df(
            spark, rows, "doc_id bigint, source string, size bigint"
        )
    )


@pytest.fixture(scope="module")
def targets(spark, sized):
    rows = [
        (source, size, SAMPLING_RATES[source] * size)
        for source, size in mixing.source_sizes(sized).collect()
    ]
    return storage.create_local_df(
        spark, rows, "source string, source_size bigint, target double"
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = [("B", 10), ("a", 100), ("z", 490), ("é", 0), (None, 400)]
    sources = storage.create_local_df(spark, sizes, "source string, source_size bigint")
    sources = mixing.with_cyclic_weights(sources, (5, 2, 1))
    actual = collect_sorted_rows(
        mixing.with_targets(sources, 1.5, 2), "source", "weight", "target"
    )
    assert actual == [
        (None, 2, 800),
        ("B", 5, 20),
        ("a", 2, 200),
        ("z", 1, 480),
        ("é", 5, 0),
    ]


@pytest.mark.parametrize("tilt", [1.0, 0.0])
def test_rates_solve_dual_problem_and_copies_meet_targets(sized, targets, tilt):
    mixer = mixing.Mixer(length_tilt=tilt)
    mixed_pdf = (
        mixer.apply(sized, mixer.plan(sized, targets)).where("size > 0").toPandas()
    )
    assert (
        mixed_pdf.copies - mixed_pdf.rate
    ).abs().max() < 1 and mixed_pdf.copies.between(0, 2).all()
    for _, group in mixed_pdf.groupby("source", dropna=False):
        sizes = group["size"].to_numpy()
        target = group.target.iloc[0]
        low = -40.0
        high = 1.0
        for _ in range(80):
            rates = np.exp(np.minimum((low + high) / 2 * sizes**tilt, np.log(2)))
            low, high = (
                ((low + high) / 2, high)
                if rates @ sizes < target
                else (low, (low + high) / 2)
            )
        np.testing.assert_allclose(group.rate, rates, atol=0.005)
        assert abs(group.taken.sum() - target) <= sizes.max() / 2


def test_mix_is_deterministic_regardless_of_partitioning(sized, targets, request):
    mixer = mixing.Mixer()
    baseline = collect_sorted_rows(mixer.apply(sized, mixer.plan(sized, targets)))
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(
            mixer.apply(sized, mixer.plan(sized.repartition(3), targets))
        )
        == baseline
    )


def test_apply_and_repeat_handle_edge_case_rows(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [*[(None, "a b c")] * 3, (20, "", "en", "void")]
    documents = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_words", mixing.word_count("text")
    )
    mixer, (_, plan) = mixing.Mixer(size="n_words"), queries.plan_standard_mix(
        documents
    )
    mixed_rows = mixer.apply(documents, plan).collect()
    assert all(
        row.taken == row.copies * len(split_words(row.text)) for row in mixed_rows
    ) and len(mixed_rows) == len(rows)
    assert {row.copies for row in mixed_rows if not row.n_words} == {1}
    repeated_df = mixer.repeat(documents, plan)
    assert (
        collect_sorted_rows(repeated_df.where(isnull("doc_id")), "copy")
        == [(1,)] * 3 + [(2,)] * 3
    )
    assert repeated_df.count() == sum(row.copies for row in mixed_rows)
    assert_columns_unchanged(repeated_df)


def test_handles_empty_input(spark):
    assert (
        mixing.Mixer()
        .apply(*queries.plan_standard_mix(create_documents_df(spark, [])))
        .isEmpty()
    )
