"""Test job scalability: column pruning, predicate pushdown, minimal shuffles, and skew handling."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lendscope import storage
from lendscope.operators import joins
from lendscope.operators.distributions import quantile_lists
from lendscope.operators.joins import build_key_range_filter, look_up_text, lookup_join
from lendscope.operators.learners import LogisticModel
from lendscope.operators.ordering import with_row_numbers, with_running_totals
from lendscope.plans import evaluation, features, lending, scoring
from tests.support import get_dataset_dir, get_physical_plan, spark_settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0."""
    return spark.range(N_ROWS).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 500) AS key", "1L AS n"
    )


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that partition skew can be measured."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with spark_settings(spark, settings):
        yield


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition. Rows are hashed so Spark cannot optimize away any work."""
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    assert sum(size for _, size, _ in partition_stats) == N_ROWS
    return max(size for _, size, _ in partition_stats) / N_ROWS


def test_feature_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(features.build_features(spark, get_dataset_dir("sf0.001")))
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "job", [scoring.ice_curves, scoring.shap_values, scoring.refusal_reasons]
)
def test_explanations_on_large_tables_avoid_shuffles_and_prune_columns(
    spark, monkeypatch, job
):
    monkeypatch.setattr(storage, "SPREAD_BYTES_PER_CORE", 0)
    plan = get_physical_plan(job(spark, get_dataset_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "person_education" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (features.inference_features, "GreaterThanOrEqual(application_ts,"),
        (lending.expected_loss, "EqualTo(model_id,"),
        (lending.collection_priorities, "EqualTo(as_of_date,"),
        (evaluation.classification_metrics, "In(defaulted,"),
    ],
)
def test_filters_are_pushed_down(spark, job, pushed):
    assert pushed in "".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(job(spark, get_dataset_dir("sf0.001"))),
        )
    )


def test_key_range_filter_skips_data_between_distant_keys(spark):
    history_df = storage.materialize(spark.range(N_ROWS, numPartitions=10))
    filtered_df = history_df.where(
        build_key_range_filter(spark.range(5, N_ROWS, N_ROWS - 10), "id")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [5, N_ROWS - 5]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * N_ROWS / 10


def test_key_range_filter_matches_all_sparse_keys(spark):
    batch_df = spark.range(2000).selectExpr("IF(id % 2 = 0, xxhash64(id), id) AS key")
    assert batch_df.where(build_key_range_filter(batch_df, "key")).count() == 2000


def test_lookup_join_salts_hot_key_too_large_to_broadcast(
    spark, skewed, as_if_large, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_BROADCAST_BYTES", -1)
    lookup_df = storage.materialize(
        spark.range(500).selectExpr("id AS key", "-id AS found")
    )
    assert (
        max_partition_share(
            lookup_join(skewed, lookup_df, ["key"]).where("found = -key")
        )
        < 0.3
    )


def test_lookup_join_avoids_skew_on_hot_key(spark, skewed, as_if_large, many_tasks):
    lookup_df = storage.materialize(
        spark.range(500).selectExpr("id AS key", "-id AS found")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert max_partition_share(joined_df.where("found = -key")) < 0.2


def test_text_lookup_uses_shuffle_join_only_for_high_cardinality_column(
    skewed, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    text_df = skewed.selectExpr("id", "string(id % 3) AS kind", "string(key) AS note")
    distinct_values_df = text_df.unpivot(
        [], ["kind", "note"], "feature", "value"
    ).distinct()
    lookup_df = storage.materialize(
        distinct_values_df.selectExpr("*", "int(value) AS code")
    )
    encoded_df = look_up_text(text_df, lookup_df, ["kind", "note"], "code")
    assert len(re.findall(r"\(\d+\) SortMergeJoin", get_physical_plan(encoded_df))) == 1
    assert (
        max_partition_share(encoded_df.where("kind = kind_code AND note = note_code"))
        < 0.2
    )


def test_running_totals_avoid_skew_on_hot_key(skewed, as_if_large, many_tasks):
    totals_df = with_running_totals(storage.materialize(skewed), ["key"], "id", ["n"])
    assert max_partition_share(totals_df) < 0.3


def test_running_totals_avoid_skew_on_sort_value_shared_across_groups(
    skewed, as_if_large, many_tasks
):
    totals_df = with_running_totals(storage.materialize(skewed), ["id"], "key", ["n"])
    assert max_partition_share(totals_df) < 0.3


def test_row_numbers_avoid_skew_on_hot_key_with_ties(skewed, as_if_large, many_tasks):
    numbered_df = with_row_numbers(skewed, ["key"], ["n", "id"])
    assert (
        max_partition_share(numbered_df.where("key != 0 OR position = id / 2 + 1"))
        < 0.3
    )


def test_large_table_quantiles_are_exact_without_materializing_all_values(
    skewed, as_if_large, monkeypatch
):
    column_exprs = {
        "wide": "sinh((id - 9000) / 4000)",
        "tied": "key",
        "holed": "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf') ELSE -id / 7 END",
        "blank": "double(NULL)",
    }
    input_df = storage.materialize(
        skewed.selectExpr(*(f"{sql} AS {name}" for name, sql in column_exprs.items()))
    )
    materialized_dfs = []
    original_materialize = storage.materialize
    monkeypatch.setattr(
        storage,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    actual = quantile_lists(input_df, list(column_exprs), 20)
    values = input_df.toPandas()
    assert set(actual) == {"wide", "tied", "holed"}
    for name, quantiles in actual.items():
        finite_values = values[name][np.isfinite(values[name])]
        np.testing.assert_allclose(
            quantiles, np.quantile(finite_values, np.arange(21) / 20), rtol=1e-10
        )
    assert max(df.count() for df in materialized_dfs) < N_ROWS / 3


def test_logistic_fit_reads_each_input_row_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    train_df = spark.range(800, numPartitions=2).selectExpr(
        "int(id % 8 IN (0, 1, 3, 5)) AS label",
        "1D AS weight",
        "array(double(id % 2), 2.5D) AS features",
    )
    model = LogisticModel.fit(
        train_df.mapInArrow(count_rows, train_df.schema), 2, 1e-9, standardize=False
    )
    assert rows_read.value == 800
    assert [model.intercept, *model.weights] == pytest.approx(
        [-np.log(3), np.log(9), 0], abs=1e-5
    )
