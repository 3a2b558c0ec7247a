"""Test that skew-resistant operators match standard windows and joins and produce balanced partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id, when

from lendscope import storage
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import (
    latest,
    with_row_numbers,
    with_running_totals,
    top_n_per_group,
)
from tests.support import assert_tables_equal, collect_sorted_rows

N_ROWS = 20_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some rows have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 101) END AS key",
        "(id * 7919 % 20011 - 9000) / 7 AS value",
        "id % 3 AS weight",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE coalescing of small shuffle partitions so that partition skew can be measured."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_share(df) -> float:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(skewed, by, descending, any_size):
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(desc("value") if descending else "value")
    expected_df = skewed.withColumns(
        {
            "cum_weight": F.sum("weight").over(ordered_window),
            "total_weight": F.sum("weight").over(group_window),
        }
    )
    totals_df = with_running_totals(
        storage.materialize(skewed), by, "value", ["weight"], descending=descending
    )
    assert_tables_equal(totals_df.select(expected_df.columns), expected_df)


def test_row_numbers_with_long_runs_of_ties(skewed, any_size):
    order_by = [desc("weight"), "id"]
    group_window = Window.partitionBy("key")
    position = row_number().over(group_window.orderBy(*order_by)).cast("bigint")
    expected_df = skewed.withColumns(
        {"position": position, "group_size": F.count("*").over(group_window)}
    )
    assert_tables_equal(with_row_numbers(skewed, ["key"], order_by), expected_df)


@pytest.mark.parametrize("count", [2, 5000])
def test_top_n_per_group(skewed, count):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], count, "rank").where(
        "key = 'hot'"
    )
    assert collect_sorted_rows(top_df, "rank", "id") == [
        (rank, N_ROWS - 2 * rank) for rank in range(1, count + 1)
    ]


def test_latest_returns_entire_last_row_including_nulls(skewed):
    latest_df = latest(
        skewed.withColumn("note", when(col("id") < 100, "early")),
        ["key"],
        ["weight", "id"],
    )
    assert collect_sorted_rows(latest_df.where("key = 'hot'"), "id", "note") == [
        (19994, None)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join(skewed, how, any_size):
    lookup_df = storage.materialize(
        skewed.groupBy("key").count().where("key IS DISTINCT FROM '7'")
    )
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "twin")
    expected_df = skewed.join(renamed_lookup_df, expr("key <=> twin"), how).drop("twin")
    assert_tables_equal(lookup_join(skewed, lookup_df, ["key"], how), expected_df)


def test_hot_key_is_distributed_across_partitions(
    skewed, as_if_large, fixed_partitions
):
    materialized_df = storage.materialize(skewed)
    lookup_df = storage.materialize(skewed.groupBy("key").count())
    assert (
        max_partition_share(
            with_running_totals(materialized_df, ["key"], "value", ["weight"])
        )
        < 0.3
    )
    assert (
        max_partition_share(
            with_row_numbers(materialized_df, ["key"], ["weight", "id"])
        )
        < 0.3
    )
    assert max_partition_share(lookup_join(materialized_df, lookup_df, ["key"])) < 0.3
