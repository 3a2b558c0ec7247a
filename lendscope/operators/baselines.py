"""Drift baselines: a sample's quantile bins and counts, stored so that later checks do not need the source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from lendscope.functions import histograms
from lendscope.operators.distributions import (
    count_values,
    with_bin_counts,
    finite_values,
    histogram,
    summarize_with_edges,
)


def fit_baseline(
    expected_df: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a PSI baseline with one row per feature: ``n_expected``, ``edges`` and ``expected_bins``."""
    keys, samples = ["feature"], ["expected"]
    counts_df = count_values(
        finite_values(expected_df, features), keys, {"expected": lit(True)}
    )
    bin_counts_df = with_bin_counts(
        counts_df, summarize_with_edges(counts_df, keys, samples, bins), keys, samples
    )
    return bin_counts_df.select(
        "feature", "n_expected", "edges", histogram("expected").alias("expected_bins")
    )


def baseline_bins(baseline_df: DataFrame) -> DataFrame:
    """Explode a baseline into one row per feature and bin for inspection."""
    return baseline_df.selectExpr(
        "*", "posexplode(expected_bins) AS (place, n)"
    ).selectExpr(
        "feature",
        "place + 1 AS bin",
        "edges[place] AS lower_edge",
        "edges[place + 1] AS upper_edge",
        "n",
        "n / n_expected AS share",
    )


def psi_against_baseline(
    actual_df: DataFrame,
    baseline_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_actual`` and ``psi`` per group and feature against a stored result of :func:`fit_baseline`.

    This uses a single aggregation with a few counters per group, so ``actual_df`` may be a streaming DataFrame.
    """
    n_bins = (
        baseline_df.selectExpr("coalesce(max(size(expected_bins)), 0)").first()[0] or 1
    )
    # The baseline has one row per feature, so it is small enough to broadcast.
    broadcast_baseline_df = broadcast(baseline_df)
    binned_df = (
        finite_values(actual_df, features, by)
        .join(broadcast_baseline_df, "feature")
        .withColumn("bin", histograms.bin_index("value", "edges"))
    )
    bin_counts_sql = ", ".join(
        f"count_if(bin = {bin_number})" for bin_number in range(1, n_bins + 1)
    )
    bin_counts_df = binned_df.groupBy(*by, "feature").agg(
        expr("count(*) AS n_actual"), expr(f"array({bin_counts_sql}) AS actual_bins")
    )
    psi = histograms.psi("expected_bins", "slice(actual_bins, 1, size(expected_bins))")
    return bin_counts_df.join(broadcast_baseline_df, "feature").select(
        *by, "feature", "n_actual", psi.alias("psi")
    )
