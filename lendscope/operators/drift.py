"""Drift between an expected sample (training) and an actual one (test or production).

* The population stability index (PSI) compares proportions in the expected sample's quantile bins.
* The Kolmogorov-Smirnov statistic (KS) is the maximum distance between the two empirical CDFs.
* The Hellinger distance compares proportions in equal-width bins.

All three are exact and need only one scan of each sample for any number of features and groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from lendscope.functions import histograms
from lendscope.functions.sql import quoted
from lendscope.operators.distributions import (
    count_values,
    with_bin_counts,
    finite_values,
    histogram,
    ks_statistic,
    sum_cells,
    summarize_with_edges,
)
from lendscope.operators.profile import column_kinds
from lendscope.schema import require_columns

_SIDES = ("expected", "actual")


def drift_report(
    expected: DataFrame,
    actual: DataFrame,
    features: Sequence[str] | None = None,
    *,
    bins: int = 10,
    by: Sequence[str] = (),
    shared_bins: bool = False,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Return ``n_expected``, ``n_actual``, ``n_outside``, ``psi``, ``ks`` and ``hellinger`` per group and feature.

    Non-finite values are ignored. ``n_outside`` is the number of actual values outside the expected range.

    Args:
        features: defaults to the numeric columns of ``expected``; ``actual`` must have them too.
        by: grouping columns; each group is compared with its own expected rows.
        shared_bins: by default PSI excludes values outside the expected range from every bin, and
            Hellinger bins each side over its own range, so it detects changes in shape but not location.
            With this option the outer PSI bins are open-ended and both sides share the Hellinger bins.
        keep_one_sided: keep features that have values on one side only, with null metrics.
    """
    keys = [*by, "feature"]
    counts = _count_values_by_side(expected, actual, features, by)
    min_max_aggs = [
        expr(
            f"{agg}(IF({'true' if shared_bins else f'{side} > 0'}, value, NULL)) AS {agg}_{side}"
        )
        for side in _SIDES
        for agg in ("min", "max")
    ]
    summary = summarize_with_edges(
        counts, keys, _SIDES, bins, ks_statistic(*_SIDES).alias("ks"), *min_max_aggs
    )
    summary = summary.withColumns(
        {
            f"{side}_edges": histograms.equal_width_edges(
                f"min_{side}", f"max_{side}", bins
            )
            for side in _SIDES
        }
    )
    hellinger_bins = {
        f"{side}_slot": when(
            col(side) > 0, histograms.bin_index("value", f"{side}_edges")
        )
        for side in _SIDES
    }
    psi_bin = (
        "least(greatest(cell.bin, 1), size(edges) - 1)" if shared_bins else "cell.bin"
    )
    binned = with_bin_counts(counts, summary, keys, _SIDES, hellinger_bins).withColumns(
        {f"{side}_bins": histogram(side, psi_bin) for side in _SIDES}
        | {
            f"{side}_slots": histogram(side, f"cell.{side}_slot", str(bins))
            for side in _SIDES
        }
    )
    has_both_sides = expr("n_expected > 0 AND n_actual > 0")
    return (binned if keep_one_sided else binned.filter(has_both_sides)).select(
        *keys,
        "n_expected",
        "n_actual",
        expr(f"{sum_cells('cell.outside', 'actual')} AS n_outside"),
        when(has_both_sides, histograms.psi("expected_bins", "actual_bins")).alias(
            "psi"
        ),
        "ks",
        when(
            has_both_sides, histograms.hellinger("expected_slots", "actual_slots")
        ).alias("hellinger"),
    )


def psi_by_bin(
    expected: DataFrame,
    actual: DataFrame,
    features: Sequence[str] | None = None,
    *,
    bins: int = 10,
) -> DataFrame:
    """Return the counts, proportions and PSI ``contribution`` of every bin, including empty bins.

    Bin 0 and the last bin hold the values below and above the expected range, and contribute nothing.
    Features with fewer than two in-range bins, or with no actual values, are omitted.
    """
    counts = _count_values_by_side(expected, actual, features, ())
    binned = with_bin_counts(
        counts,
        summarize_with_edges(counts, ["feature"], _SIDES, bins),
        ["feature"],
        _SIDES,
    )
    per_bin = (
        binned.filter("size(edges) > 2 AND n_actual > 0")
        .withColumn("bin", expr("explode(sequence(0, size(edges)))"))
        .withColumns({side: expr(sum_cells("cell.bin = bin", side)) for side in _SIDES})
    )
    contribution = histograms.psi_term("expected / n_expected", "actual / n_actual")
    return per_bin.selectExpr(
        "feature",
        "bin",
        "expected AS n_expected",
        "actual AS n_actual",
        "expected / n_expected AS expected_share",
        "actual / n_actual AS actual_share",
        f"IF(bin IN (0, size(edges)), 0D, {contribution}) AS contribution",
    )


def category_drift(
    expected: DataFrame, actual: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute PSI and Hellinger distance with one bin per distinct value, including null.

    Also counts each feature's categories, and how many are new in or missing from ``actual``.
    """
    string_casts = [f"string({quoted(name)}) AS {quoted(name)}" for name in features]
    combined = _union_expected_actual(expected, actual, features, string_casts)
    values = combined.unpivot(
        ["is_expected"], [quoted(name) for name in features], "feature", "value"
    )
    counts = count_values(values, ["feature"], _side_conditions())
    totals = counts.groupBy("feature").agg(
        *(F.sum(side).alias(f"n_{side}") for side in _SIDES)
    )
    proportions = ("expected / n_expected", "actual / n_actual")
    # The broadcast side has one row per feature.
    counts_with_totals = counts.join(
        broadcast(totals.filter("n_expected > 0 AND n_actual > 0")), "feature"
    )
    return counts_with_totals.groupBy("feature").agg(
        expr("count(*) AS n_categories"),
        expr("count_if(expected = 0) AS n_new"),
        expr("count_if(actual = 0) AS n_gone"),
        expr(f"sum({histograms.psi_term(*proportions)}) AS psi"),
        expr(f"sqrt(sum({histograms.hellinger_term(*proportions)})) AS hellinger"),
    )


def with_alerts(
    report: DataFrame, psi_threshold: float, ks_threshold: float
) -> DataFrame:
    """Flag ``psi`` and ``ks`` values above their thresholds, skipping metrics missing from the report."""
    thresholds = {"psi": psi_threshold, "ks": ks_threshold}
    return report.withColumns(
        {
            f"{name}_alert": col(name) > threshold
            for name, threshold in thresholds.items()
            if name in report.columns
        }
    )


def _side_conditions() -> dict[str, Column]:
    return {"expected": col("is_expected"), "actual": ~col("is_expected")}


def _union_expected_actual(
    expected: DataFrame,
    actual: DataFrame,
    required_cols: Sequence[str],
    select_exprs: Sequence[str],
) -> DataFrame:
    require_columns(expected.columns, required_cols, "the expected dataset")
    require_columns(actual.columns, required_cols, "the actual dataset")
    tagged_expected = expected.selectExpr(*select_exprs, "true AS is_expected")
    return tagged_expected.unionByName(
        actual.selectExpr(*select_exprs, "false AS is_expected")
    )


def _count_values_by_side(
    expected: DataFrame,
    actual: DataFrame,
    features: Sequence[str] | None,
    by: Sequence[str],
) -> DataFrame:
    if features is None:
        features = [
            name for name in column_kinds(expected)["numeric"] if name not in by
        ]
    required_cols = [*by, *features]
    combined = _union_expected_actual(
        expected, actual, required_cols, [quoted(name) for name in required_cols]
    )
    values = finite_values(combined, features, [*by, "is_expected"])
    return count_values(values, [*by, "feature"], _side_conditions())
