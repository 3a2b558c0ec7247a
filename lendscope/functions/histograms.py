"""Binning expressions and distance metrics between histograms."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from lendscope.functions.sql import double

# Proportion substituted for an empty bin in each metric.
PSI_EMPTY_SHARE = 0.0001
HELLINGER_EMPTY_SHARE = 1e-8

# Upper bounds of the Kolmogorov-Smirnov drift bands; anything higher is strong drift.
KS_NO_DRIFT = 0.10
KS_MODERATE_DRIFT = 0.20


def bin_index(value: str, edges: str) -> Column:
    """Return the bin index of a value, given an array of ascending edges.

    Bins are 1-based and left-closed, and the last bin also includes its upper edge. Values below the first
    edge map to 0, and values above the last edge map to the number of edges.
    """
    on_last_edge = f"{value} = try_element_at({edges}, -1)"
    return expr(
        f"IF({on_last_edge}, size({edges}) - 1, size(filter({edges}, edge -> edge <= {value})))"
    )


def equal_width_edges(low: str, high: str, num_bins: int) -> Column:
    """Return equal-width bin edges for a range. A zero-width range is padded by 0.5 on both sides.

    Assign bins by comparing against these edges. Dividing by the bin width would misassign values on an edge.
    """
    padding = f"IF({low} = {high}, 0.5D, 0D)"
    start = f"({low} - {padding})"
    end = f"({high} + {padding})"
    lower_edges = f"transform(sequence(0, {num_bins - 1}), step -> {start} + step * (({end} - {start}) / {num_bins}))"
    return expr(f"array_append({lower_edges}, {end})")


def psi_term(expected: str, actual: str) -> str:
    """Build SQL for a bin's contribution to the population stability index (PSI) from its two proportions."""
    p, q = (
        _replace_zero_sql(proportion, PSI_EMPTY_SHARE)
        for proportion in (expected, actual)
    )
    return f"(({p} - {q}) * ln({p} / {q}))"


def hellinger_term(expected: str, actual: str) -> str:
    """Build SQL for a bin's contribution to the squared Hellinger distance from its two proportions."""
    p, q = (
        _replace_zero_sql(proportion, HELLINGER_EMPTY_SHARE)
        for proportion in (expected, actual)
    )
    return f"(pow(sqrt({p}) - sqrt({q}), 2) / 2)"


def psi(expected: str, actual: str) -> Column:
    """Compute the PSI of two bin count arrays, normalized by ``n_expected`` and ``n_actual``.

    Returns 0 for a single bin, which cannot show a distribution shift.
    """
    return expr(
        f"IF(size({expected}) < 2, 0D, {_sum_over_bins(psi_term, expected, actual)})"
    )


def hellinger(expected: str, actual: str) -> Column:
    """Compute the Hellinger distance of two bin count arrays, normalized by ``n_expected`` and ``n_actual``."""
    return expr(f"sqrt({_sum_over_bins(hellinger_term, expected, actual)})")


def ks_drift_band(ks_col: str) -> Column:
    """Classify a Kolmogorov-Smirnov statistic as 'none', 'moderate' or 'strong' drift."""
    ks = col(ks_col)
    return (
        when(ks <= KS_NO_DRIFT, "none")
        .when(ks <= KS_MODERATE_DRIFT, "moderate")
        .otherwise("strong")
    )


def _replace_zero_sql(proportion: str, replacement: float) -> str:
    return f"IF({proportion} = 0, {double(replacement)}, {proportion})"


def _sum_over_bins(term_func, expected: str, actual: str) -> str:
    term_sql = term_func("try_divide(e, n_expected)", "try_divide(a, n_actual)")
    return f"aggregate(zip_with({expected}, {actual}, (e, a) -> {term_sql}), 0D, (total, part) -> total + part)"
