"""Per-model score calibration: Platt scaling, temperature scaling and isotonic regression.

Fitting takes a materialized table of ``positives`` and ``negatives`` per ``model_id`` and distinct ``score``,
as produced by :func:`lendscope.operators.ranking.count_scores`. The two sigmoid fits use Newton's method,
where each scan of that table runs one iteration for all models.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, expr, sequence

from lendscope import storage
from lendscope.functions.numeric import log_odds, sigmoid
from lendscope.functions.sql import double
from lendscope.models import MAX_MODELS
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import compute_range_boundaries, with_range_ids

MIN_TEMPERATURE = 0.05
MAX_TEMPERATURE = 20.0
MAX_NEWTON_STEPS = 200
# Convergence tolerance on the Newton step, relative to the parameters. The remaining error is about its square.
STEP_TOLERANCE = 1e-6
# Number of buckets for the range join between scores and isotonic curve segments, each with equally many segments.
CURVE_RANGES = 128


@dataclass(frozen=True)
class Sigmoid:
    """Parameters of the calibration ``1 / (1 + exp(-(a * f + b)))``, where ``f`` is a score's log-odds."""

    a: float
    b: float = 0.0


def fit_platt(counts_df: DataFrame) -> dict[int, Sigmoid]:
    """Fit a maximum-likelihood sigmoid per model. Models whose classes do not overlap have none and are omitted."""
    solvers = {
        row.model_id: _PlattSearch(row)
        for row in _class_moments(counts_df)
        if row.overlap
    }
    return _run_searches(counts_df, solvers)


def fit_temperature(counts_df: DataFrame) -> dict[int, float]:
    """Fit each model's maximum-likelihood temperature (the log-odds divisor) within the allowed range."""
    models = storage.collect_bounded(
        counts_df.select("model_id").distinct(), MAX_MODELS, "models"
    )
    fits = _run_searches(
        counts_df, {row.model_id: _TemperatureSearch() for row in models}
    )
    return {model: 1 / fit.a for model, fit in fits.items()}


def fit_isotonic(counts_df: DataFrame) -> DataFrame:
    """Fit each model's least-squares non-decreasing curve and return a materialized table of linear segments.

    A segment runs from (``score_from``, ``value_from``) to (``score_to``, ``value_to``); flat segments extend
    from the outermost scores to infinity. Pool adjacent violators (PAVA) runs on each range partition in parallel.
    Only a model's pooled blocks, at most O(n^(2/3)) for n observations, then stream through a single task.
    The curve is never collected to the driver.
    """
    columns = ["model_id", "low", "high", "positives", "n"]

    def run_pava(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for batch in batches:
            for model, low, high, positives, n in zip(*batch.to_pydict().values()):
                # Cross-multiply to compare rates exactly.
                while (
                    blocks
                    and blocks[-1][0] == model
                    and blocks[-1][3] * n >= positives * blocks[-1][4]
                ):
                    _, low, _, prev_positives, prev_n = blocks.pop()
                    positives = positives + prev_positives
                    n = n + prev_n
                blocks.append((model, low, high, positives, n))
        if blocks:
            yield pa.record_batch(list(map(pa.array, zip(*blocks))), names=columns)

    scores_df = counts_df.selectExpr(
        "model_id", "score", "score", "positives", "positives + negatives"
    ).toDF(*columns)
    sort_cols = ["model_id", "low"]
    schema = scores_df.schema.toNullable()
    partial_df = (
        scores_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(run_pava, schema)
    )
    pooled_df = (
        partial_df.repartition("model_id")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(run_pava, schema)
    )

    window_sql = "OVER (PARTITION BY model_id ORDER BY low)"
    steps_df = pooled_df.selectExpr("*", "positives / n AS rate").selectExpr(
        "model_id",
        f"IF(lag(low) {window_sql} IS NULL, {double(-math.inf)}, low) AS low",
        "high",
        f"coalesce(lead(low) {window_sql}, {double(math.inf)}) AS next_low",
        "rate",
        f"coalesce(lead(rate) {window_sql}, rate) AS next_rate",
    )
    flat = "low, high, rate, rate"
    rising = "high, next_low, rate, next_rate"
    segments_df = steps_df.selectExpr(
        "model_id",
        f"stack(2, {flat}, {rising}) AS (score_from, score_to, value_from, value_to)",
    )
    return storage.materialize(segments_df.filter("score_from < score_to"))


def calibrate_with_sigmoid(
    score_col: str, a: Column | float, b: Column | float = 0.0
) -> Column:
    """Apply a sigmoid calibration with slope ``a`` and intercept ``b`` to a score column."""
    return sigmoid(a * log_odds(score_col) + b)


def apply_platt(scores_df: DataFrame, fits: Mapping[int, Sigmoid]) -> DataFrame:
    """Filter to the fitted models and apply Platt scaling, adding ``a``, ``b`` and ``calibrated``."""
    with_params_df = _with_parameters(
        scores_df,
        a={model: fit.a for model, fit in fits.items()},
        b={model: fit.b for model, fit in fits.items()},
    )
    return with_params_df.withColumn(
        "calibrated", calibrate_with_sigmoid("score", col("a"), col("b"))
    )


def apply_temperature(
    scores_df: DataFrame, temperatures: Mapping[int, float]
) -> DataFrame:
    """Filter to the fitted models and apply temperature scaling, adding ``temperature`` and ``calibrated``."""
    with_params_df = _with_parameters(scores_df, temperature=temperatures)
    return with_params_df.withColumn(
        "calibrated", sigmoid(log_odds("score") / col("temperature"))
    )


def apply_isotonic(scores_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Filter to the fitted models and add ``calibrated``, interpolated from the stored isotonic curve."""
    boundaries = compute_range_boundaries(segments_df, "score_from", CURVE_RANGES)
    spans_df = with_range_ids(
        segments_df,
        {"_first": ("score_from", boundaries), "_last": ("score_to", boundaries)},
    )
    lookup_df = spans_df.select(
        *segments_df.columns, explode(sequence("_first", "_last")).alias("_range")
    )
    candidates_df = lookup_join(
        with_range_ids(scores_df, {"_range": ("score", boundaries)}),
        storage.materialize(lookup_df),
        ["model_id", "_range"],
    )
    interpolation_sql = "value_from + (value_to - value_from) * ((score - score_from) / (score_to - score_from))"
    return candidates_df.filter("score >= score_from AND score < score_to").selectExpr(
        *scores_df.columns,
        f"IF(value_from = value_to, value_to, least({interpolation_sql}, value_to)) AS calibrated",
    )


class _PlattSearch:
    """Newton solver for slope and intercept that halves any step that increases the loss."""

    def __init__(self, moments: Row):
        # Initialize with the sigmoid implied by two normal distributions centred on the class means.
        slope = (moments.positive_mean - moments.negative_mean) / moments.variance
        midpoint = (moments.positive_mean + moments.negative_mean) / 2
        self.centre = midpoint
        self.probes = [
            Sigmoid(slope, moments.prior - slope * midpoint),
            Sigmoid(0.0, moments.prior),
        ]
        self.best, self.loss = None, math.inf

    def advance(self, probe_stats: Sequence[Row]) -> Sigmoid | None:
        point, stats = min(
            zip(self.probes, probe_stats, strict=True), key=lambda pair: pair[1].loss
        )
        determinant = stats.h_aa * stats.h_bb - stats.h_ab**2
        if stats.loss > self.loss * (1 + 1e-12) or determinant <= 0:
            fallback = self.best or self.probes[-1]
            self.probes = [
                Sigmoid((point.a + fallback.a) / 2, (point.b + fallback.b) / 2)
            ]
            return None
        self.best, self.loss = point, stats.loss
        step_a = (stats.h_bb * stats.g_a - stats.h_ab * stats.g_b) / determinant
        step_b = (stats.h_aa * stats.g_b - stats.h_ab * stats.g_a) / determinant
        self.probes = [
            Sigmoid(point.a + step_a, point.b + step_b - step_a * self.centre)
        ]
        converged = abs(step_a) <= STEP_TOLERANCE * (1 + abs(point.a)) and abs(
            step_b
        ) <= STEP_TOLERANCE * (1 + abs(point.b))
        return self.probes[0] if converged else None


class _TemperatureSearch:
    """Newton solver for the slope only that falls back to bisection when a step leaves the shrinking bracket."""

    centre = 0.0

    def __init__(self):
        self.low = 1 / MAX_TEMPERATURE
        self.high = 1 / MIN_TEMPERATURE
        self.probes = [Sigmoid(1.0), Sigmoid(self.low), Sigmoid(self.high)]

    def advance(self, probe_stats: Sequence[Row]) -> Sigmoid | None:
        slope, (stats, *bound_stats) = self.probes[0].a, probe_stats
        if stats.g_a == 0:
            return Sigmoid(slope)
        if bound_stats and bound_stats[0].g_a <= 0:
            return Sigmoid(self.low)
        if bound_stats and bound_stats[1].g_a >= 0:
            return Sigmoid(self.high)
        self.low, self.high = (slope, self.high) if stats.g_a > 0 else (self.low, slope)
        next_slope = slope + stats.g_a / stats.h_aa
        if abs(next_slope - slope) <= STEP_TOLERANCE * slope:
            return Sigmoid(min(max(next_slope, self.low), self.high))
        in_bracket = self.low < next_slope < self.high
        self.probes = [
            Sigmoid(next_slope if in_bracket else math.sqrt(self.low * self.high))
        ]
        return None


def _run_searches(
    counts_df: DataFrame, solvers: dict[int, _PlattSearch | _TemperatureSearch]
) -> dict[int, Sigmoid]:
    """Run all solvers to convergence, sharing one scan per iteration."""
    fits = {}
    for _ in range(MAX_NEWTON_STEPS):
        active_solvers = {
            model: solver for model, solver in solvers.items() if model not in fits
        }
        if not active_solvers:
            return fits
        probe_stats = _loss_and_derivatives(counts_df, active_solvers)
        for model, solver in active_solvers.items():
            if fit := solver.advance(
                [probe_stats[model, probe] for probe in range(len(solver.probes))]
            ):
                fits[model] = fit
    raise ArithmeticError(
        f"the calibration of models {sorted(set(solvers) - set(fits))} did not converge"
    )


def _loss_and_derivatives(
    counts_df: DataFrame, solvers: Mapping
) -> dict[tuple[int, int], Row]:
    """Compute the loss, negative gradient and Hessian at each probe, with log-odds centred on the solver's centre."""
    map_entries = []
    for model, solver in solvers.items():
        probes = (
            f"array({double(p.a)}, {double(p.b)}, {double(solver.centre)})"
            for p in solver.probes
        )
        map_entries.append(f"{model}L, array({', '.join(probes)})")
    predictions_df = (
        counts_df.withColumn("f", log_odds("score"))
        .selectExpr(
            "*",
            f"posexplode(try_element_at(map({', '.join(map_entries)}), model_id)) AS (probe, at)",
        )
        .selectExpr("*", "f - at[2] AS x", "at[0] * f + at[1] AS z")
        .selectExpr("*", "exp(-abs(z)) AS odds")
        .selectExpr(
            "*",
            "IF(z > 0, 1, odds) / (1 + odds) AS p",
            "IF(z > 0, odds, 1) / (1 + odds) AS q",
        )
    )
    residual = "(positives * q - negatives * p)"
    weight = "(positives + negatives) * p * q"
    stats_df = predictions_df.groupBy("model_id", "probe").agg(
        expr(
            "sum((positives + negatives) * log1p(odds) + abs(z) * IF(z > 0, negatives, positives)) AS loss"
        ),
        expr(f"sum({residual} * x) AS g_a"),
        expr(f"sum({residual}) AS g_b"),
        expr(f"sum({weight} * x * x) AS h_aa"),
        expr(f"sum({weight} * x) AS h_ab"),
        expr(f"sum({weight}) AS h_bb"),
    )
    max_rows = sum(len(solver.probes) for solver in solvers.values())
    return {
        (row.model_id, row.probe): row
        for row in storage.collect_bounded(stats_df, max_rows, "probes")
    }


def _class_moments(counts_df: DataFrame) -> list[Row]:
    """Collect log-odds statistics per model: class overlap, class means, overall variance and the prior."""
    count_sql = "(positives + negatives)"
    moments_df = (
        counts_df.withColumn("f", log_odds("score"))
        .groupBy("model_id")
        .agg(
            expr(
                """min(IF(positives > 0, f, NULL)) < max(IF(negatives > 0, f, NULL))
                   AND max(IF(positives > 0, f, NULL)) > min(IF(negatives > 0, f, NULL)) AS overlap"""
            ),
            expr("try_divide(sum(positives * f), sum(positives)) AS positive_mean"),
            expr("try_divide(sum(negatives * f), sum(negatives)) AS negative_mean"),
            expr(
                f"""greatest(sum({count_sql} * f * f) / sum({count_sql}) - pow(sum({count_sql} * f) / sum({count_sql}), 2),
                             1e-12) AS variance"""
            ),
            expr("ln(try_divide(sum(positives), sum(negatives))) AS prior"),
        )
    )
    return storage.collect_bounded(moments_df, MAX_MODELS, "models")


def _with_parameters(
    scores_df: DataFrame, **parameters: Mapping[int, float]
) -> DataFrame:
    """Filter to the models that have parameters and add one column per parameter."""
    for name, values_by_model in parameters.items():
        when_clauses = "".join(
            f" WHEN {model}L THEN {double(value)}"
            for model, value in values_by_model.items()
        )
        value = expr(
            f"CASE model_id{when_clauses} END" if values_by_model else double(None)
        )
        scores_df = scores_df.filter(
            col("model_id").isin(list(values_by_model))
        ).withColumn(name, value)
    return scores_df
