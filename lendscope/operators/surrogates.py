"""LIME-style local linear surrogates for a stored model (Ribeiro et al., 2016).

Each row is explained by a weighted least-squares fit to the model's margin at perturbed copies of that
row. All rows use the same offsets, so every fit is the same linear map of the margins. That map is
precomputed once; Spark then scores and aggregates the neighbours within the task that holds the row.
"""

import statistics
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, posexplode

from lendscope.functions import margins
from lendscope.functions.numeric import sigmoid
from lendscope.functions.sql import double
from lendscope.models import StoredModel
from lendscope.operators.distributions import quantile_lists

# Width of the weighting kernel, before scaling by the square root of the number of features.
KERNEL_WIDTH = 0.75


def explain_locally(
    inputs: DataFrame,
    model: StoredModel,
    key: str,
    *,
    neighbours: int = 64,
    radius: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Fit local surrogates and return one row per input row and model feature.

    ``weight`` is the local change in margin per standard deviation of the feature, and ``slope`` is the
    change per unit; both are 0 for a null value, which stays null in all neighbours.
    ``intercept`` is the surrogate's margin at the row itself, ``probability`` the model's own prediction,
    and ``fidelity`` the fraction of the neighbours' variance that the surrogate explains (R-squared).

    Args:
        key: a column that uniquely identifies a row.
        neighbours: perturbed samples per row; at least twice the number of features.
        radius: perturbation scale, in standard deviations.
    """
    features = model.features
    if not features:
        numeric_cols = (
            "feature_value",
            "weight",
            "slope",
            "intercept",
            "probability",
            "fidelity",
        )
        null_exprs = [
            "string(NULL) AS feature",
            *(f"double(NULL) AS {name}" for name in numeric_cols),
        ]
        return inputs.filter("false").selectExpr(key, *null_exprs)
    stddevs = _compute_robust_stddevs(inputs, features)
    offsets, weights = _sample_perturbations(len(features), neighbours, seed)
    points = [
        [0.0] * (len(features) + 1),
        *np.column_stack([weights, offsets]).tolist(),
    ]
    design_matrix = from_json(lit(str(points)), "array<array<double>>")

    perturbed_df = inputs.select(
        key, *features, posexplode(design_matrix).alias("_turn", "_point")
    ).withColumns(
        {
            name: expr(f"{name} + _point[{index}] * {double(radius * stddev)}")
            for index, (name, stddev) in enumerate(
                zip(features, stddevs, strict=True), start=1
            )
        }
    )
    fits_df = (
        perturbed_df.withColumn("margin", margins.margin(model))
        .groupBy(key)
        .agg(
            expr("max(IF(_turn = 0, margin, NULL)) AS margin"),
            expr("sum(_point[0] * margin) AS intercept"),
            expr("sum(_point[0] * margin * margin) AS mean_square"),
            *(expr(f"max(IF(_turn = 0, {name}, NULL)) AS {name}") for name in features),
            *(
                expr(
                    f"sum(IF({name} IS NULL, 0, _point[0] * _point[{index}] * margin)) AS _tilt_{name}"
                )
                for index, name in enumerate(features, start=1)
            ),
        )
    )
    return _unpivot_features(
        fits_df, key, dict(zip(features, stddevs, strict=True)), radius
    )


def _compute_robust_stddevs(inputs: DataFrame, features: Sequence[str]) -> list[float]:
    """Return the standard deviation of each feature's 99 percentiles (robust to outliers), or 1 if zero or missing."""
    percentiles = {
        name: quantiles[1:-1]
        for name, quantiles in quantile_lists(inputs, features, 100).items()
    }
    return [statistics.pstdev(percentiles.get(name, [0.0])) or 1.0 for name in features]


def _sample_perturbations(
    n_features: int, neighbours: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return antithetic (mirrored) normal offsets and their kernel weights, which sum to 1.

    The offsets are whitened under those weights. Weighted least squares then reduces to weighted sums:
    the intercept is the mean margin, and a slope is the mean product of margin and offset.
    """
    if neighbours < 2 * n_features:
        raise ValueError(
            f"{n_features} features need at least {2 * n_features} neighbours"
        )
    samples = np.random.default_rng(seed).standard_normal((neighbours // 2, n_features))
    offsets = np.vstack([samples, -samples])
    weights = np.exp(-(offsets**2).sum(axis=1) / (2 * n_features * KERNEL_WIDTH**2))
    weights /= weights.sum()
    cholesky_factor = np.linalg.cholesky(offsets.T @ (offsets * weights[:, None]))
    return np.linalg.solve(cholesky_factor, offsets.T).T, weights


def _unpivot_features(
    fits_df: DataFrame, key: str, stddevs: dict[str, float], radius: float
) -> DataFrame:
    explained_variance = " + ".join(f"_tilt_{name} * _tilt_{name}" for name in stddevs)
    variance = "(mean_square - intercept * intercept)"
    stack_args = ", ".join(
        f"'{name}', {name}, _tilt_{name} / {double(radius)}, _tilt_{name} / {double(radius * stddev)}"
        for name, stddev in stddevs.items()
    )
    return fits_df.select(
        key,
        expr(
            f"stack({len(stddevs)}, {stack_args}) AS (feature, feature_value, weight, slope)"
        ),
        "intercept",
        sigmoid(col("margin")).alias("probability"),
        expr(
            f"IF({variance} > 1e-12, least(1D, ({explained_variance}) / {variance}), 1D) AS fidelity"
        ),
    )
