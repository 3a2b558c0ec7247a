"""Numeric expressions that behave the same with ANSI mode on or off."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from lendscope.functions.sql import double, quoted

# Clipping limits that keep the log-odds and log loss finite for probabilities of 0 or 1.
LOG_ODDS_EPSILON = 1e-6
LOG_LOSS_FLOOR = 1e-15


def is_finite(col_name: str) -> Column:
    """Return whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return expr(f"abs(double({quoted(col_name)})) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(
        f"IF(abs(double({quoted(col_name)})) < double('inf'), {quoted(col_name)}, NULL)"
    )


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def log_odds(probability_col: str) -> Column:
    """Convert a probability to log-odds, clipping it so that the result stays finite at 0 and 1."""
    low = double(LOG_ODDS_EPSILON)
    high = double(1 - LOG_ODDS_EPSILON)
    prob = quoted(probability_col)
    clipped = f"CASE WHEN {prob} < {low} THEN {low} WHEN {prob} > {high} THEN {high} ELSE {prob} END"
    return expr(f"ln({clipped} / (1 - {clipped}))")


def log_loss(probability_col: str, label_col: str) -> Column:
    """Return the per-row negative log likelihood."""
    likelihood = f"IF({quoted(label_col)} = 1, {quoted(probability_col)}, 1 - {quoted(probability_col)})"
    return expr(f"-ln(greatest({likelihood}, {double(LOG_LOSS_FLOOR)}))")


def squared_error(probability_col: str, label_col: str) -> Column:
    """Return the per-row squared error used in the Brier score."""
    error = f"({quoted(probability_col)} - {quoted(label_col)})"
    return expr(f"{error} * {error}")


def critical_z(confidence: float) -> float:
    """Return the two-sided standard normal critical value for a confidence level."""
    if not 0 < confidence < 1:
        raise ValueError(f"the confidence must lie between 0 and 1, not {confidence}")
    return NormalDist().inv_cdf((1 + confidence) / 2)


def percent_half_even(numerator_col: str, denominator_col: str) -> Column:
    """Return a percentage to two decimal places, using integer arithmetic for exact half-even rounding."""
    scaled = f"10000 * {quoted(numerator_col)}"
    divisor = quoted(denominator_col)
    quotient = f"({scaled} DIV {divisor})"
    should_round_up = f"2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor}"
    return expr(f"({quotient} + int({should_round_up})) / 100D")


def grid_step(col_name: str, num_steps: int) -> Column:
    """Return the largest ``k`` such that ``k / num_steps`` is at most the value.

    Multiplying and truncating misassigns values on a grid point (0.29 * 100 is below 29 in floating point),
    so the nearest step is checked against the original value.
    """
    nearest_step = f"int({quoted(col_name)} * {num_steps} + 0.5D)"
    return expr(
        f"{nearest_step} - int({nearest_step} / {double(num_steps)} > {quoted(col_name)})"
    )
