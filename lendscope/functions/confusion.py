"""Confusion matrix metrics computed from the ``tp``, ``fp``, ``fn`` and ``tn`` columns.

Division by zero returns null. Counts are multiplied as decimals to avoid precision loss with billions of rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lendscope.functions.sql import double, widen_count, quoted

CELLS = ("tp", "fp", "fn", "tn")


def _product_sql(left: str, right: str) -> str:
    return f"({widen_count(left)} * {widen_count(right)})"


# tp*tn - fp*fn: the numerator shared by Youden's index, Matthews' correlation and Cohen's kappa.
DETERMINANT = f"({_product_sql('tp', 'tn')} - {_product_sql('fp', 'fn')})"
_CLASS_PAIRS = _product_sql("tp + fn", "tn + fp")
_PREDICTION_PAIRS = _product_sql("tp + fp", "tn + fn")
_CHANCE_ERRORS = (
    f"{_product_sql('tp + fp', 'fp + tn')} + {_product_sql('tp + fn', 'fn + tn')}"
)

_FORMULAS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "tpr": "try_divide(tp, tp + fn)",
    "fpr": "try_divide(fp, fp + tn)",
    "specificity": "try_divide(tn, tn + fp)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "youden": f"try_divide(double({DETERMINANT}), double({_CLASS_PAIRS}))",
    "ks": f"try_divide(abs(double({DETERMINANT})), double({_CLASS_PAIRS}))",
    "mcc": f"try_divide(double({DETERMINANT}), sqrt(double({_CLASS_PAIRS}) * double({_PREDICTION_PAIRS})))",
    "kappa": f"try_divide(2 * double({DETERMINANT}), double({_CHANCE_ERRORS}))",
}


def metric(name: str) -> Column:
    """Return the column expression for the named metric."""
    return expr(_FORMULAS[name])


def metrics(*names: str) -> dict[str, Column]:
    """Return metric expressions keyed by name, for use with ``withColumns``."""
    return {name: metric(name) for name in names}


def confusion_count_aggs(threshold: float | str) -> list[Column]:
    """Return aggregate expressions that compute the confusion matrix from ``score`` and ``label``.

    The threshold is a number or a column name. A score equal to the threshold is predicted positive.
    """
    predicted_positive = f"score >= {quoted(threshold) if isinstance(threshold, str) else double(threshold)}"
    return [
        expr(f"count_if({predicted_positive} AND label = 1) AS tp"),
        expr(f"count_if({predicted_positive} AND label = 0) AS fp"),
        expr(f"count_if(NOT {predicted_positive} AND label = 1) AS fn"),
        expr(f"count_if(NOT {predicted_positive} AND label = 0) AS tn"),
    ]


def mcc_sort_key() -> Column:
    """Return a sort key that orders confusion matrices for the same dataset by MCC and preserves ties.

    The key is the signed square of the MCC, omitting the factor common to all thresholds. Splitting the
    division into quotient and remainder keeps equal fractions equal, which a square root would not. Beyond
    38 digits, at about ten billion rows, it falls back to floating point.
    """
    signed_square = f"try_multiply({DETERMINANT}, abs({DETERMINANT}))"
    pairs = f"nullif({_PREDICTION_PAIRS}, 0)"
    remainder = f"({signed_square} % {pairs})"
    ratio = f"double(({signed_square} - {remainder}) / {pairs}) + double({remainder}) / double({pairs})"
    return expr(
        f"coalesce({ratio}, double({DETERMINANT}) * abs(double({DETERMINANT})) / double({pairs}))"
    )
