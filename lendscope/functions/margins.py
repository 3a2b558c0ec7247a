"""Compile stored models to Spark expressions, so that scoring runs as a projection inside the JVM.

Ensembles that would take too long to compile fall back to a vectorized Arrow UDF, with identical results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lendscope.functions.codegen import split_codegen_methods
from lendscope.functions.forest import Forest
from lendscope.functions.numeric import sigmoid
from lendscope.functions.sql import balanced_sum, double, quoted
from lendscope.models import Fork, Leaf, StoredModel, Term

MAX_COMPILED_NODES = 4_000


def margin(model: StoredModel) -> Column:
    """Return the predicted log-odds of default, reading each feature from the column of the same name."""
    forest = Forest(model)
    if forest.n_nodes > MAX_COMPILED_NODES:
        return forest.margin(expr(_linear_margin_sql(model)))
    total_margin = expr(
        balanced_sum(
            [_linear_margin_sql(model), *map(_tree_margin_sql, model.trees.values())]
        )
    )
    return split_codegen_methods(total_margin) if model.trees else total_margin


def probability(model: StoredModel) -> Column:
    """Return the predicted probability of default."""
    return sigmoid(margin(model))


def running_margins(model: StoredModel) -> Column:
    """Return an array of the cumulative margin after each tree."""
    return Forest(model).running_margins(expr(_linear_margin_sql(model)))


def term_value(term: Term) -> str:
    """Build SQL for a linear term's contribution to the margin."""
    return f"coalesce({double(term.weight)} * ({quoted(term.feature)} - {double(term.center)}), 0D)"


def _linear_margin_sql(model: StoredModel) -> str:
    return balanced_sum([double(model.intercept), *map(term_value, model.terms)])


def _tree_margin_sql(node: Fork | Leaf) -> str:
    if isinstance(node, Leaf):
        return double(node.value)
    feature = quoted(node.feature)
    threshold = double(node.threshold)
    # A null comparison takes the else branch, so the child for missing values goes there.
    if node.missing_left:
        return f"IF({feature} >= {threshold}, {_tree_margin_sql(node.right)}, {_tree_margin_sql(node.left)})"
    return f"IF({feature} < {threshold}, {_tree_margin_sql(node.left)}, {_tree_margin_sql(node.right)})"
