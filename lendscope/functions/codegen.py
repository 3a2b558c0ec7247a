"""Code generation workaround that keeps very large projections fast."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def split_codegen_methods(column: Column) -> Column:
    """Wrap a column in a no-op that makes Spark split its projection into many short Java methods.

    Whole-stage code generation emits a projection as a single method. The JVM does not JIT-compile methods
    above 8,000 bytes, so they run about eight times slower. A higher-order function anywhere in the
    projection excludes it from whole-stage code generation, regardless of the session configuration.
    """
    return when(expr("exists(array(true), always -> always)"), column)
