"""Performance wrappers that change how an expression is evaluated, but not its result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, transform, when


def evaluate_once(value: Column) -> Column:
    """Evaluate a column only once per row, for use in ``select`` or ``withColumn``.

    Catalyst inlines a deterministic expression into every filter that references it, which can
    repeat a parse many times. Depending on the partition ID prevents this inlining.
    """
    return when(expr("spark_partition_id() >= 0"), value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, for use inside a larger expression."""
    return transform(array(value), body)[0]


def split_codegen_methods(value: Column) -> Column:
    """Split a large expression's generated code into methods small enough to JIT-compile.

    Whole-stage codegen emits one method per stage, and the JVM interprets methods over 8,000
    bytes, at a tenth of the speed. A projection containing a lambda is excluded from whole-stage
    codegen and compiled separately into many small methods.
    """
    return when(expr("exists(array(true), always -> always)"), value)
