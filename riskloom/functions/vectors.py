"""Feature vectors as ``array<double>`` columns.

Expressions are unrolled per element to benefit from codegen, since higher-order functions are
interpreted. They are built as SQL strings, which takes a single JVM call regardless of the
number of features.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.execution import split_codegen_methods


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def elements(vector_col: str, size: int) -> list[str]:
    """Return a SQL expression for each element of an array column."""
    return [f"{quote_identifier(vector_col)}[{index}]" for index in range(size)]


def build_vector(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return split_codegen_methods(F.expr(f"array({', '.join(exprs)})"))


def _build_balanced_expr(operator: str, exprs: Sequence[str]) -> str:
    """Combine expressions in a balanced tree. A chain of hundreds would overflow Catalyst's stack."""
    mid = len(exprs) // 2
    if mid == 0:
        return exprs[0]
    return f"({_build_balanced_expr(operator, exprs[:mid])} {operator} {_build_balanced_expr(operator, exprs[mid:])})"


def _sum(exprs: Iterable[str]) -> Column:
    return split_codegen_methods(F.expr(_build_balanced_expr("+", list(exprs))))


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('inf')"


def all_finite(exprs: Iterable[str]) -> Column:
    """Return true if none of the SQL expressions is null, NaN or infinite."""
    return F.expr(_build_balanced_expr("AND", [_is_finite(expr) for expr in exprs]))


def zero_fill(exprs: Iterable[str]) -> Column:
    """Build an array from SQL expressions, replacing null, NaN and infinity with 0."""
    return build_vector(f"if({_is_finite(expr)}, {expr}, 0D)" for expr in exprs)


def missing_count(exprs: Iterable[str]) -> Column:
    """Count the values that ``zero_fill`` would replace."""
    return _sum(f"if({_is_finite(expr)}, 0, 1)" for expr in exprs)


def dot(vector_col: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and ``weights``."""
    pairs = zip(weights, elements(vector_col, len(weights)))
    return _sum(f"{double_literal(weight)} * {expr}" for weight, expr in pairs)


def vector_to_select_exprs(vector_col: str, names: Sequence[str]) -> list[str]:
    """Build ``selectExpr`` arguments that expand an array into one lowercase column per name."""
    pairs = zip(elements(vector_col, len(names)), names)
    return [f"{expr} AS {quote_identifier(name.lower())}" for expr, name in pairs]
