"""Arithmetic helpers that handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    greatest,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. A NaN margin (overflow in both directions) yields 0.5."""
    return nanvl(1.0 / (1.0 + exp(-margin)), lit(0.5))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
