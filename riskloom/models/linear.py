"""Linear models, scored as plain column arithmetic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from riskloom.functions.numeric import sigmoid
from riskloom.functions.vectors import dot

LOGISTIC_KIND = "logistic_regression"
SVM_KIND = "linear_svm"


@dataclass(frozen=True)
class LinearModel:
    """A model of kind ``logistic_regression`` or ``linear_svm``."""

    kind: str
    coefficients: tuple[float, ...]
    intercept: float

    @property
    def has_probability(self) -> bool:
        """Whether the sigmoid of the margin is a probability."""
        return self.kind == LOGISTIC_KIND

    def with_output(self, rows: DataFrame, features_col: str, name: str) -> DataFrame:
        """Add the margin, computed from an array column of scaled features."""
        return rows.withColumn(
            name, self.intercept + dot(features_col, self.coefficients)
        )

    def link(self, output: Column) -> Column:
        """An output as a score between 0 and 1."""
        return sigmoid(output)
