"""Class-balanced linear classifiers, fitted by MLlib."""

from dataclasses import dataclass

from pyspark.ml import classification, regression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.numeric import softplus
from riskloom.learners.training_rows import (
    Profile,
    balanced_weight,
    both_class_sizes,
    for_mllib,
)
from riskloom.models.linear import LOGISTIC_KIND, SVM_KIND, LinearModel

# With fewer rows than this, all of them could get the same sign by chance.
_ROWS_FOR_RANDOM_SIGNS = 100


@dataclass(frozen=True)
class LogisticRegression:
    """Minimizes half the squared L2 norm of coefficients and intercept, plus ``c`` times the loss."""

    c: float = 1.0
    max_iterations: int = 2000

    def fit(self, rows: DataFrame, profile: Profile | None = None) -> LinearModel:
        """Fit on training rows.

        MLlib does not regularize its intercept, and ignores a constant feature used in its place.
        However, negating a row's features and flipping its label leaves its loss unchanged. Doing
        so for half of the rows makes the intercept feature vary, so it is fitted like any other.
        """
        negatives, positives = both_class_sizes(rows, profile)
        row_count = negatives + positives
        random_sign_expr = "if(xxhash64(row_key) < 0, -1D, 1D)"
        sign_expr = (
            random_sign_expr
            if row_count >= _ROWS_FOR_RANDOM_SIGNS
            else "explode(array(-1D, 1D))"
        )
        sign_flipped_df = rows.select(
            "*",
            balanced_weight(negatives, positives).alias("weight"),
            expr(f"{sign_expr} AS sign"),
        ).selectExpr(
            "weight",
            "if(sign < 0, 1 - label, label) AS label",
            "transform(array_append(features, 1D), value -> sign * value) AS features",
        )
        model = classification.LogisticRegression(
            regParam=1 / (self.c * row_count),
            maxIter=self.max_iterations,
            fitIntercept=False,
            standardization=False,
            weightCol="weight",
            family="binomial",
        ).fit(for_mllib(sign_flipped_df, row_count))
        *coefficients, intercept = model.coefficients.toArray().tolist()
        return LinearModel(LOGISTIC_KIND, tuple(coefficients), intercept)

    def objective(self, rows: DataFrame, model: LinearModel) -> DataFrame:
        """Return one row with the ``objective`` that ``fit`` minimizes, evaluated for ``model``."""
        penalty = sum(term**2 for term in (model.intercept, *model.coefficients)) / 2
        loss = softplus(expr("if(label = 1, -margin, margin)"))
        total_loss = F.sum(balanced_weight(*both_class_sizes(rows)) * loss)
        margins_df = model.with_output(rows, "features", "margin")
        return margins_df.agg((penalty + self.c * total_loss).alias("objective"))


@dataclass(frozen=True)
class LeastSquaresSvm:
    """A margin-only classifier: ridge regression on labels -1 and 1, solved in a single pass."""

    c: float = 1.0

    def fit(self, rows: DataFrame, profile: Profile | None = None) -> LinearModel:
        """Fit on training rows."""
        negatives, positives = both_class_sizes(rows, profile)
        row_count = negatives + positives
        signed_df = rows.withColumns(
            {
                "weight": balanced_weight(negatives, positives),
                "label": expr("2 * label - 1"),
            }
        )
        model = regression.LinearRegression(
            regParam=1 / (self.c * row_count), standardization=False, weightCol="weight"
        ).fit(for_mllib(signed_df, row_count))
        return LinearModel(
            SVM_KIND, tuple(model.coefficients.toArray().tolist()), model.intercept
        )
