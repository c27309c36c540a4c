"""Adapter for using any MLlib classifier as a candidate learner."""

from dataclasses import dataclass

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame

from riskloom.learners.training_rows import (
    Profile,
    balanced_weight,
    both_class_sizes,
    for_mllib,
)
from riskloom.models.mllib import MllibModel


@dataclass(frozen=True)
class MllibLearner:
    """Wraps an estimator with MLlib's default column names. ``balanced`` requires weight support."""

    estimator: Classifier
    balanced: bool = False

    def fit(self, rows: DataFrame, profile: Profile | None = None) -> MllibModel:
        """Fit on training rows. Fits may run concurrently, so each uses a copy of the estimator."""
        class_sizes = both_class_sizes(rows, profile)
        estimator = self.estimator.copy()
        if self.balanced:
            rows = rows.withColumn("weight", balanced_weight(*class_sizes))
            estimator.setWeightCol("weight")
        return MllibModel(estimator.fit(for_mllib(rows, sum(class_sizes))))
