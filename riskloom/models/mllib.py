"""Adapter for comparing, saving and serving any fitted MLlib classifier."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions.numeric import sigmoid

MLLIB_KIND = "mllib"


@dataclass(frozen=True)
class MllibModel:
    """A binary classifier that outputs probabilities or, like ``LinearSVC``, only margins."""

    classifier: ClassificationModel
    kind: ClassVar[str] = MLLIB_KIND

    @property
    def has_probability(self) -> bool:
        """Whether the output is a probability rather than a margin."""
        return self.classifier.hasParam("probabilityCol")

    def with_output(self, rows: DataFrame, features_col: str, name: str) -> DataFrame:
        """Add the class 1 probability or margin, computed from an array column of scaled features."""
        temp_cols = {
            "featuresCol": "_vector",
            "rawPredictionCol": "_raw",
            "predictionCol": "_class",
        }
        if self.has_probability:
            temp_cols["probabilityCol"] = "_probability"
        param_map = {
            self.classifier.getParam(param): column
            for param, column in temp_cols.items()
        }
        class_scores = vector_to_array(
            col("_probability" if self.has_probability else "_raw")
        )
        vector_df = rows.withColumn("_vector", array_to_vector(col(features_col)))
        scored_df = self.classifier.transform(vector_df, param_map)
        return scored_df.withColumn(name, class_scores[1]).drop(*temp_cols.values())

    def link(self, output: Column) -> Column:
        """An output as a score between 0 and 1."""
        return output if self.has_probability else sigmoid(output)

    def save(self, path: str) -> None:
        """Save the classifier in MLlib's native format, overwriting any existing model."""
        PipelineModel([self.classifier]).write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "MllibModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path).stages[0])
