"""The fitted scaler, which also defines a model's feature order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from riskloom.functions.vectors import elements, double_literal, build_vector


@dataclass(frozen=True)
class Scaler:
    """The per-feature mean and scale used for standardization."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.mean) == len(self.scale):
            raise ValueError("A scaler needs one mean and one scale for each feature")

    def transform(
        self,
        features_col: str,
        input_features: Sequence[str] | None = None,
        zero_constants: bool = False,
    ) -> Column:
        """Standardize each feature as ``(x - mean) / scale``, in the scaler's feature order.

        ``input_features`` names the features in the array column if they differ from the scaler's.
        A scale of 0 is treated as 1, unless ``zero_constants`` is set, which forces the feature to 0.
        """
        input_features = input_features or self.features
        values = dict(zip(input_features, elements(features_col, len(input_features))))
        return build_vector(
            (
                double_literal(0)
                if zero_constants and scale == 0
                else f"({values[feature]} - {double_literal(mean)}) / {double_literal(scale or 1)}"
            )
            for feature, mean, scale in zip(self.features, self.mean, self.scale)
        )
