"""Field names that a dataset uses in CSV headers and JSON messages."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """The label, the ordered features, and the keys and class names of prediction messages."""

    label: str
    features: tuple[str, ...]
    probability_key: str = "prob_diabetes"
    class_key: str = "predicted_diabetes"
    legacy_class_key: str = "prediction"
    positive_name: str = "DIABETES"
    negative_name: str = "NO_DIABETES"

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of a labelled CSV file, in order."""
        return (self.label, *self.features)


# The columns of the health questionnaire, spelled and ordered as in its CSV header.
HEALTH = Layout(
    label="Diabetes_binary",
    features=(
        "HighBP",
        "HighChol",
        "CholCheck",
        "BMI",
        "Smoker",
        "Stroke",
        "HeartDiseaseorAttack",
        "PhysActivity",
        "Fruits",
        "Veggies",
        "HvyAlcoholConsump",
        "AnyHealthcare",
        "NoDocbcCost",
        "GenHlth",
        "MentHlth",
        "PhysHlth",
        "DiffWalk",
        "Sex",
        "Age",
        "Education",
        "Income",
    ),
)
