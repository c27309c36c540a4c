"""The model bundle: all training artifacts needed for serving."""

import json
from dataclasses import dataclass, replace

from riskloom.functions.metrics import DEFAULT_THRESHOLD
from riskloom.models.linear import LinearModel
from riskloom.models.mllib import MllibModel
from riskloom.models.scaler import Scaler
from riskloom.models.trees import TreeEnsemble

Model = LinearModel | TreeEnsemble | MllibModel


@dataclass(frozen=True)
class Bundle:
    """A model with its scaler and decision threshold. ``info`` is the training report, as JSON."""

    name: str
    scaler: Scaler
    model: Model
    threshold: float = DEFAULT_THRESHOLD
    info: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in the order the model expects."""
        return self.scaler.features

    def with_threshold(self, threshold: float) -> "Bundle":
        """Return a copy with the given decision threshold."""
        return replace(self, threshold=threshold)

    def report(self) -> dict:
        """Return the model name and current threshold, plus the training report if it is valid."""
        try:
            saved_report = json.loads(self.info or "{}")
        except ValueError:
            saved_report = {}
        saved_report = saved_report if isinstance(saved_report, dict) else {}
        return {
            "model_name": self.model.kind,
            **saved_report,
            "threshold": self.threshold,
        }
