"""Hyperparameters for the demand model."""

from dataclasses import dataclass

from tripflow.model.features import FEATURES


@dataclass(frozen=True)
class ModelSettings:
    """Gradient-boosted tree hyperparameters. ``max_bins`` is high so that splits can isolate nearly every zone id.

    ``learning_rate`` is the fraction of the residual that each tree after the first corrects. ``seed``
    also controls the train/holdout split.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 256
    seed: int = 42
    features: tuple[str, ...] = FEATURES


DEFAULT_SETTINGS = ModelSettings()
