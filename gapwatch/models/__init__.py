"""Models trained on the check history and evaluated on held-out days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelRun:
    """A model's predictions and evaluation metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]
