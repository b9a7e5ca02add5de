"""Model persistence. Jobs score with the reloaded model, so results match the saved artifact."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel

from gridmart.sources.filesystem import literal


def save_and_reload_model(
    model: PipelineModel, output_dir: str, name: str
) -> PipelineModel:
    """Save the model as a new version under ``models/<name>/<timestamp>`` and reload it."""
    path = f"{output_dir}/models/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(path)
    return PipelineModel.load(literal(path))
