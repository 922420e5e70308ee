"""Saved MLlib models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from delaylake.storage.folders import Folder, VersionedFolder


class SavedModel(VersionedFolder):
    """A versioned model that is replaced atomically, together with its metrics."""

    def save(self, model: PipelineModel, metrics: DataFrame | None = None) -> None:
        def write_artifacts(staging_folder: Folder) -> None:
            model.save((staging_folder / "model").path)
            if metrics is not None:
                metrics.write.parquet((staging_folder / "metrics").path)

        self._publish_version(write_artifacts)

    def load(self) -> PipelineModel:
        if self.version == 0:
            raise FileNotFoundError(f"no model has been saved in {self.folder.path}")
        return PipelineModel.load((self.current / "model").path)

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet((self.current / "metrics").path)
