"""Model registry. A model and its metrics are published together atomically, so they stay in sync."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from formbook.folders import Folder, VersionedFolder
from formbook.models.linear import WEIGHTS_SCHEMA, LinearModel
from formbook.sources.reports import read_metrics, write_metrics
from formbook.workspace import create_literal_df

WEIGHTS_FILE = "saved_model.parquet"
METRICS_FILE = "metrics.json"


@dataclass(frozen=True)
class SavedModel:
    """A model directory containing a weights table and, optionally, metrics."""

    folder: Folder

    def weights(self) -> DataFrame:
        """Read the stored weights table."""
        weights_dir = self.folder / WEIGHTS_FILE
        if not weights_dir.exists():
            raise FileNotFoundError(
                f"there is no model at {weights_dir}; train one first"
            )
        return weights_dir.spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_dir.path)

    def load(self) -> LinearModel:
        """Load the model, checking that every feature has a valid weight."""
        return LinearModel.from_table(self.weights())

    def accuracy(self) -> float | None:
        """Return the held-out accuracy stored with the model, or None if it is missing or unreadable."""
        metrics = read_metrics(
            self.folder / METRICS_FILE, "accuracy double", one_object=True
        ).first()
        return metrics.accuracy if metrics else None


class ModelRegistry:
    """Versioned storage for one model. The latest version is the active one."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self.versions = VersionedFolder(root)

    def save(
        self, model: LinearModel, metrics: Mapping[str, float] | None = None
    ) -> SavedModel:
        """Publish a new version. The previous version stays active until the write completes."""
        next_version = self.versions.next_number()
        with self.versions.publishing(next_version) as staging_dir:
            model.to_table(self.spark).coalesce(1).write.parquet(
                (staging_dir / WEIGHTS_FILE).path
            )
            if metrics:
                schema = ", ".join(f"{name} double" for name in metrics)
                write_metrics(
                    create_literal_df(self.spark, [list(metrics.values())], schema),
                    staging_dir / METRICS_FILE,
                )
        return SavedModel(self.versions[next_version])

    def latest(self) -> SavedModel | None:
        folder = self.versions.latest()
        return SavedModel(folder) if folder else None


def get_serving_registry(output_dir: Folder) -> ModelRegistry:
    """Return the registry where training jobs publish the model used by other jobs."""
    return ModelRegistry(output_dir / "model")
