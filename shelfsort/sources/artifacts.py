"""Storage for run artifacts: JSON metadata, per-key predictions and the trained model."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from shelfsort.settings import Settings
from shelfsort.sources.filesystem import Storage


@dataclass(frozen=True)
class Artifacts:
    """Reads and writes the artifacts of a single run.

    Artifacts from earlier runs in the same directory are not deleted. Instead, each record is
    tagged with its run ID, and records from other runs are treated as missing.
    """

    spark: SparkSession
    folder: str
    run_id: str

    @classmethod
    def begin(cls, spark: SparkSession, folder: str, settings: Settings) -> Artifacts:
        """Start a run by recording its effective settings.

        Any previous summary is renamed so that it is not mistaken for this run's success marker.
        """
        artifacts = cls(spark, folder, uuid.uuid4().hex)
        storage = Storage(spark)
        if storage.is_folder(folder) and "run_summary.json" in storage.sizes_in(folder):
            superseded_path = (
                f"{folder}/run_summary.superseded-by-{artifacts.run_id}.json"
            )
            storage.rename(f"{folder}/run_summary.json", superseded_path)
        artifacts.write("config", asdict(settings))
        return artifacts

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Artifacts:
        """Return the artifacts of the last run started in ``folder``, even if it is incomplete."""
        config = Storage(spark).read_json(f"{folder}/config.json")
        if config is None:
            raise FileNotFoundError(f"No run has left artifacts in {folder}.")
        return cls(spark, folder, config["run_id"])

    @property
    def model_path(self) -> str:
        """Path to the saved model. Only valid if the run has ``model_metrics``."""
        return f"{self.folder}/model"

    @property
    def annotation_path(self) -> str:
        """Path to this run's annotator requests, replies and quarantined records."""
        return f"{self.folder}/annotation/{self.run_id}"

    @property
    def answers_path(self) -> str:
        """Path to the cache of paid annotator answers, shared by all runs in this directory."""
        return f"{self.folder}/answers"

    def predictions_path(self, suffix: str = "parquet") -> str:
        """Return the path to the per-key votes and final decisions."""
        return f"{self.folder}/unique_category_predictions.{suffix}"

    def write(self, name: str, record: dict[str, Any]) -> None:
        """Write ``record`` to ``<name>.json``, tagged with the run ID."""
        tagged_record = {"run_id": self.run_id, **record}
        Storage(self.spark).write_json(f"{self.folder}/{name}.json", tagged_record)

    def read(self, name: str) -> dict[str, Any] | None:
        """Return the record this run wrote under ``name``, or ``None`` if there is none."""
        record = Storage(self.spark).read_json(f"{self.folder}/{name}.json")
        return record if record and record.pop("run_id") == self.run_id else None
