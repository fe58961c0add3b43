"""Versioned storage for trained models and their evaluation metrics."""

import json
import logging

from pyspark.sql import SparkSession

from ledgerloom.runtime import new_work_folder
from ledgerloom.sinks.batches import BatchLog

log = logging.getLogger(__name__)

_METRICS_FILE = "metrics.json"


class ModelStore:
    """Stores one batch in ``versions`` per training run and one metrics report per evaluation."""

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        folder = folder or new_work_folder(spark, name)
        self.name = name
        self.versions = BatchLog(spark, f"{folder}/versions")
        self._reports = BatchLog(spark, f"{folder}/reports")

    def report(self, metrics: dict[str, float | None]) -> None:
        """Log and save evaluation metrics."""
        log.info("%s: %s", self.name, metrics)
        with self._reports.publish() as batch:
            batch.write_note(_METRICS_FILE, json.dumps(metrics))

    def latest_report(self) -> dict[str, float | None]:
        """Return the metrics from the most recent evaluation."""
        return json.loads(self._reports.latest().read_note(_METRICS_FILE))
