"""Spark event log reader for inspecting a job's work, including intermediate queries."""

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

IGNORED_EVENTS = [
    f"SparkListener{name}"
    for name in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
]


def _walk(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk(child)


class EventLog:
    """Reads the events logged by a running session since the last call to ``skip``."""

    def __init__(self, spark: SparkSession, path: Path):
        self._spark = spark
        self._path = path
        self._start = 0

    def skip(self) -> None:
        self._flush()
        self._start = self._path.stat().st_size

    def plan_nodes(self) -> Iterator[dict]:
        """Yield every operator of every physical plan, including write plans."""
        for event in self._events():
            if "sparkPlanInfo" in event:
                yield from _walk(event["sparkPlanInfo"])

    def rows_scanned(self, path_fragment: str) -> int:
        """Return the total output rows of all file scans whose path contains ``path_fragment``."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.plan_nodes()
            for metric in node["metrics"]
            if path_fragment in node["metadata"].get("Location", "")
            and "output rows" in metric["name"]
        }
        row_counts = {}
        for event in self._events():
            for accumulator in event.get("Stage Info", {}).get("Accumulables", ()):
                if accumulator["ID"] in accumulator_ids:
                    row_counts[accumulator["ID"]] = int(accumulator["Value"])
        return sum(row_counts.values())

    def writing_stages(self) -> Iterator[set[str]]:
        """Yield the operator names of each stage that wrote rows, including any added by a sink."""
        for event in self._events():
            stage = event.get("Stage Info", {})
            metric_names = {
                accumulator["Name"] for accumulator in stage.get("Accumulables", ())
            }
            if "internal.metrics.output.recordsWritten" in metric_names:
                scopes = (rdd["Scope"] for rdd in stage["RDD Info"] if "Scope" in rdd)
                yield {json.loads(scope)["name"] for scope in scopes}

    def _flush(self) -> None:
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)

    def _events(self) -> Iterator[dict]:
        self._flush()
        with self._path.open("rb") as log:
            log.seek(self._start)
            yield from map(json.loads, log)
