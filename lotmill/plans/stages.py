"""Run pipeline stages in order and persist a summary so that interrupted runs can resume."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Any

from pyspark.sql.functions import bit_xor, xxhash64

from lotmill.config import DEFAULTS, Settings
from lotmill.models.store import manifest_location
from lotmill.session import release_unused_resources
from lotmill.sources.files import Location
from lotmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_SUMMARY = "run_summary"

StageMetrics = dict[str, Any]


@dataclass(frozen=True)
class Run:
    """A run's source, warehouse and settings. The source is a CSV file or directory unless its name indicates Parquet."""

    source: Location
    warehouse: Warehouse
    settings: Settings = DEFAULTS

    def fingerprint(self) -> str | None:
        """Fingerprint the settings and each input file's path, size and mtime. Return None if the source is missing."""
        if not self.source.exists():
            return None
        reader = self.warehouse.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_df = reader.load(self.source.path).agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        )
        return f"{digest_df.first()[0]} {self.settings}"


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: a callable that returns its metrics, and the names of the outputs it publishes."""

    name: str
    work: Callable[[Run], StageMetrics]
    tables: Sequence[str] = ()
    csv_exports: Sequence[str] = ()
    reports: Sequence[str] = ()
    models: Sequence[str] = ()

    def outputs(self, warehouse: Warehouse) -> dict[str, bool]:
        """Map each output path to whether that output is complete."""
        directories = [
            *map(warehouse.table, self.tables),
            *map(warehouse.csv, self.csv_exports),
        ]
        files = [
            *map(warehouse.report, self.reports),
            *(manifest_location(warehouse.model(name)) for name in self.models),
        ]
        return {
            directory.path: directory.is_complete() for directory in directories
        } | {file.path: file.exists() for file in files}


def run_stages(context: Run, stages: Sequence[Stage]) -> dict[str, Any]:
    """Run the stages in order and return the run summary. Stage errors are recorded, then re-raised.

    If the warehouse holds an unfinished run with the same input and settings, resume it by skipping
    the stages it completed.
    """
    run_start = time.monotonic()
    fingerprint = context.fingerprint()
    outcomes = _load_resumable_outcomes(context.warehouse, stages, fingerprint)

    def write_summary(status: str) -> dict[str, Any]:
        summary = {
            "input": context.source.path,
            "fingerprint": fingerprint,
            "status": status,
            "duration_sec": _seconds_since(run_start),
            "stages": outcomes,
            "outputs": {
                path: exists
                for stage in stages
                for path, exists in stage.outputs(context.warehouse).items()
            },
        }
        context.warehouse.write_report(RUN_SUMMARY, summary)
        return summary

    for stage in stages[len(outcomes) :]:
        logger.info("Starting stage %s", stage.name)
        stage_start = time.monotonic()
        outcomes[stage.name] = outcome = {"status": "running"}
        write_summary("running")
        release_unused_resources(context.warehouse.spark)
        try:
            outcome.update(
                counts=stage.work(context),
                status="success",
                duration_sec=_seconds_since(stage_start),
            )
        except Exception as error:
            outcome.update(
                error=str(error),
                status="failed",
                duration_sec=_seconds_since(stage_start),
            )
            write_summary("failed")
            raise
    return write_summary("success")


def _load_resumable_outcomes(
    warehouse: Warehouse, stages: Sequence[Stage], fingerprint: str | None
) -> dict[str, Any]:
    """Return the stage outcomes of an unfinished run with this fingerprint, up to its first incomplete stage."""
    try:
        previous_summary = warehouse.read_report(RUN_SUMMARY)
    except (FileNotFoundError, ValueError):
        # There was no previous run, or it was interrupted while writing its summary.
        return {}
    if (
        previous_summary["status"] == "success"
        or previous_summary["fingerprint"] != fingerprint
    ):
        return {}
    succeeded = {
        name: outcome
        for name, outcome in previous_summary["stages"].items()
        if outcome["status"] == "success"
    }
    completed_stages = takewhile(
        lambda stage: stage.name in succeeded
        and all(stage.outputs(warehouse).values()),
        stages,
    )
    return {
        stage.name: {**succeeded[stage.name], "kept_from_earlier_run": True}
        for stage in completed_stages
    }


def _seconds_since(start: float) -> float:
    return round(time.monotonic() - start, 2)
