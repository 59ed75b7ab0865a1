"""The run ledger: an append-only audit log of every run.

It uses the name and columns of the ``run_log`` table, so the monitoring reports can read an
output folder the same way as a source folder.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime, timezone
from decimal import Decimal
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from retailmart import storage
from retailmart.attempts import log_failure
from retailmart.operators.frames import append_records
from retailmart.sources.schemas import get_table_schema
from retailmart.sources.tables import table_path

_LEDGER_SCHEMA = StructType(
    [field for field in get_table_schema("run_log") if field.name != "run_id"]
).add("attempt", IntegerType())

# Parsers for the types in a run's scope that JSON does not support natively.
_TYPE_PARSERS = {
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Decimal": Decimal,
}

_log = logging.getLogger(__name__)


class UnknownRunError(LookupError):
    """The given run ID was not found in the ledger."""


class ScopeError(ValueError):
    """A run did not persist the scope needed to resume it as requested."""


@dataclass(frozen=True)
class Step:
    """The outcome of one extract, upload or download."""

    kind: str
    tenant: str
    dataset: str
    row_count: int | None = None
    col_count: int | None = None
    elapsed: float | None = None
    source_bytes: int | None = None
    copied_bytes: int | None = None
    error_text: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.error_text is None

    def as_record(self) -> dict:
        """Return the step's fields and ``status``, keyed by ledger column name."""
        return {**asdict(self), "status": "success" if self.succeeded else "failed"}


def verdict(steps: Iterable[Step]) -> str:
    """Return ``success`` if no step failed, ``failed`` if all did, and ``partial`` otherwise."""
    outcomes = {step.succeeded for step in steps}
    if False not in outcomes:
        return "success"
    return "partial" if True in outcomes else "failed"


class Ledger:
    """Appends log entries for one run. Each run has its own partition, allowing concurrent runs.

    Passing an existing ``run_id`` resumes that run as a new attempt, with ``steps`` preloaded
    from the previous attempts.
    """

    def __init__(
        self, spark: SparkSession, output: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.run_id = run_id or str(uuid4())
        self.steps: list[Step] = []
        self._summary = storage.child_path(output, "run_summaries", self.run_id)
        self._folder = storage.child_path(
            table_path(output, "run_log"), f"run_id={self.run_id}"
        )
        self._lock = Lock()
        self._destination: str | None = None
        self._last_entry, self.attempt = 0, 1
        if run_id:
            if not storage.exists(spark, self._folder):
                raise UnknownRunError(f"No run has the id {run_id}")
            self._load_earlier_attempts()

    def entries(self) -> DataFrame:
        """Read this run's ledger entries across all attempts."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def scope(self) -> dict[str, Any]:
        """Load the run's saved parameters, including its ``tenant`` and ``destination``."""
        path = f"{self._summary}/_scope.json"
        if not storage.exists(self.spark, path):
            raise ScopeError(
                f"Run {self.run_id} cannot be continued; start it anew instead"
            )
        return json.loads(storage.read_file(self.spark, path), object_hook=_from_json)

    def record(self, steps: list[Step]) -> list[Step]:
        """Append ``steps`` to the ledger and return them."""
        if steps:
            self._append([step.as_record() for step in steps])
            self.steps.extend(steps)
        return steps

    def last_steps(self) -> list[Step]:
        """Return the latest step per tenant and dataset: its transfer if any, else its extract."""
        return list({(step.tenant, step.dataset): step for step in self.steps}.values())

    @contextmanager
    def job(
        self,
        tenant: str | None = None,
        destination: str | None = None,
        scope: Mapping[str, Any] | None = None,
    ) -> Iterator[Ledger]:
        """Track a job from pending to its final status, and write its summary to ``run_summaries``.

        The job fails if it raises, or if no dataset completes all of its steps. Only the latest
        attempt of a retried step counts. ``scope`` is persisted first so the run can be resumed.
        """
        self._destination = destination
        if scope is not None:
            full_scope = {**scope, "tenant": tenant, "destination": destination}
            content = json.dumps(full_scope, default=_to_json).encode()
            storage.write_file(self.spark, f"{self._summary}/_scope.json", content)

        def build_entry(status: str, error: str | None = None) -> dict:
            return {
                "kind": "job",
                "status": status,
                "tenant": tenant,
                "error_text": error,
            }

        self._append([build_entry("pending"), build_entry("running")])
        _log.info("Run %s started, attempt %d", self.run_id, self.attempt)
        try:
            yield self
        except Exception as error:
            self._append(
                [build_entry("failed", log_failure(f"Run {self.run_id}", error))]
            )
            raise
        outcome = verdict(self.last_steps())
        final_steps = list(
            {
                (step.kind, step.tenant, step.dataset): step for step in self.steps
            }.values()
        )
        failure_count = sum(not step.succeeded for step in final_steps)
        failure_message = (
            f"{failure_count} of {len(final_steps)} steps failed"
            if failure_count
            else None
        )
        self._write_summary(final_steps, outcome)
        self._append(
            [
                build_entry(
                    "failed" if outcome == "failed" else "completed", failure_message
                )
            ]
        )
        _log.info("Run %s ended: %s", self.run_id, failure_message or outcome)

    def _load_earlier_attempts(self) -> None:
        """Restore the steps, last entry ID and attempt number from the ledger.

        Collecting to the driver is safe: a run has only a few entries per tenant and dataset,
        regardless of data volume.
        """
        for entry in sorted(self.entries().collect(), key=lambda entry: entry.entry_id):
            self._last_entry, self.attempt = entry.entry_id, entry.attempt + 1
            if entry.kind != "job":
                self.steps.append(Step(*(entry[field.name] for field in fields(Step))))

    def _append(self, records: list[dict]) -> None:
        with self._lock:
            first_entry_id = max(time.time_ns(), self._last_entry + 1)
            self._last_entry = first_entry_id + len(records) - 1
            common_fields = {
                "logged_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "destination": self._destination,
                "attempt": self.attempt,
            }
            entries = [
                {**common_fields, **record, "entry_id": entry_id}
                for entry_id, record in enumerate(records, first_entry_id)
            ]
            append_records(self.spark, self._folder, entries, _LEDGER_SCHEMA)

    def _write_summary(self, final_steps: list[Step], outcome: str) -> None:
        """Write one JSON line per step kind with its totals, successes and errors."""

        def summarize_steps(kind: str) -> dict:
            steps = [step for step in final_steps if step.kind == kind]
            results = [
                (f"{step.tenant}/{step.dataset}", step.error_text) for step in steps
            ]
            return {
                "attempt": self.attempt,
                "verdict": outcome,
                "kind": kind,
                "steps": len(steps),
                "rows": sum(step.row_count or 0 for step in steps if step.succeeded),
                "copied_bytes": sum(
                    step.copied_bytes or 0 for step in steps if step.succeeded
                ),
                "succeeded": [name for name, error in results if error is None],
                "errors": [
                    f"{name}: {error}" for name, error in results if error is not None
                ],
            }

        kinds = dict.fromkeys(step.kind for step in final_steps)
        json_lines = "".join(json.dumps(summarize_steps(kind)) + "\n" for kind in kinds)
        storage.write_file(
            self.spark, f"{self._summary}/summary.json", json_lines.encode()
        )


def _to_json(value: object) -> dict[str, str]:
    if type(value).__name__ not in _TYPE_PARSERS:
        raise TypeError(f"A run cannot store {value!r}")
    return {"$type": type(value).__name__, "text": str(value)}


def _from_json(entries: dict[str, Any]) -> object:
    return (
        _TYPE_PARSERS[entries["$type"]](entries["text"])
        if "$type" in entries
        else entries
    )
