"""Daily job status tracking and the preconditions for starting a job."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapeline.operators.relations import union_all
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import JOB_STATUS, JOB_STATUS_CHANGE
from tapeline.sources.folders import Folder
from tapeline.sources.tables import SnapshotTable
from tapeline.sources.warehouse import Warehouse

# Job names and statuses, as they appear in job IDs and in the tracker table.
INGESTION = "data_ingestion"
ANALYTICS = "analytical_etl"
MAINTENANCE = "table_maintenance"
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

_log = logging.getLogger(__name__)


class JobRefusedError(RuntimeError):
    """Raised when a job is not allowed to start. No data has been modified."""


def apply_status_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes``, keeping the latest row per job by ``change_id`` rather than timestamp."""
    latest = max_row_per_key(union_all([stored, changes]), ["job_id"], ["change_id"])
    return latest.select(*JOB_STATUS.names)


class JobTracker:
    """Tracks the job statuses of one deployment on one run date, by default today.

    Each status write is a small numbered file in the job's log, so recording a start needs no Spark
    job. If two runs start concurrently, only one can create the next file, provided that file
    creation is atomic. The run date is fixed at construction, so a run that crosses midnight keeps
    its original job ID.
    """

    def __init__(
        self, warehouse: Warehouse, prefix: str = "", today: date | None = None
    ):
        self.prefix = prefix
        self.today = today or date.today()
        self.table = SnapshotTable(
            warehouse.spark, f"{warehouse.root}/tracker/table", JOB_STATUS
        )
        self._spark = warehouse.spark
        self._unloaded = warehouse.table("job_status")
        self._log_path = f"{warehouse.root}/tracker/log"

    @property
    def yesterday(self) -> str:
        """The default trade date for today's jobs."""
        return (self.today - timedelta(days=1)).isoformat()

    def job_id(self, job: str) -> str:
        """Return the ID of today's run of ``job``."""
        return f"{self.prefix}{job}_{self.today.isoformat()}"

    def write_count(self, job: str) -> int:
        """Return the number of status writes logged for ``job`` today."""
        return len(self._job_log(self.job_id(job)).names("*.json"))

    def status(self, job: str) -> str | None:
        """Return today's status of ``job`` from its latest log entry, or else the tracker table.

        Falls back to the warehouse's ``job_status`` table, if it exists, when neither has the job.
        """
        if num_writes := self.write_count(job):
            text = self._job_log(self.job_id(job)).read(f"{num_writes}.json")
            # An empty file means a write is in progress, so treat the job as running.
            return json.loads(text)["status"] if text else RUNNING
        for table in (self.table, self._unloaded):
            if table.exists():
                if (
                    row := table.read()
                    .filter(col("job_id") == self.job_id(job))
                    .first()
                ):
                    return row.status
        return None

    def record(self, job: str, status: str) -> None:
        """Set today's status of ``job`` unconditionally, e.g. to unblock it after a killed run."""
        self._append(self.job_id(job), status, datetime.now())

    def refuse_if_running(self, job: str) -> None:
        """Raise :class:`JobRefusedError` if today's ``job`` is running."""
        if self.status(job) == RUNNING:
            raise JobRefusedError(f"{self.job_id(job)} is already running.")

    @contextmanager
    def running(self, job: str) -> Iterator[None]:
        """Run a block as today's ``job``, recording ``running`` and then its final status.

        Raises :class:`JobRefusedError` if the job is already running, or if analytics starts before
        today's ingestion has succeeded. Maintenance is mutually exclusive with the other jobs.
        """
        conflicting_jobs = (
            [INGESTION, ANALYTICS] if job == MAINTENANCE else [MAINTENANCE]
        )
        num_writes = self.write_count(job)
        for job_name in (job, *conflicting_jobs):
            self.refuse_if_running(job_name)
        if job == ANALYTICS and self.status(INGESTION) != SUCCESS:
            raise JobRefusedError(f"{self.job_id(INGESTION)} has not succeeded.")
        if not self._write(num_writes + 1, self.job_id(job), RUNNING, datetime.now()):
            raise JobRefusedError(
                f"{self.job_id(job)} has just been started elsewhere."
            )
        try:
            # Recheck: if two conflicting jobs raced past the checks, at least one sees the other.
            for job_name in conflicting_jobs:
                self.refuse_if_running(job_name)
            yield
        except BaseException:
            self.record(job, FAILED)
            raise
        self.record(job, SUCCESS)

    def changes(self) -> DataFrame:
        """Read the logged status changes for all jobs, deployments and dates."""
        Folder(self._spark, self._log_path).create()
        reader = self._spark.read.schema(JOB_STATUS_CHANGE)
        return reader.json(self._log_path, recursiveFileLookup=True)

    def merge(self, changes: DataFrame) -> None:
        """Upsert status changes into the tracker table, which stays readable during the merge."""
        self.table.publish(apply_status_changes(self.table.read(), changes))

    def load(self, statuses: DataFrame) -> None:
        """Upsert one row per ``job_id`` into the tracker table, overriding any logged status."""
        self.merge(statuses.withColumn("change_id", lit(0)))
        if logged_job_ids := Folder(self._spark, self._log_path).names():
            for row in statuses.filter(col("job_id").isin(logged_job_ids)).collect():
                self._append(row.job_id, row.status, row.updated_time)

    def _job_log(self, job_id: str) -> Folder:
        return Folder(self._spark, f"{self._log_path}/{job_id}")

    def _append(self, job_id: str, status: str, timestamp: datetime) -> None:
        while not self._write(
            self._job_log(job_id).count("*.json") + 1, job_id, status, timestamp
        ):
            _log.info("Another writer changed %s; recording after it.", job_id)

    def _write(
        self, change_id: int, job_id: str, status: str, timestamp: datetime
    ) -> bool:
        values = (change_id, job_id, status, timestamp.isoformat())
        text = json.dumps(dict(zip(JOB_STATUS_CHANGE.names, values)))
        written = self._job_log(job_id).write_new(f"{change_id}.json", text)
        if written:
            _log.info("%s: %s", job_id, status)
        return written
