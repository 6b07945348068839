"""Bulk job tracker operations: statuses, start decisions and run history across deployments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from tapeline.functions.clock import micros_between
from tapeline.jobs.tracker import (
    ANALYTICS,
    INGESTION,
    RUNNING,
    SUCCESS,
    JobTracker,
    apply_status_changes,
)
from tapeline.operators.asof import asof_join
from tapeline.operators.relations import union_all
from tapeline.operators.scan import Lead, ForwardFill, Lag, RunningMax, RunningSum, scan
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import JOB_STATUS
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import Warehouse, read_table

_JOB_ID_PATTERN = rf"(?s)\A(.*)({INGESTION}|{ANALYTICS})_(\d{{4}}-\d\d-\d\d)\z"


def _filter_gated_jobs(df: DataFrame) -> DataFrame:
    """Keep ingestion and analytics jobs, extracting their ``prefix``, ``job`` and ``run_date``."""
    id_parts = {
        name: regexp_extract("job_id", _JOB_ID_PATTERN, group)
        for group, name in enumerate(["prefix", "job", "run_date"], start=1)
    }
    return df.filter(col("job_id").rlike(_JOB_ID_PATTERN)).withColumns(id_parts)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*JOB_STATUS.names).agg(F.min("change_id").alias("change_id"))


def get_start_decisions(statuses: DataFrame) -> DataFrame:
    """Decide whether ingestion and analytics may start, per deployment and run date.

    ``decision`` is ``already_running``, ``needs_ingestion`` or ``start``, by the same rules that
    :meth:`JobTracker.running` applies to a single job. Other job IDs are ignored.
    """
    daily_statuses = (
        _filter_gated_jobs(statuses)
        .groupBy("prefix", "run_date")
        .pivot("job", [INGESTION, ANALYTICS])
        .agg(F.max("status"))
    )

    def decide(job: str, is_ready: Column) -> Column:
        decision = (
            when(col(job) == RUNNING, "already_running")
            .when(is_ready, "start")
            .otherwise("needs_ingestion")
        )
        return struct(
            lit(job).alias("job"), col(job).alias("status"), decision.alias("decision")
        )

    decisions = decide(INGESTION, lit(True)), decide(
        ANALYTICS, col(INGESTION) == SUCCESS
    )
    return daily_statuses.select("prefix", "run_date", inline(array(*decisions)))


def _evaluate_job_writes(
    writes: DataFrame, is_ready: Column, sized_by: DataFrame
) -> DataFrame:
    """Evaluate the status writes for one job type. Stored statuses have a null ``change_id``.

    If a start is requested while the job is running, the job never finishes, because the start is
    refused and the final status is dropped with it. Writes therefore follow simple rules up to the
    first such conflict (the ``jam`` column), and none is applied afterwards. This allows two
    ordered scans instead of a loop over the writes.
    """
    is_start = col("status") == RUNNING
    write = struct("status", "updated_time")
    is_ready = isnull("change_id") | is_ready
    scan_args = {"keys": ["job_id"], "order": ["change_id"], "sized_by": sized_by}
    with_previous = scan(
        writes,
        **scan_args,
        admitted=ForwardFill(when(is_start, is_ready)),
        before=Lag(
            struct((is_start & is_ready).alias("started"), write.alias("write"))
        ),
    )
    is_accepted = coalesce("admitted", lit(True))
    earliest_first = struct(-col("change_id"), "before.write")
    conflict = when(is_start & col("before.started"), earliest_first)
    with_state = scan(
        with_previous,
        **scan_args,
        jam=RunningMax(conflict),
        counted=ForwardFill(when(is_accepted, write)),
    )

    has_no_conflict = isnull("jam")
    decision = (
        when(
            has_no_conflict & is_accepted, when(is_start, "start").otherwise("recorded")
        )
        .when(~is_start, "dropped")
        .otherwise(
            when(has_no_conflict, "needs_ingestion").otherwise("already_running")
        )
    )
    state_after = coalesce("jam.write", "counted")
    return with_state.select(
        "change_id",
        *JOB_STATUS.names,
        decision.alias("decision"),
        state_after["status"].alias("status_after"),
        state_after["updated_time"].alias("updated_after"),
    )


def evaluate_status_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Check ``changes`` against the start rules in write order, starting from ``stored`` statuses.

    A ``running`` write is a start request, with a ``decision`` as in :func:`get_start_decisions`.
    Any other write is ``recorded``, or ``dropped`` if the job's last start request was refused.
    ``status_after`` and ``updated_after`` hold the job's resulting state. Duplicate writes are
    evaluated once.
    """
    writes = materialize(
        _filter_gated_jobs(union_all([stored, _deduplicate_changes(changes)]))
    )
    ingestions, analytics = (
        writes.filter(col("job") == job) for job in (INGESTION, ANALYTICS)
    )
    ingestion_decisions = materialize(
        _evaluate_job_writes(ingestions, lit(True), ingestions)
    )
    join_keys = ["prefix", "run_date"]
    history = _filter_gated_jobs(ingestion_decisions)
    joined = asof_join(
        analytics, history, join_keys, ["change_id"], ingestion=col("status_after")
    )
    is_ingested = col("ingestion").eqNullSafe(SUCCESS)
    decisions = ingestion_decisions.unionByName(
        _evaluate_job_writes(joined, is_ingested, analytics)
    )
    return decisions.filter(isnotnull("change_id"))


def replay_changes(tracker: JobTracker, changes: DataFrame) -> DataFrame:
    """Upsert accepted status changes into the tracker and return all decisions."""
    decisions = materialize(evaluate_status_changes(tracker.table.read(), changes))
    accepted = decisions.filter(col("decision").isin("start", "recorded"))
    tracker.load(
        max_row_per_key(accepted, ["job_id"], ["change_id"]).select(*JOB_STATUS.names)
    )
    return decisions.drop("status", "updated_time")


def build_run_history(changes: DataFrame) -> DataFrame:
    """Return one row per job start, with the outcome and duration taken from the next write.

    ``outcome`` is ``open`` if there is no next write, and ``abandoned`` if it is another start.
    Writes are deduplicated, keeping the lowest ``change_id``.
    """
    is_start = col("status") == RUNNING
    with_next = scan(
        _deduplicate_changes(changes),
        ["job_id"],
        ["change_id"],
        sized_by=changes,
        starts=RunningSum(is_start.cast("int")),
        successor=Lead(struct("status", "updated_time")),
    )
    next_status = col("successor.status")
    ended_at = when(next_status != RUNNING, col("successor.updated_time"))
    outcome = when(next_status == RUNNING, "abandoned").otherwise(next_status)
    return with_next.filter(is_start).select(
        "job_id",
        col("starts").cast("int").alias("attempt"),
        col("updated_time").alias("started_at"),
        ended_at.alias("ended_at"),
        coalesce(outcome, lit("open")).alias("outcome"),
        micros_between("updated_time", ended_at).alias("duration_us"),
    )


def job_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending status changes into a sandbox copy of the tracker table and return it."""
    tracker = JobTracker(Warehouse(spark, data_dir).sandbox())
    tracker.table.publish(read_table(spark, data_dir, "job_status"))
    tracker.merge(read_table(spark, data_dir, "job_status_changes"))
    return tracker.table.read()


def job_start_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ingestion and analytics may start for each deployment and date."""
    stored = read_table(spark, data_dir, "job_status")
    pending = read_table(spark, data_dir, "job_status_changes")
    return get_start_decisions(apply_status_changes(stored, pending))


def job_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pending status changes on a sandbox copy of the tracker and return the decisions."""
    tracker = JobTracker(Warehouse(spark, data_dir).sandbox())
    tracker.load(read_table(spark, data_dir, "job_status"))
    return replay_changes(tracker, read_table(spark, data_dir, "job_status_changes"))


def job_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job run's outcome and duration, including retries and unfinished runs."""
    return build_run_history(read_table(spark, data_dir, "job_status_changes"))
