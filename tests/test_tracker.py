"""Test job start preconditions and status tracking."""

import random
import re
from datetime import date, timedelta

import pytest

from tapeline.jobs.status import job_gate_replay, replay_changes, build_run_history
from tapeline.jobs.tracker import (
    ANALYTICS,
    FAILED,
    INGESTION,
    RUNNING,
    SUCCESS,
    JobRefusedError,
    JobTracker,
)
from tests.support import (
    InjectedFailure,
    at,
    create_table_df,
    read_rows,
    values,
    write_tables,
)


def run(tracker, job):
    with tracker.running(job):
        assert tracker.status(job) == RUNNING


def test_tracker_records_run_outcome(tracker):
    assert tracker.status(INGESTION) is None
    with pytest.raises(InjectedFailure), tracker.running(INGESTION):
        raise InjectedFailure
    assert tracker.status(INGESTION) == FAILED
    run(tracker, INGESTION)
    assert tracker.status(INGESTION) == SUCCESS
    assert values(
        build_run_history(tracker.changes()), "job_id", "attempt", "outcome"
    ) == [
        ("data_ingestion_2024-03-02", 1, FAILED),
        ("data_ingestion_2024-03-02", 2, SUCCESS),
    ]


def test_running_job_cannot_start_again(tracker):
    with tracker.running(INGESTION):
        with pytest.raises(JobRefusedError, match="already running"):
            run(tracker, INGESTION)
        assert tracker.status(INGESTION) == RUNNING


def test_only_one_concurrent_start_succeeds(warehouse, tracker, monkeypatch):
    concurrent_tracker = JobTracker(warehouse, today=tracker.today)
    # Simulate a race: another run starts just after this one passes the already-running check.
    monkeypatch.setattr(
        tracker,
        "refuse_if_running",
        lambda job: concurrent_tracker.record(job, RUNNING),
    )
    with pytest.raises(JobRefusedError, match="started elsewhere"):
        run(tracker, INGESTION)


def test_analytics_requires_successful_ingestion_for_same_deployment_and_date(
    warehouse, tracker
):
    run(JobTracker(warehouse, "other_", tracker.today), INGESTION)
    run(JobTracker(warehouse, today=date(2024, 3, 1)), INGESTION)
    for status in (None, RUNNING, FAILED):
        if status:
            tracker.record(INGESTION, status)
        with pytest.raises(JobRefusedError, match="has not succeeded"):
            run(tracker, ANALYTICS)
    assert tracker.status(ANALYTICS) is None
    run(tracker, INGESTION)
    run(tracker, ANALYTICS)


def test_merge_applies_changes_in_order_regardless_of_timestamps(spark, tracker):
    job_id = tracker.job_id(INGESTION)
    changes = [
        {
            "change_id": 1,
            "job_id": job_id,
            "status": RUNNING,
            "updated_time": at("17:00:00"),
        },
        {
            "change_id": 2,
            "job_id": "other",
            "status": FAILED,
            "updated_time": at("17:00:00"),
        },
        {
            "change_id": 3,
            "job_id": job_id,
            "status": SUCCESS,
            "updated_time": at("14:05:00"),
        },
    ]
    for batch in (changes[:2], changes[2:], changes[2:]):
        tracker.merge(create_table_df(spark, "job_status_changes", batch))
    stored_rows = values(tracker.table.read(), "job_id", "status")
    assert stored_rows == [(job_id, SUCCESS), ("other", FAILED)]
    assert tracker.status(INGESTION) == SUCCESS


def test_persisted_running_status_blocks_job_start(spark, warehouse, tracker):
    row = {
        "job_id": tracker.job_id(INGESTION),
        "status": RUNNING,
        "updated_time": at("17:00:00"),
    }
    status_table = warehouse.table("job_status")
    status_table.overwrite(create_table_df(spark, "job_status", [row]))
    with pytest.raises(JobRefusedError, match="already running"):
        run(tracker, INGESTION)

    tracker.record(INGESTION, FAILED)
    run(tracker, INGESTION)
    tracker.load(status_table.read())
    with pytest.raises(JobRefusedError, match="already running"):
        run(tracker, INGESTION)

    success_change = row | {"change_id": 1, "status": SUCCESS}
    replay_changes(
        tracker, create_table_df(spark, "job_status_changes", [success_change])
    )
    assert values(tracker.table.read(), "status") == [SUCCESS]
    run(tracker, ANALYTICS)


def compute_expected_status_decisions(data_dir):
    """Yield the decision and resulting job state for each status change, using pure Python."""
    stored_rows = read_rows(data_dir, "job_status")
    job_states = {row.job_id: (row.status, row.updated_time) for row in stored_rows}
    seen = set()
    refused = {}

    def get_job_state(job_id):
        return job_states.get(job_id, (None, None))

    for change in sorted(
        read_rows(data_dir, "job_status_changes"), key=lambda row: row.change_id
    ):
        job_id, new_state = change.job_id, (change.status, change.updated_time)
        id_match = re.fullmatch(
            rf"(?sa)(.*)({INGESTION}|{ANALYTICS})(_\d{{4}}-\d\d-\d\d)", job_id
        )
        if not id_match or (job_id, new_state) in seen:
            continue
        seen.add((job_id, new_state))
        if change.status != RUNNING:
            decision = "dropped" if refused.get(job_id) else "recorded"
        elif get_job_state(job_id)[0] == RUNNING:
            decision = "already_running"
        elif (
            id_match[2] == ANALYTICS
            and get_job_state(id_match[1] + INGESTION + id_match[3])[0] != SUCCESS
        ):
            decision = "needs_ingestion"
        else:
            decision = "start"
        refused[job_id] = decision not in ("start", "recorded")
        if not refused[job_id]:
            job_states[job_id] = new_state
        yield change.change_id, job_id, decision, *get_job_state(job_id)


def test_job_gate_replay_matches_reference_on_sample_data(spark, sample_dir):
    assert values(job_gate_replay(spark, sample_dir)) == list(
        compute_expected_status_decisions(sample_dir)
    )


def test_job_gate_replay_matches_reference_on_skewed_random_updates(
    spark, tmp_path, split_finely
):
    rng = random.Random(1)
    job_ids = [
        f"{n}{job}_2024-03-01"
        for n in range(40)
        for job in (INGESTION, ANALYTICS, "other")
    ]

    def create_status_row(job_id, status=None):
        status = status or rng.choice([RUNNING, SUCCESS, SUCCESS, FAILED, "Running"])
        updated_time = at("10:00:00") + timedelta(seconds=rng.randrange(10**6))
        return {"job_id": job_id, "status": status, "updated_time": updated_time}

    updates = [
        create_status_row(job_ids[0], status) for status in [FAILED, RUNNING] * 300
    ]
    updates += [
        create_status_row(job_id)
        for job_id in rng.choices(job_ids + job_ids[:2] * 20, k=900)
    ]
    changes = [
        row | {"change_id": n}
        for n, row in enumerate(updates + rng.sample(updates, 50))
    ]
    stored_rows = [create_status_row(job_id) for job_id in rng.sample(job_ids, 60)]
    data_dir = write_tables(
        tmp_path, job_status=stored_rows, job_status_changes=changes
    )
    expected = list(compute_expected_status_decisions(data_dir))
    assert len({row[2] for row in expected}) == 5
    assert values(job_gate_replay(spark, data_dir)) == expected
