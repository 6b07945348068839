"""Test that every report expressible in SQL exactly matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapeline.catalog import REPORTS
from tapeline.jobs import sql as jobs_sql
from tapeline.plans.audit import sql as audit_sql
from tapeline.plans.comovement import sql as comovement_sql
from tapeline.plans.feeds import sql as feeds_sql
from tapeline.plans.liquidity import sql as liquidity_sql
from tapeline.plans.models import sql as models_sql
from tapeline.plans.prices import sql as prices_sql
from tapeline.plans.tape import sql as tape_sql
from tapeline.streaming import sql as streaming_sql
from tests.support import (
    MANY_EXCHANGES_CONF,
    SMALL_SPLITS_CONF,
    assert_same_rows,
    explain_plan,
    run_sql,
)

SQL_MODULES = [
    audit_sql,
    comovement_sql,
    feeds_sql,
    jobs_sql,
    liquidity_sql,
    models_sql,
    prices_sql,
    streaming_sql,
    tape_sql,
]
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in REPORTS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}
BOOK_REPORTS = [
    "best_bid_offer",
    "crossed_market_episodes",
    "exchange_time_at_best",
    "trade_throughs",
]

# Maps each scenario to its data directory fixture and Spark config overrides.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_split": ("awkward_dir", SMALL_SPLITS_CONF),
    "many_exchanges": ("awkward_dir", MANY_EXCHANGES_CONF),
    "many_exchanges_split": ("awkward_dir", MANY_EXCHANGES_CONF | SMALL_SPLITS_CONF),
    "empty": ("empty_dir", {}),
}
COMPARISON_CASES = [
    *(("sample", name) for name in STATEMENTS),
    *(("awkward_split", name) for name in STATEMENTS),
    *(("many_exchanges", name) for name in BOOK_REPORTS),
    *(("many_exchanges_split", name) for name in BOOK_REPORTS),
]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a mapping of each selected case to a future of its DataFrame and Arrow table.

    The input tables are small enough to run several cases concurrently.
    """

    def run_report(name, data_dir, conf_overrides):
        session = spark.newSession()
        for key, value in conf_overrides.items():
            session.conf.set(key, value)
        result_df = REPORTS[name](session, data_dir)
        return result_df, result_df.toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            scenario, name = (
                item.callspec.params["scenario"],
                item.callspec.params["name"],
            )
            fixture_name, conf_overrides = SCENARIOS[scenario]
            data_dir = request.getfixturevalue(fixture_name)
            futures[scenario, name] = pool.submit(
                run_report, name, data_dir, conf_overrides
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("scenario", "name"), COMPARISON_CASES)
def test_report_matches_reference_sql(request, runs, scenario, name):
    expected = run_sql(
        STATEMENTS[name], request.getfixturevalue(SCENARIOS[scenario][0])
    )
    result_df, actual = runs[scenario, name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert "CartesianProduct" not in explain_plan(result_df)
    assert "NestedLoopJoin" not in explain_plan(result_df)


@pytest.mark.parametrize(("scenario", "name"), [("empty", name) for name in REPORTS])
def test_empty_input_returns_no_rows(runs, scenario, name):
    _, actual = runs[scenario, name].result()
    assert actual.num_rows == 0
