"""Helpers for building small tables and for comparing results."""

import io
import json
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tapeline import schema
from tapeline.operators.book import MAX_COLUMNS_SETTING
from tapeline.operators.correlation import BLOCK_SERIES_SETTING
from tapeline.operators.slices import MIN_GROUP_ROWS_SETTING

PREVIOUS_DAY = "2024-02-29"
DAY = "2024-03-01"
NEXT_DAY = "2024-03-02"

# Lower the thresholds so that small tables exercise the code paths for oversized groups.
SMALL_SPLITS_CONF = {MIN_GROUP_ROWS_SETTING: "8", BLOCK_SERIES_SETTING: "3"}
# Lower the limit so that even a few exchanges are too many to pivot into one column each.
MANY_EXCHANGES_CONF = {MAX_COLUMNS_SETTING: "2"}

TABLE_SCHEMAS = {
    "trades": schema.schema_of(*schema.TRADE.columns),
    "quotes": schema.schema_of(*schema.QUOTE.columns),
    "sized_trades": schema.SIZED_TRADE,
    "staged_events": schema.COMMON_EVENT,
    "csv_lines": schema.FEED_LINE,
    "json_lines": schema.FEED_LINE,
    "job_status": schema.JOB_STATUS,
    "job_status_changes": schema.JOB_STATUS_CHANGE,
}


def at(clock, day=DAY):
    """Parse the time string ``clock`` as a datetime on ``day``; datetimes and None pass through."""
    return datetime.fromisoformat(f"{day} {clock}") if isinstance(clock, str) else clock


def price(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def _event(
    clock, day=DAY, symbol="AAA", exchange="X", seq=1, arrival=None, **extra_fields
):
    return {
        "trade_dt": day,
        "symbol": symbol,
        "exchange": exchange,
        "event_tm": at(clock, day),
        "event_seq_nb": seq,
        "arrival_tm": at(arrival, day),
        **extra_fields,
    }


def trade(clock, trade_pr, **event):
    return _event(clock, **event, trade_pr=price(trade_pr))


def quote(clock, bid, ask, bid_size=100, ask_size=100, **event):
    sizes = {"bid_size": bid_size, "ask_size": ask_size}
    return _event(clock, **event, bid_pr=price(bid), ask_pr=price(ask), **sizes)


def staged(event):
    """Convert a trade or quote to a row of the staged events table."""
    code = "T" if "trade_pr" in event else "Q"
    return {"rec_type": code, "partition": code, **event}


def feed_fields(event):
    """Return the feed fields of a trade or quote as strings, in CSV column order."""
    event_type = schema.TRADE if "trade_pr" in event else schema.QUOTE
    record = event | {"event_type": event_type.code}
    names = ["trade_dt", "symbol", "event_type", "exchange", *schema.EVENT_ORDER]
    return {name: str(record[name]) for name in [*names, *event_type.version_order]}


def as_csv(event):
    return ",".join(feed_fields(event).values())


def as_json(event):
    return json.dumps(feed_fields(event))


def write_feed_file(landing_dir, name, lines):
    """Write a feed file to the landing directory and return the directory's path."""
    file = Path(landing_dir, name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(landing_dir)


def data_files(table, trade_dt):
    """Return the sorted Parquet file names in one date partition."""
    return sorted(
        file.name for file in Path(table.path).glob(f"trade_dt={trade_dt}/**/*.parquet")
    )


@contextmanager
def make_unreadable(root, pattern):
    """Temporarily corrupt matching files so that reads fail; the block must not replace them."""
    originals = {file: file.read_bytes() for file in Path(root).glob(pattern)}
    assert originals
    for file in originals:
        # Deliberately invalid Parquet.
        file.write_text("made up")
    yield
    for file, content in originals.items():
        assert file.exists()
        file.write_bytes(content)


class InjectedFailure(Exception):
    """Simulates an arbitrary failure partway through a job."""


@contextmanager
def inject_failure(owner, name, after=0):
    """Patch ``owner.name`` to fail after ``after`` calls, and expect the block to raise."""
    original = getattr(owner, name)
    allowed_calls = iter(range(after))

    def call_or_fail(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise InjectedFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(owner, name, call_or_fail)
        yield


def explain_plan(df, mode="simple"):
    """Return the query plan printed by ``df.explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def create_table_df(spark, name, rows):
    """Create a DataFrame with the schema of the standard table ``name``."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder, **rows_by_table):
    """Write every standard table as one file, empty unless rows are given; return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def arrow_to_records(table):
    """Convert the rows of an Arrow table to ``SimpleNamespace`` records."""
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def read_rows(data_dir, name):
    return arrow_to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def read_priced_trades(data_dir):
    timestamped_rows = (row for row in read_rows(data_dir, "trades") if row.event_tm)
    return [row for row in timestamped_rows if (row.trade_pr or 0) > 0]


def read_two_sided_quotes(data_dir):
    timestamped_rows = (row for row in read_rows(data_dir, "quotes") if row.event_tm)
    return [
        row for row in timestamped_rows if 0 < (row.bid_pr or 0) <= (row.ask_pr or 0)
    ]


def group_rows(rows, *keys):
    """Group ``rows`` into lists keyed by the tuple of their ``keys`` values."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, key) for key in keys)].append(row)
    return groups


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is named."""
    rows = sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _arrow_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal as multisets, with a tolerance for float columns."""
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_values, expected_values = (
        Counter(_arrow_to_tuples(table.select(exact_cols)))
        for table in (actual, expected)
    )
    extra = list(actual_values - expected_values)
    missing = list(expected_values - actual_values)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} lacking"

    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    for name in float_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert (
            actual_values.is_null().to_pylist() == expected_values.is_null().to_pylist()
        ), name
        expected_approx = pytest.approx(
            expected_values.drop_null().to_pylist(), rel=1e-9, abs=1e-11
        )
        assert actual_values.drop_null().to_pylist() == expected_approx, name


@contextmanager
def override_spark_conf(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
