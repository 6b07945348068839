"""Nightly reports, computed for one trade date without scanning the full history."""

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from tapeline.functions.clock import shift_dates
from tapeline.jobs.end_of_day import run_import
from tapeline.jobs.tracker import JobTracker
from tapeline.operators.relations import null_safe_join, union_all
from tapeline.operators.versions import union_events
from tapeline.plans.audit import completeness, timeliness
from tapeline.plans.liquidity import consolidated, executions, quoting
from tapeline.plans.prices import (
    averages,
    bars,
    clipping,
    daily,
    decay,
    range_bars,
    risk,
    volume,
)
from tapeline.plans.tape import closes, enrichment
from tapeline.schema import (
    KINDS,
    LISTING_DAY,
    PRICE,
    QUOTE,
    SYMBOL_DAY,
    TRADE,
    schema_of,
)
from tapeline.session import run_concurrently
from tapeline.sources.tables import DatePartitionedTable
from tapeline.sources.warehouse import Warehouse


class MarketDay:
    """The stored data for one trade date. Partitions are listed lazily, on first access."""

    def __init__(self, warehouse: Warehouse, trade_dt: str):
        self._warehouse = warehouse
        self._dates = [trade_dt]

    @cached_property
    def trades(self) -> DataFrame:
        """The date's trades."""
        return self._warehouse.events(TRADE).read(self._dates)

    @cached_property
    def prior_trades(self) -> DataFrame:
        """The previous calendar day's trades, if any."""
        return self._warehouse.events(TRADE).read(shift_dates(self._dates, -1))

    @cached_property
    def sized_trades(self) -> DataFrame:
        """The date's trades with their sizes."""
        return self._warehouse.dated("sized_trades").read(self._dates)

    @cached_property
    def quotes(self) -> DataFrame:
        """The date's quotes."""
        return self._warehouse.events(QUOTE).read(self._dates)

    @cached_property
    def events(self) -> DataFrame:
        """The union of the date's trades and quotes."""
        return union_events(self.trades, self.quotes)


# Reports whose output for a date depends only on that date and, at most, the previous day.
DAILY_REPORTS: dict[str, Callable[[MarketDay], DataFrame]] = {
    "arrival_latency": lambda day: timeliness.delay_percentiles(day.events),
    "best_bid_offer": lambda day: consolidated.consolidate_quotes(day.quotes),
    "clipped_price_bands": lambda day: clipping.clip_outliers(day.trades),
    "crossed_market_episodes": lambda day: consolidated.find_crossed_episodes(
        day.quotes
    ),
    "daily_close": lambda day: closes.closing_trades(day.trades),
    "exchange_outages": lambda day: completeness.find_outages(day.events),
    "exchange_time_at_best": lambda day: consolidated.time_at_best(day.quotes),
    "execution_spreads": lambda day: executions.measure_executions(
        day.trades, day.quotes
    ),
    "exponential_moving_average": lambda day: decay.exponential_average(day.trades),
    "intraday_drawdown": lambda day: risk.max_drawdowns(day.trades),
    "merged_tape": lambda day: enrichment.interleave_events(day.trades, day.quotes),
    "minute_price_grid": lambda day: bars.resample_session(day.trades),
    "moving_average_crossovers": lambda day: averages.find_crossovers(day.trades),
    "ohlc_bars": lambda day: bars.time_bars(day.trades),
    "order_flow_imbalance": lambda day: quoting.measure_order_flow(day.quotes),
    "out_of_order_arrivals": lambda day: timeliness.measure_out_of_order_events(
        day.events
    ),
    "peak_message_rates": lambda day: timeliness.find_peak_loads(day.events),
    "price_range_bars": lambda day: range_bars.range_bars(day.trades),
    "price_spike_alerts": lambda day: averages.find_spikes(day.trades),
    "quote_time_moving_average": lambda day: averages.moving_average_at_quotes(
        day.trades, day.quotes
    ),
    "realized_volatility": lambda day: risk.measure_volatility(day.trades),
    "sequence_gaps": lambda day: completeness.find_sequence_gaps(day.events),
    "time_weighted_spread": lambda day: quoting.time_weighted_quote_stats(day.quotes),
    "top_movers": lambda day: daily.rank_movers(
        day.trades.unionByName(day.prior_trades)
    ),
    "trade_prevailing_quote": lambda day: executions.classify_trades(
        day.trades, day.quotes
    ),
    "trade_throughs": lambda day: consolidated.find_trade_throughs(
        day.trades, day.quotes
    ),
    "volume_value_area": lambda day: volume.value_areas(day.sized_trades),
    "volume_weighted_price": lambda day: volume.compute_vwap(day.sized_trades),
}

# Columns the market sheet reads from the listing-level and symbol-level reports.
_LISTING_REPORT_SCHEMAS = {
    "daily_close": schema_of(*LISTING_DAY, close_pr=PRICE),
    "top_movers": schema_of(*LISTING_DAY, direction=StringType(), place=IntegerType()),
    "time_weighted_spread": schema_of(*LISTING_DAY, avg_spread=DoubleType()),
}
_SYMBOL_REPORT_SCHEMAS = {
    "ohlc_bars": schema_of(
        *SYMBOL_DAY, trade_count=LongType(), high_pr=PRICE, low_pr=PRICE
    ),
    "realized_volatility": schema_of(*SYMBOL_DAY, realized_vol=DoubleType()),
}
SHEET_REPORTS = (*_LISTING_REPORT_SCHEMAS, *_SYMBOL_REPORT_SCHEMAS)
SHEET = "market_sheet"


def _report_table(
    warehouse: Warehouse, name: str, schema: StructType
) -> DatePartitionedTable:
    table = DatePartitionedTable(warehouse.spark, warehouse.path(name), schema)
    table.create()
    return table


def _publish(
    warehouse: Warehouse, name: str, df: DataFrame, trade_dt: str
) -> DataFrame:
    table = _report_table(warehouse, name, df.schema)
    table.refresh(df, [trade_dt])
    return table.read([trade_dt])


def _build_market_sheet(warehouse: Warehouse, trade_dt: str) -> DataFrame:
    """Combine the date's published reports into one row per listing with a close or quotes."""

    def read_reports(schemas: dict[str, StructType]) -> DataFrame:
        tables = (
            _report_table(warehouse, name, schema) for name, schema in schemas.items()
        )
        return union_all(table.read([trade_dt]) for table in tables)

    aggs = [
        F.max(name).alias(name)
        for name in ("close_pr", "direction", "place", "avg_spread")
    ]
    listing_stats = (
        read_reports(_LISTING_REPORT_SCHEMAS).groupBy(*LISTING_DAY).agg(*aggs)
    )
    by_symbol = read_reports(_SYMBOL_REPORT_SCHEMAS).groupBy(*SYMBOL_DAY)
    symbol_stats = by_symbol.agg(
        count("trade_count").alias("bar_count"),
        F.max("high_pr").alias("high_pr"),
        F.min("low_pr").alias("low_pr"),
        F.max("realized_vol").alias("realized_vol"),
    )
    return null_safe_join(listing_stats, symbol_stats, SYMBOL_DAY, "left").fillna(
        0, ["bar_count"]
    )


def publish_reports(
    warehouse: Warehouse,
    trade_dt: str | None = None,
    reports: Collection[str] = SHEET_REPORTS,
) -> DataFrame:
    """Publish ``reports`` and then the market sheet for one date, by default yesterday.

    Each report has its own table, and a rerun overwrites only that date's partition. Returns the
    market sheet, built from whatever its source tables contain for the date at that point.
    """
    trade_dt = trade_dt or JobTracker(warehouse).yesterday
    day = MarketDay(warehouse, trade_dt)

    def publish_report(name: str) -> None:
        _publish(warehouse, name, DAILY_REPORTS[name](day), trade_dt)

    run_concurrently(warehouse.spark, publish_report, set(reports))
    return _publish(
        warehouse, SHEET, _build_market_sheet(warehouse, trade_dt), trade_dt
    )


def daily_report_run(
    spark: SparkSession, data_dir: str, trade_dt: date = date(2024, 3, 1)
) -> DataFrame:
    """Run the nightly reports for ``trade_dt`` in a sandbox and return the market sheet."""
    source = Warehouse(spark, data_dir)
    if all(source.events(kind).has_date_folders() for kind in KINDS):
        sandbox = source.sandbox("trades", "quotes")
    else:
        sandbox = source.sandbox()
        run_import(sandbox, JobTracker(sandbox), source)
    return publish_reports(sandbox, trade_dt.isoformat())
