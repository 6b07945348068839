"""Read-only analytics.

Each module provides DataFrame transformations that are independent of the data source. The reports
exported here apply them to the tables in a warehouse directory, and all take ``(spark, data_dir)``.
"""

from tapeline.plans.audit.completeness import exchange_outages, sequence_gaps
from tapeline.plans.audit.corrections import (
    close_as_known,
    correction_history,
    reconcile_staged_stored,
)
from tapeline.plans.audit.inventory import (
    activity_rollup,
    listing_directory,
    trade_date_inventory,
)
from tapeline.plans.audit.timeliness import (
    arrival_latency,
    out_of_order_arrivals,
    peak_message_rates,
)
from tapeline.plans.comovement.market import market_beta, market_factor
from tapeline.plans.comovement.peers import comovement_groups, correlated_peers
from tapeline.plans.feeds.lines import (
    normalize_feeds,
    parse_csv_lines,
    parse_json_lines,
)
from tapeline.plans.feeds.quality import (
    cross_feed_conflicts,
    feed_file_quality,
    late_deliveries,
)
from tapeline.plans.feeds.repair import repair_bad_lines
from tapeline.plans.liquidity.consolidated import (
    best_bid_offer,
    crossed_market_episodes,
    exchange_time_at_best,
    trade_throughs,
)
from tapeline.plans.liquidity.executions import (
    execution_spreads,
    trade_prevailing_quote,
)
from tapeline.plans.liquidity.quoting import order_flow_imbalance, time_weighted_spread
from tapeline.plans.models.anomalies import unusual_symbol_days
from tapeline.plans.models.correction_risk import correction_risk_model
from tapeline.plans.models.discovery import price_discovery_shares
from tapeline.plans.models.next_move import next_move_model
from tapeline.plans.models.profiles import activity_profile_clusters
from tapeline.plans.models.volatility import volatility_forecast
from tapeline.plans.prices.averages import (
    moving_average_crossovers,
    price_spike_alerts,
    quote_time_moving_average,
    trade_moving_average,
)
from tapeline.plans.prices.bars import minute_price_grid, ohlc_bars
from tapeline.plans.prices.clipping import clipped_price_bands
from tapeline.plans.prices.daily import daily_price_summary, top_movers
from tapeline.plans.prices.decay import exponential_moving_average
from tapeline.plans.prices.range_bars import price_range_bars
from tapeline.plans.prices.risk import intraday_drawdown, realized_volatility
from tapeline.plans.prices.volume import volume_value_area, volume_weighted_price
from tapeline.plans.sketches import (
    approx_distinct_events,
    approx_heavy_symbols,
    approx_moving_median,
    approx_spread_quantiles,
)
from tapeline.plans.tape.backtest import moving_average_backtest
from tapeline.plans.tape.closes import daily_close, quote_moves_last_session
from tapeline.plans.tape.enrichment import merged_tape, quote_last_trade
from tapeline.plans.tape.hindsight import analytics_coverage, quote_analytics_as_known

__all__ = [
    "activity_profile_clusters",
    "activity_rollup",
    "analytics_coverage",
    "approx_distinct_events",
    "approx_heavy_symbols",
    "approx_moving_median",
    "approx_spread_quantiles",
    "arrival_latency",
    "best_bid_offer",
    "clipped_price_bands",
    "close_as_known",
    "comovement_groups",
    "correction_history",
    "correction_risk_model",
    "correlated_peers",
    "cross_feed_conflicts",
    "crossed_market_episodes",
    "daily_close",
    "daily_price_summary",
    "exchange_outages",
    "exchange_time_at_best",
    "execution_spreads",
    "exponential_moving_average",
    "feed_file_quality",
    "intraday_drawdown",
    "late_deliveries",
    "listing_directory",
    "market_beta",
    "market_factor",
    "merged_tape",
    "minute_price_grid",
    "moving_average_backtest",
    "moving_average_crossovers",
    "next_move_model",
    "normalize_feeds",
    "ohlc_bars",
    "order_flow_imbalance",
    "out_of_order_arrivals",
    "parse_csv_lines",
    "parse_json_lines",
    "peak_message_rates",
    "price_discovery_shares",
    "price_range_bars",
    "price_spike_alerts",
    "quote_analytics_as_known",
    "quote_last_trade",
    "quote_moves_last_session",
    "quote_time_moving_average",
    "realized_volatility",
    "reconcile_staged_stored",
    "repair_bad_lines",
    "sequence_gaps",
    "time_weighted_spread",
    "top_movers",
    "trade_date_inventory",
    "trade_moving_average",
    "trade_prevailing_quote",
    "trade_throughs",
    "unusual_symbol_days",
    "volatility_forecast",
    "volume_value_area",
    "volume_weighted_price",
]
