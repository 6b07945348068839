"""Model tests: holdout accuracy, absence of look-ahead bias and detection of injected patterns."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from math import isfinite, log
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tapeline import plans
from tapeline.plans.comovement import market
from tapeline.plans.comovement.sql import HALF_HOUR_RETURNS
from tapeline.plans.models import sql
from tapeline.plans.models.anomalies import (
    MEASURES,
    measure_symbol_days,
    score_symbol_days,
)
from tapeline.plans.models.correction_risk import predict_corrections
from tapeline.plans.models.discovery import discovery_shares
from tapeline.plans.models.next_move import predict_next_moves
from tapeline.plans.models.profiles import activity_profiles, cluster_profiles
from tapeline.plans.models.volatility import forecast_ranges
from tapeline.schema import LISTING_DAY, TYPED_EVENT_KEY
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    NEXT_DAY,
    assert_same_rows,
    at,
    create_table_df,
    group_rows,
    quote,
    arrow_to_records,
    run_sql,
    staged,
    trade,
    values,
)

SPLIT_DATE = date.fromisoformat(DAY)


def log_loss(pairs):
    """Return the mean log loss of (label, probability) pairs."""
    return -fmean(
        log(probability if label else 1 - probability) for label, probability in pairs
    )


def assert_holdout_matches_baseline(
    predictions, examples, key_cols, label_col, split_time, margin
):
    """Assert that ``predictions`` cover exactly the examples from ``split_time`` onward.

    Their log loss may exceed that of the per-stratum base rates by at most ``margin``.
    """
    train_rows = [row for row in examples if row.event_tm < split_time]
    holdout_rows = [row for row in examples if row.event_tm >= split_time]
    total_counts = Counter(row.stratum for row in train_rows)
    positive_counts = Counter(
        row.stratum for row in train_rows if getattr(row, label_col)
    )
    baseline = [
        (
            getattr(row, label_col),
            (positive_counts[row.stratum] + 1) / (total_counts[row.stratum] + 2),
        )
        for row in holdout_rows
    ]
    assert Counter(row[:-1] for row in predictions) == dict.fromkeys(
        group_rows(holdout_rows, *key_cols, label_col), 1
    )
    assert all(0 < row[-1] < 1 for row in predictions)
    assert log_loss(row[-2:] for row in predictions) <= log_loss(baseline) + margin


def test_next_move_model_matches_baseline_on_holdout(spark, data_dir):
    examples = arrow_to_records(run_sql(sql.MIDPOINT_MOVES, data_dir))
    predictions = plans.next_move_model(spark, data_dir).collect()
    key_cols = (*LISTING_DAY, "event_tm")
    assert_holdout_matches_baseline(
        predictions, examples, key_cols, "moved_up", datetime(2024, 3, 6), margin=0.01
    )


def test_correction_risk_model_matches_baseline_on_holdout(spark, data_dir):
    examples = arrow_to_records(run_sql(sql.CORRECTED_EVENTS, data_dir))
    predictions = plans.correction_risk_model(spark, data_dir).collect()
    split_time = datetime(2024, 3, 11)
    assert_holdout_matches_baseline(
        predictions, examples, TYPED_EVENT_KEY, "corrected", split_time, margin=0.005
    )


def test_next_move_model_fits_on_training_dates_only(spark):
    def generate_quotes(day, count, price_impact):
        rng, price = random.Random(5), 5000
        for second in range(count):
            imbalance = rng.choice([-1, 1])
            time = at("10:00:00", day) + timedelta(seconds=second)
            yield quote(
                time,
                price,
                price + 1,
                200 + 100 * imbalance,
                200 - 100 * imbalance,
                day=day,
            )
            price += price_impact * imbalance

    # The price impact reverses after the split, so leaking holdout data would flip the predictions.
    quotes_df = create_table_df(
        spark,
        "quotes",
        [*generate_quotes(PREVIOUS_DAY, 300, 1), *generate_quotes(DAY, 3000, -1)],
    )
    predictions = values(
        predict_next_moves(quotes_df, SPLIT_DATE), "moved_up", "up_probability"
    )
    assert len(predictions) == 2999
    assert all(
        probability < 0.1 if moved_up else probability > 0.9
        for moved_up, probability in predictions
    )


def test_correction_risk_uses_features_from_first_version_only(spark):
    def generate_versions(day, seq, *prices):
        for delay, price in enumerate(prices, start=1):
            yield staged(
                trade("10:00:00", price, day=day, seq=seq, arrival=f"10:00:0{delay}")
            )

    train_events = [
        (PREVIOUS_DAY, seq, *([0, 10] if seq % 5 == 0 else [10])) for seq in range(1000)
    ]
    holdout_events = [(DAY, 1, 0), (DAY, 2, 0, 10), (DAY, 3, 10), (DAY, 4, 10, 0)]
    rows = [
        row
        for event in train_events + holdout_events
        for row in generate_versions(*event)
    ]
    predictions_df = predict_corrections(
        create_table_df(spark, "staged_events", rows), SPLIT_DATE
    )
    risk_by_seq = dict(values(predictions_df, "event_seq_nb", "risk"))
    assert risk_by_seq[1] == risk_by_seq[2] > 0.8
    assert risk_by_seq[3] == risk_by_seq[4] < 0.1


def test_range_forecasts_beat_previous_range_baseline(spark, data_dir):
    predictions = plans.volatility_forecast(spark, data_dir).toArrow()
    holdout_query = f"FROM ({sql.CONSECUTIVE_RANGES}) WHERE bar_start >= '2024-03-06'"
    assert_same_rows(
        predictions.drop("forecast_range"), run_sql(holdout_query, data_dir)
    )
    previous, actual, forecast = (
        column.to_numpy() for column in predictions.columns[2:]
    )
    assert np.isfinite(forecast).all()
    assert (forecast >= 0).all()
    assert np.mean((forecast - actual) ** 2) < np.mean((previous - actual) ** 2)


def test_range_forecasts_have_no_look_ahead_bias(spark):
    rng = random.Random(6)
    quotes = [
        quote(
            at("09:30:00", day) + timedelta(minutes=minute),
            price,
            price,
            day=day,
            symbol=symbol,
        )
        for day in (PREVIOUS_DAY, DAY)
        for symbol in "ABCDE"
        for minute in range(0, 390, 10)
        for price in [100 + rng.randrange(100) / 100]
    ]
    outlier = quote("15:45:00", 200, 200, symbol="A")
    baseline, with_outlier = (
        values(
            forecast_ranges(create_table_df(spark, "quotes", rows), SPLIT_DATE),
            "forecast_range",
        )
        for rows in (quotes, [*quotes, outlier])
    )
    assert len(baseline) == 5 * 12
    assert with_outlier == pytest.approx(baseline)


@pytest.mark.parametrize(
    "training_days", [[], [PREVIOUS_DAY]], ids=["untrained", "trained"]
)
def test_range_forecasts_track_persistently_volatile_symbol(spark, training_days):
    rng = random.Random(9)
    quotes = [
        quote(
            at("09:30:00", day) + timedelta(minutes=minute),
            price,
            price,
            day=day,
            symbol=symbol,
        )
        for day in (*training_days, DAY, NEXT_DAY)
        for symbol, price_range in {
            "wild": 3,
            **dict.fromkeys("ABCDEFGHIJKLMNOPQRS", 0.2),
        }.items()
        for minute in range(0, 390, 5)
        for price in [100 + price_range * rng.random()]
    ]
    predictions_df = forecast_ranges(
        create_table_df(spark, "quotes", quotes), SPLIT_DATE
    ).where("symbol = 'wild'")
    previous, actual, forecast = (
        column.to_numpy() for column in predictions_df.toArrow().columns[2:]
    )
    assert forecast.mean() == pytest.approx(actual.mean(), rel=0.15)
    assert np.mean((forecast - actual) ** 2) < np.mean((previous - actual) ** 2)


def assert_top_eigenvector(factor_df, returns_pdf):
    wide_pdf = returns_pdf.pivot(index="slot", columns="symbol", values="value")
    wide_pdf = wide_pdf.loc[
        :, (wide_pdf.count() >= 12) & (wide_pdf.max() > wide_pdf.min())
    ]
    z_scores = (
        ((wide_pdf - wide_pdf.mean()) / wide_pdf.std(ddof=0)).fillna(0).to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())

    actual = values(factor_df)
    assert [row[:2] for row in actual] == list(wide_pdf.count().items())
    assert [row[2] for row in actual] == pytest.approx(loadings, abs=1e-8)
    assert actual[0][3] == pytest.approx(eigenvalues[-1] / (z_scores**2).sum())


def test_market_factor_is_top_eigenvector(spark, data_dir):
    returns_pdf = run_sql(HALF_HOUR_RETURNS, data_dir).to_pandas()
    assert_top_eigenvector(plans.market_factor(spark, data_dir), returns_pdf)


@pytest.mark.parametrize(("slots", "symbols"), [(600, 700), (3000, 3)])
def test_pca_converges_in_few_passes_on_long_noise_series(
    spark, monkeypatch, slots, symbols
):
    slot, symbol = np.indices((slots, symbols)).reshape(2, -1)
    noise = np.random.default_rng(1).standard_normal(len(slot))
    returns_pdf = pd.DataFrame({"symbol": symbol, "slot": slot, "value": noise})
    multiply_spy = Mock(wraps=market._multiply_gram)
    monkeypatch.setattr(market, "_multiply_gram", multiply_spy)
    returns_df = spark.createDataFrame(pa.Table.from_pandas(returns_pdf))
    assert_top_eigenvector(market.first_principal_component(returns_df), returns_pdf)
    assert multiply_spy.call_count <= 13


def test_every_symbol_is_assigned_to_nearest_centroid(spark, data_dir):
    counts_pdf = run_sql(sql.SESSION_QUOTE_COUNTS, data_dir).to_pandas()
    wide_pdf = counts_pdf.pivot(
        index="symbol", columns="half_hour", values="quotes"
    ).fillna(0)
    wide_pdf = wide_pdf[wide_pdf.sum(axis=1) >= 50]
    profiles_pdf = wide_pdf.div(wide_pdf.sum(axis=1), axis=0)

    actual = values(plans.activity_profile_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == list(wide_pdf.sum(axis=1).items())
    clusters = np.array([row[2] for row in actual])
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroids = profiles_pdf.groupby(clusters).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), clusters - 1]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


def test_fewer_distinct_profiles_give_fewer_clusters(spark):
    times = {
        "A": "15:59:59",
        "B": "09:30:00",
        "C": "15:30:00",
        "D": "16:00:00",
        "E": None,
    }
    quotes = [
        quote(time, None, 0, symbol=symbol) for symbol, time in times.items()
    ] * 50
    clustered_df = cluster_profiles(
        activity_profiles(create_table_df(spark, "quotes", quotes))
    )
    assert values(clustered_df) == [("A", 50, 1, 0), ("B", 50, 2, 0), ("C", 50, 1, 0)]


def test_every_symbol_day_is_measured_and_scored(spark, data_dir):
    symbol_days = plans.unusual_symbol_days(spark, data_dir).toArrow()
    expected_counts = run_sql(sql.SYMBOL_DAY_COUNTS, data_dir)
    assert_same_rows(symbol_days.select(expected_counts.column_names), expected_counts)
    assert all(
        isfinite(row.score) and row.main_measure in MEASURES
        for row in arrow_to_records(symbol_days)
    )


def test_anomaly_scoring_allows_more_variance_for_illiquid_symbols(spark):
    symbol_days = [
        (str(day), symbol, count, count, 60.0 if day == symbol else 20.0, 30.0, 40.0)
        for symbol, count in enumerate([2, 2000, 2000, 2000, 2000])
        for day in range(5)
    ]
    scored_df = score_symbol_days(
        spark.createDataFrame(symbol_days, ["trade_dt", "symbol", *MEASURES])
    )
    assert values(scored_df.where("is_unusual"), "symbol") == [1, 2, 3, 4]


def test_injected_anomaly_scores_highest_and_market_wide_spike_is_not_flagged(spark):
    rng, symbol_days = random.Random(7), []
    for symbol in range(30):
        for day in range(10):
            activity_factor = 5 if day == 4 else 1
            baseline = [
                100 * (symbol + 1) * activity_factor,
                300 * (symbol + 1) * activity_factor,
                20,
                30,
                40,
            ]
            measures = [value * rng.lognormvariate(0, 0.1) for value in baseline]
            measures[2] *= 4 if (symbol, day) == (7, 8) else 1
            measures[4] = measures[4] if day else None
            symbol_days.append((str(day), str(symbol), *measures))
    scored_df = score_symbol_days(
        spark.createDataFrame(symbol_days, ["trade_dt", "symbol", *MEASURES])
    )
    ranked = sorted(scored_df.collect(), key=lambda row: -row.score)
    assert (*ranked[0][:2], ranked[0].main_measure) == ("8", "7", "spread_bps")
    assert ranked[0].is_unusual
    assert not any(row.is_unusual for row in ranked if row.trade_dt == "4")
    assert sum(row.is_unusual for row in ranked) < 0.03 * len(ranked)


def test_outlier_closing_trade_does_not_affect_same_or_next_day_move(spark):
    trades = [
        trade(f"15:5{minute}:00", 125 if (day, minute) == (DAY, 9) else 100, day=day)
        for day in (PREVIOUS_DAY, DAY, NEXT_DAY)
        for minute in range(10)
    ]
    symbol_days_df = measure_symbol_days(
        create_table_df(spark, "trades", trades), create_table_df(spark, "quotes", [])
    )
    assert values(symbol_days_df, "trade_dt", "move_bps") == [
        (PREVIOUS_DAY, None),
        (DAY, 0),
        (NEXT_DAY, 0),
    ]


@pytest.mark.parametrize(
    ("cents", "moves"),
    [(100_000, [-100, 100] * 500), (20, [-1, 1] * 60), (10_000, [0] * 999 + [500])],
    ids=["dear", "twenty_cents", "one_lasting_jump"],
)
def test_leading_exchange_gets_full_price_discovery_share(spark, cents, moves):
    quotes = [quote("09:40:05", cents / 10, cents / 10 + 1, exchange="follow")]
    for step, move in enumerate(random.Random(8).sample(moves, len(moves))):
        cents += move
        for lag, exchange in enumerate(["lead", "follow"]):
            time = at("09:30:00") + timedelta(seconds=20 * step + lag)
            quotes.append(
                quote(time, cents / 100, (cents + 1) / 100, exchange=exchange)
            )
    shares_df = discovery_shares(create_table_df(spark, "quotes", quotes))
    assert values(shares_df, "place", "exchange", "share") == [
        (1, "lead", pytest.approx(1)),
        (2, "follow", pytest.approx(0)),
    ]
