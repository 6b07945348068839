"""Predict, when an event first arrives, whether it will later be corrected."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log10,
    struct,
    xxhash64,
)

from tapeline.functions.clock import micros_between
from tapeline.operators.odds import fit_odds
from tapeline.operators.versions import select_staged_events
from tapeline.schema import PAYLOAD, TRADE, TYPED_EVENT_KEY, VERSION_ORDER
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table


def _label_first_versions(events: DataFrame) -> DataFrame:
    """Return each event's earliest version, labelled by whether any version's payload differs."""
    payload = struct(*PAYLOAD)
    # Break arrival-time ties by hash, since ordering by payload value would leak the label.
    sort_key = struct("arrival_tm", xxhash64(*TYPED_EVENT_KEY, *PAYLOAD), *PAYLOAD)
    return (
        events.dropna(subset=["event_tm", "arrival_tm"])
        .groupBy(*TYPED_EVENT_KEY)
        .agg(
            F.min(sort_key).alias("first"),
            (F.min(payload) != F.max(payload)).alias("corrected"),
        )
        .select(
            *TYPED_EVENT_KEY, "corrected", *(f"first.{name}" for name in VERSION_ORDER)
        )
    )


def _features() -> dict[str, Column]:
    """Build the feature columns. Messages with high latency or invalid prices tend to be resent."""
    latency_micros = greatest(micros_between("event_tm", "arrival_tm"), lit(1000))
    # Log-scale the latency: 0 at a millisecond or less, 1 at ten seconds or more.
    scaled_latency = least(F.round((log10(latency_micros) - 3) / 4, 1), lit(1.0))
    lowest_price = least("trade_pr", "bid_pr", "ask_pr")
    return {
        "slowness": scaled_latency,
        "is_trade": col("rec_type") == TRADE.code,
        "lacks_price": coalesce(lowest_price <= 0, lit(True)),
        "is_crossed": coalesce(col("bid_pr") > col("ask_pr"), lit(False)),
    }


def predict_corrections(events: DataFrame, split_date: date) -> DataFrame:
    """Train on the pooled events before ``split_date`` and predict ``risk`` for the rest."""
    examples = materialize(_label_first_versions(events))
    is_training = col("event_tm") < split_date
    model = fit_odds(
        examples.filter(is_training), "corrected", col("exchange"), _features()
    )
    predictions = model.predict(examples.filter(~is_training), "risk")
    return predictions.select(*TYPED_EVENT_KEY, "corrected", "risk")


def correction_risk_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 3, 11)
) -> DataFrame:
    """Predict the correction risk on first arrival for each staged event from ``split_date`` on."""
    staged = read_table(spark, data_dir, "staged_events")
    return predict_corrections(select_staged_events(staged), split_date)
