"""Predict whether a quote's midpoint will next move up or down."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when

from tapeline.functions.prices import is_two_sided_quote, to_ticks
from tapeline.operators.odds import fit_odds
from tapeline.operators.scan import Lead, Lag, scan
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import LISTING_DAY, QUOTE_ORDER
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table

_QUOTE_TIME_KEY = (*LISTING_DAY, "event_tm")


def _build_examples(quotes: DataFrame) -> DataFrame:
    """Label the last quote per listing and timestamp, keeping those whose next midpoint differs."""
    valid_quotes = quotes.filter(is_two_sided_quote())
    twice_mid_ticks = to_ticks("bid_pr") + to_ticks("ask_pr")
    with_neighbours = scan(
        max_row_per_key(valid_quotes, _QUOTE_TIME_KEY, QUOTE_ORDER[1:]).withColumn(
            "level", twice_mid_ticks
        ),
        LISTING_DAY,
        ["event_tm"],
        sized_by=valid_quotes,
        before=Lag("level"),
        after=Lead("level"),
    )
    return with_neighbours.filter("after != level").select(
        *_QUOTE_TIME_KEY,
        (col("after") > col("level")).alias("moved_up"),
        "bid_size",
        "ask_size",
        coalesce(signum(col("level") - col("before")), lit(0)).alias("last_move"),
    )


def _build_features() -> dict[str, Column]:
    """Build the order book imbalance and previous-move features.

    Prices tend to move away from the side with more size, and moves tend to mean-revert.
    """
    bid, ask = (col(name).cast("double") for name in ("bid_size", "ask_size"))
    imbalance = when(
        (bid > 0) & (ask > 0), F.round((bid - ask) / (bid + ask), 1)
    ).otherwise(0)
    return {
        "imbalance": imbalance,
        "extreme_imbalance": F.pow(imbalance, 5),
        "longer_side": signum(bid - ask),
        "last_move": col("last_move"),
    }


def predict_next_moves(quotes: DataFrame, split_date: date) -> DataFrame:
    """Train on the moves before ``split_date`` and predict ``up_probability`` for the rest."""
    examples = materialize(_build_examples(quotes))
    is_training = col("event_tm") < split_date
    features = _build_features()
    model = fit_odds(
        examples.filter(is_training), "moved_up", features["longer_side"], features
    )
    predictions = model.predict(examples.filter(~is_training), "up_probability")
    return predictions.select(*_QUOTE_TIME_KEY, "moved_up", "up_probability")


def next_move_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 3, 6)
) -> DataFrame:
    """Predict the probability that each midpoint move from ``split_date`` on is upward."""
    return predict_next_moves(read_table(spark, data_dir, "quotes"), split_date)
