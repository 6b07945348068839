"""A probability model for binary outcomes, fitted in a single pass over the training data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
)

from tapeline.operators.relations import null_safe_join
from tapeline.sources.scratch import materialize

# L2 regularization strength, expressed as an equivalent number of uninformative examples.
_PRIOR_EXAMPLES = 20

# Keeps probabilities strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class OddsModel:
    """Logistic regression with an offset for the smoothed base rate of each ``stratum``.

    With few examples the weights stay near 0, and the model falls back to the base rates.
    """

    stratum: Column
    base_rates: DataFrame
    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the outcome as ``output_col``."""
        terms = [
            self.features[feature] * weight for feature, weight in self.weights.items()
        ]
        log_odds = sum(terms, coalesce("base_log_odds", lit(0.0)) + self.intercept)
        clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
        stratified = df.withColumn("stratum", self.stratum)
        with_base_rates = null_safe_join(
            stratified, self.base_rates, ["stratum"], "left"
        )
        return with_base_rates.select(
            *df.columns, (1 / (1 + exp(-clipped))).alias(output_col)
        )


def fit_odds(
    examples: DataFrame, label_col: str, stratum: Column, features: Mapping[str, Column]
) -> OddsModel:
    """Fit a model of the boolean ``label_col`` on non-null, low-cardinality ``features``.

    Examples are pre-aggregated by stratum and features, so the solver iterates over a small table.
    """
    features = {name: value.cast("double") for name, value in features.items()}
    counts = materialize(
        examples.withColumns({"stratum": stratum, **features})
        .groupBy("stratum", *features)
        .agg(count_if(label_col).alias("hits"), count("*").alias("examples"))
    )
    positives = F.sum("hits")
    total = F.sum("examples")
    base_rates = counts.groupBy("stratum").agg(
        log((positives + 1) / (total - positives + 1)).alias("base_log_odds")
    )
    positive_count, example_count = counts.agg(positives, total).first()
    if not positive_count or positive_count == example_count:
        return OddsModel(stratum, base_rates, features, {}, 0.0)

    training = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(null_safe_join(counts, base_rates, ["stratum"], "inner"))
    training = training.withColumn("label", col("hits") / col("examples")).persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="examples",
            offsetCol="base_log_odds",
            regParam=_PRIOR_EXAMPLES / example_count,
            tol=1e-4,
        ).fit(training)
    finally:
        training.unpersist()
    weights = dict(zip(features, model.coefficients.tolist()))
    return OddsModel(stratum, base_rates, features, weights, model.intercept)
