"""Each symbol's market exposure: its beta and its loading on the first principal component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    size,
    stddev_pop,
    transform,
)

from tapeline.operators.relations import null_safe_join
from tapeline.plans.comovement.returns import MIN_RETURNS, collect_series, read_returns
from tapeline.sources.scratch import materialize

# Number of vectors multiplied in each pass over the symbols.
_BLOCK_WIDTH = 48
_RELATIVE_RESIDUAL = 1e-11
# Number of matrix entries that a task expands into a dense array at a time.
_DENSE_CELLS = 1 << 22


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def fit_betas(returns: DataFrame) -> DataFrame:
    """Regress each symbol's returns on the mean return of all other symbols in the same slot."""
    # Use decimals so that subtracting a symbol's return from the total leaves no rounding error.
    decimal_return = col("value").cast("decimal(26,22)")
    totals = returns.groupBy("slot").agg(
        F.sum(decimal_return).alias("total"), count("*").alias("symbols")
    )
    with_market = null_safe_join(
        returns, totals.filter("symbols > 1"), ["slot"], "inner"
    ).withColumn(
        "market", (col("total") - decimal_return).cast("double") / (col("symbols") - 1)
    )
    regressions = with_market.groupBy("symbol").agg(
        count("*").alias("return_count"),
        regr_intercept("value", "market").alias("alpha"),
        regr_slope("value", "market").alias("beta"),
        regr_r2("value", "market").alias("r_squared"),
        (_has_variance("value") & _has_variance("market")).alias("varies"),
    )
    return regressions.filter(
        col("varies") & (col("return_count") >= MIN_RETURNS)
    ).drop("varies")


def first_principal_component(returns: DataFrame) -> DataFrame:
    """Compute the first principal component of standardized returns, imputing missing values as 0.

    For the half-hour by symbol matrix Z, the loadings are the top eigenvector of Z'Z. This is
    derived from the top eigenvector of ZZ', whose size depends only on the number of time slots, so
    adding symbols only adds tasks.
    """
    series = collect_series(
        returns,
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        _has_variance("value").alias("varies"),
    )
    z_scores = transform(
        "values", lambda value: (value - col("mean")) / col("deviation")
    )
    matrix_columns = materialize(
        series.filter(col("varies") & (size("slots") >= MIN_RETURNS)).select(
            "symbol", col("slots").alias("slot"), z_scores.alias("score")
        )
    )
    entries = matrix_columns.select("symbol", inline(arrays_zip("slot", "score")))
    slot_stats = (
        entries.groupBy("slot")
        .agg(F.sum("score"), count("*"))
        .toArrow()
        .sort_by("slot")
    )
    slots, score_sums, entry_counts = (
        column.to_numpy() for column in slot_stats.columns
    )

    eigenvalue, eigenvector = _top_eigenpair(matrix_columns, slots)
    weights = eigenvector * np.copysign(eigenvalue**-0.5, eigenvector @ score_sums)
    slot_weights = returns.sparkSession.createDataFrame(
        pa.table({"slot": slots, "weight": weights})
    )
    # Standardized returns have a mean square of 1, so their sum of squares equals their count.
    explained_variance_ratio = eigenvalue / max(int(entry_counts.sum()), 1)
    return (
        entries.join(slot_weights, "slot")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            F.sum(col("score") * col("weight")).alias("loading"),
        )
        .withColumn("explained_share", lit(explained_variance_ratio))
    )


def _top_eigenpair(columns: DataFrame, slots: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of ZZ' and its unit eigenvector by the block Lanczos method.

    Each iteration extends the basis by a block of vectors and finds the best estimate in that
    subspace. In the worst case, the basis grows to span all time slots and the estimate is exact.
    """
    if len(slots) == 0:
        return 1.0, np.zeros(0)
    basis = np.zeros((len(slots), 0))
    projected = np.zeros((0, 0))
    gram_product = np.random.default_rng(0).standard_normal((len(slots), _BLOCK_WIDTH))
    while True:
        block = np.linalg.qr(np.hstack([basis, gram_product]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        width = block.shape[1]
        gram_product = _multiply_gram(columns, slots, block)
        projected = np.pad(projected, (0, width))
        projected[:, -width:] = basis.T @ gram_product
        eigenvalues, eigenvectors = np.linalg.eigh(projected, UPLO="U")
        residual = (gram_product - basis @ projected[:, -width:]) @ eigenvectors[
            -width:, -1
        ]
        if (
            len(eigenvalues) == len(slots)
            or np.linalg.norm(residual) <= _RELATIVE_RESIDUAL * eigenvalues[-1]
        ):
            return float(eigenvalues[-1]), basis @ eigenvectors[:, -1]


def _multiply_gram(
    columns: DataFrame, slots: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix ZZ' by ``block``, summing each symbol's contribution."""
    symbols_per_chunk = max(1, _DENSE_CELLS // len(slots))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for batch in batches:
            for start in range(0, len(batch), symbols_per_chunk):
                slot_lists, score_lists = batch.slice(start, symbols_per_chunk).columns
                symbol_indices = np.repeat(
                    np.arange(len(slot_lists)), slot_lists.value_lengths()
                )
                dense_scores = np.zeros((len(slot_lists), len(slots)))
                dense_scores[
                    symbol_indices, slots.searchsorted(slot_lists.flatten())
                ] = score_lists.flatten()
                product += dense_scores.T @ (dense_scores @ block)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "part": product.ravel()}
        )

    partial_products = columns.select("slot", "score").mapInArrow(
        compute_partial_product, "cell long, part double"
    )
    entries = (
        partial_products.groupBy("cell")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    return entries["sum"].to_numpy().reshape(block.shape)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta to the rest of the market from half-hour returns."""
    return fit_betas(read_returns(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant common factor in half-hour returns and each symbol's loading on it."""
    return first_principal_component(read_returns(spark, data_dir))
