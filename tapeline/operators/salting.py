"""Salted shuffle joins for skewed keys.

Adaptive query execution only splits a hot key above its size thresholds, and not when the next
operator relies on the join's partitioning. This module uses row counts instead: a hot key's rows
are distributed across several salt values, and the matching rows are replicated to each salt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

_SALT = "_salt"
_SALTS = "_salts"


class HotKeys:
    """Keys with more rows than the average shuffle partition.

    ``counts`` has unique keys in its first column and their row counts in ``count``. There are
    fewer hot keys than partitions, which bounds both the broadcast size and the replication in
    a join. Inaccurate counts only affect load balancing, never correctness.
    """

    def __init__(self, counts: DataFrame):
        n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        count = col("count")
        total, max_count = counts.agg(
            zeroifnull(F.sum(count)), zeroifnull(F.max(count))
        ).first()
        threshold = total // n_partitions + 1
        salts = counts.filter(count > threshold).select(
            counts.columns[0], ceil(count / threshold)
        )
        self._salts = salts if max_count > threshold else None

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted ``inner``, ``left``, ``semi`` or ``anti`` join on ``key``.

        Hot keys in ``left`` are salted by a hash of the ``spread_by`` column, so salts are
        deterministic across task retries. As in a regular join, null keys never match.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"A {how} join would repeat the unmatched rows of the table."
            )
        if self._salts is None:
            return left.join(right, key, how)
        hot_keys = broadcast(self._salts.toDF(key, _SALTS))
        n_salts = coalesce(_SALTS, lit(1))
        salted = left.join(hot_keys, key, "left").withColumn(
            _SALT, pmod(xxhash64(spread_by), n_salts)
        )
        salt_values = explode(sequence(lit(0), n_salts - 1))
        replicated = right.join(hot_keys, key, "left").withColumn(_SALT, salt_values)
        return (
            salted.drop(_SALTS)
            .join(replicated.drop(_SALTS), [key, _SALT], how)
            .drop(_SALT)
        )
