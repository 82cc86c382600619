"""A join with an aggregate that adaptive execution can still split for hot keys.

Adaptive execution splits a skewed join partition only when both join inputs
come straight from shuffles made for that join. An aggregate keyed like the
join (one row per key: a hub, a least neighbour, a group size) is already
partitioned by the key, so Spark reuses its partitioning and a hot key on the
other side pins one task. :func:`spread_join` joins on the key packed into one
struct. Spark does not take that for the aggregate's key, so it shuffles both
inputs and can split whatever turns out to be hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, keyed: DataFrame, key, how: str = "inner") -> DataFrame:
    """Join of ``rows`` with ``keyed`` (one row per key) on ``key``; ``how`` is ``inner`` or ``left``.

    Null parts of a key equal each other.
    """
    packed = F.struct(*[F.col(c) for c in key])
    return rows.withColumn("_key", packed).join(keyed.withColumn("_key", packed).drop(*key), "_key", how).drop("_key")
