"""Keep one row per key, chosen by an ordering, as a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    newest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order``.

    The choice is ``max``/``min`` of a struct that leads with the ordering
    columns, so it is one shuffle on the key with map-side partial
    aggregation: every repeat is reduced before it crosses the network, and a
    hot plant spreads over many keys (its timestamps).  Ties on ``order``
    fall to the values themselves, so the result never depends on input
    order or partitioning.
    """
    carried = [c for c in values if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])
    pick = F.max(packed) if newest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in values]
    )
