"""Top-n per group.

``row_number`` with a filter on it lets Catalyst plan a ``WindowGroupLimit``
on both sides of the shuffle, so each map task forwards at most ``n`` rows
per group and a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order.

    ``order_by`` must be a total order within the group (end with a key
    column) so the ranks are deterministic; ranks are 1-based and dense.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(order)).where(F.col(rank_name) <= F.lit(n))
