"""Pass the first ``limit`` rows of each group.

``row_number`` over the group with a filter on it is planned with a
``WindowGroupLimit`` before the shuffle: each map task forwards at most
``limit + 1`` rows of a group, so a group with millions of rows (a click bot)
never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], upto: int,
                  name: str = "position") -> DataFrame:
    """Rows numbered 1.. per group in ``order_by`` order, keeping positions ``<= upto``."""
    order = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(order)).where(F.col(name) <= F.lit(upto))


def first_rows(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of every group."""
    return number_within(df, group_by, order_by, limit, "_position").drop("_position")


def nth_row(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int) -> DataFrame:
    """The ``n``-th row of every group that has one."""
    numbered = number_within(df, group_by, order_by, n, "_position")
    return numbered.where(F.col("_position") == F.lit(n)).drop("_position")
