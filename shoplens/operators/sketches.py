"""Bounded-memory frequency summaries.

``frequent_items`` finds heavy hitters per group with Misra-Gries summaries
of ``capacity`` counters.  Each task summarises its rows batch by batch
(vectorised with pandas: exact counts of the batch, added to the running
summary, which is then cut back to ``capacity`` counters by subtracting the
next-largest count); Spark then adds the task summaries per group and cuts
once more.  Summaries of disjoint streams merge this way without losing the
guarantee: every estimate is at most the true count and at least the true
count minus ``N / (capacity + 1)``, where ``N`` is the group's row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cut(counts: pd.DataFrame, group: str, capacity: int) -> pd.DataFrame:
    """Keep at most ``capacity`` counters per group (the Misra-Gries step)."""
    if counts.empty:
        return counts
    counts = counts.sort_values([group, "n"], ascending=[True, False], kind="mergesort")
    position = counts.groupby(group, sort=False).cumcount()
    over = counts[position == capacity][[group, "n"]].rename(columns={"n": "_cut"})
    if over.empty:
        return counts[position < capacity]
    counts = counts.merge(over, on=group, how="left")
    counts["n"] = counts["n"] - counts["_cut"].fillna(0).astype("int64")
    counts = counts.drop(columns="_cut")
    return counts[counts["n"] > 0]


def _summarise(group: str, item: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({group: pd.Series(dtype="int64"), item: pd.Series(dtype="object"),
                                "n": pd.Series(dtype="int64")})
        for batch in batches:
            exact = batch.groupby([group, item], dropna=False, sort=False).size().rename("n").reset_index()
            merged = pd.concat([summary, exact], ignore_index=True)
            merged = merged.groupby([group, item], dropna=False, sort=False)["n"].sum().reset_index()
            summary = _cut(merged, group, capacity)
        yield summary

    return run


def frequent_items(df: DataFrame, group: str, item: str, capacity: int) -> DataFrame:
    """Heavy hitters of ``item`` per ``group`` (a long column): ``group, item, est_count``.

    Items are returned with an estimate within ``N / (capacity + 1)`` below
    their true count; any item more frequent than ``N / (capacity + 1)`` is
    among them.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    item_type = df.schema[item].dataType
    schema = T.StructType([
        T.StructField(group, T.LongType()),
        T.StructField(item, item_type),
        T.StructField("n", T.LongType()),
    ])
    partial = df.select(F.col(group).cast("long").alias(group), item).mapInPandas(
        _summarise(group, item, capacity), schema
    )
    merged = partial.groupBy(group, item).agg(F.sum("n").alias("n"))
    order = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    ranked = merged.withColumn("_pos", F.row_number().over(order))
    cut = ranked.where(F.col("_pos") == F.lit(capacity + 1)).select(group, F.col("n").alias("_cut"))
    kept = ranked.where(F.col("_pos") <= F.lit(capacity)).join(cut, group, "left")
    est = F.col("n") - F.coalesce(F.col("_cut"), F.lit(0))
    return kept.select(group, item, est.alias("est_count")).where(F.col("est_count") > 0)
