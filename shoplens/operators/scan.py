"""Ordered scans per key that do not put a hot key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; when one account or source holds a third of the data that task
does a third of the job.  These scans cut each key's rows into chunks by a
``chunk`` column that never decreases along the scan order (a day of the
event time, or a block of arrival offsets).  Every (key, chunk) is scanned
on its own, in parallel.  What a chunk needs from the chunks before or after
it (the neighbouring row, the running maximum so far) comes from a summary
with one row per (key, chunk), scanned per key and joined back on
(key, chunk).  The rows keep the partitioning of their own scan, so the
join moves only the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _on_keys(keys: Sequence[str]) -> Column:
    cond = F.col("_r._chunk") == F.col("_s._chunk")
    for k in keys:
        cond = cond & F.col(f"_r.{k}").eqNullSafe(F.col(f"_s.{k}"))
    return cond


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    cols: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each of ``cols``.

    They hold the values of the previous and next row of the same key in
    ascending ``order`` (a total order within a key), or null at the ends.
    ``has_prev`` and ``has_next`` tell a missing neighbour from a neighbour
    whose value is null.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    packed = F.struct(*[F.col(c) for c in cols])
    chunked = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = chunked.select(
        "*",
        F.lag(packed).over(within).alias("_prev"),
        F.lead(packed).over(within).alias("_next"),
        F.lag(F.lit(True)).over(within).isNotNull().alias("_inner_prev"),
        F.lead(F.lit(True)).over(within).isNotNull().alias("_inner_next"),
    )
    ordered = F.struct(*[F.col(c) for c in order])
    summary = chunked.groupBy(*keys, "_chunk").agg(
        F.min_by(packed, ordered).alias("_first"), F.max_by(packed, ordered).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    edges = summary.select(
        *keys,
        "_chunk",
        F.lag("_last").over(across).alias("_edge_prev"),
        F.lead("_first").over(across).alias("_edge_next"),
        F.lag(F.lit(True)).over(across).isNotNull().alias("_edge_has_prev"),
        F.lead(F.lit(True)).over(across).isNotNull().alias("_edge_has_next"),
    )
    joined = rows.alias("_r").join(edges.alias("_s"), _on_keys(keys), "left")
    prev = F.when(F.col("_r._inner_prev"), F.col("_r._prev")).otherwise(F.col("_s._edge_prev"))
    nxt = F.when(F.col("_r._inner_next"), F.col("_r._next")).otherwise(F.col("_s._edge_next"))
    has_prev = F.col("_r._inner_prev") | F.coalesce(F.col("_s._edge_has_prev"), F.lit(False))
    has_next = F.col("_r._inner_next") | F.coalesce(F.col("_s._edge_has_next"), F.lit(False))
    return joined.select(
        *[F.col(f"_r.{c}") for c in df.columns],
        *[prev[c].alias(f"prev_{c}") for c in cols],
        *[nxt[c].alias(f"next_{c}") for c in cols],
        has_prev.alias("has_prev"),
        has_next.alias("has_next"),
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among the key's rows up to this row.

    With ``inclusive=False`` only rows strictly before this one count (null
    for the first row).  Null values are skipped.
    """
    keys, order = list(keys), list(order)
    chunked = df.withColumn("_chunk", chunk).withColumn("_v", value)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    rows = chunked.withColumn("_inner", F.max("_v").over(within))
    summary = chunked.groupBy(*keys, "_chunk").agg(F.max("_v").alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    joined = rows.alias("_r").join(carry.alias("_s"), _on_keys(keys), "left")
    return joined.select(
        *[F.col(f"_r.{c}") for c in df.columns],
        F.greatest(F.col("_r._inner"), F.col("_s._carry")).alias(name),
    )
