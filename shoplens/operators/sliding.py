"""Counts over sliding event-time windows.

A window is identified by its end ``e``, a multiple of ``slide`` since the
epoch; it holds the rows with ``e - size <= t < e``.  With a one-day window
sliding by five seconds every row falls in 17,280 windows, so expanding each
row into all of its windows (what ``F.window`` does) multiplies the input
before any aggregation.  Instead the count is built from change points:

1. Count rows per key and ``slide``-wide bucket (map-side partial
   aggregation, so a hot key is combined before the shuffle).
2. A bucket of ``n`` rows adds ``n`` to the window ending at the bucket's end
   and removes it again ``size`` later.
3. A running sum of those changes per key, ordered by time, gives the count
   of every window between two change points; ``sequence`` fills in the
   windows in between.

Per key the running sum sees at most two rows per populated bucket, so its
partition is bounded by the time span divided by ``slide`` whatever the data
volume.  The only output that grows with the data is the result itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.time import duration_micros, floor_multiple


def _micros_of(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col)


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: Column | str,
    size: str | int,
    slide: str | int | None = None,
    count_name: str = "count",
    weight: Column | None = None,
) -> DataFrame:
    """Count rows per key and sliding window.

    Returns ``keys..., window_start, window_end, <count_name>`` with one row
    per key and window holding at least one counted row.  ``weight`` (a 0/1
    column) counts only some rows while still letting every row through, for
    streams whose watermark must see all rows.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide is not None else size_us
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    keys = list(keys)
    t = _micros_of(ts)
    first_end = floor_multiple(t, slide_us) + F.lit(slide_us)
    n = F.count(F.lit(1)) if weight is None else F.sum(weight.cast("long"))
    buckets = (
        df.select(*keys, first_end.alias("_end"))
        .groupBy(*keys, "_end")
        .agg(n.alias("_n"))
        .where(F.col("_n") > 0)
    )
    if size_us == slide_us:
        counted = buckets.select(*keys, F.col("_end"), F.col("_n").alias("_c"))
    else:
        changes = buckets.select(
            *keys,
            F.inline(
                F.array(
                    F.struct(F.col("_end").alias("_e"), F.col("_n").alias("_d")),
                    F.struct((F.col("_end") + F.lit(size_us)).alias("_e"), (-F.col("_n")).alias("_d")),
                )
            ),
        )
        if keys:
            # Both the merge of coinciding change points and the running sum
            # need rows clustered by key; one exchange serves both.
            changes = changes.repartition(*keys)
        merged = changes.groupBy(*keys, "_e").agg(F.sum("_d").alias("_d"))
        order = Window.partitionBy(*keys).orderBy("_e")
        runs = merged.select(
            *keys,
            F.col("_e"),
            F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_c"),
            F.lead("_e").over(order).alias("_next"),
        ).where(F.col("_c") > 0)
        counted = runs.select(
            *keys,
            F.explode(F.sequence(F.col("_e"), F.col("_next") - F.lit(slide_us), F.lit(slide_us))).alias("_end"),
            F.col("_c"),
        )
    return counted.select(
        *keys,
        F.timestamp_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        F.col("_c").cast("long").alias(count_name),
    )


def expanded_sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: Column | str,
    size: str | int,
    slide: str | int | None = None,
    count_name: str = "count",
) -> DataFrame:
    """The same counts through Spark's ``F.window`` expansion.

    Each row is copied into every window that holds it before the partial
    aggregation.  This is the form Structured Streaming accepts for
    watermarked append-mode aggregation, and it is cheap when a row falls in
    only a few windows.
    """
    size_s = f"{duration_micros(size)} microseconds"
    slide_s = f"{duration_micros(slide if slide is not None else size)} microseconds"
    col = F.col(ts) if isinstance(ts, str) else ts
    return (
        df.groupBy(F.window(col, size_s, slide_s).alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), count_name)
    )
