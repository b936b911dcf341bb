"""The most frequent values of each sliding window.

With a ten-minute window sliding by five seconds a value that occurs once is
in 120 windows, so a row for each value and window is many times the input,
and nearly all of them are ranked only to be dropped.  Here nothing but the
leaders of a window ever becomes a row:

1. Count rows per value and ``slide``-wide step of time.
2. Send each count to the one or two blocks of windows that hold it.  A block
   is as many windows as fit in ``size``; its values are dealt to ``PARTS``
   groups, so that a busy block is shared between tasks.
3. Each group finds its ``n`` leaders of each window with running sums.  The
   leaders of a window are among those of its groups.

Times are whole numbers of any unit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import duration_micros, floor_multiple

PARTS = 4
#: Numbers that a group's running sums hold at once; further values wait for their turn.
CELLS = 2_000_000


def check_steps(size: int, slide: int) -> None:
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")


def deal_blocks(counts: DataFrame, value: str, size: int, slide: int) -> DataFrame:
    """Counts (``value``, ``start`` of the step, ``n``) with the ``block`` and ``part`` they belong to."""
    first, last = (floor_multiple(t, size) for t in (F.col("start"), F.col("start") + F.lit(size - slide)))
    part = F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int")
    return counts.select("*", F.explode(F.sequence(first, last, F.lit(size).cast("long"))).alias("block"), part.alias("part"))


def leaders(counts: pd.DataFrame, value: str, block: int, size: int, slide: int, n: int) -> pd.DataFrame:
    """The ``n`` most frequent values of each window of a block: ``window_end``, ``value``, ``count``.

    Of equally frequent ones the first in the order of code points lead.
    """
    steps = size // slide
    place, names = pd.factorize(counts[value], sort=True)
    column = (counts["start"].to_numpy(np.int64) - block) // slide + steps
    sizes = counts["n"].to_numpy(np.int64)
    best = np.zeros((0, steps), np.int64)
    at_once = max(1, CELLS // (2 * steps))
    for first in range(0, len(names), at_once):
        here = (place >= first) & (place < first + at_once)
        sums = np.zeros((min(at_once, len(names) - first), 2 * steps), np.int64)
        np.add.at(sums, (place[here] - first, column[here]), sizes[here])
        np.cumsum(sums, axis=1, out=sums)
        # One number that orders by count, then by name; without a row in the window it is below len(names).
        from_last = len(names) - 1 - np.arange(first, first + len(sums))
        best = np.concatenate([best, (sums[:, steps:] - sums[:, :steps]) * len(names) + from_last[:, None]])
        if len(best) > n:
            best = np.partition(best, len(best) - n, axis=0)[-n:]
    row, window = np.nonzero(best >= len(names))
    count, from_last = np.divmod(best[row, window], max(1, len(names)))
    return pd.DataFrame({
        "window_end": block + (window + 1) * slide, value: np.asarray(names, object)[len(names) - 1 - from_last], "count": count,
    })


def sliding_leaders(df: DataFrame, value: str, ts: Column | str, n: int, size: str | int, slide: str | int,
                    count_name: str = "count") -> DataFrame:
    """Rows ``window_end, value, <count_name>`` that hold the ``n`` most frequent values of each window.

    A window has up to ``PARTS`` times ``n`` rows, still to be ranked.
    ``value`` is a text column without nulls.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    check_steps(size_us, slide_us)
    t = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    counts = df.groupBy(value, floor_multiple(t, slide_us).alias("start")).agg(F.count(F.lit(1)).alias("n"))

    def lead(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return leaders(group, value, int(key[0]), size_us, slide_us, n)

    found = deal_blocks(counts, value, size_us, slide_us).groupBy("block", "part").applyInPandas(
        lead, f"window_end long, {value} string, count long"
    )
    return found.select(F.timestamp_micros("window_end").alias("window_end"), value, F.col("count").alias(count_name))
