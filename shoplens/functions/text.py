"""Plain-text rendering of ranked windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_RULE = "=" * 24


def render_ranking(window_end: Column, ranked: Column, key_label: str) -> Column:
    """One text block for a window's ranking.

    ``ranked`` is an array of structs ``(rank, key, count)``.  The block is a
    header line with the window end as ``yyyy-MM-dd HH:mm:ss`` (UTC), one line
    per rank in rank order, then a rule of 24 ``=`` characters.
    """
    header = F.concat(F.lit("window_end: "), F.date_format(window_end, "yyyy-MM-dd HH:mm:ss"))
    ordered = F.array_sort(ranked)
    lines = F.transform(
        ordered,
        lambda r: F.concat(
            F.lit("NO"),
            r["rank"].cast("string"),
            F.lit(f":\t{key_label}="),
            r["key"].cast("string"),
            F.lit("\tcount="),
            r["count"].cast("string"),
        ),
    )
    return F.array_join(F.concat(F.array(header), lines, F.array(F.lit(REPORT_RULE))), "\n")
