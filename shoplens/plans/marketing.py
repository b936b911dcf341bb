"""How does each marketing channel perform?

App marketing events are counted per acquisition channel and behaviour.
Uninstalls (behaviour exactly ``'UNINSTALL'``) are left out; a null
behaviour and variants such as ``'uninstall'`` are kept, and channel and
behaviour values are compared exactly, null being a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import floor_div
from shoplens.operators.sliding import sliding_counts
from shoplens.session import use_utc
from shoplens.sources.tables import read_table
from shoplens.sources.typed import typed_rows

UNINSTALL = "UNINSTALL"
MILLIS_PER_DAY = 86_400_000


def kept_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed marketing events without uninstalls, with ``epoch_ms``."""
    events = read_table(spark, tables_dir, "marketing_events").where(~F.col("behavior").eqNullSafe(F.lit(UNINSTALL)))
    return typed_rows(events, "marketing_events").withColumn("epoch_ms", F.unix_millis("ts"))


def count_channels(events: DataFrame, size: str = "1 day", slide: str = "5 seconds") -> DataFrame:
    """Events per channel, behaviour and sliding window."""
    return sliding_counts(events, ["channel", "behavior"], "ts", size, slide, count_name="event_count")


def channel_counts(spark: SparkSession, tables_dir: str, size: str = "1 day", slide: str = "5 seconds") -> DataFrame:
    """Marketing events per channel and behaviour in every 1-day window sliding by 5 seconds."""
    use_utc(spark)
    counts = count_channels(kept_events(spark, tables_dir), size, slide)
    return counts.select("window_start", "window_end", "channel", "behavior", "event_count")


def _utc_day() -> F.Column:
    return F.date_from_unix_date(floor_div(F.col("epoch_ms"), MILLIS_PER_DAY).cast("int"))


def channel_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct app users and kept events per channel and UTC day."""
    use_utc(spark)
    events = kept_events(spark, tables_dir)
    return events.groupBy(_utc_day().alias("day"), "channel").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


def approx_channel_daily_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct app users per channel and UTC day, estimated by HyperLogLog++."""
    use_utc(spark)
    events = kept_events(spark, tables_dir)
    return events.groupBy(_utc_day().alias("day"), "channel").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate")
    )


# DuckDB statements stating each job's result, used by the tests.
_KEPT_SQL = """
SELECT user_id, behavior, channel, epoch_ms FROM marketing_events
WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
"""

CHANNEL_COUNTS_SQL = f"""
WITH k AS ({_KEPT_SQL}),
     b AS (SELECT channel, behavior, epoch_ms - (((epoch_ms % 5000) + 5000) % 5000) AS b, count(*) AS n
           FROM k GROUP BY ALL),
     w AS (SELECT channel, behavior, b + i * 5000 AS e, n FROM b, range(1, 17281) g(i))
SELECT make_timestamp((e - 86400000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       channel, behavior, sum(n)::BIGINT AS event_count
FROM w GROUP BY e, channel, behavior
"""

CHANNEL_DAILY_USERS_SQL = f"""
WITH k AS ({_KEPT_SQL})
SELECT make_timestamp((epoch_ms - (((epoch_ms % 86400000) + 86400000) % 86400000)) * 1000)::DATE AS day, channel,
       count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM k GROUP BY 1, 2
"""
