"""Which rows would a stream drop as late?

A stream's event-time watermark trails the largest event time seen so far
by a fixed delay; a row whose time is behind the watermark when it arrives
is dropped by watermarked operators.  These jobs replay a table in arrival
order (``seq``) and list those rows, so the loss can be sized before a
delay is chosen.  The running maximum over arrival order is a global scan;
it runs over blocks of ``seq`` in parallel with a small carry between
blocks (``operators.scan.running_max``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import floor_div
from shoplens.operators.scan import running_max
from shoplens.session import use_utc
from shoplens.sources.tables import read_table

SEQ_BLOCK = 1 << 20


def late_rows(events: DataFrame, delay_s: int, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Rows behind the watermark (max earlier ``epoch_s`` minus ``delay_s``).

    ``events`` needs ``seq`` (arrival order) and ``epoch_s``.  Returns
    ``seq, ts, watermark, behind_s``.
    """
    scanned = running_max(
        events.select("seq", "epoch_s"), [], ["seq"], floor_div(F.col("seq"), seq_block),
        F.col("epoch_s"), "seen", inclusive=False,
    )
    mark = F.col("seen") - F.lit(delay_s)
    late = scanned.where(F.col("seen").isNotNull() & (F.col("epoch_s") < mark))
    return late.select(
        "seq",
        F.timestamp_seconds("epoch_s").alias("ts"),
        F.timestamp_seconds(mark).alias("watermark"),
        (mark - F.col("epoch_s")).alias("behind_s"),
    )


def late_ad_clicks(spark: SparkSession, tables_dir: str, delay_s: int = 0) -> DataFrame:
    """Ad clicks behind a watermark of ``delay_s`` (0 s, as the click jobs use)."""
    use_utc(spark)
    return late_rows(read_table(spark, tables_dir, "ad_clicks"), delay_s)


def late_login_events(spark: SparkSession, tables_dir: str, delay_s: int = 3) -> DataFrame:
    """Login attempts behind a watermark of ``delay_s`` (3 s, as the login jobs use)."""
    use_utc(spark)
    return late_rows(read_table(spark, tables_dir, "login_events"), delay_s)


def late_order_events(spark: SparkSession, tables_dir: str, delay_s: int = 3) -> DataFrame:
    """Order events behind a watermark of ``delay_s`` (3 s, as the order jobs use)."""
    use_utc(spark)
    return late_rows(read_table(spark, tables_dir, "order_events"), delay_s)


def _late_sql(table: str, delay: int) -> str:
    return f"""
WITH m AS (SELECT seq, epoch_s,
                  max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM {table})
SELECT seq, make_timestamp(epoch_s * 1000000) AS ts, make_timestamp((seen - {delay}) * 1000000) AS watermark,
       (seen - {delay} - epoch_s)::BIGINT AS behind_s
FROM m WHERE seen IS NOT NULL AND epoch_s < seen - {delay}
"""


# DuckDB statements stating each job's result, used by the tests.
LATE_AD_CLICKS_SQL = _late_sql("ad_clicks", 0)
LATE_LOGIN_EVENTS_SQL = _late_sql("login_events", 3)
LATE_ORDER_EVENTS_SQL = _late_sql("order_events", 3)
