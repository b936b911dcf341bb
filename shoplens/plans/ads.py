"""Who is spamming ad clicks, and where do the valid clicks come from?

A user may click one ad at most ``limit`` (100) times per local calendar day
(UTC+08:00).  Clicks of a (user, ad, day) are taken in event-time order, ties
broken by arrival ``seq``; the first ``limit`` pass and the rest are dropped
as fraud, with one warning on the first dropped click.  A click delivered
twice (same values, new ``seq``) is two clicks.  Province and city are kept
exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import local_day, seconds_to_ts, utc_offset_seconds
from shoplens.operators.capping import first_rows, nth_row
from shoplens.operators.ranking import top_n
from shoplens.operators.sliding import sliding_counts
from shoplens.session import use_utc
from shoplens.sources.tables import read_table
from shoplens.sources.typed import typed_rows

CLICK_LIMIT = 100
LOCAL_OFFSET = "+08:00"
GROUP = ["user_id", "ad_id", "click_day"]
CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts", "click_day"]


def clicks_by_day(clicks: DataFrame, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Typed clicks with their local ``click_day``."""
    day = local_day(F.unix_seconds("ts"), utc_offset_seconds(tz))
    return clicks.withColumn("click_day", day)


def _click_order():
    return [F.col("ts").asc(), F.col("seq").asc()]


def cap_clicks(clicks: DataFrame, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Clicks passed by the cap: the first ``limit`` per user, ad and local day."""
    return first_rows(clicks_by_day(clicks, tz), GROUP, _click_order(), limit).select(*CLICK_COLUMNS)


def blacklist_warnings(clicks: DataFrame, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """One warning per user, ad and local day with more than ``limit`` clicks.

    The warning carries the time and ``seq`` of click ``limit + 1`` and the
    day's total clicks of the group.
    """
    by_day = clicks_by_day(clicks, tz)
    first_dropped = nth_row(by_day, GROUP, _click_order(), limit + 1).select(
        *GROUP, F.col("ts").alias("warn_ts"), F.col("seq").alias("warn_seq")
    )
    totals = by_day.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("day_clicks"))
    warned = first_dropped.join(totals, GROUP)
    message = F.format_string(
        "user %d clicked ad %d %d times on %s, over the daily limit of %d; further clicks are dropped",
        F.col("user_id"), F.col("ad_id"), F.col("day_clicks"), F.col("click_day").cast("string"), F.lit(limit),
    )
    return warned.select(*GROUP, "warn_ts", "warn_seq", "day_clicks", message.alias("message"))


def daily_click_counts(clicks: DataFrame, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Per user, ad and local day: clicks, passed, dropped, first and last time."""
    grouped = clicks_by_day(clicks, tz).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    passed = F.least(F.col("clicks"), F.lit(limit).cast("long"))
    return grouped.select(
        *GROUP, "clicks", passed.alias("passed"), (F.col("clicks") - passed).alias("dropped"), "first_ts", "last_ts"
    )


def read_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_rows(read_table(spark, tables_dir, "ad_clicks"), "ad_clicks")


def capped_ad_clicks(spark: SparkSession, tables_dir: str, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Clicks passed by the fraud cap (at most ``limit`` per user, ad and local day)."""
    use_utc(spark)
    return cap_clicks(read_clicks(spark, tables_dir), limit, tz)


def ad_blacklist_warnings(spark: SparkSession, tables_dir: str, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Warnings for users who click one ad more than ``limit`` times in a local day."""
    use_utc(spark)
    return blacklist_warnings(read_clicks(spark, tables_dir), limit, tz)


def run_click_cap(spark: SparkSession, tables_dir: str, out_dir: str, limit: int = CLICK_LIMIT,
                  tz: str = LOCAL_OFFSET) -> tuple[str, str]:
    """The click-cap job: passed clicks to the main output, warnings to an alert output."""
    use_utc(spark)
    clicks = read_clicks(spark, tables_dir)
    passed_path, alerts_path = f"{out_dir}/passed", f"{out_dir}/warnings"
    cap_clicks(clicks, limit, tz).write.mode("overwrite").parquet(passed_path)
    blacklist_warnings(clicks, limit, tz).write.mode("overwrite").parquet(alerts_path)
    return passed_path, alerts_path


def ad_click_daily_counts(spark: SparkSession, tables_dir: str, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Per user, ad and local day: clicks made, passed by the cap and dropped."""
    use_utc(spark)
    return daily_click_counts(read_clicks(spark, tables_dir), limit, tz)


def blacklist_daily_summary(spark: SparkSession, tables_dir: str, limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Per local day: clicks, clicks passed and dropped, blacklisted pairs and users."""
    use_utc(spark)
    daily = daily_click_counts(read_clicks(spark, tables_dir), limit, tz)
    over = F.col("clicks") > F.lit(limit)
    return daily.groupBy("click_day").agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum("passed").alias("passed_clicks"),
        F.sum("dropped").alias("dropped_clicks"),
        F.count_if(over).alias("blacklisted_pairs"),
        F.count_distinct(F.when(over, F.col("user_id"))).alias("blacklisted_users"),
    )


def count_province_clicks(passed: DataFrame, size: str = "1 day", slide: str = "5 seconds") -> DataFrame:
    """Passed clicks per province and sliding window (null province is its own group)."""
    return sliding_counts(passed, ["province"], "ts", size, slide, count_name="click_count")


def province_ad_clicks(spark: SparkSession, tables_dir: str, size: str = "1 day", slide: str = "5 seconds",
                       limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """Valid (capped) ad clicks per province in every 1-day window sliding by 5 seconds."""
    use_utc(spark)
    passed = cap_clicks(read_clicks(spark, tables_dir), limit, tz)
    return count_province_clicks(passed, size, slide).select("window_start", "window_end", "province", "click_count")


def top_provinces(spark: SparkSession, tables_dir: str, n: int = 5, size: str = "1 day", slide: str = "5 seconds",
                  limit: int = CLICK_LIMIT, tz: str = LOCAL_OFFSET) -> DataFrame:
    """The ``n`` provinces with most valid clicks in each sliding window (null left out)."""
    use_utc(spark)
    passed = cap_clicks(read_clicks(spark, tables_dir), limit, tz).where(F.col("province").isNotNull())
    counts = count_province_clicks(passed, size, slide)
    ranked = top_n(counts, ["window_end"], [F.col("click_count").desc(), F.col("province").asc()], n)
    return ranked.select("window_end", "rank", "province", "click_count")


# DuckDB statements stating each job's result, used by the tests.
_NUMBERED_SQL = """
WITH c AS (SELECT seq, user_id, ad_id, province, city, epoch_s,
                  make_timestamp(epoch_s * 1000000) AS ts,
                  make_timestamp((epoch_s + 28800) * 1000000)::DATE AS click_day
           FROM ad_clicks WHERE seq IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL),
     n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY epoch_s, seq) AS k,
                  count(*) OVER (PARTITION BY user_id, ad_id, click_day) AS day_clicks
           FROM c)
"""

CAPPED_AD_CLICKS_SQL = _NUMBERED_SQL + """
SELECT seq, user_id, ad_id, province, city, ts, click_day FROM n WHERE k <= 100
"""

AD_BLACKLIST_WARNINGS_SQL = _NUMBERED_SQL + """
SELECT user_id, ad_id, click_day, ts AS warn_ts, seq AS warn_seq, day_clicks::BIGINT AS day_clicks,
       printf('user %d clicked ad %d %d times on %s, over the daily limit of %d; further clicks are dropped',
              user_id, ad_id, day_clicks, CAST(click_day AS VARCHAR), 100) AS message
FROM n WHERE k = 101
"""

AD_CLICK_DAILY_COUNTS_SQL = _NUMBERED_SQL + """
SELECT user_id, ad_id, click_day, count(*)::BIGINT AS clicks, least(count(*), 100)::BIGINT AS passed,
       (count(*) - least(count(*), 100))::BIGINT AS dropped, min(ts) AS first_ts, max(ts) AS last_ts
FROM n GROUP BY user_id, ad_id, click_day
"""

BLACKLIST_DAILY_SUMMARY_SQL = f"""
WITH d AS ({AD_CLICK_DAILY_COUNTS_SQL})
SELECT click_day, sum(clicks)::BIGINT AS total_clicks, sum(passed)::BIGINT AS passed_clicks,
       sum(dropped)::BIGINT AS dropped_clicks, count(*) FILTER (WHERE clicks > 100)::BIGINT AS blacklisted_pairs,
       count(DISTINCT user_id) FILTER (WHERE clicks > 100)::BIGINT AS blacklisted_users
FROM d GROUP BY click_day
"""

PROVINCE_AD_CLICKS_SQL = _NUMBERED_SQL + """
, p AS (SELECT province, epoch_s - (((epoch_s % 5) + 5) % 5) AS b FROM n WHERE k <= 100),
  w AS (SELECT province, b + i * 5 AS e FROM p, range(1, 17281) g(i))
SELECT make_timestamp((e - 86400) * 1000000) AS window_start, make_timestamp(e * 1000000) AS window_end,
       province, count(*)::BIGINT AS click_count
FROM w GROUP BY e, province
"""

TOP_PROVINCES_SQL = f"""
WITH c AS ({PROVINCE_AD_CLICKS_SQL}),
     r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY click_count DESC, province) AS rank
           FROM c WHERE province IS NOT NULL)
SELECT window_end, rank::INTEGER AS rank, province, click_count FROM r WHERE rank <= 5
"""
