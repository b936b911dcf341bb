"""How much traffic does the shop get per hour?

Page views (PV) and unique visitors (UV) per epoch-aligned clock hour, from
``shop_actions`` rows whose behaviour is exactly ``'pv'``.  Unique visitors
come in three forms:

* exact: distinct user ids (``count_distinct``, which Spark plans as a
  distributed de-duplication, so a hot hour is spread over many tasks);
* bitmap: distinct offsets of one polynomial hash in a 2^29-bit bitmap, so
  the state per hour is bounded.  Spark's bitmap aggregates keep one
  32,768-bit chunk per (hour, chunk) group, merged map-side, so no task holds
  a whole 64 MiB bitmap;
* estimate: HyperLogLog++ with a fixed number of registers per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import DEFAULT_BITS, bitmap_offset
from shoplens.functions.time import floor_multiple
from shoplens.session import use_utc
from shoplens.sources.tables import read_table

VIEW = "pv"
HOUR = 3_600


def page_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View rows with ``hour``, the start of their clock hour in epoch seconds."""
    actions = read_table(spark, tables_dir, "shop_actions")
    return actions.where(F.col("behavior") == F.lit(VIEW)).withColumn(
        "hour", floor_multiple(F.col("epoch_s"), HOUR)
    )


def _bounds(hour: Column) -> list[Column]:
    return [
        F.timestamp_seconds(hour).alias("window_start"),
        F.timestamp_seconds(hour + F.lit(HOUR)).alias("window_end"),
    ]


def count_page_views(views: DataFrame) -> DataFrame:
    """Views per hour: ``hour, pv_count``."""
    return views.groupBy("hour").agg(F.count(F.lit(1)).alias("pv_count"))


def count_page_views_salted(views: DataFrame, buckets: int = 16) -> DataFrame:
    """Views per hour in two phases: per hour and hash bucket, then per hour.

    The first phase shuffles on (hour, bucket), so one busy hour is spread
    over ``buckets`` reducers; the second sums at most ``buckets`` rows per
    hour.  The bucket is a hash of the row's values, so a retried task puts
    every row in the same bucket again.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    bucket = F.pmod(F.xxhash64("user_id", "item_id", "category_id", "epoch_s"), F.lit(buckets))
    per_bucket = views.groupBy("hour", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("hour").agg(F.sum("n").cast("long").alias("pv_count"))


def count_unique_visitors(views: DataFrame) -> DataFrame:
    """Exact distinct viewing users per hour: ``hour, uv_count``."""
    return views.groupBy("hour").agg(F.count_distinct("user_id").alias("uv_count"))


def count_bitmap_visitors(views: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct bitmap offsets of the viewing users per hour: ``hour, uv_count``."""
    offsets = views.select("hour", bitmap_offset(F.col("user_id"), bits).alias("offset"))
    chunks = offsets.groupBy("hour", F.bitmap_bucket_number("offset").alias("chunk")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("n")
    )
    return chunks.groupBy("hour").agg(F.sum("n").cast("long").alias("uv_count"))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per clock hour."""
    use_utc(spark)
    counts = count_page_views(page_view_rows(spark, tables_dir))
    return counts.select(*_bounds(F.col("hour")), "pv_count")


def page_views_salted(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Page views per clock hour, aggregated in two salted phases."""
    use_utc(spark)
    counts = count_page_views_salted(page_view_rows(spark, tables_dir), buckets)
    return counts.select(*_bounds(F.col("hour")), "pv_count")


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct viewing users per clock hour."""
    use_utc(spark)
    counts = count_unique_visitors(page_view_rows(spark, tables_dir))
    return counts.select(*_bounds(F.col("hour")), "uv_count")


def unique_visitors_bitmap(spark: SparkSession, tables_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Hourly unique visitors as distinct offsets of the bitmap hash."""
    use_utc(spark)
    counts = count_bitmap_visitors(page_view_rows(spark, tables_dir), bits)
    return counts.select(*_bounds(F.col("hour")), "uv_count")


def hourly_traffic_summary(spark: SparkSession, tables_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Per hour: views, exact visitors, bitmap visitors and the bitmap's undercount."""
    use_utc(spark)
    views = page_view_rows(spark, tables_dir)
    exact = views.groupBy("hour").agg(
        F.count(F.lit(1)).alias("pv_count"), F.count_distinct("user_id").alias("uv_exact")
    )
    bitmap = count_bitmap_visitors(views, bits).withColumnRenamed("uv_count", "uv_bitmap")
    return exact.join(bitmap, "hour").select(
        F.timestamp_seconds("hour").alias("window_start"),
        "pv_count",
        "uv_exact",
        "uv_bitmap",
        (F.col("uv_exact") - F.col("uv_bitmap")).alias("undercount"),
    )


def approx_unique_visitors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hourly unique visitors estimated by HyperLogLog++ (relative std. error ``rsd``).

    The estimate is deterministic for a given input and needs a fixed
    number of registers per hour, however many users view.
    """
    use_utc(spark)
    views = page_view_rows(spark, tables_dir)
    return views.groupBy("hour").agg(F.approx_count_distinct("user_id", rsd).alias("uv_estimate")).select(
        F.timestamp_seconds("hour").alias("window_start"), "uv_estimate"
    )


def running_unique_visitors(spark: SparkSession, tables_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Bitmap unique visitors of each hour as it fills, one row per second with views.

    An offset is new at the first second it is seen in the hour; the count at
    second ``s`` is the running total of new offsets up to ``s``.  The running
    sum is partitioned by hour, which holds at most 3,600 seconds.  The
    streaming form is ``streaming.traffic.start_uv_upsert``: it updates each
    hour's count in every micro-batch that brings new offsets.
    """
    use_utc(spark)
    views = page_view_rows(spark, tables_dir).select(
        "hour", "epoch_s", bitmap_offset(F.col("user_id"), bits).alias("offset")
    )
    first_seen = views.groupBy("hour", "offset").agg(F.min("epoch_s").alias("epoch_s"))
    new_per_second = first_seen.groupBy("hour", "epoch_s").agg(F.count(F.lit(1)).alias("new"))
    seconds = views.select("hour", "epoch_s").distinct().withColumn("new", F.lit(0).cast("long"))
    per_second = new_per_second.unionByName(seconds).groupBy("hour", "epoch_s").agg(F.sum("new").alias("new"))
    order = Window.partitionBy("hour").orderBy("epoch_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_second.select(
        F.timestamp_seconds(F.col("hour") + F.lit(HOUR)).alias("window_end"),
        F.timestamp_seconds("epoch_s").alias("at_ts"),
        F.sum("new").over(order).cast("long").alias("uv_count"),
    )


def bitmap_offset_collisions(spark: SparkSession, tables_dir: str, bits: int = DEFAULT_BITS) -> DataFrame:
    """Bitmap offsets shared by two or more viewing users, with those users."""
    users = page_view_rows(spark, tables_dir).select("user_id").distinct()
    by_offset = users.groupBy(bitmap_offset(F.col("user_id"), bits).alias("bit_offset")).agg(
        F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    return by_offset.where(F.col("user_count") >= 2)


# DuckDB statements stating each job's result, used by the tests.
_HOUR_SQL = "(epoch_s - (((epoch_s % 3600) + 3600) % 3600))"
_OFFSET_SQL = (
    "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT), "
    "lambda a, c: (a * 61 + c) % 536870912)"
)

PAGE_VIEWS_SQL = f"""
SELECT make_timestamp({_HOUR_SQL} * 1000000) AS window_start,
       make_timestamp(({_HOUR_SQL} + 3600) * 1000000) AS window_end,
       count(*)::BIGINT AS pv_count
FROM shop_actions WHERE behavior = 'pv' GROUP BY {_HOUR_SQL}
"""

UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp({_HOUR_SQL} * 1000000) AS window_start,
       make_timestamp(({_HOUR_SQL} + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS uv_count
FROM shop_actions WHERE behavior = 'pv' GROUP BY {_HOUR_SQL}
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT make_timestamp({_HOUR_SQL} * 1000000) AS window_start,
       make_timestamp(({_HOUR_SQL} + 3600) * 1000000) AS window_end,
       count(DISTINCT {_OFFSET_SQL})::BIGINT AS uv_count
FROM shop_actions WHERE behavior = 'pv' GROUP BY {_HOUR_SQL}
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT make_timestamp({_HOUR_SQL} * 1000000) AS window_start,
       count(*)::BIGINT AS pv_count,
       count(DISTINCT user_id)::BIGINT AS uv_exact,
       count(DISTINCT {_OFFSET_SQL})::BIGINT AS uv_bitmap,
       (count(DISTINCT user_id) - count(DISTINCT {_OFFSET_SQL}))::BIGINT AS undercount
FROM shop_actions WHERE behavior = 'pv' GROUP BY {_HOUR_SQL}
"""

UV_WINDOW_UPSERT_SQL = f"""
SELECT make_timestamp(({_HOUR_SQL} + 3600) * 1000000) AS window_end, count(DISTINCT {_OFFSET_SQL})::BIGINT AS uv_count
FROM shop_actions WHERE behavior = 'pv' GROUP BY {_HOUR_SQL}
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH v AS (SELECT {_HOUR_SQL} AS h, epoch_s, {_OFFSET_SQL} AS o FROM shop_actions WHERE behavior = 'pv'),
     s AS (SELECT DISTINCT h, epoch_s FROM v)
SELECT make_timestamp((s.h + 3600) * 1000000) AS window_end,
       make_timestamp(s.epoch_s * 1000000) AS at_ts,
       (SELECT count(DISTINCT o) FROM v WHERE v.h = s.h AND v.epoch_s <= s.epoch_s)::BIGINT AS uv_count
FROM s
"""

BITMAP_OFFSET_COLLISIONS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_actions WHERE behavior = 'pv')
SELECT {_OFFSET_SQL} AS bit_offset, count(*)::BIGINT AS user_count, list_sort(list(user_id)) AS user_ids
FROM u GROUP BY 1 HAVING count(*) >= 2
"""
