"""Which products are viewed most?

Product views are ``shop_actions`` rows whose behaviour is exactly ``'pv'``
(case and spaces matter; variants and nulls are other behaviours).  A row
delivered twice counts twice: the table has no event id to deduplicate on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import render_ranking
from shoplens.functions.time import hour_start, seconds_to_ts
from shoplens.operators.ranking import top_n
from shoplens.operators.sliding import sliding_counts
from shoplens.session import use_utc
from shoplens.sources.tables import read_table

VIEW = "pv"


def product_views(actions: DataFrame) -> DataFrame:
    """Rows that are page views, with their event time ``ts``."""
    return actions.where(F.col("behavior") == F.lit(VIEW)).withColumn("ts", seconds_to_ts(F.col("epoch_s")))


def count_item_views(views: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Views per item and sliding window."""
    return sliding_counts(views, ["item_id"], "ts", size, slide, count_name="view_count")


def rank_items(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items per window: count descending, then item id ascending."""
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rank", "item_id", "view_count")


def item_view_counts(spark: SparkSession, tables_dir: str, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Page views per item in every 1-hour window sliding by 5 minutes."""
    use_utc(spark)
    views = product_views(read_table(spark, tables_dir, "shop_actions"))
    return count_item_views(views, size, slide).select("window_start", "window_end", "item_id", "view_count")


def top_items(
    spark: SparkSession,
    tables_dir: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
) -> DataFrame:
    """Every ``slide``, the ``n`` most viewed items of the past ``size``."""
    use_utc(spark)
    views = product_views(read_table(spark, tables_dir, "shop_actions"))
    return rank_items(count_item_views(views, size, slide), n)


def ranking_report(ranked: DataFrame, key: str, count: str, key_label: str) -> DataFrame:
    """One text block per window from ranked rows ``window_end, rank, key, count``."""
    return ranked.groupBy("window_end").agg(
        render_ranking(
            F.col("window_end"),
            F.collect_list(F.struct(F.col("rank"), F.col(key).alias("key"), F.col(count).alias("count"))),
            key_label,
        ).alias("report")
    )


def top_items_report(
    spark: SparkSession,
    tables_dir: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
) -> DataFrame:
    """The top-item ranking of each window rendered as one text block."""
    return ranking_report(top_items(spark, tables_dir, n, size, slide), "item_id", "view_count", "item_id")


def print_report(report: DataFrame) -> None:
    """Print report blocks in window order (for operators watching a console).

    Rows are streamed to the driver one partition at a time, so the report
    never has to fit in driver memory at once.
    """
    for row in report.orderBy("window_end").select("report").toLocalIterator():
        print(row["report"])


def top_categories(
    spark: SparkSession,
    tables_dir: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
) -> DataFrame:
    """Every ``slide``, the ``n`` most viewed product categories of the past ``size``."""
    use_utc(spark)
    views = product_views(read_table(spark, tables_dir, "shop_actions")).where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id"], "ts", size, slide, count_name="view_count")
    ranked = top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("category_id").asc()], n)
    return ranked.select("window_end", "rank", "category_id", "view_count")


def item_hourly_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and clock hour: page views and distinct viewing users."""
    use_utc(spark)
    views = read_table(spark, tables_dir, "shop_actions").where(F.col("behavior") == F.lit(VIEW))
    return (
        views.groupBy(hour_start(F.col("epoch_s")).alias("window_start"), "item_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    )


def behavior_mix_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per clock hour and exact behaviour value, malformed values included."""
    use_utc(spark)
    actions = read_table(spark, tables_dir, "shop_actions")
    return (
        actions.groupBy(hour_start(F.col("epoch_s")).alias("window_start"), "behavior")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"))
    )


def item_conversion_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and clock hour: views, carts, favourites, buys and the view-to-buy ratio.

    Behaviours are compared exactly (``'pv'``, ``'cart'``, ``'fav'``,
    ``'buy'``); variants count in none of the columns.  The ratio is null for
    an hour without views.
    """
    use_utc(spark)
    actions = read_table(spark, tables_dir, "shop_actions")
    counts = actions.groupBy(hour_start(F.col("epoch_s")).alias("window_start"), "item_id").agg(
        F.count_if(F.col("behavior") == F.lit(VIEW)).alias("views"),
        F.count_if(F.col("behavior") == F.lit("cart")).alias("carts"),
        F.count_if(F.col("behavior") == F.lit("fav")).alias("favs"),
        F.count_if(F.col("behavior") == F.lit("buy")).alias("buys"),
    ).where("views + carts + favs + buys > 0")
    ratio = F.when(F.col("views") > 0, F.round(F.col("buys") / F.col("views"), 6))
    return counts.withColumn("buy_rate", ratio)


# DuckDB statements stating each job's result over the raw tables, used by the
# tests as an independent check.  A sliding window is expanded the direct way:
# a row at second t is in the windows ending at (floor(t / slide) + i) * slide.
ITEM_VIEW_COUNTS_SQL = """
WITH v AS (SELECT item_id, epoch_s - (((epoch_s % 300) + 300) % 300) AS b
           FROM shop_actions WHERE behavior = 'pv'),
     w AS (SELECT item_id, b + i * 300 AS e FROM v, range(1, 13) r(i))
SELECT make_timestamp((e - 3600) * 1000000) AS window_start,
       make_timestamp(e * 1000000) AS window_end,
       item_id, count(*)::BIGINT AS view_count
FROM w GROUP BY item_id, e
"""

TOP_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL}),
     r AS (SELECT window_end, item_id, view_count,
                  row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
           FROM c)
SELECT window_end, rank::INTEGER AS rank, item_id, view_count FROM r WHERE rank <= 5
"""

TOP_ITEMS_REPORT_SQL = f"""
WITH r AS ({TOP_ITEMS_SQL})
SELECT window_end,
       'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('NO' || rank || ':' || chr(9) || 'item_id=' || item_id || chr(9) || 'count=' || view_count,
                     chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 24) AS report
FROM r GROUP BY window_end
"""

TOP_CATEGORIES_SQL = """
WITH v AS (SELECT category_id, epoch_s - (((epoch_s % 300) + 300) % 300) AS b
           FROM shop_actions WHERE behavior = 'pv' AND category_id IS NOT NULL),
     c AS (SELECT category_id, b + i * 300 AS e, count(*) AS view_count
           FROM v, range(1, 13) r(i) GROUP BY category_id, b + i * 300),
     r AS (SELECT e, category_id, view_count,
                  row_number() OVER (PARTITION BY e ORDER BY view_count DESC, category_id) AS rank
           FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, rank::INTEGER AS rank, category_id,
       view_count::BIGINT AS view_count
FROM r WHERE rank <= 5
"""

ITEM_HOURLY_VIEWERS_SQL = """
SELECT make_timestamp((epoch_s - (((epoch_s % 3600) + 3600) % 3600)) * 1000000) AS window_start,
       item_id, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS viewers
FROM shop_actions WHERE behavior = 'pv' GROUP BY 1, 2
"""

BEHAVIOR_MIX_HOURLY_SQL = """
SELECT make_timestamp((epoch_s - (((epoch_s % 3600) + 3600) % 3600)) * 1000000) AS window_start,
       behavior, count(*)::BIGINT AS actions, count(DISTINCT user_id)::BIGINT AS users
FROM shop_actions GROUP BY 1, 2
"""

ITEM_CONVERSION_HOURLY_SQL = """
WITH c AS (SELECT make_timestamp((epoch_s - (((epoch_s % 3600) + 3600) % 3600)) * 1000000) AS window_start, item_id,
                  count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS views,
                  count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS carts,
                  count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS favs,
                  count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buys
           FROM shop_actions GROUP BY 1, 2)
SELECT *, CASE WHEN views > 0 THEN round(buys / views, 6) END AS buy_rate
FROM c WHERE views + carts + favs + buys > 0
"""
