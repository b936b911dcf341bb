"""Which pages of the web shop are requested most?

Requests are the access-log lines that parse (see ``sources.lines``); every
method counts and URLs are compared exactly, so case, query string and a
trailing slash make different URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import floor_multiple
from shoplens.operators.ranking import top_n
from shoplens.operators.sketches import frequent_items
from shoplens.operators.sliding import sliding_counts
from shoplens.operators.sliding_top import sliding_leaders
from shoplens.plans.items import ranking_report
from shoplens.session import use_utc
from shoplens.sources.lines import ACCESS_COLUMNS, good_rows, parse_access_lines
from shoplens.sources.tables import read_table


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests of the raw access log (bad lines left out)."""
    return good_rows(parse_access_lines(read_table(spark, tables_dir, "access_lines")), ACCESS_COLUMNS)


def count_urls(reqs: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Requests per URL and sliding window."""
    return sliding_counts(reqs, ["url"], "ts", size, slide, count_name="request_count")


def rank_urls(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` URLs per window: count descending, then URL ascending."""
    ranked = top_n(counts, ["window_end"], [F.col("request_count").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "rank", "url", "request_count")


def url_counts(spark: SparkSession, tables_dir: str, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Requests per raw URL in every 10-minute window sliding by 5 seconds."""
    use_utc(spark)
    return count_urls(requests(spark, tables_dir), size, slide).select("window_end", "url", "request_count")


def top_urls(
    spark: SparkSession,
    tables_dir: str,
    n: int = 5,
    size: str = "10 minutes",
    slide: str = "5 seconds",
) -> DataFrame:
    """Every ``slide``, the ``n`` most requested URLs of the past ``size``."""
    use_utc(spark)
    leaders = sliding_leaders(requests(spark, tables_dir), "url", "ts", n, size, slide, count_name="request_count")
    return rank_urls(leaders, n)


def top_urls_report(
    spark: SparkSession,
    tables_dir: str,
    n: int = 5,
    size: str = "10 minutes",
    slide: str = "5 seconds",
) -> DataFrame:
    """The top-URL ranking of each window rendered as one text block."""
    return ranking_report(top_urls(spark, tables_dir, n, size, slide), "url", "request_count", "url")


def hourly_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour: requests, GET requests, distinct client IPs and URLs."""
    use_utc(spark)
    reqs = requests(spark, tables_dir)
    hour = F.timestamp_seconds(floor_multiple(F.unix_seconds("ts"), 3_600))
    return reqs.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("method") == F.lit("GET")).alias("get_requests"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def approx_top_urls(spark: SparkSession, tables_dir: str, n: int = 5, capacity: int = 200) -> DataFrame:
    """Per clock hour, the ``n`` most requested URLs found with bounded memory.

    Counts come from Misra-Gries summaries of ``capacity`` counters per
    hour, so an estimate is at most ``N / (capacity + 1)`` below the true
    count (``N`` = the hour's requests); with the default that is under 1%.
    """
    use_utc(spark)
    reqs = requests(spark, tables_dir).select(floor_multiple(F.unix_seconds("ts"), 3_600).alias("hour"), "url")
    heavy = frequent_items(reqs, "hour", "url", capacity)
    ranked = top_n(heavy, ["hour"], [F.col("est_count").desc(), F.col("url").asc()], n)
    return ranked.select(F.timestamp_seconds("hour").alias("window_start"), "url", "est_count")


# DuckDB statements stating each job's result, used by the tests.
_REQUESTS_SQL = """
WITH s AS (SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS k FROM access_lines),
     t AS (SELECT len(k) AS n, k[1] AS ip, k[4] AS stamp, k[6] AS method, k[7] AS url FROM s),
     q AS (SELECT ip, method, url,
                  CASE WHEN regexp_full_match(stamp, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN epoch(try_strptime(stamp, '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS t
           FROM t WHERE n >= 7)
SELECT ip, method, url, t FROM q WHERE t IS NOT NULL
"""

URL_COUNTS_SQL = f"""
WITH r AS ({_REQUESTS_SQL}),
     w AS (SELECT url, t - (((t % 5) + 5) % 5) + i * 5 AS e FROM r, range(1, 121) g(i))
SELECT make_timestamp(e * 1000000) AS window_end, url, count(*)::BIGINT AS request_count FROM w GROUP BY e, url
"""

TOP_URLS_SQL = f"""
WITH c AS ({URL_COUNTS_SQL}),
     r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY request_count DESC, url) AS rank FROM c)
SELECT window_end, rank::INTEGER AS rank, url, request_count FROM r WHERE rank <= 5
"""

TOP_URLS_REPORT_SQL = f"""
WITH r AS ({TOP_URLS_SQL})
SELECT window_end,
       'window_end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('NO' || rank || ':' || chr(9) || 'url=' || url || chr(9) || 'count=' || request_count,
                     chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 24) AS report
FROM r GROUP BY window_end
"""

HOURLY_ACCESS_SUMMARY_SQL = f"""
WITH r AS ({_REQUESTS_SQL})
SELECT make_timestamp((t - (((t % 3600) + 3600) % 3600)) * 1000000) AS window_start,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE method = 'GET')::BIGINT AS get_requests,
       count(DISTINCT ip)::BIGINT AS distinct_ips, count(DISTINCT url)::BIGINT AS distinct_urls
FROM r GROUP BY 1
"""

# Exact hourly URL counts, against which the approximate ranking is judged.
HOURLY_URL_COUNTS_SQL = f"""
WITH r AS ({_REQUESTS_SQL})
SELECT t - (((t % 3600) + 3600) % 3600) AS hour, url, count(*)::BIGINT AS n FROM r GROUP BY 1, 2
"""
