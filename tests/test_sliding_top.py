"""The leaders of sliding windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import sliding_top
from shoplens.operators.sliding_top import sliding_leaders
from shoplens.plans import urls


def log_lines(spark, rows, path):
    """Made-up log lines from (seq, second, url)."""
    start = dt.datetime(2025, 3, 3)
    lines = [(i, f"10.0.0.1 - - {start + dt.timedelta(seconds=s):%d/%m/%Y:%H:%M:%S} +0000 GET {url}") for i, s, url in rows]
    spark.createDataFrame(lines, "seq long, line string").coalesce(1).write.mode("append").parquet(path)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_requests(first, last):
    # Made-up traffic: many pages seen once, a few often, with ties and a pause.
    return [(i, i * 7 + (900 if i > 150 else 0), f"/p{i % 11 if i % 3 else i}") for i in range(first, last)]


def test_leaders_equal_ranked_counts_of_all_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sliding_top, "CELLS", 500)  # a few values at a time
    log_lines(spark, made_up_requests(0, 300), str(tmp_path / "access_lines.parquet"))
    reqs = urls.requests(spark, str(tmp_path))
    want = urls.rank_urls(urls.count_urls(reqs))
    assert sorted_rows(urls.top_urls(spark, str(tmp_path))) == sorted_rows(want)


def test_rows_between_the_steps_do_not_grow_with_the_values(spark):
    # Made-up case: one minute with 5,000 different pages.
    df = spark.range(5000).select(F.concat(F.lit("/p"), "id").alias("url"), F.timestamp_seconds(F.col("id") % 60).alias("ts"))
    found = sliding_leaders(df, "url", "ts", 5, "10 minutes", "5 seconds")
    windows = found.select("window_end").distinct().count()
    assert windows == 131 and found.count() <= windows * 5 * sliding_top.PARTS


def test_report_is_made_of_the_leaders_only(spark, tmp_path, capsys):
    log_lines(spark, made_up_requests(0, 60), str(tmp_path / "access_lines.parquet"))
    report = urls.top_urls_report(spark, str(tmp_path))
    report.explain()
    assert "FlatMapGroupsInPandas" in capsys.readouterr().out
    ranks = {(r.window_end, r.rank): f"NO{r.rank}:\turl={r.url}\tcount={r.request_count}" for r in urls.top_urls(spark, str(tmp_path)).collect()}
    for window_end, text in report.collect():
        lines = text.split("\n")[1:-1]
        assert lines == [ranks.pop((window_end, i)) for i in range(1, len(lines) + 1)]
    assert not ranks
