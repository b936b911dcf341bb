"""URL counts and rankings from the raw access log."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shoplens.operators.sketches import frequent_items
from shoplens.plans import urls
from tests.oracle import assert_matches_sql, duck

CASES = [
    (urls.url_counts, urls.URL_COUNTS_SQL),
    (urls.top_urls, urls.TOP_URLS_SQL),
    (urls.top_urls_report, urls.TOP_URLS_REPORT_SQL),
    (urls.hourly_access_summary, urls.HOURLY_ACCESS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_urls_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) > 0


def _check_heavy_hitters(result_rows, exact_rows, n=5):
    exact = defaultdict(dict)
    for hour, url, count in exact_rows:
        exact[hour][url] = count
    got = defaultdict(dict)
    for hour, url, est in result_rows:
        got[hour][url] = est
    assert set(got) == set(exact)
    for hour, counts in exact.items():
        total = sum(counts.values())
        assert len(got[hour]) <= n
        for url, est in got[hour].items():
            assert abs(est - counts[url]) <= 0.01 * total
        fifth = sorted(counts.values(), reverse=True)[min(n, len(counts)) - 1]
        for url, count in counts.items():
            if count > fifth + 0.02 * total:
                assert url in got[hour]


def test_approx_top_urls_within_stated_error(spark, odd_dir):
    result = [(r.window_start, r.url, r.est_count) for r in urls.approx_top_urls(spark, odd_dir).collect()]
    import datetime as dt
    exact = duck(odd_dir).execute(urls.HOURLY_URL_COUNTS_SQL).fetchall()
    exact = [(dt.datetime.fromtimestamp(h, dt.timezone.utc).replace(tzinfo=None), u, c) for h, u, c in exact]
    _check_heavy_hitters(result, exact)


def test_frequent_items_bound_with_tiny_capacity(spark):
    # Skewed made-up stream over many partitions: two hot items and a long tail.
    rows = [(0, "hot") for _ in range(300)] + [(0, "warm") for _ in range(120)] + [(0, f"t{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "g long, item string").repartition(7)
    capacity = 9
    est = {r.item: r.est_count for r in frequent_items(df, "g", "item", capacity).collect()}
    true = {"hot": 300, "warm": 120}
    bound = len(rows) / (capacity + 1)
    for item, count in true.items():
        assert item in est and count - bound <= est[item] <= count
    assert all(v <= 1 for k, v in est.items() if k.startswith("t"))
