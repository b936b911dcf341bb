"""Ad-click fraud cap, warnings and province counts."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import ads
from tests.oracle import assert_matches_sql

CASES = [
    (ads.capped_ad_clicks, ads.CAPPED_AD_CLICKS_SQL),
    (ads.ad_blacklist_warnings, ads.AD_BLACKLIST_WARNINGS_SQL),
    (ads.ad_click_daily_counts, ads.AD_CLICK_DAILY_COUNTS_SQL),
    (ads.blacklist_daily_summary, ads.BLACKLIST_DAILY_SUMMARY_SQL),
]
# A click falls in 17,280 one-day windows, so these run on the smallest tables.
SLIDING_CASES = [
    (ads.province_ad_clicks, ads.PROVINCE_AD_CLICKS_SQL),
    (ads.top_provinces, ads.TOP_PROVINCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ads_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) >= 0


@pytest.mark.parametrize("job,sql", SLIDING_CASES, ids=[c[0].__name__ for c in SLIDING_CASES])
def test_sliding_ads_match_sql(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sf001, sql) > 0


CLICK_SCHEMA = "seq long, user_id long, ad_id long, province string, city string, epoch_s long"


def _clicks(spark, tmp_path, rows):
    spark.createDataFrame(rows, CLICK_SCHEMA).write.parquet(str(tmp_path / "ad_clicks.parquet"))
    return str(tmp_path)


def test_cap_boundaries(spark, tmp_path):
    base = 1_700_000_000 - (1_700_000_000 % 86_400) + 8 * 3_600  # 08:00 UTC, 16:00 local
    rows = []
    seq = 0
    # User 1, ad 10: exactly 100 clicks, no warning.
    for i in range(100):
        rows.append((seq := seq + 1, 1, 10, "north", "a", base + i))
    # User 2, ad 10: 103 clicks with equal times, ordered by seq; two ads.
    for i in range(103):
        rows.append((seq := seq + 1, 2, 10, "north", None, base))
    rows.append((seq := seq + 1, 2, 11, None, "b", base))
    # User 3: 101 clicks across local midnight (16:00 UTC); the count restarts.
    midnight = base + 8 * 3_600
    for i in range(60):
        rows.append((seq := seq + 1, 3, 10, "south", "c", midnight - 60 + i))
    for i in range(41):
        rows.append((seq := seq + 1, 3, 10, "south", "c", midnight + i))
    d = _clicks(spark, tmp_path, rows)
    warnings = ads.ad_blacklist_warnings(spark, d).collect()
    assert [(w.user_id, w.ad_id, w.day_clicks, w.warn_seq) for w in warnings] == [(2, 10, 103, 100 + 101)]
    passed = ads.capped_ad_clicks(spark, d)
    assert passed.count() == 100 + 100 + 1 + 101
    by_user = {r.user_id: r["count"] for r in passed.groupBy("user_id").count().collect()}
    assert by_user == {1: 100, 2: 101, 3: 101}
    days = {r.click_day for r in passed.where("user_id = 3").select("click_day").distinct().collect()}
    assert len(days) == 2
    summary = ads.blacklist_daily_summary(spark, d).collect()
    assert sum(r.dropped_clicks for r in summary) == 3
    assert sum(r.blacklisted_pairs for r in summary) == 1


def test_province_counts_single_click_fills_a_day_of_windows(spark, tmp_path):
    d = _clicks(spark, tmp_path, [(1, 1, 1, "Sélvane", None, 1_700_000_002)])
    counts = ads.province_ad_clicks(spark, d)
    assert counts.count() == 17_280
    first = counts.orderBy("window_end").first()
    assert first.window_end == dt.datetime(2023, 11, 14, 22, 13, 25)
    assert first.click_count == 1
