"""Marketing channel counts and daily users."""

from __future__ import annotations

import pytest

from shoplens.plans import marketing
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (marketing.channel_counts, marketing.CHANNEL_COUNTS_SQL),
    (marketing.channel_daily_users, marketing.CHANNEL_DAILY_USERS_SQL),
], ids=["channel_counts", "channel_daily_users"])
def test_marketing_matches_sql(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sf001, sql) > 0


def test_daily_users_match_sql_on_odd_rows(spark, odd_dir):
    assert assert_matches_sql(marketing.channel_daily_users(spark, odd_dir), odd_dir,
                              marketing.CHANNEL_DAILY_USERS_SQL) > 0


def test_approx_daily_users_within_error(spark, odd_dir):
    est = {(r.day, r.channel): r.users_estimate for r in marketing.approx_channel_daily_users(spark, odd_dir).collect()}
    exact = {(r.day, r.channel): r.users for r in marketing.channel_daily_users(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(0.05 * n, 2)


def test_uninstall_dropped_null_kept(spark, tmp_path):
    rows = [("u1", "UNINSTALL", "store", 1_700_000_000_123), ("u2", None, "store", 1_700_000_000_456),
            ("u3", "uninstall", None, 1_700_000_000_789)]
    spark.createDataFrame(rows, "user_id string, behavior string, channel string, epoch_ms long") \
        .write.parquet(str(tmp_path / "marketing_events.parquet"))
    counts = marketing.channel_counts(spark, str(tmp_path))
    assert counts.count() == 2 * 17_280
    assert {(r.channel, r.behavior) for r in counts.select("channel", "behavior").distinct().collect()} == {
        ("store", None), (None, "uninstall")}
