"""Physical plans: no cross products, no row-at-a-time Python, pushdown to the scan."""

from __future__ import annotations

import pytest

from shoplens.plans import ads, items, lateness

# Scans per arrival-order block feed one small summary per block; only that
# summary is scanned in a single partition.
GLOBAL_SCANS = {lateness.late_ad_clicks, lateness.late_login_events, lateness.late_order_events}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(items.top_items(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan


def test_cap_limits_groups_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ads.capped_ad_clicks(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
