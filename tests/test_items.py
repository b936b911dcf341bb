"""Item view counts and rankings, checked against DuckDB on stored tables."""

from __future__ import annotations

import pytest

from shoplens.plans import items
from tests.oracle import assert_matches_sql

CASES = [
    (items.item_view_counts, items.ITEM_VIEW_COUNTS_SQL),
    (items.top_items, items.TOP_ITEMS_SQL),
    (items.top_items_report, items.TOP_ITEMS_REPORT_SQL),
    (items.top_categories, items.TOP_CATEGORIES_SQL),
    (items.item_hourly_viewers, items.ITEM_HOURLY_VIEWERS_SQL),
    (items.behavior_mix_hourly, items.BEHAVIOR_MIX_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_items_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_items_match_sql_at_small_scale(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sf001, sql) > 0


def test_item_conversion_matches_sql(spark, odd_dir):
    assert assert_matches_sql(items.item_conversion_hourly(spark, odd_dir), odd_dir,
                              items.ITEM_CONVERSION_HOURLY_SQL) > 0
