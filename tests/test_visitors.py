"""Page views and unique visitors: DuckDB checks, hash vectors and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.hashing import bitmap_offset
from shoplens.plans import visitors
from tests.oracle import assert_matches_sql, duck

CASES = [
    (visitors.page_views, visitors.PAGE_VIEWS_SQL),
    (visitors.page_views_salted, visitors.PAGE_VIEWS_SQL),
    (visitors.unique_visitors, visitors.UNIQUE_VISITORS_SQL),
    (visitors.unique_visitors_bitmap, visitors.UNIQUE_VISITORS_BITMAP_SQL),
    (visitors.hourly_traffic_summary, visitors.HOURLY_TRAFFIC_SUMMARY_SQL),
    (visitors.running_unique_visitors, visitors.RUNNING_UNIQUE_VISITORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_visitors_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) > 0


def test_hash_vectors(spark):
    rows = spark.createDataFrame(
        [(0,), (-5,), (543462,), (9223372036854775807,), (1386072,), (3000800,)], "u long"
    ).select("u", bitmap_offset(F.col("u")).alias("o")).collect()
    got = {r.u: r.o for r in rows}
    assert got == {0: 48, -5: 2798, 543462: 398203944, 9223372036854775807: 206843804,
                   1386072: 506989027, 3000800: 506989027}


def test_collision_pair_counts_once_in_bitmap(spark, tmp_path):
    # Two users whose offsets collide, viewing in the same hour.
    rows = [(1386072, 1, 1, "pv", 1_700_000_000), (3000800, 2, 1, "pv", 1_700_000_001)]
    spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long") \
        .write.parquet(str(tmp_path / "shop_actions.parquet"))
    exact = visitors.unique_visitors(spark, str(tmp_path)).collect()[0].uv_count
    bitmap = visitors.unique_visitors_bitmap(spark, str(tmp_path)).collect()[0].uv_count
    collisions = visitors.bitmap_offset_collisions(spark, str(tmp_path)).collect()
    assert (exact, bitmap) == (2, 1)
    assert [(r.bit_offset, r.user_count, list(r.user_ids)) for r in collisions] == [(506989027, 2, [1386072, 3000800])]


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_salted_equals_plain_for_any_bucket_count(spark, sf001, buckets):
    plain = sorted(visitors.page_views(spark, sf001).collect())
    salted = sorted(visitors.page_views_salted(spark, sf001, buckets).collect())
    assert plain == salted


def test_approx_unique_visitors_within_error(spark, odd_dir):
    est = {r.window_start: r.uv_estimate for r in visitors.approx_unique_visitors(spark, odd_dir).collect()}
    exact = {r.window_start: r.uv_count for r in visitors.unique_visitors(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= max(0.05 * n, 2)


def test_collisions_match_sql(spark, odd_dir):
    got = sorted((r.bit_offset, r.user_count, tuple(r.user_ids))
                 for r in visitors.bitmap_offset_collisions(spark, odd_dir).collect())
    want = sorted((a, b, tuple(c)) for a, b, c in duck(odd_dir).execute(visitors.BITMAP_OFFSET_COLLISIONS_SQL).fetchall())
    assert got == want


def test_running_count_ends_at_bitmap_count(spark, odd_dir):
    running = visitors.running_unique_visitors(spark, odd_dir)
    last = running.groupBy("window_end").agg(F.max_by("uv_count", "at_ts").alias("uv_count"))
    bitmap = visitors.unique_visitors_bitmap(spark, odd_dir).select("window_end", "uv_count")
    assert sorted(last.collect()) == sorted(bitmap.collect())
