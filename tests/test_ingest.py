"""Loading raw lines and stored tables: DuckDB checks and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import ingest
from tests.oracle import assert_matches_sql

CASES = [
    (ingest.load_shop_actions, ingest.LOAD_SHOP_ACTIONS_SQL),
    (ingest.action_line_rejects, ingest.ACTION_LINE_REJECTS_SQL),
    (ingest.load_access_log, ingest.LOAD_ACCESS_LOG_SQL),
    (ingest.access_line_rejects, ingest.ACCESS_LINE_REJECTS_SQL),
    (ingest.load_ad_clicks, ingest.LOAD_AD_CLICKS_SQL),
    (ingest.load_login_events, ingest.LOAD_LOGIN_EVENTS_SQL),
    (ingest.load_order_events, ingest.LOAD_ORDER_EVENTS_SQL),
    (ingest.load_marketing_events, ingest.LOAD_MARKETING_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_loads_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) > 0


def test_load_counts_cover_every_line(spark, odd_dir, tmp_path):
    out = str(tmp_path / "actions")
    result = ingest.run_action_lines_load(spark, odd_dir, out)
    total = spark.read.parquet(f"{odd_dir}/action_lines.parquet").count()
    assert result.typed_rows + result.quarantined_rows == total
    assert result.quarantined_rows > 0
    quarantine = spark.read.parquet(result.quarantine_path)
    assert set(quarantine.columns) >= {"seq", "line", "reason"}
    # A rerun into the same folder replaces the earlier output.
    again = ingest.run_action_lines_load(spark, odd_dir, out)
    assert (again.typed_rows, again.quarantined_rows) == (result.typed_rows, result.quarantined_rows)
