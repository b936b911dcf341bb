"""Rows used by a streaming job and its late rows add up to the rows read."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.streaming import detectors, traffic
from shoplens.streaming.lateness import read_drops, start_drop_report
from shoplens.streaming.runner import StreamFolder, late_rows, read_output, replay


def land_in_parts(source, landing, table, parts):
    """Write the table as files in stored order, to be read one by one."""
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        path = str(landing / f"{table}-{i:04d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("table,job,output,start", [
    ("shop_actions", "page_views_stream", "page_views", traffic.start_page_views),
    ("ad_clicks", "ad_click_cap_stream", "clicks", detectors.start_click_cap),
], ids=["page views", "click cap"])
def test_used_and_late_rows_are_all_rows(spark, sf001, tmp_path, table, job, output, start):
    landing = tmp_path / "landing"
    landing.mkdir()
    land_in_parts(sf001, landing, table, 6)
    folder = StreamFolder(str(tmp_path / "run"))
    replay(spark, folder, [table], lambda: start(spark, str(landing), folder, max_files_per_trigger=1))
    used, late = read_output(spark, folder, output), late_rows(spark, folder, output)
    missed = late.agg(F.sum("late_rows")).first()[0]
    read = spark.read.parquet(str(landing))
    if table == "shop_actions":
        counted = used.agg(F.sum("pv_count")).first()[0]
        read = read.where("behavior = 'pv'")
    else:  # clicks passed, and those over the limit
        counted = used.where("kind = 'pass'").count() + (used.where("kind = 'warn'").agg(F.sum(F.col("day_clicks") - 100)).first()[0] or 0)
    assert missed > 0
    assert counted + missed == read.count()

    start_drop_report(spark, str(landing), folder, table)
    report = read_drops(spark, folder, table).where(F.col("job") == job)
    assert report.count() == missed
    if table == "ad_clicks":
        assert {r.seq for r in report.collect()} == {r.late_seq for r in late.collect()}


def test_fails_behind_the_watermark_are_reported(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land_in_parts(sf001, landing, "login_events", 4)
    folder = StreamFolder(str(tmp_path / "run"))
    replay(spark, folder, ["login_events"], lambda: detectors.start_fail_pairs(spark, str(landing), folder, max_files_per_trigger=1))
    start_drop_report(spark, str(landing), folder, "login_events")
    report = read_drops(spark, folder, "login_events").where("job = 'login_fail_pairs_stream'")
    assert sorted(r.seq for r in report.collect()) == sorted(r.late_seq for r in late_rows(spark, folder, "pairs").collect())
