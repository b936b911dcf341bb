"""Streaming jobs equal their batch counterparts; restarts neither lose nor repeat."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shoplens.plans import items, ingest, urls, visitors
from shoplens.streaming import ingest as stream_ingest
from shoplens.streaming import traffic
from shoplens.streaming.runner import StreamFolder, read_output, replay


def _same(a, b):
    """Equal multisets of rows (compared inside Spark, nulls included)."""
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("stream_job,batch_job", [
    (traffic.page_views_stream, visitors.page_views),
    (traffic.unique_visitors_stream, visitors.unique_visitors),
    (traffic.top_items_stream, items.top_items),
], ids=["page_views", "unique_visitors", "top_items"])
def test_stream_equals_batch_on_whole_table(spark, sf001, stream_job, batch_job, tmp_path):
    _same(stream_job(spark, sf001, str(tmp_path / "run")), batch_job(spark, sf001))


def test_uv_upsert_equals_bitmap_job(spark, sf001, tmp_path):
    got = traffic.uv_window_upsert(spark, sf001, str(tmp_path / "run"))
    want = visitors.unique_visitors_bitmap(spark, sf001).select("window_end", "uv_count")
    _same(got, want)
    assert got.count() == got.select("window_end").distinct().count()


def test_top_urls_stream_equals_batch(spark, sf001, tmp_path):
    _same(traffic.top_urls_stream(spark, sf001, str(tmp_path / "run")), urls.top_urls(spark, sf001))


def land_parts(src_dir, name, dst_dir, parts, which):
    """Land slices ``which`` of a stored table as separate files, in event-time order.

    Slicing by event time means no row of a later file is behind the
    watermark of an earlier one, so a restarted stream must reproduce the
    batch result exactly.
    """
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("epoch_s")
    step = (table.num_rows + parts - 1) // parts
    for i in which:
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}-{i:04d}.parquet"))


def test_page_views_restart_without_loss_or_repeat(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    folder = StreamFolder(str(tmp_path / "run"))
    # The first run sees one file; the restarted run finds two more.
    land_parts(sf001, "shop_actions", str(landing), 3, [0])
    for q in traffic.start_page_views(spark, str(landing), folder):
        assert q.exception() is None
    land_parts(sf001, "shop_actions", str(landing), 3, [1, 2])
    replay(spark, folder, ["shop_actions"], lambda: traffic.start_page_views(spark, str(landing), folder))
    _same(read_output(spark, folder, "page_views"), visitors.page_views(spark, sf001))


def test_stream_loads_equal_batch_loads(spark, odd_dir, tmp_path):
    _same(stream_ingest.stream_order_events(spark, odd_dir, str(tmp_path / "a")),
          ingest.load_order_events(spark, odd_dir, str(tmp_path / "b")))
    _same(stream_ingest.stream_action_lines(spark, odd_dir, str(tmp_path / "c")),
          ingest.load_shop_actions(spark, odd_dir, str(tmp_path / "d")))
