"""The ranking of pages from a stream over several runs."""

from __future__ import annotations

from shoplens.plans import urls
from shoplens.streaming import traffic
from shoplens.streaming.runner import StreamFolder, late_rows, read_output, replay
from tests.test_sliding_top import log_lines, made_up_requests, sorted_rows


def test_top_urls_stream_over_restarts_keeps_windows_whole(spark, tmp_path):
    landing, folder = str(tmp_path / "access_lines.parquet"), StreamFolder(str(tmp_path / "run"))
    for first in (0, 100):
        log_lines(spark, made_up_requests(first, first + 100), landing)
        traffic.start_top_urls(spark, str(tmp_path), folder)
    log_lines(spark, made_up_requests(200, 300), landing)
    want = sorted_rows(urls.top_urls(spark, str(tmp_path)))
    log_lines(spark, [(300, 5, "/late")], landing)  # all its windows have closed
    replay(spark, folder, ["access_lines"], lambda: traffic.start_top_urls(spark, str(tmp_path), folder))
    assert sorted_rows(read_output(spark, folder, "top_urls").select("window_end", "rank", "url", "request_count")) == want
    assert [(r.late_ts.second, r.late_rows) for r in late_rows(spark, folder, "top_urls").collect()] == [(5, 1)]
