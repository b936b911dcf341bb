"""Streaming detectors equal the batch jobs when the table arrives as one input."""

from __future__ import annotations

import pytest

from shoplens.plans import ads, logins, marketing
from shoplens.streaming import detectors


def _same(a, b):
    """Equal multisets of rows (compared inside Spark, nulls included)."""
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("stream_job,batch_job", [
    (detectors.login_fail_pairs_stream, logins.login_fail_pairs),
    (detectors.login_fail_bursts_stream, logins.login_fail_bursts),
    (detectors.consecutive_login_fails_stream, logins.consecutive_login_fails),
], ids=["pairs", "bursts", "consecutive"])
def test_login_streams_equal_batch(spark, odd_dir, stream_job, batch_job, tmp_path):
    _same(stream_job(spark, odd_dir, str(tmp_path / "run")), batch_job(spark, odd_dir))


def test_click_cap_stream_equals_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    _same(detectors.ad_click_cap_stream(spark, sf001, root), ads.capped_ad_clicks(spark, sf001))
    from shoplens.streaming.runner import StreamFolder
    _same(detectors.cap_warnings(spark, StreamFolder(root)), ads.ad_blacklist_warnings(spark, sf001))


def test_click_cap_stream_warns_at_day_close(spark, tmp_path):
    # Made-up clicks: one user clicks one ad 103 times within a local day.
    rows = [(i, 7, 70, "north", None, 1_700_000_000 + i // 10) for i in range(103)]
    spark.createDataFrame(rows, "seq long, user_id long, ad_id long, province string, city string, epoch_s long") \
        .write.parquet(str(tmp_path / "ad_clicks.parquet"))
    root = str(tmp_path / "run")
    assert detectors.ad_click_cap_stream(spark, str(tmp_path), root).count() == 100
    from shoplens.streaming.runner import StreamFolder
    warnings = detectors.cap_warnings(spark, StreamFolder(root)).collect()
    assert [(w.warn_seq, w.day_clicks) for w in warnings] == [(100, 103)]


def test_province_stream_equals_batch(spark, sf001, tmp_path):
    _same(detectors.province_ad_clicks_stream(spark, sf001, str(tmp_path / "run")),
          ads.province_ad_clicks(spark, sf001))


def test_channel_stream_equals_batch(spark, sf001, tmp_path):
    _same(detectors.channel_counts_stream(spark, sf001, str(tmp_path / "run")), marketing.channel_counts(spark, sf001))


def test_channel_stream_over_several_micro_batches(spark, sf001, tmp_path):
    import os

    import pyarrow.parquet as pq

    from shoplens.streaming.runner import StreamFolder, read_output, replay

    landing = tmp_path / "landing"
    landing.mkdir()
    # Land the events as four files in event-time order: windows then close
    # over several micro-batches, and no row is late.
    table = pq.read_table(os.path.join(sf001, "marketing_events.parquet")).sort_by("epoch_ms")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        path = str(landing / f"marketing_events-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    folder = StreamFolder(str(tmp_path / "run"))
    replay(spark, folder, ["marketing_events"],
           lambda: detectors.start_channel_counts(spark, str(landing), folder, max_files_per_trigger=1))
    _same(read_output(spark, folder, "channel_counts"), marketing.channel_counts(spark, sf001))


def test_login_pairs_stream_restart_keeps_state(spark, odd_dir, tmp_path):
    import os

    import pyarrow.parquet as pq

    from shoplens.streaming.runner import StreamFolder, read_output, replay

    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(odd_dir, "login_events.parquet")).sort_by([("epoch_s", "ascending"),
                                                                                   ("seq", "ascending")])
    half = table.num_rows // 2
    folder = StreamFolder(str(tmp_path / "run"))
    # The first run sees the earlier half; the restarted run resumes from the
    # checkpoint with the buffered rows and last attempts held in state.
    pq.write_table(table.slice(0, half), str(landing / "login_events-0000.parquet"))
    for query in detectors.start_fail_pairs(spark, str(landing), folder):
        assert query.exception() is None
    pq.write_table(table.slice(half), str(landing / "login_events-0001.parquet"))
    os.utime(str(landing / "login_events-0001.parquet"), None)
    replay(spark, folder, ["login_events"], lambda: detectors.start_fail_pairs(spark, str(landing), folder))
    got = read_output(spark, folder, "pairs").select(*logins.PAIR_COLUMNS)
    _same(got, logins.login_fail_pairs(spark, odd_dir))


def test_channel_stream_restart_keeps_buckets(spark, sf001, tmp_path):
    import os

    import pyarrow.parquet as pq

    from shoplens.streaming.runner import StreamFolder, read_output, replay

    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(sf001, "marketing_events.parquet")).sort_by("epoch_ms")
    half = table.num_rows // 2
    folder = StreamFolder(str(tmp_path / "run"))
    # Windows half emitted before the stop must continue from the stored buckets.
    pq.write_table(table.slice(0, half), str(landing / "marketing_events-0000.parquet"))
    for query in detectors.start_channel_counts(spark, str(landing), folder):
        assert query.exception() is None
    pq.write_table(table.slice(half), str(landing / "marketing_events-0001.parquet"))
    replay(spark, folder, ["marketing_events"],
           lambda: detectors.start_channel_counts(spark, str(landing), folder))
    _same(read_output(spark, folder, "channel_counts"), marketing.channel_counts(spark, sf001))


def test_click_cap_restart_keeps_day_counters(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from shoplens.streaming.runner import StreamFolder, replay

    # Made-up clicks: one user clicks one ad 150 times, split over two landings.
    rows = [(i, 9, 90, "west", "c", 1_700_000_000 + i) for i in range(150)]
    names = ["seq", "user_id", "ad_id", "province", "city", "epoch_s"]
    table = pa.table({n: [r[k] for r in rows] for k, n in enumerate(names)})
    landing = tmp_path / "landing"
    landing.mkdir()
    folder = StreamFolder(str(tmp_path / "run"))
    pq.write_table(table.slice(0, 70), str(landing / "ad_clicks-0000.parquet"))
    for query in detectors.start_click_cap(spark, str(landing), folder):
        assert query.exception() is None
    pq.write_table(table.slice(70), str(landing / "ad_clicks-0001.parquet"))
    replay(spark, folder, ["ad_clicks"], lambda: detectors.start_click_cap(spark, str(landing), folder))
    out = spark.read.parquet(folder.output("clicks"))
    assert out.where("kind = 'pass'").count() == 100
    assert [(r.seq, r.day_clicks) for r in out.where("kind = 'warn'").collect()] == [(100, 150)]
    assert os.path.isdir(folder.output("clicks") + "/kind=warn")
