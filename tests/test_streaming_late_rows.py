"""Rows that land in a later file: kept up to the watermark, and in every window still open."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.streaming import detectors
from shoplens.streaming.runner import StreamFolder, read_output, replay

T = 1_700_000_000
COLUMNS = {
    "login_events": ["seq", "user_id", "ip", "event_type", "epoch_s"],
    "ad_clicks": ["seq", "user_id", "ad_id", "province", "city", "epoch_s"],
    "order_events": ["seq", "order_id", "event_type", "tx_id", "epoch_s"],
    "receipts": ["tx_id", "pay_channel", "epoch_s"],
    "marketing_events": ["user_id", "behavior", "channel", "epoch_ms"],
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def run_in_two_landings(spark, tmp_path, start, output, first, second):
    """The job's output rows when the tables ``second`` land after ``first`` was processed."""
    landing = tmp_path / "landing"
    landing.mkdir()
    folder = StreamFolder(str(tmp_path / "run"))

    def land(tables, number):
        for name, rows in tables.items():
            columns = dict(zip(COLUMNS[name], map(list, zip(*rows)), strict=True))
            pq.write_table(pa.table(columns), str(landing / f"{name}-{number}.parquet"))

    land(first, 0)
    start(spark, str(landing), folder)
    land(second, 1)
    replay(spark, folder, list(first | second), lambda: start(spark, str(landing), folder))
    return read_output(spark, folder, output).collect()


def test_late_rows_count_in_windows_still_open(spark, tmp_path):
    # Made-up events: three of four arrive 30 s late, one when all its windows have closed.
    event = ("u", "CLICK", "store")
    rows = run_in_two_landings(
        spark, tmp_path, detectors.start_channel_counts, "channel_counts",
        {"marketing_events": [(*event, T * 1000)]},
        {"marketing_events": [(*event, (T - 30) * 1000)] * 3 + [(*event, (T - 90_000) * 1000)]},
    )
    counts = {r.window_end.timestamp(): r.event_count for r in rows}
    assert len(counts) == len(rows)
    assert min(counts) == T + 5
    assert counts[T + 5] == 4 and max(counts.values()) == 4
    assert counts[max(counts)] == 1 and max(counts) == T + 86_400


def test_a_closed_run_folder_takes_no_more_data(spark, tmp_path):
    pq.write_table(pa.table(dict(zip(COLUMNS["login_events"], [[0], [1], ["10.0.0.1"], ["fail"], [T]], strict=True))),
                   str(tmp_path / "login_events.parquet"))
    root = str(tmp_path / "run")
    assert detectors.login_fail_pairs_stream(spark, str(tmp_path), root).count() == 0
    with pytest.raises(ValueError, match="was closed by an earlier replay"):
        detectors.login_fail_pairs_stream(spark, str(tmp_path), root)
