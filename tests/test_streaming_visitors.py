"""The table of hourly visitors over several runs of its stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.streaming import traffic
from shoplens.streaming.runner import StreamFolder
from tests.test_sliding_top import sorted_rows


def test_visitors_of_an_hour_count_once_over_restarts(spark, tmp_path):
    folder = StreamFolder(str(tmp_path / "run"))

    def land(views):  # made-up (user, second)
        rows = [(u, 1, 1, "pv", s) for u, s in views]
        spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "shop_actions.parquet"))

    def hours():
        return sorted_rows(spark.read.parquet(folder.output("uv_hours")).select(F.unix_seconds("window_end"), "uv_count"))

    land([(1, 10), (2, 20), (1, 30)])
    traffic.start_uv_upsert(spark, str(tmp_path), folder)
    assert hours() == [(3600, 2)]
    # 1386072 and 3000800 share a bit.
    land([(1, 40), (3, 50), (1386072, 60), (3000800, 70), (1, 3700)])
    traffic.start_uv_upsert(spark, str(tmp_path), folder)
    assert hours() == [(3600, 4), (7200, 1)]
    assert spark.read.parquet(folder.output("uv_new_bits")).agg(F.sum("n")).first()[0] == 5  # only new bits are passed on
