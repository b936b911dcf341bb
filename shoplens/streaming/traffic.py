"""Streaming page views, unique visitors and rankings of items and URLs.

Windows are emitted once, when the watermark passes their end (append
mode); results go through sinks that commit each micro-batch exactly once,
so a restart from the checkpoint neither repeats nor loses a window.  The
end-of-input row of a bounded replay (``runner.close_input``) is carried
through every aggregate but never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.hashing import bitmap_offset
from shoplens.functions.time import duration_seconds
from shoplens.plans.items import rank_items
from shoplens.plans.urls import rank_urls
from shoplens.session import use_utc
from shoplens.sources.lines import parse_access_lines
from shoplens.streaming.detectors import sliding_counts, sliding_leaders, use_rocksdb
from shoplens.streaming.runner import (
    END_FLAG,
    StreamFolder,
    file_sink,
    read_output,
    replay,
    run_until_drained,
    source_with_end,
    stream_folder,
)
from shoplens.streaming.stateful import LATE_COLUMNS

VIEW = "pv"


def not_end() -> F.Column:
    """True on every row but the end-of-input row."""
    return ~F.col(END_FLAG)


def _views(spark: SparkSession, tables_dir: str, folder: StreamFolder, delay: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    actions = source_with_end(spark, tables_dir, "shop_actions", folder, max_files_per_trigger)
    return (
        actions.where(((F.col("behavior") == F.lit(VIEW)) & F.col("epoch_s").isNotNull()) | F.col(END_FLAG))
        .withColumn("ts", F.timestamp_seconds("epoch_s"))
        .withWatermark("ts", delay)
    )


def _batch_sink(df: DataFrame, folder: StreamFolder, name: str, transform, mode: str = "append", keep: bool = False):
    """Transform each micro-batch with batch operations and write it idempotently.

    A micro-batch replayed after a failure has the same id and overwrites its
    own folder, so the output never holds it twice.  ``keep`` is for a
    ``transform`` that reads the micro-batch more than once.
    """
    out = folder.output(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        if keep:
            batch.persist()
        transform(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if keep:
            batch.unpersist()

    writer = (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", folder.checkpoint(name))
        .outputMode(mode)
    )
    return run_until_drained(writer)


def start_page_views(spark: SparkSession, tables_dir: str, folder: StreamFolder, delay: str = "5 seconds",
                     size: str = "1 hour", max_files_per_trigger: int | None = None):
    """Views per window, counted in each task before they meet, with the views that came too late."""
    use_rocksdb(spark)
    views = _views(spark, tables_dir, folder, delay, max_files_per_trigger)
    size_ms = duration_seconds(size) * 1000
    events = views.select(F.lit(0).alias("site"), END_FLAG, (F.col("epoch_s") * 1000).alias("epoch_ms"))
    counts = sliding_counts(events, [("site", "int")], size_ms, size_ms)
    return [file_sink(counts.select("window_start", "window_end", F.col("count").alias("pv_count"), *LATE_COLUMNS), folder, "page_views")]


def page_views_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly page views from a stream with 5 s of allowed disorder (final content)."""
    use_utc(spark)
    folder = stream_folder(spark, "page_views_stream", root)
    replay(spark, folder, ["shop_actions"], lambda: start_page_views(spark, tables_dir, folder))
    return read_output(spark, folder, "page_views")


def start_unique_visitors(spark: SparkSession, tables_dir: str, folder: StreamFolder, delay: str = "5 seconds"):
    views = _views(spark, tables_dir, folder, delay)
    per_user = views.groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count_if(not_end()).alias("n"))
    per_hour = per_user.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour")).agg(
        F.count_if(F.col("n") > 0).alias("uv_count")
    )
    closed = per_hour.where(F.col("uv_count") > 0).select(
        F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "uv_count"
    )
    return [file_sink(closed, folder, "unique_visitors")]


def unique_visitors_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Exact hourly unique visitors from a stream with 5 s of allowed disorder."""
    use_utc(spark)
    folder = stream_folder(spark, "unique_visitors_stream", root)
    replay(spark, folder, ["shop_actions"], lambda: start_unique_visitors(spark, tables_dir, folder))
    return spark.read.parquet(folder.output("unique_visitors"))


def start_uv_upsert(spark: SparkSession, tables_dir: str, folder: StreamFolder, delay: str = "5 seconds"):
    """Bitmap unique visitors per hour, upserted into a table as the hour fills.

    The stream keeps the offsets of the bits that are set in each hour, and
    passes on a view only if it sets a new one.  Each micro-batch records how
    many bits it has set, and rewrites the touched hours of the result table,
    one partition per hour, from all such records.  A replayed micro-batch
    overwrites its own record, so the result stays exact.
    """
    use_rocksdb(spark)
    views = _views(spark, tables_dir, folder, delay)
    offset = F.when(not_end(), bitmap_offset(F.col("user_id"))).alias("offset")
    set_bits = views.select(F.window("ts", "1 hour").alias("hour"), offset).dropDuplicates(["hour", "offset"])
    records_path, hours_path = folder.output("uv_new_bits"), folder.output("uv_hours")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.where(F.col("offset").isNotNull()).groupBy(F.unix_seconds("hour.end").alias("hour_end")).agg(F.count("*").alias("n"))
        fresh.write.mode("overwrite").parquet(f"{records_path}/batch_id={batch_id}")
        records = session.read.schema("hour_end long, n long, batch_id long").parquet(records_path).where(F.col("batch_id") <= batch_id)
        per_hour = records.groupBy("hour_end").agg(F.sum("n").alias("uv_count"), F.max("batch_id").alias("last"))
        touched = per_hour.where(F.col("last") == batch_id).select(F.timestamp_seconds("hour_end").alias("window_end"), "uv_count", "hour_end")
        (touched.repartition("hour_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_end").parquet(hours_path))

    writer = (
        set_bits.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", folder.checkpoint("uv_upsert"))
        .outputMode("append")
    )
    return [run_until_drained(writer)]


def uv_window_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The hourly bitmap unique-visitor table kept by the upserting stream."""
    use_utc(spark)
    folder = stream_folder(spark, "uv_window_upsert", root)
    replay(spark, folder, ["shop_actions"], lambda: start_uv_upsert(spark, tables_dir, folder))
    return spark.read.parquet(folder.output("uv_hours")).select("window_end", "uv_count")


def start_top_items(spark: SparkSession, tables_dir: str, folder: StreamFolder, n: int = 5,
                    size: str = "1 hour", slide: str = "5 minutes"):
    """Windowed item counts emitted when each window closes, ranked per micro-batch.

    A closed window arrives whole in one micro-batch, so ranking the batch
    ranks the window.
    """
    views = _views(spark, tables_dir, folder, "0 seconds")
    counts = views.groupBy(F.window("ts", size, slide), "item_id").agg(F.count_if(not_end()).alias("view_count"))
    closed = counts.select(F.col("window.end").alias("window_end"), "item_id", "view_count")
    return [_batch_sink(closed, folder, "top_items", lambda b: rank_items(b.where(F.col("view_count") > 0), n))]


def top_items_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Top-5 items per sliding hour from a stream, each window emitted once it closes."""
    use_utc(spark)
    folder = stream_folder(spark, "top_items_stream", root)
    replay(spark, folder, ["shop_actions"], lambda: start_top_items(spark, tables_dir, folder))
    return spark.read.parquet(folder.output("top_items")).select("window_end", "rank", "item_id", "view_count")


def start_top_urls(spark: SparkSession, tables_dir: str, folder: StreamFolder, n: int = 5,
                   size: str = "10 minutes", slide: str = "5 seconds"):
    """Quarantine bad log lines and rank URLs per closed window, as two queries on one source."""
    use_rocksdb(spark)
    judged = parse_access_lines(source_with_end(spark, tables_dir, "access_lines", folder).drop(END_FLAG))
    bad = judged.where(F.col("reason").isNotNull()).select("seq", "reason", "line")
    quarantine = file_sink(bad, folder, "access_quarantine")
    requests = judged.where(F.col("reason").isNull()).withColumn(END_FLAG, F.col("seq") == F.lit(-1)).withWatermark("ts", "0 seconds")
    closed = sliding_leaders(requests.select("url", END_FLAG, F.unix_millis("ts").alias("epoch_ms")), "url", n,
                             duration_seconds(size) * 1000, duration_seconds(slide) * 1000)

    def rank(batch: DataFrame) -> DataFrame:
        found = batch.where(F.col("late_rows").isNull()).withColumnRenamed("count", "request_count")
        missed = batch.where(F.col("late_rows").isNotNull()).select(*LATE_COLUMNS)
        return rank_urls(found, n).unionByName(missed, allowMissingColumns=True)

    return [quarantine, _batch_sink(closed, folder, "top_urls", rank, keep=True)]


def top_urls_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Top-5 URLs per sliding 10-minute window from the raw log stream."""
    use_utc(spark)
    folder = stream_folder(spark, "top_urls_stream", root)
    replay(spark, folder, ["access_lines"], lambda: start_top_urls(spark, tables_dir, folder))
    return read_output(spark, folder, "top_urls").select("window_end", "rank", "url", "request_count")
