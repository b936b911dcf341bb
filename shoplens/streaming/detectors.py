"""Streaming detectors: failed logins, the click cap and sliding counts.

Each job reads its table as a stream with an event-time watermark and
hands each key's rows to a stateful processor (``streaming.stateful``) kept
in the RocksDB state store, so state larger than memory spills to disk and
survives restarts through the checkpoint.  Outputs go through the file sink,
which commits each micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import duration_seconds, local_day, utc_offset_seconds
from shoplens.operators.sliding_top import check_steps, deal_blocks
from shoplens.plans.ads import CLICK_LIMIT, LOCAL_OFFSET
from shoplens.plans.logins import PAIR_COLUMNS
from shoplens.session import use_utc
from shoplens.streaming.runner import (
    END_EPOCH_S,
    END_FLAG,
    StreamFolder,
    close_stream,
    file_sink,
    read_output,
    replay,
    source_with_end,
    stream_folder,
    with_end,
)
from shoplens.streaming.stateful import (
    LATE_COLUMNS,
    LATE_SCHEMA,
    ArrivalFails,
    ClickCap,
    FailBursts,
    FailPairs,
    SlidingCounter,
    SlidingLeaders,
    count_buckets,
    deal,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed processors need the RocksDB state store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _attempts(spark: SparkSession, tables_dir: str, folder: StreamFolder, delay: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed login attempts with a watermark; processors get epoch numbers, not timestamps."""
    src = source_with_end(spark, tables_dir, "login_events", folder, max_files_per_trigger)
    typed = src.where(
        (F.col("seq").isNotNull() & F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull()) | F.col(END_FLAG)
    )
    return typed.select(
        "user_id", "seq", "epoch_s", END_FLAG,
        F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False)).alias("is_fail"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    ).withWatermark("ts", delay).drop("ts")


def _pair_rows(df: DataFrame, within_s: int) -> DataFrame:
    return df.select(
        "user_id", "first_seq", "last_seq",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
        F.format_string(
            "user %d failed to log in twice within %d seconds (attempts %d and %d)",
            F.col("user_id"), F.lit(within_s), F.col("first_seq"), F.col("last_seq"),
        ).alias("message"),
        *LATE_COLUMNS,
    )


PAIR_OUT = f"user_id long, first_seq long, last_seq long, first_s long, last_s long, {LATE_SCHEMA}"


def start_fail_pairs(spark: SparkSession, tables_dir: str, folder: StreamFolder, within_s: int = 2,
                     delay: str = "3 seconds", max_files_per_trigger: int | None = None):
    use_rocksdb(spark)
    attempts = _attempts(spark, tables_dir, folder, delay, max_files_per_trigger)
    pairs = attempts.groupBy("user_id").transformWithStateInPandas(
        FailPairs(within_s), PAIR_OUT, "Append", "EventTime"
    )
    return [file_sink(_pair_rows(pairs, within_s), folder, "pairs")]


def login_fail_pairs_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Close failed-login pairs from a stream with 3 s of allowed disorder."""
    use_utc(spark)
    folder = stream_folder(spark, "login_fail_pairs_stream", root)
    replay(spark, folder, ["login_events"], lambda: start_fail_pairs(spark, tables_dir, folder))
    return read_output(spark, folder, "pairs").select(*PAIR_COLUMNS)


def start_fail_bursts(spark: SparkSession, tables_dir: str, folder: StreamFolder, within_s: int = 2,
                      max_fails: int = 2, delay: str = "3 seconds"):
    use_rocksdb(spark)
    attempts = _attempts(spark, tables_dir, folder, delay)
    bursts = attempts.groupBy("user_id").transformWithStateInPandas(
        FailBursts(within_s, max_fails), f"user_id long, first_s long, last_s long, fail_count long, {LATE_SCHEMA}",
        "Append", "EventTime",
    )
    rows = bursts.select(
        "user_id",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
        "fail_count",
        F.format_string("user %d failed to log in %d times within %d seconds",
                        F.col("user_id"), F.col("fail_count"), F.lit(within_s)).alias("message"),
        *LATE_COLUMNS,
    )
    return [file_sink(rows, folder, "bursts")]


def login_fail_bursts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Failed-login bursts from a stream, each emitted when its deadline passes."""
    use_utc(spark)
    folder = stream_folder(spark, "login_fail_bursts_stream", root)
    replay(spark, folder, ["login_events"], lambda: start_fail_bursts(spark, tables_dir, folder))
    return read_output(spark, folder, "bursts").select(
        "user_id", "first_fail_ts", "last_fail_ts", "fail_count", "message"
    )


def start_consecutive_fails(spark: SparkSession, tables_dir: str, folder: StreamFolder, within_s: int = 2,
                            idle: str = "1 day"):
    """Arrival-order detector; the watermark (``idle`` behind) only expires idle users' state."""
    use_rocksdb(spark)
    attempts = _attempts(spark, tables_dir, folder, idle)
    hits = attempts.groupBy("user_id").transformWithStateInPandas(
        ArrivalFails(within_s, duration_seconds(idle)), PAIR_OUT, "Append", "EventTime"
    )
    return [file_sink(_pair_rows(hits, within_s), folder, "consecutive")]


def consecutive_login_fails_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Arrival-order consecutive fails, alerted in the micro-batch they arrive in."""
    use_utc(spark)
    folder = stream_folder(spark, "consecutive_login_fails_stream", root)
    replay(spark, folder, ["login_events"], lambda: start_consecutive_fails(spark, tables_dir, folder))
    return read_output(spark, folder, "consecutive").select(*PAIR_COLUMNS)


CAP_OUT = ("kind string, seq long, user_id long, ad_id long, province string, city string, epoch_s long, "
           f"click_day int, day_clicks long, {LATE_SCHEMA}")


def start_click_cap(spark: SparkSession, tables_dir: str, folder: StreamFolder, limit: int = CLICK_LIMIT,
                    tz: str = LOCAL_OFFSET, delay: str = "30 minutes", max_files_per_trigger: int | None = None):
    """Cap clicks per (user, ad, local day); passed clicks and warnings as two outputs.

    Both outputs come from one query, written as the partitions
    ``kind=pass`` and ``kind=warn`` of one file-sink dataset.
    """
    use_rocksdb(spark)
    src = source_with_end(spark, tables_dir, "ad_clicks", folder, max_files_per_trigger)
    clicks = src.where(
        (F.col("seq").isNotNull() & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()
         & F.col("epoch_s").isNotNull()) | F.col(END_FLAG)
    ).select(
        "seq", *(F.coalesce(k, F.lit(0)).alias(k) for k in ("user_id", "ad_id")), "province", "city", "epoch_s", END_FLAG,
        F.when(F.col(END_FLAG), 0).otherwise(F.unix_date(local_day(F.col("epoch_s"), utc_offset_seconds(tz)))).alias("click_day"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    ).withWatermark("ts", delay).drop("ts")
    capped = deal(clicks, "user_id", "ad_id", "click_day").transformWithStateInPandas(
        ClickCap(limit, utc_offset_seconds(tz)), CAP_OUT, "Append", "EventTime"
    )
    return [file_sink(capped.withColumn("click_day", F.date_from_unix_date("click_day")), folder, "clicks", ["kind"])]


def _cap_outputs(spark: SparkSession, folder: StreamFolder) -> DataFrame:
    return spark.read.parquet(folder.output("clicks"))


def ad_click_cap_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clicks passed by the streaming cap (warnings go to the ``kind=warn`` output)."""
    use_utc(spark)
    folder = stream_folder(spark, "ad_click_cap_stream", root)
    replay(spark, folder, ["ad_clicks"], lambda: start_click_cap(spark, tables_dir, folder))
    passed = _cap_outputs(spark, folder).where(F.col("kind") == "pass")
    return passed.select(
        "seq", "user_id", "ad_id", "province", "city", F.timestamp_seconds("epoch_s").alias("ts"), "click_day"
    )


def cap_warnings(spark: SparkSession, folder: StreamFolder, limit: int = CLICK_LIMIT) -> DataFrame:
    """The warning output of the streaming click cap, as ``ad_blacklist_warnings`` rows."""
    warned = _cap_outputs(spark, folder).where(F.col("kind") == "warn")
    return warned.select(
        "user_id", "ad_id", "click_day", F.timestamp_seconds("epoch_s").alias("warn_ts"),
        F.col("seq").alias("warn_seq"), "day_clicks",
        F.format_string(
            "user %d clicked ad %d %d times on %s, over the daily limit of %d; further clicks are dropped",
            F.col("user_id"), F.col("ad_id"), F.col("day_clicks"), F.col("click_day").cast("string"), F.lit(limit),
        ).alias("message"),
    )


def sliding_counts(events: DataFrame, keys: list[str], size_ms: int, slide_ms: int) -> DataFrame:
    """Counts of each key in every sliding window, and late rows, of events with a watermark."""
    typed = ", ".join(f"{k} {t}" for k, t in keys)
    out = f"{typed}, window_end_ms long, count long, {LATE_SCHEMA}"
    names = [k for k, _ in keys]
    parts = events.mapInPandas(count_buckets(names, slide_ms), f"{typed}, {END_FLAG} boolean, epoch_ms long, n long")
    counted = parts.groupBy(*names).transformWithStateInPandas(
        SlidingCounter(size_ms, slide_ms, names), out, "Append", "EventTime"
    )
    return counted.select(
        F.timestamp_millis(F.col("window_end_ms") - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        *names,
        "count",
        *LATE_COLUMNS,
    )


def sliding_leaders(events: DataFrame, value: str, n: int, size_ms: int, slide_ms: int) -> DataFrame:
    """The most frequent values of every sliding window, and late rows, of events with a watermark.

    A window comes whole in one micro-batch, with up to ``PARTS`` times ``n``
    rows that are still to be ranked.
    """
    check_steps(size_ms, slide_ms)
    parts = events.mapInPandas(count_buckets([value], slide_ms), f"{value} string, {END_FLAG} boolean, epoch_ms long, n long")
    dealt = deal_blocks(parts.withColumnRenamed("epoch_ms", "start"), value, size_ms, slide_ms)
    found = dealt.groupBy("block", "part").transformWithStateInPandas(
        SlidingLeaders(value, n, size_ms, slide_ms), f"window_end long, {value} string, count long, {LATE_SCHEMA}", "Append", "EventTime"
    )
    return found.withColumn("window_end", F.timestamp_millis("window_end"))


PASSED_SCHEMA = ("kind string, seq long, user_id long, ad_id long, province string, city string, epoch_s long, "
                 "click_day date, day_clicks long")


def start_province_counts(spark: SparkSession, folder: StreamFolder, size_s: int = 86_400, slide_s: int = 5,
                          delay: str = "0 seconds"):
    """Second stage: count the first stage's passed clicks per province and sliding day."""
    use_rocksdb(spark)
    passed = spark.readStream.schema(PASSED_SCHEMA).parquet(folder.output("clicks")).where(F.col("kind") == "pass")
    marked = with_end(spark, passed, PASSED_SCHEMA, "passed_clicks", folder)
    events = marked.select(
        "province", END_FLAG, (F.col("epoch_s") * 1000).alias("epoch_ms"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    ).withWatermark("ts", delay).drop("ts")
    counts = sliding_counts(events, [("province", "string")], size_s * 1000, slide_s * 1000)
    rows = counts.select("window_start", "window_end", "province", F.col("count").alias("click_count"), *LATE_COLUMNS)
    return [file_sink(rows, folder, "province_counts")]


def province_ad_clicks_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Capped clicks per province and sliding day, as two chained restartable streams."""
    use_utc(spark)
    folder = stream_folder(spark, "province_ad_clicks_stream", root)
    replay(spark, folder, ["ad_clicks"], lambda: start_click_cap(spark, tables_dir, folder))
    for query in start_province_counts(spark, folder):
        query.awaitTermination()
    close_stream(spark, folder, "passed_clicks", PASSED_SCHEMA, {"kind": "pass", "epoch_s": END_EPOCH_S})
    for query in start_province_counts(spark, folder):
        query.awaitTermination()
    return read_output(spark, folder, "province_counts")


def start_channel_counts(spark: SparkSession, tables_dir: str, folder: StreamFolder, size_s: int = 86_400,
                         slide_s: int = 5, delay: str = "0 seconds", max_files_per_trigger: int | None = None):
    use_rocksdb(spark)
    src = source_with_end(spark, tables_dir, "marketing_events", folder, max_files_per_trigger)
    kept = src.where(
        (F.col("user_id").isNotNull() & F.col("epoch_ms").isNotNull()
         & ~F.col("behavior").eqNullSafe(F.lit("UNINSTALL"))) | F.col(END_FLAG)
    ).select("channel", "behavior", "epoch_ms", END_FLAG, F.timestamp_millis("epoch_ms").alias("ts"))
    counts = sliding_counts(kept.withWatermark("ts", delay).drop("ts"), [("channel", "string"), ("behavior", "string")],
                      size_s * 1000, slide_s * 1000)
    rows = counts.select("window_start", "window_end", "channel", "behavior", F.col("count").alias("event_count"), *LATE_COLUMNS)
    return [file_sink(rows, folder, "channel_counts")]


def channel_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Marketing counts per channel, behaviour and sliding day from a stream."""
    use_utc(spark)
    folder = stream_folder(spark, "channel_counts_stream", root)
    replay(spark, folder, ["marketing_events"], lambda: start_channel_counts(spark, tables_dir, folder))
    return read_output(spark, folder, "channel_counts")
