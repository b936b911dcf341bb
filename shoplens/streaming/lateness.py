"""Which rows do the streaming jobs drop as late, per micro-batch?

Jobs with keyed processors return their late rows themselves
(``runner.late_rows``).  This report answers the question for all jobs on a
table at once, without running them: to choose a watermark delay, or to look
into a backlog.

A micro-batch runs with the watermark left by the batches before it: the
largest event time seen so far minus the job's delay.  A row is late once the
watermark has passed the last moment at which the job could still use it: its
own time for jobs that handle rows in order, the end of its last window for
jobs that count.  Rows that a job leaves out anyway are never late for it.
The report takes each landed file as one micro-batch of those jobs, in the order
of arrival, but handles all files that wait at once.  The largest time of each
file is kept in a small table, so a replay gives the same answer and overwrites
its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.time import duration_seconds, floor_multiple
from shoplens.session import use_utc
from shoplens.sources.tables import stream_table
from shoplens.streaming.runner import StreamFolder, run_until_drained, stream_folder


@dataclass(frozen=True)
class LateRule:
    """What one job reads of its table, and when a row is of no more use to it."""

    job: str
    delay: str
    reads: str = "true"
    #: Length and step of the job's windows; none for jobs that handle single rows in order.
    size: str | None = None
    slide: str | None = None

    def useless_from(self) -> Column:
        """Second from which a watermark makes the row late."""
        if self.size is None:
            return F.col("epoch_s") + 1
        step = duration_seconds(self.slide or self.size)
        return floor_multiple(F.col("epoch_s"), step) + duration_seconds(self.size)


VIEWS = "behavior = 'pv'"
RULES = {
    "shop_actions": [
        LateRule("page_views_stream", "5 seconds", VIEWS, "1 hour"),
        LateRule("unique_visitors_stream", "5 seconds", VIEWS, "1 hour"),
        LateRule("uv_window_upsert", "5 seconds", VIEWS, "1 hour"),
        LateRule("top_items_stream", "0 seconds", VIEWS, "1 hour", "5 minutes"),
    ],
    "ad_clicks": [LateRule("ad_click_cap_stream", "30 minutes", "user_id is not null and ad_id is not null")],
    "login_events": [LateRule(f"login_fail_{kind}_stream", "3 seconds", "user_id is not null") for kind in ("pairs", "bursts")],
    "order_events": [
        LateRule("order_timeouts_stream", "3 seconds", "order_id is not null and event_type is not null"),
        LateRule("reconcile_orders_stream", "3 seconds", "order_id is not null and event_type is not null"),
    ],
}


def start_drop_report(spark: SparkSession, tables_dir: str, folder: StreamFolder, table: str,
                      max_files_per_trigger: int | None = None):
    """Record the late rows of all jobs on ``table`` for the files that have landed."""
    maxima, dropped = folder.output(f"late_{table}/maxima"), folder.output(f"late_{table}/dropped")
    source = stream_table(spark, tables_dir, table, max_files_per_trigger)
    seq = F.col("seq") if "seq" in source.columns else F.lit(None).cast("long")
    uses = F.array(*(
        F.when(F.expr(rule.reads), F.struct(
            F.lit(rule.job).alias("job"), F.lit(duration_seconds(rule.delay)).alias("delay_s"), rule.useless_from().alias("until_s")
        )) for rule in RULES[table]
    ))
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    rows = source.select(seq.alias("seq"), "epoch_s", uses.alias("uses"), file.alias("file"))

    def record(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.groupBy("file").agg(F.max("epoch_s").alias("max_s")).write.mode("overwrite").parquet(f"{maxima}/batch={batch_id}")
        files = session.read.parquet(maxima).where(F.col("batch") <= batch_id)
        arrival = Window.orderBy("batch", "file")  # over one row for each file
        seen = F.max("max_s").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
        files = files.withColumn("seen_s", seen).withColumn("number", F.row_number().over(arrival) - 1).where(F.col("batch") == batch_id)
        used = batch.where("epoch_s is not null").select("seq", "epoch_s", "file", F.explode("uses").alias("use"))
        used = used.join(F.broadcast(files.drop("batch")), "file").select("seq", "epoch_s", "number", "seen_s", "use.*")
        used = used.withColumn("watermark_s", F.col("seen_s") - F.col("delay_s"))
        used.where("until_s <= watermark_s").select(
            "job", F.col("number").cast("long").alias("batch_id"), "seq", F.timestamp_seconds("epoch_s").alias("ts"),
            F.timestamp_seconds("watermark_s").alias("watermark"), (F.col("watermark_s") - F.col("epoch_s")).alias("behind_s"),
        ).write.mode("overwrite").parquet(f"{dropped}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(record).option("checkpointLocation", folder.checkpoint(f"late_{table}"))
    return run_until_drained(writer)


def read_drops(spark: SparkSession, folder: StreamFolder, table: str) -> DataFrame:
    """The late rows recorded for ``table``."""
    return spark.read.parquet(folder.output(f"late_{table}/dropped")).drop("batch")


def stream_late_drops(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows each streaming job drops as late, per micro-batch of its input."""
    use_utc(spark)
    folder = stream_folder(spark, "stream_late_drops", root)
    every = None
    for table in RULES:
        start_drop_report(spark, tables_dir, folder, table)
        drops = read_drops(spark, folder, table)
        every = drops if every is None else every.unionByName(drops)
    return every
