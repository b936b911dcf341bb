"""Continuous loading of landed files into typed tables.

Each stream writes one dataset partitioned by ``outcome`` (``typed`` or
``quarantine``) through Spark's file sink, which records every committed
micro-batch in the output's metadata log: a stopped and restarted job
resumes from its checkpoint and neither loses nor repeats a row.  Readers
must read the dataset root (so the metadata log is honoured) and filter on
``outcome``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.lines import ACTION_COLUMNS, parse_action_lines
from shoplens.sources.tables import SCHEMAS, stream_table
from shoplens.sources.typed import SPECS, judge_table
from shoplens.streaming.runner import StreamFolder, run_until_drained, stream_folder

ORDER_COLUMNS = list(SPECS["order_events"].typed)


def _outcome_rows(judged: DataFrame, typed_cols: list[str], raw_cols: list[str]) -> DataFrame:
    good = F.col("reason").isNull()
    columns = list(dict.fromkeys([*typed_cols, *raw_cols]))
    return judged.select(
        F.when(good, F.lit("typed")).otherwise(F.lit("quarantine")).alias("outcome"),
        *[
            (F.col(c) if c in typed_cols and c in raw_cols
             else F.when(good, F.col(c)) if c in typed_cols
             else F.when(~good, F.col(c))).alias(c)
            for c in columns
        ],
        "reason",
    )


def start_order_events_load(spark: SparkSession, tables_dir: str, folder: StreamFolder,
                            max_files_per_trigger: int | None = None):
    """Start (or resume) the order-event load and run it until the input is drained."""
    judged = judge_table(stream_table(spark, tables_dir, "order_events", max_files_per_trigger), "order_events")
    raw = [c.split()[0] for c in SCHEMAS["order_events"].split(", ")]
    rows = _outcome_rows(judged, ORDER_COLUMNS, raw)
    writer = (
        rows.writeStream.format("parquet").partitionBy("outcome")
        .option("path", folder.output("order_events"))
        .option("checkpointLocation", folder.checkpoint("order_events"))
        .outputMode("append")
    )
    return run_until_drained(writer)


def stream_order_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Order events loaded continuously into the typed table (final content)."""
    folder = stream_folder(spark, "stream_order_events", root)
    start_order_events_load(spark, tables_dir, folder)
    return spark.read.parquet(folder.output("order_events")).where(F.col("outcome") == "typed").select(*ORDER_COLUMNS)


def start_action_lines_load(spark: SparkSession, tables_dir: str, folder: StreamFolder,
                            max_files_per_trigger: int | None = None):
    """Start (or resume) the shop-action line load and run it until the input is drained."""
    judged = parse_action_lines(stream_table(spark, tables_dir, "action_lines", max_files_per_trigger))
    rows = _outcome_rows(judged, ACTION_COLUMNS, ["seq", "line"])
    writer = (
        rows.writeStream.format("parquet").partitionBy("outcome")
        .option("path", folder.output("action_lines"))
        .option("checkpointLocation", folder.checkpoint("action_lines"))
        .outputMode("append")
    )
    return run_until_drained(writer)


def stream_action_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Shop-action lines loaded continuously into the typed table (final content)."""
    folder = stream_folder(spark, "stream_action_lines", root)
    start_action_lines_load(spark, tables_dir, folder)
    return spark.read.parquet(folder.output("action_lines")).where(F.col("outcome") == "typed").select(*ACTION_COLUMNS)


def quarantined_lines(spark: SparkSession, folder: StreamFolder) -> DataFrame:
    """The quarantine of a shop-action line load: ``seq, reason, line``."""
    out = spark.read.parquet(folder.output("action_lines"))
    return out.where(F.col("outcome") == "quarantine").select("seq", "reason", "line")
