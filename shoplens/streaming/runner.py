"""Running streaming jobs over landed files.

A job is a function that builds its streaming queries for a run folder.  The
run folder (under the shared ``spark.checkpoint.dir`` unless named) holds
the checkpoints, the outputs and a control folder.  Starting a job again
with the same folder resumes from its checkpoints: sources continue from
their committed offsets and sinks write each micro-batch exactly once.

Bounded replays (backfills, tests) end with ``close_input``: it lands one
end-of-input row in the control folder, which every job unions into its
input.  The row carries the latest representable event time, so the
watermark passes every open window and timer and all final results are
written; the row itself is never counted.  A live stream never needs it:
its windows close as newer events arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoplens.session import run_dir
from shoplens.sources.tables import SCHEMAS, stream_table
from shoplens.streaming.stateful import LATE_COLUMNS

# 9999-12-31 23:59:59 UTC: the event time of the end-of-input row.
END_EPOCH_S = 253_402_300_799
END_FLAG = "end_of_input"
END_LINES = {
    "action_lines": f"0,0,0,end,{END_EPOCH_S}",
    "access_lines": "0.0.0.0 - - 31/12/9999:23:59:59 +0000 END /",
    "order_lines": f"0,end,,{END_EPOCH_S}",
}


@dataclass(frozen=True)
class StreamFolder:
    """Where a streaming job keeps its checkpoints, outputs and control input."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    @property
    def control(self) -> str:
        return f"{self.root}/control"


def stream_folder(spark: SparkSession, job: str, root: str | None = None) -> StreamFolder:
    """The folder of a run: ``root`` if given, else a fresh one under the shared folder."""
    return StreamFolder(root or run_dir(spark, job))


def _ensure_control(spark: SparkSession, folder: StreamFolder, table: str, schema: str | None = None) -> str:
    path = f"{folder.control}/{table}"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        spark.createDataFrame([], schema or SCHEMAS[table]).write.mode("append").parquet(path)
    return path


def source_with_end(spark: SparkSession, tables_dir: str, table: str, folder: StreamFolder,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's stream unioned with its end-of-input control stream.

    Adds the boolean column ``_end``, true only on the end-of-input row.
    """
    data = stream_table(spark, tables_dir, table, max_files_per_trigger)
    return with_end(spark, data, SCHEMAS[table], table, folder)


def with_end(spark: SparkSession, data: DataFrame, schema: str, name: str, folder: StreamFolder) -> DataFrame:
    """Union a stream with the end-of-input control stream ``name`` of the same columns."""
    control = spark.readStream.schema(schema).parquet(_ensure_control(spark, folder, name, schema))
    return data.withColumn(END_FLAG, F.lit(False)).unionByName(control.withColumn(END_FLAG, F.lit(True)))


def end_row(table: str) -> dict:
    """The end-of-input row of a table: no values but the latest event time."""
    names = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    row = dict.fromkeys(names)
    if table == "marketing_events":
        row["epoch_ms"] = END_EPOCH_S * 1_000
    elif table in END_LINES:
        row["seq"] = -1
        row["line"] = END_LINES[table]
    else:
        row["epoch_s"] = END_EPOCH_S
        if "seq" in row:
            row["seq"] = -1
    return row


def close_input(spark: SparkSession, folder: StreamFolder, table: str) -> None:
    """Land the end-of-input row for ``table`` (bounded replays only)."""
    path = _ensure_control(spark, folder, table)
    spark.createDataFrame([end_row(table)], SCHEMAS[table]).write.mode("append").parquet(path)


def close_stream(spark: SparkSession, folder: StreamFolder, name: str, schema: str, row: dict) -> None:
    """Land an end-of-input row on the control stream ``name`` (bounded replays only)."""
    path = _ensure_control(spark, folder, name, schema)
    spark.createDataFrame([row], schema).write.mode("append").parquet(path)


def file_sink(df: DataFrame, folder: StreamFolder, name: str, partition_by: list[str] | None = None):
    """Append a stream to the run's output ``name`` through the exactly-once file sink.

    Runs until the available input is drained and returns the query.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder.output(name))
        .option("checkpointLocation", folder.checkpoint(name))
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_until_drained(writer)


def read_output(spark: SparkSession, folder: StreamFolder, name: str) -> DataFrame:
    """The results in the run's output ``name``, without late rows."""
    rows = spark.read.parquet(folder.output(name))
    return rows.where(F.col("late_rows").isNull()).drop(*LATE_COLUMNS)


def late_rows(spark: SparkSession, folder: StreamFolder, name: str) -> DataFrame:
    """The input rows that came too late for the job writing the output ``name``.

    ``late_ts`` is a row's event time and ``late_seq`` its arrival number,
    where the table has one.  Jobs that count rows before sending them on
    report as one row the ``late_rows`` of one key and window step.
    """
    rows = spark.read.parquet(folder.output(name)).where(F.col("late_rows").isNotNull())
    watermark = F.timestamp_millis("watermark_ms").alias("watermark")
    return rows.select(F.timestamp_millis("late_ms").alias("late_ts"), "late_seq", "late_rows", watermark)


def print_output(spark: SparkSession, folder: StreamFolder, name: str, schema: StructType, line: Column) -> StreamingQuery:
    """Print the results in the run's output ``name`` as they appear, one ``line`` each.

    ``schema`` is that of the rows written there.  The printer has a checkpoint
    of its own: after a restart it goes on with new results, and prints only a
    micro-batch that was cut short again.  Rows come to the console one
    partition at a time.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.output(name))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)  # the first result may still be to come

    def show(batch: DataFrame, _: int) -> None:
        for row in batch.select(line.alias("line")).toLocalIterator():
            print(row["line"], flush=True)

    results = spark.readStream.schema(schema).parquet(folder.output(name)).where(F.col("late_rows").isNull())
    return run_until_drained(results.writeStream.foreachBatch(show).option("checkpointLocation", folder.checkpoint(f"{name}_printed")))


_TRIGGER: dict = {"availableNow": True}


def set_trigger(**trigger) -> None:
    """Choose how ``start_*`` functions run their queries.

    The default, ``availableNow=True``, processes what has landed and stops
    (backfills, scheduled runs, tests).  For a live deployment pass, for
    example, ``processingTime="1 minute"``: queries are then started and
    returned while they keep running.
    """
    global _TRIGGER
    _TRIGGER = dict(trigger) or {"availableNow": True}


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the chosen trigger; with ``availableNow``, wait until it is drained."""
    query = writer.trigger(**_TRIGGER).start()
    if _TRIGGER.get("availableNow"):
        query.awaitTermination()
    return query


def dropped_by_watermark(query: StreamingQuery) -> list[dict]:
    """Rows each stateful operator dropped as late, per micro-batch of this run."""
    report = []
    for progress in query.recentProgress:
        for position, op in enumerate(progress.get("stateOperators", []) or []):
            report.append({
                "batch_id": progress["batchId"],
                "operator": f"{position}:{op.get('operatorName', 'stateful')}",
                "dropped": int(op.get("numRowsDroppedByWatermark", 0) or 0),
            })
    return report


LATE_DROPS_SCHEMA = "query string, batch_id long, operator string, dropped long"


def replay(spark: SparkSession, folder: StreamFolder, tables: list[str],
           start: Callable[[], list[StreamingQuery]]) -> list[dict]:
    """Drain the landed input, close it, and drain again; return late-drop reports.

    ``start`` starts the job's queries with an available-now trigger and
    waits for them; it is called once for the data and once after the
    end-of-input rows have landed.  The rows each stateful operator dropped
    behind the watermark, per micro-batch, are also appended to the run's
    ``late_drops`` table.

    A run folder whose input was closed takes no more data: every new row
    would be behind the watermark.  Replaying into it raises an error.
    """
    for table in tables:
        if not spark.read.schema(SCHEMAS[table]).parquet(_ensure_control(spark, folder, table)).isEmpty():
            raise ValueError(
                f"the input {table} of the run folder {folder.root} was closed by an earlier replay, "
                "so new rows would all be dropped as late; use a new run folder"
            )
    reports = []
    for query in start():
        reports.extend({"query": query.name or str(query.id), **r} for r in dropped_by_watermark(query))
    for table in tables:
        close_input(spark, folder, table)
    for query in start():
        reports.extend({"query": query.name or str(query.id), **r} for r in dropped_by_watermark(query))
    rows = [(r["query"], r["batch_id"], r["operator"], r["dropped"]) for r in reports]
    spark.createDataFrame(rows, LATE_DROPS_SCHEMA).write.mode("append").parquet(folder.output("late_drops"))
    return reports
