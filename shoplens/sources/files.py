"""Plain text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, files: str, work_dir: str) -> DataFrame:
    """Columns seq and line of all text files under ``files``.

    Lines are numbered from 0 without gaps, file after file in the order of
    their paths.  Only a line feed ends a line: a carriage return stays part of
    it.  All parts of the files are read side by side and written to
    ``work_dir`` with each line's place in its part; the line counts of the
    parts then give the numbers.
    """
    part = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.text(files, lineSep="\n").select(F.col("value").alias("line"), F.monotonically_increasing_id().alias("place"), *part)
    lines.write.mode("overwrite").parquet(work_dir)
    landed = spark.read.schema(lines.schema).parquet(work_dir)
    parts = landed.groupBy("file", "start").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
    # One row for each part of a file (128 MB by default), so a single task can add them up.
    before = F.sum("lines").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("lines")
    shifts = parts.select("file", "start", (before - F.col("first")).alias("shift"))
    return landed.join(shifts, ["file", "start"]).select((F.col("place") + F.col("shift")).alias("seq"), "line")
