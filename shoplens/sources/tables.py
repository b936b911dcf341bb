"""Stored event tables: one Parquet dataset per table under a folder.

Each reader takes the folder as an argument and names only the table, so a
job can run against any copy of the data (a local folder in tests, an object
store path on a cluster).  Columns are selected by name, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of every table the jobs read, as Spark DDL.
SCHEMAS = {
    "shop_actions": "user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint",
    "action_lines": "seq bigint, line string",
    "access_lines": "seq bigint, line string",
    "order_lines": "seq bigint, line string",
    "marketing_events": "user_id string, behavior string, channel string, epoch_ms bigint",
    "ad_clicks": "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint",
    "gateway_logins": "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, epoch_s bigint",
    "receipts": "tx_id string, pay_channel string, epoch_s bigint",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of newly landed Parquet files.

    When ``<name>.parquet`` is a folder (a dataset of part files), the stream
    watches that folder.  Otherwise it watches ``tables_dir`` and picks up
    every file there whose name starts with the table's name
    (``<name>.parquet``, ``<name>-0001.parquet``, ...), in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
