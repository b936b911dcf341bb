"""Whole jobs from raw text lines to their reports.

Each job first writes its lines as a typed table with a quarantine of the bad
ones, then reports from the typed table.  The ``*_files`` functions take plain
text files; the others read lines that have landed in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.ingest import LOAD_SHOP_ACTIONS_SQL, TYPED, write_outcomes
from shoplens.plans.items import TOP_ITEMS_SQL, count_item_views, print_report, product_views, rank_items, ranking_report
from shoplens.plans.orders import reconcile
from shoplens.session import run_dir, use_utc
from shoplens.sources.files import read_text_lines
from shoplens.sources.lines import ACTION_COLUMNS, parse_action_lines, parse_delimited
from shoplens.sources.tables import read_table

ORDER_COLUMNS = ["seq", "order_id", "event_type", "tx_id", "epoch_s", "ts"]


def write_typed(judged: DataFrame, columns: list[str], out_dir: str) -> DataFrame:
    """Write judged lines to ``out_dir`` and read the typed table back; without good lines it is empty."""
    write_outcomes(judged, columns, ["seq", "line"], out_dir)
    schema = judged.select(*columns, F.lit("").alias("outcome")).schema
    return judged.sparkSession.read.schema(schema).parquet(out_dir).where(F.col("outcome") == F.lit(TYPED)).select(*columns)


def rank_logged_items(lines: DataFrame, out_dir: str, n: int = 5, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Every ``slide``, the ``n`` most viewed items of the past ``size``, from raw shop-action lines."""
    actions = write_typed(parse_action_lines(lines), ACTION_COLUMNS, out_dir)
    return rank_items(count_item_views(product_views(actions), size, slide), n)


def hot_items_from_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most viewed items of each window from the landed shop-action lines."""
    use_utc(spark)
    return rank_logged_items(read_table(spark, tables_dir, "action_lines"), out_dir or run_dir(spark, "hot_items"))


def hot_items_from_files(spark: SparkSession, files: str, out_dir: str | None = None, show: bool = True) -> DataFrame:
    """The most viewed items of each window from shop-action text files, printed in window order if ``show``."""
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "hot_items")
    rank_logged_items(read_text_lines(spark, files, f"{out_dir}/lines"), f"{out_dir}/actions").write.mode("overwrite").parquet(f"{out_dir}/top_items")
    ranked = spark.read.parquet(f"{out_dir}/top_items")
    if show:
        print_report(ranking_report(ranked, "item_id", "view_count", "item_id"))
    return ranked


def reconcile_order_files(spark: SparkSession, files: str, out_dir: str | None = None) -> DataFrame:
    """Each order of the order-event text files as paid, paid late, unpaid or paid without create."""
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "order_files")
    judged = parse_delimited(read_text_lines(spark, files, f"{out_dir}/lines"), "order_events")
    return reconcile(write_typed(judged, ORDER_COLUMNS, f"{out_dir}/order_events"))


HOT_ITEMS_SQL = f"WITH shop_actions AS ({LOAD_SHOP_ACTIONS_SQL}) SELECT * FROM ({TOP_ITEMS_SQL})"
