"""Load raw and stored event data into typed tables with a quarantine.

Each load job reads its input once and writes one Parquet dataset
partitioned by ``outcome``: ``outcome=typed`` holds the typed rows and
``outcome=quarantine`` the rows that failed with their reason.  Either
folder can be read as a table of its own.  Output goes to a fresh folder
under the shared folder (``spark.checkpoint.dir``) unless the caller names
one; a rerun into the same folder replaces its contents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_dir, use_utc
from shoplens.sources.lines import (
    ACCESS_COLUMNS,
    ACTION_COLUMNS,
    REJECT_COLUMNS,
    parse_access_lines,
    parse_action_lines,
)
from shoplens.sources.tables import SCHEMAS, read_table
from shoplens.sources.typed import SPECS, judge_table

TYPED = "typed"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadResult:
    """Where a load job wrote its tables, and how many rows went where."""

    typed_path: str
    quarantine_path: str
    typed_rows: int
    quarantined_rows: int


def write_outcomes(judged: DataFrame, typed_cols: list[str], raw_cols: list[str], out_dir: str) -> None:
    """Write typed and quarantined rows of ``judged`` in one pass.

    Typed rows keep only ``typed_cols``; quarantined rows keep ``raw_cols``
    and ``reason``; the other columns are null in each part.
    """
    good = F.col("reason").isNull()
    columns = list(dict.fromkeys([*typed_cols, *raw_cols]))
    projected = judged.select(
        F.when(good, F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
        *[
            (F.col(c) if c in typed_cols and c in raw_cols
             else F.when(good, F.col(c)) if c in typed_cols
             else F.when(~good, F.col(c))).alias(c)
            for c in columns
        ],
        "reason",
    )
    projected.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)


def read_outcome(spark: SparkSession, out_dir: str, outcome: str, columns: list[str]) -> DataFrame:
    """One part of a load job's output as a table."""
    return spark.read.parquet(f"{out_dir}/outcome={outcome}").select(*columns)


def summarize(spark: SparkSession, out_dir: str) -> LoadResult:
    """Row counts per outcome of a written load."""
    counts = {
        r["outcome"]: r["n"]
        for r in spark.read.parquet(out_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return LoadResult(
        f"{out_dir}/outcome={TYPED}", f"{out_dir}/outcome={QUARANTINE}", counts.get(TYPED, 0), counts.get(QUARANTINE, 0)
    )


def run_action_lines_load(spark: SparkSession, tables_dir: str, out_dir: str) -> LoadResult:
    """Parse ``action_lines`` into typed shop actions and quarantined lines."""
    use_utc(spark)
    judged = parse_action_lines(read_table(spark, tables_dir, "action_lines"))
    write_outcomes(judged, ACTION_COLUMNS, ["seq", "line"], out_dir)
    return summarize(spark, out_dir)


def run_access_lines_load(spark: SparkSession, tables_dir: str, out_dir: str) -> LoadResult:
    """Parse ``access_lines`` into typed requests and quarantined lines."""
    use_utc(spark)
    judged = parse_access_lines(read_table(spark, tables_dir, "access_lines"))
    write_outcomes(judged, ACCESS_COLUMNS, ["seq", "line"], out_dir)
    return summarize(spark, out_dir)


def run_table_load(spark: SparkSession, tables_dir: str, name: str, out_dir: str) -> LoadResult:
    """Validate a stored event table into typed rows and quarantined rows."""
    use_utc(spark)
    judged = judge_table(read_table(spark, tables_dir, name), name)
    raw_cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    write_outcomes(judged, list(SPECS[name].typed), raw_cols, out_dir)
    return summarize(spark, out_dir)


def load_shop_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed shop actions parsed from raw lines (bad lines quarantined)."""
    out_dir = out_dir or run_dir(spark, "load_shop_actions")
    result = run_action_lines_load(spark, tables_dir, out_dir)
    return read_outcome(spark, out_dir, TYPED, ACTION_COLUMNS) if result.typed_rows else _empty(spark, ACTION_SCHEMA)


def load_access_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed web requests parsed from raw access-log lines (bad lines quarantined)."""
    out_dir = out_dir or run_dir(spark, "load_access_log")
    result = run_access_lines_load(spark, tables_dir, out_dir)
    return read_outcome(spark, out_dir, TYPED, ACCESS_COLUMNS) if result.typed_rows else _empty(spark, ACCESS_SCHEMA)


def _load_table(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, f"load_{name}")
    result = run_table_load(spark, tables_dir, name, out_dir)
    columns = list(SPECS[name].typed)
    if not result.typed_rows:
        return judge_table(read_table(spark, tables_dir, name), name).select(*columns).limit(0)
    return read_outcome(spark, out_dir, TYPED, columns)


def load_ad_clicks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ad clicks; rows missing seq, user, ad or time are quarantined."""
    return _load_table(spark, tables_dir, "ad_clicks", out_dir)


def load_login_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed login attempts; rows missing seq, user or time are quarantined."""
    return _load_table(spark, tables_dir, "login_events", out_dir)


def load_order_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order events; rows missing seq, order, type or time are quarantined."""
    return _load_table(spark, tables_dir, "order_events", out_dir)


def load_marketing_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed marketing events with millisecond event time."""
    return _load_table(spark, tables_dir, "marketing_events", out_dir)


def action_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop-action line that fails parsing, with the first reason."""
    judged = parse_action_lines(read_table(spark, tables_dir, "action_lines"))
    return judged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def access_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access-log line that fails parsing, with the first reason."""
    judged = parse_access_lines(read_table(spark, tables_dir, "access_lines"))
    return judged.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


ACTION_SCHEMA = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint, ts timestamp"
ACCESS_SCHEMA = "seq bigint, ip string, user_id bigint, ts timestamp, method string, url string"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# DuckDB statements for the stored-table loads, used by the tests.
LOAD_AD_CLICKS_SQL = """
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts
FROM ad_clicks WHERE seq IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
"""

LOAD_LOGIN_EVENTS_SQL = """
SELECT seq, user_id, ip, event_type, make_timestamp(epoch_s * 1000000) AS ts
FROM login_events WHERE seq IS NOT NULL AND user_id IS NOT NULL AND epoch_s IS NOT NULL
"""

LOAD_ORDER_EVENTS_SQL = """
SELECT seq, order_id, event_type, tx_id, make_timestamp(epoch_s * 1000000) AS ts
FROM order_events WHERE seq IS NOT NULL AND order_id IS NOT NULL AND event_type IS NOT NULL AND epoch_s IS NOT NULL
"""

LOAD_MARKETING_EVENTS_SQL = """
SELECT user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts
FROM marketing_events WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL
"""

# Shop-action lines judged in DuckDB: trailing empty fields dropped, strict
# integers by full-match pattern and range, checks in the stated order.
_ACTION_FIELDS_SQL = """
WITH s AS (SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM action_lines),
     t AS (SELECT seq, line, len(f) AS n, f[1] AS a, f[2] AS b, f[3] AS c, f[4] AS d, f[5] AS e FROM s),
     j AS (SELECT seq, line, n, d,
                  CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS user_id,
                  CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS item_id,
                  CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id,
                  CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END AS epoch_s
           FROM t),
     r AS (SELECT *, CASE WHEN n < 5 THEN 'too_few_fields'
                          WHEN user_id IS NULL THEN 'bad_user_id'
                          WHEN item_id IS NULL THEN 'bad_item_id'
                          WHEN category_id IS NULL THEN 'bad_category_id'
                          WHEN epoch_s IS NULL OR epoch_s NOT BETWEEN -9223372036854 AND 9223372036854 THEN 'bad_epoch'
                     END AS reason
           FROM j)
"""

LOAD_SHOP_ACTIONS_SQL = _ACTION_FIELDS_SQL + """
SELECT seq, user_id, item_id, category_id, d AS behavior, epoch_s, make_timestamp(epoch_s * 1000000) AS ts
FROM r WHERE reason IS NULL
"""

ACTION_LINE_REJECTS_SQL = _ACTION_FIELDS_SQL + """
SELECT seq, reason, line FROM r WHERE reason IS NOT NULL
"""

_ACCESS_FIELDS_SQL = """
WITH s AS (SELECT seq, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS k FROM access_lines),
     t AS (SELECT seq, line, len(k) AS n, k[1] AS ip, k[4] AS stamp, k[6] AS method, k[7] AS url FROM s),
     j AS (SELECT *, CASE WHEN regexp_full_match(stamp, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          THEN try_strptime(stamp, '%d/%m/%Y:%H:%M:%S') END AS ts
           FROM t),
     r AS (SELECT *, CASE WHEN n < 7 THEN 'too_few_tokens' WHEN ts IS NULL THEN 'bad_time' END AS reason FROM j)
"""

LOAD_ACCESS_LOG_SQL = _ACCESS_FIELDS_SQL + """
SELECT seq, ip, NULL::BIGINT AS user_id, ts::TIMESTAMP AS ts, method, url FROM r WHERE reason IS NULL
"""

ACCESS_LINE_REJECTS_SQL = _ACCESS_FIELDS_SQL + """
SELECT seq, reason, line FROM r WHERE reason IS NOT NULL
"""
