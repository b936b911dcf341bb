"""Which addresses try many accounts (credential stuffing)?

A fail counts for its account during the next ``within`` seconds.  Fails of
one account that follow each other sooner extend that time, so each account
adds one when it comes into reach of an address and takes one away when it
leaves.  A running sum of these changes gives the accounts in reach without
comparing fails with each other.  The sum runs per address and hour, with the
totals of earlier hours carried over, so a busy address is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.time import floor_div
from shoplens.session import use_utc
from shoplens.sources.tables import read_table

WITHIN_S = 600
MIN_ACCOUNTS = 10
CHUNK_S = 3600

LOGIN_ATTACK_IPS_SQL = """
WITH fails AS (SELECT ip, user_id, epoch_s FROM gateway_logins WHERE event_type = 'fail' AND ip IS NOT NULL),
reach AS (
  SELECT a.ip, a.epoch_s, count(DISTINCT b.user_id) AS accounts
  FROM (SELECT DISTINCT ip, epoch_s FROM fails) a
  JOIN fails b ON a.ip = b.ip AND b.epoch_s > a.epoch_s - 600 AND b.epoch_s <= a.epoch_s
  GROUP BY ALL),
attacks AS (SELECT ip, min(epoch_s) FILTER (accounts >= 10) AS first_s, max(accounts) AS peak FROM reach GROUP BY ip)
SELECT ip, to_timestamp(first_s) AS first_alert_ts, peak AS peak_accounts, count(DISTINCT user_id) AS accounts, count(*) AS fails
FROM attacks JOIN fails USING (ip) WHERE first_s IS NOT NULL GROUP BY ip, first_s, peak
"""


def login_attack_ips(spark: SparkSession, tables_dir: str, within_s: int = WITHIN_S, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Addresses that fail against ``min_accounts`` accounts or more within ``within_s`` seconds."""
    use_utc(spark)
    fails = read_table(spark, tables_dir, "gateway_logins").where("event_type = 'fail' AND ip IS NOT NULL")
    seconds = fails.groupBy("ip", "user_id", "epoch_s").agg(F.count("*").alias("fails"))
    own = Window.partitionBy("ip", "user_id").orderBy("epoch_s")
    gaps = seconds.withColumn("before", F.col("epoch_s") - F.lag("epoch_s").over(own)).withColumn("after", F.lead("epoch_s").over(own) - F.col("epoch_s"))
    comes = F.when(F.coalesce(F.col("before") >= within_s, F.lit(True)), F.struct(F.col("epoch_s").alias("at"), F.lit(1).alias("change")))
    goes = F.when(F.coalesce(F.col("after") >= within_s, F.lit(True)), F.struct((F.col("epoch_s") + within_s).alias("at"), F.lit(-1).alias("change")))
    changes = gaps.select("ip", F.explode(F.array_compact(F.array(comes, goes))).alias("c")).groupBy("ip", "c.at").agg(F.sum("c.change").alias("change"))
    changes = changes.withColumn("chunk", floor_div(F.col("at"), CHUNK_S))

    earlier = Window.partitionBy("ip").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("ip", "chunk").agg(F.sum("change").alias("total")).withColumn("carried", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    running = F.sum("change").over(Window.partitionBy("ip", "chunk").orderBy("at"))
    reach = changes.withColumn("running", running).join(carried.select("ip", "chunk", "carried"), ["ip", "chunk"]).withColumn("reach", F.col("running") + F.col("carried"))
    attacks = reach.groupBy("ip").agg(F.min(F.when(F.col("reach") >= min_accounts, F.col("at"))).alias("first_s"), F.max("reach").alias("peak_accounts"))

    accounts = seconds.groupBy("ip", "user_id").agg(F.sum("fails").alias("fails")).groupBy("ip").agg(F.count("*").alias("accounts"), F.sum("fails").alias("fails"))
    return attacks.where("first_s IS NOT NULL").join(accounts, "ip").select(
        "ip", F.timestamp_seconds("first_s").alias("first_alert_ts"), "peak_accounts", "accounts", "fails"
    )
