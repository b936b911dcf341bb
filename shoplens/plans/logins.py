"""Who keeps failing to log in?

A fail is a login attempt whose type is exactly ``'fail'``; any other value,
null included, is a non-fail.  Three detectors answer with different
trade-offs:

* ``login_fail_pairs``: two fails of a user that are neighbours in event
  time (all attempts ordered by time, then arrival) less than ``within``
  apart.  Robust to disorder.
* ``consecutive_login_fails``: a fail that follows the user's previous fail
  in *arrival* order with a signed gap below ``within``, so it can alert at
  once without waiting for late rows.  A non-fail in between forgets.
* ``login_fail_bursts``: more than ``max_fails`` fails within ``within`` of a
  first fail with no success between (a deadline that never extends).

Per-user scans use the chunked scans of ``operators.scan`` (chunked by day
of event time, or by blocks of arrival offsets) so an attacked account with
a large share of all attempts is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.time import SECONDS_PER_DAY, floor_div, floor_multiple, local_day
from shoplens.operators.scan import neighbours, running_max
from shoplens.session import use_utc
from shoplens.sources.tables import read_table
from shoplens.sources.typed import typed_rows

FAIL = "fail"
WITHIN_S = 2
MAX_FAILS = 2
SEQ_BLOCK = 1 << 20
PAIR_CHUNK_S = 600
PAIR_COLUMNS = ["user_id", "first_seq", "last_seq", "first_fail_ts", "last_fail_ts", "message"]


def login_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login attempts with ``epoch_s`` and ``is_fail``."""
    logins = typed_rows(read_table(spark, tables_dir, "login_events"), "login_events")
    return prepare(logins)


def prepare(logins: DataFrame) -> DataFrame:
    """Add ``epoch_s`` and ``is_fail`` to typed login rows."""
    return logins.withColumn("epoch_s", F.unix_seconds("ts")).withColumn(
        "is_fail", F.coalesce(F.col("event_type") == F.lit(FAIL), F.lit(False))
    )


def _pair_message(within_s: int) -> F.Column:
    return F.format_string(
        "user %d failed to log in twice within %d seconds (attempts %d and %d)",
        F.col("user_id"), F.lit(within_s), F.col("first_seq"), F.col("last_seq"),
    )


def fail_pairs(attempts: DataFrame, within_s: int = WITHIN_S, chunk_s: int = PAIR_CHUNK_S) -> DataFrame:
    """Neighbouring fails in event-time order, less than ``within_s`` apart.

    Attempts are compared within short chunks of time, so an attacked account
    is spread over many tasks.  The last ``within_s`` of each chunk are also
    put at the head of the next one, which then sees every neighbour that is
    near enough.  Keeps ``ip`` of the later fail for attribution.
    """
    own = floor_div(F.col("epoch_s"), chunk_s)
    chunks = F.sequence(own, floor_div(F.col("epoch_s") + F.lit(within_s), chunk_s))
    rows = attempts.select("user_id", "seq", "epoch_s", "ts", "ip", "is_fail", own.alias("own"), F.explode(chunks).alias("chunk"))
    order = Window.partitionBy("user_id", "chunk").orderBy("epoch_s", "seq")
    paired = rows.withColumn("prev", F.lag(F.struct("seq", "ts", "epoch_s", "is_fail")).over(order))
    pairs = paired.where(
        (F.col("chunk") == F.col("own")) & F.col("is_fail") & F.col("prev.is_fail")
        & (F.col("epoch_s") - F.col("prev.epoch_s") < F.lit(within_s))
    )
    return pairs.select(
        "user_id",
        F.col("prev.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("prev.ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
        "ip",
    ).withColumn("message", _pair_message(within_s))


def consecutive_fails(attempts: DataFrame, within_s: int = WITHIN_S, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Fails following the user's previous attempt, itself a fail, in arrival order.

    The gap is signed (this time minus the remembered one), so a fail that
    arrives out of order qualifies however old it is.
    """
    nb = neighbours(
        attempts.select("user_id", "seq", "epoch_s", "ts", "is_fail"),
        ["user_id"], ["seq"], floor_div(F.col("seq"), seq_block),
        ["seq", "ts", "epoch_s", "is_fail"],
    )
    hits = nb.where(
        F.col("is_fail") & F.col("prev_is_fail") & (F.col("epoch_s") - F.col("prev_epoch_s") < F.lit(within_s))
    )
    return hits.select(
        "user_id",
        F.col("prev_seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("prev_ts").alias("first_fail_ts"),
        F.col("ts").alias("last_fail_ts"),
    ).withColumn("message", _pair_message(within_s))


#: Shortest part of a run of fails that is handled on its own.
BURST_CHUNK_S = 600


def _run_bursts(fails: DataFrame, within_s: int) -> DataFrame:
    """Cut each run of fails into bursts: user_id, first_s, last_s, fail_count and stop_s.

    A burst takes in the fails up to ``within_s`` after its first, and the next
    one starts at the first fail after that.  So where bursts start depends on
    all of the run before.  To split a long run, each chunk of it is summed up
    by one short list: for every moment at which a burst from before may end,
    how far the chunk's own last burst reaches into the next chunk.  Following
    these lists gives each chunk its first start, and all chunks are then cut
    at the same time.
    """
    length = max(BURST_CHUNK_S, 50 * (within_s + 1))
    # A chunk also sees the seconds after it that its last burst can reach.
    seen_by = F.array_distinct(F.array(floor_multiple(F.col("epoch_s"), length), floor_multiple(F.col("epoch_s") - within_s, length)))
    run = ["user_id", "run_seq"]
    seconds = fails.select(*run, "epoch_s", "stop_s", F.explode(seen_by).alias("chunk_s")).groupBy(*run, "chunk_s", "epoch_s").agg(
        F.count(F.lit(1)).alias("fails"), F.max("stop_s").alias("stop_s")
    )
    chunks = seconds.groupBy(*run, "chunk_s").agg(F.array_sort(F.collect_list(F.struct("epoch_s", "fails", "stop_s"))).alias("seconds"))
    end = F.col("chunk_s") + length

    def starts(free: Column, second: Column) -> Column:
        return (second["epoch_s"] >= free) & (second["epoch_s"] < end)

    def reach(taken: Column) -> Column:
        """Seconds of the next chunk that are taken when the first ``taken`` of this one are."""
        free = F.aggregate("seconds", F.col("chunk_s") + taken, lambda free, x: F.when(starts(free, x), x["epoch_s"] + within_s + 1).otherwise(free))
        return F.greatest(free - end, F.lit(0)).cast("int")

    summaries = chunks.select(*run, "chunk_s", F.transform(F.sequence(F.lit(0), F.lit(within_s)), reach).alias("reach"))
    long_runs = summaries.groupBy(*run).agg(F.array_sort(F.collect_list(F.struct("chunk_s", "reach"))).alias("chunks")).where(F.size("chunks") > 1)
    none = F.struct(F.lit(0).alias("taken"), F.array().cast("array<struct<chunk_s:bigint,taken:int>>").alias("done"))
    follow = F.aggregate("chunks", none, lambda a, c: F.struct(
        c["reach"][a["taken"]].alias("taken"), F.concat(a["done"], F.array(F.struct(c["chunk_s"].alias("chunk_s"), a["taken"].alias("taken")))).alias("done")
    ))
    taken = long_runs.select(*run, F.explode(follow["done"]).alias("chunk")).select(*run, "chunk.*")

    placed = chunks.join(taken, [*run, "chunk_s"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    numbered = F.transform("seconds", lambda x, i: F.struct(x["epoch_s"].alias("epoch_s"), (i + 1).alias("at")))
    first = F.struct((F.col("chunk_s") + F.col("taken")).alias("free"), F.array().cast("array<int>").alias("at"))
    cut = F.aggregate(numbered, first, lambda a, x: F.when(
        starts(a["free"], x), F.struct((x["epoch_s"] + within_s + 1).alias("free"), F.concat(a["at"], F.array(x["at"])).alias("at"))
    ).otherwise(a))
    bursts = placed.select("user_id", "seconds", F.explode(cut["at"]).alias("at"))
    bursts = bursts.select("user_id", F.slice("seconds", F.col("at"), F.lit(within_s + 1)).alias("held"))
    bursts = bursts.withColumn("held", F.filter("held", lambda x: x["epoch_s"] <= F.col("held")[0]["epoch_s"] + within_s))
    return bursts.select(
        "user_id", F.col("held")[0]["epoch_s"].alias("first_s"), F.element_at("held", -1)["epoch_s"].alias("last_s"),
        F.aggregate("held", F.lit(0).cast("long"), lambda n, x: n + x["fails"]).alias("fail_count"), F.element_at("held", -1)["stop_s"].alias("stop_s"),
    )


def fail_bursts(
    attempts: DataFrame,
    within_s: int = WITHIN_S,
    max_fails: int = MAX_FAILS,
    chunk_s: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Bursts of more than ``max_fails`` fails within ``within_s`` of a first fail.

    Attempts are scanned per user in event-time order.  A non-fail always
    leaves no burst open, and so does a gap longer than ``within_s`` (it is
    past any open deadline), so each user's attempts split into independent
    runs of fails.  Runs are found with chunked scans, and long ones are cut
    into bursts in chunks too, so no task grows with one account.  Only the
    run's last burst can be cancelled: by a non-fail right after it, at or
    before its deadline.
    """
    nb = neighbours(
        attempts.select("user_id", "seq", "epoch_s", "is_fail"),
        ["user_id"], ["epoch_s", "seq"], floor_div(F.col("epoch_s"), chunk_s),
        ["epoch_s", "is_fail"],
    )
    gap_before = F.col("epoch_s") - F.col("prev_epoch_s") > F.lit(within_s)
    fails = nb.where(F.col("is_fail")).select(
        "user_id", "seq", "epoch_s",
        (~F.col("has_prev") | ~F.col("prev_is_fail") | gap_before).alias("starts_run"),
                F.when(F.col("has_next") & ~F.col("next_is_fail"), F.col("next_epoch_s")).alias("stop_s"),
    )
    with_run = running_max(
        fails, ["user_id"], ["epoch_s", "seq"], floor_div(F.col("epoch_s"), chunk_s),
        F.when(F.col("starts_run"), F.struct("epoch_s", "seq")), "run_start",
    ).select("user_id", F.col("run_start.seq").alias("run_seq"), "epoch_s", "stop_s")
    bursts = _run_bursts(with_run, within_s).where(F.col("fail_count") > max_fails)
    kept = bursts.where(F.col("stop_s").isNull() | (F.col("stop_s") > F.col("first_s") + within_s)).select(
        "user_id", F.timestamp_seconds("first_s").alias("first_fail_ts"), F.timestamp_seconds("last_s").alias("last_fail_ts"), "fail_count"
    )
    message = F.format_string(
        "user %d failed to log in %d times within %d seconds", F.col("user_id"), F.col("fail_count"), F.lit(within_s)
    )
    return kept.withColumn("message", message)


def login_fail_pairs(spark: SparkSession, tables_dir: str, within_s: int = WITHIN_S) -> DataFrame:
    """Neighbouring fails of a user in event time, less than ``within_s`` apart."""
    use_utc(spark)
    return fail_pairs(login_attempts(spark, tables_dir), within_s).select(*PAIR_COLUMNS)


def consecutive_login_fails(spark: SparkSession, tables_dir: str, within_s: int = WITHIN_S) -> DataFrame:
    """A fail right after the user's previous fail in arrival order, less than ``within_s`` later."""
    use_utc(spark)
    return consecutive_fails(login_attempts(spark, tables_dir), within_s).select(*PAIR_COLUMNS)


def login_fail_bursts(spark: SparkSession, tables_dir: str, within_s: int = WITHIN_S,
                      max_fails: int = MAX_FAILS) -> DataFrame:
    """Warnings for more than ``max_fails`` fails within ``within_s`` of a first fail."""
    use_utc(spark)
    return fail_bursts(login_attempts(spark, tables_dir), within_s, max_fails)


def login_alerts_by_ip(spark: SparkSession, tables_dir: str, within_s: int = WITHIN_S) -> DataFrame:
    """Per client IP and UTC day: failed-login pairs caused and accounts hit."""
    use_utc(spark)
    pairs = fail_pairs(login_attempts(spark, tables_dir), within_s)
    day = local_day(F.unix_seconds("last_fail_ts"), 0)
    return pairs.groupBy("ip", day.alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("accounts")
    )


# DuckDB statements stating each job's result, used by the tests.
_ATTEMPTS_SQL = """
SELECT seq, user_id, ip, epoch_s, make_timestamp(epoch_s * 1000000) AS ts, coalesce(event_type = 'fail', false) AS f
FROM login_events WHERE seq IS NOT NULL AND user_id IS NOT NULL AND epoch_s IS NOT NULL
"""

_PAIR_SELECT = """
SELECT user_id, pseq AS first_seq, seq AS last_seq, pts AS first_fail_ts, ts AS last_fail_ts,
       printf('user %d failed to log in twice within %d seconds (attempts %d and %d)', user_id, 2, pseq, seq) AS message
"""

LOGIN_FAIL_PAIRS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
     l AS (SELECT *, lag(f) OVER w AS pf, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts
           FROM a WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
{_PAIR_SELECT} FROM l WHERE f AND pf AND epoch_s - pe < 2
"""

CONSECUTIVE_LOGIN_FAILS_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
     l AS (SELECT *, lag(f) OVER w AS pf, lag(epoch_s) OVER w AS pe, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts
           FROM a WINDOW w AS (PARTITION BY user_id ORDER BY seq))
{_PAIR_SELECT} FROM l WHERE f AND pf AND epoch_s - pe < 2
"""

LOGIN_ALERTS_BY_IP_SQL = f"""
WITH a AS ({_ATTEMPTS_SQL}),
     l AS (SELECT *, lag(f) OVER w AS pf, lag(epoch_s) OVER w AS pe
           FROM a WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT ip, CAST(ts AS DATE) AS day, count(*)::BIGINT AS pairs, count(DISTINCT user_id)::BIGINT AS accounts
FROM l WHERE f AND pf AND epoch_s - pe < 2 GROUP BY ip, CAST(ts AS DATE)
"""

# The burst rule stated directly as a recursive walk over each user's
# attempts in (time, arrival) order, one attempt per step.  State: the open
# burst's first fail t0, last fail and count (t0 null when none is open).
LOGIN_FAIL_BURSTS_SQL = f"""
WITH RECURSIVE e AS (
    SELECT user_id, epoch_s, f, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS rn
    FROM ({_ATTEMPTS_SQL})),
walk(user_id, rn, t0, last_s, n, out_t0, out_last, out_n) AS (
    SELECT DISTINCT user_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
    FROM e
    UNION ALL
    SELECT w.user_id, e.rn,
           CASE WHEN w.t0 IS NULL OR e.epoch_s > w.t0 + 2 THEN (CASE WHEN e.f THEN e.epoch_s END)
                ELSE (CASE WHEN e.f THEN w.t0 END) END,
           CASE WHEN w.t0 IS NULL OR e.epoch_s > w.t0 + 2 THEN (CASE WHEN e.f THEN e.epoch_s END)
                ELSE (CASE WHEN e.f THEN e.epoch_s END) END,
           CASE WHEN w.t0 IS NULL OR e.epoch_s > w.t0 + 2 THEN (CASE WHEN e.f THEN 1 ELSE 0 END)
                ELSE (CASE WHEN e.f THEN w.n + 1 ELSE 0 END) END,
           CASE WHEN w.t0 IS NOT NULL AND e.epoch_s > w.t0 + 2 AND w.n > 2 THEN w.t0 END,
           CASE WHEN w.t0 IS NOT NULL AND e.epoch_s > w.t0 + 2 AND w.n > 2 THEN w.last_s END,
           CASE WHEN w.t0 IS NOT NULL AND e.epoch_s > w.t0 + 2 AND w.n > 2 THEN w.n END
    FROM walk w JOIN e ON e.user_id = w.user_id AND e.rn = w.rn + 1),
bursts AS (
    SELECT user_id, out_t0 AS t0, out_last AS last_s, out_n AS n FROM walk WHERE out_t0 IS NOT NULL
    UNION ALL
    SELECT user_id, t0, last_s, n FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rn DESC) AS k FROM walk) WHERE k = 1 AND t0 IS NOT NULL AND n > 2)
SELECT user_id, make_timestamp(t0 * 1000000) AS first_fail_ts, make_timestamp(last_s * 1000000) AS last_fail_ts,
       n::BIGINT AS fail_count, printf('user %d failed to log in %d times within %d seconds', user_id, n, 2) AS message
FROM bursts
"""
