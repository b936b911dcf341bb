"""Failed-login detectors: DuckDB checks, a plain-Python model and edge cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.plans import lateness, logins
from tests.oracle import assert_matches_sql, duck

CASES = [
    (logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.consecutive_login_fails, logins.CONSECUTIVE_LOGIN_FAILS_SQL),
    (logins.login_alerts_by_ip, logins.LOGIN_ALERTS_BY_IP_SQL),
    (lateness.late_ad_clicks, lateness.LATE_AD_CLICKS_SQL),
    (lateness.late_login_events, lateness.LATE_LOGIN_EVENTS_SQL),
    (lateness.late_order_events, lateness.LATE_ORDER_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_matches_sql(job(spark, odd_dir), odd_dir, sql) > 0


def burst_model(rows, within=2, max_fails=2):
    """The burst rule applied literally, one user at a time."""
    by_user = {}
    for seq, user, kind, t in rows:
        by_user.setdefault(user, []).append((t, seq, kind == "fail"))
    out = []
    for user, events in by_user.items():
        events.sort()
        burst = None
        for t, _, is_fail in events:
            if burst and t > burst[0] + within:
                if burst[2] > max_fails:
                    out.append((user, burst[0], burst[1], burst[2]))
                burst = None
            if burst is None:
                if is_fail:
                    burst = [t, t, 1]
            elif is_fail:
                burst[1], burst[2] = t, burst[2] + 1
            else:
                burst = None
        if burst and burst[2] > max_fails:
            out.append((user, burst[0], burst[1], burst[2]))
    return sorted(out)


def _epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp())


def _bursts(spark, d, **kw):
    return sorted((r.user_id, _epoch(r.first_fail_ts), _epoch(r.last_fail_ts), r.fail_count)
                  for r in logins.login_fail_bursts(spark, d, **kw).collect())


def test_bursts_equal_plain_model_on_odd_rows(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT seq, user_id, event_type, epoch_s FROM login_events "
        "WHERE seq IS NOT NULL AND user_id IS NOT NULL AND epoch_s IS NOT NULL").fetchall()
    want = burst_model(rows)
    assert want and _bursts(spark, odd_dir) == want


LOGIN_SCHEMA = "seq long, user_id long, ip string, event_type string, epoch_s long"


def _write(spark, tmp_path, rows):
    spark.createDataFrame(rows, LOGIN_SCHEMA).write.parquet(str(tmp_path / "login_events.parquet"))
    return str(tmp_path)


def test_three_detectors_disagree_on_out_of_order_success(spark, tmp_path):
    # A success that arrives in the middle of four fails belongs after all of them by event time.
    t = 1_700_000_000
    rows = [(1, 5, None, "fail", t), (2, 5, None, "fail", t + 1), (3, 5, None, "success", t + 9),
            (4, 5, None, "fail", t + 1), (5, 5, None, "fail", t + 2)]
    d = _write(spark, tmp_path, rows)
    pairs = sorted((r.first_seq, r.last_seq) for r in logins.login_fail_pairs(spark, d).collect())
    consecutive = sorted((r.first_seq, r.last_seq) for r in logins.consecutive_login_fails(spark, d).collect())
    assert pairs == [(1, 2), (2, 4), (4, 5)]
    assert consecutive == [(1, 2), (4, 5)]
    assert _bursts(spark, d) == [(5, t, t + 2, 4)]


def test_detector_edges(spark, tmp_path):
    t = 1_700_000_000
    rows = [
        # user 1: gap of exactly 2 s gives no pair; equal times do
        (1, 1, None, "fail", t), (2, 1, None, "fail", t + 2), (3, 1, None, "fail", t + 2),
        # user 2: success between two fails breaks them; null type is a non-fail
        (4, 2, "a", "fail", t), (5, 2, "a", "success", t), (6, 2, "a", "fail", t + 1), (7, 2, "a", None, t + 1),
        # user 3: three fails then a success before the deadline cancels the burst
        (8, 3, "b", "fail", t), (9, 3, "b", "fail", t + 1), (10, 3, "b", "fail", t + 1), (11, 3, "b", "success", t + 2),
        # user 4: a late fail arriving after a newer one still alerts in arrival order (signed gap)
        (12, 4, "c", "fail", t + 100), (13, 4, "c", "fail", t),
        # user 5: four fails, the fourth after the deadline: burst of three, then a lone fail
        (14, 5, "d", "fail", t), (15, 5, "d", "fail", t + 1), (16, 5, "d", "fail", t + 2), (17, 5, "d", "fail", t + 3),
    ]
    d = _write(spark, tmp_path, rows)
    pairs = sorted((r.user_id, r.first_seq, r.last_seq) for r in logins.login_fail_pairs(spark, d).collect())
    assert pairs == [(1, 2, 3), (3, 8, 9), (3, 9, 10), (5, 14, 15), (5, 15, 16), (5, 16, 17)]
    consecutive = sorted((r.user_id, r.first_seq, r.last_seq) for r in logins.consecutive_login_fails(spark, d).collect())
    assert (4, 12, 13) in consecutive and (1, 1, 2) not in consecutive
    assert _bursts(spark, d) == burst_model([(s, u, k, e) for s, u, _, k, e in rows])
    assert _bursts(spark, d) == [(1, t, t + 2, 3), (5, t, t + 2, 3)]


def test_bursts_match_recursive_sql(spark, odd_dir):
    assert assert_matches_sql(logins.login_fail_bursts(spark, odd_dir), odd_dir, logins.LOGIN_FAIL_BURSTS_SQL) > 0


@pytest.mark.parametrize("within", [0, 2, 7])
def test_bursts_of_a_run_that_lasts_for_hours(spark, tmp_path, within):
    # Made-up attempts: a bot fails every few seconds for hours, with a rare success.
    draw, t, rows = random.Random(within), 1_700_000_000, []
    for seq in range(6000):
        t += draw.choice((0, 0, 1, 1, 2))
        rows.append((seq, 1 + seq % 2 * (seq > 3000), "10.0.0.1", "success" if draw.random() < 0.0005 else "fail", t))
    want = burst_model([(s, u, k, e) for s, u, _, k, e in rows], within)
    assert len(want) > 300
    assert _bursts(spark, _write(spark, tmp_path, rows), within_s=within) == want
