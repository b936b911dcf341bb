"""Addresses that try many accounts."""

from shoplens.plans import attacks
from tests.oracle import assert_matches_sql


def test_matches_sql(spark, sf01, odd_dir):
    assert assert_matches_sql(attacks.login_attack_ips(spark, sf01), sf01, attacks.LOGIN_ATTACK_IPS_SQL) > 0
    assert_matches_sql(attacks.login_attack_ips(spark, odd_dir), odd_dir, attacks.LOGIN_ATTACK_IPS_SQL)


def test_limits_of_time_and_accounts(spark, tmp_path):
    # Made-up attempts: ten accounts within 599 s, ten within 600 s, nine at once.
    rows = [(i, i, "10.0.0.1", "fail", 599 if i == 9 else 0) for i in range(10)]
    rows += [(20 + i, i, "10.0.0.2", "fail", 600 if i == 9 else 0) for i in range(10)]
    rows += [(40 + i, i % 9, "10.0.0.3", "fail", 7) for i in range(30)]
    spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, epoch_s long").write.parquet(str(tmp_path / "gateway_logins.parquet"))
    found = attacks.login_attack_ips(spark, str(tmp_path)).selectExpr("ip", "unix_seconds(first_alert_ts)", "peak_accounts", "accounts", "fails").collect()
    assert [tuple(r) for r in found] == [("10.0.0.1", 599, 10, 10, 10)]
