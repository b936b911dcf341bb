"""Validation of stored event tables.

A row is kept when every required field is present; otherwise it goes to
quarantine with the name of the first missing field.  Text values are kept
exactly as delivered (case, spaces, Unicode form, empty strings), because the
detectors downstream compare them exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.time import millis_to_ts, seconds_to_ts


@dataclass(frozen=True)
class TableSpec:
    """Required fields and typed columns of one stored table."""

    required: tuple[str, ...]
    typed: tuple[str, ...]
    epoch: str
    millis: bool = False


SPECS = {
    "ad_clicks": TableSpec(
        ("seq", "user_id", "ad_id", "epoch_s"),
        ("seq", "user_id", "ad_id", "province", "city", "ts"),
        "epoch_s",
    ),
    "login_events": TableSpec(
        ("seq", "user_id", "epoch_s"),
        ("seq", "user_id", "ip", "event_type", "ts"),
        "epoch_s",
    ),
    "order_events": TableSpec(
        ("seq", "order_id", "event_type", "epoch_s"),
        ("seq", "order_id", "event_type", "tx_id", "ts"),
        "epoch_s",
    ),
    "marketing_events": TableSpec(
        ("user_id", "epoch_ms"),
        ("user_id", "behavior", "channel", "ts"),
        "epoch_ms",
        millis=True,
    ),
}


def judge_table(df: DataFrame, name: str) -> DataFrame:
    """Add ``reason`` (first missing required field, or null) and ``ts``."""
    spec = SPECS[name]
    reason = None
    for col in spec.required:
        label = F.lit(f"missing_{col}")
        reason = F.when(F.col(col).isNull(), label) if reason is None else reason.when(F.col(col).isNull(), label)
    to_ts = millis_to_ts if spec.millis else seconds_to_ts
    return df.withColumn("reason", reason).withColumn("ts", to_ts(F.col(spec.epoch)))


def typed_rows(df: DataFrame, name: str) -> DataFrame:
    """The typed rows of a stored table (rows missing a required field dropped)."""
    spec = SPECS[name]
    cond = None
    for col in spec.required:
        cond = F.col(col).isNotNull() if cond is None else cond & F.col(col).isNotNull()
    to_ts = millis_to_ts if spec.millis else seconds_to_ts
    return df.where(cond).withColumn("ts", to_ts(F.col(spec.epoch))).select(*spec.typed)
