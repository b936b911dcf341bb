"""Whole jobs from raw text, with their typed tables, quarantines and printed results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from shoplens.plans import feeds
from shoplens.plans.ingest import ACTION_LINE_REJECTS_SQL
from shoplens.sources.files import read_text_lines
from tests.oracle import assert_matches_sql


def write_text(tables_dir: str, table: str, folder, parts: int) -> list[str]:
    """The lines of a table in arrival order, as ``parts`` text files."""
    lines = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).sort_by("seq")["line"].to_pylist()
    folder.mkdir()
    size = len(lines) // parts + 1
    for i in range(parts):
        (folder / f"{i}.txt").write_bytes("".join(f"{line}\n" for line in lines[i * size : (i + 1) * size]).encode())
    return lines


def test_lines_of_many_files_are_numbered_in_order(spark, odd_dir, tmp_path):
    lines = write_text(odd_dir, "action_lines", tmp_path / "log", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # several parts for each file
    try:
        rows = read_text_lines(spark, str(tmp_path / "log"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.seq, r.line) for r in rows) == list(enumerate(lines))


def test_hot_items_from_landed_lines(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    assert assert_matches_sql(feeds.hot_items_from_log(spark, odd_dir, out), odd_dir, feeds.HOT_ITEMS_SQL) > 0
    bad = spark.read.parquet(out).where("outcome = 'quarantine'").select("seq", "reason", "line")
    assert assert_matches_sql(bad, odd_dir, ACTION_LINE_REJECTS_SQL) > 0


def test_hot_items_from_text_files_are_printed(spark, odd_dir, tmp_path, capsys):
    write_text(odd_dir, "action_lines", tmp_path / "log", 2)
    ranked = feeds.hot_items_from_files(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert assert_matches_sql(ranked, odd_dir, feeds.HOT_ITEMS_SQL) > 0
    printed = capsys.readouterr().out
    assert printed.count("window_end: ") == ranked.select("window_end").distinct().count()
    assert printed.count("item_id=") == ranked.count()


def test_log_without_good_lines(spark, tmp_path, capsys):
    (tmp_path / "log.txt").write_text("no fields\n\n")
    assert feeds.hot_items_from_files(spark, str(tmp_path / "log.txt"), str(tmp_path / "a")).count() == 0
    (tmp_path / "empty.txt").write_text("")
    assert feeds.hot_items_from_files(spark, str(tmp_path / "empty.txt"), str(tmp_path / "b")).count() == 0
    assert capsys.readouterr().out == ""
