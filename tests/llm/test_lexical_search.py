"""Ranked search against its SQL statement, which scores every document."""

import duckdb
import pytest

from shoplens.llm import lexical_search


def rows_of_sql(documents, benchmark):
    con = duckdb.connect()
    for name, path in (("documents", documents), ("benchmark", benchmark)):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(lexical_search.SEARCH_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_ranking_equals_scoring_every_document(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = lexical_search.rank_for_benchmark(spark, path)
    assert sorted(map(tuple, found.collect())) == rows_of_sql(f"{path}/documents.parquet", f"{path}/benchmark.parquet")


def test_odd_texts_ties_and_several_groups(spark, tmp_path, monkeypatch):
    texts = [None, "", " !? ", "Ünder the SEA", "ünder the sea", "under_the-sea 7", "sea sea sea", "東京 tower", "a b c", "the " * 500 + "sea"] + ["same text sea"] * 40
    spark.createDataFrame([(i, t, -i) for i, t in enumerate(texts)], "doc_id bigint, text string, rank int").repartition(4).write.parquet(f"{tmp_path}/docs")
    searches = ["the sea", "sea SEA under", None, "", "東京", "nothing here matches", "7 b", "Ünder ünder"]
    spark.createDataFrame([(i, t, i) for i, t in enumerate(searches)], "item_id bigint, text string, score int").write.parquet(f"{tmp_path}/items")
    docs, items = (spark.read.parquet(f"{tmp_path}/{x}") for x in ("docs", "items"))
    want = rows_of_sql(f"{tmp_path}/docs/*.parquet", f"{tmp_path}/items/*.parquet")
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want
    monkeypatch.setattr(lexical_search, "SEARCH_CHARS", 20)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "sea"), (1, "sea"), (None, "sea"), (2, "land")], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "sea"), (5, "sea"), (None, "land")], "item_id bigint, text string")
    found = lexical_search.rank_documents(docs, items)
    assert sorted(map(str, ((r.item_id, r["rank"], r.doc_id) for r in found.collect()))) == sorted(map(str, [(5, 1, 1), (5, 2, 1)] * 2 + [(None, 1, 2)]))
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
