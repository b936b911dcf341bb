"""The n-gram join against comparing every pair of documents."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import near_dedup, ngram_join
from shoplens.llm import text as T
from tests.llm.exact import exact_components


def found(docs, **how):
    return {r.doc_id: r.component_id for r in ngram_join.join_similar(docs, **how).collect()}


@pytest.mark.parametrize(("words", "similarity"), [(4, 85), (2, 60)])
def test_classes_equal_comparing_all_pairs(spark, words, similarity):
    draw = random.Random(words)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    texts = [None, "", "one", "ONE ", " \n", "one two"]
    for size in (3, 12, 60, 200):
        for _ in range(5):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(len(copy))] = word()
                texts.append(" ".join(copy + base[: draw.choice((0, 0, 0, size // 12))]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, component int")
    assert found(docs, words=words, similarity=similarity) == exact_components(rows, words, similarity / 100)


def test_classes_of_the_stored_table(spark, sf001):
    docs = T.read_table(spark, sf001, "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    result = ngram_join.document_links(spark, sf001)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: r.component_id for r in result.collect()} == exact_components(rows, 4, 0.85)


def test_pages_of_one_template_do_not_meet(spark):
    template = [f"word{i}" for i in range(300)]
    page = lambda i: " ".join(template + [f"own{i}x{k}" for k in range(45)])
    docs = spark.createDataFrame([(i, page(i)) for i in range(300)], "doc_id bigint, text string")
    first = ngram_join.prefixes(near_dedup.full_sets(docs, 4), 85).withColumn("component", F.col("id"))
    assert ngram_join.meet_others(first, 85).count() == 0
    assert found(docs, words=4, similarity=85) == {i: i for i in range(300)}


def test_repeated_rows_and_no_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text), (7, None)], "doc_id bigint, text string")
    assert found(docs) == {3: 3, 5: 3, None: None, 7: 7}
    assert ngram_join.join_similar(docs).count() == 5
    assert ngram_join.join_similar(docs.limit(0)).count() == 0
