"""Held-out accuracy of the language and toxicity models, and their odd rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language, toxicity
from shoplens.llm import text as T


def test_languages_of_held_out_documents(spark, sf01):
    found = language.document_languages(spark, sf01).where("held_out")
    right = found.join(T.read_table(spark, sf01, "documents"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_spans_and_odd_texts(spark):
    # Invented sentences in two languages.
    english, german = "the cat and the dog went to the house with them ", "der hund und die katze gingen nicht in das haus "
    rows = [(i, english * 3, "en") for i in range(20)] + [(i + 20, german * 3, "de") for i in range(20)]
    model = language.train(language.training_rows(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    odd = [(1, None), (2, ""), (3, "12 !!"), (5, "\u0301\u0308 \u0301"), (4, english * 4 + german * 2), (None, german), (4, german)]
    found = language.label_languages(spark.createDataFrame(odd, "doc_id bigint, text string"), model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "und", "en", "de", "de"]
    assert [s.lang for s in found[4].spans] == ["en", "de"]
    assert [r.score for r in found[:4]] == [0.0, 0.0, 0.0, 0.0]


def test_texts_in_other_languages_are_dropped(spark, sf01):
    docs = T.read_table(spark, sf01, "documents").select("doc_id", "text", "lang")
    texts = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności", "Все люди рождаются свободными и равными", "12 !!", None]
    others = spark.createDataFrame([(-i - 1, text, None) for i, text in enumerate(texts)], docs.schema)
    with_letters = docs.where(r"text rlike '\\p{L}'").count()
    kept = language.drop_unknown(docs.union(others), language.training_rows(docs))
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.998 * with_letters
    unlabelled = language.drop_unknown(others, language.training_rows(others))
    assert sorted(r.doc_id for r in unlabelled.collect()) == [-2, -1]


def test_a_text_that_switches_at_every_word_fits_worse(spark):
    # Invented sentences in two languages, and their words dealt out in turn.
    english, german = "the cat and the dog went to the house with them ", "der hund und die katze gingen nicht in das haus "
    rows = [(i, text * 3, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 20)]
    model = language.train(language.training_rows(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    mixed = " ".join(w for pair in zip(english.split(), german.split(), strict=False) for w in pair)
    apart = " ".join([*english.split()[:10], *german.split()[:10]])
    fits = language.text_fits(model, pa.array([" ".join(mixed.split()[:20]), apart]))
    assert fits[0] < fits[1] - 0.01


def test_a_wrong_label_does_not_open_the_language_filter(spark, sf01):
    docs = T.read_table(spark, sf01, "documents").select("doc_id", "text", "lang")
    # An invented wrong label: a text in Cyrillic script marked as English.
    other = "Все люди рождаются свободными и равными в своем достоинстве и правах "
    wrong = spark.createDataFrame([(-1, other * 3, "en")], docs.schema)
    kept = language.drop_unknown(spark.createDataFrame([(-2, other, None)], docs.schema), language.training_rows(docs.union(wrong)))
    assert kept.count() == 0


def test_rare_languages_are_learned(spark):
    ids = spark.range(20_000).selectExpr("id as doc_id", "'some text' as text", "if(id in (5, 6, 7, 8, 9, 10), 'rare', 'common') as lang")
    langs = [r.lang for r in language.training_rows(ids, most=100).collect()]
    assert langs.count("rare") >= 3
    assert 50 < langs.count("common") < 150


def test_toxicity_of_held_out_documents(spark, sf01):
    rows = toxicity.document_toxicity(spark, sf01).where("held_out").join(T.read_table(spark, sf01, "labels"), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    ranked = sum(a > b for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert ranked > 0.8
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.05 * len(clean)


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.train(toxicity.training_rows(docs, labels))
    assert model is None
    assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == pytest.approx([0, 0, 0])
