"""Near copies, benchmark leaks and fingerprints on small corpora with odd rows."""

import random
import zlib

from shoplens.llm import decontamination, near_dedup, spot_signatures
from tests.llm.exact import exact_components


def corpus():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "one", "ONE ", " \n"]
    for size in (8, 30, 120):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for edits in (0, 0, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(size)] = word()
                texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_components_equal_exact_ones(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, component_id int")
    found = {r.doc_id: r.component_id for r in near_dedup.find_components(docs, words=2).collect()}
    assert found == exact_components(rows, 2, 0.8)


def test_one_of_each_stays(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text), (7, "other words"), (8, None)], "doc_id bigint, text string")
    assert sorted(str(r.doc_id) for r in near_dedup.keep_one_of_each(docs).collect()) == ["3", "7", "8", "None"]
    assert near_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_leaks_with_other_values_are_found(spark):
    item = "If Anna buys 12 apples for 3 dollars each and then sells all of the 12 apples again how much is left"
    asked = item.replace("12", "40").replace("Anna", "Boris").replace("dollars", "euros")
    mixed = item.replace("12", "40", 1).replace("12", "41", 1)
    texts = ["Some words come first. " + item + " and more.", asked, None, "", "a text about other things that nobody would ever ask in a test of this kind"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id bigint, text string")
    found = {r.doc_id: r.changed for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {0: False, 1: True}
    assert mixed != item
    assert decontamination.drop_leaks(docs, benchmark).count() == 3
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_item_with_several_values_in_one_text(spark):
    item = "If Anna buys 12 apples for 3 dollars each and then sells all of the 12 apples again how much is left"
    others = [item.replace("12", str(n)).replace("Anna", name).replace("3 ", f"{n + 9} ") for n, name in enumerate(["Boris", "Clara", "David"], 40)]
    docs = spark.createDataFrame([(0, " ".join([item, *others])), (1, " ".join(others))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert {r.doc_id: r.changed for r in decontamination.find_leaks(docs, benchmark).collect()} == {0: False, 1: True}


def test_leaks_do_not_take_other_rows_along(spark):
    item = "which of these birds can fly over the sea for many days without any rest"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (None, None), (7, item), (7, "clean too")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    assert sorted(str(r.text) for r in decontamination.drop_leaks(docs, benchmark).collect()) == ["None", "clean", "clean too"]


def test_short_items_leave_ordinary_sentences_alone(spark):
    texts = ["Nobody knows why it rains.", "Yes, I do think so.", "This is the answer to it.", "yes", None]
    docs = spark.createDataFrame([(i, text, -i) for i, text in enumerate(texts)], "doc_id bigint, text string, row_id int")
    benchmark = spark.createDataFrame(list(enumerate(["why", "Yes", "the answer"])), "item_id bigint, text string")
    assert sorted(decontamination.drop_leaks(docs, benchmark).collect()) == [(0, texts[0], 0), (1, texts[1], -1), (2, texts[2], -2), (4, None, -4)]


def test_long_passages_and_short_items(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(200)]
    items = [" ".join(words), "What is 7 times 8?", "1 2 3 4 5 6 7 8 9 10 11", "why"]
    texts = ["x " + " ".join(words[70:120]) + " y", "so what is 7 times 8", "what is 7 times 9", "0 1 2 3 4 5 6 7 8 9 10 11 12", " ".join(words[:20]), "Why not", "Why?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (3, 2), (6, 3)}


def test_next_text_follows_id_order(spark):
    ids = [5, 9, 255, 256, 4000, 70_000_000, 70_000_001]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    found = {r.doc_id: r.next_text for r in spot_signatures.with_next_text(docs).collect()}
    assert found == {a: str(b) for a, b in zip(ids, [*ids[1:], 5], strict=True)}


def test_likeness_falls_with_edits(spark):
    text = "the cat sat on the warm mat and the dog lay in the cold hall with a bone for the night"
    row = spark.createDataFrame([(text, text.replace("warm", "soft"), "la casa es de los padres", "")], "a string, b string, c string, d string")
    signs = row.select(*(spot_signatures.signatures(row[x]).alias(x) for x in "abcd"))
    same, near, other, none = signs.select(*(spot_signatures.likeness(signs.a, signs[x]) for x in "abcd")).first()
    assert same == 1 and 0.5 < near < 1 and other == none == 0


def test_texts_without_spots_are_signed_by_their_letters(spark):
    wanted = {
        None: [None], "": [zlib.crc32(b" ")], "Plain, 7 words!": [zlib.crc32(b"plain words  ")], "the end": [zlib.crc32(b"the end ")],
        "see the old cat, The OLD cat": [zlib.crc32(b"old cat ")],
    }
    docs = spark.createDataFrame([*enumerate(wanted)], "doc_id bigint, text string")
    signed = docs.select("doc_id", spot_signatures.signatures(docs.text).alias("signs"))
    assert [r.signs for r in signed.orderBy("doc_id").collect()] == [*wanted.values()]


def test_spots_are_searched_once_for_each_text(spark):
    docs = spark.createDataFrame([(1, "see the old cat")], "doc_id bigint, text string")
    plan = docs.select(spot_signatures.signatures(docs.text).alias("signs"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
