"""Find personal data in texts, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing those alone may not help: a rare name that stands next to a phone
number still reveals it, even if it does so only once.  So counts over the
whole corpus tell how much each nearby term says about the protected value.  A
term that gives more than ``MOST_REVEALED`` of the value's information is
removed, or generalised to ``TERM_MARK``, wherever it stands beside that value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import spans as S
from shoplens.llm import text as T
from shoplens.session import run_dir

#: The lookbehinds only keep long runs from being tried again from each of their characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A term is a word of any length that touches no value, within so many characters of one.
TERM = r"(?<![\x00\p{L}\p{M}])\p{L}[\p{L}\p{M}]*+(?!\x00)"
REACH = 60
#: Highest accepted share of a value's information (in bits) that a term may give.
MOST_REVEALED = 0.5
#: Documents without any link between term and value that are added to the counts of each term.
SMOOTHING = 1.0
MARKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
TERM_MARK = "[TERM]"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the pattern is a value of its kind."""
    digits = F.translate(value, "+ ().-", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _values(text: Column, kind: str) -> Column:
    return F.filter(S.find_all(text, KINDS[kind]), lambda m: _valid(kind, m["value"]))


def find_values(docs: DataFrame) -> DataFrame:
    """What the patterns find in each whole text.

    Columns doc_id, ``base`` (spans by kind, then place), ``held`` (spans by
    place with a hash of their value) and ``blanked``, the text without its
    values, where there are any.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), *(_values(text, kind).alias(kind) for kind in KINDS))
    base = F.concat(*(S.of_kind(F.col(kind), kind, k) for k, kind in enumerate(KINDS)))
    spans = (F.transform(k, lambda s, k=k: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(F.lit(k), s["value"]).alias("value"))) for k in KINDS)
    found = found.select("doc_id", "text", base.alias("base"), F.array_sort(F.concat(*spans)).alias("held"))
    blanked = S.blank(F.col("text"), F.transform("held", lambda s: s.withField("kind", F.lit(""))))
    return found.select("doc_id", "base", "held", F.when(F.size("held") > 0, blanked).alias("blanked"))


def terms_beside(found: DataFrame) -> DataFrame:
    """A row for each term beside a value: row, the hashes value and term, and the term's start and end.

    Texts are cut twice, around a block of values and around each value, so
    that a text with many values isn't read from its start for each of them.
    """
    blocks = found.where(F.size("held") > 0).select("row", F.length("blanked").alias("length"), "blanked", F.explode(S.blocks(F.col("held"))).alias("block"))
    at = F.greatest(F.col("block")[0]["start"] - REACH, F.lit(0))
    until = F.array_max(F.transform("block", lambda s: s["end"])) + REACH
    parts = blocks.select("row", "length", "block", at.alias("at"), F.substring("blanked", at + 1, until - at).alias("part"))
    each = parts.select("row", "length", "at", "part", F.explode("block").alias("span"))
    first, last = F.greatest(F.col("span.start") - REACH, F.lit(0)), F.least(F.col("span.end") + REACH, F.col("length"))
    each = each.select("row", "length", "span.value", first.alias("first"), last.alias("last"), F.substring("part", first - F.col("at") + 1, last - first).alias("beside"))
    words = each.select("row", "length", "value", "first", "last", F.explode(S.find_all(F.col("beside"), TERM)).alias("word"))
    start, end = F.col("word.start") + F.col("first"), F.col("word.end") + F.col("first")
    # A word that the reach cuts through isn't whole.
    whole = ((F.col("word.start") > 0) | (F.col("first") == 0)) & ((end < F.col("last")) | (F.col("last") == F.col("length")))
    return words.where(whole).select("row", "value", F.xxhash64(F.lower("word.value")).alias("term"), start.alias("start"), end.alias("end"))


def revealing_terms(docs: DataFrame, found: DataFrame, near: DataFrame, path: str) -> DataFrame:
    """Pairs of value and term where the term gives the value away, from counts over all documents.

    A value in a share p of all documents holds -log2(p) bits.  A term that
    raises its chance from p to q gives log2(q / p) of them.
    """
    spark = docs.sparkSession
    near.select("row", "value", "term").distinct().groupBy("value", "term").agg(F.count("*").alias("together")).write.parquet(f"{path}/together")
    values = found.select("row", F.explode("held.value").alias("value")).distinct().groupBy("value").agg(F.count("*").alias("holding"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    words = docs.select(F.explode(F.transform(words, lambda w: F.xxhash64(w))).alias("term"))
    # Both are written first, so that Spark knows their size and sends small lists to the other side of a join.
    together = spark.read.parquet(f"{path}/together")
    often = words.groupBy("term").agg(F.count("*").alias("documents"))
    often.join(together.select("term").distinct(), "term", "left_semi").write.parquet(f"{path}/often")
    total = F.lit(float(found.count()))
    share = F.col("holding") / total
    chance = (F.col("together") + SMOOTHING * share) / (F.col("documents") + SMOOTHING)
    pairs = together.join(spark.read.parquet(f"{path}/often"), "term").join(values, "value")
    return pairs.where(F.log2(chance / share) > -MOST_REVEALED * F.log2(share)).select("value", "term")


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Columns doc_id, ``base`` and ``added`` (arrays of spans) for each whole text.

    A null text counts as empty and has no spans.  Each input row gives one
    row, repeated rows and rows without an id too, and counts as a document of
    its own; other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "personal_data")
    find_values(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    terms_beside(found).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    revealing = revealing_terms(docs, found, near, path)
    span = F.struct(F.lit(len(KINDS)).alias("order"), F.lit("term").alias("kind"), F.col("start"), F.col("end"))
    added = near.join(revealing, ["value", "term"]).groupBy("row").agg(F.array_sort(F.collect_set(span)).alias("added"))
    none = F.array().cast("array<struct<order:int,kind:string,start:int,end:int>>")
    return found.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def sanitise(text: Column, base: Column, added: Column) -> Column:
    """The text with every value and revealing term replaced by a mark of its kind."""
    marks = F.create_map(*(F.lit(x) for pair in MARKS.items() for x in pair))
    base = F.transform(base, lambda s: s.withField("kind", marks[s["kind"]]))
    marked = F.transform(added, lambda s: s.withField("kind", F.lit(TERM_MARK)))
    return S.mask(text, F.concat(base, marked))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts by kind."""
    found = scan_personal_data(T.read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(S.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(S.render(F.col("base")), 256).alias("base_sha256"),
        S.render(F.concat("base", "added")).alias("spans"),
    )
