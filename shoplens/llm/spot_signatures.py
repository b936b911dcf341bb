"""Fingerprint documents by their spot signatures.

Wherever one of the most common words stands, the chain of content words that
follows it forms a signature.  Running text is full of such places and page
furniture has few, so the set of signatures follows a document's own prose.
Two sets are compared by Jaccard similarity; sets whose sizes lie more than
one size class apart can't reach ``LEAST_LIKENESS`` and aren't intersected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm import text as T

#: The most common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "con el lo los las no por se su y"
).split()
CHAIN = 2
LEAST_LIKENESS = 0.1
#: Neighbouring ids that are ordered together; wider steps order the groups themselves.
GROUPS = (256, 1 << 20)


def signatures(text: Column) -> Column:
    """The distinct spot signatures of a text, sorted, as 32-bit numbers.

    A text without any spot has one signature, made from all its letters.
    """
    plain = F.concat(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "), F.lit(" "))
    marked = F.regexp_replace(plain, rf"(?<![^ ])(?:{'|'.join(ANCHORS)})(?= )", "#")
    chain = r"(?:# )*+\p{L}++ " * CHAIN
    spots = F.regexp_extract_all(marked, F.lit(f"# (?=({chain}))"), F.lit(1))
    hashes = F.array_sort(F.array_distinct(F.transform(spots, lambda s: F.crc32(F.replace(s, F.lit("# "), F.lit("")).cast("binary")))))
    # nullif works the hashes out once; a condition on them would do so twice.
    found = F.nullif(hashes, F.array().cast("array<bigint>"))
    return F.coalesce(found, F.array(F.crc32(plain.cast("binary"))))


def render(signs: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(signs, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets, 0 where their sizes rule out ``LEAST_LIKENESS``."""
    step = -math.log(LEAST_LIKENESS)
    apart = F.abs(F.floor(F.log(F.size(a)) / step) - F.floor(F.log(F.size(b)) / step))
    common = F.size(F.array_intersect(a, b))
    return F.when(apart > 1, F.lit(0.0)).otherwise(common / (F.size(a) + F.size(b) - common))


def _successors(ids: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """Columns id and after, the next larger id or null, without ordering all ids in one task."""
    if not widths:
        return ids.withColumn("after", F.lead("id").over(Window.orderBy("id")))
    group = F.floor(F.col("id") / widths[0])
    near = Window.partitionBy(group)
    inside = ids.withColumn("after", F.lead("id").over(near.orderBy("id"))).withColumn("first", F.min("id").over(near))
    firsts = _successors(ids.groupBy(group).agg(F.min("id").alias("id")).select("id"), widths[1:])
    joined = inside.join(firsts.select(F.col("id").alias("first"), F.col("after").alias("later")), "first")
    return joined.select("id", F.coalesce("after", "later").alias("after"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text and next_text, that of the next document by id; the first follows the last.

    Documents are ordered inside groups of neighbouring ids.  Only the last of
    a group needs a text from elsewhere, the first one of the following group.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("group", F.floor(F.col("doc_id") / GROUPS[0]))
    firsts = docs.where("doc_id is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    firsts = firsts.select("group", F.col("first.doc_id").alias("id"), F.col("first.text").alias("first_text"))
    after = _successors(firsts.select("id"), GROUPS[1:]).join(firsts.select("id", "group"), "id")
    least = firsts.agg(F.min("id")).first()[0]
    after = after.select("group", F.coalesce("after", F.lit(least).cast("bigint")).alias("id"))
    later = after.join(firsts.select("id", "first_text"), "id").select("group", "first_text")
    ordered = docs.withColumn("next_text", F.lead("text").over(Window.partitionBy("group").orderBy("doc_id", "text")))
    return ordered.join(later, "group", "left").select("doc_id", "text", F.coalesce("next_text", "first_text", F.lit("")).alias("next_text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the fingerprint of every document reacts to an edit and differs from its neighbour's.

    The edit replaces the second half of a text by the start of the next
    document's.  A null text counts as empty.  Rows that repeat an id follow
    each other by text; rows without an id follow one another alone.
    """
    docs = with_next_text(T.read_table(spark, tables_dir, "documents"))
    size = F.length("text").cast("long")
    half = F.floor(size / 2)
    edited = F.concat(F.substring("text", F.lit(1), (size - half).cast("int")), F.substring("next_text", F.lit(1), half.cast("int")))
    texts = docs.select("doc_id", size.alias("n_chars"), "text", "next_text", edited.alias("edited"))
    signed = texts.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(signatures(F.col(x)).alias(x) for x in ("text", "edited", "next_text"))
    )
    return signed.select(
        "doc_id", "n_chars", "edited_sha256", render(F.col("text")).alias("fingerprint"), render(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )
