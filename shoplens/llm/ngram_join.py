"""Similarity join of documents on their word n-grams, exact and without comparing all pairs.

Two sets can only be similar if they share one of their first few n-grams in
an order common to all, and rare ones come first in it, so that few documents
meet.  The join on these prefixes drops pairs by length, by the places of the
shared n-gram (what follows must be long enough) and by how the rest spreads
over parts of the n-gram space.  Each pair left is compared once on full sets.

Before that, documents that are mostly made of n-grams of their own are set
aside: no other can be similar enough.  A fixed share of the n-gram space is
enough to see this for most of them.

A group of many similar texts isn't compared pair by pair.  Its texts are first
linked to one of them.  After that only texts of different components meet,
the largest component under an n-gram never with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as T
from shoplens.llm.near_dedup import Linker, full_sets, shingle_sets
from shoplens.session import run_dir

WORDS = 5
SIMILARITY = 80  # per cent
#: Share of all n-grams that the first look at each document counts.
SAMPLE = 0.25
#: Parts of the n-gram space for the suffix filter.
PARTS = 8


def describe(docs: DataFrame, words: int) -> DataFrame:
    """Size and identity of each document's set of n-grams, and those in the sampled part of the space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            same = [np.array([T.mix(s).sum(), T.mix(~s).sum()], np.uint64).astype(np.int64) for s in sets]
            sample = [s[T.mix(s) < np.uint64(SAMPLE * 2**64)].astype(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([x[k] for x in same], pa.int64()) for k in (0, 1)), pa.array(sample, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "same_a", "same_b", "sample"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, same_a bigint, same_b bigint, sample array<bigint>")


def may_have_partner(every: DataFrame, similarity: int) -> DataFrame:
    """One id for each distinct set, without those that hold too many n-grams of their own."""
    held = every.select(F.col("same_a").alias("own"), F.explode("sample").alias("shingle"))
    alone = held.groupBy("shingle").agg(F.min("own").alias("own"), F.max("own").alias("other")).where("own = other").groupBy("own").agg(F.count("*").alias("alone"))
    ones = every.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    judged = ones.join(alone, ones.same_a == alone.own, "left")
    return judged.where(100 * F.coalesce("alone", F.lit(0)) <= (100 - similarity) * F.col("n")).select("id")


def prefixes(sets: DataFrame, similarity: int) -> DataFrame:
    """The first n-grams of each set in the order of how many sets hold them, rarest first.

    N-grams of one set only come before all others; they count as places but
    meet nothing, so they give no row.  ``parts`` counts what follows a place
    by parts of the n-gram space.  A pair must meet within the shorter set's
    ``indexed`` rows.
    """
    words = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = words.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    ranked = words.join(often, "shingle").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("ranked"))
    ranked = ranked.select("id", "n", F.col("ranked.shingle").alias("shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = (batch.column(c).to_numpy().astype(np.int64) for c in ("id", "n"))
            rows: list[tuple] = []
            for row, (i, n) in enumerate(zip(ids.tolist(), sizes.tolist(), strict=True)):
                shared = batch.column("shingles")[row].values.to_numpy()
                first = n - len(shared)
                count = (100 - similarity) * n // 100 + 1 - first
                if count <= 0:
                    continue
                part = T.mix(shared.astype(np.uint64)) >> np.uint64(61)
                upto = np.cumsum(part[:, None] == np.arange(PARTS, dtype=np.uint64), axis=0)
                places = first + np.arange(min(count, len(shared)))
                indexed = (100 + similarity) * (n - places) >= 2 * similarity * n
                rows.append((np.full(len(places), i), np.full(len(places), n), places, shared[: len(places)], indexed, (upto[-1:] - upto[: len(places)])))
            if rows:
                *plain, parts = (np.concatenate(c) for c in zip(*rows, strict=True))
                columns = [pa.array(c) for c in plain] + [pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel().astype(np.int32)), PARTS).cast(pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "place", "shingle", "indexed", "parts"])

    return ranked.mapInArrow(run, "id bigint, n bigint, place bigint, shingle bigint, indexed boolean, parts array<int>")


def _length_fits(n: str, m: str, similarity: int) -> Column:
    return 100 * F.least(n, m) >= similarity * F.greatest(n, m)


def meet_one(placed: DataFrame, similarity: int, last: bool) -> DataFrame:
    """Pairs (a, b) of each document with the one that it meets most often among the first (or last) ids under its n-grams."""
    pick = F.max if last else F.min
    hubs = placed.groupBy("shingle").agg(pick(F.struct("id", "n", "component")).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(hubs.where("low < high"), "shingle").where("component <> hub.component").where(_length_fits("n", "hub.n", similarity))
    met = apart.groupBy("id", F.col("hub.id").alias("hub")).agg(F.count("*").alias("often"))
    return met.groupBy(F.col("id").alias("a")).agg(F.max_by("hub", F.struct("often", "hub")).alias("b"))


def meet_others(placed: DataFrame, similarity: int) -> DataFrame:
    """Distinct pairs (a, b) of different components that pass all filters."""
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("components"))
    rows = placed.join(mixed.where("components > 1"), "shingle").withColumn("in_largest", F.col("component") == F.col("largest"))
    # Rows of the largest component are only sent to where the others are.
    both = F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    x = rows.where("indexed").withColumn("side", F.explode(both)).alias("x")
    y = rows.withColumn("side", F.col("in_largest")).alias("y")
    total = F.col("x.n") + F.col("y.n")
    apart = F.col("x.place") + F.col("y.place") + sum(F.abs(F.col("x.parts")[k] - F.col("y.parts")[k]) for k in range(PARTS))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.side") == F.col("y.side")) & (F.col("x.component") != F.col("y.component")) & (F.col("x.n") <= F.col("y.n"))
                 & (100 * F.col("x.n") >= similarity * F.col("y.n"))
                 & ((100 + similarity) * F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= similarity * total)
                 & ((100 + similarity) * (total - apart) >= 2 * similarity * total))
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def join_similar(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest id that links lead to, for each input row.

    Two documents are linked when at least ``similarity`` per cent of the
    n-grams in either are in both.  Texts are split at ASCII white space and
    lower-cased from A to Z.  A null or empty text has no n-grams and is linked
    with nothing.  Rows without an id have no component.  Rows that repeat an
    id count as one document with several texts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "ngram_join")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    every = written(describe(docs, words), "described")
    some = every.where("n_shingles > 0 and doc_id is not null")
    left = written(may_have_partner(some, similarity), "left")
    sets = written(full_sets(docs.join(left.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), words), "sets")
    first = written(prefixes(sets.where("size(shingles) > 0"), similarity), "prefixes")

    linker = Linker(sets, similarity, path)
    for last in (False, True):
        linker.link(meet_one(linker.with_component(first), similarity, last))
    linker.link(meet_others(linker.with_component(first), similarity))

    ones = some.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("id"))
    # A document with several texts joins the classes of all of them.
    named = linker.with_component(ones).select("same_a", "same_b", "component")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    joined = every.drop("sample").join(named, ["same_a", "same_b"], "left")
    return written(joined.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")), "result")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every document under links of 85 per cent common 4-word shingles."""
    return join_similar(T.read_table(spark, tables_dir, "documents"), words=4, similarity=85)
