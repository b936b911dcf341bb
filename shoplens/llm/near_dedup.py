"""Near-duplicate documents by MinHash with tensored banding.

The keys of ``SIDE`` x ``SIDE`` hash tables pair every entry of one small
collection with every entry of another.  An entry joins ``ROWS`` minhashes, so
2 x SIDE x ROWS of them serve as many tables as SIDE x SIDE x 2 x ROWS would
with bands of their own: two texts of similarity 0.8 share a table with a
chance of 0.9993.

Only one document stands for all with the same set of shingles.  Inside a
table, documents aren't compared pairwise.  Each is held against the table's
hub, the one that shares most entries with others; of several hubs it keeps the
one it meets most often.  Those that aren't linked then meet one other document in each of
their tables in the same way.  What still shares a table with another component
is compared where two documents also share one of their rarest shingles, as all
similar ones must.  A very common passage is in many texts but among the rarest
shingles of few, so it doesn't bring all its texts together.  A link between two
components is missed only by the chance given here.  Every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as T
from shoplens.llm.components import components
from shoplens.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
SIDE, ROWS = 20, 5
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 2 * SIDE * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Hashes of each text's distinct shingles; a shorter text is one shingle, one without words has none."""
    distinct, codes, offsets = T.split_words(pc.ascii_lower(T.large_text(texts)))
    hashes = T.hash_words(distinct)[codes] if len(codes) else np.zeros(0, np.uint64)
    runs = T.window_hashes(hashes, words)
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        sets.append(np.unique(runs[a : b - words + 1]) if b - a >= words else T.window_hashes(hashes[a:b], b - a)[: int(b > a)])
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The two collections of entries, one after the other."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for i in range(0, len(shingles), 512):  # small enough for the processor's cache
        least = np.minimum(least, (shingles[None, i : i + 512] * _FACTORS[:, None]).min(1))
    entries = T.window_hashes(least, ROWS)[::ROWS]
    return T.mix(entries + np.arange(2 * SIDE, dtype=np.uint64)).astype(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Size, identity and signature of every document's set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            sets = shingle_sets(batch.column("text"), words)
            same = [np.array([T.mix(s).sum(), T.mix(~s).sum()], np.uint64).astype(np.int64) for s in sets]
            signed = [signature(s) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([x[k] for x in same], pa.int64()) for k in (0, 1)),
                    pa.array(signed, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "same_a", "same_b", "entries"],
            )

    schema = "doc_id bigint, n_shingles bigint, same_a bigint, same_b bigint, entries array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Columns id and shingles for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            sets = [s.astype(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id bigint, shingles array<bigint>")


def _may_link(n: str, m: str, similarity: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(n, m) >= similarity * F.greatest(n, m)


def shared_entries(ones: DataFrame) -> DataFrame:
    """Each document's entries that others have too; most documents have none and drop out."""
    entries = ones.select("id", F.posexplode("entries").alias("place", "entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("often")).where("often > 1")
    left = F.col("place") < SIDE
    alive = entries.join(shared, "entry").groupBy("id").agg(
        F.sum("often").alias("degree"), F.collect_set(F.when(left, F.col("entry"))).alias("lefts"), F.collect_set(F.when(~left, F.col("entry"))).alias("rights")
    )
    return alive.where((F.size("lefts") > 0) & (F.size("rights") > 0)).join(ones.select("id", "n"), "id")


def shared_tables(entries: DataFrame) -> DataFrame:
    """A row for each document and hash table in which it meets another."""
    keys = entries.select("id", "n", "degree", "rights", F.explode("lefts").alias("left"))
    keys = keys.select("id", "n", "degree", "left", F.explode("rights").alias("right")).select("id", "n", "degree", F.xxhash64("left", "right").alias("table"))
    return keys.join(keys.groupBy("table").count().where("count > 1").select("table"), "table")


def rare_meetings(sets: DataFrame, similarity: int) -> DataFrame:
    """Distinct pairs (a, b) of different components that can be similar enough by their rarest shingles.

    With each set in the order of how many sets hold a shingle, two similar
    sets meet within the first few places, and what follows the first meeting
    must be long enough for the intersection.  Shingles of one set only come first and
    are counted, not kept.
    """
    sized = sets.select("id", "component", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("own"), "shingles")
    words = sized.select("id", "component", "n", "own", F.explode("shingles").alias("shingle"))
    often = words.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    ranked = words.join(often, "shingle").groupBy("id", "component", "n", "own").agg(F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("ranked"))
    ranked = ranked.withColumn("alone", F.col("n") - F.size("ranked"))
    places = F.floor((100 - similarity) * F.col("n") / 100).cast("int") + 1 - F.col("alone")
    first = ranked.where(places > 0).select("id", "component", "n", "alone", F.posexplode(F.slice("ranked", F.lit(1), places)).alias("place", "word"))
    first = first.select("id", "component", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("left"), F.col("word.shingle").alias("shingle"))
    a, b = first.alias("a"), first.alias("b")
    enough = (100 + similarity) * F.least("a.left", "b.left") >= similarity * (F.col("a.n") + F.col("b.n"))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & enough)
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


class Linker:
    """Confirms links on full sets and keeps each document's component up to date."""

    def __init__(self, sets: DataFrame, similarity: int, path: str) -> None:
        self.sets, self.similarity, self.path, self.turn = sets, similarity, path, 0
        self.known: DataFrame | None = None

    def with_component(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the component of their column id."""
        if self.known is None:
            return rows.withColumn("component", F.col("id"))
        return rows.join(self.known, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def link(self, pairs: DataFrame) -> None:
        """Confirm the distinct ``pairs`` (a, b) and merge the components of those that are similar."""
        self.turn += 1
        both = pairs.join(self.sets.select(F.col("id").alias("a"), F.col("shingles").alias("own")), "a")
        both = both.join(self.sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
        common = F.size(F.array_intersect("own", "other"))
        links = both.where(100 * common >= self.similarity * (F.size("own") + F.size("other") - common)).select("a", "b")
        if self.known is not None:
            links = links.unionByName(self.known.select(F.col("id").alias("a"), F.col("component").alias("b")))
        self.known = components(links, f"{self.path}/components{self.turn}")


def find_components(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for each input row.

    Texts are split at ASCII white space and lower-cased from A to Z.  A null
    or empty text has no shingles and is linked with nothing.  Rows without an
    id have no component.  Rows that repeat an id count as one document with
    several texts.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "near_dedup")
    sketches(docs, words).write.parquet(f"{path}/sketches")
    every = spark.read.parquet(f"{path}/sketches")
    some = every.where("n_shingles > 0 and doc_id is not null")
    ones = some.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("id"))
    ones.write.parquet(f"{path}/ones")
    ones = spark.read.parquet(f"{path}/ones")
    signed = some.join(ones.select(F.col("id").alias("doc_id"), "same_a", "same_b"), ["doc_id", "same_a", "same_b"])
    shared_entries(signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "entries")).write.parquet(f"{path}/entries")
    entries = spark.read.parquet(f"{path}/entries")
    shared_tables(entries).write.parquet(f"{path}/tables")
    tables = spark.read.parquet(f"{path}/tables")
    meeting = tables.select(F.col("id").alias("doc_id")).distinct()
    full_sets(docs.join(meeting, "doc_id", "left_semi"), words).write.parquet(f"{path}/sets")

    linker = Linker(spark.read.parquet(f"{path}/sets"), similarity, path)
    for rank in (F.struct("degree", -F.col("id")), F.xxhash64("table", "id")):
        placed = linker.with_component(tables)
        hubs = placed.groupBy("table").agg(F.max_by(F.struct("id", "n", "component"), rank).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
        apart = placed.join(hubs.where("low < high"), "table").where("component <> hub.component").where(_may_link("n", "hub.n", similarity))
        met = apart.groupBy("id", F.col("hub.id").alias("hub")).agg(F.count("*").alias("often"))
        linker.link(met.groupBy(F.col("id").alias("a")).agg(F.max_by("hub", F.struct("often", "hub")).alias("b")))

    placed = linker.with_component(tables)
    mixed = placed.groupBy("table").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("table")
    rest = placed.join(mixed, "table").select("id", "component").distinct()
    linker.link(rare_meetings(linker.sets.join(rest, "id"), similarity))

    named = linker.with_component(ones).select("same_a", "same_b", "component")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    joined = every.join(named, ["same_a", "same_b"], "left")
    named = joined.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
    named.write.parquet(f"{path}/result")  # callers read it more than once
    return spark.read.parquet(f"{path}/result")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest id stays.

    Rows without an id all stay.  Of rows that repeat an id one stays.
    """
    found = find_components(docs)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document by pairs of words, and whether it is the one to keep."""
    found = find_components(T.read_table(spark, tables_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
