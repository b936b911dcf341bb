"""Find benchmark items in documents, even with other numbers, names or units.

Texts become templates: numbers, names and units of measurement turn into
placeholders of their type.  Windows of template words are hashed and joined
with those of the benchmark.  Where a document and an item share enough
windows, the values in the placeholders are compared: an item asked anew with
other values replaces each of them by the same new value throughout.  A
document may hold an item several times with different values, so each
occurrence is judged by itself, and all of them together for scattered pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import text as T
from shoplens.session import run_dir

WINDOW = 8
#: Words of a window that must stand for themselves, so that placeholders alone never match.
LEAST_PLAIN = 5
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.3
#: Neighbouring windows that count as a leak whatever their share of the item: a passage of 23 words.
LONG_RUN = 16
#: An item without a window counts inside a longer text only if it has as many words; "yes" or "the answer" stand in clean texts too.
LEAST_WHOLE = 5
#: Share of an item's placeholder values that must each map to one value of the document.
LEAST_CONSISTENT = 0.5
UNITS = (
    "mm cm m km mg g kg t ml l s min h kb mb gb hz kw w v inch inches foot feet yard yards mile miles ounce ounces "
    "pound pounds dollar dollars euro euros cent cents percent second seconds minute minutes hour hours day days week weeks "
    "month months year years metre metres meter meters litre litres liter liters gram grams degree degrees"
).split()
#: The filter of benchmark windows has this many bits (1 MB), whatever the benchmark's size.
FILTER_BITS = 23
WINDOWS = "row_id bigint, id bigint, place int, window bigint, slots array<bigint>, words int"


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its template's hash, its value's hash, whether it is a placeholder; and the texts' offsets."""
    words, codes, offsets = T.split_words(T.large_text(texts))
    plain = pc.replace_substring_regex(words, r"[^\p{L}\p{M}\p{N}]+", "")
    lower = pc.utf8_lower(plain)
    number = pc.match_substring_regex(plain, r"\p{N}").to_numpy(zero_copy_only=False)
    unit = pc.is_in(lower, pa.array(UNITS, lower.type)).to_numpy(zero_copy_only=False)
    capital = pc.match_substring_regex(plain, r"^\p{Lu}\p{Ll}").to_numpy(zero_copy_only=False)
    ends = pc.match_substring_regex(words, r"[.!?:][^\p{L}\p{N}]*$").to_numpy(zero_copy_only=False)
    value = T.hash_words(lower) if len(words) else np.zeros(0, np.uint64)
    filled = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)
    # Signs that stand alone aren't words.
    kept = filled[codes]
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    codes = codes[kept]
    name = capital[codes]
    if len(codes):  # the first word of a sentence has a capital anyway
        name[1:] &= ~ends[codes[:-1]]
        name[offsets[:-1][offsets[:-1] < len(codes)]] = False
    kind = np.select([number[codes], unit[codes], name], [1, 2, 3], 0)
    return np.where(kind > 0, kind.astype(np.uint64), value[codes]), value[codes], kind > 0, offsets


def _whole_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring values, from two runs that cover it."""
    hashes, length = T.mix(values + np.uint64(1)), 1
    while 2 * length <= size <= len(values):
        hashes, length = T.mix(hashes[:-length] + T.mix(hashes[length:] + np.uint64(length))), 2 * length
    n = max(len(values) - size + 1, 0)
    return T.mix(hashes[:n] + T.mix(hashes[size - length :][:n] + np.uint64(size)))


def _whole_items(values: np.ndarray, offsets: np.ndarray, owner: np.ndarray, sizes: list[int] | None, windowed: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of exact runs: of items without a window, or with ``sizes`` of every run so long.

    Runs of a few words count only where they are the whole text.
    """
    lengths = np.diff(offsets)
    alone = (lengths > 0) & ~np.isin(np.arange(len(lengths)), windowed)
    for size in np.unique(lengths[alone]).tolist() if sizes is None else sizes:
        hashes = _whole_hashes(values, size)
        if sizes is None or size < LEAST_WHOLE:
            at = offsets[:-1][(lengths == size) & (alone | (sizes is not None))]
        else:
            at = np.flatnonzero(owner[: len(hashes)] == owner[size - 1 :]) if len(hashes) else np.zeros(0, int)
        yield size, at, hashes[at]


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter lets each hash pass."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _windows(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None, sizes: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Hashed windows of all texts; with ``bits``, only those that the filter lets pass.

    An item without a window gives one for its exact words, with their number
    in ``words``; ``sizes`` are these numbers for the whole benchmark.
    """
    for batch in T.slices(batches):
        words, values, slot, offsets = templates(batch.column("text"))
        hashes = T.window_hashes(words, WINDOW)
        owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
        fits = owner[: len(hashes)] == owner[WINDOW - 1 :] if len(hashes) else np.zeros(0, bool)
        slots = np.concatenate([[0], np.cumsum(slot)])
        fits &= slots[WINDOW:] - slots[: len(hashes)] <= WINDOW - LEAST_PLAIN if len(hashes) else fits
        if bits is not None:
            fits &= _passes(hashes, bits)
        found = np.flatnonzero(fits)
        filled = [values[i : i + WINDOW][slot[i : i + WINDOW]].astype(np.int64) for i in found]
        hashes, words = hashes[found], np.zeros(len(found), np.int32)
        for size, at, whole in _whole_items(values, offsets, owner, sizes, owner[found]):
            if bits is not None:
                passed = _passes(whole, bits)
                at, whole = at[passed], whole[passed]
            found, hashes, words = np.concatenate([found, at]), np.concatenate([hashes, whole]), np.concatenate([words, np.full(len(at), size, np.int32)])
            filled += [[]] * len(at)
        rows, ids = (batch.column(name).cast(pa.int64()).take(pa.array(owner[found])) for name in ("row_id", "id"))
        places = pa.array((found - offsets[owner[found]]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [rows, ids, places, pa.array(hashes.astype(np.int64)), pa.array(filled, pa.list_(pa.int64())), pa.array(words)],
            ["row_id", "id", "place", "window", "slots", "words"],
        )


def window_filter(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for every window hash of the benchmark, by its highest bits, and the sizes of items without a window."""
    at = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    rows = windows.groupBy(F.shiftrightunsigned(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits"), F.collect_set("words").alias("words")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint64)
    return bits, sorted({size for sizes in rows["words"].to_pylist() for size in sizes} - {0})


def _consistent(values: Column) -> Column:
    """The part of the item's values that always meet the same value of the document."""
    asked = F.array_distinct(F.transform(values, lambda v: v["asked"]))
    single = F.filter(asked, lambda a: F.size(F.filter(values, lambda v: v["asked"] == a)) == 1)
    return F.when(F.size(asked) > 0, F.size(single) / F.size(asked)).otherwise(1.0)


def _find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The leaks of ``find_leaks`` with the ``row_id`` of each document, which must be unique."""
    items = benchmark.select(F.monotonically_increasing_id().alias("row_id"), F.col("item_id").alias("id"), "text").mapInArrow(lambda b: _windows(b, None, None), WINDOWS)
    shipped = docs.sparkSession.sparkContext.broadcast(window_filter(items))
    hits = docs.select("row_id", F.col("doc_id").alias("id"), "text").mapInArrow(lambda b: _windows(b, *shipped.value), WINDOWS)
    items = items.withColumn("windows", F.size(F.collect_set("window").over(Window.partitionBy("row_id"))))
    items = items.select(F.col("row_id").alias("item_row"), F.col("id").alias("item_id"), "windows", "window", F.col("place").alias("at"), F.col("slots").alias("asked"))
    both = hits.select("row_id", F.col("id").alias("doc_id"), "window", "place", "slots").join(items, "window")
    both = both.withColumn("shift", F.col("place") - F.col("at"))
    pair = ["row_id", "item_row", "doc_id", "item_id"]
    # Words added to or missing from an occurrence move the rest of it a little; another occurrence lies at least a window away.
    order = Window.partitionBy("row_id", "item_row").orderBy("shift", "at")
    both = both.withColumn("new", F.coalesce((F.col("shift") - F.lag("shift").over(order) >= WINDOW).cast("int"), F.lit(1)))
    both = both.withColumn("occurrence", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # Only placeholders leave gaps shorter than a window in a passage; a changed word leaves a longer one.
    apart = (F.col("shift") != F.lag("shift").over(order)) | (F.col("at") - F.lag("at").over(order) > WINDOW)
    both = both.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1)))
    both = both.withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    both = both.withColumn("run", F.count("*").over(Window.partitionBy("row_id", "item_row", "passage")))
    # Number 0 stands for all of the document.
    both = both.withColumn("occurrence", F.explode(F.array(F.lit(0).cast("long"), "occurrence")))
    judged = both.groupBy(*pair, "windows", "occurrence").agg(
        (F.size(F.collect_set("window")) / F.col("windows")).alias("share"),
        F.max("run").alias("run"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("asked", "slots")))).alias("values"),
    )
    judged = judged.select(*pair, "share", "run", _consistent(F.col("values")).alias("consistent"), F.exists("values", lambda v: v["asked"] != v["slots"]).alias("changed"))
    leaks = judged.where(((F.col("share") >= LEAST_SHARE) | (F.col("run") >= LONG_RUN)) & (F.col("consistent") >= LEAST_CONSISTENT))
    best = leaks.groupBy(pair).agg(F.max(F.struct("share", "consistent", (~F.col("changed")).alias("same"))).alias("best"))
    return best.select("row_id", "doc_id", "item_id", "best.share", "best.consistent", (~F.col("best.same")).alias("changed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    Of the best occurrence, ``share`` is the part of the item's windows found,
    ``consistent`` the part of its placeholder values that map to one value, and
    ``changed`` tells whether any value differs.  Null and empty texts hold
    nothing.  Items that are too short for a window, or consist mostly of
    placeholders, are found where their exact words stand, those under five
    words only where they are the whole text.  Each row counts as a document
    of its own, rows that repeat an id or have none too.  Other columns are ignored.
    """
    return _find(docs.withColumn("row_id", F.monotonically_increasing_id()), benchmark).drop("row_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns.

    Null and empty texts stay; so does every row when the benchmark is empty.
    """
    path = run_dir(docs.sparkSession, "decontamination")
    # Written first, so that each row keeps its key on both sides of the join.
    docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*(docs[c] for c in docs.columns)).alias("document")).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    leaks = _find(keyed.select("row_id", "document.doc_id", "document.text"), benchmark)
    return keyed.join(leaks.select("row_id").distinct(), "row_id", "left_anti").select("document.*")


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(T.read_table(spark, tables_dir, "documents"), T.read_table(spark, tables_dir, "benchmark"))
