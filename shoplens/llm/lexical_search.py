"""Rank all documents for a set of search texts by weighted terms, skipping what can't reach the top.

Documents are indexed in shards of a few megabytes of text.  A shard holds a
list of documents and impacts for each term, and for pairs of terms the highest
impact that both have together in one document.  A search reads its terms from
the rarest to the most common.  The pairs show how much the terms still to come
can add at most, which is less than the sum of their own highest impacts, since
these rarely meet in one document.  Once that is below the score of the last
place on the list, documents without any of the terms read so far are out, and
the lists that remain are only looked up for those still in the race.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import text as T
from shoplens.session import run_dir

PLACES = 20
#: Characters of search texts handled together; their terms are sent to every task.
SEARCH_CHARS = 16_000_000
SHARD_BYTES = 8 << 20
#: Letters A to Z become small, and ASCII signs and control characters part terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: One row for each shard; lists of numbers that only tasks read are packed as bytes.
SHARDS = "documents bigint, length bigint, ids binary, lengths binary, term binary, document binary, times binary, held array<struct<term:int,documents:bigint>>"
FOUND = "search bigint, doc_id bigint, score bigint"

#: The same ranking over the tables documents and benchmark.
SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), held AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM held, total GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), total GROUP BY ALL
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 20
"""


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, one index into them for each term in order, and the texts' offsets."""
    filled = T.large_text(texts)
    _, offsets, data = filled.buffers()
    small = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERM_BYTES))
    return T.split_words(pa.Array.from_buffers(pa.large_string(), len(filled), [None, offsets, small]))


def index_shards(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """How often each document holds each of the ``terms``, as ``SHARDS`` says."""
    shipped = docs.sparkSession.sparkContext.broadcast(terms)  # at most SEARCH_CHARS characters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in T.slices(batches, most=SHARD_BYTES):
            words, codes, ends = split_terms(batch.column("text"))
            place = pc.fill_null(pc.index_in(words, known.cast(words.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))[place >= 0]
            held, times = np.unique(place[place >= 0] * len(batch) + owner, return_counts=True)
            term, document = held // max(len(batch), 1), held % max(len(batch), 1)
            own, number = np.unique(term, return_counts=True)
            lengths = np.diff(ends)
            packed = (batch.column("doc_id").to_numpy(zero_copy_only=False), lengths, term, document, times)
            counts = pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(number, pa.int64())], ["term", "documents"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int((lengths > 0).sum())], pa.int64()), pa.array([int(lengths.sum())], pa.int64()),
                    *(pa.array([x.astype(np.int64).tobytes()], pa.binary()) for x in packed),
                    pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), counts),
                ],
                [c.split()[0] for c in SHARDS.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(run, SHARDS)


@dataclass
class Search:
    """One search text: its terms from the highest weight down, and how often it holds each."""

    terms: list[int]
    times: list[int]

    def pairs(self) -> list[tuple[int, int, int, int]]:
        """Neighbouring terms with their numbers."""
        return list(zip(self.terms, self.times, self.terms[1:], self.times[1:], strict=False))


class Shard:
    """Lists of documents and impacts of one shard, with the highest joint impact of the term pairs in use."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, length: int, pairs: set[tuple[int, int, int, int]]) -> None:
        self.ids, lengths, term, self.document, times = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "term", "document", "times"))
        norm = 75 + 25 * lengths * documents // max(length, 1)
        self.impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[self.document]))
        self.ends = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term, self.impact)
        self.joint = {pair: self._joint(*pair) for pair in pairs}

    def holding(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the term, and its impact in each."""
        part = slice(self.ends[term], self.ends[term + 1])
        return self.document[part], self.impact[part]

    def _joint(self, a: int, times_a: int, b: int, times_b: int) -> int:
        """The highest impact in any document of two terms together."""
        alone = max(times_a * int(self.most[a]), times_b * int(self.most[b]))
        if not self.most[a] or not self.most[b]:
            return alone
        _, at_a, at_b = np.intersect1d(self.holding(a)[0], self.holding(b)[0], assume_unique=True, return_indices=True)
        return max(alone, int((times_a * self.holding(a)[1][at_a] + times_b * self.holding(b)[1][at_b]).max(initial=0)))

    def bounds(self, search: Search) -> list[int]:
        """The most that the terms from each place on can add, taken alone or in pairs, whichever is less."""
        after = [0] * (len(search.terms) + 2)
        for i in range(len(search.terms) - 1, -1, -1):
            after[i] = search.times[i] * int(self.most[search.terms[i]]) + after[i + 1]
            if i + 1 < len(search.terms):
                after[i] = min(after[i], self.joint[search.terms[i], search.times[i], search.terms[i + 1], search.times[i + 1]] + after[i + 2])
        return after

    def best(self, search: Search, least: int, places: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the best; all with a score of ``least`` or more that are."""
        after, scores, least = self.bounds(search), np.zeros(len(self.ids), np.int64), max(least, 1)
        read = 0
        while read < len(search.terms) and after[read] >= least:
            documents, impact = self.holding(search.terms[read])
            scores[documents] += search.times[read] * impact
            read += 1
            if len(scores) > places:
                least = max(least, int(np.partition(scores, -places)[-places]))
        left = np.flatnonzero(scores + after[read] >= least)
        for i in range(read, len(search.terms)):
            if not len(left):
                break
            documents, impact = self.holding(search.terms[i])
            if len(documents):
                at = np.minimum(np.searchsorted(documents, left), len(documents) - 1)
                scores[left] += np.where(documents[at] == left, search.times[i] * impact[at], 0)
            left = left[scores[left] + after[i + 1] >= least]
        return self.ids[left], scores[left]


def search_shards(shards: DataFrame, searches: list[Search], weights: np.ndarray, documents: int, length: int, places: int) -> DataFrame:
    """The best documents of each task for each search, numbered by its place in the list."""
    shipped = shards.sparkSession.sparkContext.broadcast((searches, weights, {p for s in searches for p in s.pairs()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight, pairs = shipped.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, weight, documents, length, pairs)
                for k, search in enumerate(asked):
                    least = int(best[k][1][-1]) if len(best[k][1]) == places else 1
                    ids, scores = (np.concatenate(x) for x in zip(best[k], shard.best(search, least, places), strict=True))
                    top = np.lexsort((ids, -scores))[:places]
                    best[k] = ids[top], scores[top]
        number = np.repeat(np.arange(len(asked)), [len(ids) for ids, _ in best])
        columns = [number, *(np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["search", "doc_id", "score"])

    return shards.select("ids", "lengths", "term", "document", "times").mapInArrow(run, FOUND)


def _search_some(docs: DataFrame, asked: pa.Table, places: int, path: str) -> DataFrame:
    """The ranking for search texts that fit in memory, with the columns search (row of ``asked``), rank, doc_id and score."""
    words, codes, ends = split_terms(asked["text"].combine_chunks())
    index_shards(docs, words).write.parquet(path)
    shards = docs.sparkSession.read.parquet(path)
    documents, length = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = shards.select(F.explode("held").alias("held")).groupBy("held.term").agg(F.sum("held.documents").alias("documents")).toArrow()
    weights = np.zeros(len(words), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held["documents"].to_pylist()]
    searches = []
    for a, b in zip(ends, ends[1:], strict=False):
        terms, times = np.unique(codes[a:b], return_counts=True)
        order = np.lexsort((terms, -weights[terms]))
        order = order[weights[terms[order]] > 0]
        searches.append(Search(terms[order].tolist(), times[order].tolist()))
    found = search_shards(shards, searches, weights, documents, length, places)
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= places)


def rank_documents(docs: DataFrame, searches: DataFrame, places: int = PLACES) -> DataFrame:
    """The ``places`` best documents for each row of ``searches`` (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of ASCII letters and digits and of any other characters
    outside ASCII.  Equal scores go by ascending id.  Null and empty texts have
    no terms: such documents are never found, such searches find nothing.
    Documents without an id are left out.  Rows that repeat an id count as
    documents, or searches, of their own.  Other columns are ignored.

    Searches are handled in groups of about ``SEARCH_CHARS`` characters, each
    against all documents.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "lexical_search")
    size = searches.agg(F.sum(F.length("text"))).first()[0] or 0
    groups, results = 1 + size // SEARCH_CHARS, []
    for k in range(groups):
        asked = searches.select("item_id", F.col("text").cast("string").alias("text")).where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k).toArrow()
        number = pa.table({"search": pa.array(range(len(asked)), pa.int64()), "item_id": asked["item_id"]})
        names = spark.createDataFrame(number)
        found = _search_some(docs, asked, places, f"{path}/{k}").join(F.broadcast(names), "search")
        results.append(found.select("item_id", "rank", "doc_id", "score"))
    every = results[0]
    for result in results[1:]:
        every = every.unionByName(result)
    return every


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return rank_documents(T.read_table(spark, tables_dir, "documents"), T.read_table(spark, tables_dir, "benchmark"))
