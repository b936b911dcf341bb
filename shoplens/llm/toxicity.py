"""Convolutional text classifier for toxic documents, trained in numpy.

Each word is hashed to rows of an embedding table: one for the word, two for
its first letters, so that inflected forms share what is learned.  The table
starts from how unevenly a row's documents are labelled.  Filters that span
one, two and three words slide over the text, and the strongest answer of each
filter feeds a logistic layer.  Thresholds are calibrated by language on rows
kept from the fit: a score of ``FLAG_AT`` means the threshold of the text's
own language, which is told from its function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as T

#: Labelled documents to learn from at most, and the longest text among them in characters.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 6_000
FLAG_AT = 0.7
TABLE_BITS, SIZE, WIDTHS, FILTERS = 17, 8, (1, 2, 3), 8
STEPS, BATCH, RATE = 300, 48, 0.01
#: Letters of a word's start that have rows of their own.
STEMS = (4, 6)
#: Frequent function words that few other languages of the corpus share.
FUNCTION_WORDS = {
    "en": ["the", "and", "of", "to", "is", "that", "with", "for"],
    "de": ["der", "die", "und", "das", "ist", "nicht", "mit", "von"],
    "fr": ["le", "les", "et", "des", "est", "une", "dans", "pour"],
    "es": ["el", "los", "y", "que", "las", "por", "con", "una"],
}
SCHEMA = "doc_id bigint, score double, predicted int"


@dataclass
class Classifier:
    """Weights of the network, and each language's threshold as a log-odds value."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    out: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows for each word, the texts' offsets, and the number of each text's language."""
    words, codes, offsets = T.split_words(pc.utf8_lower(T.large_text(texts)))
    plain = pc.replace_substring_regex(words, r"[^\p{L}\p{M}\p{N}]+", "")
    parts = [plain, *(pc.utf8_slice_codeunits(plain, 0, n) for n in STEMS)]
    rows = np.stack([T.mix(T.hash_words(x) + np.uint64(k)) >> np.uint64(64 - TABLE_BITS) for k, x in enumerate(parts)], 1).astype(np.int64)
    votes = np.zeros((len(texts), len(FUNCTION_WORDS) + 1))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for k, known in enumerate(FUNCTION_WORDS.values()):
        hit = pc.is_in(plain, pa.array(known, plain.type)).to_numpy(zero_copy_only=False)
        votes[:, k] = np.bincount(owner, weights=hit[codes], minlength=len(texts)) if len(codes) else 0
    votes[:, -1] = 0.5  # texts without any of these words share a threshold
    return rows[codes], offsets, votes.argmax(1)


def forward(model: Classifier, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pooled filter answers of each text, and the word where each filter answered strongest.

    Texts are set apart by empty words, so that no filter looks across texts.
    """
    gap, n = max(WIDTHS), len(offsets) - 1
    starts = offsets[:-1] + gap * np.arange(n)
    words = np.zeros((len(rows) + gap * n + gap, SIZE), np.float32)
    place = np.arange(len(rows)) + gap * np.repeat(np.arange(n), np.diff(offsets))
    words[place] = sum(model.table[rows[:, k]] for k in range(rows.shape[1]))
    pooled, peaks = [], []
    for w in WIDTHS:
        heat = sum(words[k : len(words) - gap + k] @ model.filters[w][k] for k in range(w)) + model.bias[w]
        top = np.maximum.reduceat(heat, starts, axis=0) if n else np.zeros((0, FILTERS), np.float32)
        pooled.append(np.maximum(top, 0))
        peaks.append(heat)
    return np.concatenate(pooled, 1), [words, starts, *peaks]


def log_odds(model: Classifier, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Raw answer of the network for each text."""
    pooled, _ = forward(model, rows, offsets)
    return pooled @ model.out[:-1] + model.out[-1]


def _unevenness(rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each table row, by how many standard errors toxic texts hold it more often than clean ones."""
    owner = np.repeat(np.arange(len(labels)), np.diff(offsets))
    seen = np.unique((owner[:, None] << TABLE_BITS | rows).ravel())
    bucket, toxic = seen & ((1 << TABLE_BITS) - 1), labels[seen >> TABLE_BITS]
    own, rest = (np.bincount(bucket[x], minlength=1 << TABLE_BITS) for x in (toxic, ~toxic))
    n, m = labels.sum(), (~labels).sum()
    share = (own + rest + 1) / (n + m + 2)
    return (own / n - rest / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))


def _fit(rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int) -> Classifier:
    """Adagrad on the logistic loss; only the strongest words of each filter get a gradient."""
    draw = np.random.default_rng(seed)
    table = draw.normal(0, 0.02, (1 << TABLE_BITS, SIZE)).astype(np.float32)
    table[:, 0] += _unevenness(rows, offsets, labels) / 5
    model = Classifier(
        table,
        {w: draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
        {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
        draw.normal(0, 0.1, len(WIDTHS) * FILTERS + 1).astype(np.float32),
    )
    for w in WIDTHS:  # half of the filters start from the labels' unevenness
        model.filters[w][:, 0, ::2] = 1 / w
    model.out[:-1:2] = 0.2
    past = {"table": np.full(table.shape, 1e-6, np.float32), "out": np.full(model.out.shape, 1e-6, np.float32)}
    past |= {w: np.full((w, SIZE, FILTERS), 1e-6, np.float32) for w in WIDTHS} | {-w: np.full(FILTERS, 1e-6, np.float32) for w in WIDTHS}

    def step(value: np.ndarray, key, slope: np.ndarray) -> None:
        past[key] += slope**2
        value -= RATE * slope / np.sqrt(past[key])

    # Each batch draws both kinds alike, so that rare toxic texts count from the first steps on.
    toxic, clean = np.flatnonzero(labels), np.flatnonzero(~labels)
    for _ in range(STEPS):
        some = np.concatenate([draw.choice(x, BATCH // 2) for x in (toxic, clean)])
        part = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in some])
        own = np.concatenate([[0], np.cumsum(offsets[some + 1] - offsets[some])])
        pooled, (words, starts, *heats) = forward(model, rows[part], own)
        guess = 1 / (1 + np.exp(-np.clip(pooled @ model.out[:-1] + model.out[-1], -30, 30)))
        error = ((guess - labels[some]) / len(some)).astype(np.float32)
        back = error[:, None] * model.out[:-1] * (pooled > 0)
        slope_words = np.zeros_like(words)
        for j, w in enumerate(WIDTHS):
            slope = back[:, j * FILTERS : (j + 1) * FILTERS]
            ends = [*starts[1:], len(heats[j])]
            peak = np.stack([heats[j][a:b].argmax(0) + a for a, b in zip(starts, ends, strict=True)])
            turn = np.zeros_like(model.filters[w])
            for k in range(w):
                seen = words[peak + k]  # text x filter x size
                turn[k] = np.einsum("tfs,tf->sf", seen, slope)
                np.add.at(slope_words, peak + k, slope[:, :, None] * model.filters[w][k].T[None])
            step(model.filters[w], w, turn)
            step(model.bias[w], -w, slope.sum(0))
        step(model.out, "out", np.append(error @ pooled, error.sum()).astype(np.float32))
        place = np.arange(len(part)) + max(WIDTHS) * np.repeat(np.arange(len(some)), np.diff(own))
        moved = np.flatnonzero(slope_words[place].any(1))
        hit, where = np.unique(rows[part][moved], return_inverse=True)
        total = np.zeros((len(hit), SIZE), np.float32)
        np.add.at(total, where.reshape(-1, 1 + len(STEMS)), slope_words[place[moved]][:, None])
        past["table"][hit] += total**2
        model.table[hit] -= RATE * total / np.sqrt(past["table"][hit])
    return model


def best_threshold(odds: np.ndarray, labels: np.ndarray) -> float:
    """The lowest value of ``odds`` at which most labels are told right, a quarter into the gap above it.

    Texts like those of the fit score higher than new ones, so the middle of a
    wide gap would miss toxic texts when there are few rows to calibrate on.
    """
    order = np.argsort(odds)
    odds, labels = odds[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((~labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 1], odds[:-1] + np.diff(odds) / 4, [odds[-1] + 1]])
    return float(edges[wrong.argmin()])


def train(rows: pa.Table, seed: int = 7) -> Classifier | None:
    """Fit to rows with the columns text and toxic; None without examples of both kinds."""
    labels = np.array(rows["toxic"].to_pylist(), bool)
    if not labels.any() or labels.all():
        return None
    words, offsets, language = features(rows["text"].combine_chunks())
    kept = np.arange(len(labels)) % 5 == 0  # for the thresholds
    if not all(labels[x].any() and not labels[x].all() for x in (kept, ~kept)):
        kept = np.ones(len(labels), bool)
    fitted = ~kept if not kept.all() else kept
    size = np.diff(offsets)[fitted]
    model = _fit(words[np.repeat(fitted, np.diff(offsets))], np.concatenate([[0], np.cumsum(size)]), labels[fitted], seed)
    odds = log_odds(model, words, offsets)
    model.thresholds[:] = best_threshold(odds[kept], labels[kept])
    for k in range(len(model.thresholds)):
        own = kept & (language == k)
        if labels[own].sum() >= 10 and (~labels[own]).sum() >= 10:
            model.thresholds[k] = best_threshold(odds[own], labels[own])
    return model


def score_batch(model: Classifier | None, texts: pa.Array) -> np.ndarray:
    """Scores between 0 and 1; ``FLAG_AT`` is the threshold of the text's language."""
    if model is None or not len(texts):
        return np.zeros(len(texts))
    rows, offsets, language = features(texts)
    odds = log_odds(model, rows, offsets) - model.thresholds[language] + np.log(FLAG_AT / (1 - FLAG_AT))
    return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> pa.Table:
    """At most ``most`` labelled documents to learn from, spread evenly by a hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(~T.in_held_out_third(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    return texts.join(F.broadcast(known), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()


def score_toxicity(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """Score each whole text, and flag it where the score reaches ``FLAG_AT``.

    Null and empty texts are scored as a text without words.  Without a model
    (no labels to learn from) every score is 0.  Each input row gives one row;
    other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, set by TABLE_BITS and SIZE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches):
            score = score_batch(shipped.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(score), pa.array((score >= FLAG_AT).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = T.read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, train(training_rows(docs, T.read_table(spark, tables_dir, "labels"))))
    return scored.select("doc_id", T.in_held_out_third(F.col("doc_id")).alias("held_out"), "score", "predicted")
