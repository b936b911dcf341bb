"""Label the languages of mixed texts, word by word.

Each word gets a score for every known language from its character n-grams.
The script of its letters narrows the candidates first.  A Viterbi pass then
labels the words of a text with a penalty for switching, so that a stray word
doesn't break a passage while a quoted sentence keeps its own language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import text as T

#: Documents to learn from for each language, and how many languages the model knows at most, the most frequent first.
TRAINING_DOCUMENTS = 4000
MOST_LANGUAGES = 100
UNKNOWN = "und"
SWITCH_PENALTY = 8.0
NGRAMS = (1, 2, 3)
TABLE_BITS = 16
SLICE_BYTES = 8 << 20
#: Bytes of text whose n-grams are looked up at once; their arrays take many times as much.
GRAM_BYTES = 2 << 20
#: A text's fit is held near the usual one by this many n-grams, since a few words prove little.
PRIOR_GRAMS = 30
#: Labelled texts that a language needs before they say how badly a text of it may fit.
JUDGED_DOCUMENTS = 20
#: First and last code point of scripts that tell languages apart.
SCRIPTS = {
    "latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F), "armenian": (0x0530, 0x058F),
    "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x06FF), "devanagari": (0x0900, 0x097F), "thai": (0x0E00, 0x0E7F),
    "georgian": (0x10A0, 0x10FF), "kana": (0x3040, 0x30FF), "han": (0x4E00, 0x9FFF), "hangul": (0xAC00, 0xD7AF),
}
SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"


@dataclass
class LanguageModel:
    """What is known of the labelled languages.

    ``grams`` holds n-gram scores (bucket x language), ``scripts`` the scripts
    each language is written in, ``usual`` how usual each n-gram is in all of
    them, and ``typical`` the mean log share of an n-gram in their texts.
    """

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray
    usual: np.ndarray
    typical: float


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each with a space before and after it, and the words' offsets."""
    text = "".join(f" {w} " for w in words.to_pylist())
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2)])


def _gram_buckets(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: start positions and table buckets of the n-grams inside words."""
    for n in NGRAMS:
        hashes = T.window_hashes(points.astype(np.uint64), n)
        inner = np.ones(len(hashes), bool)
        for k in range(1, n):  # two spaces in a row separate words
            inner &= ~((points[k - 1 : len(hashes) + k - 1] == 32) & (points[k : len(hashes) + k] == 32))
        at = np.flatnonzero(inner)
        yield at, (hashes[at] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _scripts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each word has letters of each script."""
    return np.stack([np.add.reduceat((points >= a) & (points <= b), offsets[:-1], dtype=np.int64) > 0 for a, b in SCRIPTS.values()], 1)


def _plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words without signs and digits, the words of the texts, and each text's offsets.

    Marks count as part of a word only beside a letter.
    """
    words, codes, offsets = T.split_words(pc.utf8_lower(T.large_text(texts)))
    return pc.replace_substring_regex(words, r"[^\p{L}\p{M}]+|^[^\p{L}]+$", ""), codes, offsets


def count_grams(rows: DataFrame) -> DataFrame:
    """How often each language's texts hold each n-gram bucket, in two halves of the texts.

    Buckets from ``1 << TABLE_BITS`` on count the words with letters of each
    script.  Every task adds up its own texts, so what is shuffled and sent to
    the driver is a table of set size for each language, not text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, np.ndarray] = {}
        for batch in T.slices(batches, most=GRAM_BYTES):
            groups = batch.select(["lang", "odd"]).to_pylist()
            for lang, odd in {(g["lang"], g["odd"]) for g in groups}:
                here = pa.array([(g["lang"], g["odd"]) == (lang, odd) for g in groups])
                words, codes, _ = _plain_words(batch.column("text").filter(here))
                if len(codes):
                    held = total.setdefault((lang, odd), np.zeros((1 << TABLE_BITS) + len(SCRIPTS), np.int64))
                    often = np.bincount(codes, minlength=len(words)).astype(float)
                    points, offsets = _letters(words)
                    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
                    for at, buckets in _gram_buckets(points):
                        held += np.bincount(buckets, weights=often[owner[at]], minlength=len(held)).astype(np.int64)
                    held[1 << TABLE_BITS :] += (often @ _scripts(points, offsets)).astype(np.int64)
        for (lang, odd), held in total.items():
            at = np.flatnonzero(held)
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(at)), pa.repeat(odd, len(at)), pa.array(at.astype(np.int32)), pa.array(held[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "odd", "bucket", "often"])

    counted = rows.select("text", "lang", "odd").mapInArrow(run, "lang string, odd boolean, bucket int, often bigint")
    return counted.groupBy("lang", "odd", "bucket").agg(F.sum("often").alias("often"))


def fit_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """The model of a table of counts (bucket x language), as ``count_grams`` gives them."""
    counts, scripts = counts[: 1 << TABLE_BITS], counts[1 << TABLE_BITS :]
    shares = (counts + 0.5) / (counts.sum(0) + 0.5 * len(counts))
    usual = np.log(shares.mean(1)) if languages else np.zeros(len(counts))
    grams = np.log(shares) - usual[:, None] if languages else shares
    typical = float((shares * np.log(shares)).sum(0).mean()) if languages else 0.0
    # A language is written in a script if at least one of a thousand of its words is.
    return LanguageModel(languages, grams.astype(np.float32), scripts > 0.001 * scripts.sum(0), usual.astype(np.float32), typical)


def count_halves(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of the labelled ``rows``, and for each half of the rows its counts (bucket x language)."""
    table = count_grams(rows).toArrow()
    languages = sorted(set(table["lang"].unique().to_pylist()))
    column = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts = np.zeros((2, (1 << TABLE_BITS) + len(SCRIPTS), len(languages)), np.float32)
    counts[table["odd"].to_numpy().astype(int), table["bucket"].to_numpy(), column] = table["often"].to_numpy()
    return languages, counts


def train(rows: DataFrame) -> LanguageModel:
    """Fit the n-gram scores to the labelled ``rows`` of ``training_rows``."""
    languages, counts = count_halves(rows)
    return fit_counts(languages, counts.sum(0, dtype=float))


def word_scores(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Score of each distinct word in each language; higher is likelier."""
    points, offsets = _letters(words)
    total = np.zeros((len(words), len(model.languages)), np.float32)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    for at, buckets in _gram_buckets(points):
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(owner[at], weights=model.grams[buckets, k], minlength=len(words))
    written = _scripts(points, offsets).astype(np.float32)
    fits = written @ model.scripts.astype(np.float32) > 0
    total[~fits & fits.any(1, keepdims=True)] = -100.0
    return total


def text_fits(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """How well each text fits the languages: the mean log share of its n-grams, each word read in the language ``viterbi`` gives it.

    So words that each suit another language don't make up a fitting text.
    A text without letters gets minus infinity, and any other text 0 when the model knows no language.
    """
    words, codes, offsets = _plain_words(texts)
    points, ends = _letters(words)
    usual, number = np.zeros(len(words)), np.zeros(len(words))
    owner = np.repeat(np.arange(len(words)), np.diff(ends))
    for at, buckets in _gram_buckets(points):
        usual += np.bincount(owner[at], weights=model.usual[buckets], minlength=len(words))
        number += np.bincount(owner[at], minlength=len(words))
    total = usual[codes]
    if model.languages and len(codes):
        scores = word_scores(model, words)
        total += scores[codes, viterbi(scores[codes], offsets)]
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    total, number = (np.bincount(text, weights=np.where(filled, x, 0.0), minlength=len(texts)) for x in (total, number[codes]))
    return np.where(number > 0, (total + PRIOR_GRAMS * model.typical) / (number + PRIOR_GRAMS), -np.inf)


def least_fit(rows: DataFrame, halves: list[LanguageModel]) -> float:
    """How badly a text may fit and still count as one of the labelled languages.

    Each half of the labelled texts is judged by the model of the other half.
    In each language the worst hundredth is set aside, so that wrong labels
    don't count, and the limit lies as far below the rest as they lie below
    the middle.  Without enough labelled texts every text with letters fits.
    """
    shipped = rows.sparkSession.sparkContext.broadcast(halves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, most=GRAM_BYTES):
            fits = [text_fits(model, batch.column("text")) for model in shipped.value]
            odd = batch.column("odd").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(np.where(odd, *fits))], ["lang", "fit"])

    judged = rows.select("text", "lang", "odd").mapInArrow(run, "lang string, fit double").where(F.col("fit") > float("-inf"))
    spread = judged.groupBy("lang").agg(F.count("*").alias("texts"), F.percentile_approx("fit", [0.01, 0.5], 1000).alias("fits"))
    low = spread.where(F.col("texts") >= JUDGED_DOCUMENTS).agg(F.min(2 * F.col("fits")[0] - F.col("fits")[1])).first()[0]
    return np.finfo(float).min if low is None else low


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word, where each switch inside a text costs ``penalty``.

    All texts move forward one word at a time together, longest first.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts with more than t words
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    came = np.zeros(len(scores), np.int16)  # the best language before each word
    stayed = np.ones(scores.shape, bool)
    for t in range(steps):
        n = active[t]
        at, row = starts[:n] + t, best[:n]
        if t:
            came[at] = top = row.argmax(1)
            change = row[np.arange(n), top][:, None] - penalty
            stayed[at] = row >= change
            row = np.maximum(row, change)
        best[:n] = row + scores[at]
    path, state = np.zeros(len(scores), np.int16), best.argmax(1)
    for t in range(steps - 1, -1, -1):
        at = starts[: active[t]] + t
        now = state[: active[t]]
        path[at] = now
        state[: active[t]] = np.where(stayed[at, now], now, came[at])
    return path


def label_batch(model: LanguageModel, texts: pa.Array) -> tuple[list, np.ndarray, list]:
    """Language, share of letters in it, and language spans of each text."""
    words, codes, offsets = _plain_words(texts)
    n, size = len(texts), max(len(model.languages), 1)
    letters = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)[codes] if len(codes) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    if len(codes) and model.languages:
        path = viterbi(word_scores(model, words)[codes], offsets)
    else:
        path, letters = np.zeros(len(codes), np.int16), letters * 0
    weight = np.bincount(owner * size + path, weights=letters, minlength=n * size).reshape(n, size)
    total, top = weight.sum(1), weight.argmax(1)
    score = np.where(total > 0, weight.max(1) / np.maximum(total, 1), 0.0)
    new = np.ones(len(path), bool)
    new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    spans: list[list] = [[] for _ in range(n)]
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(path)], strict=False):
        if total[owner[a]]:
            spans[owner[a]].append({"lang": model.languages[path[a]], "first_word": a - int(offsets[owner[a]]), "n_words": b - a})
    return [model.languages[k] if w else UNKNOWN for k, w in zip(top, total, strict=True)], score, spans


def training_rows(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Documents to learn from, spread evenly by a hash of their id: about ``most`` for each language, or all it has.

    The columns are text, lang and odd, which parts them into two halves.
    """
    known = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    known = known.where(~T.in_held_out_third(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(MOST_LANGUAGES)
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))  # from 0 to 1
    chosen = known.join(F.broadcast(sizes), "lang").where(place * F.col("size") < most)
    return chosen.select("text", "lang", (F.xxhash64("doc_id") % 2 != 0).alias("odd"))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language, its share of the letters, and language spans of each whole text.

    A text that is null or has no letter is ``und`` with score 0 and no span;
    so is every text when the model knows no language.  Ties go to the first
    language by name.  Each input row gives one row; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, set by TABLE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        for batch in T.slices(batches, most=SLICE_BYTES):
            langs, score, spans = label_batch(shipped.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(langs, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def drop_unknown(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents in a language of the labelled ``rows``; all columns stay as they are.

    A text stays if it fits these languages about as well as their labelled
    texts do (``least_fit``).  Without labelled rows every text with letters
    stays; null texts and those without a letter go.
    """
    languages, counts = count_halves(rows)
    least = least_fit(rows, [fit_counts(languages, half.astype(float)) for half in counts])
    shipped = docs.sparkSession.sparkContext.broadcast((fit_counts(languages, counts.sum(0, dtype=float)), least))

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        model, least = shipped.value
        parts = T.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), most=GRAM_BYTES)
        return pa.array(np.concatenate([np.zeros(0, bool), *(text_fits(model, part.column("text")) >= least for part in parts)]))

    return docs.where(fits("text"))  # texts go to Python, only the verdicts come back


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = T.read_table(spark, tables_dir, "documents")
    labelled = label_languages(docs, train(training_rows(docs)))
    return labelled.select("doc_id", T.in_held_out_third(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
