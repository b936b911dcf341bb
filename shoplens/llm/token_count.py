"""Count subword tokens of whole texts, however long a single document is.

A text of up to ``CHUNK`` characters is cut at ASCII white space, where no
token of the vocabulary can reach across, and each distinct piece of a batch
is encoded once.  A huge text is encoded in overlapping chunks with character
offsets.  Two neighbouring chunks are spliced at white space inside their
overlap, from which both encodings agree token by token up to the last white
space they share.  Where the overlap holds no such place, the left chunk is encoded
through to the end of the right one and the next overlap is twice as wide.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import text as T

CHUNK = 32_768
OVERLAP = 256
TOKEN_LIMIT = 2048
SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
#: No token crosses these characters, and no special token holds one.
BREAK = re.compile(r"[\x20\x09-\x0D]")


def load_tokenizer(data: bytes):
    """A tokenizer from the bytes of its JSON file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if any(BREAK.search(t.content) or t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("a special token of this vocabulary reaches across white space, so texts can't be cut there")
    return tokenizer


def _encode(tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and start offsets, counted in the whole text, of the tokens of ``text[start:end]``."""
    coded = tokenizer.encode(text[start:end], add_special_tokens=False)
    return np.array(coded.ids, np.int64), np.array([a for a, _ in coded.offsets], np.int64) + start


def _splice(text: str, left: tuple, right: tuple, start: int, end: int) -> int | None:
    """A place in the overlap ``text[start:end]`` from which both encodings agree, or None."""
    breaks = [m.start() for m in BREAK.finditer(text, start, end)]
    if not breaks:
        return None
    first, last = breaks[0], breaks[-1]
    a, b = ([ids[(at >= first) & (at < last)], at[(at >= first) & (at < last)]] for ids, at in (left, right))
    return first if all(np.array_equal(x, y) for x, y in zip(a, b, strict=True)) else None


def count_huge(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoded in overlapping chunks of about ``chunk`` characters."""
    total, start, size, wide = 0, 0, chunk, overlap
    end = min(len(text), size + wide)
    left = _encode(tokenizer, text, start, end)  # its tokens from ``start`` on are right
    while end < len(text):
        border = max(start, end - wide)
        right_end = min(len(text), end + size)
        right = _encode(tokenizer, text, border, right_end)
        at = _splice(text, left, right, border, end)
        if at is None:
            # Doubling both keeps the work in proportion even where a text has no white space at all.
            size, wide = 2 * size, 2 * wide
            left = _encode(tokenizer, text, start, right_end)
        else:
            total += int((left[1] < at).sum())
            start, size, wide = at, chunk, overlap
            left = tuple(x[right[1] >= at] for x in right)
        end = right_end
    return total + len(left[0])


def count_batch(tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokens of each text of a batch."""
    texts = T.large_text(texts)
    long = pc.greater(pc.utf8_length(texts), CHUNK)
    words, codes, offsets = T.split_words(pc.if_else(long, "", texts))
    per_word = np.array([len(x) for x in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)], np.int64)
    total = np.concatenate([[0], np.cumsum(per_word[codes])]) if len(codes) else np.zeros(1, np.int64)
    counts = np.diff(total[offsets])
    for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
        counts[i] = count_huge(tokenizer, texts[int(i)].as_py())
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of each whole text by the tokenizer file ``vocabulary``.

    A null text counts as empty and has no tokens.  Every input row gives one
    row, repeated rows and rows without an id too; other columns are ignored.
    """
    data = T.ship_file(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(data.value)
        for batch in T.slices(batches, most=4 * T.SLICE_BYTES):
            texts = batch.column("text")
            counts = count_batch(tokenizer, texts)
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), size, pa.array(counts, pa.int64()), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(T.read_table(spark, tables_dir, "documents"), T.tokenizer_path("word_bpe_49k.json", tokenizer_dir))
