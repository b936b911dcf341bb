"""Shared text helpers: reading tables, shipping model files and splitting words in batches.

Functions that run inside tasks take Arrow arrays and look at each distinct
word of a batch once, so their cost follows the vocabulary, not the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Bytes of text handled at once inside a task; longer single texts are handled alone.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file (a few MB, whatever the corpus) to the executors as bytes."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def in_held_out_third(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def large_text(texts: pa.Array) -> pa.Array:
    """Texts as large strings, null read as empty.

    The copy starts at the beginning of its own buffers: some Arrow string
    functions give broken offsets for the later part of a cut batch.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    return pa.concat_arrays([filled, filled.slice(0, 0)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words between ASCII white space.

    Returns the distinct words, one index into them for each word of the
    batch, and the offsets at which each text's words start.
    """
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    # White space at either end of a text leaves an empty piece there.
    kept = pc.not_equal(encoded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    total = np.concatenate([[0], np.cumsum(kept)])
    return encoded.dictionary, codes[kept], total[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """One 64-bit hash for each word, the same in every task."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that their high and low bits both look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` neighbouring word hashes."""
    n = len(words) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = mix(out + words[k : k + n] + np.uint64(k + 1))
    return out
