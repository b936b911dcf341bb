"""Byte-level BPE encoding and decoding as a tree reduction over pieces of a text.

Encodings form a monoid: two neighbouring pieces encoded apart can be joined
into the encoding of the whole.  A text is halved until its pieces are short,
the pieces are encoded, and neighbours are joined up the tree.  A join encodes
a window around the border anew and widens it until both its ends lie where
the split pattern always starts a new match.  Tokens outside the window can't
change then, whatever text stands on the other side.  Decoding concatenates
the bytes of the pieces up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import text as T

#: The split pattern that belongs to the vocabulary's ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 16_384
WINDOW = 32
SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


@lru_cache(maxsize=2)
def load_encoding(data: bytes):
    """An encoding without special tokens from the bytes of a rank file."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def is_border(text: str, at: int) -> bool:
    """Whether a match of the split pattern always ends before ``text[at]``.

    No alternative of the pattern holds white space after anything else, so a
    match never runs from a visible character into white space, and matching
    goes on from there in the same way whatever came before.
    """
    return 0 < at < len(text) and text[at] in " \n" and not text[at - 1].isspace()


def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The smallest window around ``middle`` whose ends are borders, or the ends of the text."""
    low = next((i for i in range(middle - 1, start, -1) if is_border(text, i)), start)
    high = next((i for i in range(middle, end) if is_border(text, i) and i > low), end)
    return low, high


def _tokens_of(encoding, ids: np.ndarray, size: int, from_end: bool) -> int:
    """How many tokens at one end of ``ids`` make up exactly ``size`` bytes."""
    count, width = 0, WINDOW
    while size:
        width = min(width, len(ids))
        part = ids[-width:][::-1] if from_end else ids[:width]
        lengths = np.cumsum([len(x) for x in encoding.decode_tokens_bytes(part.tolist())])
        if lengths[-1] >= size:
            count = int(np.searchsorted(lengths, size)) + 1
            if lengths[count - 1] != size:
                raise AssertionError("a token reaches across a border of the split pattern")
            break
        width *= 2
    return count


def encode(encoding, text: str, leaf: int = LEAF) -> np.ndarray:
    """Ids of one text; the same as encoding it in one go."""

    def reduce(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return np.array(encoding.encode_ordinary(text[start:end]), np.uint32)
        middle = (start + end) // 2
        left, right = reduce(start, middle), reduce(middle, end)
        low, high = _window(text, start, middle, end)
        head = len(left) - _tokens_of(encoding, left, len(text[low:middle].encode()), True)
        tail = _tokens_of(encoding, right, len(text[middle:high].encode()), False)
        joined = np.array(encoding.encode_ordinary(text[low:high]), np.uint32)
        return np.concatenate([left[:head], joined, right[tail:]])

    return reduce(0, len(text))


def decode(encoding, ids: np.ndarray, leaf: int = LEAF) -> bytes:
    """Bytes of a list of ids, concatenated up the tree."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(encoding, ids[:middle], leaf) + decode(encoding, ids[middle:], leaf)


def encode_batches(encoding, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns doc_id and ids of batches of texts."""
    for batch in T.slices(batches):
        ids = [encode(encoding, x or "").astype(np.int32) for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def digest_batches(encoding, batches: Iterator[pa.RecordBatch], keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Token counts and digests of batches of ids; ``keep_ids`` adds the ids."""
    for batch in batches:
        column = batch.column("ids")
        flat, offsets = column.flatten().to_numpy().astype("<u4"), column.offsets.to_numpy()
        each = [flat[a:b] for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0], strict=False)]
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(x) for x in each], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in each], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(decode(encoding, x)).hexdigest() for x in each], pa.string()),
        }
        yield pa.RecordBatch.from_pydict(columns | ({"ids": column} if keep_ids else {}))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Columns doc_id and ids (the whole text as token ids) for each input row.

    A null or empty text has no ids.  Repeated rows and rows without an id
    each give a row; other columns are ignored.
    """
    data = T.ship_file(docs.sparkSession, ranks)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encode_batches(load_encoding(data.value), batches), "doc_id bigint, ids array<int>")


def digest_encodings(encoded: DataFrame, ranks: str, keep_ids: bool = False) -> DataFrame:
    """Decode token ids, and give a digest of the ids and of the decoded bytes; ``keep_ids`` adds the ids."""
    data = T.ship_file(encoded.sparkSession, ranks)
    schema = f"{SCHEMA}, ids array<int>" if keep_ids else SCHEMA
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: digest_batches(load_encoding(data.value), batches, keep_ids), schema)


def encode_and_digest(docs: DataFrame, ranks: str, keep_ids: bool = False) -> DataFrame:
    """``encode_documents`` and ``digest_encodings`` in one pass, so that each task needs one Python worker, not two."""
    data = T.ship_file(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(data.value)
        return digest_batches(encoding, encode_batches(encoding, batches), keep_ids)

    return docs.select("doc_id", "text").mapInArrow(run, f"{SCHEMA}, ids array<int>" if keep_ids else SCHEMA)


def round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again and give digests of both."""
    ranks = T.tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_and_digest(T.read_table(spark, tables_dir, "documents"), ranks)
