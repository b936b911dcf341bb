"""Chunked and tree-reduced encodings equal encoding each text in one go."""

import hashlib
import random

import pyarrow as pa
import pytest

from shoplens.llm import byte_bpe, token_count
from shoplens.llm import text as T

PIECES = ["the", "  ", "\n", " ", "don't", "'s", "é", "é", "漢字", "123", "<|endoftext|>", "!!", "\t", "x" * 40, "😀", "'", "\r\n"]


def read(name):
    with open(T.tokenizer_path(name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randrange(120))) for _ in range(400)]


def test_counts_equal_whole_encoding(texts):
    tokenizer = token_count.load_tokenizer(read("word_bpe_49k.json"))
    want = [len(tokenizer.encode(x, add_special_tokens=False).ids) for x in texts]
    assert token_count.count_batch(tokenizer, pa.array(texts)).tolist() == want
    assert [token_count.count_huge(tokenizer, x, 20, 6) for x in texts] == want


def test_text_without_white_space_is_counted_whole():
    tokenizer = token_count.load_tokenizer(read("word_bpe_49k.json"))
    assert token_count.count_huge(tokenizer, "ab" * 500, 50, 5) == len(tokenizer.encode("ab" * 500, add_special_tokens=False).ids)


def test_tree_encoding_equals_whole_encoding_and_decodes(texts):
    encoding = byte_bpe.load_encoding(read("byte_bpe_50k.tiktoken"))
    for text in texts:
        ids = byte_bpe.encode(encoding, text, leaf=8)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode(encoding, ids, leaf=4) == text.encode()


def test_null_repeated_and_extra_columns(spark):
    rows = [(1, None, 9), (1, "", 9), (None, "a b", 9), (2, "a b", 9), (2, "a b", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    counted = token_count.count_tokens(docs, T.tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted(r.n_tokens for r in counted) == [0, 0, 2, 2, 2]
    ranks = T.tokenizer_path("byte_bpe_50k.tiktoken")
    found = byte_bpe.digest_encodings(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert sorted(r.decoded_sha256 for r in found) == sorted(hashlib.sha256((x or "").encode()).hexdigest() for _, x, _ in rows)
    assert token_count.count_tokens(docs.limit(0), T.tokenizer_path("word_bpe_49k.json")).count() == 0


def test_words_of_a_cut_batch_stay_right():
    batch = pa.RecordBatch.from_arrays([pa.array([f"Wort{i} é{i} " * 50 for i in range(200)])], ["text"])
    for part in T.slices(iter([batch]), most=4000):
        words, codes, offsets = T.split_words(T.pc.ascii_lower(T.large_text(part.column("text"))))
        back = [[words[int(c)].as_py() for c in codes[a:b]] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        assert back == [x.lower().split() for x in part.column("text").to_pylist()]
