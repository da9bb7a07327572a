"""BPE encoding against an independent encoder with the same vocabulary, and exact round trips."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken

from studyscope.llm import bpe

TEXTS = [
    "The cat's hat isn't 42 years old.",
    "aaaaaaaaaaaaa aaa  aaaa",
    "  \n\n x \t\r\n ",
    "",
    None,
    "ÀÉ 日本語 🎉🎉 ²½",
    "word " * 30_000,
    "The cat's hat isn't 42 years old.",
]


@pytest.fixture(scope="module")
def table():
    return bpe.MergeTable.from_file(bpe.default_rank_file())


@pytest.fixture(scope="module")
def reference(table):
    ranks = {token: rank for rank, token in enumerate(table.tokens)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_text_encodes_as_the_reference_encoder_and_decodes_back(spark, table, reference):
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string")
    out = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, table), table).collect()}
    assert len(out) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert out[i].token_ids == reference.encode_ordinary(text or "")
        assert bytes(out[i].decoded) == (text or "").encode()


def test_merges_due_before_earlier_ones_follow_the_lowest_rank_first():
    letters = [bytes([b]) for b in range(256)]
    table = bpe.MergeTable([*letters, b"xab", b"ab", b"xa"])  # "xab" ranks before the pair that makes it possible
    pieces = [b"xab", b"abab", b"xabxabab", b"xxaabb"]
    packed = bpe.replay_merges(pieces, table)
    for piece, ids in zip(pieces, packed):
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == bpe.encode_one(piece, table)


def test_digests_of_documents(spark, table, reference, tmp_path):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in bpe.document_token_digests(spark, str(tmp_path)).collect()}
    ids = reference.encode_ordinary("Some text.")
    assert (out[1].n_tokens, out[2].n_tokens) == (len(ids), 0)
    assert out[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert out[1].decoded_sha256 == hashlib.sha256(b"Some text.").hexdigest()
    assert out[2].ids_sha256 == out[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark, table):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, table), table).count() == 0
