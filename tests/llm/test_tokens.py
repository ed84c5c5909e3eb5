"""Encoding, decoding, token files and section counts against the tokenizer on whole texts."""

import bisect
import hashlib
import io
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from tallyhouse.llm import direct_codes, section_tokens, token_files, word_bpe
from tallyhouse.llm.vocabulary import tokenizer_file
from tallyhouse.session import new_work_dir

# Made-up texts: special tokens as plain text, white space of all kinds, several scripts.
ODD_TEXTS = ["a<|endoftext|>b  <|startoftext|>", None, "", " \n", "ΟΔΟΣ İx é\xa0　 \x1c y", "it's We'LL 123 🎉🎉 don't, é. ñ, 5. A.",
             "\x00 ﻿ á​c ., É. .", "word " * 3000 + "x" * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(n, text, "b", 1) for n, text in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, words int")


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    made.no_truncation()
    made.no_padding()
    return made


def test_ids_and_decoded_text_equal_the_tokenizer(spark, odd_docs, odd_dir, tokenizer):
    for docs in (odd_docs, spark.read.parquet(f"{odd_dir}/documents.parquet")):
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        rows = word_bpe.token_digests(docs, tokenizer_file("word_bpe_49k.json")).collect()
        assert len(rows) == docs.count()
        for row in rows:
            ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
            decoded = tokenizer.decode(ids, skip_special_tokens=False)
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_encoding_keeps_other_columns_and_empty_tables(odd_docs):
    path = tokenizer_file("word_bpe_49k.json")
    assert word_bpe.encode(odd_docs, path).columns == [*odd_docs.columns, "token_ids"]
    assert word_bpe.encode(odd_docs.limit(0), path).count() == 0


@pytest.mark.parametrize("largest", [3, 300, 70_000, 2**32 - 1])
def test_any_id_is_read_without_its_neighbours(largest):
    ids = np.random.default_rng(1).integers(0, largest, 3000).astype(np.uint32)
    file = io.BytesIO()
    direct_codes.write_codes(file, np.arange(3), np.array([0, 10, 10, 3000]), ids)
    codes = direct_codes.CodeFile(file)
    assert (codes.read(0, 3000) == ids).all() and (codes.read(513, 2001) == ids[513:2001]).all()
    assert [codes.token(at) for at in range(0, 3000, 97)] == ids[::97].tolist()
    with pytest.raises(IndexError):
        codes.token(3000)


def test_token_files_return_every_document_in_order(spark, odd_docs, odd_dir, tokenizer):
    path = tokenizer_file("word_bpe_49k.json")
    for docs in (odd_docs, spark.read.parquet(f"{odd_dir}/documents.parquet"), odd_docs.limit(0)):
        rows = token_files.token_file_digests(docs, new_work_dir(spark, "test-tokens"), path, end_id=2).orderBy("doc_id", "start").collect()
        texts = {row.doc_id: row.text or "" for row in docs.collect()}
        assert len(rows) == docs.count()
        before = 0
        for row in rows:
            ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
            assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            before += len(ids)


def test_documents_without_an_id_come_first_in_token_files(spark, tokenizer):
    docs = spark.createDataFrame([(3, "three"), (None, "no id, two"), (None, "no id"), (1, None)], "doc_id long, text string")
    rows = token_files.token_file_digests(docs, new_work_dir(spark, "test-tokens"), tokenizer_file("word_bpe_49k.json"), end_id=2).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 3]
    sizes = [len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for text in ("", "three")]
    assert [row.n_tokens for row in rows[2:]] == sizes and rows[2].start == rows[0].n_tokens + rows[1].n_tokens


def test_long_white_space_is_encoded_like_short(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encode, sizes = section_tokens.byte_level(file.read())
    plain = tiktoken.Encoding("plain", pat_str=section_tokens.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=load_tiktoken_bpe(path))
    for space in (" " * 150_000, "\t \n\u2003" * 40_000):
        for text in (f"a{space}b c", f"{space}\nb{space}", f"x {space}\u00a0!"):
            assert encode(text).tolist() == plain.encode(text)
    docs = spark.createDataFrame([(1, "a" + " " * 1_500_000 + "b\nc")], "doc_id long, text string")
    rows = section_tokens.section_token_counts(docs, path).orderBy("section").collect()
    assert [(row.start_char, row.end_char) for row in rows] == [(0, 1_500_003), (1_500_003, 1_500_004)] and rows[1].n_tokens == 1
    assert section_tokens.section_token_counts(docs.limit(0), path).count() == 0


def test_section_counts_follow_token_offsets(odd_docs):
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    docs = odd_docs.where("doc_id <> 5").unionByName(odd_docs.limit(1).select(
        F.lit(99).cast("long").alias("doc_id"), F.lit("one line\ntwo  lines\n\n\nlast ñ line\n").alias("text"), "block", "words"))
    rows = section_tokens.section_token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    for doc_id, text in ((row.doc_id, row.text or "") for row in docs.collect()):
        starts = [0] + [at + 1 for at, char in enumerate(text) if char == "\n" and at + 1 < len(text)]
        expected = Counter(bisect.bisect_right(starts, first) for first, _ in whole.encode(text, add_special_tokens=False).offsets)
        got = {row.section: row for row in rows if row.doc_id == doc_id}
        assert [got[n + 1].start_char for n in range(len(starts))] == starts and len(got) == len(starts)
        assert {n: row.n_tokens for n, row in got.items() if row.n_tokens} == dict(expected)


def test_tokens_across_an_edge_follow_the_rule():
    ends, starts = np.array([3, 9, 10]), np.array([0, 5, 8])  # the second token spans all three sections
    assert section_tokens.place_tokens(ends, starts, "first").tolist() == [0, 0, 2]
    assert section_tokens.place_tokens(ends, starts, "last").tolist() == [0, 2, 2]
    assert section_tokens.place_tokens(ends, starts, "most").tolist() == [0, 1, 2]
