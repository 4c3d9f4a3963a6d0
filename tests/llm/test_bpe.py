"""Encoding agrees with the tokenizers library on whole texts, odd ones included."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made up for the test: white space of every kind, marks, digits, special tokens, endless words.
ODD = ["", " ", "Hello  world's 1234!", "I'll we've they'd", "ΟΔΟΣ Σ", "été Ångström",
       "a\x1cb \x1f c\x85d　e​f", "x<|endoftext|>y <|startoftext|>", "<|END|> <b>", "İstanbul ǅ ß",
       "日本語のテキスト。", "🙂🙂👍🏽 ok", "ab" * 700, "the" * 300 + "!!!" * 250, "²³½ ٣ Ⅷ", "́start", "naïve—café"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_matches_library(library):
    encoder = bpe.Encoder(bpe.read_vocabulary(FILE))
    for text in ODD:
        ids, decoded = encoder.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:40]
        assert decoded == library.decode(want, skip_special_tokens=False), text[:40]


def test_documents(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "x"), (-1, None, "x")], "doc_id bigint, text string, decoded string")
    got = bpe.encode_texts(docs.select("doc_id", "text", "lang").unionByName(odd, allowMissingColumns=True), FILE)
    rows = {r.doc_id: r for r in got.collect()}
    for r in docs.collect():
        want = library.encode(r.text, add_special_tokens=False).ids
        assert np.frombuffer(rows[r.doc_id].token_ids, "<u4").tolist() == want
        assert rows[r.doc_id].decoded == library.decode(want, skip_special_tokens=False)
    assert rows[-1].decoded == "" and got.where("doc_id = -1").count() == 2


def test_empty_table(spark):
    assert bpe.encoding_digests(spark.createDataFrame([], "doc_id bigint, text string"), FILE).count() == 0
