"""Token ids against the tiktoken library's, and back."""

from __future__ import annotations

import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from murmur.llm import byte_bpe
from murmur.llm.chat_tree import SPLIT


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_ids_equal_those_of_tiktoken(ranks):
    coder, other = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    kinds = ["abcdeilmnorstu", " \t\n\r\x0b\x85\xa0\u2028\u3000", "'stremvld", "0123456789", "\0\x01\x7f", "éßжωاहิ字", "😀👩‍🔬́", "<|endoftext|>"]
    texts = ["", " ", "x" * 20_000, "<|endoftext|>", *["".join(draw.choice(draw.choice(kinds)) for _ in range(60)) for _ in range(3000)]]
    assigned = [x for x in map(chr, range(0x110000)) if unicodedata.category(x) not in ("Cn", "Cs")]
    texts += ["".join(draw.choices(assigned, k=40)) for _ in range(3000)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_every_token_of_the_vocabulary_is_reached(ranks):
    coder = byte_bpe.ByteBpe(ranks)
    assert all(found == [k] for k, found in enumerate(coder.model.encode([*map(byte_bpe.shown, sorted(ranks, key=ranks.get))], num_threads=1)))


def test_ranks_may_have_gaps():
    ranks = {bytes([b]): 3 * b for b in range(256)} | {b"ab": 1000, b"abab": 2000}
    coder = byte_bpe.ByteBpe(ranks)
    one, two = coder.encode(["ababab", "ababab é"])
    assert np.frombuffer(one, "<u4").tolist() == [2000, 1000]
    assert coder.decode(two) == "ababab é".encode()


def test_remembered_pieces_are_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    monkeypatch.setattr(byte_bpe, "TOGETHER", 5)
    coder = byte_bpe.ByteBpe({bytes([b]): b for b in range(256)})
    texts = [f"a b c d {k}" for k in range(20)]
    assert [len(ids) for ids in coder.encode(texts)] == [4 * len(text) for text in texts]
    assert len(coder.known) < 9


def test_repeated_words_are_split_once(ranks):
    class Counted:
        seen = 0

        def findall(self, text):
            self.seen += len(text)
            return split.findall(text)

    coder = byte_bpe.ByteBpe(ranks)
    split, coder.split = coder.split, Counted()
    text = "one, two; été 3\n" * 1000
    assert [coder.decode(ids) for ids in coder.encode([text, text])] == [text.encode()] * 2
    assert coder.split.seen < 100


def test_white_space_at_the_borders_of_texts_and_words(ranks):
    coder, other = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    spaces = ["", " ", "  ", "\n", " \n", "\n ", "\u3000  ", "\xa0 ", " \xa0"]
    texts = [a + x + b + y + c for a in spaces for x in ("", "x") for b in spaces for y in ("", "é's") for c in spaces]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == other.encode_ordinary_batch(texts)


def test_every_document_comes_back(spark, odd_tables, tmp_path):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    want = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    got = byte_bpe.tokenised_documents(spark, odd_tables)
    assert got.select("doc_id", F.col("decoded_sha256").alias("sha")).exceptAll(want).count() == 0
    assert got.count() == docs.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_bpe.tokenised_documents(spark, str(tmp_path)).count() == 0
