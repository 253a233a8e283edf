"""Byte-level BPE: the same ids as the library gives for whole texts, and an exact round trip."""

from __future__ import annotations

import random

import pytest
import tiktoken

from pluvio.llm import byte_tokens
from pluvio.llm.jobs import byte_ranks

ALPHABET = [*" \t\n\r' ́ 　\x1c\x85", *"stabcS019!?.ñß語😀", " ", " ", "'s", "'ll", "the "]


@pytest.fixture(scope="module")
def ranks():
    return byte_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("whole", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_chunks_give_the_ids_of_the_whole_text(spark, ranks, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(90))) for _ in range(300)]
    texts += [None, "", " ", "x" * 500, " " * 300, "word " * 2000, "<|endoftext|>"]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(5, texts[5], None), (305, texts[305], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_tokens.decode(byte_tokens.encode(docs, ranks, chunk=16), ranks).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text), repr(text)
        assert bytes(r.bytes) == text.encode()


def test_chunks_of_a_text_without_white_space_stay_short():
    for text in ("x" * 100_000, "x" * 50_000 + " " + "y" * 50_000, "ab " * 30_000, " " * 100_000):
        chunks = list(byte_tokens.overlapping_chunks(text, 100))
        assert sum(len(chunk) for _, chunk in chunks) <= 3 * len(text)
        assert all(text.startswith(chunk, begin) for begin, chunk in chunks)
        assert all(b < a + len(chunk) for (a, chunk), (b, _) in zip(chunks, chunks[1:]))


def test_an_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.digests(empty, ranks).columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert byte_tokens.digests(empty, ranks).count() == 0
