"""Token files: the ids of the tokenizer library, in order, and random access to any of them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pluvio.llm import token_codes

ALPHABET = [*" \n\t'.,!?ÉéßΣς́ 　", *"abcXYZ019", "The ", "it's ", "word, ", "End. ", "İ", "Å"]


def test_levels_hold_every_id():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), rng.integers(0, 256, 700), rng.integers(0, 2**31, 3000), np.full(1025, 256)):
        levels = token_codes.pack(ids.astype(np.int64))
        assert token_codes.unpack(levels).tolist() == ids.tolist()
        assert [token_codes.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_files_hold_the_ids_of_whole_texts_in_order(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(2)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(300)] + [None, "", "a" * 900]
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    stored = token_codes.write_tokens(docs.repartition(5), definition, segment=100)
    got = {r.doc_id: r for r in token_codes.read_documents(stored).collect()}
    whole, start = Tokenizer.from_str(definition), 0
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        r = got.pop(3 * i)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)
        start += len(ids)
    assert not got


def test_an_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        stored = token_codes.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f.read())
    assert token_codes.read_documents(stored).count() == 0
