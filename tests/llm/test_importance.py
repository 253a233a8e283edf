"""Importance resampling against counting every feature of every document by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pluvio.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def plain_ranks(docs, target, longest):
    own, wanted = (Counter(b for t in texts for b in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    all_own, all_wanted, out = sum(own.values()), sum(wanted.values()), []
    for doc_id, text in docs:
        n_words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (all_own + 500) / ((own[b] + 1) * (all_wanted + 500))))
                     for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                    n_words >= 20])
    eligible = sorted((-r[3], r[0], i) for i, r in enumerate(out) if r[4])
    ranks = {i: rank for rank, (_, _, i) in enumerate(eligible[:len(eligible) // 10], 1)}
    return sorted((*r[:4], ranks.get(i) or 0) for i, r in enumerate(out))


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_equal_plain_counting(spark, longest):
    rng = random.Random(3)
    words = ["The", "a1", "Été", "ß", "x-y", "ÄB", "don't", " z", "\x85q", "9"] + [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(40)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\n \n"), (303, "word " * 5000), *docs[:4]]
    target = ["\n".join(lines[:5]), None, "", "w1 w2 w3"]
    got = importance.resample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(7),
                              spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=500)
    assert sorted((*r[:4], r[4] or 0) for r in got.collect()) == plain_ranks(docs, target, longest)


def test_no_documents_and_no_target(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert importance.resample(empty, some).collect() == []
    assert sorted((r.doc_id, r.n_features, r.rank) for r in importance.resample(some, empty).collect()) == [
        (1, 2, None), (2, 0, None)]
