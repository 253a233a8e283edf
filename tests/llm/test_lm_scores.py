"""The attention model against its own definition, and the scores against plain word counts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pluvio.llm import attention, lm_scores
from pluvio.llm.jobs import byte_ranks

V, WINDOW, D = 64, 6, 4


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    chances = attention.smoothed(rng.integers(0, 9, (V + 2, V)), np.full(V, 1 / V))
    counts = attention.Counts.of(chances, {(3, 40): V, (V, 41): V + 1})
    weights = attention.fresh_weights(V, WINDOW, D, 1) + rng.normal(size=attention.fresh_weights(V, WINDOW, D, 1).shape) * 0.3
    return attention.Model(weights.astype(np.float32), counts, WINDOW, D)


def test_chances_of_all_ids_add_up_to_one(model):
    seen = np.tile(np.random.default_rng(2).integers(0, V, WINDOW), (V, 1))
    following = np.repeat(np.arange(V)[:, None], WINDOW, axis=1)
    log, first = (x.reshape(V, WINDOW) for x in model.chances(seen, following, seen >= 0, 1))
    assert np.allclose(np.exp(log).sum(axis=0), 1, atol=1e-5)
    assert np.allclose(np.exp(log[:attention.GROUP]).sum(axis=0), np.exp(first[0]), atol=1e-5)


def test_rows_follow_the_beginnings_of_words(model):
    seen = np.array([[3, 40, 41, 41, 3, 40], [5, 40, 41, 3, 41, 40]])
    assert model.counts.rows_of(seen).tolist() == [[3, V, V + 1, 41, 3, V], [5, 40, 41, 3, 41, 40]]


def test_no_place_sees_a_later_one(model):
    seen, following = np.random.default_rng(3).integers(0, V, (2, 1, WINDOW))
    changed = seen.copy()
    changed[0, 4] = (changed[0, 4] + 1) % V
    a, b = (model.chances(x, following, x >= 0, 1)[0] for x in (seen, changed))
    assert np.allclose(a[:4], b[:4]) and not np.allclose(a[4:], b[4:])


def test_gradient_is_the_slope_of_the_loss(model):
    rng = np.random.default_rng(4)
    seen, following, counts = rng.integers(0, V, (3, WINDOW)), rng.integers(0, V, (3, WINDOW)), rng.random((3, WINDOW)) < 0.8
    g = model.gradient(seen, following, counts)
    for i in rng.choice(len(g), 60, replace=False).tolist() + list(range(len(g) - 5, len(g))):
        slope = []
        for step in (0.01, -0.01):
            flat = model.flat.copy()
            flat[i] += step
            log = attention.Model(flat, model.counts, WINDOW, D).chances(seen, following, counts, 1)[0]
            slope.append(-log.mean(dtype=np.float64))
        assert math.isclose((slope[0] - slope[1]) / 0.02, g[i], abs_tol=3e-3)


def test_windows_count_every_place_once():
    predicted = np.array([1, 6, 7, 0, 40])
    first = np.array([0, 1, 7, 14, 14])
    seen, counts = attention.windows_of(first, predicted, 6, 4)
    assert sorted(seen[counts].tolist()) == list(range(54))


def test_every_id_is_learned_from(spark):
    ranks = byte_ranks(os.environ["TOKENIZER_DIR"])
    texts = [" ".join(f"word{i * j}" for j in range(i)) for i in range(1, 80)]
    rows = lm_scores.gather(spark.createDataFrame([(t.encode(),) for t in texts], "text binary").coalesce(1),
                            lm_scores.Settings(ranks)).filter("windows is not null").collect()
    ids = lm_scores.Subwords(ranks).encode([w for t in texts for w in [*t.encode().split(), lm_scores.END]])[0].tolist()
    windows = np.concatenate([np.frombuffer(r.windows, "<u2").reshape(-1, 26) for r in rows])
    assert [x for w in windows.tolist() for x in w[1:1 + w[-1]]] == ids[1:]


def test_scores(spark):
    rng = random.Random(5)
    words = ["The", "of", "Épée", "x-ray", "it's", "\x85", "日本"] + [f"{a}{b}" for a in "abcde" for b in ("ing", "tion", "er")]
    # Two kinds of texts, so that the words before tell something about the next one.
    docs = [(i, " \n".join(rng.choices(words[i % 2::2], k=rng.randrange(5, 90)))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " \t\n"), (603, "unheard-of " * 300), (604, "q" * 5000), docs[0]]
    split = lambda t: (t or "").encode().lower().split() + [b""]
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    c = Counter(w for i, t in docs if not held(i) for w in split(t))
    n = sum(c.values())
    rows = lm_scores.score(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, row int").repartition(5),
                           byte_ranks(os.environ["TOKENIZER_DIR"])).collect()
    base = [(i, held(i), len(split(t)), sum(c[w] > 0 for w in split(t)), n,
             sum(math.log10((c[w] + 0.1) / (n + 0.1 * (len(c) + 1))) for w in split(t))) for i, t in docs]
    for got, expected in zip(sorted(rows), sorted(base), strict=True):
        assert tuple(got[:5]) == expected[:5] and math.isclose(got.base_score, expected[5], abs_tol=1e-6)
        assert math.isfinite(got.score) and got.score < 0
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_no_documents(spark):
    assert lm_scores.score(spark.createDataFrame([], "doc_id long, text string"), byte_ranks()).collect() == []


def test_a_task_holds_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(lm_scores, "keep", lambda found, job: found)

    class Texts:  # hands the task's function back
        mapInPandas = staticmethod(lambda task, schema: task)

    batches = [pd.DataFrame({"text": [b" ".join(b"w%d" % i for i in range(lo, lo + 60_000))]}) for lo in range(0, 240_000, 60_000)]
    counts = [rows.dropna(subset="word") for rows in lm_scores.gather(Texts, lm_scores.Settings(byte_ranks()))(iter(batches))]
    assert max(map(len, counts)) < 170_000
    assert sum(rows["n"].sum() for rows in counts) == 240_004
