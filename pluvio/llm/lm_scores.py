"""Language-model scores: how likely each text is, for a model learned from the other texts.

Texts are words in small ASCII letters and an end. A causal self-attention model over subword ids gives every word a
chance from the ids before it; overlapping windows score each id once. A share of each word's chance comes from its
frequency in the corpus, so that a rare word whose parts are unusual is worth at least that.

Words are counted over all training texts. The attention weights, and what follows an id, are learned from all of them
too, with texts one after another. Tasks learn from their own windows, each window in one of the rounds, and Spark
averages their weights after every round.

Null and empty texts hold the end alone. Rows that repeat a doc_id are scored each. Long texts are scored whole, window
by window. Without training texts all words are unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.attention import GROUP, Counts, Model, fresh_weights, log_chances, smoothed
from pluvio.llm.common import keep, text_of

END = b""  # stands among words for the end of a text
HELD_WORDS = 100_000  # at once by each table of words that a task fills; more cost memory in every worker, fewer time
COMMON_WORDS = 2**22  # each of them makes up more than one in as many words, so there cannot be more


class Subwords(dict):
    """Subword ids (16 bits each, as bytes) by word, of the first `pieces` entries of a byte-level BPE vocabulary.

    Id 0 is the end of a text. Ids that begin a word come before all others and fill whole groups. Emptied at
    `HELD_WORDS`, which costs time only.
    """

    def __init__(self, ranks: dict[bytes, int], pieces: int = 1000):
        super().__init__()
        ranks = {piece: rank for piece, rank in ranks.items() if rank < pieces}
        self.encoding = tiktoken.Encoding("subwords", pat_str=" [^ ]{0,63}|[^ ]{1,64}", mergeable_ranks=ranks,
                                          special_tokens={})
        begins = [rank for piece, rank in ranks.items() if piece.startswith(b" ")]
        inside = [rank for piece, rank in ranks.items() if not piece.startswith(b" ")]
        self.first_groups = len(begins) // GROUP + 1
        self.id_of = np.zeros(pieces, np.uint16)
        self.id_of[begins] = 1 + np.arange(len(begins))
        self.id_of[inside] = self.first_groups * GROUP + np.arange(len(inside))
        self.size = (self.first_groups + -(-len(inside) // GROUP)) * GROUP

    def add(self, words: list[bytes]) -> None:
        """Encode new words, all at once; each has one id that begins a word, its first."""
        text = b" " + b" ".join(words)
        ids = self.id_of[self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), disallowed_special=())]
        first = 2 * np.flatnonzero(ids < self.first_groups * GROUP)
        data = ids.tobytes()
        self.update(zip(words, map(data.__getitem__, map(slice, first.tolist(), [*first[1:].tolist(), len(data)]))))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words behind an end, and the number of ids of each word."""
        if len(self) > HELD_WORDS:
            self.clear()
        self[END] = b"\0\0"
        parts = list(map(self.get, words))
        new = {word for word, part in zip(words, parts) if part is None}
        if new:
            self.add(list(new))
            parts = list(map(self.__getitem__, words))
        return (np.frombuffer(b"\0\0" + b"".join(parts), np.uint16).astype(np.int64),
                np.fromiter(map(len, parts), np.int64, len(parts)) // 2)


def words_of(texts: pd.Series) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts with an end behind each text, and the number of words of each, with the end."""
    words, sizes = [], []
    for text in texts:
        some = text.lower().split()
        words += some
        words.append(END)
        sizes.append(len(some) + 1)
    return words, np.array(sizes)


@dataclass
class Settings:
    ranks: dict[bytes, int]
    window: int = 24
    step: int = 22
    d: int = 16
    rounds: int = 3
    beginnings: int = 4096
    by_frequency: float = 0.3
    seed: int = 1


def training_windows(ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ids, each with the id behind it, so that every id but the first is predicted once; and how many places of
    each window count."""
    first = np.arange(0, len(ids) - 1, window)
    places = first[:, None] + np.arange(window + 1)
    return ids[np.minimum(places, len(ids) - 1)], np.minimum(window, len(ids) - 1 - first)


def gather(texts: DataFrame, settings: Settings) -> DataFrame:
    """What the model learns from: n by word, and windows of ids, each with the id behind it
    and the number of its places that count."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, counts = Subwords(settings.ranks), Counter()
        word_rows = lambda: pd.DataFrame({"word": list(counts), "n": list(counts.values()), "windows": None})
        for batch in batches:
            words = words_of(batch["text"])[0]
            counts.update(words)
            if len(counts) > HELD_WORDS:
                yield word_rows()
                counts.clear()
            if words:
                ids = subwords.encode(words)[0]
                windows, counted = training_windows(ids, settings.window)
                yield pd.DataFrame({"word": None, "n": len(windows),
                                    "windows": [np.column_stack([windows, counted]).astype("<u2").tobytes()]})
        yield word_rows()

    return keep(texts.mapInPandas(found, "word binary, n long, windows binary"), "lm_counts")


def counts_of(pairs: np.ndarray, known: dict[bytes, int], subwords: Subwords, beginnings: int) -> Counts:
    """The chances of the next id by the id before, and by the most frequent beginnings of words of two ids or more."""
    size = len(pairs)
    by_pair = smoothed(pairs, (pairs.sum(axis=0) + 1.0) / (pairs.sum() + size))
    ids, lengths = subwords.encode(list(known))
    words = [(tuple(w.tolist()), n) for w, n in zip(np.split(ids[1:], np.cumsum(lengths)[:-1]), known.values()) if w[0]]
    often = Counter()
    for ids, n in words:
        for k in range(2, len(ids) + 1):
            often[ids[:k]] += n
    kept = sorted(often, key=lambda ids: (-often[ids], len(ids), ids))[:beginnings]
    row = {(i,): i for i in range(size)} | {ids: size + i for i, ids in enumerate(kept)}
    following = np.zeros((len(kept), size))
    begins = subwords.first_groups * GROUP
    for ids, n in words:
        for k in range(2, len(ids) + 1):
            if ids[:k] in row and k < len(ids):
                following[row[ids[:k]] - size, ids[k]] += n
            elif k == len(ids) and ids in row:  # another word begins
                next_word = by_pair[ids[-1], :begins]
                following[row[ids] - size, :begins] += n * next_word / next_word.sum()
    last = [ids[-1] for ids in kept]
    return Counts.of(np.concatenate([by_pair, smoothed(following, by_pair[last])]),
                     {(row[ids[:-1]], ids[-1]): row[ids] for ids in kept})


def fit(gathered: DataFrame, known: dict[bytes, int], settings: Settings) -> tuple[np.ndarray, Broadcast]:
    """Learn the attention weights; returns them and the counts, which all tasks share.

    The driver receives the counts of pairs and, after each round, one average of the weights.
    """
    subwords = Subwords(settings.ranks)
    size = subwords.size
    windows = gathered.filter("windows is not null").select("windows")

    def read(stored: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.frombuffer(stored, "<u2").reshape(-1, settings.window + 2).astype(np.int64)
        return rows[:, :-2], rows[:, 1:-1], np.arange(settings.window) < rows[:, -1:]

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size**2, np.int64)
        for stored in (x for batch in batches for x in batch["windows"]):
            seen, following, counts = read(stored)
            total += np.bincount((seen * size + following)[counts], minlength=len(total))
        yield pd.DataFrame({"pair": np.flatnonzero(total), "n": total[total > 0]})

    pairs = np.zeros(size**2)
    for pair, n in windows.mapInPandas(pairs_of, "pair int, n long").groupBy("pair").agg(F.sum("n")).toLocalIterator():
        pairs[pair] = n
    shared = gathered.sparkSession.sparkContext.broadcast(
        counts_of(pairs.reshape(size, size), known, subwords, settings.beginnings))
    weights = fresh_weights(size, settings.window, settings.d, settings.seed)
    for i in range(settings.rounds):
        def learned(batches: Iterator[pd.DataFrame], i=i, weights=weights) -> Iterator[pd.DataFrame]:
            def steps():
                for stored in (x for batch in batches for x in batch["windows"]):
                    rows = [part[i::settings.rounds] for part in read(stored)]
                    for lo in range(0, len(rows[0]), 64):
                        yield tuple(part[lo:lo + 64] for part in rows)

            model = Model(weights.copy(), shared.value, settings.window, settings.d)
            n = model.learn(steps())
            yield pd.DataFrame({"slot": np.arange(-1, len(weights)), "total": np.append(1.0, model.flat) * n})

        total = np.zeros(len(weights) + 1)
        for slot, value in windows.mapInPandas(learned, "slot int, total double").groupBy("slot").agg(
                F.sum("total")).collect():
            total[slot + 1] = value
        if total[0]:
            weights = (total[1:] / total[0]).astype(np.float32)
    return weights, shared


def score(docs: DataFrame, ranks: dict[bytes, int], **settings) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document (doc_id, text).

    Documents whose crc32 of the id leaves remainder 0 by 10 are held out: nothing is learned from them. `base_score`
    takes each word by its smoothed frequency alone, `score` is the model's; both are decimal logarithms. `ranks` is a
    byte-level BPE vocabulary, of which the model uses the first thousand entries; other settings see `Settings`.
    """
    settings = Settings(ranks, **settings)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    texts = docs.select("doc_id", text_of().cast("binary").alias("text"))
    gathered = gather(texts.filter(~F.coalesce(held_out, F.lit(False))).select("text"), settings)
    counts = keep(gathered.filter("word is not null").groupBy("word").agg(F.sum("n").alias("c")), "lm_words")
    total, distinct = counts.agg(F.sum("c"), F.count("*")).first()
    total = total or 0
    common = F.col("c") > total / COMMON_WORDS
    known = {END: 0} | {bytes(r.word): r.c for r in counts.filter(common | (F.col("word") == F.lit(END))).collect()}
    weights, pairs = fit(gathered, known, settings)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    smooth, share = total + 0.1 * (distinct + 1), settings.by_frequency if total else 0.0

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        model, subwords = Model(weights, pairs.value, settings.window, settings.d), Subwords(settings.ranks)
        for batch in batches:
            words, sizes = words_of(batch["text"])
            ids, lengths = subwords.encode(words)
            text_first, word_first = np.cumsum(sizes) - sizes, np.cumsum(lengths) - lengths
            predicted = np.add.reduceat(lengths, text_first)
            log, begins = log_chances(model, ids, np.cumsum(predicted) - predicted, predicted, settings.step,
                                      subwords.first_groups)
            # A word's chance: that of its ids, given that a word begins, and that another one begins behind it.
            behind = np.append(begins[word_first[1:]], 0)
            behind[np.cumsum(sizes) - 1] = 0
            log = (np.add.reduceat(log[:-1].astype(np.float64), word_first) - begins[word_first] + behind) / np.log(10)
            c = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
            rare, c = c < 0, np.maximum(c, 0)
            mixed = np.where(c > 0, np.log10(share * c / max(1, total) + (1 - share) * 10**log + 1e-300), np.log10(1 - share) + log)
            by_text = lambda x: np.add.reduceat(np.where(rare, 0, x), text_first)
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "n_tokens": sizes, "n_known": by_text(c > 0),
                                "base_score": by_text(np.log10((c + 0.1) / smooth)), "score": by_text(mixed),
                                "word": None, "log": None})
            text = np.repeat(np.arange(len(sizes)), sizes)[rare]
            yield pd.DataFrame({"row": batch["row"].to_numpy()[text], "doc_id": None, "n_tokens": None, "n_known": None,
                                "base_score": None, "score": None, "word": list(compress(words, rare)), "log": log[rare]})

    found = keep(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        scored, """row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary,
                   log float"""), "lm_parts")
    c = F.coalesce("c", F.lit(0))
    mixed = F.when(c > 0, F.log10(share * c / max(1, total) + (1 - share) * F.pow(F.lit(10.0), "log"))).otherwise(
        np.log10(1 - share) + F.col("log"))
    rare = found.filter("word is not null").select("row", "word", "log").join(counts.filter(~common), "word", "left").select(
        "row", (c > 0).cast("long").alias("n_known"), F.log10((c + 0.1) / smooth).alias("base_score"), mixed.alias("score"))
    return found.filter("word is null").drop("word", "log").unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")
