"""Files of token ids that can be read at any place: directly addressable codes.

An id is split into chunks of eight bits. The first level holds the lowest chunk of every id; a bitmap marks the ids
that go on, whose next chunks form the next level, and so on. A rank directory counts the marks before every 512th
place, so that any token is found with one look-up a level, without decoding its neighbours.

Documents are ordered by doc_id over the cluster, and each task writes its range as segments: one row of a Parquet
table for about a million ids, with the ids and ends of its documents. Null texts count as empty and hold only the end
id. No task holds more than a segment, or one document if that is longer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pluvio.llm.common import keep, text_of

RANK_STEP = 512
SEGMENT = """part int, segment int, n_tokens long, doc_ids array<long>, ends array<long>,
             levels array<struct<codes: binary, more: binary, ranks: binary>>"""


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of some ids (not negative)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else more[:0]
        levels.append({"codes": (rest & 255).astype(np.uint8).tobytes(), "more": np.packbits(more).tobytes(),
                       "ranks": np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes()})
        rest = rest[more] >> 8
    return levels


def unpack(levels) -> np.ndarray:
    """All ids, as unsigned 32-bit integers."""
    above = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["codes"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids)).astype(bool)
        ids[more] |= above << np.uint32(8)
        above = ids
    return above


def token_at(levels, place: int) -> int:
    """The id at one place, from one chunk of each level."""
    token = 0
    for shift, level in enumerate(levels):
        token |= level["codes"][place] << 8 * shift
        if not level["more"][place // 8] >> (7 - place % 8) & 1:
            break
        step = place // RANK_STEP
        bits = int.from_bytes(level["more"][step * RANK_STEP // 8:place // 8 + 1], "big") >> (7 - place % 8)
        place = int.from_bytes(level["ranks"][4 * step:4 * step + 4], "little") + bits.bit_count() - 1
    return token


class ByteLetters(dict):
    """The letters that byte-level BPE writes for a character's bytes."""

    def __missing__(self, code: int) -> str:
        letters = self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return letters


class WordEncoder(dict):
    """Ids (as bytes) by word, for byte-level tokenizers that put texts in NFC and lower case, drop white space and
    take a run of letters as one piece.

    Such runs, nearly all that texts hold, go to the tokenizer's BPE model directly; other words pass through all its
    steps. Emptied at 600,000 entries, which costs time only.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer, self.letters = Tokenizer.from_str(definition), ByteLetters()
        self.model = self.tokenizer.model

    def add(self, words: set[str]) -> None:
        parts, others = {}, set()
        for word in words:
            stem, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha() else (word, "")
            lower = stem.lower()
            # The capital sigma has two lower cases; which one, only the tokenizer tells.
            if stem.isalpha() and lower.isalpha() and "Σ" not in stem and is_normalized("NFC", stem):
                if lower not in self:
                    tokens = self.model.tokenize(lower.translate(self.letters))
                    self[lower] = np.array([t.id for t in tokens], np.uint32).tobytes()
                stem = lower
            else:
                others.add(stem)
            others.add(mark)
            parts[word] = (stem, mark)
        new = [w for w in others if w not in self]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(new, found))
        self.update((word, self[stem] + self[mark]) for word, (stem, mark) in parts.items())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self) > 600_000:
            self.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self.get, text_words)) for text_words in split]
        new = {word for text_words, ids in zip(split, found) for word, i in zip(text_words, ids) if i is None}
        if new:
            self.add(new)
            found = (map(self.__getitem__, text_words) for text_words in split)
        for ids in found:
            yield np.frombuffer(b"".join(ids), np.uint32)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, definition: str, end_id: int = 1, segment: int = 1_000_000) -> DataFrame:
    """Encode every text, end it with `end_id`, and store the segments; returns the stored table.

    `definition` is the text of a tokenizer's JSON file; every task gets a copy.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = encoder_for(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def row() -> pd.DataFrame:
            return pd.DataFrame([(part, number, size, doc_ids, np.cumsum([len(i) for i in ids]),
                                  pack(np.concatenate(ids)))],
                                columns=["part", "segment", "n_tokens", "doc_ids", "ends", "levels"])

        for batch in batches:
            for lo in range(0, len(batch), 256):
                some = batch.iloc[lo:lo + 256]
                for doc_id, found in zip(some["doc_id"], encoder.encode(some["text"].tolist())):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, np.uint32(end_id)))
                    size += len(ids[-1])
                    if size >= segment:
                        yield row()
                        number, doc_ids, ids, size = number + 1, [], [], 0
        if doc_ids:
            yield row()

    return keep(docs.select("doc_id", text_of().alias("text")).repartitionByRange("doc_id")
                .sortWithinPartitions("doc_id").mapInPandas(segments, SEGMENT), "tokens")


def starts(segments: DataFrame) -> DataFrame:
    """part, segment and start: the number of ids in all segments before. Reads no ids."""
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"), F.min(F.col("doc_ids")[0]).alias("first"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("first"))), F.lit(0)).alias("outer"))
    inner = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("segment"))), F.lit(0))
    return segments.select("part", "segment", inner.alias("inner")).join(parts, "part").select(
        "part", "segment", (F.col("outer") + F.col("inner")).alias("start"))


def read_documents(segments: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every stored document.

    Ids are read where they are stored; only these few numbers meet the starts of their segments.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids, ends = unpack(s.levels), np.asarray(s.ends)
                begins = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"part": s.part, "segment": s.segment, "doc_id": s.doc_ids, "begin": begins,
                                    "n_tokens": ends - begins,
                                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)]})

    found = segments.select("part", "segment", "doc_ids", "ends", "levels").mapInPandas(
        documents, "part int, segment int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(starts(segments), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
