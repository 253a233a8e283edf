"""Byte-level BPE encoding and decoding of texts of any length.

Texts are cut into overlapping chunks, which are split into pre-tokens side by side. Where a pre-token of two
neighbouring chunks begins at the same place, the chunks are stitched: from there on both split alike, so the result
is that of the whole text. Each pre-token is then encoded on its own, and each distinct one once for a task only.
Decoding puts the bytes of the ids together.

Null texts count as empty and have no ids. A text of one chunk is encoded by the task that reads it; the chunks of
longer texts are dealt out over the cluster.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import text_of

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the tokenizer library has it: the Unicode property, which leaves out the separators \x1c to \x1f.
SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                      .replace(r"\s", r"\p{White_Space}"))
SAFE = regex.compile(r"\P{White_Space}\p{White_Space}")  # a pre-token always begins at such a white space
CHUNK = 32_768


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file, read on the Spark driver; some 50,000 short entries that every task gets."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Encoder(dict):
    """Ids by pre-token. Kept for a task; emptied when it holds 200,000, which costs time only."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, pre_token: str) -> list[int]:
        if len(self) >= 200_000:
            self.clear()
        ids = self[pre_token] = self.bpe.encode_ordinary(pre_token)
        return ids

    def ids(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, SPLIT.findall(text))), np.int32)


def overlapping_chunks(text: str, size: int) -> Iterator[tuple[int, str]]:
    """(begin, chunk): each chunk runs on past the next one's begin, to a place where a pre-token surely begins.

    Where that place is far away, the next chunk begins at the last multiple of `size` before it. So the chunks of a
    text add up to less than its length and `size` characters for each of them.
    """
    begin = 0
    while begin < len(text):
        safe = SAFE.search(text, begin + size) if begin + size < len(text) else None
        end = safe.end() if safe else len(text)
        yield begin, text[begin:end]
        if safe is None:
            return
        begin = (end - 2) // size * size


def stitch(chunks: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The ids of a text from its chunks in order: begin, length of each pre-token, ids for each, all ids."""
    chunks = [(begin + np.cumsum([0, *lengths[:-1]]), counts, ids) for begin, lengths, counts, ids in chunks]
    begins = [0]
    for (starts, _, _), (following, _, _) in zip(chunks, chunks[1:]):
        begins.append(int(np.intersect1d(starts, following)[0]))
    out = []
    for (starts, counts, ids), lo, hi in zip(chunks, begins, [*begins[1:], None]):
        ends = np.concatenate([[0], np.cumsum(counts)])
        last = len(starts) if hi is None else np.searchsorted(starts, hi)
        out.append(ids[ends[np.searchsorted(starts, lo)]:ends[last]])
    return np.concatenate(out) if out else np.zeros(0, np.int32)


def encode(docs: DataFrame, ranks: dict[bytes, int], chunk: int = CHUNK) -> DataFrame:
    """doc_id and ids (array of int) of every text, without special tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    texts = docs.select("doc_id", text_of().alias("text"))

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield batch.map(encoder.ids)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, of, text in zip(batch["doc_id"], batch["of"], batch["text"]):
                for begin, part in overlapping_chunks(text, chunk):
                    yield pd.DataFrame({"doc_id": [doc_id], "of": [of], "begin": [begin], "text": [part]})

    def pre_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, of, begin, text in batch.itertuples(index=False):
                found = SPLIT.findall(text)
                ids = [encoder[t] for t in found]
                rows.append((doc_id, of, begin, [len(t) for t in found], [len(i) for i in ids], list(chain(*ids))))
            yield pd.DataFrame(rows, columns=["doc_id", "of", "begin", "lengths", "counts", "ids"])

    def whole(parts: pd.DataFrame) -> pd.DataFrame:
        copies = int((parts["begin"] == 0).sum())  # of a document that the table holds repeatedly
        parts = parts.drop_duplicates("begin").sort_values("begin")
        ids = stitch(list(parts[["begin", "lengths", "counts", "ids"]].itertuples(index=False, name=None)))
        return pd.DataFrame({"doc_id": parts["doc_id"].iat[0], "ids": [ids] * copies})

    long = F.length("text") > chunk
    key = "doc_id long, of long, begin long"
    stitched = (texts.filter(long).withColumn("of", F.xxhash64("text")).mapInPandas(cut, f"{key}, text string")
                .repartition("doc_id", "begin")
                .mapInPandas(pre_tokens, f"{key}, lengths array<int>, counts array<int>, ids array<int>")
                .groupBy("doc_id", "of").applyInPandas(whole, "doc_id long, ids array<int>"))
    return texts.filter(~long).select("doc_id", ids_of("text").alias("ids")).union(stitched)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`encoded` with a column `bytes`: the bytes of its ids, put together."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = shared.value.__getitem__
        for batch in batches:
            yield batch.map(lambda ids: b"".join(map(token, ids.tolist())))

    return encoded.withColumn("bytes", bytes_of("ids"))


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and hash of each text's ids, and the hash of the bytes that they decode to."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
