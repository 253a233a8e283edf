"""Vector compression: every vector as one byte for each of 16 parts, by codebooks that are learned from all vectors.

Components become integers, so that sums and distances are exact and repeated runs agree. A codebook holds up to 64
entries. The nearest one is found by slicing and intersecting: in each dimension, the sorted coordinates of the entries
carry masks of the entries up to there, so that the entries within a range are the difference of two masks. The
distance to a first guess gives the radius of the ranges; the intersected masks leave few entries to compare exactly.

Vectors that are null, of another length than most, or hold null or non-finite components are left out; an empty table
gives an empty result. Repeated rows count each, also in the codebooks. Components beyond 2**26 steps are held there.
Where the length is no multiple of the number of parts, some parts are one longer than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import keep, look_up

ENTRIES = 64  # one bit of a mask each
LARGEST = 2**26


class Codebook:
    """The entries (rows of integers) of one part, with the masks that find the nearest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.masks = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])

    def squared(self, x: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return ((x - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row a mask of entries, among them all nearest ones."""
        guess = self.squared(x, 0)
        for j in range(x.shape[1]):
            place = np.minimum(np.searchsorted(self.sorted[:, j], x[:, j]), len(self.entries) - 1)
            guess = np.minimum(guess, self.squared(x, self.order[place, j]))
        radius = np.ceil(np.sqrt(guess)).astype(np.int64)
        mask = np.full(len(x), (1 << len(self.entries)) - 1, np.uint64)
        for j in range(x.shape[1]):
            first = np.searchsorted(self.sorted[:, j], x[:, j] - radius)
            last = np.searchsorted(self.sorted[:, j], x[:, j] + radius, side="right")
            mask &= self.masks[last, j] ^ self.masks[first, j]
        return mask

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for each row, the lower number at ties."""
        octets = self.candidates(x).astype("<u8").view(np.uint8).reshape(-1, 8)
        row, entry = np.nonzero(np.unpackbits(octets, axis=1, bitorder="little"))
        distance = self.squared(x[row], entry)
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(x))))
        hits = np.flatnonzero(distance == least[row])
        first = hits[np.searchsorted(row[hits], np.arange(len(x)))]
        return entry[first], least


def integers(vectors: pd.Series, step: float) -> np.ndarray:
    x = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * step)
    return np.clip(x, -LARGEST, LARGEST).astype(np.int64)


def parts_of(x: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(x, parts, axis=1)


def refine(rows: DataFrame, books: list[np.ndarray], step: float) -> list[np.ndarray]:
    """Each entry moves to the mean of the parts that it is nearest to; entries without any stay.

    Every task sums over its rows, and Spark adds these sums up. What reaches the driver is as large as the codebooks.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [Codebook(b) for b in books]
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for book, total, x in zip(search, totals, parts_of(integers(batch["vector"], step), len(books))):
                np.add.at(total, book.nearest(x)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        flat = np.concatenate([t.ravel() for t in totals])
        yield pd.DataFrame({"slot": np.flatnonzero(flat), "total": flat[flat != 0]})

    flat = np.zeros(sum(len(b) * (b.shape[1] + 1) for b in books), np.int64)
    for slot, total in rows.select("vector").mapInPandas(sums, "slot long, total long").groupBy("slot").agg(
            F.sum("total")).collect():
        flat[slot] = total
    refined = []
    for book in books:
        total, flat = flat[:len(book) * (book.shape[1] + 1)], flat[len(book) * (book.shape[1] + 1):]
        total = total.reshape(len(book), -1)
        count = total[:, -1:]
        refined.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return refined


def compress(vectors: DataFrame, parts: int = 16, rounds: int = 2, step: float = 256) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable row of vectors (vec_id, embedding, label).

    `code` names the nearest entry of each part in two hex digits, `error` is the squared distance in steps of
    1/`step`, `label_error` its sum over all rows of the same label, nulls together. The codebooks start as the vectors
    with the smallest ids. `codebooks_sha256` tells which codebooks the codes belong to.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label").filter(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = rows.filter(F.size("vector") == length)
    first = [r.vector for r in rows.orderBy("vec_id", "vector").select("vector").limit(ENTRIES).collect()]
    books = parts_of(integers(pd.Series(first), step) if first else np.zeros((0, length), np.int64), parts)
    for _ in range(rounds if first else 0):
        books = refine(rows, books, step)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = [Codebook(b) for b in books]
        for batch in batches:
            found = [b.nearest(x) for b, x in zip(search, parts_of(integers(batch["vector"], step), parts))]
            code = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "code": [c.tobytes().hex() for c in code],
                                "error": sum(distance for _, distance in found)})

    label = vectors.schema["label"].dataType.simpleString()
    coded = keep(rows.mapInPandas(codes, f"vec_id long, label {label}, code string, error long")
                 .withColumn("label", F.struct("label")), "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return look_up(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
