"""Importance resampling: draw the documents whose words are likelier in a target corpus than in their own.

Words and runs of words are hashed into buckets. A bucket gains as much as it is more frequent in the target. The sum
over a document's features, with random noise added, ranks the documents, so that the best ranks are a weighted draw
without replacement.

Texts repeat many of their lines. They are cut at newlines, each distinct line is taken apart once, and its features
count as often as it occurs. Runs of words that cross from line to line are counted apart.

Null and empty texts have no features. Rows that repeat a doc_id count each. Lines are processed whole, however long.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.common import keep, look_up, text_of

# Digits, letters and all bytes beyond ASCII make words; capital letters become small, everything else a space.
FOLD = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


class Buckets(dict):
    """Buckets by feature. Emptied at 500,000 entries, which costs time only."""

    def __init__(self, buckets: int, longest_run: int):
        super().__init__()
        self.buckets, self.longest_run = buckets, longest_run

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def within(self, line: bytes) -> tuple[int, list[int]]:
        """Number of words and buckets of all features of one line."""
        words = line.translate(FOLD).split()
        found = list(map(self.__getitem__, words))
        for n in range(2, self.longest_run + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), found

    def across(self, text: bytes) -> list[int]:
        """Buckets of the features of a text that hold words of several lines."""
        words, line_of = [], []
        for i, line in enumerate(text.split(b"\n")):
            some = line.translate(FOLD).split()
            words += some
            line_of += [i] * len(some)
        return [self[b" ".join(words[i:i + n])] for n in range(2, self.longest_run + 1)
                for i in range(len(words) - n + 1) if line_of[i] != line_of[i + n - 1]]


def lines_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(F.split(text_of(), "\n")).alias("line"))


def line_features(docs: DataFrame, buckets: int, longest_run: int) -> DataFrame:
    """key, n (occurrences), n_words and features (32-bit buckets) of every distinct line."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Buckets(buckets, longest_run)
        for batch in batches:
            found = [known.within(line) for line in batch["line"]]
            yield pd.DataFrame({"key": batch["key"], "n": batch["n"], "n_words": [n for n, _ in found],
                                "features": [np.array(f, "<u4").tobytes() for _, f in found]})

    distinct = lines_of(docs).groupBy("line").agg(F.count("*").alias("n"))
    return keep(distinct.select(F.unhex(F.md5("line")).alias("key"), "n", F.col("line").cast("binary").alias("line"))
                .mapInPandas(features, "key binary, n long, n_words long, features binary"), "lines")


def crossing_features(docs: DataFrame, buckets: int, longest_run: int) -> DataFrame:
    """row, n, n_words and features of every document, of those features alone that cross lines."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Buckets(buckets, longest_run)
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "n": 1, "n_words": 0,
                                "features": [np.array(known.across(t), "<u4").tobytes() for t in batch["text"]]})

    return keep(docs.select("row", text_of().cast("binary").alias("text")).mapInPandas(
        features, "row long, n long, n_words long, features binary"), "crossing")


def bucket_counts(tables: list[DataFrame], buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks count their own rows; as many numbers as there are buckets reach the driver."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for n, some in batch.groupby("n")["features"]:
                total += n * np.bincount(np.frombuffer(b"".join(some), "<u4"), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    result = np.zeros(buckets, np.int64)
    for table in tables:
        for bucket, n in table.select("n", "features").mapInPandas(counts, "bucket long, n long").groupBy(
                "bucket").agg(F.sum("n")).collect():
            result[bucket] += n
    return result


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in the target and in the documents, floored."""
    b = len(own)
    all_own, all_target = float(own.sum() + b), float(target.sum() + b)
    return np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_target)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weighed(table: DataFrame, key: str, gain: np.ndarray) -> DataFrame:
    """The table with n_features and weight in place of the features."""
    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(f, "<u4") for f in batch["features"]]
            yield pd.DataFrame({key: batch[key], "n": batch["n"], "n_words": batch["n_words"],
                                "n_features": [len(f) for f in found], "weight": [gain[f].sum() for f in found]})

    kind = table.schema[key].dataType.simpleString()
    return table.mapInPandas(weights, f"{key} {kind}, n long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, floored, from a hash of the id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8),
               16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def ranked(scored: DataFrame, drawn: Column, share: tuple[int, int]) -> DataFrame:
    """rank of the share of rows with the highest scores, among those that may be `drawn`; null for the rest.

    Rows are put in order over the cluster; a row's rank is its place in its own range behind all ranges before.
    """
    order = [F.desc("may"), F.desc("score"), F.asc("doc_id"), F.asc("row")]
    placed = keep(scored.withColumn("may", drawn).repartitionByRange(*order)
                  .withColumn("part", F.spark_partition_id()), "ranked")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"), F.count_if("may").alias("eligible"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    most = (sizes.agg(F.sum("eligible")).first()[0] or 0) * share[0] // share[1]
    rank = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.join(F.broadcast(starts), "part").withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= most, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, longest_run: int = 1, buckets: int = 10_000, least_words: int = 20,
             share: tuple[int, int] = (10, 100), seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document of `docs` (doc_id, text) for `target` (text).

    Features are runs of one to `longest_run` words. The given share of the documents with `least_words` or more is
    drawn; the others have no rank.
    """
    docs = docs.select("doc_id", "text")
    lines = line_features(docs, buckets, longest_run)
    target_rows = target.select(F.monotonically_increasing_id().alias("row"), "text")
    parts = keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.transform(
        F.split(text_of(), "\n"), lambda line: F.unhex(F.md5(line))).alias("keys"),
        *(["text"] if longest_run > 1 else [])), "line_keys")
    own, wanted, across = [lines], [line_features(target, buckets, longest_run)], None
    if longest_run > 1:
        across = crossing_features(parts, buckets, longest_run)
        own.append(across)
        wanted.append(crossing_features(target_rows, buckets, longest_run))
    gain = gains(bucket_counts(own, buckets), bucket_counts(wanted, buckets))
    values = ["n_words", "n_features", "weight"]
    found = look_up(parts.select("row", "doc_id", F.explode("keys").alias("key")),
                    keep(weighed(lines, "key", gain), "line_weights"), "key").select("row", "doc_id", *values)
    if across is not None:
        found = found.unionByName(weighed(across, "row", gain).join(parts.select("row", "doc_id"), "row")
                                  .select("row", "doc_id", *values))
    scored = found.groupBy("row", "doc_id").agg(*[F.sum(v).alias(v) for v in values]).withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed))
    return ranked(scored, F.col("n_words") >= least_words, share).select("doc_id", "n_features", "weight", "score", "rank")
