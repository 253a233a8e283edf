"""Upsert of keyed rows into a stored table, keeping the latest version of each key.

Each batch is stored in a folder of its own, named by its number, and no other batch's files are touched. Readers take
the latest version of each key over all batches. So a merge that stops halfway loses nothing: the restarted job writes
the same folder again. "Latest version" is a maximum under a total order, so neither the order of the batches nor a
batch that is applied twice changes the table.

`compact` writes what the batches so far amount to as one copy beside them, in sorted files. Readers open the newest copy that was
completed and the batches after it, so that reads do not slow down as batches add up. A copy that stops halfway is not
used, and the batches stay, so nothing depends on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.ingest import latest_versions
from pluvio.sources.stored import finished, stage


def store_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Write the rows of one batch, replacing only what an earlier attempt at the same batch left."""
    rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def merge_latest(batch: DataFrame, target: str, batch_id: int, keys: list[str], order: list[str],
                 payload: list[str]) -> None:
    """Add `batch` (keys + payload) to the table at `target`; what is written doesn't grow with the table."""
    store_batch(latest_versions(batch.select(*keys, *payload), keys, order, payload, count_col=None), target, batch_id)


def batch_rows(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{target}/batch_id={batch_id}")


def stored_rows(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The rows of all batches, or of those up to `upto`, with their `batch_id`.

    Replaced versions may be missing where a copy stands for its batches, but never the one that was the latest before
    batch `upto`: only copies of earlier batches are used then.
    """
    batches = spark.read.parquet(target)
    if upto is not None:
        batches = batches.filter(F.col("batch_id") <= upto)
    copies = {int(path.split("=")[-1].split("/")[0]): path for path in finished(spark, f"{target}_merged/upto=*/*")}
    last = max((n for n in copies if upto is None or n < upto), default=None)
    if last is None:
        return batches
    return spark.read.parquet(copies[last]).unionByName(batches.filter(F.col("batch_id") > last))


def compact(spark: SparkSession, target: str, batch_id: int, keys: list[str],
            merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store `merge` of all rows up to `batch_id` (rows with a batch_id again), unless that was done.

    Each file is sorted by key. `merge` groups by key, so its rows are written where they are, without another shuffle."""
    stage(spark, f"{target}_merged/upto={batch_id}", lambda: merge(stored_rows(spark, target, batch_id))
          .sortWithinPartitions(*keys))


def latest(rows: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """keys, payload and batch_id of the latest version of each key; of equal versions, the first that came."""
    found = latest_versions(rows.withColumn("_first", -F.col("batch_id")), keys, order, [*payload, "_first"], count_col=None)
    return found.select(*keys, *payload, (-F.col("_first")).alias("batch_id"))


def read_latest(spark: SparkSession, target: str, keys: list[str], order: list[str], payload: list[str],
                only: DataFrame | None = None) -> DataFrame:
    """The latest version of each key; of those that match the columns of `only`, if given.

    A batch holds each key once, so there is next to nothing to combine before the shuffle. The rows are dealt by key first,
    which leaves one sort instead of two."""
    rows = stored_rows(spark, target)
    rows = rows if only is None else rows.join(only, only.columns, "left_semi")
    rows = rows.select(*keys, *payload).repartition(*keys)
    return latest_versions(rows, keys, order, payload, count_col=None).select(*keys, *payload)


def changes(spark: SparkSession, target: str, batch_id: int, keys: list[str], order: list[str],
            payload: list[str]) -> DataFrame:
    """The keys whose latest version came with batch `batch_id`: keys, `new` and `old` (structs; null for a new key)."""
    rows = stored_rows(spark, target, batch_id)
    rows = rows.join(batch_rows(spark, target, batch_id).select(*keys), keys, "left_semi")
    version = F.struct(*order, *[c for c in payload if c not in order], (-F.col("batch_id")).alias("_first"))
    found = rows.groupBy(*keys).agg(F.max(version).alias("new"),
                                    F.max(F.when(F.col("batch_id") < batch_id, version)).alias("old"))
    return found.filter(F.col("new._first") == -batch_id)


def read_derived(spark: SparkSession, target: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Rows that batches derived anew: of each key, that of its last batch."""
    return latest_versions(stored_rows(spark, target), keys, ["batch_id"], ["batch_id", *columns], count_col=None).select(
        *keys, *columns)


def arrival_slices(df: DataFrame, time_col: str, n: int) -> list:
    """Filters cutting `df` into `n` consecutive ranges of `time_col` (a timestamp), oldest first.

    The bounds are approximate quantiles of the column: n - 1 scalars reach the driver, never rows."""
    micros = F.unix_micros(F.col(time_col))
    probs = [i / n for i in range(1, n)]
    bounds = (df.select(micros.cast("double").alias("_m")).approxQuantile("_m", probs, 0.001) if n > 1 else [])
    edges = [None] + sorted({int(b) for b in bounds}) + [None]
    slices = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        slices.append(cond)
    return slices
