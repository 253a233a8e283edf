"""Streaming ingestion of the raw files, with exactly-once results through idempotent merges.

Each stream reads arrival files (Parquet) in arrival order with Structured Streaming's file source, validates
every micro-batch with the batch ingestion rules, writes rejected rows to a quarantine partition named by the
batch id, and merges usable rows into a stored table that keeps the latest version per key. There is no lateness
cut-off: a row fetched years after its day simply replaces an older version when it is newer. A batch's files are read
once for the rejects and once for the rest: that takes less time than to hold its rows, and leaves the memory to the merge.

Restart safety: the checkpoint records which files each batch read. After a stop or a crash, the restarted query
re-runs the last uncommitted batch on the same files; its quarantine partition is overwritten and its merge is a
maximum, so re-applying it changes nothing. No key is lost or doubled.

`pluvio.streaming.derived` keeps tables current that follow from the ingested ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pluvio import config
from pluvio.functions.dates import is_midnight_text
from pluvio.operators import ingest, upsert

DAILY_KEYS = ["station_id", "date"]
REPORT_KEYS = ["station_id", "obs_time"]
REPORT_PAYLOAD = config.REPORT_COLUMNS


def arrival_stream(spark: SparkSession, source_dir: str, schema: StructType, batch_bytes: int = 2**30) -> DataFrame:
    """A stream over the Parquet files of `source_dir`, oldest file first, up to `batch_bytes` per batch.

    Each batch reads what is stored of the keys it touches, so many small files are better merged together than one by one.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", "false").parquet(source_dir))


def _write_quarantine(rejected: DataFrame, quarantine: str, batch_id: int) -> None:
    rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")


def merge_daily_batch(batch: DataFrame, stations: DataFrame, target: str, quarantine: str, batch_id: int) -> None:
    """Validate one batch of daily rows, quarantine the rejects and merge the rest."""
    _write_quarantine(ingest.quarantine_daily(batch, stations), quarantine, batch_id)
    upsert.merge_latest(ingest.usable_daily(batch, stations), target, batch_id, DAILY_KEYS, ingest.DAILY_ORDER,
                        config.DAILY_COLUMNS)


def merge_report_batch(batch: DataFrame, stations: DataFrame, target: str, quarantine: str, batch_id: int,
                       midnight_only: bool = False) -> None:
    """Validate one batch of station reports, quarantine the rejects and merge the rest."""
    _write_quarantine(ingest.quarantine_reports(batch, stations), quarantine, batch_id)
    usable = ingest.usable_reports(batch, stations).withColumnRenamed("raw_time", "date")
    if midnight_only:
        usable = usable.filter(is_midnight_text(F.col("date")))
    upsert.merge_latest(usable, target, batch_id, REPORT_KEYS, ingest.REPORT_ORDER, REPORT_PAYLOAD + ["date"])


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything available, then stop; raise if the query failed."""
    query = _start(stream, handler, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def daily_ingest_handler(stations: DataFrame, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_daily_batch(batch, stations, target, quarantine, batch_id)
    return handle


def report_ingest_handler(stations: DataFrame, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_report_batch(batch, stations, target, quarantine, batch_id)
    return handle


def current_daily(spark: SparkSession, target: str, only: DataFrame | None = None) -> DataFrame:
    return upsert.read_latest(spark, target, DAILY_KEYS, ingest.DAILY_ORDER, config.DAILY_COLUMNS, only)


def current_reports(spark: SparkSession, target: str, only: DataFrame | None = None) -> DataFrame:
    return upsert.read_latest(spark, target, REPORT_KEYS, ingest.REPORT_ORDER, REPORT_PAYLOAD + ["date"], only)


def union_streams(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Both raw streams as one, tagged by origin, so one query applies them in a single order."""
    return (reports.withColumn("_stream", F.lit("reports"))
            .unionByName(daily.withColumn("_stream", F.lit("daily")), allowMissingColumns=True))
