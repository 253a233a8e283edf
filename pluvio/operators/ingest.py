"""Validation and deduplication of the raw station file and daily file.

Both files arrive dirty: day texts in several forms or not parseable, rows of unknown stations, exact repeats,
and revisions of the same key fetched later. Ingestion tags each row with the first reason that rejects it,
keeps the usable rows, and reduces every key to its latest version.

Scale notes: the station check is one left join against the station list. The list is broadcast when its counted
size is within a bound; beyond it the join is a salted sort-merge join, so that a station with very many rows
spreads over many tasks and the deduplication after it still shuffles on its own full key. Deduplication is a
`groupBy` whose `max(struct(...))` and `count` are combined map-side before the shuffle, so even a key with a huge
number of copies reaches the reducer as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.dates import day_start, parse_daily_day, parse_report_time

REASON_NULL = "null_date"
REASON_BAD = "bad_date"
REASON_UNKNOWN = "unknown_station"


def parse_daily(raw: DataFrame) -> DataFrame:
    """Add `date`, the parsed day of the daily file's `time` text (null when it does not parse)."""
    return raw.withColumn("date", parse_daily_day(F.col("time")))


def parse_reports(raw: DataFrame) -> DataFrame:
    """Add `obs_time`, the parsed local time of the station file's `date` text (null when it does not parse)."""
    return raw.withColumn("obs_time", parse_report_time(F.col("date")))


# Station lists up to this many ids are broadcast (about 16 bytes per id in the join's hash table).
BROADCAST_STATION_LIMIT = 2_000_000
# Copies of each station id in the salted join used for larger station lists.
STATION_SALTS = 32


def known_station_ids(stations: DataFrame) -> DataFrame:
    """Station keys with a marker column; station_id is unique in the station list."""
    return stations.select("station_id", F.lit(True).alias("_known"))


def with_station_marker(rows: DataFrame, stations: DataFrame,
                        broadcast_limit: int = BROADCAST_STATION_LIMIT) -> DataFrame:
    """Left join of `rows` with the known station ids, adding `_known` (true, or null for an unknown station)."""
    known = known_station_ids(stations)
    if known.count() <= broadcast_limit:
        return rows.join(F.broadcast(known), "station_id", "left")
    # Each row takes a salt from its position in the input (so even identical copies spread), and each station id
    # is repeated once per salt. The join's output is then partitioned by (station, salt), not by station alone.
    salted = known.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(STATION_SALTS - 1))))
    spread = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(STATION_SALTS)).cast("int"))
    return spread.join(salted, ["station_id", "_salt"], "left").drop("_salt")


def tag_rejections(parsed: DataFrame, stations: DataFrame, text_col: str, parsed_col: str,
                   broadcast_limit: int = BROADCAST_STATION_LIMIT) -> DataFrame:
    """Add `reason`: the first of null_date, bad_date, unknown_station that applies, or null for a usable row."""
    tagged = with_station_marker(parsed, stations, broadcast_limit)
    reason = (
        F.when(F.col(text_col).isNull(), F.lit(REASON_NULL))
        .when(F.col(parsed_col).isNull(), F.lit(REASON_BAD))
        .when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN))
    )
    return tagged.withColumn("reason", reason).drop("_known")


def latest_versions(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                    count_col: str | None = "versions") -> DataFrame:
    """One row per key: the row that is greatest by `order` (nulls lowest), then by the remaining payload columns
    so that the choice is total and repeatable. Optionally count the rows of each key."""
    rest = [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


# ---------------------------------------------------------------------------------------------------- daily file

DAILY_ORDER = ["fetched_at", "prcp"]


def tagged_daily(raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    return tag_rejections(parse_daily(raw_daily), stations, "time", "date")


def usable_daily(raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily rows whose day parses and whose station is listed, with the parsed `date`."""
    return tagged_daily(raw_daily, stations).filter(F.col("reason").isNull()).drop("reason")


def latest_daily(usable: DataFrame, count_col: str | None = "versions") -> DataFrame:
    """One row per (station_id, date): latest fetched_at, then greater prcp (null lowest)."""
    payload = config.DAILY_COLUMNS + ["time"]
    out = latest_versions(usable, ["station_id", "date"], DAILY_ORDER, payload, count_col)
    return out.drop("time")


def clean_daily_records(raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The cleaned station-day table of the daily file, with `versions`, the usable rows per key."""
    return latest_daily(usable_daily(raw_daily, stations)).select(
        "station_id", "date", *config.DAILY_COLUMNS, "versions")


def quarantine_daily(raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The raw daily rows that ingestion rejects, unchanged, with their `reason`."""
    return tagged_daily(raw_daily, stations).filter(F.col("reason").isNotNull()).drop("date")


# -------------------------------------------------------------------------------------------------- station file

REPORT_ORDER = ["received_at", "T"]


def tagged_reports(raw_reports: DataFrame, stations: DataFrame) -> DataFrame:
    return tag_rejections(parse_reports(raw_reports), stations, "date", "obs_time")


def usable_reports(raw_reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Report rows whose time parses and whose station is listed, with `obs_time`; the raw time text is kept as
    `raw_time`."""
    return (tagged_reports(raw_reports, stations).filter(F.col("reason").isNull()).drop("reason")
            .withColumnRenamed("date", "raw_time"))


def latest_reports(usable: DataFrame, keys: list[str] | None = None, count_col: str | None = "versions") -> DataFrame:
    """One row per key (default (station_id, obs_time)): latest received_at, then greater T (null lowest)."""
    keys = keys or ["station_id", "obs_time"]
    payload = [c for c in ["obs_time"] + config.REPORT_COLUMNS + ["raw_time"] if c not in keys]
    return latest_versions(usable, keys, REPORT_ORDER, payload, count_col).drop("raw_time")


def clean_station_reports(raw_reports: DataFrame, stations: DataFrame) -> DataFrame:
    """The cleaned station-time table of the station file, with `versions`, the usable rows per key."""
    return latest_reports(usable_reports(raw_reports, stations)).select(
        "station_id", "obs_time", *config.REPORT_COLUMNS, "versions")


def quarantine_reports(raw_reports: DataFrame, stations: DataFrame) -> DataFrame:
    """The raw station-file rows that ingestion rejects, unchanged, with their `reason`."""
    return tagged_reports(raw_reports, stations).filter(F.col("reason").isNotNull()).drop("obs_time")


# ------------------------------------------------------------------------------------------------------ reports

def rejected_row_counts(raw_reports: DataFrame, raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows rejected per table and reason; repeated rows count each time."""
    parts = []
    for name, tagged in (("station_reports", tagged_reports(raw_reports, stations)),
                         ("daily_records", tagged_daily(raw_daily, stations))):
        parts.append(tagged.filter(F.col("reason").isNotNull())
                     .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "reason", "rows"))
    return parts[0].unionByName(parts[1])


def _copies(usable: DataFrame, table_name: str, at: Column, columns: list[str]) -> DataFrame:
    # Two-level aggregation: distinct rows per key first (null equals null in grouping), then per key.
    # Both levels combine map-side, so a key with very many copies never travels as raw rows.
    per_version = usable.groupBy("station_id", at.alias("at"), *columns).agg(F.count(F.lit(1)).alias("_copies_n"))
    per_key = per_version.groupBy("station_id", "at").agg(
        F.sum("_copies_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_key.filter(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), "station_id", "at", "copies", "distinct_versions")


def duplicate_keys(raw_reports: DataFrame, raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Keys that occur at least twice among usable rows, with the number of distinct versions (all columns,
    raw text included)."""
    reports = usable_reports(raw_reports, stations)
    daily = usable_daily(raw_daily, stations)
    report_cols = [("raw_time" if c == "date" else c) for c in raw_reports.columns if c != "station_id"]
    daily_cols = [c for c in raw_daily.columns if c != "station_id"]
    return _copies(reports, "station_reports", F.col("obs_time"), report_cols).unionByName(
        _copies(daily, "daily_records", day_start(F.col("date")), daily_cols))
