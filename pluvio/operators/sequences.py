"""Training sequences: fixed-length windows of feature rows labelled with the next row's target.

Each sample is a row-frame window over the station-partitioned feature table: `collect_list` of the channel
arrays of the L previous rows, kept when the frame is full. The current row's target is the label. Nothing is
collected to the driver; the result is written as a table with its nested arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config


def sequence_channels(columns: list[str], key_features: list[str] | None = None) -> list[str]:
    """The key features present, in their fixed order, then every column whose name contains `rolling` or
    `trend`, in table order."""
    key_features = key_features or config.KEY_FEATURES
    present = [f for f in key_features if f in columns]
    return present + [c for c in columns if ("rolling" in c or "trend" in c) and c not in present]


def channel_table(df: DataFrame, key_features: list[str] | None = None) -> DataFrame:
    """The channels as a table: position (1-based) and column_name."""
    chans = sequence_channels(df.columns, key_features)
    return df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(chans)], "position int, column_name string")


def training_sequences(df: DataFrame, channels: list[str], length: int = config.SEQUENCE_LENGTH,
                       target: str = config.TARGET, keys: list[str] | None = None) -> DataFrame:
    """One sample per row with at least `length` earlier rows of its station: `sequence`, the channel arrays of
    rows i - length .. i - 1 in date order, and `label`, row i's target. Columns: keys, label_date, sequence, label."""
    keys = list(config.KEYS if keys is None else keys)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(config.ORDER))
    frame = w.rowsBetween(-length, -1)
    row = F.array(*[F.col(c).cast("double") for c in channels])
    seq = df.select(*keys, F.col(config.ORDER).alias("label_date"),
                    F.collect_list(row).over(frame).alias("sequence"), F.col(target).cast("double").alias("label"))
    return seq.filter(F.size("sequence") == length)


def newest_sequences(df: DataFrame, channels: list[str], length: int = config.SEQUENCE_LENGTH,
                     keys: list[str] | None = None) -> DataFrame:
    """Each series' latest `length` rows as input of a forecast: keys, last_date and `sequence` in date order. Series with
    fewer rows are left out."""
    keys = list(config.KEYS if keys is None else keys)
    row = F.struct(F.col(config.ORDER).alias("d"), F.array(*[F.col(c).cast("double") for c in channels]).alias("v"))
    newest = df.select(*keys, row.alias("row"), F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(config.ORDER))).alias("_place")).filter(F.col("_place") <= length)
    return newest.groupBy(*keys).agg(F.max("row.d").alias("last_date"), F.transform(
        F.array_sort(F.collect_list("row")), lambda r: r["v"]).alias("sequence")).filter(F.size("sequence") == length)
