"""Gap filling: station means, and donor rows drawn from the same station.

Donor fill keeps the contract "fill gaps with a draw from the joint distribution of complete rows": each
incomplete row takes every missing cell from one real complete row of its station, so filled rows stay
physically consistent. The donor is chosen by a hash of (seed, station, date) modulo the station's donor count,
which is repeatable under any partitioning. One date-ordered window over the station-partitioned series numbers the
donors and counts them; a second window over (station, donor number) hands each incomplete row its donor's values.
Both reuse the station partitioning and read the input once: there is no self-join, so upstream stages are not
computed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio import config
from pluvio.functions.weather import any_null, null_count


def _keys(keys: list[str] | None) -> list[str]:
    return list(config.KEYS if keys is None else keys)


def mean_fill(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Each null cell takes its station's column mean; a column the station never observes stays null."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumns({c: F.coalesce(F.col(c), F.avg(F.col(c)).over(w)) for c in cols})


def row_hash(seed: int, keys: list[str], salt: int = 0) -> Column:
    """A 64-bit hash of (seed, salt, keys, date): the same for a row whatever the partitioning."""
    return F.xxhash64(F.lit(int(seed)), F.lit(int(salt)), *[F.col(k) for k in keys], F.col(config.ORDER))


def donor_fill(df: DataFrame, cols: list[str], keys: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Fill every null among `cols` of an incomplete row from one complete row ("donor") of the same station.

    Observed cells never change, complete rows come back unchanged, and stations without donors keep their gaps.
    """
    keys = _keys(keys)
    dated = Window.partitionBy(*keys).orderBy(config.ORDER)
    complete = ~any_null(cols)
    tagged = df.withColumn("_complete", complete).withColumns({
        "_n_donors": F.count_if(F.col("_complete")).over(
            dated.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_seen": F.count_if(F.col("_complete")).over(dated.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    # A complete row's key is its donor number (0-based, by date); an incomplete row's key is the donor it picks.
    pick = F.when(F.col("_n_donors") > 0, F.pmod(row_hash(seed, keys), F.col("_n_donors")))
    keyed = tagged.withColumn("_donor", F.when(F.col("_complete"), F.col("_seen") - 1).otherwise(pick).cast("bigint"))
    # Each (station, key) group holds exactly one donor and the rows that picked it; rows without a donor share a
    # null key with no complete row. The window reuses the station partitioning, so no join and no new shuffle.
    group = Window.partitionBy(*[F.col(k) for k in keys], F.col("_donor"))
    values = F.first(F.when(F.col("_complete"), F.struct(*[F.col(c) for c in cols])), ignorenulls=True).over(group)
    with_donor = keyed.withColumn("_d", values)
    return with_donor.select(*[F.coalesce(F.col(c), F.col(f"_d.{c}")).alias(c) if c in cols else F.col(c)
                               for c in df.columns])


def remaining_gaps(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Per station: rows still incomplete and null cells left after filling (stations without donors)."""
    keys = _keys(keys)
    return (df.groupBy(*keys)
            .agg(F.count_if(any_null(cols)).alias("incomplete_rows"),
                 F.sum(null_count(cols)).cast("bigint").alias("missing_cells"))
            .filter(F.col("missing_cells") > 0))
