"""What the text operators share: the definition of a word, and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import run_folder
from pluvio.sources import stored

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once for each row, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def with_text(rows: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The documents in the column `row`, with the columns of `docs`, another text and, if they have it, its length."""
    new = {"text": text, "n_chars": F.length(text)}
    return rows.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col("row").getField(c)).alias(c)
                         for c in docs.columns])


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and go on from the stored copy, so that lost executors cost little."""
    return stored.materialize(df, run_folder(df.sparkSession, job))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The batches of a partition that is sorted by `key`, cut anew so that no group spans two of them."""
    tail = None
    for batch in batches:
        if batch.empty:
            continue
        batch = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
        cut = int((batch[key].to_numpy() != batch[key].iat[-1]).sum())
        if cut:
            yield batch.iloc[:cut]
        tail = batch.iloc[cut:]
    if tail is not None:
        yield tail


def first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the first item that it is linked to over any number of the links (a, b)."""
    first = np.arange(n)
    while True:
        least = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def look_up(rows: DataFrame, table: DataFrame, key: str, share: int = 10_000) -> DataFrame:
    """`rows` with the columns of `table`, which has one row for each key that occurs, and how often it does as `n`.

    Keys with more than one in `share` of all rows go to every task, at most `share` of them, so that their rows stay
    where they are; only the others are shuffled. Both inputs are read twice and should be stored.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") > total / share
    frequent, others = F.broadcast(table.filter(often).drop("n")), table.filter(~often).drop("n")
    return rows.join(frequent, key).unionByName(
        rows.join(F.broadcast(table.filter(often).select(key)), key, "left_anti").join(others, key))
