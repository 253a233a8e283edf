"""Headed CSV folders: an exact-round-trip sink and reader, and a typed scan that honours missing-value tokens.

The sink writes a folder of part files, each with a header row and no index column. Text keeps its exact
characters (no trimming; RFC 4180 quoting doubles embedded quotes), a null cell is an empty unquoted field and an
empty string a quoted empty field, and timestamps carry microseconds (and the zone offset for zone-aware ones),
so reading the folder back with the table's schema returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

from pluvio import config
from pluvio.functions.dates import parse_daily_day

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": DATE_FORMAT,
}

# Reading: an unquoted empty field (a null when written) comes back as the sentinel and so as null, while a quoted
# empty field comes back as the empty string. The sentinel (a NUL character) is never a whole cell of its own.
NULL_SENTINEL = "\u0000"
READ_OPTIONS = dict(CSV_OPTIONS, nullValue=NULL_SENTINEL, emptyValue="", multiLine="true", mode="FAILFAST",
                    enforceSchema="false")

# Casts alone would also take `12d` and `7f`.
NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*$"


def write_csv(df: DataFrame, path: str) -> str:
    """Write `df` as headed CSV part files in the folder `path` (which must not exist yet)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a folder written by `write_csv` back with the table's schema.

    With `multi_line` off, no cell may hold a line break, and Spark splits large files over many tasks.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).schema(schema).csv(path)


def _number(text: Column, dtype) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast(dtype))


def _checked(text: Column, value: Column, name: str, dtype) -> Column:
    """`value`, the converted `text`; a text without a value fails the read."""
    bad = F.raise_error(F.concat(F.lit(f"CSV cell of column {name} does not fit {dtype.simpleString()}: "), text))
    return F.when(text.isNotNull() & value.isNull(), bad).otherwise(value)


def _typed(text: Column, name: str, dtype) -> Column:
    """Convert one text cell to its type; a cell that does not fit raises an error that fails the read."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, TimestampType):
        value = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    elif isinstance(dtype, TimestampNTZType):
        value = F.try_to_timestamp(text, F.lit(TIMESTAMP_NTZ_FORMAT)).cast("timestamp_ntz")
    elif isinstance(dtype, DateType):
        value = F.try_to_date(text, DATE_FORMAT)
    elif isinstance(dtype, (DoubleType, FloatType, LongType, IntegerType)):
        value = _number(text, dtype)
    else:
        value = text.try_cast(dtype)
    return _checked(text, value, name, dtype)


def scan_csv(spark: SparkSession, path: str, schema: StructType,
             na_tokens: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder into typed columns, treating a cell whose whole text is a missing-value token as
    null in every column (text included). Other text is kept exactly. A cell that is not missing and does not
    fit its column's type fails the whole read. `multi_line` is as in `read_csv`."""
    tokens = config.CSV_NA_TOKENS if na_tokens is None else na_tokens
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = read_csv(spark, path, text_schema, multi_line)
    cols = []
    for f in schema.fields:
        t = F.when(~F.col(f.name).isin(tokens), F.col(f.name))
        cols.append(_typed(t, f.name, f.dataType).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def infer_csv(spark: SparkSession, path: str, day: str = config.ORDER, na_tokens: list[str] | None = None,
              multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder without a schema. `day` is a date in any form of the daily file; a column whose
    cells are all numbers or missing-value tokens becomes a double, any other stays text. A bad day fails the read when
    it is evaluated. `multi_line` is as in `read_csv`."""
    tokens = config.CSV_NA_TOKENS if na_tokens is None else na_tokens
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).csv(path)
    cells = {c: F.col(f"`{c}`") for c in raw.columns}
    raw = raw.select(*[F.when(~cell.isin(tokens), cell).alias(c) for c, cell in cells.items()])
    others = [c for c in raw.columns if c != day]
    texts = raw.agg(*[F.count_if(cells[c].isNotNull() & _number(cells[c], "double").isNull()).alias(str(i))
                      for i, c in enumerate(others)]).first() if others else []
    values = {c: _number(cells[c], "double") if n == 0 else cells[c] for c, n in zip(others, texts)}
    values[day] = _checked(cells[day], parse_daily_day(cells[day]), day, DateType())
    return raw.select(*[values[c].alias(c) for c in raw.columns])
