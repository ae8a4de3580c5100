"""Comma-separated and JSON files.

CSV output uses a header, double quotes around fields that need them,
doubled inner quotes and an empty unquoted field for NULL.  Reading applies
a declared schema by header name: every column is first read as text, then
cast, so zip prefixes keep leading zeros and a reordered file still maps to
the right columns.  Records may hold quoted line breaks, so reading uses
``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
    # The writer trims fields by default; values must survive byte for byte.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# The reader maps both an unquoted empty field and a quoted empty pair to the
# null text unless the pair reads as a marker of its own; a NUL character never
# occurs in the tables' text.
_EMPTY_MARK = "\u0000"


def _plain(value: Column) -> Column:
    """Text of a double without an exponent, where that keeps its value."""
    text = value.cast("string")
    digits = F.regexp_replace(value.try_cast("decimal(38,15)").cast("string"), r"\.?0+\z", "")
    return F.when(text.contains("E") & (digits.try_cast("double") == value), digits).otherwise(text)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV under a new folder ``path``.

    ``single_file`` gathers the rows into one part file; use it only for
    small, already-aggregated reports whose row order matters.
    """
    doubles = {f.name: _plain(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    # Times as text keep their fractions of a second.
    times = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    out = df.withColumns(doubles | times) if doubles or times else df
    out = out.coalesce(1) if single_file else out
    # An empty string is written as a quoted pair so it reads back apart from NULL.
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header and cast each declared column by name."""
    text = (
        spark.read.options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("inferSchema", "false")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return text.select(*cols)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines under a new folder ``path``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema."""
    return spark.read.schema(schema).json(path)
