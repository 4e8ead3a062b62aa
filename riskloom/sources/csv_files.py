"""Loading headline and position files delivered as CSV.

Files are read with a declared schema (never inferred) and in FAILFAST mode,
so a line with the wrong number of fields or a value that does not fit its
type fails the whole read instead of turning into NULLs. An empty unquoted
field is NULL and a quoted empty field is an empty string; white space
inside fields is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # Unquoted empty fields arrive as the parser's NULL marker; a quoted "" stays an empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """Read a folder of CSV files with the declared schema of ``table``.

    Large files are split among tasks, unless quoted fields may hold ``line_breaks``.
    """
    return spark.read.schema(schemas.BY_NAME[table]).options(**READ_OPTIONS, multiLine=line_breaks).csv(path)


def load_headlines(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, "headlines", line_breaks=True)


def load_exposures(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, "exposures")


def load_into(df: DataFrame, target: str) -> DataFrame:
    """Write loaded rows as the Parquet table at ``target`` (a new folder) and return the stored rows.

    The write is what surfaces a malformed line: FAILFAST raises while the
    files are read, before anything is committed.
    """
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
