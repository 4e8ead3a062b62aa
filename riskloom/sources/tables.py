"""Reading the input tables and writing result tables.

Input tables live as ``<root>/<name>.parquet``; they are read with their
declared schema so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import work_path
from riskloom.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, unchanged; which rows is left to the scan."""
    return df.limit(n)


def save_overwrite(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Replace the table kept under ``path`` with ``df``: rows and schema; returns the stored rows.

    Each run publishes a new version folder below ``path`` and, when
    ``table`` is given, points that catalog name at it, so a rerun replaces
    the table rather than appending, and no file is ever deleted. The name is
    a view of the version, replaced in one step: readers find the old rows
    or the new ones at any moment.
    """
    from riskloom.sources.versioned import VersionedTable

    spark = df.sparkSession
    store = VersionedTable(spark, path)
    latest = store.latest()
    version = 0 if latest is None else latest + 1
    store.publish(df, version, {"kind": "table", "table": table})
    if table:
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
            spark.sql(f"DROP TABLE {table}")  # a name that was a plain table before
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{store.version_dir(version)}`")
    return store.read(version)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder and read back.

    Later steps then start from finished rows, and Spark knows the table's real size when it plans joins.
    """
    path = work_path(df.sparkSession, "stored", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_catalog_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog table by (up to three-part) name, keeping only ``columns`` so the scan reads just those."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def stage_view(df: DataFrame, name: str, keep: bool = True) -> DataFrame:
    """Name a stage's result for later SQL; ``keep`` writes it once, so later reports reuse the rows."""
    staged = stored(df, name) if keep else df
    staged.createOrReplaceTempView(name)
    return staged


def write_checked(checked: DataFrame, out_dir: str, valid: str, reason: str, group: list[str] | None = None,
                  explode: bool = True) -> DataFrame:
    """Write every checked row once, partitioned by ``valid``: ``out_dir/rows/<valid>=true`` is the
    clean table and ``<valid>=false`` the quarantine with its reasons; the count per reason (and
    ``group`` columns) goes to ``out_dir/reason_counts``. Returns all written rows.

    ``reason`` is an array of reasons (``explode=True``) or a single reason column. ``out_dir`` must be
    a new folder: existing output is never overwritten.
    """
    from pyspark.sql import functions as F

    spark = checked.sparkSession
    checked.write.partitionBy(valid).parquet(f"{out_dir}/rows")
    # The partition folder name holds the flag as text; restore its type.
    rows = spark.read.parquet(f"{out_dir}/rows").withColumn(valid, F.col(valid).cast("boolean"))
    bad = rows.where(~F.col(valid))
    keyed = bad.select(*(group or []), (F.explode(reason) if explode else F.col(reason)).alias("reason"))
    keyed.groupBy(*(group or []), "reason").agg(F.count(F.lit(1)).alias("rows")).write.parquet(
        f"{out_dir}/reason_counts")
    return rows
