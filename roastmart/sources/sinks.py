"""Writing zones: partitioned appends, full refreshes, date-partition overwrites, report sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastmart.functions.packing import moved_packed


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows with those of one key value in few tasks."""
    return moved_packed(df, lambda rows: rows.hint("rebalance", *keys), kept=keys)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "append") -> None:
    """Write Parquet with one folder per key value, adding to what is there.

    Rows are first clustered by the partition keys with a rebalance, so each task
    writes few folders; adaptive execution splits a key that holds too many rows
    over several tasks and merges small ones.  A NULL key goes to Spark's default
    partition folder and reads back as NULL.
    """
    (
        clustered(df, keys)
        .write.mode(mode)
        .partitionBy(*keys)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; other partitions stay untouched.

    Writing the same batch again replaces the same partitions with the same rows, so a
    retried or repeated write never duplicates.
    """
    (
        clustered(df, keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Add unpartitioned Parquet files to a table."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh: purge the table, then write it again, so a rerun leaves an identical table."""
    df.write.mode("overwrite").parquet(path)


# Values are written as they are, spaces around them included.
SHEET_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def report_folder(root: str, name: str, run_date: str) -> str:
    """``<root>/reports<dd-MM-yyyy>/<name>`` for a run date given as ``yyyy-MM-dd``."""
    year, month, day = run_date.split("-")
    return f"{root.rstrip('/')}/reports{day}-{month}-{year}/{name}"


def export_report(
    spark: SparkSession, tables: Sequence[tuple[str, DataFrame]], root: str, name: str, run_date: str
) -> DataFrame:
    """Write each named report as one CSV dataset with a header row, one folder per sheet.

    The sheets are written by the executors, never collected.  An empty report still
    writes its header.  Returns, for each sheet in order, the data rows read back.
    """
    folder = report_folder(root, name, run_date)
    counts = []
    for position, (sheet, df) in enumerate(tables, start=1):
        path = f"{folder}/{sheet}"
        df.write.mode("overwrite").options(**SHEET_FORMAT).csv(path)
        counts.append(
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .csv(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(sheet).alias("sheet"), F.lit(position).alias("position"), "rows")
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
