"""Intermediate tables: written once to the session's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roastmart.session import new_run_root


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read again.

    Cuts lineage, so that a lost executor costs a re-read and not a recomputation,
    and lets several later steps share one pass over the text.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
