"""Row checks: ordered rules that attach the names of the rules a row breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reasons"


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the names of the rules whose condition is true, in rule order.

    A rule's condition must be true or false, never NULL, so that a NULL input
    does not silently pass.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return df.withColumn(REASONS, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def split_by_reasons(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the reasons column, rejected rows with their reasons)."""
    valid = checked.where(F.size(REASONS) == 0).drop(REASONS)
    rejected = checked.where(F.size(REASONS) > 0)
    return valid, rejected


def blank(text: Column) -> Column:
    """NULL or only white space."""
    return text.isNull() | text.rlike(r"^\s*$")
