"""Key expressions: surrogate ids and content keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "<null>"
KEY_SEPARATOR = "~"


def surrogate_id(natural_key: Column) -> Column:
    """Lower-case hex MD5 of a key's UTF-8 text; NULL key, NULL id."""
    return F.md5(natural_key.cast("string"))


def day_text(day: Column) -> Column:
    """A date written ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def as_key_text(value: Column, dtype: T.DataType) -> Column:
    """Text form of a value inside a content key: dates as ``yyyy-MM-dd``, NULL as ``<null>``."""
    text = day_text(value) if isinstance(dtype, T.DateType) else value.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def content_key(parts: Sequence[tuple[Column, T.DataType]]) -> Column:
    """Join values with ``~`` into a stable row key that does not depend on partitioning."""
    return F.concat_ws(KEY_SEPARATOR, *[as_key_text(c, t) for c, t in parts])


def row_hashes(rows: DataFrame) -> list[Column]:
    """Two 64-bit hashes that together stand for a whole row, NULL equal to NULL.

    A hash passes over NULLs, so the places of the NULLs are hashed too.
    """
    whole = [F.col(f"`{c}`") for c in rows.columns]
    whole += [value.isNull() for value in whole]
    return [F.xxhash64(F.lit(seed), *whole).alias(f"__row_{seed}") for seed in (1, 2)]
