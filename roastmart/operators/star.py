"""Joining sales fact rows to the dimension attributes a report needs, with weights.

A report over the star counts one row per fact row and matching dimension
row.  The fact is kept compact (one row per distinct line with a
multiplicity), so joined lines carry a weight ``__w`` and reports aggregate
with the weighted forms below: ``weighted_count`` for ``COUNT(*)``,
``weighted_sum`` for ``SUM(x)``, ``weighted_count_of`` for ``COUNT(x)`` and
``weighted_count_if`` for a conditional count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastmart.operators.conform import MULTIPLICITY, Star

WEIGHT = "__w"

_DIM_IDS = {
    "customer": "customer_id",
    "product": "product_id",
    "date": "date_id",
    "outlet": "salesoutlet_id",
    "staff": "staff_id",
}


def star_lines(
    star: Star,
    attributes: dict[str, Sequence[str]],
    how: str = "left",
    fact_columns: Sequence[str] = ("transactionno", "transactiontime", "quantity", "saleamount"),
    inner: Sequence[str] = (),
) -> DataFrame:
    """Fact rows joined by id to every row of each named dimension, keeping only needed columns.

    ``attributes`` maps a dimension name (customer, product, date, outlet, staff) to
    the attribute columns wanted from it.  With ``how="left"`` an unmatched line stays
    once with NULL attributes; with ``how="inner"`` it drops.  A key with k versions
    matches k rows, so the line counts k times.  A dimension named with no columns
    only multiplies: it joins its per-id version count instead of its rows.  Dimensions
    listed in ``inner`` are inner-joined whatever ``how`` says.
    """
    ids = [_DIM_IDS[name] for name in attributes]
    extra_ids = [i for i in ids if i not in fact_columns]
    lines = star.fact.select(*fact_columns, *extra_ids, F.col(MULTIPLICITY).alias(WEIGHT))
    for name, cols in attributes.items():
        id_name = _DIM_IDS[name]
        dim = getattr(star, name)
        join_type = "inner" if name in inner else how
        if cols:
            right = dim.select(F.col(id_name).alias("__id"), *cols)
            lines = lines.join(right, lines[id_name] == right["__id"], join_type).drop("__id")
        else:
            right = dim.where(F.col(id_name).isNotNull()).groupBy(F.col(id_name).alias("__id")).agg(
                F.count(F.lit(1)).alias("__k")
            )
            if join_type == "left":
                # Ids with one version change no weight, and without them the rest can mostly be broadcast.
                right = right.where(F.col("__k") > 1)
            lines = lines.join(right, lines[id_name] == right["__id"], join_type)
            lines = lines.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce(F.col("__k"), F.lit(1))).drop(
                "__id", "__k"
            )
    return lines.drop(*extra_ids)


def weighted_count() -> Column:
    """``COUNT(*)`` of the fact rows a weighted line stands for."""
    return F.sum(WEIGHT).cast("long")


def weighted_sum(value: Column | str) -> Column:
    """``SUM(value)``: NULL when every value is NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v * F.col(WEIGHT))


def weighted_count_of(value: Column | str) -> Column:
    """``COUNT(value)``: rows with a non-NULL value, 0 when there are none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(v.isNotNull(), F.col(WEIGHT))), F.lit(0)).cast("long")


def weighted_count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false), 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(WEIGHT))), F.lit(0)).cast("long")
