"""Distinct receipt rows: equal in every column, though only a few columns are moved."""

from __future__ import annotations

import pytest

from roastmart import schemas
from roastmart.plans import  quality

# Queries over distinct receipt rows.
QUERIES = [
    quality.duplicate_receipt_lines,
]


def receipts(spark, *rows: dict):
    """Receipt lines made up for the test; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.RECEIPT_COLUMNS) for r in rows], schemas.RECEIPT_SCHEMA)


@pytest.mark.parametrize("query", QUERIES)
def test_only_read_columns_are_moved(spark, query):
    plan = query(receipts(spark, {"transactionno": "1"}))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert moved and not [line for line in moved if "productdescription" in line]
