"""Visits from streams in any order, customers with several numbers, and erased customers.  All customers are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from roastmart import schemas
from roastmart.plans import privacy
from tests.compare import assert_same_bag


def receipts_of(spark, rows: list[dict]):
    """Receipt lines with the given values and NULL elsewhere."""
    names = [n for n, _ in schemas.RECEIPT_FIELDS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.struct_of(schemas.RECEIPT_FIELDS))


def sale(number: str, customer: str, clock: str | None, day: int = 1, amount: int | None = 1) -> dict:
    return {"transactionno": number, "customerno": customer, "transactiontime": clock, "transactiondate": dt.date(2025, 1, day), "saleamount": None if amount is None else Decimal(amount)}


def test_customers_chain_over_addresses_and_cards(spark):
    # 40 numbers in one chain, 300 with one card, and values that link nobody.
    rows = [{"customerno": f"{i:03}", "customeremail": f" Mail{i // 2}@x.example ", "loyaltycardnumber": f"card{(i + 1) // 2}"} for i in range(40)]
    rows += [{"customerno": f"k{i}", "loyaltycardnumber": "shared", "customeremail": ["null ", "", None][i % 3]} for i in range(300)]
    rows += [{"customerno": c, "customeremail": "NULL", "loyaltycardnumber": card} for c in ("x", "y", "0", "NULL", None) for card in ("NULL", "", None)]
    found = {r.customerno: (r.person, r.numbers) for r in privacy.resolve_customer_identities(receipts_of(spark, rows)).collect()}
    expected = {f"{i:03}": ("000", 40) for i in range(40)} | {f"k{i}": ("k0", 300) for i in range(300)} | {c: (c, 1) for c in "xy"}
    assert found == expected
    assert privacy.resolve_customer_identities(receipts_of(spark, [])).collect() == []
