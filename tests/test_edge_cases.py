"""Small hand-built cases with values worked out by hand.

Rows are made up for the tests.  Each case builds receipt lines with only the
columns it needs; the rest are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roastmart import schemas
from roastmart.operators.conform import build_dimensions, fact_inventory, fact_sales, fact_sales_target
from roastmart.operators.conform import star_from_receipts, unusual_keys
from roastmart.plans import customers, sales

D = dt.date


def receipts(spark, rows: list[dict]):
    """Receipt lines from partial dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in schemas.RECEIPT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.RECEIPT_SCHEMA)


def line(**kw) -> dict:
    base = {
        "transactionno": "1", "transactiondate": D(2024, 4, 1), "transactiontime": "07:00:00",
        "salesoutletno": "1", "staffno": "10", "customerno": "100", "productno": "P1", "quantity": 1,
        "unitprice": Decimal("1.00"), "saleamount": Decimal("1.00"), "productcategory": "Tea",
        "productgroup": "Beverages", "productname": "Tea", "stafffirstname": "Ann", "stafflastname": "Lee",
        "dayofweekname": "Monday", "monthname": "April", "year": 2024, "birthyear": "1990",
    }
    base.update(kw)
    return base


def test_attribute_versions_multiply(spark):
    # Two list prices of one product: two dimension rows with one id, each fact line twice.
    df = receipts(spark, [
        line(transactionno="1", currentretailprice=Decimal("2.00")),
        line(transactionno="2", currentretailprice=Decimal("2.50")),
    ])
    star = star_from_receipts(df)
    assert star.product.count() == 2
    assert star.product.select("product_id").distinct().count() == 1
    assert star.fact_sales.count() == 4
    row = sales.sales_by_daypart(star).collect()[0]
    assert row.no_of_transactions == 8


def test_repeated_line_collapses(spark):
    df = receipts(spark, [line(), line(), line(productno="P2")])
    fact = star_from_receipts(df).fact_sales
    assert fact.count() == 2
    assert fact.select("transaction_id").distinct().count() == 1


def test_targets_repeat_per_matching_day(spark):
    df = receipts(spark, [
        line(transactiondate=D(2019, 4, 1)), line(transactiondate=D(2019, 4, 2)),
        line(transactiondate=D(2020, 4, 1), year=2020),
    ])
    dims = build_dimensions(df.withColumnRenamed("transactiondate", "date"))
    goals = spark.createDataFrame([("1", "April 2019", 1, 2, 3, 4, 10), ("1", "Apr-19", 1, 2, 3, 4, 10)],
                                  schemas.TARGET_SCHEMA)
    by_day = fact_sales_target(goals, dims)
    assert by_day.where(F.col("monthyear") == "April 2019").count() == 3
    odd = by_day.where(F.col("monthyear") == "Apr-19").collect()
    assert len(odd) == 1 and odd[0].month_id is None and odd[0].year is None
    once = fact_sales_target(goals, dims, one_per_month=True)
    assert once.where(F.col("monthyear") == "April 2019").count() == 1


def test_inventory_ids_stable_and_unknown_kept(spark):
    df = receipts(spark, [line()])
    dims = build_dimensions(df.withColumnRenamed("transactiondate", "date"))
    stock = spark.createDataFrame(
        [("1", "P1", D(2024, 4, 1), 5, 4, 1, "20%"), ("1", "NEW", D(2024, 4, 1), 2, 2, 0, "0%")],
        schemas.INVENTORY_SCHEMA,
    )
    one = sorted(r.inventory_id for r in fact_inventory(stock.coalesce(1), dims).collect())
    many = sorted(r.inventory_id for r in fact_inventory(stock.repartition(8), dims).collect())
    assert one == many
    unknown = fact_inventory(stock, dims).where(F.col("product_id").isNull()).count()
    assert unknown == 1


def test_registration_and_cards(spark):
    df = receipts(spark, [
        line(transactionno="1", customerno="1", customerfirstname="A", customersurname="B",
             loyaltycardnumber="LC1", customeremail="a@example.com"),
        line(transactionno="2", customerno="0", customerfirstname="NULL", customersurname="NULL",
             loyaltycardnumber="NULL", customeremail="NULL"),
        line(transactionno="3", customerno="3", customerfirstname="C", customersurname="D",
             loyaltycardnumber=None, customeremail="c@example.com"),
        line(transactionno="4", customerno="4"),
    ])
    star = star_from_receipts(df)
    reg = customers.registered_transactions(star).collect()[0]
    assert (reg[0], reg[1]) == (2, 4)
    holders = customers.loyalty_card_holders(star).collect()[0]
    assert (holders[0], holders[1]) == (3, 4)
    assert customers.transactions_by_card(star).count() == 3


def test_empty_input_gives_zero_rows(spark):
    star = star_from_receipts(receipts(spark, []))
    assert tuple(customers.registered_transactions(star).collect()[0]) == (0, 0)
    assert tuple(customers.loyalty_card_holders(star).collect()[0]) == (0, 0)
    assert sales.sales_by_daypart(star).count() == 0


def test_rolling_counts_selling_days(spark):
    days = [D(2024, 1, d) for d in range(1, 8)] + [D(2024, 1, 20)]
    df = receipts(spark, [line(transactionno=str(i), transactiondate=d) for i, d in enumerate(days)])
    star = star_from_receipts(df)
    rows = {r.date: r.cumulative_number for r in sales.rolling_by_category(star).collect()}
    assert rows[D(2024, 1, 20)] == 7
    cal = {r.date: r.cumulative_number for r in sales.rolling_by_category(star, calendar=True).collect()}
    assert cal[D(2024, 1, 20)] == 1


def test_null_date_sorts_last_in_rolling(spark):
    df = receipts(spark, [line(transactionno="1"), line(transactionno="2", transactiondate=None)])
    rows = {r.date: r.cumulative_number for r in sales.rolling_by_category(star_from_receipts(df)).collect()}
    assert rows[D(2024, 4, 1)] == 1 and rows[None] == 2


def test_shares(spark):
    df = receipts(spark, [
        line(transactionno="1", productno="C", productcategory="Coffee", quantity=6),
        line(transactionno="2", productno="T", productcategory="Tea", quantity=1),
        line(transactionno="3", productno="B", productcategory="Bakery", quantity=3),
    ])
    star = star_from_receipts(df)
    share = {r.category: r.percentage for r in sales.non_core_daily_share(star).collect()}
    assert share == {"Tea": 25.0, "Bakery": 75.0}
    of_all = {r.category: r.percentage for r in sales.non_core_daily_share(star, of_all=True).collect()}
    assert of_all == {"Tea": 10.0, "Bakery": 30.0}


def test_margin_per_line_and_per_unit(spark):
    df = receipts(spark, [line(quantity=3, currentretailprice=Decimal("4.00"), currentwholesaleprice=Decimal("1.00"))])
    star = star_from_receipts(df)
    assert sales.daily_product_margin(star).collect()[0].net_revenue == Decimal("3.00")
    assert sales.daily_product_margin(star, per_unit=True).collect()[0].net_revenue == Decimal("9.00")


def test_only_unusual_keys_are_looked_up(spark):
    # Made-up keys: one without a version, one with a single version and one with two.
    lines = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "k string")
    dim = spark.createDataFrame([("b", 1), ("c", 1), ("c", 2), ("d", 1), (None, 1)], "k string, version int")
    assert sorted(map(tuple, unusual_keys(lines, "k", dim, "k").collect())) == [("a", 0), ("c", 2)]
