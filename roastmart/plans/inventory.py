"""Bakery stock analyses: waste per outlet and product, and stock counts against receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastmart import schemas


def pastry_waste_by_outlet_product(pastry_stock: DataFrame) -> DataFrame:
    """Days stocked, items stocked, items wasted and waste rate per outlet and product."""
    rows = pastry_stock.select(*schemas.INVENTORY_COLUMNS).distinct().where(F.col("transactiondate").isNotNull())
    per_item = rows.groupBy("salesoutletno", "productno").agg(
        F.count_distinct("transactiondate").alias("days"),
        F.coalesce(F.sum("stoctquantity"), F.lit(0)).cast("long").alias("stocked"),
        F.coalesce(F.sum("waste"), F.lit(0)).cast("long").alias("wasted"),
    )
    return per_item.withColumn(
        "waste_rate",
        F.when(F.col("stocked") != 0, F.col("wasted").cast("double") / F.col("stocked").cast("double")),
    )


PASTRY_WASTE_BY_OUTLET_PRODUCT_SQL = """
WITH per_item AS (
    SELECT salesoutletno, productno, COUNT(DISTINCT transactiondate) AS days,
        CAST(coalesce(SUM(stoctquantity), 0) AS BIGINT) AS stocked, CAST(coalesce(SUM(waste), 0) AS BIGINT) AS wasted
    FROM (SELECT DISTINCT * FROM pastry_stock) WHERE transactiondate IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN stocked <> 0 THEN CAST(wasted AS DOUBLE) / CAST(stocked AS DOUBLE) END AS waste_rate
FROM per_item
"""

_KEYS = ["salesoutletno", "productno", "transactiondate"]


def inventory_sales_reconciliation(pastry_stock: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Items counted as sold in the stock feed against units on receipts, where they disagree.

    Both sides are aggregated to one row per outlet, product and day before the full
    outer join, so the join sees one row per key on each side.  Receipt products are
    limited to those the stock feed covers by a semi-join on product number.
    """
    stock = pastry_stock.select(*schemas.INVENTORY_COLUMNS).distinct()
    counted = (
        stock.where(F.col("salesoutletno").isNotNull() & F.col("productno").isNotNull()
                    & F.col("transactiondate").isNotNull())
        .groupBy(*_KEYS)
        .agg(F.sum("soldquantity").alias("counted"))
    )
    stocked_products = stock.where(F.col("productno").isNotNull()).select("productno").distinct()
    lines = receipt_lines.select(
        "transactionno", "transactiontime", "transactiondate", "salesoutletno", "staffno", "customerno",
        "productno", "quantity", "unitprice", "saleamount",
    ).distinct()
    receipted = (
        lines.where(F.col("salesoutletno").isNotNull() & F.col("productno").isNotNull()
                    & F.col("transactiondate").isNotNull())
        .join(stocked_products, "productno", "left_semi")
        .groupBy(*_KEYS)
        .agg(F.sum("quantity").alias("receipted"))
    )
    both = counted.join(receipted, _KEYS, "full_outer")
    c = F.coalesce(F.col("counted"), F.lit(0)).cast("long")
    r = F.coalesce(F.col("receipted"), F.lit(0)).cast("long")
    return both.select(
        "salesoutletno", "productno", F.col("transactiondate").alias("date"),
        c.alias("counted"), r.alias("receipted"), (c - r).alias("difference"),
    ).where(F.col("difference") != 0)


INVENTORY_SALES_RECONCILIATION_SQL = """
WITH stock AS (SELECT DISTINCT * FROM pastry_stock),
counted AS (
    SELECT salesoutletno, productno, transactiondate, SUM(soldquantity) AS counted FROM stock
    WHERE salesoutletno IS NOT NULL AND productno IS NOT NULL AND transactiondate IS NOT NULL GROUP BY 1, 2, 3
),
lines AS (
    SELECT DISTINCT transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount FROM receipt_lines
),
receipted AS (
    SELECT salesoutletno, productno, transactiondate, SUM(quantity) AS receipted FROM lines
    WHERE salesoutletno IS NOT NULL AND productno IS NOT NULL AND transactiondate IS NOT NULL
        AND productno IN (SELECT productno FROM stock WHERE productno IS NOT NULL)
    GROUP BY 1, 2, 3
),
both_ AS (
    SELECT coalesce(c.salesoutletno, r.salesoutletno) AS salesoutletno, coalesce(c.productno, r.productno) AS productno,
        coalesce(c.transactiondate, r.transactiondate) AS date,
        CAST(coalesce(c.counted, 0) AS BIGINT) AS counted, CAST(coalesce(r.receipted, 0) AS BIGINT) AS receipted
    FROM counted c FULL OUTER JOIN receipted r ON c.salesoutletno = r.salesoutletno AND c.productno = r.productno
        AND c.transactiondate = r.transactiondate
)
SELECT *, counted - receipted AS difference FROM both_ WHERE counted <> receipted
"""
