"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastmart.plans.outlets import registered


def products_bought_together(receipt_lines: DataFrame) -> DataFrame:
    """Pairs of products on one receipt, and how much more often than by chance they meet (``lift``).

    Repeated lines change nothing, and lines without a receipt number belong to no receipt.
    A receipt is held as its set of products, which the catalogue bounds.
    """
    lines = receipt_lines.where(F.col("transactionno").isNotNull() & F.col("productno").isNotNull())
    receipts = lines.groupBy("transactionno").agg(F.collect_set("productno").alias("products"))
    sold = receipts.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("receipts"))
    first = receipts.select("products", F.explode("products").alias("product_a"))
    later = F.filter("products", lambda p: p > F.col("product_a"))
    pairs = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    all_receipts = receipts.agg(F.count(F.lit(1)).cast("double")).scalar()
    counted = pairs.join(sold.select(F.col("product").alias("product_a"), F.col("receipts").alias("receipts_a")), "product_a").join(
        sold.select(F.col("product").alias("product_b"), F.col("receipts").alias("receipts_b")), "product_b"
    )
    lift = F.col("together") * all_receipts / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return counted.select("product_a", "product_b", "together", "receipts_a", "receipts_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT transactionno, productno FROM receipt_lines WHERE transactionno IS NOT NULL AND productno IS NOT NULL),
s AS (SELECT productno, COUNT(*) AS receipts FROM r GROUP BY 1),
p AS (
    SELECT a.productno AS product_a, b.productno AS product_b, COUNT(*) AS together
    FROM r a JOIN r b ON a.transactionno = b.transactionno AND a.productno < b.productno GROUP BY 1, 2
)
SELECT product_a, product_b, together, a.receipts AS receipts_a, b.receipts AS receipts_b,
    together * (SELECT COUNT(DISTINCT transactionno) FROM r) / (a.receipts * b.receipts) AS lift
FROM p JOIN s a ON a.productno = product_a JOIN s b ON b.productno = product_b
"""


def customer_cohort_retention(receipt_lines: DataFrame) -> DataFrame:
    """Share of each month's new registered customers who buy again in every later month."""
    lines = receipt_lines.where(F.col("transactiondate").isNotNull() & registered(F.col("customerno")))
    active = lines.select("customerno", F.trunc("transactiondate", "month").alias("month")).distinct()
    since = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customerno")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = since.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer is active in the month of their own cohort.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH r AS (
    SELECT customerno, date_trunc('month', transactiondate) AS month FROM receipt_lines
    WHERE transactiondate IS NOT NULL AND customerno NOT IN ('0', 'NULL')
),
c AS (SELECT customerno, MIN(month) AS cohort_month FROM r GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
    COUNT(DISTINCT customerno) AS customers, ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT customerno) / ANY_VALUE(cohort_size) AS retention
FROM r JOIN c USING (customerno) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
