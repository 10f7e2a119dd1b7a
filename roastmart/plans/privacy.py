"""Who a customer is: numbers of one person, and erasing people who stopped buying."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastmart import schemas
from roastmart.functions.packing import moved_packed
from roastmart.operators.conform import build_dimensions, fact_sales
from roastmart.operators.graph import components
from roastmart.plans import mart
from roastmart.plans.outlets import GUEST_CUSTOMER, NULL_TEXT
from roastmart.session import new_run_root
from roastmart.sources.ledger import LOAD, path_exists
from roastmart.sources.sinks import overwrite_partitions, replace_table

DAYS_KEPT = 365
PERSONAL_COLUMNS = [c for c in schemas.CUSTOMER_COLUMNS if c != "customerno"]


def registered() -> Column:
    """True for rows of registered customers, false for guests and rows without a customer."""
    return F.coalesce(~F.col("customerno").isin(GUEST_CUSTOMER, NULL_TEXT), F.lit(False))


def resolve_customer_identities(receipt_lines: DataFrame) -> DataFrame:
    """Customer numbers of one person: ``customerno``, ``person`` (the least number) and how many ``numbers`` there are.

    Numbers belong together if they ever had the same email address, ignoring case and spaces
    around it, or the same loyalty card, directly or through other numbers.  A number and its
    addresses and cards are nodes of one graph, so a value that very many numbers share makes
    as many links, not one for each pair.
    """
    email, card = F.lower(F.trim("customeremail")), F.col("loyaltycardnumber")
    # Numbers sort before values, so the least node of a component is a number.
    values = F.array(
        F.when(~email.isin("", NULL_TEXT.lower()), F.concat(F.lit("2 "), email)),
        F.when(~card.isin("", NULL_TEXT), F.concat(F.lit("3 "), card)),
    )
    number = F.concat(F.lit("1 "), F.col("customerno"))
    seen = receipt_lines.where(registered()).select(number.alias("a"), values.alias("values")).distinct()
    links = seen.select("a", F.explode(F.concat(F.array("a"), F.array_compact("values"))).alias("b"))
    people = components(links).where(F.col("node").startswith("1 "))
    sizes = people.groupBy("root").agg(F.count(F.lit(1)).alias("numbers"))
    return people.join(sizes, "root").select(F.substring("node", 3, 2**30).alias("customerno"), F.substring("root", 3, 2**30).alias("person"), "numbers")


RESOLVE_CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE customers AS (
    SELECT DISTINCT customerno, lower(trim(customeremail, ' ')) AS email, loyaltycardnumber AS card FROM receipt_lines
    WHERE customerno NOT IN ('0', 'NULL')
),
held AS (
    SELECT customerno, 'email' AS kind, email AS value FROM customers WHERE email NOT IN ('', 'null')
    UNION SELECT customerno, 'card', card FROM customers WHERE card NOT IN ('', 'NULL')
),
links AS (SELECT DISTINCT a.customerno AS a, b.customerno AS b FROM held a JOIN held b USING (kind, value)),
reached AS (
    SELECT customerno AS a, customerno AS b FROM customers
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS customerno, MIN(b) AS person, COUNT(*) AS numbers FROM reached GROUP BY a
"""


def inactive_customers(receipts: DataFrame, days: int = DAYS_KEPT) -> DataFrame:
    """Registered customers whose last dated receipt is more than ``days`` older than the last of all."""
    last = receipts.agg(F.max("date").alias("last_day"))
    each = receipts.where(registered()).groupBy("customerno").agg(F.max("date").alias("last_seen"))
    # One row on the right.
    return each.join(F.broadcast(last), F.date_diff("last_day", "last_seen") > days).select("customerno")


def rows_without(receipts: DataFrame, gone: DataFrame) -> DataFrame:
    """The same receipts with the customers of ``gone`` turned into guests."""
    # Guests look nobody up; keys of their own spread them over all tasks.
    lookup = F.when(registered(), F.col("customerno")).otherwise(F.concat(F.lit("guest "), F.xxhash64("transactionno", "productno").cast("string")))
    erasing = gone.select(F.col("customerno").alias("__gone"))
    found = moved_packed(
        receipts.withColumn("__lookup", lookup), lambda rows: rows.join(erasing, F.col("__lookup") == F.col("__gone"), "left"), kept=["__lookup"]
    )
    erased = F.col("__gone").isNotNull()
    changed = {c: F.when(erased, F.lit(NULL_TEXT)).otherwise(F.col(c)) for c in PERSONAL_COLUMNS}
    changed["customerno"] = F.when(erased, F.lit(GUEST_CUSTOMER)).otherwise(F.col("customerno"))
    return found.withColumns(changed).select(*receipts.columns)


def erase_inactive_customers(spark: SparkSession, root: str, days: int = DAYS_KEPT) -> DataFrame:
    """Turn inactive customers into guests in the clean and conformed zones; returns the new ``dim_customer``.

    Only folders of the clean receipts that hold such customers are written anew, from a copy
    in which they are erased already; the copy goes at the end.  Loads that never finished are
    cleaned too.  The dimension, the sales fact and the star for reports follow from the
    changed receipts.  A second run finds nobody to erase and leaves equal tables.
    """
    scratch = new_run_root(spark, "erasing")
    inactive_customers(mart.read_clean_receipts(spark, root), days).write.parquet(f"{scratch}/customers")
    inactive = spark.read.parquet(f"{scratch}/customers")
    if not inactive.isEmpty():
        kept = mart.clean_rows(spark, root, "receipts")
        keys = [k for k in (LOAD, "date") if k in kept.columns]
        touched = kept.join(inactive, "customerno", "left_semi").select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
        # One row per folder of the table.
        same_folder = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
        rows = kept.join(F.broadcast(touched), same_folder, "left_semi")
        rows_without(rows, inactive).write.parquet(f"{scratch}/receipts")
        overwrite_partitions(spark.read.schema(kept.schema).parquet(f"{scratch}/receipts"), mart.zone_path(root, "clean", "receipts"), keys)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    receipts = mart.read_clean_receipts(spark, root)
    mart.write_dimensions(build_dimensions(receipts), root)
    dims = mart.read_dimensions(spark, root)
    replace_table(fact_sales(receipts, dims), mart.zone_path(root, "conform", "fact_sales"))
    if path_exists(spark, mart.zone_path(root, "star", "fact")):
        mart.stage_star(spark, receipts, root)
    return dims.customer


ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH last_seen AS (
    SELECT customerno AS gone, MAX(transactiondate) AS day FROM receipt_lines WHERE customerno NOT IN ('0', 'NULL') GROUP BY 1
),
inactive AS (SELECT gone FROM last_seen WHERE day < (SELECT MAX(transactiondate) FROM receipt_lines) - 365),
erased AS (
    SELECT CASE WHEN gone IS NULL THEN customerno ELSE '0' END AS customerno,
        """ + ",\n        ".join(f"CASE WHEN gone IS NULL THEN {c} ELSE 'NULL' END AS {c}" for c in PERSONAL_COLUMNS) + """
    FROM receipt_lines LEFT JOIN inactive ON customerno = gone
)
SELECT *, md5(customerno) AS customer_id FROM (
    SELECT DISTINCT * REPLACE (CASE WHEN regexp_full_match(birthyear, '[+-]?[0-9]+') THEN TRY_CAST(birthyear AS INTEGER) END AS birthyear)
    FROM erased)
"""
