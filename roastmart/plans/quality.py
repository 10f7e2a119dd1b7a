"""Data-quality checks of the feeds: validation rules, repeated exports and key versions.

Validation attaches to each row the names of the rules it breaks; rows that
break none go on to the clean zone and the rest to a quarantine table, so the
two together are always the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastmart import schemas
from roastmart.functions.keys import day_text, row_hashes, surrogate_id
from roastmart.operators.checks import blank, with_reasons
from roastmart.operators.conform import MULTIPLICITY, Dimensions, Star
from roastmart.plans.oracle_sql import with_star
from roastmart.plans.outlets import MONTH_LABEL_PATTERN

# A transaction time: hour 00-24, minutes and seconds 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]\z"
# A typed waste percentage: digits, optionally a dot and digits, optional spaces, then %.
PERCENT_PATTERN = r"^[0-9]+(\.[0-9]+)? *%\z"


def sales_fact_audit(clean_receipts: DataFrame, star: Star) -> DataFrame:
    """Lines and revenue per day in the clean receipts, among their distinct lines, and in the sales fact.

    Every day of the receipts has a row, the one without a date too, so sales lost or
    multiplied on the way show.
    """

    def figures(name: str, lines: Column, amount: Column) -> list[Column]:
        return [lines.cast("long").alias(f"{name}_lines"), amount.cast("decimal(28,2)").alias(f"{name}_amount")]

    count, total = F.count(F.lit(1)), F.sum("saleamount")
    clean = clean_receipts.groupBy("date").agg(*figures("clean", count, total))
    distinct = clean_receipts.select(*schemas.LINE_COLUMNS).distinct().groupBy("date").agg(*figures("distinct", count, total))
    fact = star.fact.groupBy("date_id").agg(*figures("fact", F.sum(MULTIPLICITY), F.sum(F.col("saleamount") * F.col(MULTIPLICITY))))
    days = clean.join(distinct.withColumnRenamed("date", "__day"), F.col("date").eqNullSafe(F.col("__day")))
    out = days.join(fact, surrogate_id(day_text(F.col("date"))).eqNullSafe(F.col("date_id")), "left")
    return out.select(
        "date", "clean_lines", "clean_amount", "distinct_lines", "distinct_amount", F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"), "fact_amount"
    )


SALES_FACT_AUDIT_SQL = with_star("""
, lines AS (SELECT date, COUNT(*) AS n, SUM(saleamount) AS amount FROM clean GROUP BY date),
kept AS (SELECT date, COUNT(*) AS n, SUM(saleamount) AS amount FROM sale_lines GROUP BY date),
sold AS (SELECT date_id, COUNT(*) AS n, SUM(saleamount) AS amount FROM fact_sales GROUP BY date_id)
SELECT lines.date, lines.n AS clean_lines, CAST(lines.amount AS DECIMAL(28,2)) AS clean_amount,
    kept.n AS distinct_lines, CAST(kept.amount AS DECIMAL(28,2)) AS distinct_amount,
    sold.n AS fact_lines, CAST(sold.amount AS DECIMAL(28,2)) AS fact_amount
FROM lines JOIN kept ON lines.date IS NOT DISTINCT FROM kept.date
LEFT JOIN sold ON sold.date_id IS NOT DISTINCT FROM md5(strftime(lines.date, '%Y-%m-%d'))
""")


def check_receipt_lines(receipt_lines: DataFrame) -> DataFrame:
    """Receipt lines with the rules they break, in order."""
    rules = [
        ("missing_date", F.col("transactiondate").isNull()),
        ("bad_time", F.col("transactiontime").isNull() | ~F.col("transactiontime").rlike(TIME_PATTERN)),
        (
            "missing_key",
            blank(F.col("salesoutletno")) | blank(F.col("staffno"))
            | blank(F.col("customerno")) | blank(F.col("productno")),
        ),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
        ("missing_amount", F.col("unitprice").isNull() | F.col("saleamount").isNull()),
    ]
    return with_reasons(receipt_lines, rules)


def check_inventory_rows(pastry_stock: DataFrame) -> DataFrame:
    """Stock rows with the rules they break, in order."""
    counts = ["stoctquantity", "soldquantity", "waste"]
    any_bad = None
    for c in counts:
        test = F.col(c).isNull() | (F.col(c) < 0)
        any_bad = test if any_bad is None else any_bad | test
    all_present = F.col("stoctquantity").isNotNull() & F.col("soldquantity").isNotNull() & F.col("waste").isNotNull()
    rules = [
        ("missing_date", F.col("transactiondate").isNull()),
        ("bad_count", any_bad),
        ("stock_mismatch", all_present & (F.col("stoctquantity") != F.col("soldquantity") + F.col("waste"))),
        ("bad_percentage", F.col("wastepercentage").isNull() | ~F.col("wastepercentage").rlike(PERCENT_PATTERN)),
    ]
    return with_reasons(pastry_stock, rules)


def check_target_rows(outlet_goals: DataFrame) -> DataFrame:
    """Goal rows with the rules they break, in order."""
    goals = ["beans", "beverage", "food", "merchendise"]
    missing = None
    for c in goals:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    total = F.col("beans") + F.col("beverage") + F.col("food") + F.col("merchendise")
    rules = [
        ("bad_month", F.col("monthyear").isNull() | ~F.col("monthyear").rlike(MONTH_LABEL_PATTERN)),
        ("missing_goal", missing),
        ("total_mismatch", ~missing & (F.col("totalgoal").isNull() | (F.col("totalgoal") != total))),
    ]
    return with_reasons(outlet_goals, rules)


VALIDATE_RECEIPT_LINES_SQL = """
WITH checked AS (
    SELECT transactionno, transactiondate, transactiontime, productno, list_filter([
        CASE WHEN transactiondate IS NULL THEN 'missing_date' END,
        CASE WHEN transactiontime IS NULL
            OR NOT regexp_full_match(transactiontime, '([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time' END,
        CASE WHEN coalesce(regexp_full_match(salesoutletno, '\\s*'), true)
            OR coalesce(regexp_full_match(staffno, '\\s*'), true)
            OR coalesce(regexp_full_match(customerno, '\\s*'), true)
            OR coalesce(regexp_full_match(productno, '\\s*'), true) THEN 'missing_key' END,
        CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
        CASE WHEN unitprice IS NULL OR saleamount IS NULL THEN 'missing_amount' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM receipt_lines
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

VALIDATE_INVENTORY_ROWS_SQL = """
WITH checked AS (
    SELECT salesoutletno, productno, transactiondate, list_filter([
        CASE WHEN transactiondate IS NULL THEN 'missing_date' END,
        CASE WHEN stoctquantity IS NULL OR soldquantity IS NULL OR waste IS NULL
            OR stoctquantity < 0 OR soldquantity < 0 OR waste < 0 THEN 'bad_count' END,
        CASE WHEN stoctquantity IS NOT NULL AND soldquantity IS NOT NULL AND waste IS NOT NULL
            AND stoctquantity <> soldquantity + waste THEN 'stock_mismatch' END,
        CASE WHEN wastepercentage IS NULL
            OR NOT regexp_full_match(wastepercentage, '[0-9]+(\\.[0-9]+)? *%') THEN 'bad_percentage' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM pastry_stock
)
SELECT * FROM checked WHERE len(reasons) > 0
"""

VALIDATE_TARGET_ROWS_SQL = """
WITH checked AS (
    SELECT salesoutletno, monthyear, list_filter([
        CASE WHEN monthyear IS NULL OR NOT regexp_full_match(monthyear,
            '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}')
            THEN 'bad_month' END,
        CASE WHEN beans IS NULL OR beverage IS NULL OR food IS NULL OR merchendise IS NULL THEN 'missing_goal' END,
        CASE WHEN beans IS NOT NULL AND beverage IS NOT NULL AND food IS NOT NULL AND merchendise IS NOT NULL
            AND (totalgoal IS NULL OR totalgoal <> beans + beverage + food + merchendise) THEN 'total_mismatch' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM outlet_goals
)
SELECT * FROM checked WHERE len(reasons) > 0
"""


def duplicate_receipt_lines(receipt_lines: DataFrame) -> DataFrame:
    """Receipt lines exported more than once, identical in every column, with their copy count."""
    shown = ["transactionno", "productno", "quantity", "saleamount"]
    whole = row_hashes(receipt_lines.select(*schemas.RECEIPT_COLUMNS))
    counted = receipt_lines.groupBy(*shown, *whole).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*shown, "copies")


DUPLICATE_RECEIPT_LINES_SQL = """
SELECT transactionno, productno, quantity, saleamount, copies FROM (
    SELECT *, COUNT(*) AS copies FROM receipt_lines GROUP BY ALL
) WHERE copies >= 2
"""


def dimension_key_versions(dims: Dimensions) -> DataFrame:
    """Natural keys with more than one attribute version, per dimension."""
    keyed = [
        ("dim_staff", dims.staff, F.col("staffno")),
        ("dim_customer", dims.customer, F.col("customerno")),
        ("dim_product", dims.product, F.col("productno")),
        ("dim_outlet", dims.outlet, F.col("salesoutletno")),
        ("dim_date", dims.date, day_text(F.col("date"))),
    ]
    parts = [
        dim.where(key.isNotNull())
        .groupBy(key.alias("natural_key"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select(F.lit(name).alias("dimension"), "natural_key", "versions")
        for name, dim, key in keyed
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_inventory_keys(pastry_stock: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Distinct stock rows whose outlet, product or day never occurs in the receipts.

    Each key is checked against the distinct values of its receipt column (an
    aggregate per column, broadcast when small), never a join of stock to receipts.
    """
    rows = pastry_stock.select(*schemas.INVENTORY_COLUMNS).distinct()
    checks = [("outlet", "salesoutletno"), ("product", "productno"), ("date", "transactiondate")]
    flagged = rows
    for label, col in checks:
        seen = (
            receipt_lines.where(F.col(col).isNotNull())
            .select(F.col(col).alias(f"__seen_{label}"))
            .distinct()
            .withColumn(f"__hit_{label}", F.lit(True))
        )
        flagged = flagged.join(seen, flagged[col] == seen[f"__seen_{label}"], "left").drop(f"__seen_{label}")
    missing = F.filter(
        F.array(*[F.when(F.col(f"__hit_{label}").isNull(), F.lit(label)) for label, _ in checks]),
        lambda x: x.isNotNull(),
    )
    return (
        flagged.withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .select("salesoutletno", "productno", "transactiondate", "missing")
    )


UNMATCHED_INVENTORY_KEYS_SQL = """
WITH rows_ AS (SELECT DISTINCT * FROM pastry_stock),
flagged AS (
    SELECT salesoutletno, productno, transactiondate, list_filter([
        CASE WHEN salesoutletno IS NULL OR salesoutletno NOT IN
            (SELECT salesoutletno FROM receipt_lines WHERE salesoutletno IS NOT NULL) THEN 'outlet' END,
        CASE WHEN productno IS NULL OR productno NOT IN
            (SELECT productno FROM receipt_lines WHERE productno IS NOT NULL) THEN 'product' END,
        CASE WHEN transactiondate IS NULL OR transactiondate NOT IN
            (SELECT transactiondate FROM receipt_lines WHERE transactiondate IS NOT NULL) THEN 'date' END
    ], lambda x: x IS NOT NULL) AS missing
    FROM rows_
)
SELECT * FROM flagged WHERE len(missing) > 0
"""
