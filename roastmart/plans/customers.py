"""Customer reports over the star: ages, registration, loyalty cards, gender and age segments.

All joins are left joins from the sales fact, so unmatched lines form a NULL
group.  A customer's age is the sale's calendar year minus the birth year.
"Customers", "transactions" and "products" in the output names count lines and
units, as the reports have always labelled them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastmart.functions.labels import REPORT_AGE_BANDS, TEN_YEAR_AGE_BANDS, age_band
from roastmart.operators.conform import Star
from roastmart.operators.star import (
    star_lines,
    weighted_count,
    weighted_count_if,
    weighted_count_of,
    weighted_sum,
)
from roastmart.plans.oracle_sql import report_age_band_sql, ten_year_age_band_sql, with_star

NULL_TEXT = "NULL"


def _age(lines: DataFrame) -> DataFrame:
    return lines.withColumn("age", F.try_subtract("year", "birthyear"))


def customer_age(star: Star) -> DataFrame:
    """Lines per customer age at the time of sale, most first."""
    lines = _age(star_lines(star, {"customer": ["birthyear"], "date": ["year"]}))
    return (
        lines.groupBy("age")
        .agg(weighted_count().alias("no_of_customers"))
        .select("no_of_customers", "age")
        .orderBy(F.desc("no_of_customers"))
    )


CUSTOMER_AGE_SQL = with_star("""
SELECT COUNT(*) AS no_of_customers, d.year - c.birthyear AS age
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 2
""")


def customer_age_groups(star: Star, bands: Mapping[int, str] = REPORT_AGE_BANDS) -> DataFrame:
    """Lines per age band, most first; the default bands are the report's overlapping ones."""
    lines = _age(star_lines(star, {"customer": ["birthyear"], "date": ["year"]}))
    return (
        lines.groupBy(age_band(F.col("age"), bands).alias("age_groups"))
        .agg(weighted_count().alias("no_of_customers"))
        .select("no_of_customers", "age_groups")
        .orderBy(F.desc("no_of_customers"))
    )


def customer_age_groups_corrected(star: Star) -> DataFrame:
    """Lines per non-overlapping ten-year age band."""
    return customer_age_groups(star, TEN_YEAR_AGE_BANDS)


CUSTOMER_AGE_GROUPS_SQL = with_star(f"""
SELECT COUNT(*) AS no_of_customers, {report_age_band_sql('(d.year - c.birthyear)')} AS age_groups
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 2
""")

CUSTOMER_AGE_GROUPS_CORRECTED_SQL = with_star(f"""
SELECT COUNT(*) AS no_of_customers, {ten_year_age_band_sql('(d.year - c.birthyear)')} AS age_groups
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 2
""")


def registered_transactions(star: Star) -> DataFrame:
    """Lines by registered customers beside all lines, in one pass; one row even when empty.

    A customer is registered when any of first name, surname, card or email is a
    value other than the text ``NULL``; a SQL NULL never makes a customer registered.
    """
    cols = ["customerfirstname", "customersurname", "loyaltycardnumber", "customeremail"]
    lines = star_lines(star, {"customer": cols})
    registered = None
    for c in cols:
        test = F.col(c) != F.lit(NULL_TEXT)
        registered = test if registered is None else registered | test
    return lines.agg(
        weighted_count_if(registered).alias("no_of_transactions_with_registered_customers"),
        weighted_count_of("transactionno").alias("total_no_of_transactions"),
    )


REGISTERED_TRANSACTIONS_SQL = with_star("""
SELECT COUNT(CASE WHEN c.customerfirstname != 'NULL' OR c.customersurname != 'NULL'
        OR c.loyaltycardnumber != 'NULL' OR c.customeremail != 'NULL' THEN 1 END)
        AS no_of_transactions_with_registered_customers,
    COUNT(f.transactionno) AS total_no_of_transactions
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
""")


def loyalty_card_holders(star: Star) -> DataFrame:
    """Card holders and registered customers in the customer dimension; one row even when empty.

    A holder is a row whose card is not exactly the text ``NULL``, so a SQL NULL card
    counts as a holder.
    """
    return star.customer.agg(
        F.count_if(~F.col("loyaltycardnumber").eqNullSafe(F.lit(NULL_TEXT))).alias("no_of_loyalty_card_holders"),
        F.count("customerno").alias("no_of_registered_customers"),
    )


LOYALTY_CARD_HOLDERS_SQL = with_star("""
SELECT COUNT(CASE WHEN loyaltycardnumber IS DISTINCT FROM 'NULL' THEN 1 END) AS no_of_loyalty_card_holders,
    COUNT(customerno) AS no_of_registered_customers
FROM dim_customer
""")


def transactions_by_card(star: Star) -> DataFrame:
    """Lines per loyalty card number, most first; the text NULL and a SQL NULL are separate groups."""
    lines = star_lines(star, {"customer": ["loyaltycardnumber"]})
    return (
        lines.groupBy(F.col("loyaltycardnumber").alias("loyalty_card_number"))
        .agg(weighted_count_of("transactionno").alias("no_of_transactions"))
        .select("no_of_transactions", "loyalty_card_number")
        .orderBy(F.desc("no_of_transactions"))
    )


TRANSACTIONS_BY_CARD_SQL = with_star("""
SELECT COUNT(f.transactionno) AS no_of_transactions, c.loyaltycardnumber AS loyalty_card_number
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 2
""")


def units_by_card(star: Star) -> DataFrame:
    """Units per loyalty card number, most first."""
    lines = star_lines(star, {"customer": ["loyaltycardnumber"]})
    return (
        lines.groupBy(F.col("loyaltycardnumber").alias("loyalty_card_number"))
        .agg(weighted_sum("quantity").alias("no_of_products"))
        .select("no_of_products", "loyalty_card_number")
        .orderBy(F.desc_nulls_last("no_of_products"))
    )


UNITS_BY_CARD_SQL = with_star("""
SELECT CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, c.loyaltycardnumber AS loyalty_card_number
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 2
""")


def _measures() -> list:
    return [weighted_sum("quantity").alias("no_of_products"), weighted_count_of("transactionno").alias("no_of_transactions")]


def purchases_by_gender(star: Star) -> DataFrame:
    """Units and lines per customer gender (exact text)."""
    lines = star_lines(star, {"customer": ["gender"]})
    return lines.groupBy("gender").agg(*_measures()).select("no_of_products", "no_of_transactions", "gender")


PURCHASES_BY_GENDER_SQL = with_star("""
SELECT CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, COUNT(f.transactionno) AS no_of_transactions, c.gender
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.gender
""")


def purchases_by_age_group(star: Star, bands: Mapping[int, str] = REPORT_AGE_BANDS) -> DataFrame:
    """Lines, units and transactions per age band."""
    lines = _age(star_lines(star, {"customer": ["birthyear"], "date": ["year"]}))
    return (
        lines.groupBy(age_band(F.col("age"), bands).alias("age_groups"))
        .agg(weighted_count().alias("no_of_customers"), *_measures())
        .select("no_of_customers", "age_groups", "no_of_products", "no_of_transactions")
    )


PURCHASES_BY_AGE_GROUP_SQL = with_star(f"""
SELECT COUNT(*) AS no_of_customers, {report_age_band_sql('(d.year - c.birthyear)')} AS age_groups,
    CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, COUNT(f.transactionno) AS no_of_transactions
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 2
""")


def promo_purchases_by_gender(star: Star, flag: str = "Y") -> DataFrame:
    """Units and lines of promotional products per customer gender."""
    lines = star_lines(star, {"customer": ["gender"], "product": ["ispromoitem"]})
    return (
        lines.where(F.col("ispromoitem") == F.lit(flag))
        .groupBy("gender")
        .agg(*_measures())
        .select("no_of_products", "no_of_transactions", "gender")
    )


PROMO_PURCHASES_BY_GENDER_SQL = with_star("""
SELECT CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, COUNT(f.transactionno) AS no_of_transactions, c.gender
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
WHERE p.ispromoitem = 'Y'
GROUP BY c.gender
""")


def purchases_by_gender_category(star: Star) -> DataFrame:
    """Units and lines per product category and customer gender."""
    lines = star_lines(star, {"customer": ["gender"], "product": ["productcategory"]})
    return (
        lines.groupBy(F.col("productcategory").alias("product_category"), "gender")
        .agg(*_measures())
        .select("no_of_products", "no_of_transactions", "product_category", "gender")
    )


PURCHASES_BY_GENDER_CATEGORY_SQL = with_star("""
SELECT CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, COUNT(f.transactionno) AS no_of_transactions,
    p.productcategory AS product_category, c.gender
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 3, 4
""")


def purchases_by_age_category(star: Star, bands: Mapping[int, str] = REPORT_AGE_BANDS) -> DataFrame:
    """Units and lines per age band and product category."""
    lines = _age(
        star_lines(star, {"customer": ["birthyear"], "date": ["year"], "product": ["productcategory"]})
    )
    return (
        lines.groupBy(
            age_band(F.col("age"), bands).alias("age_groups"),
            F.col("productcategory").alias("product_category"),
        )
        .agg(*_measures())
        .select("age_groups", "no_of_products", "no_of_transactions", "product_category")
    )


PURCHASES_BY_AGE_CATEGORY_SQL = with_star(f"""
SELECT {report_age_band_sql('(d.year - c.birthyear)')} AS age_groups,
    CAST(SUM(f.quantity) AS BIGINT) AS no_of_products, COUNT(f.transactionno) AS no_of_transactions,
    p.productcategory AS product_category
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 4
""")


# Sheet names of the dated customer report, in order (the promotional report is not part of it).
CUSTOMER_SHEETS = [
    "customer_age",
    "customer_age_groups",
    "trans_with_registered_clients",
    "loyalty_card_holders",
    "transactions_loyalty_card",
    "products_loyalty_card",
    "prod_trans_gender",
    "query_prod_trans_age_groups",
    "prod_trans_gender_cat",
    "prod_trans_age_g_cat",
]


def customer_report(star: Star) -> list[tuple[str, DataFrame]]:
    reports = [
        customer_age(star),
        customer_age_groups(star),
        registered_transactions(star),
        loyalty_card_holders(star),
        transactions_by_card(star),
        units_by_card(star),
        purchases_by_gender(star),
        purchases_by_age_group(star),
        purchases_by_gender_category(star),
        purchases_by_age_category(star),
    ]
    return list(zip(CUSTOMER_SHEETS, reports))
