"""Building blocks for the DuckDB statements that state what the reports return.

Each report module keeps, beside its DataFrame code, an independent SQL
statement of the same result over the raw tables registered as views
(``receipt_lines``, ``pastry_stock``, ``outlet_goals``, ``landed_files``).
The tests run both and compare.  This module holds the shared parts: the
star schema as common table expressions, and the exact rounding formulas.
"""

from __future__ import annotations


def rounded_units_sql(n: str, d: str, scale: int = 1) -> str:
    """``round(scale * n / d)`` half away from zero in integer arithmetic; NULL when d is 0."""
    mag = f"((2 * {scale} * abs(CAST({n} AS BIGINT)) + abs(CAST({d} AS BIGINT))) // (2 * abs(CAST({d} AS BIGINT))))"
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"WHEN (({n}) < 0) <> (({d}) < 0) THEN -{mag} ELSE {mag} END)"
    )


def rounded_ratio_sql(n: str, d: str, places: int = 2, factor: int = 1) -> str:
    """``factor * n / d`` rounded half away from zero to ``places``, as a double."""
    return f"CAST({rounded_units_sql(n, d, factor * 10**places)} AS DOUBLE) / {10**places}"


def cents_sql(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS BIGINT)"


def rounded_money_ratio_sql(amount: str, count: str) -> str:
    return f"CAST({rounded_units_sql(cents_sql(amount), count)} AS DOUBLE) / 100"


def daypart_sql(col: str) -> str:
    p = f"substr({col}, 1, 3)"
    return (
        f"CASE WHEN {p} IN ('06:','07:','08:','09:','10:','11:') THEN 'morning' "
        f"WHEN {p} IN ('12:','13:','14:','15:') THEN 'afternoon' "
        f"WHEN {p} IN ('16:','17:','18:','19:','20:') THEN 'late-afternoon' "
        f"WHEN {p} IN ('21:','22:','23:','24:','01:','02:','03:','04:','05:') THEN 'night' END"
    )


def report_age_band_sql(age: str) -> str:
    return (
        f"CASE WHEN {age} IS NULL THEN 'NO INFO' WHEN {age} >= 51 THEN 'OVER 60' WHEN {age} >= 41 THEN '40-50' "
        f"WHEN {age} >= 31 THEN '30-40' WHEN {age} >= 20 THEN '20-30' ELSE 'UNDER 20' END"
    )


def ten_year_age_band_sql(age: str) -> str:
    return f"CASE WHEN {age} BETWEEN 51 AND 60 THEN '50-60' ELSE {report_age_band_sql(age)} END"


# The star schema over the raw receipts, as common table expressions.
STAR_CTES = """
clean AS (
    SELECT * EXCLUDE (transactiondate), transactiondate AS date FROM receipt_lines
),
dim_staff AS (
    SELECT *, md5(staffno) AS staff_id FROM (
        SELECT DISTINCT staffno, stafffirstname, stafflastname, staffposition, staffstartdate FROM clean)
),
dim_customer AS (
    SELECT *, md5(customerno) AS customer_id FROM (
        SELECT DISTINCT customerno, customerfirstname, customersurname, customeremail, customersince,
            loyaltycardnumber, dateofbirth, gender,
            CASE WHEN regexp_full_match(birthyear, '[+-]?[0-9]+') THEN TRY_CAST(birthyear AS INTEGER) END
                AS birthyear
        FROM clean)
),
dim_product AS (
    SELECT *, md5(productno) AS product_id FROM (
        SELECT DISTINCT productno, productgroup, productcategory, producttype, productname,
            productdescription, volume, unitofmeasure, currentwholesaleprice, currentretailprice,
            istaxexempt, ispromoitem, isnewproduct FROM clean)
),
dim_outlet AS (
    SELECT *, md5(salesoutletno) AS salesoutlet_id FROM (
        SELECT DISTINCT salesoutletno, salesoutlettype, storesquarefeet, storeaddress, storecity,
            storestateprovince, storetelephone, storepostalcode, storelongitude, storelatitude,
            neighorhood AS neighbourhood, storemanagername FROM clean)
),
dim_date AS (
    SELECT *, md5(strftime(date, '%Y-%m-%d')) AS date_id, md5(monthname) AS month_id FROM (
        SELECT DISTINCT date, dayofweekno, dayofweekname, dayofmonthno, weekno, weekname, monthno,
            monthname, quarterno, quartername, year FROM clean)
),
sale_lines AS (
    SELECT DISTINCT transactionno, transactiontime, date, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount FROM clean
),
fact_sales AS (
    SELECT l.transactionno, l.transactiontime, d.date_id, o.salesoutlet_id, s.staff_id,
        c.customer_id, p.product_id, l.quantity, l.unitprice, l.saleamount,
        md5(l.transactionno) AS transaction_id
    FROM sale_lines l
    LEFT JOIN (SELECT date, date_id FROM dim_date) d ON l.date = d.date
    LEFT JOIN (SELECT salesoutletno, salesoutlet_id FROM dim_outlet) o ON l.salesoutletno = o.salesoutletno
    LEFT JOIN (SELECT staffno, staff_id FROM dim_staff) s ON l.staffno = s.staffno
    LEFT JOIN (SELECT customerno, customer_id FROM dim_customer) c ON l.customerno = c.customerno
    LEFT JOIN (SELECT productno, product_id FROM dim_product) p ON l.productno = p.productno
)
"""


def with_star(body: str) -> str:
    """A statement whose body may refer to the star's tables."""
    return f"WITH {STAR_CTES.strip()}\n{body.strip()}"
