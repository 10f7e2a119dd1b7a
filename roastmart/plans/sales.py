"""Sales reports over the star: dayparts, rolling item counts, pack sizes, shares and margins.

Each report is a lazy DataFrame function of a :class:`Star`.  Money stays
decimal until the last step; ratios are rounded exactly (see
:mod:`roastmart.functions.numeric`).  The ``*_SQL`` constants state the same
results in DuckDB over the raw tables and serve as test oracles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastmart.functions.labels import daypart
from roastmart.functions.numeric import rounded_ratio
from roastmart.operators.conform import Star
from roastmart.operators.rolling import rolling_count
from roastmart.operators.star import star_lines, weighted_count, weighted_count_of, weighted_sum
from roastmart.plans.oracle_sql import daypart_sql, rounded_ratio_sql, with_star

# Categories the non-core reports leave out.
CORE_CATEGORIES = ["Coffee", "Coffee beans"]


def sales_by_daypart(star: Star) -> DataFrame:
    """Lines, units and rounded sales amount per category, weekday name and part of the day."""
    lines = star_lines(star, {"date": ["dayofweekname"], "product": ["productcategory"]}, how="inner")
    return (
        lines.groupBy(
            F.col("productcategory").alias("product_category"),
            F.col("dayofweekname").alias("dayofweek"),
            daypart(F.col("transactiontime")).alias("day_time"),
        )
        .agg(
            weighted_count().alias("no_of_transactions"),
            weighted_sum("quantity").alias("no_of_products"),
            F.round(weighted_sum("saleamount"), 2).cast("decimal(28,2)").alias("saleamount"),
        )
        .orderBy(F.asc_nulls_last("dayofweek"), F.asc_nulls_last("day_time"))
    )


SALES_BY_DAYPART_SQL = with_star(f"""
SELECT p.productcategory AS product_category, d.dayofweekname AS dayofweek,
    {daypart_sql('f.transactiontime')} AS day_time,
    COUNT(*) AS no_of_transactions, CAST(SUM(f.quantity) AS BIGINT) AS no_of_products,
    CAST(SUM(f.saleamount) AS DECIMAL(28,2)) AS saleamount
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
""")


def _rolling_by(star: Star, attribute: str, names: tuple[str, str, str], calendar: bool) -> DataFrame:
    label, count_name, running_name = names
    lines = star_lines(star, {"product": [attribute], "date": ["date"]})
    daily = lines.groupBy(F.col(attribute).alias(label), "date").agg(weighted_count_of(attribute).alias(count_name))
    rolled = rolling_count(daily, label, "date", count_name, running_name, rows=7, calendar=calendar)
    return rolled.select(label, count_name, "date", running_name).orderBy(F.asc_nulls_last("date"))


def rolling_by_category(star: Star, calendar: bool = False) -> DataFrame:
    """Items sold per category and day, with a total over the category's last seven selling days.

    With ``calendar`` the total covers the last seven calendar days instead.
    """
    names = ("category_of_product", "number_of_product_sold_from_category", "cumulative_number")
    return _rolling_by(star, "productcategory", names, calendar)


def rolling_by_group(star: Star, calendar: bool = False) -> DataFrame:
    names = ("group_of_product", "number_of_product_sold_from_group", "cumulative_sum")
    return _rolling_by(star, "productgroup", names, calendar)


def rolling_by_type(star: Star, calendar: bool = False) -> DataFrame:
    names = ("group_of_type", "number_of_product_sold_from_type", "cumulative_sum")
    return _rolling_by(star, "producttype", names, calendar)


def rolling_by_product(star: Star, calendar: bool = False) -> DataFrame:
    """As :func:`rolling_by_category` on product names; products sharing a name merge."""
    names = ("product_name", "number_of_products_sold", "cumulative_sum")
    return _rolling_by(star, "productname", names, calendar)


def _rolling_sql(attribute: str, names: tuple[str, str, str], calendar: bool = False) -> str:
    label, count_name, running_name = names
    if calendar:
        frame = (f"PARTITION BY {label} ORDER BY date ASC NULLS LAST "
                 "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW")
    else:
        frame = f"PARTITION BY {label} ORDER BY date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
    return with_star(f"""
, daily AS (
    SELECT p.{attribute} AS {label}, d.date AS date, COUNT(p.{attribute}) AS {count_name}
    FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
    LEFT JOIN dim_date d ON f.date_id = d.date_id
    GROUP BY 1, 2
)
SELECT {label}, {count_name}, date, CAST(SUM({count_name}) OVER ({frame}) AS BIGINT) AS {running_name}
FROM daily
""")


ROLLING_BY_CATEGORY_SQL = _rolling_sql(
    "productcategory", ("category_of_product", "number_of_product_sold_from_category", "cumulative_number")
)
ROLLING_BY_CATEGORY_CALENDAR_SQL = _rolling_sql(
    "productcategory",
    ("category_of_product", "number_of_product_sold_from_category", "cumulative_number"),
    calendar=True,
)
ROLLING_BY_GROUP_SQL = _rolling_sql(
    "productgroup", ("group_of_product", "number_of_product_sold_from_group", "cumulative_sum")
)
ROLLING_BY_TYPE_SQL = _rolling_sql(
    "producttype", ("group_of_type", "number_of_product_sold_from_type", "cumulative_sum")
)
ROLLING_BY_PRODUCT_SQL = _rolling_sql("productname", ("product_name", "number_of_products_sold", "cumulative_sum"))


def units_by_pack_size(star: Star) -> DataFrame:
    """Units per category and ``"<volume> <unit>"`` label (NULL if either part is), largest first."""
    lines = star_lines(star, {"product": ["productcategory", "volume", "unitofmeasure"], "date": []})
    label = F.concat(F.col("volume"), F.lit(" "), F.col("unitofmeasure"))
    return (
        lines.groupBy(F.col("productcategory").alias("product_category"), label.alias("volume"))
        .agg(weighted_sum("quantity").alias("total_sold"))
        .orderBy(F.desc_nulls_last("total_sold"))
    )


UNITS_BY_PACK_SIZE_SQL = with_star("""
SELECT p.productcategory AS product_category, p.volume || ' ' || p.unitofmeasure AS volume,
    CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2
""")


def _non_core_lines(star: Star) -> DataFrame:
    return star_lines(star, {"date": ["date"], "product": ["productcategory"]}, how="inner")


def non_core_by_daypart(star: Star, exclude: Sequence[str] = CORE_CATEGORIES) -> DataFrame:
    """Units of categories other than ``exclude`` per part of the day and category."""
    lines = _non_core_lines(star).where(~F.col("productcategory").isin(list(exclude)))
    return (
        lines.groupBy(
            daypart(F.col("transactiontime")).alias("day_time"),
            F.col("productcategory").alias("product_category"),
        )
        .agg(weighted_sum("quantity").alias("total_sold"))
        .orderBy(F.asc_nulls_last("day_time"), F.desc_nulls_last("total_sold"))
    )


NON_CORE_BY_DAYPART_SQL = with_star(f"""
SELECT {daypart_sql('f.transactiontime')} AS day_time, p.productcategory AS product_category,
    CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
WHERE p.productcategory NOT IN ('Coffee', 'Coffee beans')
GROUP BY 1, 2
""")


def non_core_daily_share(
    star: Star, exclude: Sequence[str] = CORE_CATEGORIES, of_all: bool = False
) -> DataFrame:
    """Daily units, revenue and percentage share of each category other than ``exclude``.

    By default the share is of that day's remaining (non-excluded) units, so a day's
    shares add up to about 100.  With ``of_all`` it is of all units sold that day.
    """
    lines = _non_core_lines(star)
    keep = ~F.col("productcategory").isin(list(exclude))
    if of_all:
        daily = lines.groupBy(F.col("productcategory").alias("category"), "date").agg(
            weighted_sum("quantity").alias("units"), weighted_sum("saleamount").alias("amount")
        )
        total = F.sum("units").over(Window.partitionBy("date"))
        shared = daily.withColumn("day_units", total).where(
            F.col("category").isNotNull() & ~F.col("category").isin(list(exclude))
        )
    else:
        daily = lines.where(keep).groupBy(F.col("productcategory").alias("category"), "date").agg(
            weighted_sum("quantity").alias("units"), weighted_sum("saleamount").alias("amount")
        )
        shared = daily.withColumn("day_units", F.sum("units").over(Window.partitionBy("date")))
    return shared.select(
        "category",
        "date",
        F.col("units").cast("double").alias("quantity"),
        F.round(F.col("amount"), 2).cast("double").alias("revenue"),
        rounded_ratio(F.col("units"), F.col("day_units"), places=2, factor=100).alias("percentage"),
    ).orderBy(F.desc_nulls_last("revenue"))


def _share_sql(of_all: bool) -> str:
    pct = rounded_ratio_sql("units", "day_units", places=2, factor=100)
    if of_all:
        body = f"""
, daily AS (
    SELECT p.productcategory AS category, d.date AS date, SUM(f.quantity) AS units, SUM(f.saleamount) AS amount
    FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
    GROUP BY 1, 2
), shared AS (
    SELECT *, SUM(units) OVER (PARTITION BY date) AS day_units FROM daily
)
SELECT category, date, CAST(units AS DOUBLE) AS quantity, CAST(amount AS DOUBLE) AS revenue, {pct} AS percentage
FROM shared WHERE category NOT IN ('Coffee', 'Coffee beans')
"""
    else:
        body = f"""
, daily AS (
    SELECT p.productcategory AS category, d.date AS date, SUM(f.quantity) AS units, SUM(f.saleamount) AS amount
    FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_product p ON f.product_id = p.product_id
    WHERE p.productcategory NOT IN ('Coffee', 'Coffee beans')
    GROUP BY 1, 2
), shared AS (
    SELECT *, SUM(units) OVER (PARTITION BY date) AS day_units FROM daily
)
SELECT category, date, CAST(units AS DOUBLE) AS quantity, CAST(amount AS DOUBLE) AS revenue, {pct} AS percentage
FROM shared
"""
    return with_star(body)


NON_CORE_DAILY_SHARE_SQL = _share_sql(of_all=False)
NON_CORE_SHARE_OF_ALL_SQL = _share_sql(of_all=True)


def daily_product_margin(star: Star, per_unit: bool = False) -> DataFrame:
    """Net margin at current list prices per day and product name.

    By default each line counts once, whatever its quantity, and the price paid is
    ignored.  With ``per_unit`` the list prices are weighted by units sold.
    """
    lines = star_lines(
        star, {"product": ["productname", "currentretailprice", "currentwholesaleprice"], "date": ["date"]}
    )
    if per_unit:
        retail = weighted_sum(F.col("quantity") * F.col("currentretailprice"))
        wholesale = weighted_sum(F.col("quantity") * F.col("currentwholesaleprice"))
    else:
        retail = weighted_sum("currentretailprice")
        wholesale = weighted_sum("currentwholesaleprice")
    return (
        lines.groupBy("date", F.col("productname").alias("product_name"))
        .agg(F.round(retail - wholesale, 2).cast("decimal(38,2)").alias("net_revenue"))
        .orderBy(F.asc_nulls_last("date"))
    )


DAILY_PRODUCT_MARGIN_SQL = with_star("""
SELECT d.date AS date, p.productname AS product_name,
    CAST(SUM(p.currentretailprice) - SUM(p.currentwholesaleprice) AS DECIMAL(38,2)) AS net_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2
""")

DAILY_PRODUCT_MARGIN_PER_UNIT_SQL = with_star("""
SELECT d.date AS date, p.productname AS product_name,
    CAST(SUM(f.quantity * p.currentretailprice) - SUM(f.quantity * p.currentwholesaleprice) AS DECIMAL(38,2))
        AS net_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2
""")


# Sheet names of the dated sales report, in order.
SALES_SHEETS = [
    "cat_trans_daytime_dow",
    "prod_sold_pcat_7days",
    "prod_sold_pgroup_7days",
    "prod_sold_ptype_7days",
    "prod_sold_total_7days",
    "volume_pcat",
    "non_coffee_daytime",
    "percentage",
    "netto_sales",
]


def sales_report(star: Star) -> list[tuple[str, DataFrame]]:
    """The nine sales reports as named sheets, in report order."""
    reports = [
        sales_by_daypart(star),
        rolling_by_category(star),
        rolling_by_group(star),
        rolling_by_type(star),
        rolling_by_product(star),
        units_by_pack_size(star),
        non_core_by_daypart(star),
        non_core_daily_share(star),
        daily_product_margin(star),
    ]
    return list(zip(SALES_SHEETS, reports))
