"""The mart's batch jobs: ingest to the clean zone, conform the star, export report bundles.

Storage layout under a root folder::

    <root>/clean/{receipts,inventory,targets}      Parquet; receipts and inventory by date
    <root>/_ledger/<feed>                          files that the refresh has taken, by load
    <root>/conform/<dimension or fact name>        Parquet, replaced in full on each build
    <root>/star/{fact,dim_*}                       the compact star the reports read
    <root>/reports<dd-MM-yyyy>/<report>/<sheet>    CSV with a header row
    <root>/_stages/<run date>/<data>/<stage>       markers of finished stages
    <root>/_runs/<run date>/<data>                 row counts right after each run

Clean writes append; conform and report writes replace, so rerunning them
leaves identical tables.  The daily refresh takes only feed files that its
ledger lacks, then runs the stages in order and marks each finished one, so a
retried run resumes after the last finished stage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart import schemas
from roastmart.operators.conform import (
    Dimensions,
    Star,
    build_dimensions,
    clean_inventory,
    clean_receipts,
    clean_targets,
    compact_fact_sales,
    fact_inventory,
    fact_sales,
    fact_sales_target,
)
from roastmart.plans.customers import CUSTOMER_SHEETS, customer_report
from roastmart.plans.employees import EMPLOYEE_SHEETS, employee_report
from roastmart.plans.sales import SALES_SHEETS, sales_report
from roastmart.plans.oracle_sql import STAR_CTES, with_star
from roastmart.sources.feeds import read_inventory_feed, read_receipt_feed, read_target_feed
from roastmart.sources.ledger import LOAD, feed_files, loads_until, path_exists, take_new_files
from roastmart.sources.sinks import export_report, replace_table, report_folder, write_partitioned, write_table

DIMENSION_NAMES = ["dim_staff", "dim_customer", "dim_product", "dim_outlet", "dim_date"]
DIMENSION_IDS = {
    "dim_staff": "staff_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_outlet": "salesoutlet_id",
    "dim_date": "date_id",
}
# Id columns whose NULL marks a fact row as unmatched (row keys excluded).
FACT_IDS = {
    "fact_sales": ["date_id", "salesoutlet_id", "staff_id", "customer_id", "product_id"],
    "fact_sales_target": ["salesoutlet_id", "month_id"],
    "fact_inventory": ["salesoutlet_id", "product_id", "date_id"],
}


def zone_path(root: str, zone: str, name: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{name}"


# --- clean zone -----------------------------------------------------------------------------

def write_clean_receipts(raw_receipts: DataFrame, root: str) -> str:
    path = zone_path(root, "clean", "receipts")
    write_partitioned(clean_receipts(raw_receipts), path, ["date"])
    return path


def write_clean_inventory(raw_inventory: DataFrame, root: str) -> str:
    path = zone_path(root, "clean", "inventory")
    write_partitioned(clean_inventory(raw_inventory), path, ["date"])
    return path


def write_clean_targets(raw_targets: DataFrame, root: str) -> str:
    path = zone_path(root, "clean", "targets")
    write_table(clean_targets(raw_targets), path)
    return path


# For each feed: its reader, its form in the clean zone, and the columns that partition it there.
CLEAN_FEEDS = {
    "receipts": (read_receipt_feed, clean_receipts, ["date"]),
    "inventory": (read_inventory_feed, clean_inventory, ["date"]),
    "targets": (read_target_feed, clean_targets, []),
}


def take_feed_files(spark: SparkSession, feed: str, files: Sequence[str], root: str, run_date: str) -> int:
    """Add those of a feed's files to the clean zone that it does not hold yet; returns how many these are."""
    read, transform, keys = CLEAN_FEEDS[feed]
    return take_new_files(
        spark, files, zone_path(root, "clean", feed), zone_path(root, "_ledger", feed), run_date,
        lambda new: transform(read(spark, new)), keys,
    )


def clean_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All rows in the folder of a clean table, with their ``load`` where the table has a ledger.

    The schema is the known one, so a table without any rows can be read too.
    """
    fields = {"receipts": schemas.RECEIPT_FIELDS, "inventory": schemas.INVENTORY_FIELDS, "targets": schemas.TARGET_FIELDS}[feed]
    empty = spark.createDataFrame([], T.StructType([T.StructField(name, dtype, True) for name, dtype in fields]))
    schema = CLEAN_FEEDS[feed][1](empty).schema
    if path_exists(spark, zone_path(root, "_ledger", feed)):
        schema = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    return spark.read.schema(schema).parquet(zone_path(root, "clean", feed))


def _read_clean(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A clean table; of one with a ledger, only recorded loads count."""
    rows = clean_rows(spark, root, feed)
    return rows.where(F.col(LOAD).isin(loads_until(spark, zone_path(root, "_ledger", feed)))) if LOAD in rows.columns else rows


def read_clean_receipts(spark: SparkSession, root: str) -> DataFrame:
    df = _read_clean(spark, root, "receipts")
    return df.withColumn("date", F.col("date").cast("date")).select(*schemas.CLEAN_RECEIPT_COLUMNS)


def read_clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    df = _read_clean(spark, root, "inventory")
    return df.withColumn("date", F.col("date").cast("date")).select(*schemas.INVENTORY_COLUMNS, "date")


def read_clean_targets(spark: SparkSession, root: str) -> DataFrame:
    return _read_clean(spark, root, "targets").select(*schemas.TARGET_COLUMNS)


def ingest_raw_feeds(spark: SparkSession, feeds: dict[str, str], root: str) -> DataFrame:
    """Load the receipts, inventory and targets CSV feeds into the clean zone, appending.

    Returns, from the clean zone as written, the rows per feed and date.
    """
    write_clean_receipts(read_receipt_feed(spark, feeds["receipts"]), root)
    write_clean_inventory(read_inventory_feed(spark, feeds["inventory"]), root)
    write_clean_targets(read_target_feed(spark, feeds["targets"]), root)
    return clean_zone_counts(spark, root)


def clean_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and date in the clean zone (date NULL for targets)."""
    receipts = read_clean_receipts(spark, root).groupBy("date").count().select(
        F.lit("receipts").alias("feed"), "date", F.col("count").alias("rows")
    )
    inventory = read_clean_inventory(spark, root).groupBy("date").count().select(
        F.lit("inventory").alias("feed"), "date", F.col("count").alias("rows")
    )
    targets = read_clean_targets(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("targets").alias("feed"), F.lit(None).cast("date").alias("date"), "rows"
    )
    return receipts.unionByName(inventory).unionByName(targets.where(F.col("rows") > 0))


# --- conform zone ---------------------------------------------------------------------------

def write_dimensions(dims: Dimensions, root: str) -> None:
    """Purge, then write each dimension table."""
    for name, df in dims.items():
        replace_table(df, zone_path(root, "conform", name))


def read_dimensions(spark: SparkSession, root: str, zone: str = "conform") -> Dimensions:
    read = {name: spark.read.parquet(zone_path(root, zone, name)) for name in DIMENSION_NAMES}
    return Dimensions(
        staff=read["dim_staff"], customer=read["dim_customer"], product=read["dim_product"],
        outlet=read["dim_outlet"], date=read["dim_date"],
    )


def dimension_stats(dims: Dimensions) -> DataFrame:
    """Rows and distinct non-NULL ids per dimension."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(DIMENSION_IDS[name]).alias("distinct_ids"))
        .select(F.lit(name).alias("dimension"), "rows", "distinct_ids")
        for name, df in dims.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_dimensions(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Build the five dimensions from clean receipts, replace their tables, open them to SQL, report their sizes."""
    write_dimensions(build_dimensions(clean), root)
    dims = read_dimensions(spark, root)
    register_conformed_tables(dict(dims.items()))
    return dimension_stats(dims)


def build_facts(
    clean: DataFrame, inventory: DataFrame, targets: DataFrame, dims: Dimensions, sales: DataFrame | None = None
) -> list[tuple[str, DataFrame]]:
    """The three facts; ``sales`` is the sales fact of ``clean`` where it is at hand."""
    sales = sales or fact_sales(clean, dims)
    return [
        ("fact_sales", sales),
        ("fact_sales_target", fact_sales_target(targets, dims)),
        ("fact_inventory", fact_inventory(inventory, dims)),
    ]


def fact_stats(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name, ids in FACT_IDS.items():
        df = spark.read.parquet(zone_path(root, "conform", name))
        any_null = None
        for c in ids:
            any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("unmatched")).select(
                F.lit(name).alias("fact"), "rows", "unmatched"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_facts(
    spark: SparkSession, clean: DataFrame, inventory: DataFrame, targets: DataFrame, dims: Dimensions, root: str
) -> DataFrame:
    """Build the three facts from the clean zone and the dimensions, replace their tables, report sizes."""
    for name, df in build_facts(clean, inventory, targets, dims):
        replace_table(df, zone_path(root, "conform", name))
    return fact_stats(spark, root)


# --- SQL over the conformed tables -----------------------------------------------------------

# Bakery waste per neighbourhood and month.  A stock row counts once in each, however many
# attribute versions its outlet and date have.
WASTE_BY_NEIGHBOURHOOD = """
WITH stock AS (SELECT DISTINCT inventory_id, salesoutlet_id, date_id, waste FROM fact_inventory),
placed AS (
    SELECT DISTINCT s.inventory_id, s.waste, o.neighbourhood, d.year, d.monthno
    FROM stock s JOIN dim_outlet o ON s.salesoutlet_id = o.salesoutlet_id JOIN dim_date d ON s.date_id = d.date_id
)
SELECT neighbourhood, year, monthno, COUNT(*) AS stock_rows, SUM(waste) AS wasted
FROM placed GROUP BY neighbourhood, year, monthno
"""


def register_conformed_tables(tables: dict[str, DataFrame]) -> None:
    """Open the conformed tables to SQL in this session under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_conformed_tables(spark: SparkSession, tables: dict[str, DataFrame], statement: str = WASTE_BY_NEIGHBOURHOOD) -> DataFrame:
    """The result of any SELECT statement over the eight conformed tables."""
    register_conformed_tables(tables)
    return spark.sql(statement)


# --- star for reports -----------------------------------------------------------------------

def stage_star(spark: SparkSession, clean: DataFrame, root: str, dims: Dimensions | None = None) -> Star:
    """Build the compact star once, write it under ``<root>/star`` and read it back.

    The reports of a bundle then share these tables instead of each re-deriving the
    star from the receipts, and their lineage starts at the written tables.  ``dims`` are
    the dimensions of ``clean`` where they stand written already.
    """
    dims = dims or build_dimensions(clean)
    for name, df in dims.items():
        replace_table(df, zone_path(root, "star", name))
    replace_table(compact_fact_sales(clean, read_dimensions(spark, root, zone="star")), zone_path(root, "star", "fact"))
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str) -> Star:
    """The star that ``stage_star`` wrote."""
    return Star(fact=spark.read.parquet(zone_path(root, "star", "fact")), dims=read_dimensions(spark, root, zone="star"))


REPORTS: dict[str, Callable[[Star], list[tuple[str, DataFrame]]]] = {
    "sales": sales_report,
    "customer": customer_report,
    "employee": employee_report,
}
REPORT_SHEETS = {"sales": SALES_SHEETS, "customer": CUSTOMER_SHEETS, "employee": EMPLOYEE_SHEETS}


def export_bundle(spark: SparkSession, star: Star, report: str, root: str, run_date: str | None = None) -> DataFrame:
    """Write one report bundle (sales, customer or employee) as dated sheets; rows per sheet."""
    day = run_date or dt.date.today().isoformat()
    return export_report(spark, REPORTS[report](star), root, f"{report}_report", day)


# --- the daily refresh ----------------------------------------------------------------------

def feeds_present(spark: SparkSession, feeds: dict[str, str]) -> bool:
    """True when every feed folder exists and holds at least one file."""
    return all(feed_files(spark, path) for path in feeds.values())


def retried(action: Callable[[], object], attempts: int = 2) -> None:
    """Run an action, and again if it fails."""
    for attempt in range(attempts):
        try:
            action()
            break
        except Exception:
            if attempt == attempts - 1:
                raise


def run_stage(spark: SparkSession, root: str, name: str, action: Callable[[], None], attempts: int = 2) -> None:
    """Run a stage unless a previous run finished it; retry a failure, then mark it finished."""
    marker = zone_path(root, "_stages", name)
    if path_exists(spark, marker):
        return
    retried(action, attempts)
    spark.createDataFrame([(name,)], "stage string").write.mode("overwrite").parquet(marker)


def daily_mart_refresh(
    spark: SparkSession, feeds: dict[str, str], root: str, run_date: str | None = None
) -> DataFrame:
    """Check inputs, load the clean zone, rebuild dimensions and facts, write the three bundles.

    Returns one row per table written (zone, name, rows) as it was right after the run, or no
    rows when an input feed is missing.  A run takes only feed files that no run has taken yet,
    and builds everything else from all taken so far.  Each stage starts after the previous one
    finished; the conform and report stages replace their tables, and the reports of other run
    dates stay.  Repeating a finished run without new files changes nothing.
    """
    if not feeds_present(spark, feeds):
        return spark.createDataFrame([], "zone string, name string, rows bigint")
    day = run_date or dt.date.today().isoformat()
    for feed, path in feeds.items():
        retried(lambda feed=feed, path=path: take_feed_files(spark, feed, feed_files(spark, path), root, day))
    # Later runs add loads, and a run done over keeps to its own.
    loads = [load for feed in feeds for load in loads_until(spark, zone_path(root, "_ledger", feed), day)]
    run = f"{day}/{hashlib.sha256(' '.join(loads).encode()).hexdigest()[:16]}"

    def conform_dims() -> None:
        write_dimensions(build_dimensions(read_clean_receipts(spark, root)), root)

    def star() -> None:
        stage_star(spark, read_clean_receipts(spark, root), root, read_dimensions(spark, root))

    def conform_all_facts() -> None:
        # The star holds the distinct lines with their ids, so the sales fact only repeats them.
        dims, sales = read_dimensions(spark, root), read_star(spark, root).fact_sales
        facts = build_facts(
            read_clean_receipts(spark, root), read_clean_inventory(spark, root), read_clean_targets(spark, root), dims, sales
        )
        for name, df in facts:
            replace_table(df, zone_path(root, "conform", name))

    run_stage(spark, root, f"{run}/conform_dimensions", conform_dims)
    run_stage(spark, root, f"{run}/star", star)
    run_stage(spark, root, f"{run}/conform_facts", conform_all_facts)

    def bundle(report: str) -> Callable[[], None]:
        def go() -> None:
            export_bundle(spark, read_star(spark, root), report, root, day).count()
        return go

    for report in REPORTS:
        run_stage(spark, root, f"{run}/report_{report}", bundle(report))

    counts = zone_path(root, "_runs", run)
    run_stage(spark, root, f"{run}/counts", lambda: replace_table(table_counts(spark, root, day).coalesce(1), counts))
    return spark.read.parquet(counts)


def table_counts(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Rows of every table of the clean and conform zones and of every report sheet of a run date."""
    tables = [
        ("clean", "receipts", read_clean_receipts(spark, root)),
        ("clean", "inventory", read_clean_inventory(spark, root)),
        ("clean", "targets", read_clean_targets(spark, root)),
    ]
    tables += [("conform", name, spark.read.parquet(zone_path(root, "conform", name))) for name in [*DIMENSION_NAMES, *FACT_IDS]]
    sheets = spark.read.options(header=True, multiLine=True, escape='"')
    for report, names in REPORT_SHEETS.items():
        folder = report_folder(root, f"{report}_report", day)
        tables += [("report", name, sheets.csv(f"{folder}/{name}")) for name in names]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(zone).alias("zone"), F.lit(name).alias("name"), "rows")
        for zone, name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


# --- DuckDB statements of the clean and conformed tables, over the raw tables ---------------

CLEAN_RECEIPTS_SQL = "SELECT " + ", ".join(
    "transactiondate AS date" if c == "date" else c for c in schemas.CLEAN_RECEIPT_COLUMNS
) + " FROM receipt_lines"
CLEAN_INVENTORY_SQL = "SELECT *, transactiondate AS date FROM pastry_stock"
CLEAN_TARGETS_SQL = "SELECT * FROM outlet_goals"
DIM_STAFF_SQL = with_star("SELECT * FROM dim_staff")
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_OUTLET_SQL = with_star("SELECT * FROM dim_outlet")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
FACT_SALES_SQL = with_star("SELECT * FROM fact_sales")


def _key_sql(parts: list[str]) -> str:
    return "concat_ws('~', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), '<null>')" for p in parts) + ")"


_GOAL_PARTS = ["g.salesoutletno", "g.monthyear", "g.beans", "g.beverage", "g.food", "g.merchendise", "g.totalgoal"]

FACT_CTES = STAR_CTES.strip() + f""",
goals AS (
    SELECT *, string_split(monthyear, ' ')[1] AS mname,
        CASE WHEN len(string_split(monthyear, ' ')) >= 2 THEN string_split(monthyear, ' ')[2] END AS year_
    FROM (SELECT DISTINCT * FROM outlet_goals)
),
fact_sales_target AS (
    SELECT o.salesoutlet_id, g.monthyear, d.month_id, g.year_ AS year, g.beans, g.beverage, g.food, g.merchendise,
        g.totalgoal, {_key_sql(_GOAL_PARTS)} || '~' || coalesce(strftime(d.date, '%Y-%m-%d'), '<null>') AS salestargetno,
        md5({_key_sql(_GOAL_PARTS)} || '~' || coalesce(strftime(d.date, '%Y-%m-%d'), '<null>')) AS sales_target_id
    FROM goals g
    LEFT JOIN (SELECT monthname, date, month_id FROM dim_date) d ON g.mname = d.monthname
    LEFT JOIN (SELECT salesoutletno, salesoutlet_id FROM dim_outlet) o ON g.salesoutletno = o.salesoutletno
),
months AS (
    SELECT DISTINCT monthname, CAST(year AS VARCHAR) AS y FROM dim_date WHERE monthname IS NOT NULL AND year IS NOT NULL
),
fact_sales_target_one_per_month AS (
    SELECT o.salesoutlet_id, g.monthyear, CASE WHEN m.monthname IS NOT NULL THEN md5(m.monthname) END AS month_id,
        g.year_ AS year, g.beans, g.beverage, g.food, g.merchendise, g.totalgoal,
        {_key_sql(_GOAL_PARTS)} AS salestargetno, md5({_key_sql(_GOAL_PARTS)}) AS sales_target_id
    FROM goals g
    LEFT JOIN months m ON g.mname = m.monthname AND g.year_ = m.y
    LEFT JOIN (SELECT salesoutletno, salesoutlet_id FROM dim_outlet) o ON g.salesoutletno = o.salesoutletno
),
stock AS (
    SELECT *, {_key_sql(["salesoutletno", "productno", "stoctquantity", "soldquantity", "waste", "wastepercentage",
                        "strftime(transactiondate, '%Y-%m-%d')"])} AS inventoryno
    FROM (SELECT DISTINCT * FROM pastry_stock)
),
fact_inventory AS (
    SELECT o.salesoutlet_id, p.product_id, s.stoctquantity, s.soldquantity, s.waste, s.wastepercentage, d.date_id,
        s.inventoryno, md5(s.inventoryno) AS inventory_id
    FROM stock s
    LEFT JOIN (SELECT productno, product_id FROM dim_product) p ON s.productno = p.productno
    LEFT JOIN (SELECT date, date_id FROM dim_date) d ON s.transactiondate = d.date
    LEFT JOIN (SELECT salesoutletno, salesoutlet_id FROM dim_outlet) o ON s.salesoutletno = o.salesoutletno
)
"""

FACT_SALES_TARGET_SQL = f"WITH {FACT_CTES} SELECT * FROM fact_sales_target"
FACT_SALES_TARGET_ONE_PER_MONTH_SQL = f"WITH {FACT_CTES} SELECT * FROM fact_sales_target_one_per_month"
FACT_INVENTORY_SQL = f"WITH {FACT_CTES} SELECT * FROM fact_inventory"

CONFORM_DIMENSIONS_SQL = with_star("""
SELECT 'dim_staff' AS dimension, COUNT(*) AS rows, COUNT(DISTINCT staff_id) AS distinct_ids FROM dim_staff
UNION ALL SELECT 'dim_customer', COUNT(*), COUNT(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'dim_product', COUNT(*), COUNT(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'dim_outlet', COUNT(*), COUNT(DISTINCT salesoutlet_id) FROM dim_outlet
UNION ALL SELECT 'dim_date', COUNT(*), COUNT(DISTINCT date_id) FROM dim_date
""")

CONFORM_FACTS_SQL = f"""WITH {FACT_CTES}
SELECT 'fact_sales' AS fact, COUNT(*) AS rows,
    COUNT(CASE WHEN date_id IS NULL OR salesoutlet_id IS NULL OR staff_id IS NULL OR customer_id IS NULL
        OR product_id IS NULL THEN 1 END) AS unmatched FROM fact_sales
UNION ALL SELECT 'fact_sales_target', COUNT(*),
    COUNT(CASE WHEN salesoutlet_id IS NULL OR month_id IS NULL THEN 1 END) FROM fact_sales_target
UNION ALL SELECT 'fact_inventory', COUNT(*),
    COUNT(CASE WHEN salesoutlet_id IS NULL OR product_id IS NULL OR date_id IS NULL THEN 1 END) FROM fact_inventory
"""

DIMENSION_KEY_VERSIONS_SQL = with_star("""
SELECT 'dim_staff' AS dimension, staffno AS natural_key, COUNT(*) AS versions FROM dim_staff
    WHERE staffno IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL SELECT 'dim_customer', customerno, COUNT(*) FROM dim_customer
    WHERE customerno IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL SELECT 'dim_product', productno, COUNT(*) FROM dim_product
    WHERE productno IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL SELECT 'dim_outlet', salesoutletno, COUNT(*) FROM dim_outlet
    WHERE salesoutletno IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL SELECT 'dim_date', strftime(date, '%Y-%m-%d'), COUNT(*) FROM dim_date
    WHERE date IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
""")

CHECK_FEED_ARRIVAL_SQL = """
WITH trading AS (
    SELECT DISTINCT salesoutletno, transactiondate AS day FROM receipt_lines
    WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL
),
expected AS (
    SELECT 'landing/' || feed || '/' || strftime(day, '%Y-%m-%d') || '/outlet-' || salesoutletno || '.csv' AS key,
        feed, day, salesoutletno
    FROM trading, (VALUES ('sales_reciept'), ('pastry_inventory')) f(feed)
)
SELECT * FROM expected WHERE key NOT IN (SELECT key FROM landed_files WHERE key IS NOT NULL)
"""
