"""Report jobs over a folder of raw tables.

Each ``*_job(spark, tables_dir)`` reads the raw Parquet tables under
``tables_dir`` (``receipt_lines.parquet``, ``pastry_stock.parquet``,
``outlet_goals.parquet``, ``landed_files.parquet``), builds what it needs
lazily and returns the result DataFrame.  Nothing is collected: the caller
decides whether to show, write or count it.  Jobs that write tables (clean
zone, conformed tables, report sheets, quarantines) write under a fresh
folder in the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastmart import schemas
from roastmart.operators.checks import split_by_reasons
from roastmart.operators.conform import (
    Star,
    build_dimensions,
    build_star,
    clean_inventory,
    clean_receipts,
    clean_targets,
    fact_inventory,
    fact_sales,
    fact_sales_target,
    star_from_receipts,
)
from roastmart.plans import baskets, customers, employees, inventory, mart, models, outlets, privacy, quality, sales
from roastmart.session import new_run_root
from roastmart.sources import landing
from roastmart.sources.feeds import INVENTORY, LANDING, RECEIPTS, TARGETS, read_table
from roastmart.sources.sinks import replace_table


def receipts_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star built lazily from the raw receipt lines."""
    return star_from_receipts(read_table(spark, tables_dir, RECEIPTS))


def sales_by_daypart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_daypart(receipts_star(spark, tables_dir))


def rolling_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_by_category(receipts_star(spark, tables_dir))


def rolling_by_category_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_by_category(receipts_star(spark, tables_dir), calendar=True)


def rolling_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_by_group(receipts_star(spark, tables_dir))


def rolling_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_by_type(receipts_star(spark, tables_dir))


def rolling_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_by_product(receipts_star(spark, tables_dir))


def units_by_pack_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.units_by_pack_size(receipts_star(spark, tables_dir))


def non_core_by_daypart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.non_core_by_daypart(receipts_star(spark, tables_dir))


def non_core_daily_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.non_core_daily_share(receipts_star(spark, tables_dir))


def non_core_share_of_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.non_core_daily_share(receipts_star(spark, tables_dir), of_all=True)


def daily_product_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_product_margin(receipts_star(spark, tables_dir))


def daily_product_margin_per_unit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_product_margin(receipts_star(spark, tables_dir), per_unit=True)


def customer_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_age(receipts_star(spark, tables_dir))


def customer_age_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_age_groups(receipts_star(spark, tables_dir))


def customer_age_groups_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_age_groups_corrected(receipts_star(spark, tables_dir))


def registered_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.registered_transactions(receipts_star(spark, tables_dir))


def loyalty_card_holders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.loyalty_card_holders(receipts_star(spark, tables_dir))


def transactions_by_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.transactions_by_card(receipts_star(spark, tables_dir))


def units_by_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.units_by_card(receipts_star(spark, tables_dir))


def purchases_by_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchases_by_gender(receipts_star(spark, tables_dir))


def purchases_by_age_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchases_by_age_group(receipts_star(spark, tables_dir))


def promo_purchases_by_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.promo_purchases_by_gender(receipts_star(spark, tables_dir))


def purchases_by_gender_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchases_by_gender_category(receipts_star(spark, tables_dir))


def purchases_by_age_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.purchases_by_age_category(receipts_star(spark, tables_dir))


def employee_revenue_per_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_revenue_per_line(receipts_star(spark, tables_dir))


def employee_revenue_per_line_match_outlet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_revenue_per_line(receipts_star(spark, tables_dir), match_outlet=True)


def employee_add_on_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_add_on_ratio(receipts_star(spark, tables_dir))


# --- clean zone, dimensions and facts: written under a fresh root, read back --------------

def _root(spark: SparkSession, label: str) -> str:
    return new_run_root(spark, label)


def clean_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "clean-receipts")
    mart.write_clean_receipts(read_table(spark, tables_dir, RECEIPTS), root)
    return mart.read_clean_receipts(spark, root)


def clean_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "clean-inventory")
    mart.write_clean_inventory(read_table(spark, tables_dir, INVENTORY), root)
    return mart.read_clean_inventory(spark, root)


def clean_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "clean-targets")
    mart.write_clean_targets(read_table(spark, tables_dir, TARGETS), root)
    return mart.read_clean_targets(spark, root)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_receipts(read_table(spark, tables_dir, RECEIPTS))


def _dimension_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = _root(spark, name)
    dims = build_dimensions(_clean(spark, tables_dir))
    table = dict(dims.items())[name]
    path = mart.zone_path(root, "conform", name)
    replace_table(table, path)
    return spark.read.parquet(path)


def dim_staff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_job(spark, tables_dir, "dim_staff")


def dim_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_job(spark, tables_dir, "dim_customer")


def dim_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_job(spark, tables_dir, "dim_product")


def dim_outlet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_job(spark, tables_dir, "dim_outlet")


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension_job(spark, tables_dir, "dim_date")


def _staged_dimensions(spark: SparkSession, tables_dir: str, root: str):
    mart.write_dimensions(build_dimensions(_clean(spark, tables_dir)), root)
    return mart.read_dimensions(spark, root)


def _fact_job(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    root = _root(spark, name)
    dims = _staged_dimensions(spark, tables_dir, root)
    path = mart.zone_path(root, "conform", name)
    replace_table(build(dims), path)
    return spark.read.parquet(path)


def fact_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return _fact_job(
        spark, tables_dir, "fact_sales",
        lambda dims: fact_sales(clean, dims),
    )


def fact_sales_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    goals = read_table(spark, tables_dir, TARGETS)
    return _fact_job(spark, tables_dir, "fact_sales_target", lambda dims: fact_sales_target(goals, dims))


def fact_sales_target_one_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    goals = read_table(spark, tables_dir, TARGETS)
    return _fact_job(
        spark, tables_dir, "fact_sales_target", lambda dims: fact_sales_target(goals, dims, one_per_month=True)
    )


def fact_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stock = read_table(spark, tables_dir, INVENTORY)
    return _fact_job(spark, tables_dir, "fact_inventory", lambda dims: fact_inventory(stock, dims))


def conform_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "conform-dimensions")
    mart.write_clean_receipts(read_table(spark, tables_dir, RECEIPTS), root)
    return mart.conform_dimensions(spark, mart.read_clean_receipts(spark, root), root)


def conform_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "conform-facts")
    mart.write_clean_receipts(read_table(spark, tables_dir, RECEIPTS), root)
    mart.write_clean_inventory(read_table(spark, tables_dir, INVENTORY), root)
    mart.write_clean_targets(read_table(spark, tables_dir, TARGETS), root)
    clean = mart.read_clean_receipts(spark, root)
    mart.write_dimensions(build_dimensions(clean), root)
    dims = mart.read_dimensions(spark, root)
    return mart.conform_facts(
        spark, clean, mart.read_clean_inventory(spark, root), mart.read_clean_targets(spark, root), dims, root
    )


def _bundle_job(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    root = _root(spark, f"{report}-report")
    star = mart.stage_star(spark, _clean(spark, tables_dir), root)
    return mart.export_bundle(spark, star, report, root)


def sales_report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bundle_job(spark, tables_dir, "sales")


def customer_report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bundle_job(spark, tables_dir, "customer")


def employee_report_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bundle_job(spark, tables_dir, "employee")


# --- analytics over raw receipt rows ---------------------------------------------------------

def daily_outlet_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.daily_outlet_revenue(read_table(spark, tables_dir, RECEIPTS))


def basket_size_by_outlet_daypart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.basket_size_by_outlet_daypart(read_table(spark, tables_dir, RECEIPTS))


def top_products_by_outlet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.top_products_by_outlet(read_table(spark, tables_dir, RECEIPTS))


def outlet_month_category_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.outlet_month_category_mix(read_table(spark, tables_dir, RECEIPTS))


def customer_repeat_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.customer_repeat_visits(read_table(spark, tables_dir, RECEIPTS))


def target_attainment_by_outlet_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.target_attainment_by_outlet_month(
        read_table(spark, tables_dir, RECEIPTS), read_table(spark, tables_dir, TARGETS)
    )


def approx_distinct_customers_by_outlet_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.approx_distinct_customers_by_outlet_month(read_table(spark, tables_dir, RECEIPTS))


def approx_basket_value_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.approx_basket_value_quantiles(read_table(spark, tables_dir, RECEIPTS))


# --- inventory and data quality --------------------------------------------------------------

def pastry_waste_by_outlet_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.pastry_waste_by_outlet_product(read_table(spark, tables_dir, INVENTORY))


def inventory_sales_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.inventory_sales_reconciliation(
        read_table(spark, tables_dir, INVENTORY), read_table(spark, tables_dir, RECEIPTS)
    )


def unmatched_inventory_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_inventory_keys(
        read_table(spark, tables_dir, INVENTORY), read_table(spark, tables_dir, RECEIPTS)
    )


def duplicate_receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_receipt_lines(read_table(spark, tables_dir, RECEIPTS))


def dimension_key_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dimension_key_versions(build_dimensions(_clean(spark, tables_dir)))


def _quarantine_job(spark: SparkSession, tables_dir: str, table: str, check, write_clean, out_columns):
    """Write valid rows to the clean zone and rejected rows to a quarantine table; return the quarantine."""
    root = _root(spark, f"validate-{table}")
    valid, rejected = split_by_reasons(check(read_table(spark, tables_dir, table)))
    write_clean(valid, root)
    path = mart.zone_path(root, "quarantine", table)
    replace_table(rejected, path)
    return spark.read.parquet(path).select(*out_columns)


def validate_receipt_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine_job(
        spark, tables_dir, RECEIPTS, quality.check_receipt_lines, mart.write_clean_receipts,
        ["transactionno", "transactiondate", "transactiontime", "productno", "reasons"],
    )


def validate_inventory_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine_job(
        spark, tables_dir, INVENTORY, quality.check_inventory_rows, mart.write_clean_inventory,
        ["salesoutletno", "productno", "transactiondate", "reasons"],
    )


def validate_target_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantine_job(
        spark, tables_dir, TARGETS, quality.check_target_rows, mart.write_clean_targets,
        ["salesoutletno", "monthyear", "reasons"],
    )


def check_feed_arrival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    expected = landing.expected_uploads(read_table(spark, tables_dir, RECEIPTS))
    return landing.missing_uploads(expected, read_table(spark, tables_dir, LANDING))


def sales_fact_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return quality.sales_fact_audit(clean, build_star(clean))


def resolve_customer_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privacy.resolve_customer_identities(read_table(spark, tables_dir, RECEIPTS))


def erase_inactive_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after customers who stopped buying were erased from both zones."""
    root = _root(spark, "erase-inactive-customers")
    mart.write_clean_receipts(read_table(spark, tables_dir, RECEIPTS), root)
    return privacy.erase_inactive_customers(spark, root)


def outlet_staffing_by_daypart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlets.outlet_staffing_by_daypart(read_table(spark, tables_dir, RECEIPTS))


def products_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(read_table(spark, tables_dir, RECEIPTS))


def customer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.customer_cohort_retention(read_table(spark, tables_dir, RECEIPTS))


def query_conformed_tables_job(spark: SparkSession, tables_dir: str, statement: str = mart.WASTE_BY_NEIGHBOURHOOD) -> DataFrame:
    """Any SELECT statement over the conformed tables; by default bakery waste per neighbourhood and month."""
    clean = _clean(spark, tables_dir)
    dims = build_dimensions(clean)
    facts = mart.build_facts(
        clean, clean_inventory(read_table(spark, tables_dir, INVENTORY)), clean_targets(read_table(spark, tables_dir, TARGETS)), dims
    )
    return mart.query_conformed_tables(spark, dict([*dims.items(), *facts]), statement)


# --- models -----------------------------------------------------------------------------------

def pastry_waste_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.pastry_waste_model(read_table(spark, tables_dir, INVENTORY))


def monthly_units_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_units_forecast(read_table(spark, tables_dir, RECEIPTS))


def customer_segment_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segment_clusters(read_table(spark, tables_dir, RECEIPTS))
