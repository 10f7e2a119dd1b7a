"""CSV feeds with different headers, the clean zone, report sheets, the daily refresh and SQL over the star."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roastmart import jobs, schemas
from roastmart.operators.conform import MULTIPLICITY, expand_multiplicity, strict_int
from roastmart.plans import mart, sales
from roastmart.plans.customers import customer_age
from roastmart.sources import feeds
from roastmart.sources.feeds import RECEIPTS, discover_schema, read_feed, read_receipt_feed, read_table
from roastmart.sources.landing import DAY_PATTERN
from roastmart.sources.sinks import export_report


def write_csv(df, path, names=None):
    """One CSV file with its own header in a folder."""
    renamed = df.toDF(*names) if names else df
    renamed.coalesce(1).write.mode("append").options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


@pytest.fixture(scope="module")
def receipts(spark, sf0001):
    return read_table(spark, sf0001, RECEIPTS).limit(300)


def test_each_file_binds_by_its_own_header(spark, tmp_path):
    fields = schemas.TARGET_FIELDS
    names = [n for n, _ in fields]
    rows = [("1", "April 2024", 1, 2, 3, 4, 10), ("2", "May 2024", 5, 6, 7, 8, 26)]
    table = spark.createDataFrame(rows, schemas.struct_of(fields))
    write_csv(table.where("salesoutletno = '1'"), str(tmp_path))
    turned = table.where("salesoutletno = '2'").select(*names[::-1])
    write_csv(turned, str(tmp_path), [n.upper() for n in names[::-1]])
    write_csv(table.where("salesoutletno = '1'").select("salesoutletno", "monthyear", "food", "beans", "totalgoal"), str(tmp_path))
    found = sorted(map(tuple, read_feed(spark, str(tmp_path), fields).collect()), key=str)
    assert found == sorted([*rows, ("1", "April 2024", 1, None, 3, None, 10)], key=str)


def test_extra_columns_may_stand_anywhere(spark, tmp_path):
    fields = schemas.TARGET_FIELDS
    names = [n for n, _ in fields]
    rows = [(str(i), "April 2024", i, 2, 3, 4, 10) for i in range(4)]
    table = spark.createDataFrame(rows, schemas.struct_of(fields))
    extra = [F.lit(f"x{i}").alias(f"extra {i}") for i in range(40)]
    for i, columns in enumerate([names, ["export", *names], [*extra, *names[::-1]], ["export", *names[::-1], "export"]]):
        write_csv(table.where(F.col("salesoutletno") == str(i)).withColumn("export", F.lit(7)).select(*columns), f"{tmp_path}/{i}")
        assert list(map(tuple, read_feed(spark, f"{tmp_path}/{i}", fields).collect())) == [rows[i]]
    assert sorted(map(tuple, read_feed(spark, f"{tmp_path}/*", fields).collect())) == rows


def test_a_file_without_a_header_is_an_error(spark, tmp_path):
    table = spark.createDataFrame([("1", "April 2024", 1, 2, 3, 4, 10)], schemas.struct_of(schemas.TARGET_FIELDS))
    write_csv(table, str(tmp_path))
    table.coalesce(1).write.mode("append").csv(str(tmp_path))
    with pytest.raises(ValueError, match="no header row"):
        read_feed(spark, str(tmp_path), schemas.TARGET_FIELDS)


def test_feed_values_survive(spark, receipts, tmp_path):
    write_csv(receipts, str(tmp_path))
    read = read_receipt_feed(spark, str(tmp_path))
    assert read.count() == receipts.count() and read.columns == schemas.RECEIPT_COLUMNS
    assert read.agg(F.sum("saleamount")).first() == receipts.agg(F.sum("saleamount")).first()


def test_empty_feeds_read_back(spark, tmp_path):
    root = str(tmp_path)
    mart.write_clean_receipts(spark.createDataFrame([], schemas.struct_of(schemas.RECEIPT_FIELDS)), root)
    mart.write_clean_inventory(spark.createDataFrame([], schemas.INVENTORY_SCHEMA), root)
    assert mart.read_clean_receipts(spark, root).count() == mart.read_clean_inventory(spark, root).count() == 0


def test_appending_twice_doubles_the_clean_zone(spark, receipts, tmp_path):
    for _ in range(2):
        mart.write_clean_receipts(receipts, str(tmp_path))
    assert mart.read_clean_receipts(spark, str(tmp_path)).count() == 2 * receipts.count()
    found = discover_schema(spark, mart.zone_path(str(tmp_path), "clean", "receipts"), "parquet")
    assert [r.column for r in found.where("is_partition").collect()] == ["date"]


def test_sheets_keep_spaces(spark, tmp_path):
    report = spark.createDataFrame([("Coffee ", 1), ("Coffee", 2), (" Tea", 3)], "category string, n int")
    assert export_report(spark, [("mix", report)], str(tmp_path), "sales_report", "2025-01-31").first().rows == 3
    read = spark.read.option("header", True).csv(f"{tmp_path}/reports31-01-2025/sales_report/mix")
    assert {r.category for r in read.collect()} == {"Coffee ", "Coffee", " Tea"}


def test_refresh_runs_on_two_dates_and_resumes(spark, sf0001, tmp_path):
    feeds = {}
    for feed, table in (("receipts", "receipt_lines"), ("inventory", "pastry_stock"), ("targets", "outlet_goals")):
        feeds[feed] = f"{tmp_path}/raw/{feed}"
        write_csv(read_table(spark, sf0001, table).limit(200), feeds[feed])
    root = f"{tmp_path}/mart"
    first = {(r.zone, r.name): r.rows for r in mart.daily_mart_refresh(spark, feeds, root, "2025-01-30").collect()}
    again = {(r.zone, r.name): r.rows for r in mart.daily_mart_refresh(spark, feeds, root, "2025-01-30").collect()}
    second = {(r.zone, r.name): r.rows for r in mart.daily_mart_refresh(spark, feeds, root, "2025-01-31").collect()}
    assert first == again == second and first["clean", "receipts"] == 200
    reports = [f"{root}/reports{day}/sales_report" for day in ("30-01-2025", "31-01-2025")]
    assert all(os.path.isdir(r) for r in reports)

    # A new file counts from the next run on, and a run done over keeps its own tables.
    write_csv(read_table(spark, sf0001, "receipt_lines").where("transactiondate > '2025-06-01'").limit(50), feeds["receipts"])
    third = {(r.zone, r.name): r.rows for r in mart.daily_mart_refresh(spark, feeds, root, "2025-02-01").collect()}
    assert third["clean", "receipts"] == 250 and third["clean", "targets"] == first["clean", "targets"]
    again = {(r.zone, r.name): r.rows for r in mart.daily_mart_refresh(spark, feeds, root, "2025-01-31").collect()}
    assert again == second and mart.read_clean_receipts(spark, root).count() == 250


def test_large_multiplicities_are_dealt_to_many_tasks(spark):
    compact = spark.createDataFrame([("a", 9000), ("b", 1), ("c", 999)], f"line string, {MULTIPLICITY} long").coalesce(1)
    rows = expand_multiplicity(compact, ["line"], rows_per_task=1000)
    assert {r.line: r["count"] for r in rows.groupBy("line").count().collect()} == {"a": 9000, "b": 1, "c": 999}
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2000


def test_lines_with_few_repeats_are_not_moved(spark):
    compact = spark.range(1000).withColumn(MULTIPLICITY, 1 + F.col("id") % 3).coalesce(1)
    rows = expand_multiplicity(compact, ["id"], rows_per_task=100)
    assert rows.count() == 1999 and rows.select(F.spark_partition_id()).distinct().count() == 1


def test_ids_are_made_after_lines_are_dealt(spark):
    compact = spark.createDataFrame([("a", 3500), ("b", 1)], f"line string, {MULTIPLICITY} long")
    dealt = []

    def finish(lines):
        dealt.append(lines.count())
        return lines.withColumn("id", F.md5("line"))

    rows = expand_multiplicity(compact, ["id"], rows_per_task=1000, finish=finish)
    assert dealt == [71]
    assert sorted(r["count"] for r in rows.groupBy("id").count().collect()) == [1, 3500]


def test_files_are_read_at_the_width_of_their_header(spark, receipts, tmp_path, monkeypatch):
    write_csv(receipts, str(tmp_path))
    widths = []
    cells = feeds.text_cells

    def recorded(spark, path, width, header):
        widths.extend([width] if header else [])
        return cells(spark, path, width, header)

    monkeypatch.setattr(feeds, "text_cells", recorded)
    assert read_receipt_feed(spark, str(tmp_path)).count() == receipts.count()
    assert widths == [len(receipts.columns)]


def test_a_late_value_tells_the_type_of_a_column(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "FIRST_ROWS", 2)
    write_csv(spark.createDataFrame([(1, None, None)] * 5 + [(2, "word", None)], "a int, b string, c string"), str(tmp_path))
    table = spark.read.option("header", True).csv(str(tmp_path))
    assert feeds.without_values(table, feeds.without_values(table.limit(2), ["a", "b", "c"])) == ["c"]
    assert [(r.column, r.type) for r in discover_schema(spark, str(tmp_path), "csv").collect()] == [("a", "int"), ("b", "string"), ("c", "string")]


def test_valid_rows_reach_the_clean_zone(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "_root", lambda *_: str(tmp_path))
    rejected = jobs.validate_receipt_lines_job(spark, sf0001).count()
    total = read_table(spark, sf0001, RECEIPTS).count()
    assert rejected and mart.read_clean_receipts(spark, str(tmp_path)).count() == total - rejected


def test_line_breaks_are_no_part_of_exact_forms(spark):
    row = spark.createDataFrame([("1990\n", "2025-01-01\n")], "year string, day string")
    assert row.select(strict_int(F.col("year")), F.col("day").rlike(DAY_PATTERN)).first()[:] == (None, False)


def test_extreme_birth_year_does_not_stop_the_age_report(spark, receipts):
    odd = receipts.withColumn("birthyear", F.lit("-2147483640"))
    assert customer_age(jobs.star_from_receipts(odd)).where("age is null").count() == 1


def test_sql_over_the_conformed_tables(spark, sf0001):
    statement = "SELECT SUM(quantity) AS units, COUNT(*) AS n FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id"
    found = jobs.query_conformed_tables_job(spark, sf0001, statement).first()
    report = sales.rolling_by_category(jobs.receipts_star(spark, sf0001))
    assert found.n >= read_table(spark, sf0001, RECEIPTS).distinct().count() * 0.9
    assert report.count() and jobs.query_conformed_tables_job(spark, sf0001).columns == ["neighbourhood", "year", "monthno", "stock_rows", "wasted"]


def test_types_follow_column_names_in_every_file(spark, tmp_path):
    """The files are made up: other orders and capitals, a wider number, a column without values."""
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.csv").write_text("id,day,note\n1,2024-01-02,\n")
    (feed / "b.csv").write_text("DAY,Note,ID,price\n2024-02-03,,5000000000,1.5\n")
    (feed / "c.csv").write_text("day,id,note\n2024-02-03,7,12\n")
    found = {r["column"]: r["type"] for r in discover_schema(spark, str(feed), "csv").collect()}
    assert found == {"id": "bigint", "day": "date", "note": "int", "price": "double"}
