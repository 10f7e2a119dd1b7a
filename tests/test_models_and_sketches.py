"""Held-out accuracy of the models and error bounds of the sketches, against exact DuckDB answers."""

from __future__ import annotations

import os

import pytest

from roastmart import jobs
from tests.conftest import data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_waste_model_beats_item_mean(spark, tables):
    pred = jobs.pastry_waste_model_job(spark, tables).toPandas()
    con = duck(tables)
    con.register("pred", pred)
    base, model, n = con.execute("""
        WITH r AS (SELECT DISTINCT * FROM pastry_stock WHERE transactiondate IS NOT NULL AND waste IS NOT NULL),
        tr AS (SELECT * FROM r WHERE transactiondate < DATE '2025-07-01'),
        te AS (SELECT * FROM r WHERE transactiondate >= DATE '2025-07-01'),
        m AS (SELECT salesoutletno, productno, avg(waste) m FROM tr GROUP BY 1, 2),
        g AS (SELECT avg(waste) g FROM tr),
        p AS (SELECT DISTINCT salesoutletno, productno, transactiondate, predicted_waste FROM pred)
        SELECT avg(abs(te.waste - coalesce(m.m, g.g))), avg(abs(te.waste - p.predicted_waste)), count(*)
        FROM te LEFT JOIN m USING (salesoutletno, productno), g
        JOIN p ON te.salesoutletno = p.salesoutletno AND te.productno = p.productno
            AND te.transactiondate = p.transactiondate
    """).fetchall()[0]
    assert n == len(pred)
    assert (pred["predicted_waste"] >= 0).all()
    assert model <= 0.95 * base, (model, base)


def test_forecast_beats_seasonal_guess(spark, tables):
    pred = jobs.monthly_units_forecast_job(spark, tables).toPandas()
    con = duck(tables)
    con.register("pred", pred)
    base, model, n = con.execute("""
        WITH a AS (SELECT salesoutletno, productgroup, year(transactiondate) AS y, month(transactiondate) AS m,
                SUM(quantity) AS u
            FROM (SELECT DISTINCT * FROM receipt_lines)
            WHERE salesoutletno IS NOT NULL AND productgroup IS NOT NULL AND transactiondate IS NOT NULL
            GROUP BY 1, 2, 3, 4)
        SELECT avg(abs(coalesce(act.u, 0) - coalesce(s.u, 0))), avg(abs(coalesce(act.u, 0) - p.forecast_units)),
            count(*)
        FROM pred p
        LEFT JOIN a act ON act.salesoutletno = p.salesoutletno AND act.productgroup = p.productgroup
            AND act.y = p.year AND act.m = p.month
        LEFT JOIN a s ON s.salesoutletno = p.salesoutletno AND s.productgroup = p.productgroup
            AND s.y = p.year - 1 AND s.m = p.month
    """).fetchall()[0]
    expected = con.execute("""
        SELECT 3 * COUNT(*) FROM (SELECT DISTINCT salesoutletno, productgroup FROM receipt_lines
        WHERE salesoutletno IS NOT NULL AND productgroup IS NOT NULL AND transactiondate >= DATE '2025-01-01'
            AND transactiondate < DATE '2025-10-01')
    """).fetchall()[0][0]
    assert n == expected
    assert model <= 0.95 * base, (model, base)


def test_distinct_customer_estimates_within_ten_percent(spark, tables):
    est = jobs.approx_distinct_customers_by_outlet_month_job(spark, tables).toPandas()
    con = duck(tables)
    con.register("est", est)
    rows = con.execute("""
        WITH exact AS (
            SELECT salesoutletno, year(transactiondate) AS year, month(transactiondate) AS month,
                COUNT(DISTINCT CASE WHEN customerno IS NOT NULL AND customerno <> '0' AND customerno <> 'NULL'
                    THEN customerno END) AS n
            FROM receipt_lines WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL GROUP BY 1, 2, 3)
        SELECT e.n, x.customers FROM exact e LEFT JOIN est x USING (salesoutletno, year, month)
    """).fetchall()
    assert len(rows) == len(est)
    for exact, estimate in rows:
        assert estimate is not None
        assert abs(estimate - exact) <= 0.1 * exact, (exact, estimate)


def test_basket_quantiles_within_rank_error(spark, tables):
    est = jobs.approx_basket_value_quantiles_job(spark, tables).collect()
    con = duck(tables)
    values = con.execute("""
        SELECT salesoutletno, list(v ORDER BY v) FROM (
            SELECT salesoutletno, transactionno, CAST(SUM(saleamount) AS DOUBLE) AS v
            FROM (SELECT DISTINCT * FROM receipt_lines)
            WHERE transactionno IS NOT NULL AND salesoutletno IS NOT NULL GROUP BY 1, 2) WHERE v IS NOT NULL GROUP BY 1
    """).fetchall()
    by_outlet = dict(values)
    assert {r.salesoutletno for r in est} == set(by_outlet)
    for r in est:
        sorted_values = by_outlet[r.salesoutletno]
        n = len(sorted_values)
        assert r.receipts == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
            assert ranks, got
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_segments_cover_every_registered_customer(spark, tables):
    seg = jobs.customer_segment_clusters_job(spark, tables)
    con = duck(tables)
    expected = con.execute("""
        SELECT COUNT(DISTINCT customerno) FROM receipt_lines
        WHERE customerno IS NOT NULL AND customerno <> '0' AND customerno <> 'NULL'
    """).fetchall()[0][0]
    rows = seg.select("customerno", "segment").collect()
    assert len(rows) == expected == len({r.customerno for r in rows})
    assert {r.segment for r in rows} <= set(range(4))
