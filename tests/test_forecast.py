"""The revenue forecast beats repeating last year, on months it has not seen."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from compare import data_dir, duckdb_rows
from encore.plans import reports

MONTHLY = """
SELECT LOWER(billing_country), CAST(DATE_TRUNC('month', invoice_date) AS DATE), SUM(total) FROM invoice GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_year(spark, folder):
    rows = reports.country_revenue_forecast(spark, data_dir(folder)).collect()
    revenue = defaultdict(Decimal, {(c, m): r for c, m, r in duckdb_rows(data_dir(folder), MONTHLY)[1]})
    tested = [r for r in rows if r.actual_revenue is not None]
    assert len(rows) == 2 * len(tested) == 24 * len({r.billing_country for r in rows})
    assert all(r.actual_revenue == revenue[r.billing_country, r.month] for r in tested)
    assert all(r.forecast_revenue >= 0 and math.isfinite(r.forecast_revenue) for r in rows)
    error = sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in tested)
    last_year = sum(abs(revenue[r.billing_country, r.month.replace(year=r.month.year - 1)] - r.actual_revenue) for r in tested)
    assert error <= 0.95 * float(last_year)


def invoices(spark, rows):
    return spark.createDataFrame(rows, "billing_country string, invoice_date timestamp_ntz, total decimal(10,2)")
