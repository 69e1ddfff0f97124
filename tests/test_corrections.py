"""Column binding per file, autoregressive fits beyond one, and errors on days without a value."""

from __future__ import annotations

import numpy as np
import pytest

from tillcast.operators import arima
from tillcast.plans import batches
from tillcast.sources.tables import REQUIRED_UPLOAD_COLUMNS, read_sales_csv


def _csv(folder, name, columns, values):
    (folder / name).write_text(",".join(columns) + "\n" + ",".join(str(values.get(c, "")) for c in columns) + "\n")


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    columns = list(REQUIRED_UPLOAD_COLUMNS)
    row = {"date": "2023-01-02", "product_id": "P1", "stock_level": 100, "quantity_sold": 7}
    _csv(tmp_path, "a.csv", columns, row)
    _csv(tmp_path, "b.csv", columns[::-1], row)
    got = read_sales_csv(spark, str(tmp_path)).select("stock_level", "quantity_sold").collect()
    assert [tuple(r) for r in got] == [(100, 7)] * 2
    _csv(tmp_path, "c.csv", [c for c in columns if c != "stock_level"], row)
    with pytest.raises(ValueError, match="stock_level"):
        read_sales_csv(spark, str(tmp_path))


def test_autoregression_may_exceed_one_and_every_row_is_predicted():
    rng = np.random.default_rng(4)
    y = np.zeros(2000)
    for t in range(2, len(y)):
        y[t] = 1.5 * y[t - 1] - 0.7 * y[t - 2] + rng.normal()
    fitted = arima.fit(y, arima.Order(2, 0, 0))
    assert np.allclose(fitted.arma[:2], [1.5, -0.7], atol=0.06)
    predicted = arima.one_step_predictions(y, fitted)
    assert np.isfinite(predicted).all() and (predicted[2:] != y[2:]).all()


def test_moving_averages_are_invertible_as_a_whole():
    for partials in np.random.default_rng(2).uniform(-0.99, 0.99, (200, 3)):
        roots = np.roots(np.append(1.0, arima._invertible(partials)))
        assert (np.abs(roots) < 1).all()


def test_export_is_in_date_order(spark, tmp_path):
    days = spark.range(500).selectExpr("date_add(date'2023-01-01', cast(pmod(id * 37, 500) as int)) AS date").repartition(8)
    batches.export_rows(days, f"{tmp_path}/out")
    [file] = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")]
    lines = file.read_text().split()[1:]
    assert len(lines) == 500 and lines == sorted(lines)


def test_product_reports_reduce_lines_by_hashing(spark, sf001):
    from tillcast.operators import reports
    from tillcast.sources.tables import read_sales
    for report in (reports.product_list, reports.product_stock, reports.product_comparison, reports.top_reserved_products):
        plan = report(read_sales(spark, sf001))._jdf.queryExecution().sparkPlan().toString()
        lowest = [line for line in plan.splitlines() if "Aggregate" in line][-1]
        assert "HashAggregate" in lowest, plan
