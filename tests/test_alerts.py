"""Alerts, repeated uploads, the totals log and saved trees agree with SQL or a direct computation."""

import datetime as dt

import pytest

from conftest import compare_with_sql
from tillcast.operators.timeseries import daily_stock_features
from tillcast.plans import alerts
from tillcast.sources.tables import read_sales, read_table
from tillcast.streaming import totals_log


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (alerts.low_stock_alerts, alerts.LOW_STOCK_ALERTS_SQL),
    (alerts.repeated_uploads, alerts.REPEATED_UPLOADS_SQL),
    (totals_log.forecast_store_compaction, totals_log.FORECAST_STORE_COMPACTION_SQL)], ids=["stock", "uploads", "log"])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    compare_with_sql(job(spark, base), sql, base)


def test_missing_values_do_not_trade_places(spark, sf001):
    """Files that differ only in which of two columns holds a number are not the same."""
    line = read_sales(spark, sf001).limit(1).drop("source_file_id", "quantity_sold", "reservations")
    both = (line.selectExpr("*", "1L AS source_file_id", "7L AS quantity_sold", "CAST(NULL AS BIGINT) AS reservations")
            .unionByName(line.selectExpr("*", "2L AS source_file_id", "CAST(NULL AS BIGINT) AS quantity_sold", "7L AS reservations")))
    assert alerts.file_contents(both).select("a", "b").distinct().count() == 2


def test_compaction_keeps_rows_appended_meanwhile(spark, tmp_path):
    path, day = f"{tmp_path}/log", dt.date(2024, 1, 1)

    def rows(*found):
        return spark.createDataFrame([(i, "P1", day, n, n, None, dt.datetime(2024, 1, 2, hour)) for i, n, hour in found],
                                     "log_id long, product_id string, date date, row_count long, quantity_sold long, "
                                     "revenue double, written_at timestamp")

    totals_log.append(rows((1, 5, 1), (2, 4, 3), (3, 6, 3)), path)
    before = totals_log.segments(spark, path)
    totals_log.append(rows((4, 9, 4)), path)  # arrives after the compaction has listed the log
    totals_log.append(totals_log.latest_rows(totals_log.read_log(spark, path, before), totals_log.KEY, totals_log.ORDER), path, before)
    assert sorted(r["log_id"] for r in totals_log.read_log(spark, path).collect()) == [3, 4]
    for _ in range(2):
        totals_log.compact(spark, path)
        assert [r["log_id"] for r in totals_log.read_log(spark, path).collect()] == [4]
