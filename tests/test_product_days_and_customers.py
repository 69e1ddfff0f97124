"""Clean product days, odd sales, stock-outs, baskets, customer scores and corrected totals."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from conftest import compare_with_sql
from tillcast.plans import customers, product_days
from tillcast.sources.tables import SALES_SCHEMA, distinct_lines, read_sales, read_table
from tillcast.streaming import totals_log


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (product_days.clean_product_days, product_days.CLEAN_PRODUCT_DAYS_SQL),
    (product_days.sales_anomalies, product_days.SALES_ANOMALIES_SQL),
    (product_days.stockout_periods, product_days.STOCKOUT_PERIODS_SQL),
    (customers.market_basket, customers.MARKET_BASKET_SQL),
    (customers.customer_segmentation, customers.CUSTOMER_SEGMENTATION_SQL),
    (totals_log.stream_totals_backfill, totals_log.STREAM_TOTALS_BACKFILL_SQL)],
    ids=["days", "anomalies", "stockouts", "baskets", "customers", "backfill"])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    compare_with_sql(job(spark, base), sql, base)


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_wide_baskets_lose_no_pair(spark, min_orders):
    """Counts are the same wherever the line between narrow and wide baskets runs."""
    draw = random.Random(5)
    baskets = {order: draw.sample(range(30), draw.choice((1, 2, 3, 4, 12, 20))) for order in range(40)}
    pairs = Counter(pair for parts in baskets.values() for pair in itertools.combinations(sorted(parts), 2))
    rows = spark.createDataFrame([(o, p) for o, parts in baskets.items() for p in parts], "order long, part long")
    for wide in (0, 3, 15, 100):
        got = {(r["part_a"], r["part_b"]): r["orders_both"]
               for r in customers.shared_baskets(rows, min_orders, wide).collect()}
        assert got == {pair: n for pair, n in pairs.items() if n >= min_orders}


def test_second_backfill_finds_nothing(spark, sf001, tmp_path):
    path, sales = f"{tmp_path}/log", read_sales(spark, sf001)
    before = read_table(spark, sf001, "stream_totals_log")
    totals_log.append(before, path)
    assert totals_log.backfill(sales, path).count() > 0
    after = totals_log.read_log(spark, path)
    assert before.exceptAll(after.select(before.columns)).count() == 0
    assert after.count() == after.select("log_id").distinct().count()
    assert totals_log.backfill(sales, path).count() == 0


def test_lines_without_date_or_product_are_quarantined(spark, odd, tmp_path):
    days = product_days.clean_product_days(spark, odd, f"{tmp_path}/days")
    bad = spark.read.parquet(f"{tmp_path}/days/quarantine")
    assert bad.count() > 0 and bad.where("reason IS NULL OR (date IS NOT NULL AND product_id IS NOT NULL)").count() == 0
    spellings = [r[0] for r in days.select("category").distinct().na.drop().collect()]
    assert len(spellings) == len({s.lower() for s in spellings})


def test_quarantine_looks_for_copies_among_its_own_lines_only(spark, tmp_path, monkeypatch):
    blank = dict.fromkeys(SALES_SCHEMA.names)
    lines = [blank | {"source_file_id": 1, "line_no": n, "product_id": product, "date": dt.date(2024, 1, 1), "quantity_sold": 2}
             for n, product in enumerate(("P1", "P1", " ", None, "P2")) for _ in range(2)]
    compared = []
    monkeypatch.setattr(product_days, "distinct_lines", lambda rows: compared.append(rows.count()) or distinct_lines(rows))
    product_days.clean_days(spark.createDataFrame([tuple(r.values()) for r in lines], SALES_SCHEMA), str(tmp_path))
    assert compared == [4]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2
    days = spark.read.parquet(f"{tmp_path}/clean").select("product_id", "quantity_sold", "line_count").collect()
    assert sorted(map(tuple, days)) == [("P1", 4, 2), ("P2", 2, 1)]
