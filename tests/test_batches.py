"""Upload-file, store and saved-model jobs agree with their SQL statements or a direct computation."""

import math

import numpy as np
import pandas as pd
import pytest

from tillcast.plans import batches as B
from tillcast.sources import stores
from conftest import compare_with_sql, duck


def test_approx_quartiles_match_exact_tiers(spark, sf01):
    approx = B.approx_revenue_quartiles(spark, sf01).collect()
    assert [r["tier"] for r in approx] == ["Low", "Medium", "High", "Premium"]
    revenues = duck(sf01).sql(
        "SELECT revenue FROM daily_sales WHERE isfinite(revenue) ORDER BY revenue").fetchnumpy()["revenue"]
    for r, q in zip(approx[:3], (0.25, 0.5, 0.75)):
        lo, hi = np.quantile(revenues, [q - 0.01, q + 0.01])
        assert lo <= r["upper_edge"] <= hi
    assert sum(r["rows"] for r in approx) == len(revenues)


def test_approx_distinct_products_within_five_percent(spark, sf01):
    approx = {(r["category"], r["month"]): r for r in B.approx_distinct_products(spark, sf01).collect()}
    exact = duck(sf01).sql("""SELECT category, date_trunc('month', date)::DATE AS month,
        count(DISTINCT product_id) AS p, count(*) AS n FROM daily_sales
        WHERE date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(approx)
    for cat, month, p, n in exact:
        got = approx[(cat, month)]
        assert got["rows"] == n
        assert abs(got["products"] - p) <= 0.05 * p


def test_approx_winsorize_bounds_between_neighbouring_percentiles(spark, sf01):
    got = B.approx_winsorize_bounds(spark, sf01).where("measure = 'revenue'").toPandas()
    vals = duck(sf01).sql("""SELECT product_id, CASE WHEN isfinite(revenue) AND revenue >= 0
        THEN revenue ELSE 0 END AS x FROM daily_sales WHERE date IS NOT NULL AND product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY source_file_id, line_no) = 1""").df()
    for pid, grp in vals.groupby("product_id"):
        row = got[got.product_id == pid].iloc[0]
        x = np.sort(grp.x.to_numpy())
        assert row.n == len(x)
        assert np.quantile(x, 0.04) - 1e-9 <= row.lo <= np.quantile(x, 0.06) + 1e-9
        assert np.quantile(x, 0.94) - 1e-9 <= row.hi <= np.quantile(x, 0.96) + 1e-9


def _current(sf_dir, kind):
    return duck(sf_dir).sql(f"""SELECT * FROM saved_models WHERE model_kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY trained_at DESC, model_id DESC) = 1""").df()


def test_forecast_dedup_rerun_changes_nothing(spark, sf01):
    first = B.forecast_store_dedup(spark, sf01)
    path = first.inputFiles()[0].rsplit("/source_file_id=", 1)[0]
    before = sorted(map(tuple, first.collect()))
    again = sorted(map(tuple, B.dedup_forecast_store(spark, path).collect()))
    assert before == again


def test_purge_second_run_removes_nothing(spark, sf01):
    import tempfile
    out = tempfile.mkdtemp(prefix="purge-") + "/tables"
    counts = B.purge_files(spark, sf01, out).collect()
    assert counts and any(r["rows_removed"] > 0 for r in counts)
    second = B.purge_files(spark, out, out + "-again").collect()
    assert {(r["table_name"], r["source_file_id"]) for r in second} == \
        {(r["table_name"], r["source_file_id"]) for r in counts}
    assert all(r["rows_removed"] == 0 for r in second)


def test_visible_prunes_purged_partitions(spark, sf01):
    purged = stores.purged_file_ids(spark.read.parquet(f"{sf01}/upload_log.parquet"))
    assert purged
    path = B.forecast_store_dedup(spark, sf01).inputFiles()[0].rsplit("/source_file_id=", 1)[0]
    df = stores.visible(spark.read.parquet(path), purged)
    assert df.where(df.source_file_id.isin(purged)).count() == 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "NOT source_file_id" in plan


def test_purging_touches_only_purged_partitions(spark, sf01, tmp_path):
    root = str(tmp_path / "store")
    log = spark.read.parquet(f"{sf01}/upload_log.parquet")
    purged = set(stores.purged_file_ids(log))
    B.purge_files(spark, sf01, root)
    victim = next(r[0] for r in spark.read.parquet(f"{root}/product_forecast.parquet").select("source_file_id").distinct().collect())
    last = log.where(log["file_id"] == victim).orderBy("logged_at", ascending=False).limit(1).selectExpr(
        "file_id", "filename", "upload_date", "'purged' AS status", "error_message", "logged_at + INTERVAL 1 DAY AS logged_at")
    last.write.mode("append").parquet(f"{root}/upload_log.parquet")
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if p.is_file()}
    counts = B.purge_batch(spark, sf01, root).collect()
    assert {r["source_file_id"] for r in counts if r["rows_removed"]} == {victim} and len(counts) == 4 * len(purged | {victim})
    touched = {p for p, t in before.items() if not p.exists() or p.stat().st_mtime_ns != t}
    old = {victim, *purged}  # emptied partitions may be emptied again
    assert touched and all(int(p.parent.name.split("=")[1]) in old for p in touched)
    assert not any(r["rows_removed"] for r in B.purge_batch(spark, sf01, root).collect())
