"""Time-series, feature, scaling and evaluation jobs agree with their SQL statements."""

import pytest

from tillcast.plans import features as P
from conftest import compare_with_sql

CASES = [
    (P.revenue_moving_avg, P.REVENUE_MOVING_AVG_SQL),
    (P.reservations_moving_avg, P.RESERVATIONS_MOVING_AVG_SQL),
    (P.sales_trend, P.SALES_TREND_SQL),
    (P.price_elasticity, P.PRICE_ELASTICITY_SQL),
    (P.fill_calendar, P.FILL_CALENDAR_SQL),
    (P.seasonal_decompose, P.SEASONAL_DECOMPOSE_SQL),
    (P.price_metrics, P.PRICE_METRICS_SQL),
    (P.sales_metrics, P.SALES_METRICS_SQL),
    (P.seasonality_label, P.SEASONALITY_LABEL_SQL),
    (P.daily_stock_features, P.DAILY_STOCK_FEATURES_SQL),
    (P.revenue_features, P.REVENUE_FEATURES_SQL),
    (P.lag_features, P.LAG_FEATURES_SQL),
    (P.rolling_features, P.ROLLING_FEATURES_SQL),
    (P.change_rates, P.CHANGE_RATES_SQL),
    (P.winsorize, P.WINSORIZE_SQL),
    (P.stock_ratios, P.STOCK_RATIOS_SQL),
    (P.prepare_series, P.PREPARE_SERIES_SQL),
    (P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL),
    (P.expanding_folds, P.EXPANDING_FOLDS_SQL),
    (P.future_frame, P.FUTURE_FRAME_SQL),
    (P.standard_scale, P.STANDARD_SCALE_SQL),
    (P.robust_scale, P.ROBUST_SCALE_SQL),
    (P.minmax_scale, P.MINMAX_SCALE_SQL),
    (P.regression_metrics, P.REGRESSION_METRICS_SQL),
    (P.guarded_metrics, P.GUARDED_METRICS_SQL),
    (P.accuracy_scores, P.ACCURACY_SCORES_SQL),
    (P.residual_diagnostics, P.RESIDUAL_DIAGNOSTICS_SQL),
    (P.baseline_metrics, P.BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feature_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    compare_with_sql(job(spark, base), sql, base, rel=1e-6)
