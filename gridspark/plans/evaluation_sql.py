"""DuckDB reference SQL for the evaluation queries."""

from gridspark.plans.features_sql import ROW_LAGS, TIME_LAGS
from gridspark.plans.inputs_sql import HOURLY_PRICES, LOCAL_HOUR, LATEST_PREDICTIONS
from gridspark.plans.loading_sql import LOADED_VINTAGES

LATEST_RECEIPTS = LATEST_PREDICTIONS

NAIVE_BASELINES = f"""
    SELECT price_area, count(*) AS hours_scored,
           round(avg(abs(price_lag_24h - own_price)), 4) AS naive_mae,
           round(avg(abs(price_lag_168h - own_price)), 4) AS seasonal_naive_mae
    FROM ({ROW_LAGS}) WHERE ts >= '2023-11-01' AND ts < '2025-11-01' GROUP BY 1"""

SCORED_HOURS = f"""
    SELECT price_area, ts, own_price AS actual, price_lag_24h AS naive, price_lag_168h AS seasonal,
           predicted_price, year(ts)::INT AS year
    FROM ({LATEST_PREDICTIONS}) JOIN ({TIME_LAGS}) USING (price_area, ts)
    WHERE predicted_price + own_price IS NOT NULL"""
_ERRORS = f"SELECT *, abs(predicted_price - actual) AS miss FROM ({SCORED_HOURS})"

MAE_BY_FORECASTER = f"""
    WITH forecasts AS (
        SELECT *, unnest(['model', 'naive', 'seasonal']) AS forecaster,
               unnest([predicted_price, naive, seasonal]) AS forecast
        FROM ({SCORED_HOURS}) WHERE naive + seasonal IS NOT NULL)
    SELECT price_area, period, forecaster, count(*) AS hours, avg(abs(forecast - actual)) AS mae
    FROM (SELECT *, unnest(['all', year::VARCHAR]) AS period FROM forecasts) GROUP BY 1, 2, 3"""

ERROR_QUANTILES = f"""
    SELECT price_area, count(*) AS hours,
           quantile_cont(miss, 0.5) AS p50, quantile_cont(miss, 0.75) AS p75,
           quantile_cont(miss, 0.9) AS p90, quantile_cont(miss, 0.99) AS p99, max(miss) AS max_error
    FROM ({_ERRORS}) GROUP BY 1"""

SPIKE_ERRORS = f"""
    WITH errors AS ({_ERRORS}),
    limits AS (SELECT price_area, quantile_cont(actual, 0.99) AS threshold FROM errors GROUP BY 1)
    SELECT price_area, if(round(actual, 9) >= round(threshold, 9), 'spike', 'normal') AS segment,
           threshold, count(*) AS hours, avg(miss) AS model_mae, avg(abs(naive - actual)) AS naive_mae
    FROM errors JOIN limits USING (price_area) GROUP BY 1, 2, 3"""

WORST_MISSES = f"""
    SELECT price_area,
           row_number() OVER (PARTITION BY price_area ORDER BY round(miss, 9) DESC, e.ts)::INT AS place,
           e.ts, actual, predicted_price, miss AS abs_error, naive, wind_speed_100m_ms AS wind_sea_ms
    FROM ({_ERRORS}) e
    LEFT JOIN price_areas USING (price_area)
    LEFT JOIN weather_forecasts w ON w.location = sea_site AND w.ts = e.ts
    QUALIFY place <= 10"""

ERROR_BY_HOUR = f"""
    WITH by_hour AS (
        SELECT price_area, {LOCAL_HOUR} AS hour_of_day, count(*) AS hours,
               round_even(round(avg(miss) * 1000, 6), 0) / 1000 AS mae
        FROM ({_ERRORS}) GROUP BY 1, 2)
    SELECT *, row_number() OVER (PARTITION BY price_area ORDER BY mae DESC, hour_of_day)::INT AS place,
           place <= 4 AS is_worst, place > count(*) OVER (PARTITION BY price_area) - 4 AS is_best
    FROM by_hour"""

VERSION_SCORECARD = rf"""
    WITH cards AS (
        SELECT model_version, try_cast(CASE
                   WHEN regexp_full_match(model_version, '\d\d\d\d-\d\d-\d\d') THEN model_version
                   WHEN regexp_full_match(model_version, '\d\d\d\d-\d\d') THEN model_version || '-01'
               END AS DATE) AS version_date,
               count(*) AS receipts, count(predicted_price - price) AS scored,
               avg(abs(predicted_price - price)) AS mae, avg(predicted_price - price) AS bias
        FROM price_predictions LEFT JOIN ({HOURLY_PRICES}) USING (price_area, ts) GROUP BY 1)
    SELECT *, version_date IS NOT NULL
              AND row_number() OVER (ORDER BY version_date DESC NULLS LAST, model_version DESC) = 1
              AS is_newest
    FROM cards"""

VINTAGE_GAP = f"""
    SELECT location, count(*) AS hours,
           if(count(DISTINCT day_before_ms) > 1 AND count(DISTINCT wind_speed_100m_ms) > 1,
              corr(day_before_ms, wind_speed_100m_ms), NULL) AS correlation,
           avg(abs(day_before_ms - wind_speed_100m_ms)) AS mean_abs_diff,
           quantile_cont(abs(day_before_ms - wind_speed_100m_ms), 0.9) AS p90_abs_diff
    FROM ({LOADED_VINTAGES}) JOIN weather_forecasts USING (location, ts)
    WHERE wind_speed_100m_ms IS NOT NULL GROUP BY 1"""
