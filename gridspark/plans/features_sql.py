"""DuckDB reference SQL for the feature queries."""

from gridspark.plans.briefings_sql import DAY_LENGTH_HOURS
from gridspark.plans.inputs_sql import (
    HOURLY_PRICES,
    LOCAL_DAY,
    LOCAL_HOUR,
    LOCAL_TIME,
    CONSUMER_PRICE,
)
from gridspark.plans.loading_sql import LOADED_GAS, LOADED_SPOT_PRICES, LOADED_WEATHER

WEATHER_WIDE = """
    SELECT price_area, ts,
           max(if(location = west_site, wind_speed_100m_ms, NULL)) AS wind_west_ms,
           max(if(location = sea_site, wind_speed_100m_ms, NULL)) AS wind_sea_ms,
           max(if(location = east_site, wind_speed_100m_ms, NULL)) AS wind_east_ms,
           avg(shortwave_radiation_wm2) AS solar_rad_wm2, avg(temperature_2m_c) AS temp_c
    FROM price_areas JOIN weather_forecasts ON location IN (west_site, sea_site, east_site)
    GROUP BY 1, 2"""

PRICES_WITH_GAS = f"""
    SELECT price_area, ts, {LOCAL_DAY} AS local_day, {CONSUMER_PRICE} AS price,
           trade_date AS gas_date, close_eur_mwh AS gas_eur_mwh
    FROM spot_prices ASOF LEFT JOIN gas_prices ON {LOCAL_DAY} - 2 >= trade_date"""


def _lags_sql(step_expr: str) -> str:
    """Build SQL for price lags over ``step_expr``, an integer index of the hours.

    Each price is exploded to the later steps that use it, then aggregated per step.
    """
    return f"""
        WITH steps AS (SELECT *, {step_expr} AS step FROM ({HOURLY_PRICES})),
        handed_on AS (SELECT *, unnest(range(24, 48) || [0, 168]) AS distance FROM steps)
        SELECT price_area, step + distance AS step, max(ts) FILTER (distance = 0) AS ts,
               max(price) FILTER (distance = 0) AS own_price,
               max(price) FILTER (distance = 24) AS price_lag_24h,
               max(price) FILTER (distance = 168) AS price_lag_168h,
               avg(price) FILTER (distance BETWEEN 24 AND 47) AS price_avg_prev24h,
               count(*) FILTER (distance IN (24, 168)) = 2 AS has_both_lags
        FROM handed_on GROUP BY 1, 2"""


ROW_LAGS = f"""
    SELECT * FROM ({_lags_sql("row_number() OVER (PARTITION BY price_area ORDER BY ts)")})
    WHERE ts IS NOT NULL"""
TIME_LAGS = f"""
    SELECT * REPLACE (to_timestamp(step * 3600) AS ts) FROM ({_lags_sql("epoch(ts)::BIGINT // 3600")})"""

PRICE_LAGS = f"""
    SELECT price_area, ts, r.own_price AS price, r.price_lag_24h AS row_lag_24,
           r.price_lag_168h AS row_lag_168, r.price_avg_prev24h AS row_avg_prev24,
           t.price_lag_24h AS time_lag_24h, t.price_lag_168h AS time_lag_168h,
           t.price_avg_prev24h AS time_avg_prev24h
    FROM ({ROW_LAGS}) r JOIN ({TIME_LAGS}) t USING (price_area, ts)"""


def _features_sql(lags_query: str, condition: str) -> str:
    return f"""
        SELECT price_area, ts, price_lag_24h, price_lag_168h, price_avg_prev24h,
               weather.* EXCLUDE (price_area, ts), close_eur_mwh AS gas_eur_mwh,
               {LOCAL_HOUR} AS hour_of_day, isodow({LOCAL_TIME})::INT AS weekday,
               month({LOCAL_TIME})::INT AS month, own_price AS target_price
        FROM ({lags_query}) JOIN ({WEATHER_WIDE}) weather USING (price_area, ts)
        ASOF LEFT JOIN gas_prices ON {LOCAL_DAY} - 2 >= trade_date
        WHERE {condition}"""


TRAINING_FEATURES = _features_sql(ROW_LAGS, "price_lag_168h IS NOT NULL")
_SERVING_FEATURES = f"""SELECT * EXCLUDE (target_price) FROM ({_features_sql(TIME_LAGS, "has_both_lags")})"""
PREDICTION_FEATURES = f"{_SERVING_FEATURES} WHERE {LOCAL_DAY} = '2025-11-16'"

FEATURES_AFTER_LOADING = f"""
    WITH known AS (SELECT * FROM feed_responses WHERE fetched_at < '2025-11-17 07:15')
    SELECT * FROM (
        WITH feed_responses AS (FROM known),
        loaded_prices AS MATERIALIZED ({LOADED_SPOT_PRICES}),
        loaded_weather AS MATERIALIZED ({LOADED_WEATHER}),
        loaded_gas AS MATERIALIZED ({LOADED_GAS})
        SELECT * FROM (
            WITH spot_prices AS (FROM loaded_prices), weather_forecasts AS (FROM loaded_weather),
            gas_prices AS (FROM loaded_gas)
            {_SERVING_FEATURES} WHERE {LOCAL_DAY} = '2025-11-18'))"""

ENCODED_CALENDAR = f"""
    SELECT price_area, ts, hour_of_day AS hour_code, weekday - 1 AS weekday_code,
           month - 1 AS month_code,
           [(slot IN (hour_of_day, 23 + weekday, 30 + month))::INT FOR slot IN range(43)] AS one_hot
    FROM ({TRAINING_FEATURES})"""

FOLD_SIZES = f"""
    WITH labelled AS MATERIALIZED (
        SELECT price_area, date_trunc('month', ts)::DATE AS row_month
        FROM ({TRAINING_FEATURES}) WHERE target_price IS NOT NULL),
    folds AS (SELECT price_area, unnest(range(1, 25))::INT AS fold FROM labelled GROUP BY 1),
    months AS (
        SELECT *, ((SELECT max(row_month) FROM labelled) - to_months(25 - fold))::DATE AS month_start
        FROM folds)
    SELECT price_area, fold, month_start, count(*) FILTER (row_month < month_start) AS train_rows,
           count(*) FILTER (row_month = month_start) AS test_rows,
           train_rows > 0 AND test_rows > 0 AS usable
    FROM months JOIN labelled USING (price_area) GROUP BY 1, 2, 3"""


def _mismatch_count_sql(column: str) -> str:
    return f"""count(s.ts) FILTER (
        coalesce(abs(t.{column} - s.{column}) > 1e-9, t.{column} IS DISTINCT FROM s.{column}))"""


FEATURE_PARITY = f"""
    SELECT price_area, date_trunc('month', t.ts)::DATE AS month_start, count(*) AS training_rows,
           count(*) - count(s.ts) AS not_served,
           {_mismatch_count_sql("price_lag_24h")} AS lag_24h_diffs,
           {_mismatch_count_sql("price_lag_168h")} AS lag_168h_diffs,
           {_mismatch_count_sql("price_avg_prev24h")} AS avg_prev24h_diffs,
           not_served + lag_24h_diffs + lag_168h_diffs + avg_prev24h_diffs = 0 AS consistent
    FROM ({TRAINING_FEATURES}) t LEFT JOIN ({_SERVING_FEATURES}) s USING (price_area, ts) GROUP BY 1, 2"""

DAY_COMPLETENESS = f"""
    WITH days AS (
        SELECT price_area, unnest(generate_series(
            least(min({LOCAL_DAY}), DATE '2025-11-16'), DATE '2025-11-16', INTERVAL 1 DAY))::DATE
            AS local_day
        FROM price_areas LEFT JOIN price_predictions USING (price_area) GROUP BY 1),
    served AS (
        SELECT price_area, {LOCAL_DAY} AS local_day, count(*) AS hours FROM ({_SERVING_FEATURES}) GROUP BY 1, 2),
    predicted AS (
        SELECT price_area, {LOCAL_DAY} AS local_day, count(DISTINCT ts) AS hours
        FROM price_predictions GROUP BY 1, 2)
    SELECT price_area, local_day, {DAY_LENGTH_HOURS}::INT AS day_hours,
           coalesce(served.hours, 0) AS feature_hours, coalesce(predicted.hours, 0) AS receipt_hours,
           feature_hours >= least(day_hours, 24) AS features_complete,
           receipt_hours >= least(day_hours, 24) AS receipts_complete
    FROM days
    LEFT JOIN served USING (price_area, local_day) LEFT JOIN predicted USING (price_area, local_day)"""
