"""DuckDB reference SQL for the briefing queries."""

from gridspark.plans.inputs_sql import (
    HOURLY_PRICES,
    LOCAL_DAY,
    LOCAL_HOUR,
    LATEST_PREDICTIONS,
    CONSUMER_PRICE,
    local_midnight,
)
from gridspark.plans.loading_sql import LOADED_PRODUCTION, LOADED_SPOT_PRICES

_ZONE_DAY = "price_area, local_day"
_PRICED_HOURS = f"""
    SELECT price_area, ts, {LOCAL_DAY} AS local_day, price
    FROM ({HOURLY_PRICES}) WHERE price IS NOT NULL"""
_PREDICTED_HOURS = f"""
    SELECT price_area, ts, {LOCAL_DAY} AS local_day, predicted_price AS price
    FROM ({LATEST_PREDICTIONS})"""
DAY_LENGTH_HOURS = f"""date_diff('hour', {local_midnight("local_day")}, {local_midnight("local_day + 1")})"""
_FULLY_PREDICTED_HOURS = f"""
    SELECT * FROM ({_PREDICTED_HOURS}) WHERE price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {_ZONE_DAY}) >= least({DAY_LENGTH_HOURS}, 24)"""
_RENEWABLE_OUTPUT = f"""
    SELECT price_area, ts, {LOCAL_DAY} AS local_day, coalesce(solar_mw, 0) AS solar_mw,
           coalesce(wind_onshore_mw, 0) + coalesce(wind_offshore_mw, 0) AS wind_mw
    FROM production_forecasts"""


def _best_window_sql(
    hourly_sql: str, column: str = "price", direction: str = "ASC"
) -> str:
    return f"""
        WITH hours AS ({hourly_sql})
        SELECT a.price_area, a.local_day, a.ts AS run_start, a.ts + INTERVAL 3 HOUR AS run_end,
               (a.{column} + b.{column} + c.{column}) / 3 AS run_mean
        FROM hours a
        JOIN hours b ON b.price_area = a.price_area AND b.ts = a.ts + INTERVAL 1 HOUR
        JOIN hours c ON c.price_area = a.price_area AND c.ts = a.ts + INTERVAL 2 HOUR
        WHERE c.local_day = a.local_day
        QUALIFY row_number() OVER (
            PARTITION BY a.price_area, a.local_day ORDER BY round(run_mean, 9) {direction}, a.ts) = 1"""


def _price_extremes_sql(hourly_sql: str) -> str:
    return f"""
        SELECT {_ZONE_DAY}, count(*) AS priced_hours, avg(price) AS avg_price,
               first(ts ORDER BY round(price, 9), ts) AS low_ts, min(price) AS low_price,
               first(ts ORDER BY round(price, 9) DESC, ts) AS high_ts, max(price) AS high_price
        FROM ({hourly_sql}) GROUP BY 1, 2"""


def _hour_table_sql(hourly_sql: str, price_expr: str, price_alias: str) -> str:
    return f"""
        SELECT price_area, ts, local_day, {LOCAL_HOUR} AS hour_of_day, {price_expr} AS {price_alias},
               if(round(high_price, 9) > 0,
                  round_even(round(greatest({price_expr}, 0) / high_price * 8, 9), 0), 0)::INT AS bar_level,
               coalesce(ts >= run_start AND ts < run_end, false) AS in_cheapest
        FROM ({hourly_sql})
        JOIN ({_price_extremes_sql(hourly_sql)}) USING ({_ZONE_DAY})
        LEFT JOIN ({_best_window_sql(hourly_sql)}) USING ({_ZONE_DAY})"""


CHEAPEST_WINDOW = f"""
    SELECT {_ZONE_DAY}, run_start AS cheapest_start, run_end AS cheapest_end,
           run_mean AS cheapest_price, 60 * run_mean AS ev_window_cost,
           60 * high_price AS ev_peak_cost, round(run_mean, 9) < 0 AS paid
    FROM ({_best_window_sql(_PRICED_HOURS)}) JOIN ({_price_extremes_sql(_PRICED_HOURS)}) USING ({_ZONE_DAY})"""

_PRICED_HOURS_WITH_OUTPUT = f"""
    SELECT *, coalesce(wind_mw + solar_mw, 0) AS mw
    FROM ({_PRICED_HOURS}) LEFT JOIN ({_RENEWABLE_OUTPUT}) USING ({_ZONE_DAY}, ts)"""
GREENEST_WINDOW = f"""
    SELECT {_ZONE_DAY}, run_start AS greenest_start, run_end AS greenest_end, run_mean AS greenest_mw
    FROM ({_best_window_sql(_PRICED_HOURS_WITH_OUTPUT, "mw", "DESC")}) SEMI JOIN ({_RENEWABLE_OUTPUT}) USING ({_ZONE_DAY})"""

NEGATIVE_PRICE_RANGES = f"""
    WITH negative AS (
        SELECT *, {LOCAL_HOUR} AS clock,
               epoch(ts) / 3600 - row_number() OVER (PARTITION BY price_area ORDER BY ts) AS island
        FROM ({_PRICED_HOURS}) WHERE round(price, 9) < 0)
    SELECT {_ZONE_DAY}, min(ts) AS range_start, max(ts) + INTERVAL 1 HOUR AS range_end,
           count(*) AS hours,
           printf('%02d:00–%02d:00', arg_min(clock, ts), arg_max(clock, ts) + 1) AS label
    FROM negative GROUP BY {_ZONE_DAY}, island"""

EXPENSIVE_DAYS = f"""
    WITH days AS (
        SELECT {_ZONE_DAY}, avg(price) AS avg_price, {local_midnight("local_day")} AS midnight,
               midnight - INTERVAL 720 HOUR AS since
        FROM ({_PRICED_HOURS}) GROUP BY 1, 2)
    SELECT d.price_area, local_day, avg_price, avg({CONSUMER_PRICE}) AS baseline_30d,
           if(round(baseline_30d, 9) > 0, avg_price / baseline_30d, NULL) AS ratio,
           coalesce(round(ratio, 9) >= 1.5, false) AS expensive
    FROM days d
    LEFT JOIN spot_prices p ON p.price_area = d.price_area AND ts >= since AND ts < midnight
    GROUP BY 1, 2, 3"""


def _evening_briefing_sql(zone_days_sql: str) -> str:
    return f"""
        WITH output AS (
            SELECT {_ZONE_DAY}, avg(wind_mw) AS wind_avg_mw, max(solar_mw) AS solar_peak_mw
            FROM ({_RENEWABLE_OUTPUT}) GROUP BY 1, 2),
        labels AS (
            SELECT {_ZONE_DAY}, string_agg(label, ', ' ORDER BY range_start) AS negative_ranges
            FROM ({NEGATIVE_PRICE_RANGES}) GROUP BY 1, 2),
        figures AS (
            SELECT * FROM ({_price_extremes_sql(_PRICED_HOURS)})
            LEFT JOIN ({CHEAPEST_WINDOW}) USING ({_ZONE_DAY})
            LEFT JOIN output USING ({_ZONE_DAY})
            LEFT JOIN ({GREENEST_WINDOW}) USING ({_ZONE_DAY})
            LEFT JOIN labels USING ({_ZONE_DAY})
            LEFT JOIN (SELECT {_ZONE_DAY}, expensive FROM ({EXPENSIVE_DAYS})) USING ({_ZONE_DAY}))
        SELECT {_ZONE_DAY}, if(priced_hours > 0, 'ok', 'no_data') AS status,
               coalesce(priced_hours, 0) AS hours, avg_price, low_ts, low_price, high_ts, high_price,
               cheapest_start, cheapest_price, ev_window_cost, ev_peak_cost, wind_avg_mw,
               solar_peak_mw, greenest_start, greenest_mw, negative_ranges, expensive
        FROM ({zone_days_sql}) LEFT JOIN figures USING ({_ZONE_DAY})"""


EVENING_BRIEFING = _evening_briefing_sql(f"""
    SELECT price_area, unnest(generate_series(
        least(min({LOCAL_DAY}), DATE '2025-11-16'), DATE '2025-11-16', INTERVAL 1 DAY))::DATE
        AS local_day
    FROM price_areas LEFT JOIN spot_prices USING (price_area) GROUP BY 1""")

_NEW_DAYS = "SELECT price_area, DATE '2025-11-16' + unnest([0, 1, 2]) AS local_day FROM price_areas"
BRIEFING_AFTER_LOADING = f"""
    WITH loaded_prices AS MATERIALIZED ({LOADED_SPOT_PRICES}),
    loaded_production AS MATERIALIZED ({LOADED_PRODUCTION})
    SELECT * FROM (
        WITH spot_prices AS (FROM loaded_prices), production_forecasts AS (FROM loaded_production)
        SELECT * FROM ({_evening_briefing_sql(_NEW_DAYS)}))"""

FORECAST_BRIEFING = f"""
    SELECT {_ZONE_DAY}, 'prediction' AS kind, if(priced_hours > 0, 'ok', 'incomplete') AS status,
           hours, avg_price, low_ts, low_price, high_ts, high_price,
           run_start AS cheapest_start, run_mean AS cheapest_price
    FROM (SELECT {_ZONE_DAY}, count(price) AS hours FROM ({_PREDICTED_HOURS}) GROUP BY 1, 2)
    LEFT JOIN ({_price_extremes_sql(_FULLY_PREDICTED_HOURS)}) USING ({_ZONE_DAY})
    LEFT JOIN ({_best_window_sql(_FULLY_PREDICTED_HOURS)}) USING ({_ZONE_DAY})"""

BRIEFING_HOURS = f"""
    SELECT lines.*, wind_mw, solar_mw
    FROM ({_hour_table_sql(_PRICED_HOURS, "if(round(abs(price), 9) < 0.005, 0, price)", "price")}) lines
    LEFT JOIN ({_RENEWABLE_OUTPUT}) USING ({_ZONE_DAY}, ts)"""

FORECAST_BRIEFING_HOURS = _hour_table_sql(
    _FULLY_PREDICTED_HOURS, "price", "predicted_price"
)
