"""DuckDB reference SQL for the final output of the streaming queries, computed over the full tables."""

from gridspark.plans.briefings_sql import EXPENSIVE_DAYS, NEGATIVE_PRICE_RANGES
from gridspark.plans.inputs_sql import HOURLY_PRICES, LATEST_PREDICTIONS
from gridspark.plans.loading_sql import LOADED_CONSUMPTION, LOADED_SPOT_PRICES

LOADED_CONSUMPTION_DAILY = f"""
    SELECT ts::DATE AS day, municipality_code, count(*) AS row_count,
           sum(consumption_kwh) AS consumption_kwh
    FROM ({LOADED_CONSUMPTION}) GROUP BY 1, 2"""

LOADED_PRICES_HOURLY = f"""
    SELECT date_trunc('hour', ts) AS hour, price_area,
           avg(price_dkk_kwh) AS avg_price, avg(spot_price_dkk_mwh) AS avg_spot_mwh
    FROM ({LOADED_SPOT_PRICES}) GROUP BY 1, 2"""

ON_TIME_CO2_DAILY = """
    SELECT ts::DATE AS day, price_area, count(*) AS readings, avg(co2_g_per_kwh) AS avg_co2,
           min(co2_g_per_kwh) AS min_co2, max(co2_g_per_kwh) AS max_co2
    FROM co2_emissions WHERE created_at <= ts::DATE + 3 GROUP BY 1, 2"""

ON_TIME_CONSUMPTION_BY_HEATING = """
    SELECT ts::DATE AS day, heating_category, count(*) FILTER (in_time) AS readings,
           count(*) FILTER (NOT in_time) AS late_rows,
           sum(consumption_kwh) FILTER (in_time) AS consumption_kwh
    FROM (SELECT *, created_at <= ts::DATE + 10 AS in_time FROM private_consumption) GROUP BY 1, 2"""

DAILY_FORECAST_ERRORS = f"""
    SELECT price_area, ts::DATE AS day, count(*) AS receipt_hours,
           count(predicted_price - price) AS scored_hours,
           avg(abs(predicted_price - price)) AS mae, max(abs(predicted_price - price)) AS max_error
    FROM ({LATEST_PREDICTIONS}) LEFT JOIN ({HOURLY_PRICES}) USING (price_area, ts) GROUP BY 1, 2"""

ACTIVE_ALERTS = f"""
    SELECT price_area, local_day, 'negative_prices' AS alert, sum(hours)::DOUBLE AS amount
    FROM ({NEGATIVE_PRICE_RANGES}) GROUP BY 1, 2
    UNION ALL
    SELECT price_area, local_day, 'expensive_day', ratio FROM ({EXPENSIVE_DAYS}) WHERE expensive"""
