"""DuckDB reference SQL for the rollup queries."""

from gridspark.plans.inputs_sql import CONSUMER_PRICE

PRICES_DAILY = f"""
    SELECT ts::DATE AS day, price_area,
           avg({CONSUMER_PRICE}) AS avg_price, min({CONSUMER_PRICE}) AS min_price, max({CONSUMER_PRICE}) AS max_price
    FROM spot_prices GROUP BY 1, 2"""

PRICES_HOURLY = f"""
    SELECT date_trunc('hour', ts) AS hour, price_area,
           avg({CONSUMER_PRICE}) AS avg_price, avg(spot_price_dkk_mwh) AS avg_spot_mwh
    FROM spot_prices GROUP BY 1, 2"""

CO2_DAILY = """
    SELECT ts::DATE AS day, price_area, avg(co2_g_per_kwh) AS avg_co2,
           min(co2_g_per_kwh) AS min_co2, max(co2_g_per_kwh) AS max_co2
    FROM co2_emissions GROUP BY 1, 2"""

CONSUMPTION_BY_MUNICIPALITY = """
    SELECT ts::DATE AS day, municipality_code, sum(consumption_kwh) AS consumption_kwh
    FROM private_consumption GROUP BY 1, 2"""

CONSUMPTION_BY_HEATING = """
    SELECT ts::DATE AS day, heating_category, sum(consumption_kwh) AS consumption_kwh
    FROM private_consumption GROUP BY 1, 2"""

REALTIME_PRICES_HOURLY = f"""
    SELECT date_trunc('hour', ts) AS hour, price_area,
           avg({CONSUMER_PRICE}) AS avg_price, avg(spot_price_dkk_mwh) AS avg_spot_mwh,
           if(hour < '2025-11-13', 'stored', 'fresh') AS origin
    FROM spot_prices WHERE ts >= '2025-11-13' OR created_at < '2025-11-13' GROUP BY 1, 2"""

REFRESHED_ROLLUPS = f"""
    WITH readings (rollup_name, grain, lookback, ts, created_at, series, amount) AS (
        SELECT 'prices_daily', 'day', 3, ts, created_at, price_area, {CONSUMER_PRICE} FROM spot_prices
        UNION ALL
        SELECT 'prices_hourly', 'hour', 3, ts, created_at, price_area, {CONSUMER_PRICE} FROM spot_prices
        UNION ALL
        SELECT 'co2_daily', 'day', 3, ts, created_at, price_area, co2_g_per_kwh FROM co2_emissions
        UNION ALL
        SELECT 'consumption_daily_municipality', 'day', 10, ts, created_at,
               municipality_code::VARCHAR, consumption_kwh FROM private_consumption
        UNION ALL
        SELECT 'consumption_daily_heating', 'day', 10, ts, created_at,
               heating_category, consumption_kwh FROM private_consumption)
    SELECT rollup_name, date_trunc(grain, ts) AS bucket, series,
           if(rollup_name LIKE 'consumption%', sum(amount), avg(amount)) AS measure,
           if(rollup_name LIKE '%daily', min(amount), NULL) AS min_measure,
           if(rollup_name LIKE '%daily', max(amount), NULL) AS max_measure
    FROM readings
    WHERE created_at < '2025-11-13'
       OR bucket + to_days(lookback) >= '2025-11-15 08:00'
          AND bucket + ('1 ' || grain)::INTERVAL <= '2025-11-15 07:00'
    GROUP BY 1, 2, 3"""
