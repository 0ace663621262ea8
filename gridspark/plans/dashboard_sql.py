"""DuckDB reference SQL for the dashboard queries."""

from gridspark.jobs import dashboard
from gridspark.plans.inputs_sql import (
    DAILY_PRICES,
    HOURLY_PRICES,
    LOCAL_DAY,
    LOCAL_HOUR,
    LOCAL_TIME,
    LATEST_PREDICTIONS,
    CONSUMER_PRICE,
)
from gridspark.plans.loading_sql import ROW_COUNTS
from gridspark.plans.rollups_sql import CO2_DAILY

_TRAILING_7_ROWS = "ORDER BY day ROWS 6 PRECEDING"

KPI_SUMMARY = f"""
    WITH price AS ({DAILY_PRICES}), co2 AS ({CO2_DAILY}),
    negative AS (SELECT * FROM ({HOURLY_PRICES}) WHERE round(spot, 9) < 0),
    zones AS (
        SELECT price_area,
               (SELECT max(day) FROM price WHERE price_area = z.price_area) AS price_day,
               (SELECT max(day) FROM co2 WHERE price_area = z.price_area
                AND day < (SELECT max(day) FROM co2)) AS co2_day,
               (SELECT count(*) FROM negative WHERE price_area = z.price_area
                AND ts >= '2025-10-16 08:00') AS neg_last30,
               (SELECT count(*) FROM negative WHERE price_area = z.price_area
                AND ts >= '2025-09-16 08:00' AND ts < '2025-10-16 08:00') AS neg_prev30
        FROM price_areas z)
    SELECT z.price_area, price_day, p.avg_price AS price_now, q.avg_price AS price_prev,
           if(round(price_prev, 9) = 0, NULL, (price_now - price_prev) / abs(price_prev) * 100)
               AS price_pct,
           co2_day, c.avg_co2 AS co2_now, d.avg_co2 AS co2_prev,
           if(round(co2_prev, 9) = 0, NULL, (co2_now - co2_prev) / abs(co2_prev) * 100) AS co2_pct,
           neg_last30, neg_prev30, neg_last30 - neg_prev30 AS neg_diff,
           (SELECT max(approx_rows) FROM ({ROW_COUNTS})) AS total_rows
    FROM zones z
    LEFT JOIN price p ON p.price_area = z.price_area AND p.day = price_day
    LEFT JOIN price q ON q.price_area = z.price_area AND q.day = price_day - 1
    LEFT JOIN co2 c ON c.price_area = z.price_area AND c.day = co2_day
    LEFT JOIN co2 d ON d.price_area = z.price_area AND d.day = co2_day - 1"""

LATEST_DAY_AHEAD = f"""
    SELECT ts, price_area, {CONSUMER_PRICE} AS price FROM spot_prices
    WHERE {LOCAL_DAY} = (SELECT max({LOCAL_DAY}) FROM spot_prices)"""

FORECAST_VS_ACTUAL = f"""
    SELECT price_area, ts, predicted_price, price AS actual_price
    FROM ({LATEST_PREDICTIONS}) LEFT JOIN ({HOURLY_PRICES}) USING (price_area, ts)
    WHERE ts >= '2025-11-01 08:00'"""

LIVE_MAE = f"""
    WITH settled AS (
        SELECT * FROM ({LATEST_PREDICTIONS}) JOIN ({HOURLY_PRICES}) USING (price_area, ts)
        WHERE ts >= '2025-10-16 08:00')
    SELECT price_area, round(avg(abs(predicted_price - price)), 3) AS mae, count(ts) AS hours
    FROM price_areas LEFT JOIN settled USING (price_area) GROUP BY 1"""

PRICE_TRENDS = f"""
    WITH daily AS ({DAILY_PRICES}),
    periods AS (
        SELECT 'all' AS period, * FROM daily
        UNION ALL SELECT 'last_12_months', * FROM daily
        WHERE day >= (SELECT max(day) FROM daily) - INTERVAL 12 MONTH
        UNION ALL SELECT 'crisis', * FROM daily WHERE day >= '2021-09-01' AND day < '2023-07-01')
    SELECT *, avg(avg_price) OVER (PARTITION BY period, price_area {_TRAILING_7_ROWS}) AS smoothed_price
    FROM periods"""

DAILY_PRICE_CHANGE = f"""
    WITH daily AS ({DAILY_PRICES})
    SELECT a.*, b.avg_price AS prev_price,
           if(round(prev_price, 9) = 0, NULL, (a.avg_price - prev_price) / abs(prev_price) * 100)
               AS pct_change,
           CASE WHEN round(abs(pct_change), 9) < 0.5 THEN 'unchanged'
                WHEN pct_change > 0 THEN 'up' WHEN pct_change < 0 THEN 'down' END AS direction,
           CASE direction WHEN 'down' THEN 'good' WHEN 'up' THEN 'bad' ELSE 'neutral' END AS verdict
    FROM daily a LEFT JOIN daily b ON a.price_area = b.price_area AND b.day = a.day - 1"""

PRICE_HEATMAP = f"""
    SELECT price_area, date_trunc('month', ts)::DATE AS month_start, {LOCAL_HOUR} AS hour_of_day,
           avg(price) AS avg_price
    FROM ({HOURLY_PRICES}) GROUP BY 1, 2, 3"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"max(avg_price) FILTER (month(month_start) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)
PRICE_HEATMAP_GRID = f"""
    SELECT price_area, year(month_start)::INT AS year, hour_of_day, {_MONTH_PIVOT_COLUMNS}
    FROM ({PRICE_HEATMAP}) GROUP BY 1, 2, 3"""

NEGATIVE_PRICE_HOURS = f"""
    SELECT date_trunc('month', ts)::DATE AS month_start, price_area, count(*) AS negative_hours
    FROM ({HOURLY_PRICES}) WHERE round(spot, 9) < 0 GROUP BY 1, 2"""

DURATION_CURVE = f"""
    SELECT price_area,
           row_number() OVER (PARTITION BY price_area ORDER BY price DESC NULLS FIRST) AS seq,
           price AS avg_price, seq / count(*) OVER (PARTITION BY price_area) * 100 AS pct
    FROM ({HOURLY_PRICES}) WHERE ts >= '2024-11-15 08:00'"""

HOURLY_PROFILE_BY_YEAR = f"""
    SELECT price_area, year({LOCAL_TIME})::INT AS year, {LOCAL_HOUR} AS hour_of_day,
           avg(price) AS avg_price
    FROM ({HOURLY_PRICES}) GROUP BY 1, 2, 3"""

CO2_TREND = f"""
    SELECT price_area, day, avg_co2,
           avg(avg_co2) OVER (PARTITION BY price_area {_TRAILING_7_ROWS}) AS smoothed_co2
    FROM ({CO2_DAILY})"""

DAILY_WIND_SOLAR = f"""
    WITH readings AS (
        SELECT ts::DATE AS day, unnest(['onshore', 'offshore', 'solar']) AS source,
               unnest([wind_onshore_mw, wind_offshore_mw, solar_mw]) AS mw
        FROM production_forecasts)
    SELECT day, source, avg(mw) AS avg_mw,
           avg(avg(mw)) OVER (PARTITION BY source {_TRAILING_7_ROWS}) AS smoothed_mw
    FROM readings GROUP BY 1, 2"""

RENEWABLE_MIX = f"""
    WITH daily AS ({DAILY_WIND_SOLAR}),
    recent AS (
        SELECT source, avg(avg_mw) AS avg_mw FROM daily
        WHERE day >= (SELECT max(day) FROM daily) - INTERVAL 12 MONTH GROUP BY 1)
    SELECT source, avg_mw, avg_mw / nullif(sum(avg_mw) OVER (), 0) * 100 AS share_pct
    FROM (SELECT unnest(['onshore', 'offshore', 'solar']) AS source) LEFT JOIN recent USING (source)"""

WIND_VS_PRICE = f"""
    WITH wind AS (
        SELECT price_area, ts::DATE AS day, avg(wind_onshore_mw + wind_offshore_mw) AS wind_mw
        FROM production_forecasts GROUP BY 1, 2)
    SELECT * FROM wind JOIN ({DAILY_PRICES}) USING (price_area, day)"""

WIND_PRICE_FIT = f"""
    SELECT price_area, count(*) AS days,
           if(count(DISTINCT round(wind_mw, 9)) > 1 AND count(DISTINCT round(avg_price, 9)) > 1,
              corr(avg_price, wind_mw), NULL) AS correlation,
           if(count(DISTINCT round(wind_mw, 9)) > 1,
              covar_pop(avg_price, wind_mw) / var_pop(wind_mw), NULL) AS slope,
           avg(avg_price) - slope * avg(wind_mw) AS intercept,
           min(wind_mw) AS min_wind_mw, max(wind_mw) AS max_wind_mw,
           intercept + slope * min_wind_mw AS fit_at_min, intercept + slope * max_wind_mw AS fit_at_max
    FROM ({WIND_VS_PRICE}) WHERE wind_mw + avg_price IS NOT NULL GROUP BY 1"""

CONSUMPTION_PER_RESIDENT = """
    WITH totals AS (
        SELECT municipality_code, municipality_code::VARCHAR AS code, sum(consumption_kwh) AS kwh
        FROM private_consumption WHERE ts >= '2024-11-16' GROUP BY 1)
    SELECT municipality_code, coalesce(municipality, code) AS municipality,
           repeat('0', greatest(4 - length(code), 0)) || code AS map_key, kwh / 1e6 AS gwh,
           kwh / nullif(population, 0) AS kwh_per_resident
    FROM totals LEFT JOIN municipalities USING (municipality_code)"""

TOP_MUNICIPALITIES = f"""
    SELECT row_number() OVER (ORDER BY round(gwh, 9) DESC, municipality_code)::INT AS place,
           municipality_code, municipality, gwh
    FROM ({CONSUMPTION_PER_RESIDENT}) WHERE gwh IS NOT NULL QUALIFY place <= 15"""

MUNICIPALITY_MONTHLY = """
    SELECT municipality_code, date_trunc('month', ts)::DATE AS month_start,
           sum(consumption_kwh) / 1e6 AS gwh
    FROM private_consumption WHERE ts < '2025-11-01' GROUP BY 1, 2"""

MONTHLY_BY_HEATING = """
    SELECT date_trunc('month', ts)::DATE AS month_start, heating_category,
           CASE heating_category WHEN 'Elvarme eller varmepumpe' THEN 'Electric heating / heat pump'
                                 WHEN 'Andet' THEN 'Other heating' END AS heating_label,
           sum(consumption_kwh) / 1e6 AS gwh
    FROM private_consumption WHERE ts >= '2021-01-01' AND ts < '2025-11-01' GROUP BY 1, 2"""

DATASETS = {
    "kpi_summary": KPI_SUMMARY,
    "latest_day_ahead": LATEST_DAY_AHEAD,
    "forecast_vs_actual": FORECAST_VS_ACTUAL,
    "live_mae": LIVE_MAE,
    "price_trends": PRICE_TRENDS,
    "price_heatmap": PRICE_HEATMAP,
    "negative_price_hours": NEGATIVE_PRICE_HOURS,
    "duration_curve": DURATION_CURVE,
    "hourly_profile_by_year": HOURLY_PROFILE_BY_YEAR,
    "daily_wind_solar": DAILY_WIND_SOLAR,
    "renewable_mix": RENEWABLE_MIX,
    "co2_trend": CO2_TREND,
    "wind_vs_price": WIND_VS_PRICE,
    "wind_price_fit": WIND_PRICE_FIT,
    "consumption_per_resident": CONSUMPTION_PER_RESIDENT,
    "top_municipalities": TOP_MUNICIPALITIES,
    "municipality_monthly": MUNICIPALITY_MONTHLY,
    "monthly_by_heating": MONTHLY_BY_HEATING,
}
MANIFEST = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, (SELECT count(*) FROM ({query})) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count"""
    for name, query in DATASETS.items()
)


# Source rows covered by the rollups after a build on 13 November and a refresh at 08:00 two days later,
# plus the most recent hourly prices. Each dataset's query runs against these filtered source tables.
_VISIBLE_ROWS_TEMPLATE = "FROM main.{table} WHERE created_at < '2025-11-13' OR ts >= '{start}' AND ts < '{end}'"
_HOURLY_ROWS = _VISIBLE_ROWS_TEMPLATE.format(
    table="spot_prices", start="2025-11-12 08:00", end="infinity"
)
_DAILY_ROWS = _VISIBLE_ROWS_TEMPLATE.format(
    table="spot_prices", start="2025-11-13", end="2025-11-15"
)
_CO2_ROWS = _VISIBLE_ROWS_TEMPLATE.format(
    table="co2_emissions", start="2025-11-13", end="2025-11-15"
)
_CONSUMPTION_ROWS = _VISIBLE_ROWS_TEMPLATE.format(
    table="private_consumption", start="2025-11-06", end="2025-11-15"
)
_STORED_ROLLUP_SUBSTITUTIONS = {
    HOURLY_PRICES: HOURLY_PRICES.replace("spot_prices", f"({_HOURLY_ROWS})"),
    DAILY_PRICES: DAILY_PRICES.replace("spot_prices", f"({_DAILY_ROWS})"),
    CO2_DAILY: CO2_DAILY.replace("co2_emissions", f"({_CO2_ROWS})"),
    "FROM private_consumption WHERE ts": f"FROM ({_CONSUMPTION_ROWS}) WHERE ts",
}
_NON_NUMERIC_COLUMNS = (
    "price_day",
    "co2_day",
    "municipality",
    "map_key",
    "heating_label",
)


def _served_numbers_sql(name: str, key_columns: tuple[str, ...]) -> str:
    query = DATASETS[name]
    for original, replacement in _STORED_ROLLUP_SUBSTITUTIONS.items():
        query = query.replace(original, replacement)
    key_exprs = ", ".join(
        "strftime(ts, '%Y-%m-%dT%H:%M:%SZ')" if column == "ts" else column
        for column in key_columns
    )
    return f"""
        SELECT '{name}' AS dataset, row_key, field, value
        FROM (SELECT concat_ws('|', {key_exprs}) AS row_key,
                     COLUMNS(lambda c: c NOT IN {(*key_columns, *_NON_NUMERIC_COLUMNS)})::DOUBLE
              FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE row_key)))"""


SERVED_NUMBERS = " UNION ALL ".join(
    _served_numbers_sql(name, key) for name, key in dashboard.DATASETS.items()
)
