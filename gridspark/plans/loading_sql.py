"""DuckDB reference SQL for the ingestion and audit queries."""

from gridspark.plans.inputs_sql import HOURLY_PRICES, CONSUMER_PRICE

_WELL_FORMED = (
    "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)
_USABLE = f"http_status = 200 AND {_WELL_FORMED}"
_IN_WINDOW = "ts >= window_start AND ts < window_end"
_TRACKED = "price_area IN (SELECT price_area FROM price_areas)"
_LATEST_FIRST = "fetched_at DESC, response_id DESC, position DESC"
_CONSUMPTION_KEY = "ts, municipality_code, housing_category, heating_category"


def _parse_timestamp(expr: str) -> str:
    pattern = (
        r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d)?(Z|[+-]\d\d:\d\d)?"
    )
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN timezone('UTC', try_cast(
        regexp_replace({expr}, '{pattern}', '\\1\\2') AS TIMESTAMP)) END"""


def _explode_json_arrays(datasets: str, **array_paths: str) -> str:
    """Build SQL that explodes JSON arrays in the datasets' valid responses to one row per position."""
    extract_exprs = ", ".join(
        f"CASE WHEN {_USABLE} THEN json_extract_string(body, '$.{path}[*]') END AS {name}_list"
        for name, path in array_paths.items()
    )
    return f"""
        SELECT response_id, dataset, location, window_start, window_end, fetched_at,
               generate_subscripts({next(iter(array_paths))}_list, 1) AS position,
               {", ".join(f"unnest({name}_list) AS {name}" for name in array_paths)}
        FROM (SELECT * EXCLUDE (body), {extract_exprs}
              FROM (SELECT DISTINCT * FROM feed_responses WHERE dataset IN ({datasets})))"""


def _deduplicate(source_query: str, key: str, condition: str) -> str:
    return f"""
        SELECT *, min(fetched_at) OVER (PARTITION BY {key}) AS first_fetch
        FROM ({source_query}) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {_LATEST_FIRST}) = 1"""


def _upsert_query(table: str, deduped_query: str, key: str, measures: str) -> str:
    return f"""
        WITH winners AS MATERIALIZED ({deduped_query})
        SELECT {key}, {measures}, coalesce(created_at, first_fetch) AS created_at
        FROM winners LEFT JOIN (SELECT {key}, created_at FROM {table}) USING ({key})
        UNION ALL
        SELECT {key}, {measures}, created_at FROM {table} ANTI JOIN winners USING ({key})"""


_PRICE_DATASETS = "'Elspotprices', 'DayAheadPrices'"
_DEDUPED_PRICES = _deduplicate(
    f"""SELECT *, dataset = 'Elspotprices' AS hourly, (r ->> 'PriceArea') AS price_area,
               {_parse_timestamp("if(hourly, r ->> 'HourUTC', r ->> 'TimeUTC')")} AS ts,
               if(hourly, r ->> 'SpotPriceDKK', r ->> 'DayAheadPriceDKK')::DOUBLE
                   AS spot_price_dkk_mwh
        FROM ({_explode_json_arrays(_PRICE_DATASETS, r="records")})""",
    "ts, price_area",
    f"{_IN_WINDOW} AND {_TRACKED} AND hourly = (ts < '2025-10-01')",
)
_DEDUPED_FORECASTS_BY_TYPE = _deduplicate(
    f"""SELECT *, {_parse_timestamp("r ->> 'HourUTC'")} AS ts, (r ->> 'PriceArea') AS price_area,
               (r ->> 'ForecastType') AS kind, (r ->> 'ForecastDayAhead')::DOUBLE AS mw
        FROM ({_explode_json_arrays("'Forecasts_Hour'", r="records")})""",
    "ts, price_area, kind",
    f"{_IN_WINDOW} AND {_TRACKED} AND kind IN ('Onshore Wind', 'Offshore Wind', 'Solar')",
)
_DEDUPED_PRODUCTION = f"""
    SELECT ts, price_area, min(first_fetch) AS first_fetch,
           max(mw) FILTER (kind = 'Onshore Wind') AS wind_onshore_mw,
           max(mw) FILTER (kind = 'Offshore Wind') AS wind_offshore_mw,
           max(mw) FILTER (kind = 'Solar') AS solar_mw
    FROM ({_DEDUPED_FORECASTS_BY_TYPE}) GROUP BY 1, 2"""
_DEDUPED_CO2 = _deduplicate(
    f"""SELECT *, {_parse_timestamp("r ->> 'Minutes5UTC'")} AS ts, (r ->> 'PriceArea') AS price_area,
               (r ->> 'CO2Emission')::DOUBLE AS co2_g_per_kwh
        FROM ({_explode_json_arrays("'CO2Emis'", r="records")})""",
    "ts, price_area",
    f"{_IN_WINDOW} AND price_area IS NOT NULL",
)
_DEDUPED_CONSUMPTION = _deduplicate(
    f"""SELECT *, {_parse_timestamp("r ->> 'TimeUTC'")} AS ts,
               (r ->> 'MunicipalityCode')::BIGINT AS municipality_code,
               (r ->> 'HousingCategory') AS housing_category,
               (r ->> 'HeatingCategory') AS heating_category,
               (r ->> 'ConsumptionkWh')::DOUBLE AS consumption_kwh
        FROM ({_explode_json_arrays("'PrivateConsumptionHeatingHour'", r="records")})""",
    _CONSUMPTION_KEY,
    f"{_IN_WINDOW} AND municipality_code || housing_category || heating_category IS NOT NULL",
)
_WEATHER_ELEMENTS = _explode_json_arrays(
    "'weather_archive', 'weather_live'",
    moment="hourly.time",
    wind="hourly.wind_speed_100m",
    sun="hourly.shortwave_radiation",
    warmth="hourly.temperature_2m",
)
_DEDUPED_WEATHER = _deduplicate(
    f"""SELECT *, {_parse_timestamp("moment")} AS ts, wind::DOUBLE AS wind_speed_100m_ms,
               sun::DOUBLE AS shortwave_radiation_wm2, warmth::DOUBLE AS temperature_2m_c,
               ts::DATE - fetched_at::DATE AS ahead
        FROM ({_WEATHER_ELEMENTS})""",
    "ts, location",
    f"""{_IN_WINDOW} AND location IS NOT NULL AND wind IS NOT NULL
        AND if(dataset = 'weather_archive', ahead < -2, ahead BETWEEN -2 AND 1)""",
)
_VINTAGE_ELEMENTS = _explode_json_arrays(
    "'weather_previous_day'",
    moment="hourly.time",
    wind="hourly.wind_speed_100m_previous_day1",
)
_DEDUPED_VINTAGES = _deduplicate(
    f"""SELECT *, {_parse_timestamp("moment")} AS ts, wind::DOUBLE AS day_before_ms
        FROM ({_VINTAGE_ELEMENTS})""",
    "ts, location",
    "ts >= '2024-04-01' AND location IS NOT NULL AND wind IS NOT NULL",
)
_GAS_ELEMENTS = _explode_json_arrays(
    "'gas_chart'",
    seconds="chart.result[0].timestamp",
    quoted="chart.result[0].indicators.quote[0].close",
)
_DEDUPED_GAS = _deduplicate(
    f"""SELECT *, to_timestamp(seconds::BIGINT)::DATE AS trade_date, quoted::DOUBLE AS close_eur_mwh
        FROM ({_GAS_ELEMENTS})""",
    "trade_date",
    "trade_date >= '2020-12-01' AND quoted IS NOT NULL",
)

# Maps each market table to (deduplicated source query, key columns, measure columns).
_MARKET_UPSERT_SPECS = {
    "spot_prices": (_DEDUPED_PRICES, "ts, price_area", "spot_price_dkk_mwh"),
    "production_forecasts": (
        _DEDUPED_PRODUCTION,
        "ts, price_area",
        "wind_onshore_mw, wind_offshore_mw, solar_mw",
    ),
    "co2_emissions": (_DEDUPED_CO2, "ts, price_area", "co2_g_per_kwh"),
    "private_consumption": (_DEDUPED_CONSUMPTION, _CONSUMPTION_KEY, "consumption_kwh"),
}

LOADED_SPOT_PRICES = f"""
    SELECT ts, price_area, spot_price_dkk_mwh, {CONSUMER_PRICE} AS price_dkk_kwh, created_at
    FROM ({_upsert_query("spot_prices", *_MARKET_UPSERT_SPECS["spot_prices"])})"""
LOADED_PRODUCTION = _upsert_query(
    "production_forecasts", *_MARKET_UPSERT_SPECS["production_forecasts"]
)
LOADED_CO2 = _upsert_query("co2_emissions", *_MARKET_UPSERT_SPECS["co2_emissions"])
LOADED_CONSUMPTION = _upsert_query(
    "private_consumption", *_MARKET_UPSERT_SPECS["private_consumption"]
)
LOADED_WEATHER = _upsert_query(
    "weather_forecasts",
    _DEDUPED_WEATHER,
    "ts, location",
    "wind_speed_100m_ms, shortwave_radiation_wm2, temperature_2m_c",
)
LOADED_VINTAGES = f"""
    SELECT ts, location, day_before_ms, first_fetch AS created_at FROM ({_DEDUPED_VINTAGES})"""
LOADED_GAS = _upsert_query("gas_prices", _DEDUPED_GAS, "trade_date", "close_eur_mwh")

_UPSERTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS asset, date_trunc('month', ts)::DATE AS month_start,
               old IS NULL AS inserted, old IS NOT NULL AND old IS DISTINCT FROM new AS changed
        FROM (SELECT {key}, [{measures}] AS new FROM ({deduped_query}))
        LEFT JOIN (SELECT {key}, [{measures}] AS old FROM {table}) USING ({key})"""
    for table, (deduped_query, key, measures) in _MARKET_UPSERT_SPECS.items()
)
_STORED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS asset, date_trunc('month', ts)::DATE AS month_start, ts, created_at,
               {key.split(", ")[1]}::VARCHAR AS series, {measures.split(", ")[0]} AS measure
        FROM {table}"""
    for table, (_, key, measures) in _MARKET_UPSERT_SPECS.items()
)
_ASSETS = f"SELECT unnest({list(_MARKET_UPSERT_SPECS)}) AS asset"

NIGHTLY_COUNTS = f"""
    WITH loaded AS (SELECT * FROM ({_UPSERTS}) WHERE month_start = '2025-11-01'),
    stored AS (SELECT asset, count(*) AS before FROM ({_STORED_ROWS}) GROUP BY 1)
    SELECT asset, count(month_start) AS rows_upserted, count(*) FILTER (inserted) AS rows_inserted,
           count(*) FILTER (changed) AS rows_changed,
           coalesce(max(before), 0) + rows_inserted AS rows_after
    FROM ({_ASSETS}) LEFT JOIN loaded USING (asset) LEFT JOIN stored USING (asset) GROUP BY 1"""

BACKFILL_OUTCOMES = f"""
    WITH wanted AS (
        SELECT asset, unnest(generate_series(
            DATE '2021-01-01', DATE '2025-11-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM ({_ASSETS})),
    pending AS (SELECT * FROM wanted EXCEPT SELECT asset, month_start FROM load_log WHERE status = 'OK'),
    answers AS (
        SELECT window_start, window_end, CASE
            WHEN dataset IN ({_PRICE_DATASETS}) THEN 'spot_prices'
            WHEN dataset = 'Forecasts_Hour' THEN 'production_forecasts'
            WHEN dataset = 'CO2Emis' THEN 'co2_emissions'
            WHEN dataset = 'PrivateConsumptionHeatingHour' THEN 'private_consumption' END AS asset
        FROM feed_responses WHERE {_USABLE}),
    loaded AS (
        SELECT asset, month_start, count(*) AS upserted, count(*) FILTER (inserted) AS added
        FROM ({_UPSERTS}) GROUP BY 1, 2),
    stored AS (SELECT asset, month_start, count(*) AS before FROM ({_STORED_ROWS}) GROUP BY 1, 2)
    SELECT asset, month_start,
           if(EXISTS (SELECT 1 FROM answers a WHERE a.asset = p.asset AND window_end > p.month_start
                      AND window_start < p.month_start + INTERVAL 1 MONTH), 'OK', 'FAIL') AS status,
           coalesce(upserted, 0) AS rows_upserted, coalesce(added, 0) AS rows_inserted,
           coalesce(before, 0) + coalesce(added, 0) AS rows_after
    FROM pending p
    LEFT JOIN loaded USING (asset, month_start) LEFT JOIN stored USING (asset, month_start)"""

MONTHLY_CONTROL_TOTALS = f"""
    SELECT asset, month_start,
           month_start + INTERVAL 1 MONTH + INTERVAL 30 DAY <= '2025-11-15 08:00' AS compacted,
           count(*) AS row_count, count(DISTINCT series) AS series_count,
           min(ts) AS first_ts, max(ts) AS last_ts, sum(measure) AS measure_sum
    FROM ({_STORED_ROWS}) GROUP BY 1, 2"""

ROW_COUNTS = f"""
    SELECT coalesce(asset, 'total') AS asset, count(ts) AS approx_rows
    FROM ({_ASSETS}) LEFT JOIN ({_STORED_ROWS}) USING (asset) GROUP BY ROLLUP (asset)"""

LATE_ARRIVALS = f"""
    WITH flagged AS (
        SELECT *, created_at > ts::DATE + if(asset = 'private_consumption', 10, 3) AS late,
               (epoch_us(created_at) - epoch_us(ts)) / 3.6e9 AS delay
        FROM ({_STORED_ROWS}) WHERE asset <> 'production_forecasts')
    SELECT asset, month_start, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
           count(DISTINCT (ts::DATE, series)) FILTER (late) AS stale_buckets,
           avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours
    FROM flagged GROUP BY 1, 2"""

_RECORD_DATASETS = (
    f"{_PRICE_DATASETS}, 'Forecasts_Hour', 'CO2Emis', 'PrivateConsumptionHeatingHour'"
)
RESPONSE_AUDIT = f"""
    WITH responses AS (
        SELECT dataset, count(*) AS copies, coalesce(any_value(http_status) = 200, false) AS answered,
               bool_and({_WELL_FORMED}) AS well_formed
        FROM feed_responses GROUP BY dataset, response_id),
    records AS (
        SELECT *, r ->> (CASE WHEN dataset IN ('Elspotprices', 'Forecasts_Hour') THEN 'HourUTC'
                              WHEN dataset = 'CO2Emis' THEN 'Minutes5UTC' ELSE 'TimeUTC' END) AS moment,
               {_parse_timestamp("moment")} AS ts,
               ts IS NULL OR if(dataset = 'PrivateConsumptionHeatingHour',
                   (r ->> 'MunicipalityCode') || (r ->> 'HousingCategory') || (r ->> 'HeatingCategory'),
                   r ->> 'PriceArea') IS NULL AS bad
        FROM ({_explode_json_arrays(_RECORD_DATASETS, r="records")})),
    record_counts AS (
        SELECT dataset, count(position) AS records, count(*) FILTER (bad) AS bad_keys,
               count(*) FILTER (NOT bad AND NOT ({_IN_WINDOW})) AS outside_window
        FROM (SELECT unnest([{_RECORD_DATASETS}]) AS dataset) LEFT JOIN records USING (dataset)
        GROUP BY 1),
    response_counts AS (
        SELECT dataset, count(*) AS responses, sum(copies - 1)::BIGINT AS repeated_rows,
               count(*) FILTER (NOT answered) AS failed,
               count(*) FILTER (answered AND NOT well_formed) AS malformed,
               count(*) FILTER (answered AND well_formed) AS usable
        FROM responses GROUP BY 1)
    SELECT * FROM response_counts LEFT JOIN record_counts USING (dataset)"""

CONSUMPTION_REVISIONS = f"""
    SELECT {_CONSUMPTION_KEY}, if(created_at IS NULL, 'insert', 'update') AS change_type,
           stored.consumption_kwh AS old_kwh, winners.consumption_kwh AS new_kwh, fetched_at
    FROM ({_DEDUPED_CONSUMPTION}) winners
    LEFT JOIN private_consumption stored USING ({_CONSUMPTION_KEY})
    WHERE created_at IS NULL OR old_kwh IS DISTINCT FROM new_kwh"""

PRICE_GAPS = f"""
    WITH hourly AS ({HOURLY_PRICES}),
    priced AS (SELECT * FROM hourly WHERE price IS NOT NULL),
    gaps AS (
        SELECT a.price_area, a.ts + INTERVAL 1 HOUR AS gap_start, b.ts AS gap_end,
               date_diff('hour', gap_start, gap_end) AS hours
        FROM priced a ASOF JOIN priced b ON a.price_area = b.price_area AND a.ts < b.ts)
    SELECT *, hours - (SELECT count(*) FROM hourly h WHERE h.price_area = g.price_area
                       AND h.ts >= gap_start AND h.ts < gap_end) AS absent_hours
    FROM gaps g WHERE hours > 0"""
