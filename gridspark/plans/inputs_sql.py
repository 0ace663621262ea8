"""DuckDB SQL fragments shared by the reference queries.

The queries expect a view named after each table and a connection in the UTC time zone. They favour
plain joins over the window functions used in the Spark plans, so the two cross-check each other.
"""

CONSUMER_PRICE = "spot_price_dkk_mwh / 1000 * 1.25"
LOCAL_TIME = "timezone('Europe/Copenhagen', ts)"
LOCAL_DAY = f"{LOCAL_TIME}::DATE"
LOCAL_HOUR = f"hour({LOCAL_TIME})::INT"

HOURLY_PRICES = f"""
    SELECT price_area, date_trunc('hour', ts) AS ts,
           avg({CONSUMER_PRICE}) AS price, avg(spot_price_dkk_mwh) AS spot
    FROM spot_prices GROUP BY 1, 2"""

DAILY_PRICES = f"""
    SELECT price_area, ts::DATE AS day, avg({CONSUMER_PRICE}) AS avg_price FROM spot_prices GROUP BY 1, 2"""

LATEST_PREDICTIONS = """
    SELECT price_area, ts, model_version, predicted_price, predicted_at FROM price_predictions
    QUALIFY row_number() OVER (
        PARTITION BY price_area, ts ORDER BY predicted_at DESC, model_version DESC) = 1"""


def local_midnight(date_expr: str) -> str:
    return f"timezone('Europe/Copenhagen', ({date_expr})::TIMESTAMP)"
