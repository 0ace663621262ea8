"""A small market dataset of edge cases. All data, including the malformed responses, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_response, utc, write_tables

SPECIAL_CHARS_ZONE = ' Ø,"<2>"\\\n '
ZONES = [
    ("A1", "west", "sea", "east"),
    (SPECIAL_CHARS_ZONE, "west", "west", "nowhere"),
    ("", "east", "sea", "sea"),
    ("no data", "west", "sea", "east"),
]
PRICED_ZONES = ["A1", SPECIAL_CHARS_ZONE, "", "a1"]
SITES = ["west", "sea", "east", "West"]
VERSIONS = [
    "2025-07",
    "2025-07-01",
    "2025-06-17",
    "2025-13",
    "2025-02-30",
    "trial",
    "2025-7-9",
]
MUNICIPALITIES = [
    (7, "Ærø", 0),
    (101, "Twin", 500),
    (102, "Twin", None),
    (12345, None, 9),
    (5, "Idle", 1),
]
MUNICIPALITY_CODES = [7, 101, 102, 12345, 999]
HEATING_CATEGORIES = ["Andet", "andet ", "Elvarme eller varmepumpe"]
# Date ranges covering the analysis period boundaries, a year boundary and both DST transitions.
DATE_RANGES = [
    ("2021-08-30", "2021-09-03"),
    ("2023-06-29", "2023-07-03"),
    ("2024-11-13", "2024-11-19"),
    ("2024-12-30", "2025-01-02"),
    ("2025-02-27", "2025-03-03"),
    ("2025-03-21", "2025-04-02"),
    ("2025-09-15", "2025-11-17"),
]
# Timestamps a feed might send: supported formats, followed by unparseable values.
TIME_FORMATS = [
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%dT%H:%MZ",
    "%Y-%m-%dT%H:%M:%S+01:00",
]
BAD_TIMES = [
    None,
    "",
    "2025-11-31T00:00",
    "2025-11-16T24:00",
    "2025-11-16 10:00",
    "2025-11-16T10:00\n",
]
BAD_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    "[]",
    "7",
    "{'records': []}",
    "{} {}",
    "{}}",
    "{},{}",
]


def write_edge_case_market(data_dir, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    return write_tables(
        data_dir,
        price_areas=ZONES,
        municipalities=MUNICIPALITIES,
        spot_prices=_generate_prices(rng),
        production_forecasts=[
            (
                ts,
                zone,
                rng.amount(0, 900),
                5.0 if zone else None,
                rng.amount(0, 3),
                rng.loaded(ts),
            )
            for zone in PRICED_ZONES
            for ts in rng.hours()
        ],
        co2_emissions=[
            (ts + timedelta(minutes=5), zone, rng.amount(0, 300), rng.loaded(ts))
            for zone in ("A1", "A1 ", "")
            for ts in rng.hours(DATE_RANGES[-1:])
        ],
        private_consumption=[
            (
                ts,
                code,
                "Flat",
                heating,
                None if code == 102 else rng.amount(-5, 99),
                rng.loaded(ts),
            )
            for ts in rng.hours()[::7]
            for code in MUNICIPALITY_CODES
            for heating in HEATING_CATEGORIES
        ],
        weather_forecasts=[
            (
                ts,
                site,
                rng.amount(0, 25),
                rng.amount(0, 700),
                rng.amount(-9, 25),
                rng.loaded(ts),
            )
            for site in SITES
            for ts in rng.hours()
        ],
        gas_prices=[
            (
                date(2024, 12, 30) + timedelta(days=offset),
                rng.amount(20, 60),
                utc("2025-11-15"),
            )
            for offset in sorted(rng.sample(range(312), 150))
        ],
        price_predictions=[
            (
                ts,
                zone,
                version,
                rng.amount(-100, 300, 200),
                ts - timedelta(days=rng.randint(1, 2)),
            )
            for zone in PRICED_ZONES
            for ts in rng.hours(DATE_RANGES[3:])
            for version in rng.sample(VERSIONS, rng.randint(1, 2))
        ],
        load_log=[
            ("spot_prices", date(2025, 10, 1), "OK"),
            ("spot_prices", date(2025, 10, 1), "FAIL"),
            ("spot_prices", date(2025, 11, 2), "OK"),
            ("co2_emissions", date(2025, 11, 1), "FAIL"),
            ("co2_emissions", date(2025, 11, 1), "FAIL"),
            ("Private_consumption", date(2025, 11, 1), "OK"),
        ],
        feed_responses=_generate_responses(rng),
    )


class _RandomDataGenerator(random.Random):
    def amount(self, low: int, high: int, divisor: int = 1) -> float | None:
        return None if self.random() < 0.02 else self.randint(low, high) / divisor

    def loaded(self, ts: datetime) -> datetime:
        """Return a load timestamp that is early, exactly on either lateness threshold, or past it."""
        delay = timedelta(
            days=self.choice([-1, 0, 0, 3, 10, 40]), microseconds=self.randint(0, 1)
        )
        return ts.replace(hour=0, minute=0) + delay

    def hours(self, date_ranges=DATE_RANGES) -> list[datetime]:
        """Return hourly timestamps for the date ranges, randomly omitting a few hours and whole days."""
        days = [
            utc(start) + timedelta(days=offset)
            for start, end in date_ranges
            for offset in range((utc(end) - utc(start)).days)
            if self.random() > 0.04
        ]
        return [
            day + timedelta(hours=h)
            for day in days
            for h in range(24)
            if self.random() > 0.01
        ]

    def time_text(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(BAD_TIMES)
        start = self.choice(
            ["2025-09-30", "2025-10-31", "2025-11-11", "2025-11-14", "2025-11-17"]
        )
        ts = utc(start) + timedelta(hours=self.randrange(48))
        return ts.strftime(self.choice(TIME_FORMATS))


def _generate_prices(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for zone in PRICED_ZONES:
        for hour in rng.hours():
            minutes = [0, 15, 30, 59.99] if hour >= utc("2025-10-01") else [0]
            # Days of the month whose prices are constant, zero, negative, null or very high all day.
            fixed_price_by_day = {3: 400.0, 7: 0.0, 12: -80.0, 20: None, 28: 9000.0}
            for minute in rng.sample(minutes, rng.randint(1, len(minutes))):
                price = fixed_price_by_day.get(
                    hour.day,
                    rng.choice([rng.amount(-30000, 90000, 100), -4.0, 4.0, -3.0]),
                )
                rows.append(
                    (hour + timedelta(minutes=minute), zone, price, rng.loaded(hour))
                )
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: _RandomDataGenerator) -> list[tuple]:
    def make_records_body(time_field: str, measure: str, **choices: list) -> dict:
        def make_record() -> dict | None:
            fields = {
                name: rng.choice([*values, *values, None])
                for name, values in choices.items()
            }
            fields |= {
                time_field: rng.time_text(),
                measure: rng.amount(-500, 900),
                "Note": {"a": [1]},
            }
            present_fields = {
                name: value for name, value in fields.items() if rng.random() > 0.02
            }
            return present_fields if rng.random() > 0.01 else None

        return {"total": "many", "records": [make_record() for _ in range(400)]}

    def make_weather_body(*variables: str) -> dict:
        values = {
            name: [rng.amount(0, 25) for _ in range(rng.randint(190, 210))]
            for name in variables
        }
        present_values = {
            name: items for name, items in values.items() if rng.random() > 0.15
        }
        return {
            "records": 3,
            "hourly": {"time": [rng.time_text() for _ in range(200)], **present_values},
        }

    def make_chart_body() -> dict:
        starts = [
            int(utc(day).timestamp())
            for day in ("2020-11-29", "2025-11-05", "2025-11-13")
        ]
        epoch_seconds = [
            rng.choice(starts) + rng.randrange(4 * 86400) for _ in range(12)
        ] + [None, -5]
        quotes = [
            {"close": [rng.amount(20, 60) for _ in range(rng.randint(10, 16))]}
            for _ in range(2)
        ]
        return {
            "chart": {
                "result": [
                    {"timestamp": epoch_seconds, "indicators": {"quote": quotes}},
                    None,
                ]
            }
        }

    weather_variables = ("wind_speed_100m", "shortwave_radiation", "temperature_2m")
    forecast_types = ["Onshore Wind", "Offshore Wind", "Solar", "solar"]
    body_factories = {
        "Elspotprices": lambda: make_records_body(
            "HourUTC", "SpotPriceDKK", PriceArea=PRICED_ZONES
        ),
        "DayAheadPrices": lambda: make_records_body(
            "TimeUTC", "DayAheadPriceDKK", PriceArea=PRICED_ZONES
        ),
        "Forecasts_Hour": lambda: make_records_body(
            "HourUTC",
            "ForecastDayAhead",
            PriceArea=PRICED_ZONES,
            ForecastType=forecast_types,
        ),
        "CO2Emis": lambda: make_records_body(
            "Minutes5UTC", "CO2Emission", PriceArea=PRICED_ZONES
        ),
        "PrivateConsumptionHeatingHour": lambda: make_records_body(
            "TimeUTC",
            "ConsumptionkWh",
            MunicipalityCode=MUNICIPALITY_CODES,
            HousingCategory=["Flat", "Rækkehus"],
            HeatingCategory=HEATING_CATEGORIES,
        ),
        "weather_archive": lambda: make_weather_body(*weather_variables),
        "weather_live": lambda: make_weather_body(*weather_variables),
        "weather_previous_day": lambda: make_weather_body(
            "wind_speed_100m_previous_day1"
        ),
        "gas_chart": make_chart_body,
        "unheard_of": lambda: {"dataset": [1], "records": "none"},
    }
    windows = [
        ("2025-09-01", "2025-12-01"),
        ("2025-10-01", "2025-11-17T12:00"),
        ("2025-11-01", "2025-12-01"),
    ]
    fetch_times = [
        "2025-11-15T20:45",
        "2025-11-16T20:45",
        "2025-11-17T06:45",
        "2025-11-17T07:15",
    ]
    response_ids = iter(rng.sample(range(10_000), 1000))
    rows = []
    for dataset, make_body in body_factories.items():
        responses = [(make_body(), status) for status in (*[200] * 8, 500, None)]
        responses += [
            (text, 200) for text in (*BAD_BODIES, "{}", ' {"records": null}\n')
        ]
        valid_json = json.dumps(make_body())
        responses += [
            (malformed, 200)
            for malformed in (valid_json[:-2], f"{valid_json}x", f"[{valid_json}]")
        ]
        for content, status in responses:
            fetched_at, window, site = map(
                rng.choice, (fetch_times, windows, [*SITES, None])
            )
            row = make_response(
                next(response_ids), dataset, content, fetched_at, window, status, site
            )
            rows += [row] * rng.randint(1, 2)
    rng.shuffle(rows)
    return rows
