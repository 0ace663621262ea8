"""Render briefings as simple HTML chat messages, one per zone and day.

A line with any null value evaluates to null and is omitted from its message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    format_number,
    greatest,
    isnotnull,
    length,
    lit,
    lpad,
    repeat,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from gridspark.functions import clock
from gridspark.functions.numbers import round_for_comparison
from gridspark.operators.briefing import (
    BASELINE_DAYS,
    CAR_BATTERY_KWH,
    RUN_HOURS,
    ZONE_DAY,
    span_label,
)

EVENING_KIND = "evening_briefing"
MORNING_KIND = "morning_forecast"
NO_DATA_KIND = "no_data_alert"
CELL_WIDTH = 9


def evening_messages(briefing: DataFrame, hour_table: DataFrame) -> DataFrame:
    """Build the public message for each day with a briefing: alerts, then the summary and hourly table."""
    charging_cost = col("ev_window_cost")
    baseline_ratio = when(col("expensive"), _format_number(col("ratio"), 1))
    lines = [
        _concat_text(
            "<b>Power prices in ", _zone_name(), " on ", _format_day(), "</b>"
        ),
        _concat_text(
            "<b>Expensive day:</b> ",
            baseline_ratio,
            f" times the mean of the past {BASELINE_DAYS} days",
        ),
        _concat_text("<b>Below zero:</b> ", col("negative_ranges")),
        *_price_lines("Average"),
        _concat_text(
            f"Charging {CAR_BATTERY_KWH} kWh then ",
            when(round_for_comparison(charging_cost) < 0, "earns").otherwise("costs"),
            " about ",
            _format_number(F.abs(charging_cost), 0),
            " kr; in the dearest hour it costs ",
            _format_number(col("ev_peak_cost"), 0),
            " kr.",
        ),
        _concat_text("Mean wind: ", _format_number(col("wind_avg_mw"), 0), " MW"),
        _concat_text("Peak solar: ", _format_number(col("solar_peak_mw"), 0), " MW"),
        _concat_text(
            "Most wind and sun: ",
            _format_window("greenest_start"),
            " (",
            _format_number(col("greenest_mw"), 0),
            " MW)",
        ),
    ]
    columns = {
        "kr/kWh": _format_number(col("price"), 2),
        "wind MW": _format_number(col("wind_mw"), 0),
    }
    hour_blocks = _format_hour_table(hour_table, columns)
    return _build_messages(
        briefing.join(hour_blocks, list(ZONE_DAY)),
        EVENING_KIND,
        [*lines, col("hour_block")],
    )


def morning_messages(briefing: DataFrame, hour_table: DataFrame) -> DataFrame:
    """Build the private message for each day with a complete forecast, clearly marked as unofficial."""
    hour_blocks = _format_hour_table(
        hour_table, {"kr/kWh": _format_number(col("predicted_price"), 2)}
    )
    lines = [
        _concat_text(
            "<b>Price prediction for ", _zone_name(), " on ", _format_day(), "</b>"
        ),
        *_price_lines("Predicted average"),
        col("hour_block"),
        lit(
            "<i>A model made these figures before the auction. They are not official prices.</i>"
        ),
    ]
    return _build_messages(
        briefing.join(hour_blocks, list(ZONE_DAY)), MORNING_KIND, lines
    )


def no_data_messages(briefing: DataFrame) -> DataFrame:
    """Build an operator alert for each zone and day with no price data."""
    line = _concat_text(
        "No prices have been loaded for ", _zone_name(), " on ", _format_day(), "."
    )
    return _build_messages(
        briefing.filter(col("status") == "no_data"), NO_DATA_KIND, [line]
    )


def _build_messages(briefing: DataFrame, kind: str, lines: list[Column]) -> DataFrame:
    return briefing.select(
        *ZONE_DAY, lit(kind).alias("kind"), concat_ws("\n", *lines).alias("message")
    )


def _price_lines(average_label: str) -> list[Column]:
    def format_price_and_hour(prefix: str) -> Column:
        hour = lpad(clock.local_hour(f"{prefix}_ts").cast("string"), 2, "0")
        return _concat_text(
            _format_number(col(f"{prefix}_price"), 2), " at ", hour, ":00"
        )

    cheapest_price = _format_number(col("cheapest_price"), 2)
    return [
        _concat_text(
            f"{average_label}: ", _format_number(col("avg_price"), 2), " kr/kWh"
        ),
        _concat_text(
            "Lowest ",
            format_price_and_hour("low"),
            ", highest ",
            format_price_and_hour("high"),
        ),
        _concat_text(
            f"Best {RUN_HOURS} hours (*): <b>",
            _format_window("cheapest_start"),
            "</b> at ",
            cheapest_price,
            " kr/kWh",
        ),
    ]


def _format_hour_table(hour_table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Render each day's hours (at most 25) as a monospaced table, using the keys of ``columns`` as headers.

    Nulls are left blank, since showing 0 for a missing wind forecast would suggest calm weather.
    """
    line = _concat_text(
        lpad(col("hour_of_day").cast("string"), 2, "0"),
        when(col("in_cheapest"), " *").otherwise("  "),
        *[
            lpad(
                coalesce(name, lit("")),
                greatest(length(name) + 1, lit(CELL_WIDTH)),
                " ",
            )
            for name in columns
        ],
        "  ",
        repeat(lit("█"), col("bar_level")),
    )
    header = "hour" + "".join(name.rjust(CELL_WIDTH) for name in columns)
    sorted_lines = sort_array(
        collect_list(struct("ts", rtrim(line).alias("line")))
    ).line
    block = _concat_text(f"<pre>{header}\n", array_join(sorted_lines, "\n"), "</pre>")
    return (
        hour_table.withColumns(columns)
        .groupBy(*ZONE_DAY)
        .agg(block.alias("hour_block"))
    )


def _concat_text(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))


def _format_number(value: Column, decimals: int) -> Column:
    # Avoid formatting tiny negative values as negative zero, e.g. "-0.00".
    rounds_to_zero = F.abs(value) <= 0.5 / 10**decimals
    return format_number(when(rounds_to_zero, 0.0).otherwise(value), decimals)


def _format_window(start_col: str) -> Column:
    return when(
        isnotnull(start_col),
        span_label(col(start_col), clock.add_hours(start_col, RUN_HOURS - 1)),
    )


def _format_day() -> Column:
    return date_format("local_day", "EEE d MMM yyyy")


def _zone_name() -> Column:
    name = col("price_area")
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        name = replace(name, lit(character), lit(entity))
    return name
