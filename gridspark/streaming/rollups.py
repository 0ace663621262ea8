"""Daily rollups maintained incrementally from streams of readings that may arrive out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    try_divide,
    when,
)

from gridspark.functions.clock import utc_day
from gridspark.operators.rollups import Rollup, is_late_arrival
from gridspark.sources.tables import CO2_EMISSIONS, PRIVATE_CONSUMPTION, Table
from gridspark.sources.warehouse import Warehouse, get_affected_periods
from gridspark.streaming.batches import LAST_BATCH, Landing, accumulate, added

LIVE_CO2 = Table(
    "live_co2_daily",
    {
        "day": "date",
        "price_area": "string",
        "readings": "bigint",
        "avg_co2": "double",
        "min_co2": "double",
        "max_co2": "double",
    },
    key=("day", "price_area"),
    time="day",
    monthly=True,
    bookkeeping=(("co2_sum", "double"), ("co2_count", "bigint"), *LAST_BATCH),
)
LIVE_HEATING = Table(
    "live_consumption_daily_heating",
    {
        "day": "date",
        "heating_category": "string",
        "readings": "bigint",
        "late_rows": "bigint",
        "consumption_kwh": "double",
    },
    key=("day", "heating_category"),
    time="day",
    monthly=True,
    bookkeeping=LAST_BATCH,
)


def stream_co2_daily(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Maintain daily carbon intensity per zone, excluding late-arriving readings.

    Lateness is based on each row's ingestion time, so it does not depend on processing order.
    """
    co2_col = "co2_g_per_kwh"
    merge_functions = dict.fromkeys(("readings", "co2_sum", "co2_count"), added)
    merge_functions |= {"min_co2": least, "max_co2": greatest}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(utc_day("ts").alias("day"), "price_area").agg(
            count("*").alias("readings"),
            F.sum(co2_col).alias("co2_sum"),
            count(co2_col).alias("co2_count"),
            F.min(co2_col).alias("min_co2"),
            F.max(co2_col).alias("max_co2"),
        )
        derived_columns = {"avg_co2": try_divide("co2_sum", "co2_count")}
        accumulate(
            warehouse, LIVE_CO2, totals_df, batch_id, merge_functions, derived_columns
        )

    on_time_df = landing.stream(warehouse.spark, CO2_EMISSIONS).filter(
        ~is_late_arrival(CO2_EMISSIONS)
    )
    landing.run(warehouse, LIVE_CO2.name, on_time_df.drop("created_at"), process_batch)
    return warehouse.read(LIVE_CO2)


def stream_consumption_heating(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Maintain daily consumption per heating category, counting late-arriving rows separately."""
    is_late = is_late_arrival(PRIVATE_CONSUMPTION)
    merge_functions = dict.fromkeys(("readings", "late_rows", "consumption_kwh"), added)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(
            utc_day("ts").alias("day"), "heating_category"
        ).agg(
            count_if(~is_late).alias("readings"),
            count_if(is_late).alias("late_rows"),
            F.sum(when(~is_late, col("consumption_kwh"))).alias("consumption_kwh"),
        )
        accumulate(warehouse, LIVE_HEATING, totals_df, batch_id, merge_functions)

    readings_df = landing.stream(warehouse.spark, PRIVATE_CONSUMPTION)
    # Drop unused columns explicitly, since Spark does not push column pruning through foreachBatch.
    pruned_df = readings_df.drop("municipality_code", "housing_category")
    landing.run(warehouse, LIVE_HEATING.name, pruned_df, process_batch)
    return warehouse.read(LIVE_HEATING)


def stream_rollup(warehouse: Warehouse, landing: Landing, rollup: Rollup) -> DataFrame:
    """Maintain any of the five rollups over the streamed rows in the table ``streamed_<rollup>``.

    Each micro-batch upserts the latest row per key and recomputes the affected days. The result is
    therefore independent of the order and number of input files, and duplicate rows are counted once.
    """
    source = rollup.source
    state_table = replace(source, name=f"streamed_{rollup.name}_rows", bookkeeping=())
    output_table = replace(rollup.table, name=f"streamed_{rollup.name}")
    latest_record = F.max(struct("created_at", *source.measures)).alias("latest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if periods := get_affected_periods(source, batch_df):
            merged_df = (
                warehouse.read(state_table, *periods)
                .unionByName(batch_df)
                .groupBy(*source.key)
                .agg(latest_record)
            )
            warehouse.replace(
                state_table, merged_df.select(*source.key, "latest.*"), *periods
            )
            warehouse.replace(
                output_table, rollup.of(warehouse.read(state_table, *periods)), *periods
            )

    landing.run(
        warehouse,
        output_table.name,
        landing.stream(warehouse.spark, source),
        process_batch,
    )
    return warehouse.read(output_table)
