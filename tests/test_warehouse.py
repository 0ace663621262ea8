from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from gridspark.functions.periods import Period
from gridspark.jobs import compaction
from gridspark.session import new_scratch_path
from gridspark.sources.tables import (
    FEED_RESPONSES,
    SPOT_PRICES,
    Snapshot,
    Table,
    IncompleteWriteError,
)
from gridspark.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    files_by_partition,
    create_df,
    append_file,
    collect_rows,
    stop,
    utc,
)

NOTES = Table(
    "notes", {"day": "date", "amount": "double"}, key=("day",), time="day", monthly=True
)
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)
NOW = utc("2025-11-15T08:00")
PRICES = [
    (utc(f"2025-{month}-{day}T12:00"), zone, 1.5, NOW)
    for day in ("20", "10")
    for month in ("08", "09", "10")
    for zone in ("B", "A")
]


def simulate_interrupted_overwrite(warehouse, table, partition):
    """Delete a partition's files to simulate an overwrite that failed before writing their replacements."""
    for file in Path(table.path(warehouse.root)).glob(f"*={partition}/*.parquet"):
        file.unlink()


def test_replace_keeps_other_rows_and_can_empty_a_partition(spark, warehouse_with):
    warehouse = warehouse_with()
    warehouse.save(
        NOTES,
        create_df(
            spark, NOTES, [(date(2025, 1, 1), 1.0), (JANUARY, 2.0), (FEBRUARY, 3.0)]
        ),
    )
    warehouse.replace(
        NOTES,
        create_df(spark, NOTES, [(JANUARY, 9.0)]),
        Period.of_dates(JANUARY, FEBRUARY),
    )
    assert collect_rows(warehouse.read(NOTES)) == [
        (date(2025, 1, 1), 1.0),
        (JANUARY, 9.0),
    ]
    assert not list(Path(warehouse.root, "_staging").iterdir())


def test_interrupted_overwrite_is_recovered_by_next_job(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with()
    warehouse.save(
        NOTES, create_df(spark, NOTES, [(date(2025, 1, 1), 1.0), (JANUARY, 2.0)])
    )
    monkeypatch.setattr(warehouse, "_overwrite", stop)
    with pytest.raises(Stopped):
        warehouse.replace(
            NOTES,
            create_df(spark, NOTES, [(JANUARY, 9.0)]),
            Period.of_dates(JANUARY, JANUARY),
        )
    simulate_interrupted_overwrite(warehouse, NOTES, "2025-01-01")
    with pytest.raises(IncompleteWriteError):
        Snapshot(spark, warehouse.root).read(NOTES)
    for reader_cls in (Warehouse, Snapshot):
        assert collect_rows(reader_cls(spark, warehouse.root).read(NOTES)) == [
            (date(2025, 1, 1), 1.0),
            (JANUARY, 9.0),
        ]


def test_partially_written_table_is_treated_as_missing(spark, warehouse_with):
    warehouse = warehouse_with()
    failing_df = create_df(spark, NOTES, [(JANUARY, 1.0)]).repartition(1)
    with pytest.raises(PySparkException):
        warehouse.save(
            NOTES,
            failing_df.withColumn("amount", raise_error("stopped").cast("double")),
        )
    Path(NOTES.path(warehouse.root)).mkdir(exist_ok=True)
    assert not Warehouse(spark, warehouse.root).holds(NOTES)


def test_wrong_directory_raises_instead_of_loading_no_rows(
    spark, warehouse_with, tmp_path
):
    with pytest.raises(FileNotFoundError, match="feed_responses"):
        Warehouse(spark, tmp_path / "new", tmp_path / "mistyped").read(FEED_RESPONSES)
    with pytest.raises(ValueError, match="not partitioned"):
        compaction.compact_history(Warehouse(spark, warehouse_with().snapshot), NOW)


def test_multi_file_snapshot_is_fully_imported(warehouse_with):
    warehouse = warehouse_with()
    rows = [
        (ts, f"{zone}{suffix}", *rest)
        for suffix in range(4)
        for ts, zone, *rest in PRICES
    ]
    for row in rows:
        append_file(warehouse.snapshot, SPOT_PRICES, [row])
    warehouse.adopt(SPOT_PRICES)
    assert warehouse.partitions(SPOT_PRICES) == [
        date(2025, month, 1) for month in (8, 9, 10)
    ]
    assert collect_rows(warehouse.read(SPOT_PRICES)) == sorted(rows)


def test_read_prunes_partitions_outside_period(warehouse_with):
    warehouse = warehouse_with(spot_prices=PRICES)
    warehouse.adopt(SPOT_PRICES)
    for file in Path(SPOT_PRICES.path(warehouse.root)).glob("*=2025-08-01/*.parquet"):
        file.write_text("Made up for the test: opening this as Parquet would fail.")
    assert warehouse.read(SPOT_PRICES, Period(utc("2025-09-15"))).count() == 6


def test_compaction_sorts_and_compresses_only_months_before_cutoff_and_is_idempotent(
    warehouse_with,
):
    warehouse = warehouse_with(spot_prices=PRICES)
    warehouse.adopt(SPOT_PRICES)
    before = files_by_partition(warehouse.root, SPOT_PRICES)
    assert compaction.compact_history(warehouse, NOW, [SPOT_PRICES]) == 2
    after = files_by_partition(warehouse.root, SPOT_PRICES)
    assert [month for month in sorted(after) if after[month] == before[month]] == [
        "2025-10-01"
    ]
    for file in Path(SPOT_PRICES.path(warehouse.root)).glob(
        "*=2025-0[89]-01/*.parquet"
    ):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
        keys = [
            (row["price_area"], row["ts"]) for row in pq.read_table(file).to_pylist()
        ]
        assert keys == sorted(keys)
    assert collect_rows(warehouse.read(SPOT_PRICES)) == sorted(PRICES)
    assert compaction.compact_history(warehouse, NOW, [SPOT_PRICES]) == 0


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with(spot_prices=PRICES)
    warehouse.adopt(SPOT_PRICES)
    monkeypatch.setattr(warehouse, "_overwrite", stop)
    with pytest.raises(Stopped):
        compaction.compact_history(warehouse, NOW, [SPOT_PRICES])
    simulate_interrupted_overwrite(warehouse, SPOT_PRICES, "2025-09-01")
    restarted = Warehouse(spark, warehouse.root)
    compaction.compact_history(restarted, NOW, [SPOT_PRICES])
    assert collect_rows(restarted.read(SPOT_PRICES)) == sorted(PRICES)
    assert restarted.is_compact(SPOT_PRICES, date(2025, 9, 1))


def test_compaction_cutoff_advances_exactly_thirty_days_after_month_end():
    assert compaction.compaction_cutoff_month(utc("2025-10-30T23:59")) == date(
        2025, 9, 1
    )
    assert compaction.compaction_cutoff_month(utc("2025-10-31T00:00")) == date(
        2025, 10, 1
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    first = new_scratch_path(spark)
    second = new_scratch_path(spark)
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", "/"))


def test_import_writes_monthly_partitions_without_sorting(spark, warehouse_with):
    warehouse = warehouse_with(spot_prices=PRICES)
    status_store = spark._jsparkSession.sharedState().statusStore()
    warehouse.adopt(SPOT_PRICES)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_rows(warehouse.read(SPOT_PRICES)) == sorted(PRICES)


def test_compaction_limits_rows_sorted_per_task(warehouse_with, monkeypatch):
    monkeypatch.setattr("gridspark.sources.warehouse.ROWS_PER_SORT", 100)
    rows = [(utc("2025-08-10"), f"Z{zone:04d}", 1.5, NOW) for zone in range(2000)]
    warehouse = warehouse_with(spot_prices=rows[::-1])
    compaction.compact_history(warehouse, NOW, [SPOT_PRICES])
    files = sorted(Path(SPOT_PRICES.path(warehouse.root)).glob("*/*.parquet"))
    zones_per_file = [pq.read_table(file)["price_area"].to_pylist() for file in files]
    assert max(map(len, zones_per_file)) <= 200
    assert [zone for file_zones in zones_per_file for zone in file_zones] == [
        zone for _, zone, *_ in rows
    ]


def test_interrupted_compacted_import_is_recovered_by_next_job(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with(spot_prices=PRICES)
    monkeypatch.setattr(warehouse, "_overwrite", stop)
    with pytest.raises(Stopped):
        compaction.import_compacted(warehouse, NOW, [SPOT_PRICES])
    restarted = Warehouse(spark, warehouse.root)
    assert collect_rows(restarted.read(SPOT_PRICES)) == sorted(PRICES)
    assert [
        restarted.is_compact(SPOT_PRICES, date(2025, month, 1)) for month in (8, 9, 10)
    ] == [True, True, False]
