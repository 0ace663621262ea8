from datetime import date

import pytest

from gridspark import cli
from tests.support import utc


def test_keyword_parameters_are_parsed_as_typed_options():
    parse = cli.build_parser().parse_args
    options = parse(
        "evening_briefing tables --as-of 2025-11-15T22:15+01:00 --first-day 2025-11-16".split()
    )
    assert (options.as_of, options.first_day) == (
        utc("2025-11-15T21:15"),
        date(2025, 11, 16),
    )
    options = parse(["ingest_co2", "tables", "--last-month", "2025-10"])
    assert (options.first_month, options.last_month) == (None, date(2025, 10, 1))
    options = parse(
        "publish_dashboard tables --as-of 2025-11-15 --zones DK1 DK2 --municipalities 101".split()
    )
    assert (options.zones, options.municipalities) == (["DK1", "DK2"], [101])


def test_scheduled_job_requires_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_cycle", "tables"])
    assert "--day" in capsys.readouterr().err


def test_save_option_writes_result_to_parquet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "top_municipalities",
            small_dir,
            "--as-of=2025-11-15",
            "--limit=3",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3
