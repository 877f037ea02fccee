"""CLI commands, from the initial load through routine maintenance."""

import pytest

from farelake.cli import build_parser, execute, main
from farelake.sources.monthly import MonthlyTable
from farelake.sources.store import IncompleteCommitError
from tests.faults import SimulatedCrash, crash_on_publish
from tests.records import FEED_COLUMNS, LEGACY_COLUMNS, trip, write_records


@pytest.fixture
def call(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(command):
        execute(spark, build_parser().parse_args(command.split()))
        return capsys.readouterr().out

    return run_command


def test_build_maintenance_and_report_commands(call, tmp_path):
    def write_source(name, *records):
        return write_records(tmp_path / f"{name}.parquet", records, FEED_COLUMNS)

    def get_revenue(month="All"):
        return (
            call(f"report kpis_formatted --month {month} {lake_args}")
            .split("$")[1]
            .split()[0]
        )

    lake_args = f"--lake {tmp_path}/lake"
    call(
        f"run --raw {write_source('raw', trip(fare=1), trip('2024-02-12', fare=2))} {lake_args}"
    )
    assert (get_revenue(), get_revenue("2024-02")) == ("3", "2")

    call(
        f"load-deliveries --source {write_source('feed', trip(fare=4, delivered='2024-02-01'))} {lake_args}"
    )
    call(f"rebuild-months 2024-01 {lake_args}")
    call(
        f"replace-dates 2024-02-12 --source {write_source('again', trip('2024-02-12', fare=8))} {lake_args}"
    )
    call(
        f"apply-corrections --source {write_source('fix', trip('2024-02-13', fare=16))} {lake_args}"
    )
    call(f"compact silver {lake_args}")
    assert "false" in call(f"check sync {lake_args}")

    call(f"refresh-gold 2024-01 2024-02 {lake_args}")
    call(
        f"add-month 2024-03 --source {write_source('march', trip('2024-03-03', fare=32))} {lake_args}"
    )
    assert "false" not in call(f"check sync {lake_args}")

    call(
        f"merge-batch tonight --source {write_source('batch', trip(fare=64))} {lake_args}"
    )
    call(
        f"stream gold --source {write_source('live', trip(fare=128))} --checkpoint {tmp_path}/c {lake_args}"
    )
    assert get_revenue() == "253"
    assert "top_zones" in call(f"report all {lake_args}")
    assert "top_zone_lead" in call(f"report findings {lake_args}")
    assert "2024-03" in call(f"report available_months {lake_args}")
    assert "Sunday" in call(f"report weekend_comparison --month 2024-03 {lake_args}")
    assert "trips" in call(f"report hourly_volume {lake_args}") + call(
        f"report peak_ratio {lake_args}"
    )


def test_update_repair_gate_and_publish_star_commands(
    spark, call, awkward_dir, tmp_path
):
    def write_source(name, *records):
        return write_records(tmp_path / f"{name}.parquet", records, FEED_COLUMNS)

    lake_args = f"--lake {tmp_path}/lake"
    raw_path = write_source("raw", trip(fare=1), trip(fare=2, riders=0, vendor=2))
    call(f"run --raw {raw_path} {lake_args}")
    call(f"update --reissued {write_source('fix', trip(fare=4))} {lake_args}")
    call(f"quarantine {tmp_path}/rejects --source {raw_path}")
    call(f"repair {tmp_path}/rejects {lake_args}")
    call(
        f"gate --source {write_source('feed', trip(fare=8, delivered='2024-02-01'))} {lake_args}"
    )
    assert "published" in call(f"check deliveries {lake_args}")
    call(
        f"publish-star {tmp_path}/star --zones {awkward_dir}/zone_lookup.parquet {lake_args}"
    )
    facts = spark.read.parquet(f"{tmp_path}/star/trips").collect()
    assert sorted(fact.fare_amount for fact in facts) == [2, 4, 8]


def test_individual_layers_run_with_custom_rules_and_paths(spark, call, tmp_path):
    raw_path = write_records(tmp_path / "raw.parquet", [trip(fare=5), trip(fare=50)])
    (tmp_path / "rules.toml").write_text(
        'months = ["2024-01"]\nfare_dollars = [0, 10]\n'
    )
    lake_args = f"--lake {tmp_path}/lake --silver {tmp_path}/cheap"
    call(f"run --only bronze --raw {raw_path} {lake_args}")
    call(f"run --only silver --rules {tmp_path}/rules.toml {lake_args}")
    assert MonthlyTable(spark, f"{tmp_path}/cheap").read().count() == 1
    assert [path.name for path in (tmp_path / "lake").iterdir()] == ["bronze"]


def test_only_silver_writer_recovers_incomplete_silver_commit(call, tmp_path):
    raw_path = write_records(tmp_path / "raw.parquet", [trip()])
    lake_args = f"--lake {tmp_path}/lake"
    with crash_on_publish("silver/pickup_month"), pytest.raises(SimulatedCrash):
        call(f"run --raw {raw_path} {lake_args}")
    with pytest.raises(IncompleteCommitError):
        call(f"merge-batch tonight --source {raw_path} {lake_args}")
    call(f"run --only silver --resume {lake_args}")
    assert "silver" in call(f"check months {lake_args}")


def test_stream_reads_schema_from_file(spark, call, tmp_path):
    legacy_path = write_records(
        tmp_path / "old.parquet", [trip(), trip(riders=0.0)], LEGACY_COLUMNS
    )
    path_args = f"--checkpoint {tmp_path}/checkpoint --lake {tmp_path}/lake"
    call(f"stream silver --source {legacy_path} --schema-of {legacy_path} {path_args}")
    for table in ("silver", "quarantine"):
        assert MonthlyTable(spark, f"{tmp_path}/lake/{table}").read().count() == 1


def test_query_writes_full_result_and_fails_if_output_exists(
    spark, call, awkward_dir, tmp_path
):
    command = (
        f"query rule_failure_counts {awkward_dir} --show 1 --output {tmp_path}/counts"
    )
    call(command)
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 8
    with pytest.raises(Exception, match="already exists"):
        call(command)


@pytest.mark.parametrize(
    "line",
    [
        "run --lake x",
        "run --lake x --raw y --rules absent.toml",
        "query no_such_query x",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
