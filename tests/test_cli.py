"""End-to-end CLI tests, from argument parsing to exit code."""

import shlex

import pytest

from daytally.cli import reports
from daytally.cli.main import COMMANDS, main
from daytally.sources.inputs import RECORD_SCHEMA
from tests.support import assert_rows, run_command_line

REPORT_ARGUMENTS = {
    "volumes": "--first 2025-03-01 --last 2025-05-31",
    "forecast": "--start 2025-06-01",
    "product-trends": "--start 2025-06-01",
    "expected-values": "--start 2025-05-01",
    "expiry-plan": "--keep-since 2025-05-27",
    "storage-audit": "--settled-before 2025-05-29",
}
REPORTS = [
    command.name
    for command in COMMANDS
    if command.run.__module__ == reports.__name__
    and command is not reports.distinct_products
]


@pytest.fixture
def cli(spark, warehouse, sample_inputs, monkeypatch):
    """Provide a runner that executes commands in order until one fails, returning its exit code or 0 on success."""
    monkeypatch.setenv("WAREHOUSE_PATH", warehouse.folder.path)
    monkeypatch.setenv("INPUTS_PATH", sample_inputs)
    return lambda *commands: next(
        (
            exit_code
            for command in commands
            if (exit_code := main(shlex.split(command), spark))
        ),
        0,
    )


def test_run_in_subprocess_persists_tables(warehouse, sample_inputs, tmp_path):
    path_args = ["--warehouse", warehouse.folder.path, "--inputs", sample_inputs]
    conf_args = [
        "--conf",
        "spark.master=local[2]",
        "--conf",
        "spark.sql.parquet.compression.codec=gzip",
    ]
    process = run_command_line(
        ["run", "--date", "2025-05-01", *path_args, *conf_args],
        tmp_path,
        SPARK_CONF="{unreadable",
    )
    assert process.returncode == 0, process.stderr
    assert "Ignoring session settings" in process.stderr and "count=" in process.stderr
    analysis_df = warehouse.read("product_values_analysis")
    assert_rows(analysis_df.select("date"), [("2025-05-01",)])
    assert analysis_df.inputFiles()[0].endswith(".gz.parquet")


@pytest.mark.parametrize(
    "line",
    [
        "extract",
        "extract --date 2025/05/01",
        "extract --date 2025-05-01 --source product_names",
        "analyze --date 2025-05-01",
        "analyze --table absent --date 2025-05-01",
        "analyze-table --table product_names",
        "backfill --first 2025-05-02 --last 2025-05-01",
        "compact --table absent --target-mib 1",
        "sql 'SELECT nothing FROM nowhere'",
        "sql 'create table lost (id int) using parquet'",
        "sql ' SHOW TABLES'",
        "sql 'DROP TABLE product_feed'",
        "sql '/* new */ CREATE TABLE lost (id int) USING parquet'",
        "extract --date 2025-05-01 --table absent_database.sales",
        "analyze --date 2025-05-01 --table default.absent",
    ],
)
def test_failed_command_exits_with_code_one_and_creates_no_table(cli, warehouse, line):
    assert cli(line) == 1
    assert warehouse.table_names() == []


def test_daily_job_commands(cli, warehouse, capsys):
    assert not cli(
        "extract --date 2025-04-30 --append-fallback",
        "analyze --table product_values --date 2025-04-30",
        "analyze --table product_values --date 1999-01-01",
        "extract --date 2025-5-1 --keep-days",
        "analyze --table product_values --date 2025-5-1 --keep-days",
        "run --date 2025-05-02 --keep-days --run-id nightly",
        "run-days --first 2025-05-05 --last 2025-05-05 --keep-days",
        "backfill --first 2025-05-06 --last 2025-05-07",
        "analyze-table --table product_values --output recounted",
        "attempts nightly",
    )
    recomputed_rows = warehouse.read("recounted").drop("analysis_time").collect()
    assert len(recomputed_rows) == 6
    assert_rows(
        warehouse.read("product_values_analysis").drop("analysis_time"), recomputed_rows
    )
    assert "nightly|process" in capsys.readouterr().out


def test_table_maintenance_commands(cli, warehouse):
    assert not cli(
        "load-arrivals --table sales --until 2025-03-04",
        "load-arrivals --table sales --until 2025-03-08",
        "append --table sales --source sales --delivery blind",
        "compact --table sales --dates 2025-03-03 2025-03-05 --target-mib 64",
        "repair --table sales",
        "update-names --table sales",
        "delete-unlisted --table sales",
        "archive --table sales --to old_sales --before 2025-03-04",
        "rollback --table sales 2",
        "diff --table sales 2 3 --save-as doubled",
        "history --table sales --save-as commits",
        "files --table sales",
    )
    modes = [row.mode for row in warehouse.read("commits").sort("entry").collect()]
    assert modes == [
        *["append"] * 3,
        "compact",
        "remove_repeats",
        "update",
        "delete",
        "archive",
        "rollback",
    ]
    assert {
        row.copies_after / row.copies_before
        for row in warehouse.read("doubled").collect()
    } == {2}


def test_create_append_and_add_column_commands(cli, warehouse, capsys):
    assert not cli(
        "create --table notes --schema 'id int, name string'",
        "append-only --table notes on",
        "sql 'SELECT 1 AS id, :name AS name' --param name=a=b --append-to notes",
        "add-column --table notes value double",
        "tables",
        "describe --table notes",
        "read --table notes --version 0",
    )
    assert_rows(warehouse.read("notes"), [(1, "a=b", None)])
    assert "|notes " in capsys.readouterr().out


def test_dml_and_table_property_commands(cli, warehouse, capsys):
    assert not cli(
        f"create --table sales --schema '{RECORD_SCHEMA}' --partition-by date --property owner=shop --property tier=1",
        "properties --table sales --set compression=zstd --set tier=",
        "insert --table sales \"VALUES (1, 'mug', 2, '2025-05-01'), (2, 'cup', -1, '2025-05-01')\"",
        "delete --table sales --where 'value < 0'",
        "update --table sales 'value = value * 100' --where 'id = 1'",
        "refresh --table sales",
        "verify --table sales",
        "partitions --table sales",
    )
    assert warehouse.table("sales").properties == {
        "owner": "shop",
        "compression": "zstd",
    }
    assert_rows(
        warehouse.read("sales_analysis").select("record_count", "total_value"),
        [(1, 200.0)],
    )
    assert "|2025-05-01|1 " in capsys.readouterr().out


def test_run_days_fails_if_any_day_fails(cli, caplog):
    assert (
        cli("run-days --first 2025-05-01 --last 2025-05-02 --source product_names") == 1
    )
    assert "The runs for 2025-05-01, 2025-05-02 failed" in caplog.text


def test_ingestion_and_downstream_job_commands(cli, warehouse, sample_inputs, tmp_path):
    landing_dir = tmp_path / "inbox"
    stream_dir = tmp_path / "arriving"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("id,name,value,date\n1,mug,2.5,2025-05-01\n")
    warehouse.spark.read.parquet(
        f"{sample_inputs}/timed_records.parquet"
    ).write.parquet(str(stream_dir))
    assert not cli(
        f"load-files {landing_dir} --format csv --table delivered",
        "load-validated --source delivered --table validated",
        "append-stamped --source delivered --table stamped",
        "read --table stamped --between 2000-01-01 9999-01-01 --save-as recent",
        "migrate --source recent --table migrated",
        "analyze-sources stamped=id,value,created_at",
        "backfill-missed --first 2025-03-01 --last 2025-05-31 --table missed",
        f"stream hours {stream_dir} --table hours --checkpoint {tmp_path / 'checkpoint'}",
        "job daytally.examples.weekday_statistics --table validated --output weekdays",
    )
    for name in ("weekdays", "migrated_analysis", "stamped_analysis"):
        assert_rows(
            warehouse.read(name).select("record_count", "total_value"), [(1, 2.5)]
        )
    assert (
        not warehouse.read("hours").isEmpty()
        and not warehouse.read("missed_analysis").isEmpty()
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_can_be_saved(cli, warehouse, name):
    assert not cli(f"{name} {REPORT_ARGUMENTS.get(name, '')} --save-as report")
    assert warehouse.table("report").snapshot().row_count > 0


def test_distinct_products_reads_saved_sketches(cli, capsys):
    assert not cli(
        "sketch-products --save-as sketches",
        "distinct-products --table sketches --show 200",
    )
    assert "|all " in capsys.readouterr().out
