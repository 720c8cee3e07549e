"""Tests for running user-supplied SQL and jobs."""

from datetime import timedelta

import pytest
from pyspark.errors import ParseException

from daytally import BY_CREATED_DAY, BY_DATE, Warehouse
from daytally.errors import InvalidArgumentError, SchemaMismatchError
from daytally.functions.dates import utc_now
from daytally.plans.analyze import analyze_date
from daytally.plans.user_code import insert_sql, run_job, run_sql
from daytally.sources.inputs import TIMED_SCHEMA
from tests.odd_inputs import write_inputs
from tests.support import assert_rows, get_query_plan


@pytest.fixture
def warehouse(spark, tmp_path, records):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        write_inputs(tmp_path, {"product_names": [(1, "Mug")]}),
    )
    warehouse.table("sales", BY_DATE).replace(
        records((1, "mug", 1.5, "2025-05-01"), (2, "lamp", 4.0, "2025-05-02"))
    )
    return warehouse


def test_query_joins_tables_with_inputs_and_prunes_partitions(warehouse):
    query = "SELECT product_names.name, value FROM Sales JOIN product_names USING (id) WHERE date = :date"
    result_df = run_sql(warehouse, query, {"date": "2025-05-01"})
    assert_rows(result_df, [("Mug", 1.5)])
    assert "PartitionFilters: [isnotnull(date" in get_query_plan(result_df)


def test_parameter_binding_prevents_sql_injection(warehouse):
    # The SQL injection payload is synthetic test data.
    assert_rows(
        run_sql(
            warehouse,
            "SELECT id FROM sales WHERE name = :name",
            {"name": "x' OR '1' = '1"},
        ),
        [],
    )


def test_history_and_files_can_be_queried(warehouse):
    query = "SELECT mode, (SELECT count(*) FROM sales__files) FROM sales__history"
    assert_rows(run_sql(warehouse, query), [("replace_table", 2)])


def test_snapshots_partitions_and_earlier_versions_can_be_queried(warehouse, records):
    table = warehouse.table("sales")
    table.append(records((3, "cup", 2.0, "2025-05-01")))
    table.rollback(1)
    views = [
        "sales__history",
        "sales__snapshots",
        "sales__partitions",
        "sales__v2",
        "sales",
    ]
    query = f"SELECT {', '.join(f'(SELECT count(*) FROM {view})' for view in views)}"
    assert_rows(run_sql(warehouse, query), [(3, 2, 2, 3, 2)])


def test_dotted_metadata_names_resolve_only_in_table_references(warehouse):
    query = """
        WITH loads AS (SELECT mode FROM Sales . `History`) -- sales.files
        SELECT mode, '\U0001f33f sales.files', (SELECT count(*) FROM sales.files WHERE date >= :day), sales.history
        FROM loads, (SELECT max(added_rows) AS history FROM sales.snapshots) sales
        WHERE EXISTS (SELECT 1 FROM sales.v1);"""
    result_df = run_sql(warehouse, query, {"day": "2025-05-02"})
    assert_rows(result_df, [("replace_table", "\U0001f33f sales.files", 1, 2)])


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE sales",
        "-- a new table\nCREATE TABLE lost (id int) USING parquet",
        "WITH rows AS (SELECT * FROM sales) INSERT INTO sales SELECT * FROM rows",
        "TRUNCATE TABLE sales",
    ],
)
def test_run_sql_rejects_non_query_statements(spark, warehouse, statement):
    with pytest.raises(InvalidArgumentError, match="Only queries"):
        run_sql(warehouse, statement)
    assert warehouse.read("sales").count() == 2 and not spark.catalog.tableExists(
        "lost"
    )


def test_run_sql_supports_describe_and_explain_and_rejects_invalid_syntax(warehouse):
    assert run_sql(warehouse, "DESCRIBE sales").count() == 4
    assert (
        "Physical Plan"
        in run_sql(warehouse, "EXPLAIN SELECT * FROM sales").first().plan
    )
    with pytest.raises(ParseException):
        run_sql(warehouse, "SELEKT 1")


def test_insert_sql_matches_columns_by_position_and_uses_utc(warehouse):
    warehouse.create_table("timed", TIMED_SCHEMA, BY_CREATED_DAY)
    values_clause = "VALUES (1, 'mug', 10.5, current_timestamp()), (2, :name, 20.5, current_timestamp())"
    assert insert_sql(warehouse, "timed", values_clause, {"name": "it's"}) == 2
    with pytest.raises(SchemaMismatchError):
        insert_sql(warehouse, "timed", "VALUES (3, 'too short')")
    assert_rows(
        warehouse.read("timed").drop("created_at"),
        [(1, "mug", 10.5), (2, "it's", 20.5)],
    )
    (created_at,) = {row.created_at for row in warehouse.read("timed").collect()}
    assert timedelta(0) <= utc_now() - created_at < timedelta(minutes=5)


def test_analyze_date_supports_external_catalog_tables(spark, warehouse):
    warehouse.read("sales").createGlobalTempView("elsewhere")
    try:
        analyze_date(warehouse, "global_temp.elsewhere", "2025-05-02")
    finally:
        spark.catalog.dropGlobalTempView("elsewhere")
    assert_rows(
        warehouse.read("global_temp_elsewhere_analysis").select("date", "total_value"),
        [("2025-05-02", 4.0)],
    )


def test_run_sql_leaves_session_temp_views_unchanged(spark, warehouse):
    spark.range(7).createTempView("sales")
    try:
        assert (
            run_sql(
                warehouse, "SELECT * FROM sales JOIN product_names USING (id)"
            ).count()
            == 1
        )
        assert spark.table("sales").count() == 7
        assert not spark.catalog.tableExists("product_names")
    finally:
        spark.catalog.dropTempView("sales")


@pytest.mark.parametrize("name", ["sales", "product_names"])
def test_run_sql_rejects_insert_overwrite(warehouse, name):
    original_rows = warehouse.read(name).collect()
    with pytest.raises(InvalidArgumentError, match="Only queries"):
        run_sql(
            warehouse,
            f"INSERT OVERWRITE {name} VALUES ({', '.join(['NULL'] * len(original_rows[0]))})",
        )
    assert_rows(warehouse.read(name), original_rows)


def test_run_job_passes_warehouse_arguments_and_settings_to_script(
    spark, warehouse, tmp_path
):
    script_path = tmp_path / "own_job.py"
    script_path.write_text(
        "def main(warehouse, arguments):\n"
        "    return warehouse.read(arguments[0]).count(), warehouse.spark.conf.get('job.own')\n"
    )
    assert run_job(warehouse, str(script_path), ["sales"], {"job.own": "yes"}) == (
        2,
        "yes",
    )
    assert spark.conf.get("job.own", None) is None
    with pytest.raises(InvalidArgumentError):
        run_job(warehouse, "daytally.errors")
