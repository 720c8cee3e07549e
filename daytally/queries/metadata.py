"""Queries over the metadata exported from the warehouse's other tables."""

from pyspark.sql import DataFrame, SparkSession

from daytally.lineage.expiry import plan_expiry
from daytally.lineage.files import (
    audit_storage,
    find_compaction_candidates,
    find_live_files,
)
from daytally.lineage.snapshots import compute_snapshot_totals, build_snapshot_history
from daytally.sources.inputs import read_input

_IS_CURRENT_SQL = """(table_name, snapshot_id) IN (
    SELECT (table_name, snapshot_id) FROM snapshot_log
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY made_current_at DESC, entry_id DESC) = 1)"""


def _ancestry_sql(condition: str) -> str:
    """Build a recursive CTE pairing each snapshot that matches `condition` (`origin`) with itself and its ancestors."""
    return f"""
        WITH RECURSIVE ancestry AS (
            SELECT snapshot_id AS origin, table_name, snapshot_id, parent_id FROM table_snapshots WHERE {condition}
            UNION
            SELECT origin, parent.table_name, parent.snapshot_id, parent.parent_id
            FROM ancestry child JOIN table_snapshots parent
                ON parent.snapshot_id = child.parent_id AND parent.table_name = child.table_name)"""


def _inputs(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, sf_dir, name) for name in names]


TABLE_HISTORIES_SQL = f"""{_ancestry_sql(_IS_CURRENT_SQL)}
    SELECT entry_id, table_name, made_current_at, snapshot_id, table_snapshots.parent_id,
        origin IS NOT NULL AS is_current_ancestor
    FROM snapshot_log
    LEFT JOIN table_snapshots USING (table_name, snapshot_id) LEFT JOIN ancestry USING (table_name, snapshot_id)"""


def warehouse_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each table's snapshot history, flagging the current snapshot and its ancestors."""
    return build_snapshot_history(
        *_inputs(spark, sf_dir, "table_snapshots", "snapshot_log")
    )


SNAPSHOT_TOTALS_SQL = """
    WITH RECURSIVE own AS (
        SELECT snapshot_id, table_name, operation, parent_id,
            count(*) FILTER (status = 'added') AS added_files,
            count(*) FILTER (status = 'deleted') AS deleted_files,
            coalesce(sum(record_count) FILTER (status = 'added'), 0)::BIGINT AS added_records,
            coalesce(sum(record_count) FILTER (status = 'deleted'), 0)::BIGINT AS deleted_records,
            added_files - deleted_files + count(*) FILTER (status = 'existing') AS files,
            added_records - deleted_records + coalesce(sum(record_count) FILTER (status = 'existing'), 0) AS records
        FROM table_snapshots LEFT JOIN file_entries USING (snapshot_id) GROUP BY 1, 2, 3, 4),
    totals AS (
        SELECT snapshot_id, table_name, 1::BIGINT AS depth, files AS total_files, records AS total_records
        FROM own WHERE NOT EXISTS (
            SELECT 1 FROM table_snapshots WHERE snapshot_id = own.parent_id AND table_name = own.table_name)
        UNION ALL
        SELECT own.snapshot_id, own.table_name, depth + 1, total_files + files, total_records + records
        FROM totals JOIN own ON own.parent_id = totals.snapshot_id AND own.table_name = totals.table_name)
    SELECT snapshot_id, table_name, operation, added_files, deleted_files, added_records, deleted_records,
        depth, total_files, total_records::BIGINT AS total_records
    FROM own JOIN totals USING (snapshot_id, table_name)"""


def warehouse_snapshot_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files and records each snapshot added and deleted, with the table totals as of that snapshot."""
    return compute_snapshot_totals(
        *_inputs(spark, sf_dir, "table_snapshots", "file_entries")
    )


LIVE_FILES_SQL = f"""{_ancestry_sql(_IS_CURRENT_SQL)}
    SELECT file_path, snapshot_id, table_name, partition_date, record_count, file_size_in_bytes
    FROM file_entries JOIN ancestry USING (snapshot_id)
    QUALIFY status IN ('added', 'existing')
        AND NOT bool_or(status = 'deleted') OVER (PARTITION BY table_name, file_path)"""


def warehouse_live_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live data files in each table's current snapshot."""
    return find_live_files(
        *_inputs(spark, sf_dir, "table_snapshots", "snapshot_log", "file_entries")
    )


COMPACTION_CANDIDATES_SQL = f"""
    SELECT table_name, partition_date, count(*) AS live_files, count(small_size) AS small_files,
        sum(small_size)::BIGINT AS small_bytes, greatest(ceil(small_bytes / (512 << 20)), 1)::BIGINT AS planned_files
    FROM (
        SELECT *, CASE WHEN file_size_in_bytes < (384 << 20) THEN file_size_in_bytes END AS small_size
        FROM ({LIVE_FILES_SQL}))
    GROUP BY table_name, partition_date HAVING small_files >= 5"""


def compaction_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partitions, across all tables, with enough small files to be worth compacting."""
    return find_compaction_candidates(warehouse_live_files(spark, sf_dir))


REMOVABLE_FILES_SQL = f"""{_ancestry_sql(f"committed_at >= '2025-05-27' OR {_IS_CURRENT_SQL}")},
    seen AS (
        SELECT file_path FROM ancestry JOIN file_entries USING (snapshot_id) GROUP BY origin, file_path
        HAVING bool_or(status IN ('added', 'existing')) AND NOT bool_or(status = 'deleted'))
    SELECT file_path, max(file_size_in_bytes) AS file_size_in_bytes
    FROM file_entries ANTI JOIN seen USING (file_path) GROUP BY file_path"""


def snapshot_expiry_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the data files safe to delete if only current snapshots and those from the last five days are retained."""
    return plan_expiry(
        *_inputs(spark, sf_dir, "table_snapshots", "snapshot_log", "file_entries"),
        "2025-05-27",
    )


STORAGE_FINDINGS_SQL = """
    SELECT file_path,
        CASE WHEN expected_bytes IS NULL AND modified_at < '2025-05-29' THEN 'orphan'
            WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes <> expected_bytes THEN 'wrong_size' END AS finding,
        expected_bytes, size_bytes AS stored_bytes
    FROM stored_files FULL JOIN (
        SELECT file_path, max(file_size_in_bytes) AS expected_bytes FROM file_entries GROUP BY file_path
    ) USING (file_path)
    WHERE finding IS NOT NULL"""


def storage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report orphan files from aborted writes, missing files and file size mismatches."""
    return audit_storage(
        *_inputs(spark, sf_dir, "stored_files", "file_entries"), "2025-05-29"
    )
