"""Spark catalog tables as write targets, accessible by name from other jobs and plain SQL."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daytally.errors import WriteRejectedError
from daytally.operators.staging import stage_and_observe, staging_scope
from daytally.session import using_settings
from daytally.tables.loads import rebalance_for_write
from daytally.tables.partitioning import BY_DATE
from daytally.tables.schemas import conform_to_schema
from daytally.tables.task_sizes import write_settings

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class CatalogTable:
    """Implements the load methods of `Table` for a date-partitioned catalog table, using Spark's built-in writers.

    It keeps no history or idempotency markers. Whether a failed write preserves existing rows depends on the catalog:
    transactional table formats do, but Spark's plain Parquet tables do not on a full overwrite.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @staging_scope()
    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, rebalance: bool = True
    ) -> int:
        """Create or fully overwrite the table. Return the number of rows written."""
        if unless_empty:
            rows, metrics = stage_and_observe(rows, found=F.count("*"))
            if not metrics["found"]:
                return 0
        return self._save(rows, "overwrite", rebalance)

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if needed. Return the number of rows written."""
        return self._save(rows, "append")

    def replace_days(self, rows: DataFrame, days: Collection[str]) -> int:
        """Overwrite the partitions for `days`, emptying any with no new rows. Return the number of rows written."""
        if not self.exists:
            return self.append(rows)
        if [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ] != ["date"]:
            raise WriteRejectedError(
                f"Table {self.name} is not partitioned by date alone"
            )
        rows = conform_to_schema(rows, self.spark.table(self.name).schema)
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.collect_set("date").alias("days")
        observed_df = rebalance_for_write(rows, BY_DATE).observe(observation, *metrics)
        settings = write_settings(rows, partitioned=True, rebalanced=True)
        with using_settings(self.spark, settings | {_OVERWRITE_MODE: "dynamic"}):
            observed_df.write.insertInto(self.name, overwrite=True)
        with using_settings(self.spark, {_OVERWRITE_MODE: "static"}):
            for day in set(days) - set(observation.get["days"]):
                statement = "INSERT OVERWRITE IDENTIFIER(:name) PARTITION (date = :day) SELECT * FROM {nothing}"
                self.spark.sql(
                    statement,
                    {"name": self.name, "day": day},
                    nothing=rows.drop("date").limit(0),
                )
        return observation.get["rows"]

    def _save(self, rows: DataFrame, mode: str, rebalance: bool = True) -> int:
        observation = Observation()
        settings = write_settings(rows, partitioned=True, rebalanced=rebalance)
        observed_df = (
            rebalance_for_write(rows, BY_DATE) if rebalance else rows
        ).observe(observation, F.count("*").alias("rows"))
        with using_settings(self.spark, settings):
            observed_df.write.saveAsTable(self.name, mode=mode, partitionBy="date")
        return observation.get["rows"]
